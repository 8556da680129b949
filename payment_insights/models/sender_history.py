"""Point-in-time sender behaviour features for each transaction, computed without lookahead."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, log, sqrt, when

from payment_insights.functions.money import ratio
from payment_insights.functions.times import to_micros
from payment_insights.models.predictors import log1p_clipped
from payment_insights.operators.range_sums import RangeSum, range_count, range_sums
from payment_insights.operators.scan import RowNumber, scan
from payment_insights.operators.slices import apply_per_key
from payment_insights.plans.fraud.travel import with_previous_payment
from payment_insights.plans.fraud.velocity import payment_time_micros
from payment_insights.plans.payments.senders import PAYMENT_ORDER

BEHAVIOUR_COLUMNS = {
    "country": "country_code",
    "device": "device_type",
    "payee": "receiver_wallet_id",
}
VELOCITY_BASELINE_WINDOW = timedelta(days=30)

# The standard deviation of a sender's log amounts has a prior of 1, weighted as this many payments.
_PRIOR_PAYMENT_COUNT = 3


def with_sender_history(transactions: DataFrame) -> DataFrame:
    """Add sender velocity, amount statistics, previous transaction and `<behaviour>_uses` columns.

    Rows must have a `user_id` and a timestamp. Usage counts include the current row.
    """
    return apply_per_key(transactions, ["user_id"], _with_history)


def _with_history(transactions: DataFrame) -> DataFrame:
    hour_micros = to_micros(timedelta(hours=1))
    log_amount = col("size")
    # Decimal sums are independent of row order, which keeps the scores deterministic.
    with_log_amount = transactions.withColumn(
        "size", log1p_clipped("amount").cast("decimal(8,4)")
    )
    sums = {
        "count_1h": range_count(-hour_micros, 0),
        "count_24h": range_count(-24 * hour_micros, 0),
        "count_usual": range_count(
            -to_micros(VELOCITY_BASELINE_WINDOW), -hour_micros - 1
        ),
        "earlier_count": range_count(None, -1),
        "earlier_amounts": range_count(None, -1, of="amount"),
        "earlier_sizes": RangeSum(log_amount, None, -1),
        "earlier_squares": RangeSum(log_amount * log_amount, None, -1),
    }
    history = range_sums(with_log_amount, ["user_id"], payment_time_micros(), sums)
    history = with_previous_payment(history, "country_code", "device_type")
    for name, column in BEHAVIOUR_COLUMNS.items():
        history = scan(
            history, ["user_id", column], PAYMENT_ORDER, {f"{name}_uses": RowNumber()}
        )
    return history


def amount_deviation() -> Column:
    """Return the z-score of the log amount relative to the sender's earlier payments."""
    count = col("earlier_amounts")
    total = col("earlier_sizes")
    mean = ratio(total, count)
    squared_error = col("earlier_squares") - mean * total
    stddev = sqrt(
        (squared_error + _PRIOR_PAYMENT_COUNT) / (count - 1 + _PRIOR_PAYMENT_COUNT)
    )
    return when(col("amount").isNotNull(), (col("size") - mean) / stddev)


def behaviour_surprisal(behaviour: str) -> Column:
    """Return the negative log relative frequency of this value in the sender's history so far."""
    frequency = least(col(f"{behaviour}_uses") / (col("earlier_count") + 1), lit(1.0))
    return when(col(BEHAVIOUR_COLUMNS[behaviour]).isNotNull(), log(1 / frequency))
