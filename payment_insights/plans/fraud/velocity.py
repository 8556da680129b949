"""Velocity checks on payment count, total volume and amount relative to the wallet's mean.

`payments` is the result of `completed_payments` throughout. Currencies are summed unconverted.
"""

from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    lit,
    when,
)

from payment_insights.functions.bands import (
    is_true,
    label_for,
    points_above,
    points_above_multiple,
)
from payment_insights.functions.money import (
    money_sum,
    ratio,
    rounded_quotient,
    to_cents,
)
from payment_insights.functions.times import epoch_micros, to_micros
from payment_insights.operators.range_sums import RangeSum, range_count, range_sums
from payment_insights.operators.ranking import mark_runs, sort_result
from payment_insights.operators.scan import Next, Previous, scan
from payment_insights.operators.slices import apply_per_key
from payment_insights.plans.payments.senders import (
    PAYMENT_ORDER,
    filter_completed,
    filter_dated,
    with_sender,
)
from payment_insights.rules import VelocityRules

BaselineMode = Literal["all", "prior"]

PAYMENT_COLUMNS = ("transaction_id", "sender_wallet_id", "amount", "transaction_date")

# Null timestamps map to a single sentinel value, far from any real timestamp.
_NULL_TIMESTAMP_SENTINEL = -(2**62)

_USER_WINDOWS = {
    "1h": timedelta(hours=1),
    "24h": timedelta(hours=24),
    "7d": timedelta(days=7),
}


def payment_time_micros() -> Column:
    """Return the payment time in epoch microseconds for `range_sums`, with a sentinel for null."""
    return coalesce(
        epoch_micros(col("transaction_date")), lit(_NULL_TIMESTAMP_SENTINEL)
    )


def amount_sum_or_null(sum_col: str, count_col: str) -> Column:
    """Return a range sum as a monetary value, or null if the range has no non-null amounts."""
    return when(col(count_col) > 0, to_cents(sum_col))


def velocity_features(
    payments: DataFrame,
    window: timedelta = VelocityRules.window,
    baseline: BaselineMode = "all",
) -> DataFrame:
    """Add each wallet's count and sum over the trailing window, and its mean amount.

    The window includes both bounds and all payments with the same timestamp. The mean covers
    "all" the wallet's payments or only the strictly "prior" ones; `baseline_total` and
    `baseline_amounts` hold its exact numerator and denominator.
    """
    baseline_end = {"all": None, "prior": -1}[baseline]
    baseline_sums = {
        "baseline_total": RangeSum(col("amount"), None, baseline_end),
        "baseline_amounts": range_count(None, baseline_end, of="amount"),
    }
    return _with_trailing_activity(payments, window, baseline_sums).withColumns(
        {
            "baseline_total": to_cents("baseline_total"),
            "user_avg_transaction": ratio("baseline_total", "baseline_amounts"),
        }
    )


def _with_trailing_activity(
    payments: DataFrame, window: timedelta, extra_sums: dict[str, RangeSum]
) -> DataFrame:
    start = -to_micros(window)
    sums = {
        "transactions_last_hour": range_count(start, 0),
        "amount_last_hour": RangeSum(col("amount"), start, 0),
        "known_amounts": range_count(start, 0, of="amount"),
    }
    # A wallet has one owner, so adding `user_id` gives the same groups but can reuse a shuffle by user.
    partition_cols = [
        name for name in ("user_id", "sender_wallet_id") if name in payments.columns
    ]
    return (
        range_sums(payments, partition_cols, payment_time_micros(), sums | extra_sums)
        .withColumn(
            "amount_last_hour", amount_sum_or_null("amount_last_hour", "known_amounts")
        )
        .drop("known_amounts")
    )


def score_velocity(
    features: DataFrame, rules: VelocityRules = VelocityRules()
) -> DataFrame:
    """Add the points for each factor, their sum as `risk_score`, and the `risk_category`."""
    scaled_amount = col("amount") * col("baseline_amounts")
    points = {
        "count_points": points_above(col("transactions_last_hour"), rules.count_above),
        "size_points": points_above_multiple(
            scaled_amount, col("baseline_total"), rules.times_mean_above
        ),
        "volume_points": points_above(col("amount_last_hour"), rules.volume_above),
    }
    category = label_for(col("risk_score"), rules.categories, rules.default_category)
    return (
        features.withColumns(points)
        .withColumn("risk_score", sum(col(name) for name in points))
        .withColumn("risk_category", category)
    )


def score_payments(
    payments: DataFrame,
    *extra_cols: str,
    rules: VelocityRules = VelocityRules(),
    baseline: BaselineMode = "all",
) -> DataFrame:
    """Compute features and scores per payment, shuffling only required columns and `extra_cols`."""
    projected = payments.select(*PAYMENT_COLUMNS, *extra_cols)
    return score_velocity(velocity_features(projected, rules.window, baseline), rules)


def velocity_scores(
    payments: DataFrame, rules: VelocityRules = VelocityRules()
) -> DataFrame:
    """Return each payment's features and per-factor points, for explaining and tuning the rules."""
    return score_payments(payments, rules=rules).select(
        "transaction_id",
        "sender_wallet_id",
        "transactions_last_hour",
        "amount_last_hour",
        "user_avg_transaction",
        "count_points",
        "size_points",
        "volume_points",
        "risk_score",
    )


def _filter_completed_with_sender(transactions: DataFrame) -> DataFrame:
    """Keep completed transactions with a non-null sender wallet, without joining to its owner.

    Wallets are scored independently, so those without an owner can be dropped afterwards. This
    way only the alerts are joined, not every payment.
    """
    return filter_completed(transactions).filter(col("sender_wallet_id").isNotNull())


def velocity_alerts(
    transactions: DataFrame,
    rules: VelocityRules = VelocityRules(),
    baseline: BaselineMode = "all",
) -> DataFrame:
    """Return completed payments with a positive risk score, even if the wallet has no owner."""
    scored = score_payments(
        _filter_completed_with_sender(transactions), rules=rules, baseline=baseline
    )
    return scored.filter(col("risk_score") > 0)


def velocity_risk(
    transactions: DataFrame,
    wallets: DataFrame,
    users: DataFrame,
    rules: VelocityRules = VelocityRules(),
) -> DataFrame:
    """Build the velocity alert report, sorted by highest risk score, then newest first."""
    newest_first = desc_nulls_first("transaction_date")
    return (
        with_sender(velocity_alerts(transactions, rules), wallets, users)
        .select(
            "transaction_id",
            "username",
            "amount",
            "transaction_date",
            "transactions_last_hour",
            "amount_last_hour",
            rounded_quotient("baseline_total", "baseline_amounts").alias(
                "user_avg_transaction"
            ),
            "risk_score",
            "risk_category",
        )
        .transform(sort_result, desc("risk_score"), newest_first, "transaction_id")
    )


def velocity_risk_prior(
    transactions: DataFrame,
    wallets: DataFrame,
    users: DataFrame,
    rules: VelocityRules = VelocityRules(),
) -> DataFrame:
    """Return velocity alerts for dated payments, using only data available at payment time."""
    alerts = velocity_alerts(filter_dated(transactions), rules, baseline="prior")
    return with_sender(alerts, wallets, users).select(
        "transaction_id",
        "sender_wallet_id",
        "transactions_last_hour",
        "amount_last_hour",
        col("user_avg_transaction").alias("prior_average"),
        "risk_score",
        "risk_category",
    )


def velocity_bursts(
    transactions: DataFrame,
    wallets: DataFrame,
    users: DataFrame,
    rules: VelocityRules = VelocityRules(),
) -> DataFrame:
    """Group each wallet's count or volume alerts into bursts with gaps of at most `rules.window`."""
    count_points = points_above(col("transactions_last_hour"), rules.count_above)
    volume_points = points_above(col("amount_last_hour"), rules.volume_above)
    gap = col("transaction_date") - col("previous.transaction_date")

    def sessionize_alerts(df: DataFrame) -> DataFrame:
        activity = _with_trailing_activity(df, rules.window, {})
        alerts = activity.filter(count_points + volume_points > 0).drop(
            "amount_last_hour"
        )
        return mark_runs(
            alerts, ["sender_wallet_id"], PAYMENT_ORDER, gap <= lit(rules.window)
        )

    payments = filter_dated(_filter_completed_with_sender(transactions)).select(
        *PAYMENT_COLUMNS
    )
    bursts = (
        apply_per_key(payments, ["sender_wallet_id"], sessionize_alerts)
        .groupBy(
            "sender_wallet_id", col("run_start.transaction_date").alias("burst_start")
        )
        .agg(
            F.max("transaction_date").alias("burst_end"),
            count("*").alias("alerts"),
            money_sum("amount").alias("alerted_amount"),
            F.max("transactions_last_hour").alias("peak_hourly_count"),
        )
    )
    return with_sender(bursts, wallets, users).select(bursts.columns)


def user_velocity_windows(payments: DataFrame) -> DataFrame:
    """Return trailing hour, day and week totals for each payment, across all its user's wallets.

    Distinct receivers are counted without collecting sets. Payments to one receiver at most a day
    apart form a session, so a 24-hour window overlaps at most one session per receiver. The
    distinct count is the number of sessions started so far minus those ended before the window.
    """
    day = _USER_WINDOWS["24h"]
    sums = {
        "spells_begun": RangeSum(col("begins_spell"), None, 0),
        "spells_ended": RangeSum(col("ends_spell"), None, -to_micros(day) - 1),
    }
    for name, window in _USER_WINDOWS.items():
        sums[f"payments_{name}"] = range_count(-to_micros(window), 0)
        sums[f"amount_{name}"] = RangeSum(col("amount"), -to_micros(window), 0)
        sums[f"known_{name}"] = range_count(-to_micros(window), 0, of="amount")

    def with_window_sums(df: DataFrame) -> DataFrame:
        return range_sums(
            _mark_receiver_sessions(df, day), ["user_id"], payment_time_micros(), sums
        )

    projected = filter_dated(payments).select(
        *PAYMENT_ORDER, "user_id", "amount", "receiver_wallet_id"
    )
    return apply_per_key(projected, ["user_id"], with_window_sums).select(
        "transaction_id",
        "user_id",
        *(f"payments_{name}" for name in _USER_WINDOWS),
        *(
            amount_sum_or_null(f"amount_{name}", f"known_{name}").alias(
                f"amount_{name}"
            )
            for name in _USER_WINDOWS
        ),
        (col("spells_begun") - col("spells_ended")).alias("receivers_24h"),
    )


def _mark_receiver_sessions(payments: DataFrame, max_gap: timedelta) -> DataFrame:
    adjacent_payments = scan(
        payments,
        ["user_id", "receiver_wallet_id"],
        PAYMENT_ORDER,
        {"previous": Previous("transaction_date"), "next": Next("transaction_date")},
    )

    def is_session_boundary(earlier_col: str, later_col: str) -> Column:
        within_max_gap = is_true(col(later_col) - col(earlier_col) <= lit(max_gap))
        return (col("receiver_wallet_id").isNotNull() & ~within_max_gap).cast("int")

    return adjacent_payments.select(
        *PAYMENT_ORDER,
        "user_id",
        "amount",
        is_session_boundary("previous.transaction_date", "transaction_date").alias(
            "begins_spell"
        ),
        is_session_boundary("transaction_date", "next.transaction_date").alias(
            "ends_spell"
        ),
    )
