"""Behavioural anomaly detection: new devices, new payees and unusually large amounts.

Throughout this module, `payments` is the output of `completed_payments`.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from payment_insights.functions.bands import is_true
from payment_insights.functions.money import to_cents
from payment_insights.functions.times import MICROS_PER_HOUR, to_micros
from payment_insights.operators.range_sums import RangeSum, range_count, range_sums
from payment_insights.operators.ranking import with_median
from payment_insights.operators.scan import RowNumber, scan
from payment_insights.operators.slices import apply_per_key
from payment_insights.plans.fraud.travel import with_previous_payment
from payment_insights.plans.fraud.velocity import (
    amount_sum_or_null,
    payment_time_micros,
)
from payment_insights.plans.payments.senders import PAYMENT_ORDER, filter_dated
from payment_insights.rules import TravelRules


def mark_first_use(payments: DataFrame, column: str, flag_column: str) -> DataFrame:
    """Add a boolean column marking each user's first payment with each non-null `column` value."""
    numbered = scan(
        payments, ["user_id", column], PAYMENT_ORDER, {flag_column: RowNumber()}
    )
    return numbered.withColumn(
        flag_column, col(column).isNotNull() & (col(flag_column) == 1)
    )


def device_change_alerts(payments: DataFrame) -> DataFrame:
    """Return payments whose device type differs from the user's last known device type."""
    payments_with_device = (
        filter_dated(payments)
        .filter(col("device_type").isNotNull())
        .select(*PAYMENT_ORDER, "user_id", "device_type")
    )
    return apply_per_key(
        payments_with_device, ["user_id"], _detect_device_changes
    ).select(
        "transaction_id",
        "user_id",
        "transaction_date",
        col("previous.device_type").alias("previous_device"),
        "device_type",
        (col("gap_micros") / MICROS_PER_HOUR).alias("hours_since_previous"),
        "first_use",
    )


def _detect_device_changes(payments: DataFrame) -> DataFrame:
    # First use can only occur on a device change or a user's first payment, so rank only those.
    changes = with_previous_payment(payments, "device_type").filter(
        ~col("device_type").eqNullSafe(col("previous.device_type"))
    )
    return mark_first_use(changes, "device_type", "first_use").filter(
        col("previous").isNotNull()
    )


def account_takeover_alerts(
    payments: DataFrame,
    gap_threshold: timedelta = TravelRules.suspicious_under,
    lookahead: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Detect rapid country changes that coincide with a device change or a new payee.

    Each alert includes the count and total amount of payments sent in the `lookahead` window.
    """
    country_changed = col("country_code") != col("previous.country_code")
    lookahead_sums = {
        "payments_next_hour": range_count(0, to_micros(lookahead)),
        "amount_next_hour": RangeSum(col("amount"), 0, to_micros(lookahead)),
        "known_amounts": range_count(0, to_micros(lookahead), of="amount"),
    }

    def with_signals(df: DataFrame) -> DataFrame:
        with_payee_flag = mark_first_use(df, "receiver_wallet_id", "new_receiver")
        signals = with_previous_payment(
            with_payee_flag, "country_code", "device_type"
        ).select(
            *PAYMENT_ORDER,
            "user_id",
            "amount",
            "new_receiver",
            is_true(col("device_type") != col("previous.device_type")).alias(
                "device_changed"
            ),
            (country_changed & (col("gap_micros") < to_micros(gap_threshold))).alias(
                "jumped"
            ),
        )
        return range_sums(signals, ["user_id"], payment_time_micros(), lookahead_sums)

    projected_payments = filter_dated(payments).select(
        *PAYMENT_ORDER,
        "user_id",
        "receiver_wallet_id",
        "country_code",
        "device_type",
        "amount",
    )
    return (
        apply_per_key(projected_payments, ["user_id"], with_signals)
        .filter(col("jumped") & (col("device_changed") | col("new_receiver")))
        .select(
            "transaction_id",
            "user_id",
            "transaction_date",
            "device_changed",
            "new_receiver",
            "payments_next_hour",
            amount_sum_or_null("amount_next_hour", "known_amounts").alias(
                "amount_next_hour"
            ),
        )
    )


def amount_anomalies(
    payments: DataFrame, min_payments: int = 5, mad_threshold: int = 5
) -> DataFrame:
    """Return payments more than `mad_threshold` MADs above the median for their user and currency.

    Unlike the mean, the median and the median absolute deviation (MAD) are robust to the outliers
    being detected.
    """
    group_keys = ["user_id", "currency"]
    deviation = col("amount") - col("median_amount")
    mad = col("median_deviation")

    def with_baseline(df: DataFrame) -> DataFrame:
        with_group_median = with_median(df, group_keys, col("amount"), "median_amount")
        eligible_payments = with_group_median.filter(col("group_size") >= min_payments)
        return with_median(
            eligible_payments, group_keys, F.abs(deviation), "median_deviation"
        )

    amounts = payments.dropna(subset=["amount"]).select(
        "transaction_id", *group_keys, "amount"
    )
    return (
        apply_per_key(amounts, group_keys, with_baseline)
        .filter((mad > 0) & (deviation > mad_threshold * mad))
        .select(
            *amounts.columns,
            "median_amount",
            to_cents(mad).alias("median_deviation"),
            col("group_size").alias("group_payments"),
        )
    )
