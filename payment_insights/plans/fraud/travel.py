"""Detect country changes between a user's payments that are too fast to be real travel.

`payments` is the result of `completed_payments` throughout. Distance is not considered.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from payment_insights.functions.bands import first_match
from payment_insights.functions.money import money_sum, rounded_quotient
from payment_insights.functions.times import MICROS_PER_HOUR, to_micros, micros_between
from payment_insights.operators.ranking import sort_result
from payment_insights.operators.scan import LastNonNull, Next, Previous, scan
from payment_insights.plans.payments.senders import (
    PAYMENT_ORDER,
    completed_payments,
    filter_dated,
    filter_owned_wallets,
)
from payment_insights.rules import TravelRules

IMPOSSIBLE = "Impossible Travel"
SUSPICIOUS = "Suspicious Travel"
NORMAL = "Normal"


def with_previous_payment(payments: DataFrame, *lag_cols: str) -> DataFrame:
    """Add the user's previous payment from any wallet, and the elapsed time as `gap_micros`.

    The `previous` struct holds its timestamp and `lag_cols`. Null timestamps sort last.
    """
    nulls_last_order = [col("transaction_date").isNull(), *PAYMENT_ORDER]
    lag_spec = {"previous": Previous("transaction_date", *lag_cols)}
    return scan(payments, ["user_id"], nulls_last_order, lag_spec).withColumn(
        "gap_micros",
        micros_between(col("previous.transaction_date"), col("transaction_date")),
    )


def location_transitions(payments: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the country and timestamp of each payment and of its user's previous payment.

    Only the required columns and `extra_cols` are shuffled.
    """
    selected_cols = [
        "transaction_id",
        "user_id",
        "transaction_date",
        "country_code",
        *extra_cols,
    ]
    return with_previous_payment(payments.select(selected_cols), "country_code").select(
        *selected_cols,
        col("previous.country_code").alias("previous_country"),
        col("previous.transaction_date").alias("previous_transaction_date"),
        "gap_micros",
        (col("gap_micros") / MICROS_PER_HOUR).alias("hours_since_last_transaction"),
    )


def classify_travel(
    transitions: DataFrame, rules: TravelRules = TravelRules()
) -> DataFrame:
    """Add `anomaly_type`. A null country or timestamp on either side is classified as normal."""
    country_changed = col("country_code") != col("previous_country")
    limits = (
        (rules.impossible_under, IMPOSSIBLE),
        (rules.suspicious_under, SUSPICIOUS),
    )
    cases = [
        (country_changed & (col("gap_micros") < to_micros(limit)), label)
        for limit, label in limits
    ]
    return transitions.withColumn("anomaly_type", first_match(cases, NORMAL))


def travel_alerts(
    payments: DataFrame, *extra_cols: str, rules: TravelRules = TravelRules()
) -> DataFrame:
    """Return the transitions classified as impossible or suspicious."""
    classified = classify_travel(
        location_transitions(filter_dated(payments), *extra_cols), rules
    )
    return classified.filter(col("anomaly_type") != NORMAL)


def impossible_travel(
    transactions: DataFrame,
    wallets: DataFrame,
    users: DataFrame,
    rules: TravelRules = TravelRules(),
) -> DataFrame:
    """Build the travel alert report, sorted by shortest time gap first.

    Users are joined after filtering to alerts, which keeps usernames out of the large shuffle.
    """
    payments = completed_payments(transactions, filter_owned_wallets(wallets))
    return (
        travel_alerts(payments, "amount", rules=rules)
        .join(users, "user_id")
        .transform(sort_result, "gap_micros", "transaction_id")
        .select(
            "username",
            "transaction_id",
            "transaction_date",
            "previous_country",
            col("country_code").alias("current_country"),
            rounded_quotient("gap_micros", MICROS_PER_HOUR).alias(
                "hours_between_transactions"
            ),
            "amount",
            "anomaly_type",
        )
    )


def travel_round_trips(
    payments: DataFrame, duration_limit: timedelta = TravelRules.suspicious_under
) -> DataFrame:
    """Return short stays abroad between two payments from one country, a sign of account sharing.

    A stay is a run of consecutive payments from one country. Null countries are ignored.
    """
    payments_with_country = (
        filter_dated(payments)
        .filter(col("country_code").isNotNull())
        .select(*PAYMENT_ORDER, "user_id", "country_code", "amount")
    )
    location_cols = ("country_code", "transaction_date")
    is_stay_start = ~col("country_code").eqNullSafe(col("previous.country_code"))
    is_stay_end = ~col("country_code").eqNullSafe(col("next.country_code"))
    stays = (
        scan(
            payments_with_country,
            ["user_id"],
            PAYMENT_ORDER,
            {"previous": Previous(*location_cols), "next": Next(*location_cols)},
            {
                "first_transaction_id": LastNonNull(
                    when(is_stay_start, col("transaction_id"))
                )
            },
        )
        .groupBy(
            "user_id", "first_transaction_id", col("country_code").alias("away_country")
        )
        .agg(
            F.max(when(is_stay_start, col("previous"))).alias("before"),
            F.max(when(is_stay_end, col("next"))).alias("after"),
            count("*").alias("payments"),
            money_sum("amount").alias("total_amount"),
        )
    )
    return (
        stays.filter(col("before.country_code") == col("after.country_code"))
        .select(
            "user_id",
            "first_transaction_id",
            col("before.country_code").alias("home_country"),
            "away_country",
            col("before.transaction_date").alias("left_at"),
            col("after.transaction_date").alias("returned_at"),
            "payments",
            "total_amount",
        )
        .filter(col("returned_at") - col("left_at") < lit(duration_limit))
    )
