"""Unsupervised anomaly scoring of payments against each sender's history.

Each user has a baseline model built from their prior payments: a log-normal amount, a Poisson
payment rate, and country and device frequencies. A payment's score is its surprisal under that
model: the sum of each component's improbability on a log scale.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log, log1p, when, zeroifnull

from payment_insights.functions.bands import first_match
from payment_insights.models.sender_history import (
    BEHAVIOUR_COLUMNS,
    VELOCITY_BASELINE_WINDOW,
    amount_deviation,
    behaviour_surprisal,
    with_sender_history,
)
from payment_insights.operators.joins import union_all
from payment_insights.plans.payments.senders import PAYMENT_ORDER, filter_dated

# Any given payee is infrequent and new payees are common, so only first use adds a small penalty.
_NEW_PAYEE_SURPRISAL = math.log(2)
_DEGREES_OF_FREEDOM = 5


def payment_anomalies(payments: DataFrame) -> DataFrame:
    """Return each completed payment's `anomaly_score`, its components and the top contributor.

    A score of 0 means either no anomaly or insufficient history, as with undated payments.
    """
    projected = payments.select(
        *PAYMENT_ORDER, "user_id", "amount", *BEHAVIOUR_COLUMNS.values()
    )
    undated = projected.filter(col("transaction_date").isNull())
    is_new_payee = (col("payee_uses") == 1) & (behaviour_surprisal("payee") > 0)
    surprisals = {
        "amount": _amount_surprisal(),
        "pace": _velocity_surprisal(),
        "country": behaviour_surprisal("country"),
        "device": behaviour_surprisal("device"),
        "payee": when(is_new_payee, _NEW_PAYEE_SURPRISAL),
    }
    components = {reason: col(f"{reason}_surprise") for reason in surprisals}
    max_score = greatest(*components.values())
    main_reason = first_match(
        (score == max_score, reason) for reason, score in components.items()
    )
    return (
        union_all([with_sender_history(filter_dated(projected)), undated])
        .withColumns(
            {f"{reason}_surprise": zeroifnull(s) for reason, s in surprisals.items()}
        )
        .select(
            "transaction_id",
            "user_id",
            "transaction_date",
            "amount",
            zeroifnull("earlier_count").alias("earlier_payments"),
            sum(components.values()).alias("anomaly_score"),
            when(max_score > 0, main_reason).alias("main_reason"),
            *components.values(),
        )
    )


def _amount_surprisal() -> Column:
    """Score the amount with Student's t rather than a normal, so one outlier can't dominate."""
    deviation = greatest(amount_deviation(), lit(0.0))
    return (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p(deviation * deviation / _DEGREES_OF_FREEDOM)
    )


def _velocity_surprisal() -> Column:
    """Return the log Poisson deviance of the last hour's other payments from the baseline rate."""
    actual = col("count_1h") - 1
    expected = (col("count_usual") + 1) / (
        VELOCITY_BASELINE_WINDOW / timedelta(hours=1)
    )
    return when(
        actual > expected, log1p(actual * log(actual / expected) - (actual - expected))
    )
