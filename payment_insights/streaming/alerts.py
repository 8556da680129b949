"""Velocity and travel alerts on the change feed, using the same rules as the batch jobs.

A payment is a transaction's first Completed message published within the allowed lateness. It is
evaluated once no earlier payment can still be published on time, so arrival order doesn't matter.
Completed messages that are late, early or missing a timestamp go to the `untimely_messages` table.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from payment_insights.functions.bands import first_match
from payment_insights.functions.money import money_sum_or_zero
from payment_insights.functions.times import to_micros
from payment_insights.operators.joins import null_safe_join
from payment_insights.plans.fraud import travel, velocity
from payment_insights.plans.payments.senders import filter_completed, with_sender
from payment_insights.rules import TravelRules, VelocityRules
from payment_insights.sources.schemas import FEED
from payment_insights.sources.scratch import stage
from payment_insights.streaming.ordering import (
    EVENT_TIME_COLUMN,
    EventTimeProcessor,
    EventTimeSpan,
    EventTimePolicy,
)
from payment_insights.streaming.runner import StreamJob

ALLOWED_LATENESS = timedelta(hours=2)

_VELOCITY_ALERT_SCHEMA = """
    transaction_id bigint, sender_wallet_id bigint, transaction_date timestamp_ntz,
    transactions_last_hour bigint, amount_last_hour decimal(38,2), risk_score int,
    risk_category string
"""
_WALLET_TOTAL_SCHEMA = "sender_wallet_id bigint, total decimal(38,2), amounts bigint"
_TRAVEL_ALERT_SCHEMA = """
    transaction_id bigint, user_id bigint, transaction_date timestamp_ntz, previous_country string,
    current_country string, hours_between_transactions double, anomaly_type string
"""


def velocity_alerts(
    job: StreamJob,
    rules: VelocityRules = VelocityRules(),
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Score payments against their wallet's history and append those scoring above 0 to `alerts`.

    Payments that age out of the lookback window are aggregated into a sum and count per wallet.
    """
    alerts = job.journal("alerts", _VELOCITY_ALERT_SCHEMA)
    history = job.history(
        "state/wallet_totals",
        _WALLET_TOTAL_SCHEMA,
        "sender_wallet_id",
        _sum_wallet_totals,
    )

    def evaluate_payments(span: EventTimeSpan, payments: DataFrame) -> None:
        projected = payments.select(*velocity.PAYMENT_COLUMNS, EVENT_TIME_COLUMN)
        features = span.due(
            velocity.velocity_features(projected, rules.window, baseline="prior")
        )
        prior_totals = history.look_up(span.due(projected), span.batch)
        scored = velocity.score_velocity(
            _with_full_baseline(features, prior_totals), rules
        )
        new_alerts = scored.filter(col("risk_score") > 0).select(
            "transaction_id",
            "sender_wallet_id",
            "transaction_date",
            "transactions_last_hour",
            "amount_last_hour",
            "risk_score",
            "risk_category",
        )
        alerts.append(new_alerts, span.batch)
        if not span.is_provisional:
            expired = projected.filter(
                col(EVENT_TIME_COLUMN) < span.end - to_micros(rules.window)
            )
            totals = money_sum_or_zero("amount").alias("total"), count("amount").alias(
                "amounts"
            )
            history.append(expired.groupBy("sender_wallet_id").agg(*totals), span.batch)

    _run_payment_rule(job, "amount", allowed_lateness, rules.window, evaluate_payments)
    return alerts.read()


def travel_alerts(
    job: StreamJob,
    rules: TravelRules = TravelRules(),
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Append every suspiciously fast change of country to `alerts`."""
    alerts = job.journal("alerts", _TRAVEL_ALERT_SCHEMA)

    def evaluate_payments(span: EventTimeSpan, payments: DataFrame) -> None:
        new_alerts = span.due(
            travel.travel_alerts(payments, EVENT_TIME_COLUMN, rules=rules)
        ).select(
            "transaction_id",
            "user_id",
            "transaction_date",
            "previous_country",
            col("country_code").alias("current_country"),
            col("hours_since_last_transaction").alias("hours_between_transactions"),
            "anomaly_type",
        )
        alerts.append(new_alerts, span.batch)

    _run_payment_rule(
        job, "country_code", allowed_lateness, rules.suspicious_under, evaluate_payments
    )
    return alerts.read()


def _run_payment_rule(
    job: StreamJob,
    extra_column: str,
    allowed_lateness: timedelta,
    lookback: timedelta,
    evaluate: Callable[[EventTimeSpan, DataFrame], None],
) -> None:
    """Call `evaluate` on each span and its payments, with sender, timestamp and `extra_column`."""
    delay = col("published_at") - col("transaction_date")
    rejection_rules = [
        (delay.isNull(), "undated"),
        (delay < lit(timedelta(0)), "early"),
        (delay > lit(allowed_lateness), "late"),
    ]
    messages = filter_completed(job.read(FEED)).withColumn(
        "reason", first_match(rejection_rules)
    )
    is_on_time = col("reason").isNull()

    def process_span(span: EventTimeSpan) -> None:
        tables = job.tables()
        payments = with_sender(span.rows, tables.wallets, tables.users)
        evaluate(span, stage(payments.select(*span.rows.columns, "user_id")))

    # No on-time payment is dated after the stream time, so the smallest overrun flushes them all.
    policy = EventTimePolicy(
        col("transaction_date"),
        allowed_lateness,
        lookback,
        overrun=timedelta.resolution,
    )
    columns = ["sender_wallet_id", "transaction_date", extra_column]
    job.set_aside(messages.filter(~is_on_time), "untimely_messages")
    EventTimeProcessor(job, messages.filter(is_on_time), policy, columns).run(
        process_span
    )


def _with_full_baseline(features: DataFrame, prior_totals: DataFrame) -> DataFrame:
    """Extend the baseline of velocity features back to the start of the stream."""
    return null_safe_join(
        features, prior_totals, ["sender_wallet_id"], "left"
    ).withColumns(
        {
            "baseline_total": col("baseline_total") + zeroifnull("total"),
            "baseline_amounts": col("baseline_amounts") + zeroifnull("amounts"),
        }
    )


def _sum_wallet_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("sender_wallet_id").agg(
        F.sum("total").alias("total"), F.sum("amounts").alias("amounts")
    )
