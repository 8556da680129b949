"""Investigation outcomes, the review queue and fraud rule backtesting."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
    zeroifnull,
)

from payment_insights.functions.bands import is_true
from payment_insights.functions.money import money_sum_or_zero, ratio, to_cents
from payment_insights.functions.times import to_micros, month_of
from payment_insights.operators.joins import null_safe_join, union_all
from payment_insights.operators.scan import RowNumber, scan
from payment_insights.operators.slices import apply_per_key
from payment_insights.plans.fraud.travel import location_transitions
from payment_insights.plans.fraud.velocity import PAYMENT_COLUMNS, score_payments
from payment_insights.plans.payments.senders import with_sender
from payment_insights.rules import TravelRules, VelocityRules
from payment_insights.sources.schemas import CLEARED, CONFIRMED_FRAUD, OPEN
from payment_insights.sources.scratch import stage

_ALERT_METRICS = ("alerts", "true_alerts", "caught_amount")


def has_investigation_status(status: str) -> Column:
    return col("investigation_status") == status


def mark_confirmed_fraud(transactions: DataFrame, flags: DataFrame) -> DataFrame:
    """Add `is_fraud`, which is true if any of the transaction's flags was confirmed."""
    confirmed = (
        flags.filter(has_investigation_status(CONFIRMED_FRAUD))
        .select("transaction_id")
        .distinct()
    )
    return transactions.join(
        confirmed.withColumn("is_fraud", lit(True)), "transaction_id", "left"
    ).withColumn("is_fraud", is_true(col("is_fraud")))


def fraud_flag_outcomes(flags: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate outcomes by month and flag type, counting a transaction's amount once per group."""
    group_cols = ["flag_month", "flag_type"]
    aggregations = {
        "flags": count("*"),
        "open_flags": count_if(has_investigation_status(OPEN)),
        "cleared_flags": count_if(has_investigation_status(CLEARED)),
        "confirmed_flags": count_if(has_investigation_status(CONFIRMED_FRAUD)),
        "score_total": F.sum(col("risk_score").cast("decimal(15,2)")),
        "scores": count("risk_score"),
    }
    # Only confirmed flags keep their transaction ID; the rest aggregate into one row per group.
    confirmed_id = when(
        has_investigation_status(CONFIRMED_FRAUD), col("transaction_id")
    )
    per_transaction = (
        flags.withColumn("flag_month", month_of("flagged_date"))
        .groupBy(*group_cols, confirmed_id.alias("confirmed_id"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    resolved_count = col("confirmed_flags") + col("cleared_flags")
    return (
        per_transaction.join(
            transactions, col("confirmed_id") == col("transaction_id"), "left"
        )
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in aggregations),
            count("transaction_id").alias("confirmed_transactions"),
            money_sum_or_zero("amount").alias("confirmed_amount"),
        )
        .select(
            *group_cols,
            "flags",
            "open_flags",
            "cleared_flags",
            "confirmed_flags",
            ratio("confirmed_flags", resolved_count).alias("confirmation_rate"),
            ratio("score_total", "scores").alias("avg_risk_score"),
            "confirmed_transactions",
            "confirmed_amount",
        )
    )


def fraud_review_queue(
    flags: DataFrame, transactions: DataFrame, wallets: DataFrame
) -> DataFrame:
    """Rank transactions with open but no confirmed flags by highest score, then longest wait."""
    is_open = has_investigation_status(OPEN)
    cases = (
        flags.filter(is_open | has_investigation_status(CONFIRMED_FRAUD))
        .groupBy("transaction_id")
        .agg(
            bool_or(~is_open).alias("is_fraud"),
            count_if(is_open).alias("open_flags"),
            F.max(when(is_open, col("risk_score"))).alias("top_risk_score"),
            F.min(when(is_open, col("flagged_date"))).alias("waiting_since"),
        )
        .join(
            transactions.select("transaction_id", "sender_wallet_id", "amount"),
            "transaction_id",
        )
    )
    cases = stage(with_sender(cases, wallets, how="left"))
    user_fraud_counts = (
        cases.filter("is_fraud").dropna(subset=["user_id"]).groupBy("user_id").count()
    )
    pending = null_safe_join(
        cases.filter(~col("is_fraud")), user_fraud_counts, ["user_id"], "left"
    ).select(
        "transaction_id",
        "user_id",
        "amount",
        "open_flags",
        "top_risk_score",
        "waiting_since",
        zeroifnull("count").alias("user_confirmed_frauds"),
    )
    score = col("top_risk_score")
    waiting_since = col("waiting_since")
    priority_order = [
        score.isNull(),
        -score,
        waiting_since.isNull(),
        "waiting_since",
        "transaction_id",
    ]
    queue = scan(stage(pending), [], priority_order, {"queue_position": RowNumber()})
    return queue.select("queue_position", *pending.columns)


def fraud_rule_backtest(
    payments: DataFrame,
    flags: DataFrame,
    velocity_rules: VelocityRules = VelocityRules(),
    travel_rules: TravelRules = TravelRules(),
) -> DataFrame:
    """Compute precision, recall and detected fraud amount per velocity score and travel threshold.

    Travel thresholds are reported in whole hours.
    """

    def apply_rules(df: DataFrame) -> DataFrame:
        scored = score_payments(df, "user_id", "country_code", rules=velocity_rules)
        return location_transitions(scored, "amount", "risk_score")

    projected = payments.select(*PAYMENT_COLUMNS, "user_id", "country_code")
    labelled = mark_confirmed_fraud(
        apply_per_key(projected, ["user_id"], apply_rules), flags
    )
    country_changed = col("country_code") != col("previous_country")
    travel_conditions = {
        limit
        // timedelta(hours=1): is_true(
            country_changed & (col("gap_micros") < to_micros(limit))
        )
        for limit in (travel_rules.impossible_under, travel_rules.suspicious_under)
    }
    # At most one row per score and travel class, regardless of the number of payments.
    outcomes = labelled.groupBy(
        "risk_score",
        *(
            is_alert.alias(f"under_{hours}")
            for hours, is_alert in travel_conditions.items()
        ),
    ).agg(
        count("*").alias("alerts"),
        count_if("is_fraud").alias("true_alerts"),
        money_sum_or_zero(when(col("is_fraud"), col("amount"))).alias("caught_amount"),
    )
    outcomes = stage(outcomes)

    travel_metrics = [
        _evaluate_travel_threshold(outcomes, hours) for hours in travel_conditions
    ]
    return union_all([_evaluate_velocity_thresholds(outcomes), *travel_metrics]).select(
        "rule_name",
        "threshold",
        "alerts",
        "true_alerts",
        to_cents("caught_amount").alias("caught_amount"),
        ratio("true_alerts", "alerts").alias("alert_precision"),
        ratio("true_alerts", "all_fraud").alias("alert_recall"),
    )


def _evaluate_velocity_thresholds(outcomes: DataFrame) -> DataFrame:
    per_score = outcomes.groupBy(col("risk_score").alias("threshold")).agg(
        *(F.sum(name).alias(name) for name in _ALERT_METRICS)
    )
    cumulative_window = Window.orderBy(desc("threshold"))
    return per_score.select(
        lit("velocity").alias("rule_name"),
        "threshold",
        *(F.sum(name).over(cumulative_window).alias(name) for name in _ALERT_METRICS),
        F.sum("true_alerts").over(Window.partitionBy()).alias("all_fraud"),
    ).filter(col("threshold") > 0)


def _evaluate_travel_threshold(outcomes: DataFrame, hours: int) -> DataFrame:
    is_alert = col(f"under_{hours}")
    return outcomes.agg(
        lit("travel").alias("rule_name"),
        lit(hours).alias("threshold"),
        *(
            zeroifnull(F.sum(when(is_alert, col(name)))).alias(name)
            for name in _ALERT_METRICS
        ),
        F.sum("true_alerts").alias("all_fraud"),
    )
