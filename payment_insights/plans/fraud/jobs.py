"""Entry points for fraud detection."""

from pyspark.sql import DataFrame, SparkSession

from payment_insights.plans.fraud import (
    behaviour,
    flagging,
    networks,
    tracing,
    travel,
    velocity,
    verdicts,
)
from payment_insights.plans.payments.jobs import completed_payments
from payment_insights.sources.outputs import resolve_output_dir, publish
from payment_insights.sources.schemas import FLAGS
from payment_insights.sources.tables import Tables


def velocity_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that exceed a count or volume threshold, or far exceed the wallet's mean."""
    tables = Tables(spark, data_dir)
    return velocity.velocity_risk(tables.transactions, tables.wallets, tables.users)


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's hourly count, hourly sum and wallet mean, before any rule is applied."""
    payments = completed_payments(spark, data_dir)
    return velocity.velocity_features(
        payments.select(*velocity.PAYMENT_COLUMNS, "user_id")
    )


def velocity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's velocity score, broken down by factor."""
    return velocity.velocity_scores(completed_payments(spark, data_dir))


def velocity_risk_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time velocity alerts, comparing amounts with earlier payments only."""
    tables = Tables(spark, data_dir)
    return velocity.velocity_risk_prior(
        tables.transactions, tables.wallets, tables.users
    )


def velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each wallet's consecutive velocity alerts into bursts, one row per burst."""
    tables = Tables(spark, data_dir)
    return velocity.velocity_bursts(tables.transactions, tables.wallets, tables.users)


def user_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing hour, day and week totals for each payment, across all its user's wallets."""
    return velocity.user_velocity_windows(completed_payments(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments made from a different country too soon after the user's previous payment."""
    tables = Tables(spark, data_dir)
    return travel.impossible_travel(tables.transactions, tables.wallets, tables.users)


def location_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its user's previous country and timestamp, and its anomaly type."""
    transitions = travel.location_transitions(completed_payments(spark, data_dir))
    return travel.classify_travel(transitions).drop("gap_micros")


def classify_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's travel anomaly type, for joining to other tables."""
    return location_transitions(spark, data_dir).select(
        "transaction_id", "user_id", "anomaly_type"
    )


def travel_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short round trips to another country, which may indicate a shared account."""
    return travel.travel_round_trips(completed_payments(spark, data_dir))


def device_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments where the user switched device, marking previously unseen devices."""
    return behaviour.device_change_alerts(completed_payments(spark, data_dir))


def amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments far above the customer's median amount in the same currency."""
    return behaviour.amount_anomalies(completed_payments(spark, data_dir))


def account_takeover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country changes with a new device or payee, and the amount sent in the next hour."""
    return behaviour.account_takeover_alerts(completed_payments(spark, data_dir))


def fraud_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the velocity and travel rules against confirmed fraud at each threshold."""
    flags = Tables(spark, data_dir).flags
    return verdicts.fraud_rule_backtest(completed_payments(spark, data_dir), flags)


def fraud_flag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, cleared and confirmed flags per month and type, and sum the fraud losses."""
    tables = Tables(spark, data_dir)
    return verdicts.fraud_flag_outcomes(tables.flags, tables.transactions)


def fraud_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions awaiting investigation, ranked by priority."""
    tables = Tables(spark, data_dir)
    return verdicts.fraud_review_queue(
        tables.flags, tables.transactions, tables.wallets
    )


def raise_fraud_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create an open flag for each unflagged rule finding and return the new flags.

    Writes the new flags to `new_fraud_flags`, and their union with existing flags to `fraud_flags`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    existing_flags = Tables(spark, data_dir).flags
    findings = flagging.evaluate_fraud_rules(completed_payments(spark, data_dir))
    new_flags = publish(
        flagging.create_new_flags(findings, existing_flags),
        output_path / "new_fraud_flags",
    )
    publish(existing_flags.unionByName(new_flags), output_path / FLAGS.name)
    return new_flags


def shared_ip_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IP addresses used by three or more customers on the same day."""
    tables = Tables(spark, data_dir)
    return networks.shared_ip_accounts(
        tables.transactions, tables.wallets, tables.flags
    )


def pass_through_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wallets that forward nearly all of a payment within a day of receiving it."""
    return networks.pass_through_wallets(Tables(spark, data_dir).transactions)


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of wallets connected by confirmed fraud."""
    tables = Tables(spark, data_dir)
    return networks.fraud_rings(tables.transactions, tables.flags)


def wallet_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each wallet's exposure to funds originating from confirmed fraud."""
    tables = Tables(spark, data_dir)
    return networks.wallet_risk_propagation(tables.transactions, tables.flags)


def trace_fraud_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the payment chains through which stolen funds may have moved."""
    tables = Tables(spark, data_dir)
    return tracing.trace_fraud_funds(tables.transactions, tables.flags)
