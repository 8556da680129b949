"""Entry points for payment operations."""

from pyspark.sql import DataFrame, SparkSession

from payment_insights.plans.payments import ledger, outcomes, repeats, senders
from payment_insights.sources.tables import Tables


def completed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed payments enriched with the sender's user details."""
    tables = Tables(spark, data_dir)
    return senders.completed_payments(tables.transactions, tables.wallets, tables.users)


def payment_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment outcomes by day, type and device, with subtotals."""
    return outcomes.payment_success_rates(Tables(spark, data_dir).transactions)


def success_rate_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's daily success rate with its trailing week and flag outages."""
    return outcomes.success_rate_drops(Tables(spark, data_dir).transactions)


def payment_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the most reliable channel for each payment type and currency."""
    return outcomes.payment_routing(Tables(spark, data_dir).transactions)


def processor_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the most reliable processor for each payment type and currency."""
    tables = Tables(spark, data_dir)
    return outcomes.processor_routing(tables.transactions, tables.routes)


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed payment to its successful retry, if any."""
    return repeats.failed_payment_recovery(Tables(spark, data_dir).transactions)


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges and link each to its original payment."""
    return repeats.duplicate_payments(Tables(spark, data_dir).transactions)


def wallet_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's debits and credits with a running balance."""
    tables = Tables(spark, data_dir)
    return ledger.wallet_statements(tables.transactions, tables.wallets)


def wallet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets whose stored balance or last transaction date does not match their payments."""
    tables = Tables(spark, data_dir)
    return ledger.wallet_reconciliation(tables.wallets, tables.transactions)


def approx_busiest_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top sender and receiver wallets by payment count using fixed-size sketches."""
    return ledger.approx_busiest_wallets(Tables(spark, data_dir).transactions)
