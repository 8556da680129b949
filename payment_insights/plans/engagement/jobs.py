"""Entry points for engagement jobs."""

from pyspark.sql import DataFrame, SparkSession

from payment_insights.plans.engagement import active_users, retention
from payment_insights.plans.engagement.refresh import DailyActivityTable
from payment_insights.plans.payments.senders import completed_payments
from payment_insights.sources.outputs import resolve_output_dir, publish
from payment_insights.sources.tables import Tables


def _load_completed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return completed_payments(tables.transactions, tables.wallets)


def engagement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and monthly active users, stickiness, volume per user and weekly growth."""
    tables = Tables(spark, data_dir)
    return active_users.engagement_metrics(tables.transactions, tables.wallets)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active users, transactions and volume by day."""
    return active_users.daily_active_users(_load_completed_payments(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users for each calendar month."""
    return active_users.monthly_active_users(_load_completed_payments(spark, data_dir))


def engagement_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 1-, 7- and 30-day active user counts for every calendar day."""
    return active_users.engagement_calendar(_load_completed_payments(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first payment month."""
    return retention.retention_cohorts(_load_completed_payments(spark, data_dir))


def monthly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned users for each month."""
    return retention.monthly_growth_accounting(
        _load_completed_payments(spark, data_dir)
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily user sketches and use them to estimate daily, weekly and monthly active users."""
    sketches = active_users.daily_user_sketches(
        _load_completed_payments(spark, data_dir)
    )
    stored_sketches = publish(
        sketches, resolve_output_dir(spark, output_dir) / "daily_user_sketches"
    )
    return active_users.approx_active_users(stored_sketches)


def refresh_daily_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Incrementally refresh the `daily_activity` table from the change feed and return it.

    The first run builds the table. Set `rebuild` if the base transactions have changed.
    """
    tables = Tables(spark, data_dir)
    location = resolve_output_dir(spark, output_dir) / "daily_activity"
    activity_table = DailyActivityTable(location, tables.transactions, tables.wallets)
    if rebuild or not activity_table.exists():
        activity_table.build()
    activity_table.apply_feed(tables.feed)
    return activity_table.read()
