"""Entry points for cross-border payments."""

from pyspark.sql import DataFrame, SparkSession

from payment_insights.plans.corridors import crossings, volumes
from payment_insights.sources.tables import Tables


def classify_cross_border(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify payments between customers as domestic or cross-border, and add FX revenue."""
    tables = Tables(spark, data_dir)
    return crossings.classify_cross_border(
        tables.transactions, tables.wallets, tables.users
    )


def corridor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cross-border payments by sender and receiver country."""
    return volumes.corridor_totals(classify_cross_border(spark, data_dir))


def payment_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment corridors by volume and report their FX revenue."""
    tables = Tables(spark, data_dir)
    return volumes.payment_corridors(tables.transactions, tables.wallets, tables.users)


def corridor_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume, growth and rank per corridor and currency."""
    return volumes.corridor_monthly_trends(classify_cross_border(spark, data_dir))


def corridor_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily net settlement amount per country pair and currency."""
    return volumes.corridor_net_flows(classify_cross_border(spark, data_dir))


def corridor_top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five senders by volume in each corridor."""
    return volumes.corridor_top_senders(classify_cross_border(spark, data_dir))


def approx_corridor_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate payment amount percentiles per corridor and currency."""
    return volumes.approx_corridor_percentiles(classify_cross_border(spark, data_dir))
