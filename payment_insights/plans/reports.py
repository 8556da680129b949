"""Nightly jobs that write the six standard reports to a directory or publish them to the catalog."""

from collections.abc import Callable
from datetime import date
from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from payment_insights.concurrency import run_concurrently
from payment_insights.functions.money import money_sum_or_zero
from payment_insights.functions.times import reporting_date
from payment_insights.operators.joins import union_all
from payment_insights.plans.corridors.jobs import payment_corridors
from payment_insights.plans.credit.affordability import unscorable
from payment_insights.plans.credit.scoring import loan_default_risk
from payment_insights.plans.engagement.jobs import engagement_metrics
from payment_insights.plans.fraud.jobs import impossible_travel, velocity_risk
from payment_insights.plans.loading.jobs import layout_table
from payment_insights.plans.revenue.jobs import customer_lifetime_value
from payment_insights.rules import REPORTING_DATE
from payment_insights.sources import named_tables
from payment_insights.sources.outputs import resolve_output_dir, publish, quarantine
from payment_insights.sources.schemas import LOANS, STORED_TABLES, TRANSACTIONS, WALLETS
from payment_insights.sources.scratch import scratch_scope
from payment_insights.sources.tables import CATALOG_PREFIX, Tables

# Maps each report to the column summed for its control total.
_CONTROL_COLUMNS = {
    "velocity_risk": "risk_score",
    "impossible_travel": "hours_between_transactions",
    "customer_lifetime_value": "total_customer_ltv",
    "loan_default_risk": "default_risk_score",
    "engagement_metrics": "daily_volume",
    "payment_corridors": "fx_revenue",
}
_UNSCORABLE_TABLE = "unscorable_loans"


@scratch_scope()
def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | str = REPORTING_DATE,
) -> DataFrame:
    """Write the six reports to `reports` and the lookup tables to `tables`.

    Returns each written report's row count and control total (the sum of one column) for
    reconciliation against other runs. Every table is fully overwritten, so reruns are idempotent.
    """
    builders = _get_report_builders(spark, data_dir, reporting_date(as_of))
    output = resolve_output_dir(spark, output_dir)
    quarantine(unscorable(Tables(spark, data_dir).loans), output, _UNSCORABLE_TABLE)

    def write_report(name: str) -> DataFrame:
        return publish(builders[name](), output / f"reports/{name}").agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            money_sum_or_zero(_CONTROL_COLUMNS[name]).alias("control_total"),
        )

    control_totals = run_concurrently(
        spark, (partial(write_report, name) for name in builders)
    )
    write_lookup_table = partial(layout_table, spark, data_dir, str(output / "tables"))
    run_concurrently(
        spark,
        (
            partial(write_lookup_table, spec.name)
            for spec in (TRANSACTIONS, WALLETS, LOANS)
        ),
    )
    return union_all(control_totals)


@scratch_scope()
def publish_catalog_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | str = REPORTING_DATE,
    database: str | None = None,
) -> DataFrame:
    """Publish the six reports as catalog tables, reading all sources through the catalog.

    If `data_dir` is `catalog:<database>`, sources are read from that database. If it is a directory,
    they are first registered as external tables in `<database>_sources`. Missing databases are
    created under `output_dir`, and the default database name is derived from both directories.
    Returns a summary of each source and report table, queried through the catalog.
    """
    report_date = reporting_date(as_of)
    output = resolve_output_dir(spark, output_dir)
    database = database or f"reports_{crc32(f'{data_dir} {output}'.encode()):08x}"
    source_db = str(data_dir).removeprefix(CATALOG_PREFIX)
    if not str(data_dir).startswith(CATALOG_PREFIX):
        source_db = f"{database}_sources"
        named_tables.ensure_database(spark, source_db, output / source_db)
        named_tables.register_external_tables(Tables(spark, data_dir), source_db)
    for name in STORED_TABLES:
        spark.catalog.refreshTable(f"{source_db}.{name}")

    builders = _get_report_builders(spark, CATALOG_PREFIX + source_db, report_date)
    builders[_UNSCORABLE_TABLE] = partial(
        unscorable, Tables(spark, CATALOG_PREFIX + source_db).loans
    )
    named_tables.ensure_database(spark, database, output / database)

    def publish_table(name: str) -> None:
        named_tables.publish_named(builders[name](), database, name, report_date)

    run_concurrently(spark, (partial(publish_table, name) for name in builders))
    summaries = [
        _summarize_table(spark, source_db, name, "source") for name in STORED_TABLES
    ]
    summaries += [
        _summarize_table(spark, database, name, "report") for name in _CONTROL_COLUMNS
    ]
    return union_all(summaries)


def _get_report_builders(
    spark: SparkSession, data_dir: str, as_of: date
) -> dict[str, Callable[[], DataFrame]]:
    tables = Tables(spark, data_dir)
    # Open every table up front to fail fast on a missing one, before anything is written.
    for spec in STORED_TABLES.values():
        tables.read(spec)
    scoring_inputs = tables.loans, tables.users, tables.wallets, tables.transactions
    return {
        "velocity_risk": partial(velocity_risk, spark, data_dir),
        "impossible_travel": partial(impossible_travel, spark, data_dir),
        "customer_lifetime_value": partial(
            customer_lifetime_value, spark, data_dir, as_of=as_of
        ),
        "loan_default_risk": partial(loan_default_risk, *scoring_inputs),
        "engagement_metrics": partial(engagement_metrics, spark, data_dir),
        "payment_corridors": partial(payment_corridors, spark, data_dir),
    }


def _summarize_table(
    spark: SparkSession, database: str, name: str, role: str
) -> DataFrame:
    qualified_name = f"{database}.{name}"
    agg_exprs = [count("*").alias("row_count")]
    if name in _CONTROL_COLUMNS:
        as_of = lit(named_tables.get_as_of_date(spark, qualified_name)).cast("date")
        agg_exprs += [
            money_sum_or_zero(_CONTROL_COLUMNS[name]).alias("control_total"),
            as_of.alias("as_of"),
        ]
    labels = lit(name).alias("table_name"), lit(role).alias("table_role")
    return spark.table(qualified_name).agg(*labels, *agg_exprs)
