"""Entry points for loading, auditing and table layout.

Inputs are never modified. Tables are written under their own names in `output_dir`, which can then
serve as another job's `data_dir`. Rejected lines are written as is to its `quarantine` directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from payment_insights.concurrency import run_concurrently
from payment_insights.operators.joins import union_all
from payment_insights.plans.loading import audits, imports
from payment_insights.plans.loading.layout import write_clustered
from payment_insights.sources.locations import Location
from payment_insights.sources.outputs import resolve_output_dir, publish, quarantine
from payment_insights.sources.schemas import (
    LOANS,
    STORED_TABLES,
    TRANSACTIONS,
    USERS,
    WALLETS,
    TableSpec,
)
from payment_insights.sources.scratch import scratch_scope, stage
from payment_insights.sources.tables import Tables, conform_table


def load_table(spark: SparkSession, data_dir: str, name: str = USERS.name) -> DataFrame:
    """Read a table and conform it to its declared schema, regardless of the files' schema."""
    spec = STORED_TABLES[name]
    return conform_table(Tables(spark, data_dir).read_as_stored(spec), spec)


def _conform_import(
    tables: Tables, spec: TableSpec, output_dir: str | None
) -> DataFrame:
    validated = imports.validate_lines(tables.read(spec.imported), spec)
    is_valid = col("verdict").isNull()
    quarantine(
        validated.filter(~is_valid),
        resolve_output_dir(tables.spark, output_dir),
        spec.import_name,
    )
    return validated.filter(is_valid).select("line_id", *imports.parse_columns(spec))


def conform_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return valid user import lines as typed rows. A blank `is_active` defaults to true."""
    return _conform_import(Tables(spark, data_dir), USERS, output_dir)


def conform_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return valid transaction import lines as typed rows, with exact amounts and timestamps."""
    return _conform_import(Tables(spark, data_dir), TRANSACTIONS, output_dir)


def _load_import(
    tables: Tables, spec: TableSpec, parents: dict[str, DataFrame], output: Location
) -> tuple[DataFrame, DataFrame]:
    """Return an import's classified lines and the merged table, quarantining unmerged lines."""
    target = tables.read(spec)
    classified = stage(
        imports.classify_lines(tables.read(spec.imported), spec, target, parents)
    )
    quarantine(classified.filter(~imports.is_accepted()), output, spec.import_name)
    return classified, imports.upsert_lines(target, classified, spec)


def upsert_loan_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid import line per loan, then write and return the loans table.

    The table is written with its declared schema. Only the returned DataFrame includes `origin`.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_dir(spark, output_dir)
    _, merged = _load_import(tables, LOANS, {USERS.name: tables.users}, output)
    changes = stage(merged.filter(col("origin") != "kept").select(LOANS.key, "origin"))
    published = publish(merged.select(LOANS.columns), output / LOANS.name)
    return published.join(changes, LOANS.key, "left").fillna({"origin": "kept"})


@scratch_scope()
def load_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all five imports into their tables, parents first, and return each line's verdict.

    Foreign keys are validated against the merged parent tables, so rejecting a user cascades to
    their new wallets, and in turn to those wallets' transactions and flags.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_dir(spark, output_dir)
    loaded_tables, verdicts = {}, []
    for name, spec in STORED_TABLES.items():
        classified, merged = _load_import(tables, spec, loaded_tables, output)
        loaded_tables[name] = publish(merged.select(spec.columns), output / name)
        verdicts.append(classified.select(lit(name), "line_id", spec.key, "verdict"))
    columns = ("table_name", "line_id", "row_key", "verdict")
    return publish(
        union_all(df.toDF(*columns) for df in verdicts), output / "load_verdicts"
    )


def _load_tables_and_imports(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    tables = Tables(spark, data_dir)
    specs = [
        spec for stored in STORED_TABLES.values() for spec in (stored, stored.imported)
    ]
    return {spec.name: tables.read(spec) for spec in specs}


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate primary keys in each table and import."""
    return audits.audit_primary_keys(_load_tables_and_imports(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that reference a missing parent in each table and import."""
    return audits.audit_foreign_keys(_load_tables_and_imports(spark, data_dir))


def audit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count length violations, unknown enum values and zero divisors in each table and import."""
    return audits.audit_values(_load_tables_and_imports(spark, data_dir))


def layout_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = LOANS.name,
) -> DataFrame:
    """Write a table clustered by its common lookup columns and read it back."""
    spec = STORED_TABLES[name]
    output = resolve_output_dir(spark, output_dir)
    return write_clustered(Tables(spark, data_dir).read(spec), spec, output).select(
        spec.columns
    )


def layout_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write transactions in a layout optimized for time range queries by sender or status."""
    return layout_table(spark, data_dir, output_dir, TRANSACTIONS.name)


def layout_wallets_and_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write wallets and loans clustered by user, and return their union in a common schema."""
    columns_by_table = {
        WALLETS.name: (
            "wallet_id",
            "user_id",
            "wallet_type",
            "balance",
            "created_date",
        ),
        LOANS.name: (
            "loan_id",
            "user_id",
            "loan_status",
            "loan_amount",
            "application_date",
        ),
    }
    output = str(resolve_output_dir(spark, output_dir))
    written = run_concurrently(
        spark,
        (
            partial(layout_table, spark, data_dir, output, name)
            for name in columns_by_table
        ),
    )
    columns = ("table_name", "row_key", "user_id", "kind", "amount", "start_date")
    return union_all(
        df.select(lit(name), *columns_by_table[name]).toDF(*columns)
        for name, df in zip(columns_by_table, written)
    )
