"""Register and publish tables in the Spark catalog so they can be queried by name."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payment_insights.sources.locations import Location
from payment_insights.sources.outputs import claim_table_dir
from payment_insights.sources.schemas import STORED_TABLES
from payment_insights.sources.scratch import scratch_scope, stage
from payment_insights.sources.tables import Tables

_AS_OF_PROPERTY = "as_of"


def ensure_database(spark: SparkSession, name: str, database_dir: Location) -> None:
    """Create the database at `database_dir` if no database with that name exists."""
    escaped_path = str(database_dir).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION '{escaped_path}'", [name]
    )


def register_external_tables(tables: Tables, database: str) -> None:
    """Register the stored tables as external tables in `database`, using their declared schemas.

    No data is copied, and tables that are already registered are skipped.
    """
    catalog = tables.spark.catalog
    for spec in STORED_TABLES.values():
        if not catalog.tableExists(name := f"{database}.{spec.name}"):
            path = str(tables.locate(spec))
            catalog.createTable(
                name, path, "parquet", spec.schema, recursiveFileLookup="true"
            )


@scratch_scope()
def publish_named(rows: DataFrame, database: str, name: str, as_of: date) -> None:
    """Overwrite a catalog table once `rows` is materialized, and set its `as_of` property."""
    spark = rows.sparkSession
    table_name = f"{database}.{name}"
    table_dir = claim_table_dir(
        Location(spark, spark.catalog.getDatabase(database).locationUri) / name
    )
    if table_dir.exists():
        rows = stage(rows)
    rows.write.saveAsTable(table_name, "parquet", "overwrite", path=str(table_dir))
    spark.sql(
        f"ALTER TABLE IDENTIFIER(?) SET TBLPROPERTIES ('{_AS_OF_PROPERTY}' = '{as_of}')",
        [table_name],
    )


def get_as_of_date(spark: SparkSession, table_name: str) -> date | None:
    """Return the table's as-of date recorded by `publish_named`, or None if it isn't set."""
    properties = dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(?)", [table_name]).collect()
    )
    return (
        date.fromisoformat(properties[_AS_OF_PROPERTY])
        if _AS_OF_PROPERTY in properties
        else None
    )
