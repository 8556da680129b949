"""Output tables, stored as plain Parquet directories for portability and overwritten on rerun.

Writes use Spark's overwrite mode and only replace tables created by this library. Ownership is
tracked by a marker file next to each table; non-empty directories without one are rejected.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from payment_insights.sources.locations import Location
from payment_insights.sources.scratch import scratch_scope, stage, new_scratch_path

_log = logging.getLogger(__name__)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> Location:
    """Where a job writes: `output_dir`, or else a new folder under `spark.checkpoint.dir`."""
    if output_dir:
        return Location(spark, output_dir)
    fallback_dir = new_scratch_path(spark, "output")
    _log.warning("No output folder was given, so the job writes to %s", fallback_dir)
    return fallback_dir


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(null_columns).limit(0)


def claim_table_dir(table: Location) -> Location:
    """Mark a directory as owned by this library, raising if it is unmarked and non-empty."""
    if not _owner_marker_path(table).exists():
        if not table.is_empty():
            raise FileExistsError(
                f"{table} holds files that no job of this library wrote"
            )
        _owner_marker_path(table).write_text("")
    return table


def is_write_incomplete(table: Location) -> bool:
    """Return whether a write to this table is still in progress or was interrupted."""
    return _owner_marker_path(table).exists() and not (table / "_SUCCESS").exists()


def write_table(
    rows: DataFrame, table: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table with `rows`, without repartitioning, and read it back."""
    path = str(claim_table_dir(table))
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, "overwrite", list(partition_by))
    if not table.names():
        # An empty DataFrame produces no partitions, so write an empty file to preserve the schema.
        create_empty_table(table.spark, rows.schema).write.parquet(path, "append")
    return table.spark.read.schema(rows.schema).parquet(path).select(rows.columns)


@scratch_scope()
def publish(rows: DataFrame, table: Location) -> DataFrame:
    """Like `write_table`, but materialize `rows` before overwriting an existing table.

    This makes it safe for `rows` to be derived from the table being overwritten.
    """
    return write_table(stage(rows) if claim_table_dir(table).exists() else rows, table)


def quarantine(rows: DataFrame, output_dir: Location, name: str) -> None:
    """Write rejected rows to a quarantine table for inspection and correction."""
    write_table(rows, output_dir / f"quarantine/{name}")


def _owner_marker_path(table: Location) -> Location:
    return table.parent / f"_{table.name}.owner"
