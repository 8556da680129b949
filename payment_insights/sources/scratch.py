"""Intermediate results, written to the shared folder that `spark.checkpoint.dir` names.

A staged result cuts the lineage, survives the loss of any executor, and gives the optimizer a
true size to choose joins by. It is removed when the application ends, or earlier with `release`
or `scratch_scope`.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from payment_insights.sources.locations import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staged_dirs: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_dirs_created_in_scope: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="payment-insights-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the checkpoint directory."""
    return Location(spark, f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all data staged within this context on exit.

    Any result needed afterwards must be written to an output table before the context exits.
    """
    scope_dirs: list[Location] = []
    token = _dirs_created_in_scope.set(scope_dirs)
    try:
        yield
    finally:
        _dirs_created_in_scope.reset(token)
        for staging_dir in scope_dirs:
            staging_dir.remove()


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files as each query completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
        elif previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def stage(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Materialize `rows` to scratch storage and read it back, using `session` if provided."""
    return _read_staged(_write(rows), rows, session or rows.sparkSession)


def stage_sequentially(
    rows: DataFrame, transforms: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `transforms` in order, staging each result and then deleting earlier intermediates."""
    for index, transform in enumerate(transforms):
        with scratch_scope():
            result = transform(rows)
            staging_dir = _write(result)
        if index:
            delete_staged(rows)
        rows = _read_staged(staging_dir, result, result.sparkSession)
    return rows


def delete_staged(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `stage`. They must not be read again."""
    for staged_df in staged_dfs:
        _staged_dirs.pop(staged_df).remove()


def stage_and_aggregate(rows: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Stage `rows` and return the staged DataFrame with the value of `agg_expr` over it."""
    staged_df = stage(rows)
    return staged_df, staged_df.agg(agg_expr).first()[0]


def stage_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage `rows` and return the result with its row count. Counting scans no column data."""
    return stage_and_aggregate(rows, count("*"))


def _write(rows: DataFrame) -> Location:
    staging_dir = new_scratch_path(rows.sparkSession, "scratch")
    with discarding_shuffles(rows.sparkSession):
        rows.write.parquet(str(staging_dir))
    return staging_dir


def _read_staged(
    staging_dir: Location, rows: DataFrame, spark: SparkSession
) -> DataFrame:
    scope_dirs = _dirs_created_in_scope.get()
    if scope_dirs is None:
        staging_dir.remove_on_exit()
    else:
        scope_dirs.append(staging_dir)
    staged_df = spark.read.schema(rows.schema).parquet(str(staging_dir))
    _staged_dirs[staged_df] = staging_dir
    return staged_df
