"""Repartitioning that scales the task count, rather than the task size, as a table grows.

Adaptive execution sizes tasks by compressed bytes, a poor proxy for the memory needed to sort their
rows. Here tasks are sized by row count. Sampling is only used to estimate that count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

# Target row count for a task that sorts its input once.
TASK_ROWS = 500_000
SAMPLES_PER_TASK = 300


def uniform_hash(columns: Sequence[str]) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value between 0 and 1."""
    return shiftrightunsigned(xxhash64(*columns), 1) / float(2**63)


def task_sample(rows: DataFrame, row_id: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Sample about `SAMPLES_PER_TASK` of every `task_rows` rows."""
    return rows.filter(uniform_hash([row_id]) < SAMPLES_PER_TASK / task_rows)


def estimate_task_count(
    rows: DataFrame, row_id: str, task_rows: int = TASK_ROWS
) -> float:
    """Estimate the number of tasks needed at `task_rows` rows per task."""
    return task_sample(rows, row_id, task_rows).count() / SAMPLES_PER_TASK


def repartition_by_key(
    rows: DataFrame, keys: Sequence[str], num_tasks: float
) -> DataFrame:
    """Repartition by key into at least `num_tasks` partitions.

    If the rows fit in one task, Spark chooses the partition count.
    """
    if num_tasks <= 1:
        return rows.repartition(*keys)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(num_tasks), parallelism), *keys)
