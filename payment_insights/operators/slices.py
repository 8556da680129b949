"""Mitigate data skew by splitting the ordered rows of hot keys into slices for parallel tasks.

A window function processes each key in one task, and adaptive execution cannot split it. Slicing
by calendar day would not help a payout wallet that sends a million payments at one timestamp, so
slice boundaries are sampled from the data, as in range partitioning. They only affect how work is
distributed: every row is processed, and any boundaries give the same result.

A row's slice is a deterministic function of its values, so rows need not be materialized before
slicing, and a retried task assigns the same slices.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from payment_insights.operators.joins import null_safe_join
from payment_insights.operators.task_sizes import (
    repartition_by_key,
    uniform_hash,
    estimate_task_count,
)
from payment_insights.sources.scratch import stage

MIN_SLICE_SETTING = "spark.paymentInsights.minSliceRows"

_MIN_SLICE_ROWS = 5_000
_SLICES_PER_PARTITION = 16
_MAX_SLICES = 65_536
_CANDIDATES_PER_CUT = 12
# Every step of a chain may keep its own sorted copy of a task's rows.
_CHAIN_TASK_ROWS = 150_000

SLICE = "_slice"
IS_HOT_KEY = "_is_busy"
_CUTS = "_cuts"
_RANDOM_VALUE = "_draw"
_POSITION = "_position"
_ROWS_BELOW = "_rows_below"
_TURN = "_turn"


@dataclass(frozen=True)
class _ChainContext:
    """Key skew information that `apply_per_key` passes to the steps it is planning."""

    quiet_keys: frozenset[str] | None = None
    all_busy: bool = False


_chain_context: ContextVar[_ChainContext] = ContextVar("chain", default=_ChainContext())


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key is not worth splitting."""
    return int(spark.conf.get(MIN_SLICE_SETTING, str(_MIN_SLICE_ROWS)))


@dataclass(frozen=True)
class Slices:
    """The slice boundaries of each hot key, at most `_MAX_SLICES` in total.

    `may_be_busy` is a predicate that all hot-key rows satisfy. Unlike a join, it can be pushed down
    to the source. `estimated_rows` is the estimated row count across all keys.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame
    most_cuts: int
    may_be_busy: Column
    estimated_rows: float

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_id: str | None = None,
    ) -> "Slices | None":
        """Compute boundaries for keys larger than one slice, or return None if there are none.

        Rows are sampled by a hash of `row_id`, falling back to the `order` columns. Spark pushes
        that filter down to the source, so upstream joins only process the sample.
        """
        spark = rows.sparkSession
        cold_keys = _chain_context.get().quiet_keys
        if cold_keys is not None and cold_keys.issubset(keys):
            return None
        sample_hash = uniform_hash([row_id] if row_id else order).alias(_RANDOM_VALUE)
        stride = min(_CANDIDATES_PER_CUT, min_slice_rows(spark))
        candidates = _sample(
            rows.select(*keys, struct(*order).alias(_POSITION), sample_hash), stride
        )
        sorted_positions = sort_array(collect_list(_POSITION))
        evenly_spaced = F.filter(
            sorted_positions, lambda _, index: (index > 0) & (index % stride == 0)
        )
        sums = [F.sum(name).alias(name) for name in (_ROWS_BELOW, _RANDOM_VALUE)]
        boundaries = candidates.groupBy(*keys).agg(evenly_spaced.alias(_CUTS), *sums)
        hot_keys = boundaries.filter(size(_CUTS) > 0).toArrow()
        if not len(hot_keys):
            return None
        max_boundaries = pc.max(pc.list_value_length(hot_keys[_CUTS])).as_py()
        # Hashes are uniform, so each one approximates the fraction of rows with a lower hash.
        estimated_rows = (
            pc.sum(hot_keys[_ROWS_BELOW]).as_py()
            / pc.sum(hot_keys[_RANDOM_VALUE]).as_py()
        )
        boundaries = spark.createDataFrame(hot_keys, boundaries.schema).select(
            *keys, _CUTS
        )
        return cls(
            keys,
            order,
            boundaries,
            max_boundaries,
            _id_filter(keys[0], hot_keys[keys[0]]),
            estimated_rows,
        )

    @property
    def position(self) -> Column:
        """The sort key that orders rows within a key, as a struct."""
        return struct(*self.order)

    def busy(self, rows: DataFrame) -> DataFrame:
        """Return the rows of hot (sliced) keys."""
        prefiltered = rows.filter(self.may_be_busy)
        return null_safe_join(prefiltered, broadcast(self.cuts), self.keys, "left_semi")

    def quiet(self, rows: DataFrame) -> DataFrame:
        """Return the rows of cold (unsliced) keys."""
        return null_safe_join(rows, broadcast(self.cuts), self.keys, "left_anti")

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the `IS_HOT_KEY` flag and the row's `SLICE` index within its key."""
        with_boundaries = null_safe_join(
            rows, broadcast(self.cuts), self.keys, "left"
        ).withColumns({IS_HOT_KEY: col(_CUTS).isNotNull(), _POSITION: self.position})
        with_slice = bucketize(
            with_boundaries, col(_POSITION), col(_CUTS), self.most_cuts, SLICE
        )
        return with_slice.drop(_CUTS, _POSITION)

    def attach(self, rows: DataFrame, per_slice: DataFrame) -> DataFrame:
        """Broadcast-join assigned rows to a per-slice table. The boundary count limits its size."""
        if _chain_context.get().all_busy:
            # Truncate the lineage, or each step's plan would contain all earlier steps twice.
            per_slice = rows.sparkSession.createDataFrame(
                per_slice.toArrow(), per_slice.schema
            )
        return null_safe_join(rows, broadcast(per_slice), [*self.keys, SLICE], "left")


def apply_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    row_id: str = "transaction_id",
) -> DataFrame:
    """Apply `transform`, a chain of scans and range sums that each operate within one key.

    Run separately, each step would sample and shuffle all rows. Here cold keys are shuffled once
    for the whole chain. Only hot-key rows are staged, also once, and then sliced.
    """
    slices = Slices.find(rows, keys, [row_id])
    cold_rows = slices.quiet(rows) if slices else rows
    with _use_chain_context(_ChainContext(quiet_keys=frozenset(keys))):
        cold_rows = transform(
            repartition_by_key(
                cold_rows,
                keys,
                estimate_task_count(cold_rows, row_id, _CHAIN_TASK_ROWS),
            )
        )
    if slices is None:
        return cold_rows
    hot_rows = stage(slices.busy(rows))
    with _use_chain_context(_ChainContext(all_busy=True)):
        return cold_rows.unionByName(transform(hot_rows))


def _sample(hashed_rows: DataFrame, samples_per_slice: int) -> DataFrame:
    """Sample about `samples_per_slice` rows per slice in one pass, without knowing the table size.

    The initial sampling rate suits the minimum slice size. Samples are hashed into buckets, each of
    which keeps only its lowest `_RANDOM_VALUE` rows. This downsamples uniformly as the table grows,
    so slices grow in size but not in number. A row's rank in its bucket gives `_ROWS_BELOW`, the
    estimated number of table rows with a lower `_RANDOM_VALUE`.
    """
    spark = hashed_rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(num_partitions, _MAX_SLICES // _SLICES_PER_PARTITION)
    bucket_window = Window.partitionBy(
        pmod(F.hash(*hashed_rows.columns), lit(num_buckets))
    ).orderBy(_RANDOM_VALUE)
    return (
        hashed_rows.filter(
            col(_RANDOM_VALUE) <= samples_per_slice / min_slice_rows(spark)
        )
        .withColumn(_TURN, row_number().over(bucket_window))
        .filter(col(_TURN) <= samples_per_slice * _SLICES_PER_PARTITION)
        .withColumn(_ROWS_BELOW, (col(_TURN) - 1) * num_buckets)
    )


def _id_filter(column: str, values: pa.ChunkedArray) -> Column:
    """Build a null-safe IN predicate for an int64 ID column; always true for other types."""
    if not pa.types.is_int64(values.type):
        return lit(True)
    in_values = col(column).isin(values.drop_null().unique().to_pylist())
    return in_values | col(column).isNull() if values.null_count else in_values


@contextmanager
def _use_chain_context(chain: _ChainContext) -> Iterator[None]:
    token = _chain_context.set(chain)
    try:
        yield
    finally:
        _chain_context.reset(token)


def bucketize(
    rows: DataFrame, value: Column, boundaries: Column, max_boundaries: int, name: str
) -> DataFrame:
    """Add a bucket index: the number of elements in sorted `boundaries` that are at most `value`.

    The binary search is unrolled because a higher-order function would fall back from code
    generation and copy the whole array into every row.
    """
    rows = rows.withColumn(name, lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        next_index = col(name) + 2**power
        meets_boundary = get(boundaries, next_index - 1) <= value
        rows = rows.withColumn(
            name, when(meets_boundary, next_index).otherwise(col(name))
        )
    # For a filter or join on the index, the optimizer would inline the steps into each other,
    # tripling the expression size at every step. The generator acts as an optimization barrier.
    return rows.withColumn(name, explode(array(name)))
