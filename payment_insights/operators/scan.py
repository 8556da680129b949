"""Skew-tolerant running aggregates and lag/lead per key.

A scan returns the same result as a window function. It splits hot keys into slices, aggregates each
slice to one summary row, and derives each slice's carry value from those summaries. The rows
themselves are shuffled once, by key and slice.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from payment_insights.operators.slices import IS_HOT_KEY, SLICE, Slices
from payment_insights.operators.task_sizes import TASK_ROWS, repartition_by_key

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_GLOBAL_KEY = "_whole_table"


class Measure(ABC):
    """A window function that can be computed per slice and merged across a key's slices."""

    def __init__(self, value: Column | str):
        self.value = col(value) if isinstance(value, str) else value

    @abstractmethod
    def within(self, rows: WindowSpec) -> Column:
        """Compute the measure within one window partition, ignoring the key's other slices."""

    @abstractmethod
    def summarize(self, sort_key: Column) -> Column:
        """Aggregate a slice to the summary that other slices need."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry value from its key's slice summaries."""

    def merge(self, local_value: Column, carry_value: Column) -> Column:
        """Combine the slice-local and carry values. `carry_value` is null for an unsliced key."""
        return coalesce(local_value, carry_value)


class RunningSum(Measure):
    """The sum of the values up to and including the current row."""

    def within(self, rows):
        return F.sum(self.value).over(rows.rowsBetween(*_RUNNING_FRAME))

    def summarize(self, sort_key):
        return F.sum(self.value)

    def carry(self, summary, slice_window):
        return F.sum(summary).over(slice_window.rowsBetween(*_PRECEDING_FRAME))

    def merge(self, local_value, carry_value):
        return coalesce(local_value + carry_value, local_value, carry_value)


class RowNumber(RunningSum):
    """The 1-based row number, as a 64-bit integer."""

    def __init__(self):
        super().__init__(lit(1))


class RunningMin(Measure):
    """The minimum value up to and including the current row."""

    def within(self, rows):
        return F.min(self.value).over(rows.rowsBetween(*_RUNNING_FRAME))

    def summarize(self, sort_key):
        return F.min(self.value)

    def carry(self, summary, slice_window):
        return F.min(summary).over(slice_window.rowsBetween(*_PRECEDING_FRAME))

    def merge(self, local_value, carry_value):
        return least(local_value, carry_value)


class Total(Measure):
    """The sum of the values over all rows of the key."""

    def within(self, rows):
        return F.sum(self.value).over(rows.rowsBetween(*_UNBOUNDED_FRAME))

    def summarize(self, sort_key):
        return F.sum(self.value)

    def carry(self, summary, slice_window):
        return F.sum(summary).over(slice_window.rowsBetween(*_UNBOUNDED_FRAME))

    def merge(self, local_value, carry_value):
        return coalesce(carry_value, local_value)


class LastNonNull(Measure):
    """The last non-null value up to and including the current row (forward fill)."""

    def within(self, rows):
        return last(self.value, ignorenulls=True).over(
            rows.rowsBetween(*_RUNNING_FRAME)
        )

    def summarize(self, sort_key):
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def carry(self, summary, slice_window):
        return last(summary, ignorenulls=True).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        )


class Previous(Measure):
    """The given columns of the previous row, as a struct; null on the key's first row."""

    def __init__(self, *columns: str):
        super().__init__(struct(*columns))

    def within(self, rows):
        return lag(self.value).over(rows)

    def summarize(self, sort_key):
        return max_by(self.value, sort_key)

    def carry(self, summary, slice_window):
        return lag(summary).over(slice_window)


class Next(Measure):
    """The given columns of the next row, as a struct; null on the key's last row."""

    def __init__(self, *columns: str):
        super().__init__(struct(*columns))

    def within(self, rows):
        return lead(self.value).over(rows)

    def summarize(self, sort_key):
        return min_by(self.value, sort_key)

    def carry(self, summary, slice_window):
        return lead(summary).over(slice_window)


Step = Mapping[str, Measure]


def scan(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], *steps: Step
) -> DataFrame:
    """Add measures computed over each key's rows, in ascending `order` with nulls first.

    Each step maps new column names to measures, and may use the columns of earlier steps.
    `order` must be unique within a key. Without keys, the scan covers the whole table. The input
    is evaluated more than once, so stage expensive aggregates first.
    """
    order_cols = [
        term if isinstance(term, str) else f"_order_{i}" for i, term in enumerate(order)
    ]
    temp_cols = {
        name: term for name, term in zip(order_cols, order) if not isinstance(term, str)
    }
    if not keys:
        keys, temp_cols[_GLOBAL_KEY] = [_GLOBAL_KEY], lit(0)
    rows = rows.withColumns(temp_cols)
    slices = Slices.find(rows, keys, order_cols)
    if slices is None:
        return _scan_unsliced(rows, keys, order_cols, steps).drop(*temp_cols)
    return scan_slices(rows, slices, steps).drop(*temp_cols)


def _scan_unsliced(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    steps: Sequence[Step],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    for step in steps:
        rows = rows.withColumns(
            {name: measure.within(window) for name, measure in step.items()}
        )
    return rows


def scan_slices(rows: DataFrame, slices: Slices, steps: Sequence[Step]) -> DataFrame:
    """Run `scan` with precomputed slice boundaries."""
    rows = slices.assign(rows)
    hot_rows = rows.filter(slices.may_be_busy & col(IS_HOT_KEY))
    # Spark drops a constant window key, so repartitioning by it would cause a second shuffle.
    partition_cols = [name for name in (*slices.keys, SLICE) if name != _GLOBAL_KEY]
    num_tasks = slices.estimated_rows / TASK_ROWS
    # After a join on the key, Spark would skip the shuffle and keep its slices in one partition.
    rows = repartition_by_key(rows, partition_cols, num_tasks)
    for step in steps:
        carries = _compute_carries(hot_rows, slices, step)
        rows = _apply_step(rows, slices, step, carries)
        if step is not steps[-1]:
            hot_rows = repartition_by_key(hot_rows, partition_cols, num_tasks)
            hot_rows = _apply_step(hot_rows, slices, step, carries)
    return rows.drop(SLICE, IS_HOT_KEY)


def _compute_carries(hot_rows: DataFrame, slices: Slices, step: Step) -> DataFrame:
    """Compute one row of carry values per slice. The boundary count limits the result size."""
    # Grouping by a struct prevents reuse of a join's partitioning, so its partitions can be split.
    summaries = (
        hot_rows.groupBy(struct(*slices.keys, SLICE).alias("_group"))
        .agg(
            *(
                measure.summarize(slices.position).alias(name)
                for name, measure in step.items()
            )
        )
        .select("_group.*", *step)
    )
    slice_window = Window.partitionBy(*slices.keys).orderBy(SLICE)
    return summaries.select(
        *slices.keys,
        SLICE,
        *(
            step[name].carry(col(name), slice_window).alias(f"_carried_{name}")
            for name in step
        ),
    )


def _apply_step(
    rows: DataFrame, slices: Slices, step: Step, carries: DataFrame
) -> DataFrame:
    rows = _scan_unsliced(rows, [*slices.keys, SLICE], slices.order, [step])

    def merge_carry(name: str) -> Column:
        value = step[name].merge(col(name), col(f"_carried_{name}"))
        return value.cast(rows.schema[name].dataType).alias(name)

    with_carries = slices.attach(rows, carries)
    return with_carries.select(
        [merge_carry(name) if name in step else name for name in rows.columns]
    )
