"""Range sums over a time window around each row, computed in linear time.

Spark recomputes a sliding frame whenever it moves, which is quadratic in a burst of payments.
Here a range sum is the difference of two running totals. For a hot key, each value instead emits
add and subtract events into a single running total, which is scanned in slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from payment_insights.functions.bands import first_match
from payment_insights.operators.joins import null_safe_join, union_all
from payment_insights.operators.scan import RunningSum, Total, scan_slices
from payment_insights.operators.slices import Slices

_AT = "_at"
_DELAY = "_delay"
_IS_READING = "_is_reading"
_IS_PROBE = "_is_probe"
_ROW = "_row"
_ROW_ID = "_row_id"


@dataclass(frozen=True)
class RangeSum:
    """The sum of `value` over the key's rows from `start` through `end`, or 0 if there are none.

    Both bounds are inclusive offsets from the current row's time, and include ties. None means
    unbounded.
    """

    value: Column
    start: int | None
    end: int | None

    def changes(self) -> dict[int, Column]:
        """Return the deltas for a value entering and leaving other rows' frames, by time offset."""
        entry_delta = {} if self.end is None else {-self.end: self.value}
        exit_delta = {} if self.start is None else {1 - self.start: -self.value}
        return entry_delta | exit_delta


def range_count(start: int | None, end: int | None, of: str | None = None) -> RangeSum:
    """Count the rows in the range, or only those where column `of` is not null."""
    return RangeSum(col(of).isNotNull().cast("int") if of else lit(1), start, end)


def range_sums(
    rows: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    sums: Mapping[str, RangeSum],
    row_id: str = "transaction_id",
) -> DataFrame:
    """Add a column for each entry in `sums`. `event_time` must be a non-null integer.

    `row_id` uniquely identifies rows, so a hot key can be split within a single timestamp.
    """
    rows = rows.withColumn(_AT, event_time.cast("long"))
    events = _events(rows, keys, sums, row_id)
    slices = Slices.find(events, keys, [_AT, _IS_READING, _ROW_ID], _ROW_ID)
    if slices is None:
        return _range_sums_from_running_totals(rows, keys, sums).drop(_AT)
    cold_rows = _range_sums_from_running_totals(slices.quiet(rows), keys, sums).drop(
        _AT
    )
    hot_rows = _range_sums_from_events(slices.busy(events), slices, sums)
    casts = {name: col(name).cast(cold_rows.schema[name].dataType) for name in sums}
    return cold_rows.unionByName(hot_rows.withColumns(casts))


def look_up_daily_sums(
    probes: DataFrame,
    values: DataFrame,
    keys: Sequence[str],
    day: str,
    sums: Mapping[str, RangeSum],
) -> DataFrame:
    """Add range sums over `values` to each probe row, without a range join.

    Both tables have the `keys` columns and an integer `day` column. They are pre-aggregated to one
    row per key and day, so window partitions are bounded by the day count and need no slicing.
    """
    probe_keys = probes.select(*keys, day, lit(True).alias(_IS_PROBE))
    daily = (
        union_all([probe_keys, values])
        .groupBy(*keys, col(day).cast("long").alias(_AT))
        .agg(
            bool_or(_IS_PROBE).alias(_IS_PROBE),
            *(F.sum(spec.value).alias(name) for name, spec in sums.items()),
        )
    )
    daily_sums = {name: replace(spec, value=col(name)) for name, spec in sums.items()}
    lookup = _range_sums_from_running_totals(daily, keys, daily_sums).filter(_IS_PROBE)
    return null_safe_join(
        probes, lookup.select(*keys, col(_AT).alias(day), *sums), [*keys, day]
    )


def _range_sums_from_running_totals(
    rows: DataFrame, keys: Sequence[str], sums: Mapping[str, RangeSum]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(_AT)

    def sum_through(value: Column, offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum(value).over(frame), lit(0))

    def sum_over_range(spec: RangeSum) -> Column:
        total = sum_through(
            spec.value, Window.unboundedFollowing if spec.end is None else spec.end
        )
        return (
            total
            if spec.start is None
            else total - sum_through(spec.value, spec.start - 1)
        )

    return rows.withColumns({name: sum_over_range(spec) for name, spec in sums.items()})


def _delays(sums: Mapping[str, RangeSum]) -> list[int]:
    return sorted({delay for spec in sums.values() for delay in spec.changes()})


def _events(
    rows: DataFrame, keys: Sequence[str], sums: Mapping[str, RangeSum], row_id: str
) -> DataFrame:
    """Explode each row into a read event holding the full row, plus its narrow delta events."""
    delays = array(*(lit(delay).cast("long") for delay in [None, *_delays(sums)]))
    is_read_event = col(_DELAY).isNull()
    payload_cols = [name for name in rows.columns if name != _AT]

    def build_weight(spec: RangeSum) -> Column:
        cases = [
            (col(_DELAY) == delay, delta) for delay, delta in spec.changes().items()
        ]
        return first_match([(is_read_event, spec.value), *cases])

    return rows.withColumn(_DELAY, explode(delays)).select(
        *keys,
        (col(_AT) + zeroifnull(_DELAY)).alias(_AT),
        is_read_event.alias(_IS_READING),
        col(row_id).alias(_ROW_ID),
        when(is_read_event, struct(*payload_cols)).alias(_ROW),
        *(build_weight(spec).alias(f"_weight_{name}") for name, spec in sums.items()),
    )


def _range_sums_from_events(
    events: DataFrame, slices: Slices, sums: Mapping[str, RangeSum]
) -> DataFrame:
    is_read_event = col(_IS_READING)
    measures, result_cols = {}, []
    for name, spec in sums.items():
        weight = col(f"_weight_{name}")
        terms = {}
        if spec.end is None:
            terms[f"_initial_{name}"] = Total(when(is_read_event, weight))
        if spec.changes():
            terms[f"_changed_{name}"] = RunningSum(when(~is_read_event, weight))
        measures.update(terms)
        result_cols.append(sum(zeroifnull(term) for term in terms).alias(name))
    return (
        scan_slices(events, slices, [measures])
        .filter(is_read_event)
        .select(f"{_ROW}.*", *result_cols)
    )
