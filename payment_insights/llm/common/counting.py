"""Frequency counts over billions of corpus values, such as words or byte sequences."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payment_insights.llm.common.arrays import byte_lengths, chunk_slices

_CHUNK_BYTES = 2 * 1024**2
_MAX_BUFFER_BYTES = 24 * 1024**2


def count_values(
    docs: DataFrame, extract_values: Callable[[pa.Array], pa.Array], value_type: str
) -> DataFrame:
    """Return the exact `count` of each `value` that `extract_values` finds in the `text` column.

    Tasks pre-aggregate in bounded memory, which greatly reduces the rows passed back to Spark.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for chunk in chunk_slices(byte_lengths(batch["text"]), _CHUNK_BYTES):
                buffer.append(_value_counts(extract_values(batch["text"][chunk])))
                if sum(counts.nbytes for counts in buffer) > _MAX_BUFFER_BYTES:
                    yield from _merge_counts(buffer)
                    buffer = []
        if buffer:
            yield from _merge_counts(buffer)

    partial = docs.select("text").mapInArrow(
        count_partition, f"value {value_type}, count_sum long"
    )
    return partial.groupBy("value").agg(F.sum("count_sum").alias("count"))


def _value_counts(values: pa.Array) -> pa.RecordBatch:
    """Count each value. Integers are sorted, as hash tables larger than CPU cache are slower."""
    if pa.types.is_integer(values.type) and not values.null_count:
        columns = list(np.unique(values.to_numpy(), return_counts=True))
    else:
        columns = pc.value_counts(values).flatten()
    return pa.record_batch(columns, names=["value", "count"])


def _merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    by_value = pa.Table.from_batches(partial_counts).group_by(
        "value", use_threads=False
    )
    return (
        by_value.aggregate([("count", "sum")])
        .select(["value", "count_sum"])
        .to_batches()
    )
