"""Stream files of any size as bytes inside tasks, from any storage that Spark can read.

The binary file source loads each file as one value, which must fit in memory and in 2 GB. The text
source streams and preserves arbitrary bytes. With Hadoop's pass-through codec it neither
decompresses nor splits a file, so one task receives all its chunks in order and reassembles them.
"""

import io
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payment_insights.llm.common.arrays import byte_lengths, chunk_slices

# This byte pair occurs about once every 64 KB in compressed data.
_SEPARATOR = b"\r\n"


def read_file_chunks(spark: SparkSession, directory: str, suffix: str) -> DataFrame:
    """Recursively read the files whose names end in `suffix`, as chunks for `open_files`.

    The rows must not be shuffled or filtered before they reach `open_files`.
    """
    options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": suffix,
        # The same option, under the key used by the shaded Hadoop client that ships with Spark.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": suffix,
    }
    chunks = spark.read.options(**options).text(
        directory,
        lineSep=_SEPARATOR.decode(),
        pathGlobFilter=f"*{suffix}",
        recursiveFileLookup=True,
    )
    chunk_col = col("value").cast("binary").alias("piece")
    return chunks.select("_metadata.file_path", "_metadata.file_size", chunk_col)


def open_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, io.BufferedReader]]:
    """Yield the path and a byte stream of each non-empty file in a `read_file_chunks` partition.

    A stream is valid only until the next file is requested. Any unread bytes are then skipped.
    """
    for (path, size), runs in groupby(_runs(batches), key=itemgetter(0)):
        yield path, io.BufferedReader(
            _ConcatenatedStream(map(itemgetter(1), runs), size)
        )


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Yield contiguous runs of bytes from each batch, keyed by file path and size."""
    for batch in batches:
        ends = pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()
        for start, end in pairwise([0, *ends]):
            file_key = (
                batch["file_path"][start].as_py(),
                batch["file_size"][start].as_py(),
            )
            chunks = batch["piece"][start:end]
            for row_slice in chunk_slices(byte_lengths(chunks)):
                yield file_key, _SEPARATOR.join([*chunks[row_slice].to_pylist(), b""])


class _ConcatenatedStream(io.RawIOBase):
    """Concatenated byte runs, truncated to `size` to drop a trailing separator not in the file."""

    def __init__(self, runs: Iterator[bytes], size: int):
        self._runs = runs
        self._left = size
        self._run = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._run = self._run or memoryview(next(self._runs, b""))
        num_bytes = min(len(buffer), len(self._run), self._left)
        buffer[:num_bytes] = self._run[:num_bytes]
        self._run, self._left = self._run[num_bytes:], self._left - num_bytes
        return num_bytes
