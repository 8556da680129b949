"""Find candidate duplicate text in a corpus using minimisers (Schleimer et al., 2003).

A window is a fixed number of consecutive words, and its anchor (minimiser) is the n-gram in it with
the lowest hash. Identical windows select the same anchor at the same offset, wherever they occur.
Adjacent windows usually share an anchor too, and together form a segment. A window can therefore be
a duplicate only if its segment's anchor is, which takes one hash per dozen or more words to check.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    collect_set,
    count,
    expr,
    inline_outer,
    struct,
    when,
    xxhash64,
)

from payment_insights.llm.common.arrays import (
    to_list_array,
    byte_lengths,
    chunk_slices,
    differs_from_previous,
    apply_in_chunks,
    concat_ranges,
    span_hashes,
)
from payment_insights.llm.common.tokens import Words
from payment_insights.operators.joins import null_safe_join
from payment_insights.sources.scratch import delete_staged, stage

# Each segment hashes to one bit (its colour) of a per-anchor bitmap. An anchor with all bits set is
# a hot key. That takes about 300 distinct segments, and more than 2,000 with probability 10^-12.
_NUM_COLOURS = 64


@dataclass(frozen=True)
class _Segments:
    """The segments of a batch, as indices into its flattened words."""

    starts: np.ndarray
    ends: np.ndarray
    anchor_starts: np.ndarray
    buckets: np.ndarray


def find_candidate_segments(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the segments that may contain a duplicate window, given `place` and `text` columns.

    Each row has the document key (`place`), the index of the first word (`start`), the space-joined
    words (`text`), the number of words before the anchor (`lead`), and a `bucket`. All occurrences
    of a duplicate window share a bucket. The number of distinct texts per bucket is bounded, since
    segments with a hot anchor are split into single windows, each bucketed by its own hash.
    The result is staged.
    """
    if window_size < 1:
        raise ValueError("a window must have at least one word")
    # A key collision is harmless: each document is just searched for the other's anchors as well.
    docs = docs.select("place", "text", xxhash64("place").alias("key"))
    anchors = stage(
        docs.select("key", inline_outer(_anchor_hashes(window_size))).dropna()
    )
    duplicate_anchors = (
        anchors.groupBy("anchor")
        .agg(
            count("*").alias("count"),
            expr("bit_or(shiftleft(1L, colour))").alias("colours"),
        )
        .filter("count > 1")
        .select("anchor", (bit_count("colours") == _NUM_COLOURS).alias("is_crowded"))
    )
    anchors_by_doc = (
        null_safe_join(anchors, duplicate_anchors, ["anchor"])
        .groupBy("key")
        .agg(
            collect_set(when(~col("is_crowded"), col("anchor"))).alias("plain"),
            collect_set(when(col("is_crowded"), col("anchor"))).alias("crowded"),
        )
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(byte_lengths(batch["text"])):
                yield from _extract_candidate_segments(batch[chunk], window_size)

    doc_key_type = docs.schema["place"].dataType.simpleString()
    schema = f"place {doc_key_type}, start long, lead long, bucket long, text string"
    candidates = stage(
        docs.join(anchors_by_doc, "key").mapInArrow(extract_segments, schema)
    )
    delete_staged(anchors)
    return candidates


def segment_id() -> Column:
    """Return a compact key for a segment's text. The hash need only be unique within a bucket."""
    return struct("bucket", xxhash64("text").alias("text_hash"))


def _build_segments(words: Words, hashes: np.ndarray, window_size: int) -> _Segments:
    ngram_size = (window_size + 2) // 3
    ngrams_per_window = window_size - ngram_size + 1
    positions = np.arange(max(len(hashes) - ngram_size + 1, 0))
    ngram_hashes = span_hashes(hashes, positions, positions + ngram_size)

    # Pack the position into the low bits, so a minimum identifies its n-gram (leftmost on ties).
    rolling_min = (ngram_hashes >> 32 << 32) | positions.astype(np.uint64)
    width = 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step

    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - window_size + 1, 0)
    )
    window_anchors = (rolling_min[window_starts] & 0xFFFFFFFF).astype(np.int64)
    run_starts = np.flatnonzero(differs_from_previous(window_anchors))
    starts = window_starts[run_starts]
    anchor_starts = window_anchors[run_starts]
    ends = starts + np.diff(run_starts, append=len(window_starts)) + window_size - 1
    return _Segments(
        starts, ends, anchor_starts, ngram_hashes[anchor_starts].view(np.int64)
    )


def _anchor_hashes(window_size: int) -> Column:
    def compute_chunk_anchors(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        hashes = words.hashes()
        segments = _build_segments(words, hashes, window_size)
        bits = (
            span_hashes(hashes, segments.starts, segments.ends) % _NUM_COLOURS
        ).astype(np.int8)
        anchors = pa.StructArray.from_arrays(
            [segments.buckets, bits], ["anchor", "colour"]
        )
        return to_list_array(np.searchsorted(segments.starts, words.offsets), anchors)

    @arrow_udf("array<struct<anchor: long, colour: byte>>")
    def compute_anchors(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(compute_chunk_anchors, texts)

    return compute_anchors("text")


def _extract_candidate_segments(
    docs: pa.RecordBatch, window_size: int
) -> Iterator[pa.RecordBatch]:
    words = Words.of(docs["text"])
    hashes = words.hashes()
    segs = _build_segments(words, hashes, window_size)

    is_cold = np.isin(segs.buckets, docs["plain"].flatten().to_numpy())
    whole_segments = _Segments(
        segs.starts[is_cold],
        segs.ends[is_cold],
        segs.anchor_starts[is_cold],
        segs.buckets[is_cold],
    )
    is_hot = np.isin(segs.buckets, docs["crowded"].flatten().to_numpy())
    window_counts = (segs.ends - segs.starts - window_size + 1)[is_hot]
    starts = concat_ranges(segs.starts[is_hot], window_counts)
    split_segments = _Segments(
        starts,
        starts + window_size,
        np.repeat(segs.anchor_starts[is_hot], window_counts),
        span_hashes(hashes, starts, starts + window_size).view(np.int64),
    )

    for candidates in (whole_segments, split_segments):
        lengths = candidates.ends - candidates.starts
        for chunk in chunk_slices(lengths):
            starts = candidates.starts[chunk]
            doc_indices = np.searchsorted(words.offsets, starts, side="right") - 1
            yield pa.record_batch(
                {
                    "place": docs["place"].take(doc_indices),
                    "start": starts - words.offsets[doc_indices],
                    "lead": candidates.anchor_starts[chunk] - starts,
                    "bucket": candidates.buckets[chunk],
                    "text": words.phrases(starts, lengths[chunk]),
                }
            )
