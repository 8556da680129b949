"""Remove every occurrence of repeated passages using Aho-Corasick automata.

Minimisers select candidate segments, and an exact word-level comparison confirms which passages
repeat. The corpus is then hash-partitioned into shards. Each shard builds an automaton from the
passages that can occur in it and scans its documents. Every document is therefore scanned once, by
an automaton of bounded size, regardless of the number of passages in the corpus.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from payment_insights.llm.common import spans
from payment_insights.llm.common.arrays import dense_ids, counts_to_offsets
from payment_insights.llm.common.columns import document_key, restore_columns, set_aside
from payment_insights.llm.common.minimisers import segment_id, find_candidate_segments
from payment_insights.llm.common.tokens import Words, to_byte_strings, to_string_array
from payment_insights.sources.scratch import delete_staged, stage

# The automaton scans a state's transitions linearly, so each word is encoded as two symbols, the
# first with low cardinality. The second is above the Unicode surrogates and keeps matches aligned.
_FIRST_SYMBOLS = 128
_SECOND_SYMBOLS_FROM = 0x10000


def remove_repeated_phrases(
    docs: DataFrame, window: int = 35, shard_bytes: int = 1024**2
) -> DataFrame:
    """Remove repeated passages from `text`, and add `n_words`, `n_removed` and `removed`.

    A word is removed if it is part of a sequence of `window` words that also starts elsewhere in
    the input, including in the same document. All occurrences are removed, even the first. Words
    are compared exactly, ignoring the whitespace between them. `removed` lists the removed word
    spans. `shard_bytes` sets the amount of text per automaton and doesn't affect the result.

    Null, empty and short texts are returned unchanged, and long texts are searched in full. `doc_id`
    is only used for partitioning, so it may be null or non-unique. Duplicate rows count as repeats
    of each other. Other columns pass through unless an output column has the same name. Empty input
    produces empty output.
    """
    df = set_aside(docs, "doc_id", "text").withColumn("place", document_key())
    num_shards = (
        1 + (df.agg(F.sum(octet_length("text"))).first()[0] or 0) // shard_bytes
    )
    shard_id = pmod(xxhash64("place"), lit(num_shards)).alias("shard")

    segments = find_candidate_segments(df, window)
    segment_shards = segments.select(segment_id().alias("stretch"), shard_id).distinct()
    passages = _recurring_passages(segments, window).join(segment_shards, "stretch")
    passages = stage(passages.select("shard", "passage"))
    delete_staged(segments)

    df = df.select("*", shard_id).drop("place")
    added_fields = StructType.fromDDL(
        f"n_words long, n_removed long, removed {spans.SPANS_DDL}"
    )
    schema = StructType([*df.schema, *added_fields])
    # Timestamps arrive in the session time zone but must be returned in UTC.
    arrow_schema = to_arrow_schema(schema)
    cleaned = (
        df.groupBy("shard")
        .cogroup(passages.groupBy("shard"))
        .applyInArrow(
            lambda shard, patterns: _clean_shard(shard, patterns).cast(arrow_schema),
            schema,
        )
    )
    return restore_columns(
        docs, cleaned, **{name: col(name) for name in added_fields.names}
    )


def _recurring_passages(segments: DataFrame, window: int) -> DataFrame:
    """Return each maximal `passage` whose windows all repeat, with its segment id (`stretch`)."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment_ids, texts, counts = batch["variants"].flatten().flatten()
            variants = list(zip(to_byte_strings(texts), counts.to_pylist()))
            indices, passages = [], []
            for start, end in pairwise(
                counts_to_offsets(batch["variants"].value_lengths().to_numpy())
            ):
                for variant_index, passage in _find_bucket_passages(
                    variants[start:end], window
                ):
                    indices.append(start + variant_index)
                    passages.append(passage)
            indices = pa.array(indices, pa.int64())
            yield pa.record_batch(
                {
                    "stretch": segment_ids.take(indices),
                    "passage": to_string_array(passages),
                }
            )

    variant = struct(segment_id().alias("stretch"), "text", "count")
    return (
        segments.groupBy("bucket", "text")
        .count()
        .groupBy("bucket")
        .agg(collect_list(variant).alias("variants"))
        .mapInArrow(
            verify_candidates,
            "stretch struct<bucket: long, text_hash: long>, passage string",
        )
    )


def _find_bucket_passages(
    variants: list[tuple[bytes, int]], window: int
) -> Iterator[tuple[int, bytes]]:
    """Yield (variant index, repeated passage) pairs from a bucket's (text, count) variants."""
    if all(count > 1 for _, count in variants):
        yield from enumerate(text for text, _ in variants)
        return
    phrases = [tuple(text.split(b" ")) for text, _ in variants]
    ngram_counts: Counter[tuple[bytes, ...]] = Counter()
    for words, (_, count) in zip(phrases, variants):
        for start in range(len(words) - window + 1):
            ngram_counts[words[start : start + window]] += count
    for index, words in enumerate(phrases):
        repeated_starts = spans.merge_spans(
            (start, start + 1)
            for start in range(len(words) - window + 1)
            if ngram_counts[words[start : start + window]] > 1
        )
        for start, end in repeated_starts:
            yield index, b" ".join(words[start : end + window - 1])


def _clean_shard(docs: pa.Table, passages: pa.Table) -> pa.Table:
    texts = docs["text"].combine_chunks()
    encoded = _encode_words(
        pa.concat_arrays([texts, passages["passage"].combine_chunks()])
    )
    encoded_texts = encoded[: len(texts)]
    patterns = encoded[len(texts) :]
    removed = _find_pattern_spans(patterns, encoded_texts)

    cleaned = [
        spans.without(text, doc_spans)
        for text, doc_spans in zip(to_byte_strings(texts), removed)
    ]
    return (
        docs.set_column(
            docs.schema.get_field_index("text"), "text", to_string_array(cleaned)
        )
        .append_column(
            "n_words", pa.array([len(text) // 2 for text in encoded_texts], pa.int64())
        )
        .append_column("n_removed", pa.array(map(spans.covered, removed), pa.int64()))
        .append_column("removed", pa.array(removed, spans.SPANS_TYPE))
    )


def _encode_words(texts: pa.Array) -> list[str]:
    """Encode the texts so that each distinct word maps to a unique pair of symbols."""
    words = Words.of(texts)
    high, low = np.divmod(dense_ids(words.flat), _FIRST_SYMBOLS)
    symbols = np.stack([low + 1, high + _SECOND_SYMBOLS_FROM], axis=1).astype("<u4")
    encoded = symbols.tobytes().decode("utf-32-le")
    return [encoded[start:end] for start, end in pairwise(2 * words.offsets)]


def _find_pattern_spans(
    patterns: list[str], encoded_texts: list[str]
) -> list[list[spans.Span]]:
    """Return the merged word spans matched by any pattern in each encoded text."""
    if not patterns:
        return [[] for _ in encoded_texts]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for pattern in patterns:
        automaton.add_word(pattern)
    automaton.make_automaton()
    return [
        spans.merge_spans(
            ((end_index + 1 - length) // 2, (end_index + 1) // 2)
            for end_index, length in automaton.iter(text)
        )
        for text in encoded_texts
    ]
