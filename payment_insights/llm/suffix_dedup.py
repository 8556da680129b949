"""Deduplicate long passages with a sparse suffix array, keeping the first occurrence.

Only suffixes that start at a minimiser are indexed, each with just the context its windows cover.
Spark partitions them into buckets by their leading words, like the first pass of a radix sort. Each
bucket is sorted, then matches are extended to the right by comparing neighbouring suffixes and to
the left by comparing their preceding words.

Two suffixes with a long left match are not necessarily neighbours. To make the result exact, the
sorted suffixes are stably partitioned by the first differing word in their left context, and each
subgroup is compared again.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline_outer,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from payment_insights.llm.common import spans
from payment_insights.llm.common.arrays import counts_to_offsets
from payment_insights.llm.common.columns import (
    is_duplicate_row,
    document_key,
    restore_columns,
    set_aside,
)
from payment_insights.llm.common.minimisers import segment_id, find_candidate_segments
from payment_insights.llm.common.tokens import to_byte_strings, to_string_array
from payment_insights.sources.scratch import delete_staged, stage

# A match is (start, end, is_copy): a word span, and whether it also occurs earlier in the corpus.
_Match = tuple[int, int, bool]
_MATCHES_DDL = "array<struct<start: long, end: long, is_copy: boolean>>"
_MATCHES_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("is_copy", pa.bool_())])
)


@dataclass
class _Suffix:
    """A sparse suffix array entry. `left` holds the preceding words in reverse order."""

    rank_in_corpus: int
    left: list[bytes]
    right: list[bytes]
    matches: set[_Match] = field(default_factory=set)

    def record(self, left_length: int, right_length: int, is_copy: bool) -> None:
        self.matches.add(
            (len(self.left) - left_length, len(self.left) + right_length, is_copy)
        )


def remove_later_occurrences(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Deduplicate passages in `text`, and add word counts and the `removed` word spans.

    A word is removed if it is part of a sequence of `min_words` words that also starts earlier in
    the input: in a document with a lower `doc_id`, or earlier in the same document. Words are
    compared exactly. `n_words` counts all words, `n_removed` the removed words, and `n_repeated` the
    words in any occurrence of a repeated passage, including the first.

    Null, empty and short texts are returned unchanged, and long texts are searched in full. Null ids
    sort first, and ties on id are broken by a hash. Among duplicate rows, one is treated as the
    first occurrence. Other columns pass through unless an output column has the same name. Empty
    input produces empty output.
    """
    df = set_aside(docs, "doc_id", "text").withColumn("place", document_key())
    segments = find_candidate_segments(df, min_words)
    matches = stage(_matches_by_document(segments, min_words))
    delete_staged(segments)

    df = (
        df.join(matches, "place", "left")
        .withColumn("is_repeat", is_duplicate_row("place"))
        .withColumn("cut", _remove_duplicate_spans("text", "matches", "is_repeat"))
    )
    output_cols = df.schema["cut"].dataType.names
    return restore_columns(docs, df, **{name: col("cut")[name] for name in output_cols})


def _matches_by_document(segments: DataFrame, min_words: int) -> DataFrame:
    """Collect the matches for each document.

    Suffixes are deduplicated before sorting, and their matches are joined back to every occurrence.
    """

    @arrow_udf(f"array<{_MATCHES_DDL}>")
    def match_buckets(texts: pa.Array, left_lengths: pa.Array) -> pa.Array:
        contexts = list(
            zip(to_byte_strings(texts.flatten()), left_lengths.flatten().to_pylist())
        )
        bounds = pairwise(counts_to_offsets(texts.value_lengths().to_numpy()))
        bucket_matches = [
            _match_bucket(contexts[start:end], min_words) for start, end in bounds
        ]
        return pa.array(bucket_matches, pa.list_(_MATCHES_TYPE))

    position = struct("place", "start")
    variant = struct("first", "copies", "text", "lead", segment_id().alias("stretch"))
    variants = (
        segments.groupBy("bucket", "text", "lead")
        .agg(F.min(position).alias("first"), count("*").alias("copies"))
        .groupBy("bucket")
        .agg(sort_array(collect_list(variant)).alias("variant"))
        .withColumn("partial", match_buckets("variant.text", "variant.lead"))
        .select(inline_outer(arrays_zip("variant", "partial")))
        .select("variant.*", "partial")
        .select(
            "stretch",
            "first",
            "copies",
            "partial",
            size(split("text", " ")).alias("size"),
        )
    )

    def build_match(start: Column, end: Column, is_copy: Column) -> Column:
        offset = col("start")
        return struct(
            (offset + start).alias("start"),
            (offset + end).alias("end"),
            is_copy.alias("is_copy"),
        )

    is_later_occurrence = position != col("first")
    full_match = array(build_match(lit(0), col("size"), is_later_occurrence))
    partial_matches = transform(
        "partial", lambda m: build_match(m.start, m.end, m.is_copy)
    )
    matches = (
        when(is_later_occurrence, full_match)
        .when(col("copies") > 1, concat(full_match, partial_matches))
        .otherwise(partial_matches)
    )
    return (
        segments.select("place", "start", segment_id().alias("stretch"))
        .join(variants, "stretch")
        .select("place", explode(matches).alias("match"))
        .groupBy("place")
        .agg(collect_set("match").alias("matches"))
    )


def _match_bucket(
    contexts: list[tuple[bytes, int]], min_words: int
) -> list[list[_Match]]:
    """Find the matches among a bucket's distinct suffixes, which must be in corpus order."""
    if len(contexts) == 1:
        return [[]]
    suffixes = []
    for rank, (text, suffix_start) in enumerate(contexts):
        words = text.split(b" ")
        suffixes.append(_Suffix(rank, words[:suffix_start][::-1], words[suffix_start:]))

    pending = [sorted(suffixes, key=lambda suffix: suffix.right)]
    while pending:
        group = pending.pop()
        left_contexts = [suffix.left for suffix in group]
        left_length = _common_prefix_length(min(left_contexts), max(left_contexts))
        for earlier, later in _nearest_earlier_neighbours(group):
            right_length = _common_prefix_length(earlier.right, later.right)
            if left_length + right_length >= min_words:
                earlier.record(left_length, right_length, is_copy=False)
                later.record(left_length, right_length, is_copy=True)
        subgroups = defaultdict(list)
        for suffix in group:
            if len(suffix.left) > left_length:
                subgroups[suffix.left[left_length]].append(suffix)
        pending += [subgroup for subgroup in subgroups.values() if len(subgroup) > 1]
    return [_merge_matches(suffix.matches) for suffix in suffixes]


def _nearest_earlier_neighbours(
    sorted_suffixes: list[_Suffix],
) -> Iterator[tuple[_Suffix, _Suffix]]:
    """Pair each suffix with the nearest suffix on each side that occurs earlier in the corpus.

    One of the two gives its longest match with any earlier suffix. All adjacent pairs are included.
    """
    for scan_order in (sorted_suffixes, reversed(sorted_suffixes)):
        stack: list[_Suffix] = []
        for suffix in scan_order:
            while stack and stack[-1].rank_in_corpus > suffix.rank_in_corpus:
                stack.pop()
            if stack:
                yield stack[-1], suffix
            stack.append(suffix)


def _common_prefix_length(words_a: list[bytes], words_b: list[bytes]) -> int:
    mismatches = (index for index, (a, b) in enumerate(zip(words_a, words_b)) if a != b)
    return next(mismatches, min(len(words_a), len(words_b)))


def _merge_matches(matches: set[_Match]) -> list[_Match]:
    return [
        (*span, copy_flag)
        for copy_flag in (False, True)
        for span in spans.merge_spans(
            (start, end) for start, end, is_copy in matches if is_copy == copy_flag
        )
    ]


def _remove_duplicate_spans(
    text_col: str, matches_col: str, is_duplicate_col: str
) -> Column:
    counts_ddl = "n_words long, n_repeated long, n_removed long"

    @arrow_udf(f"text string, {counts_ddl}, removed {spans.SPANS_DDL}")
    def remove_spans(
        texts: pa.Array, matches: pa.Array, duplicate_flags: pa.Array
    ) -> pa.Array:
        contents = to_byte_strings(texts)
        repeated = []
        removed = []
        for doc_matches, is_duplicate in zip(
            matches.to_pylist(), duplicate_flags.to_pylist()
        ):
            doc_matches = [tuple(match.values()) for match in doc_matches or []]
            repeated.append(
                spans.merge_spans((start, end) for start, end, _ in doc_matches)
            )
            copy_spans = spans.merge_spans(
                (start, end) for start, end, is_copy in doc_matches if is_copy
            )
            removed.append(repeated[-1] if is_duplicate else copy_spans)
        columns = {
            "text": to_string_array(list(map(spans.without, contents, removed))),
            "n_words": pa.array(
                [len((text or b"").split()) for text in contents], pa.int64()
            ),
            "n_repeated": pa.array(map(spans.covered, repeated), pa.int64()),
            "n_removed": pa.array(map(spans.covered, removed), pa.int64()),
            "removed": pa.array(removed, spans.SPANS_TYPE),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return remove_spans(text_col, matches_col, is_duplicate_col)
