"""Benchmark contamination detection using a prefix-filtered set join (Xiao et al., 2008).

A probe is a benchmark item, or a window of one, represented as a set of word shingles. A document
that contains a given fraction of them must contain some of the rarest, so only that prefix of each
probe is joined to the corpus. Length and position filters prune most of the candidate pairs. The
rest are verified exactly, using a probe-length sliding window over the document.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from payment_insights.llm.common import spans
from payment_insights.llm.common.arrays import (
    to_list_array,
    apply_in_chunks,
    counts_to_offsets,
    concat_ranges,
    span_hashes,
)
from payment_insights.llm.common.columns import (
    lower_ascii,
    document_key,
    restore_columns,
    set_aside,
    split_words,
)
from payment_insights.llm.common.tokens import Words, to_byte_strings, to_string_array
from payment_insights.operators.joins import null_safe_join
from payment_insights.sources.scratch import delete_staged, stage

_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_NORMALIZED_BYTES = re.sub(_SEPARATOR.encode(), b" ", bytes(range(256)).lower())

# The Bloom filter drops most corpus shingles before the shuffle. It takes 8 MB for any benchmark.
_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item in a document.

    Each window of `window_words` words in an item is a probe. The whole item is used if it is
    shorter or `window_words` is None. A probe matches a document window of the same length that
    contains at least the fraction `containment` of its distinct shingles. With `verbatim`, the
    window must also equal the probe word for word.
    """

    window_words: int | None = 10
    shingle_words: int = 4
    containment: float = 1.0
    verbatim: bool = True

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or (
            self.window_words is not None and self.window_words < 1
        ):
            raise ValueError("windows and shingles must have at least one word")
        if not 0 < self.containment <= 1 or (self.verbatim and self.containment < 1):
            raise ValueError(
                "containment must be in (0, 1], and 1 for verbatim matches"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hits`, `item_ids` and `contaminated` to every row of `docs`.

    `docs` has `doc_id` and `text`, and `benchmark` has `item_id` and `text`. `hits` lists the word
    spans covered by any match, and `item_ids` lists the sorted ids of the matched items.

    Null or empty texts have no words, in both documents and items. Long texts are not truncated.
    Items with a null id produce hits but are omitted from `item_ids`, and duplicate items are
    listed once. Document ids may be null or non-unique, and duplicate rows get the same result.
    Other columns pass through unless an output column has the same name. Empty `docs` produces no
    rows, and an empty `benchmark` produces no hits.
    """
    rows = set_aside(docs, "doc_id", "text").withColumn("place", document_key())
    probes = stage(_build_probes(benchmark, config))
    shingle_hits = stage(_find_shingle_hits(rows, probes))
    candidates = stage(_find_candidates(shingle_hits, probes))
    delete_staged(probes, shingle_hits)

    rows = rows.join(candidates, "place", "left")
    rows = rows.withColumn(
        "found", _verify_candidates("text", "candidates", config.verbatim)
    )
    matched_ids = transform(
        "found.occurring", lambda index: col("candidates")[index].item_ids
    )
    return restore_columns(
        docs,
        rows,
        n_words=col("found.n_words"),
        n_hit=col("found.n_hit"),
        hits=col("found.hits"),
        item_ids=sort_array(array_distinct(flatten(matched_ids))),
        contaminated=col("found.n_hit") > 0,
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    return [
        (text or b"").translate(_NORMALIZED_BYTES) for text in to_byte_strings(texts)
    ]


def _build_probes(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each distinct probe with its item ids, shingle hashes and minimum overlap."""

    @arrow_udf("array<long>")
    def hash_shingles(phrases: pa.Array, widths: pa.Array) -> pa.Array:
        words = Words.of(phrases)
        width = widths.to_numpy()
        counts = words.counts - width + 1
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = span_hashes(words.hashes(), starts, starts + np.repeat(width, counts))
        return to_list_array(counts_to_offsets(counts), hashes.view(np.int64))

    def build_ngrams(words: Column, n: Column) -> Column:
        starts = sequence(lit(1), size(words) - n + 1)
        return transform(
            starts, lambda start: array_join(F.slice(words, start, n), " ")
        )

    words_col = col("words")
    probe_length = least(size(words_col), lit(config.window_words).cast("int"))
    n_shingles = size(array_distinct(build_ngrams(words_col, col("width"))))
    min_overlap = ceil(col("size") * lit(Decimal(str(config.containment)))).cast("int")
    return (
        benchmark.select(
            "item_id", split_words(lower_ascii("text"), _SEPARATOR).alias("words")
        )
        .select(
            "item_id", explode(build_ngrams(words_col, probe_length)).alias("phrase")
        )
        .filter(col("phrase") != "")
        .groupBy("phrase")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumns(
            {"probe": monotonically_increasing_id(), "words": split("phrase", " ")}
        )
        .withColumn("length", size(words_col))
        .withColumn("width", least("length", lit(config.shingle_words)))
        .withColumn("size", n_shingles)
        .withColumns(
            {
                "needed": min_overlap,
                "tokens": array_distinct(hash_shingles("phrase", "width")),
            }
        )
        .drop("words")
    )


def _find_shingle_hits(rows: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the `position` and `token` of document shingles that pass the probes' Bloom filter."""
    widths = np.array(
        [row.width for row in probes.select("width").distinct().collect()], np.int64
    )
    set_bits = (
        probes.select(explode("tokens").alias("token"))
        .groupBy((shiftrightunsigned("token", 6) % _FILTER_WORDS).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(token & 63)))").alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(_FILTER_WORDS, np.uint64)
    bloom_filter[set_bits["word"].to_numpy()] = (
        set_bits["bits"].to_numpy().view(np.uint64)
    )
    broadcast_filter = rows.sparkSession.sparkContext.broadcast(bloom_filter)

    def scan_chunk(texts: pa.Array) -> pa.Array:
        words = Words.of(to_string_array(_normalize_texts(texts)))
        counts = np.maximum(words.counts[:, None] - widths + 1, 0)
        starts = concat_ranges(
            np.repeat(words.offsets[:-1], len(widths)), counts.ravel()
        )
        ends = starts + np.repeat(np.tile(widths, len(texts)), counts.ravel())
        hashes = span_hashes(words.hashes(), starts, ends)
        hit_indices = np.flatnonzero(
            (broadcast_filter.value[(hashes >> 6) % _FILTER_WORDS] >> (hashes & 63)) & 1
        )
        offsets = np.searchsorted(hit_indices, counts_to_offsets(counts.sum(axis=1)))
        doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        columns = {
            "n_words": words.counts[doc_indices],
            "position": starts[hit_indices] - words.offsets[doc_indices],
            "token": hashes[hit_indices].view(np.int64),
        }
        return to_list_array(offsets, pa.record_batch(columns).to_struct_array())

    @arrow_udf("array<struct<n_words: long, position: long, token: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(scan_chunk, texts)

    return rows.select("place", inline_outer(scan("text"))).dropna(subset="token")


def _find_candidates(shingle_hits: DataFrame, probes: DataFrame) -> DataFrame:
    """Return candidate probes and their prefix hit positions for each document key (`place`).

    A match misses at most k = `size - needed` shingles, so it contains at least one of any k + 1
    and two of any k + 2. The longer prefix is used because a second shingle is far more selective.
    """
    frequencies = shingle_hits.groupBy("token").count()
    max_misses = col("size") - col("needed")
    probe_cols = ["probe", "length", "width", "size", "needed"]
    shingles = probes.select(*probe_cols, explode("tokens").alias("token"))
    tokens_by_frequency = sort_array(collect_list(struct("count", "token")))["token"]
    prefixes = (
        null_safe_join(shingles, frequencies, ["token"], "left")
        .groupBy(probe_cols)
        .agg(F.slice(tokens_by_frequency, 1, max_misses + 2).alias("prefix"))
        .withColumn("must_find", size("prefix") - max_misses)
        .select(*probe_cols, "must_find", explode("prefix").alias("token"))
    )

    is_long_enough = col("n_words") - col("width") + 1 >= col("needed")
    gaps = transform("positions", lambda pos, index: get("positions", index + 1) - pos)
    fits_one_window = (col("must_find") < 2) | (
        array_min(gaps) <= col("length") - col("width")
    )
    candidate = struct("phrase", "width", "needed", "positions", "item_ids")
    return (
        shingle_hits.join(prefixes, "token")
        .filter(is_long_enough)
        .groupBy("place", *probe_cols, "must_find")
        .agg(
            size(collect_set("token")).alias("found"),
            sort_array(collect_set("position")).alias("positions"),
        )
        .filter((col("found") >= col("must_find")) & fits_one_window)
        .join(probes.select("probe", "phrase", "item_ids"), "probe")
        .groupBy("place")
        .agg(collect_list(candidate).alias("candidates"))
    )


def _verify_candidates(text_col: str, candidates_col: str, verbatim: bool) -> Column:
    """Return a document's word counts, `hits` and matched candidate indices (`occurring`)."""
    result_type = pa.struct(
        [
            ("n_words", pa.int64()),
            ("n_hit", pa.int64()),
            ("hits", spans.SPANS_TYPE),
            ("occurring", pa.list_(pa.int32())),
        ]
    )

    def verify_document(text: bytes, probes: list[dict] | None) -> tuple:
        doc_words = tuple(text.split())
        matches = [
            list(_find_occurrences(doc_words, probe, verbatim))
            for probe in probes or []
        ]
        hits = spans.merge_spans(
            span for probe_spans in matches for span in probe_spans
        )
        matched_indices = [
            index for index, probe_spans in enumerate(matches) if probe_spans
        ]
        return len(doc_words), spans.covered(hits), hits, matched_indices

    @arrow_udf(
        f"n_words long, n_hit long, hits {spans.SPANS_DDL}, occurring array<int>"
    )
    def verify(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        probes_per_doc = (probes.as_py() for probes in candidates)
        return pa.array(
            map(verify_document, _normalize_texts(texts), probes_per_doc), result_type
        )

    return verify(text_col, candidates_col)


def _find_occurrences(
    doc_words: tuple[bytes, ...], probe: dict, verbatim: bool
) -> Iterator[spans.Span]:
    """Yield the spans that match `probe`, using a sliding window around each prefix hit."""
    phrase = tuple(probe["phrase"].encode().split())
    width = probe["width"]
    probe_shingles = {
        phrase[pos : pos + width] for pos in range(len(phrase) - width + 1)
    }
    length = min(len(phrase), len(doc_words))
    max_offset = length - width
    search_ranges = spans.merge_spans(
        (max(pos - max_offset, 0), min(pos + max_offset, len(doc_words) - width) + 1)
        for pos in probe["positions"]
    )
    for range_start, range_end in search_ranges:
        window_counts: Counter[tuple[bytes, ...]] = Counter()
        for pos in range(range_start, range_end):
            if (incoming := doc_words[pos : pos + width]) in probe_shingles:
                window_counts[incoming] += 1
            start = pos - max_offset
            if start < range_start:
                continue
            if len(window_counts) >= probe["needed"]:
                if not verbatim or doc_words[start : start + length] == phrase:
                    yield start, start + length
            if (outgoing := doc_words[start : start + width]) in window_counts:
                window_counts[outgoing] -= 1
                if not window_counts[outgoing]:
                    del window_counts[outgoing]
