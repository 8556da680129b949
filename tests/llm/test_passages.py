"""Tests that both passage deduplication methods match brute-force window counting."""

import pytest

from payment_insights.llm.common.columns import document_key
from payment_insights.llm.common.minimisers import find_candidate_segments
from payment_insights.llm.repeated_phrases import remove_repeated_phrases
from payment_insights.llm.suffix_dedup import remove_later_occurrences
from tests.llm import plain
from tests.llm.corpora import (
    TextGenerator,
    collect_by_id,
    make_skewed_anchor_corpus,
    create_df,
    make_overlapping_passages,
)

CORPORA = {
    "short windows": (make_overlapping_passages(1, 3), 3),
    "middling windows": (make_overlapping_passages(2, 12), 12),
    "long windows": (make_overlapping_passages(3, 50), 50),
    "single words": (make_overlapping_passages(4, 3), 1),
    "a crowded anchor": (make_skewed_anchor_corpus(12), 12),
}


def assert_words_removed(row, text, positions):
    words = plain.words(text)
    assert plain.span_positions(row.removed) == positions
    assert (row.n_words, row.n_removed) == (len(words), len(positions))
    assert plain.words(row.text) == [
        word for pos, word in enumerate(words) if pos not in positions
    ]
    assert positions or row.text == text


@pytest.mark.parametrize("name", CORPORA)
def test_phrase_dedup_removes_all_occurrences(name, spark, side_by_side):
    def run(name):
        docs, window_size = CORPORA[name]
        return collect_by_id(
            remove_repeated_phrases(
                create_df(spark, docs), window_size, shard_bytes=4000
            )
        )

    result, (docs, window_size) = side_by_side(run), CORPORA[name]
    expected = plain.repeated_positions(docs, window_size)
    for doc_id, text in docs:
        assert_words_removed(result[doc_id], text, expected[doc_id][0])


@pytest.mark.parametrize("name", CORPORA)
def test_suffix_array_dedup_removes_later_occurrences(name, spark, side_by_side):
    def run(name):
        docs, window_size = CORPORA[name]
        return collect_by_id(
            remove_later_occurrences(create_df(spark, docs), window_size)
        )

    result, (docs, window_size) = side_by_side(run), CORPORA[name]
    expected = plain.repeated_positions(docs, window_size)
    for doc_id, text in docs:
        repeated, later = expected[doc_id]
        assert_words_removed(result[doc_id], text, later)
        assert result[doc_id].n_repeated == len(repeated)


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = create_df(spark, [(1, "a b c"), (2, " Title\n\na\tb\nc\nthe  end\n")])
    assert (
        collect_by_id(remove_later_occurrences(docs_df, 3))[2].text
        == " Title\n\nthe  end\n"
    )


def test_skewed_anchor_is_split_into_small_buckets(spark):
    docs_df = create_df(spark, make_skewed_anchor_corpus(12)).withColumn(
        "place", document_key()
    )
    segments_df = (
        find_candidate_segments(docs_df, 12).select("bucket", "text").distinct()
    )
    bucket_sizes_df = segments_df.groupBy("bucket").count()
    assert max(row["count"] for row in bucket_sizes_df.collect()) < 700


def test_unique_text_has_no_candidate_segments(spark):
    generator = TextGenerator()
    docs_df = create_df(
        spark, generator.numbered(generator.prose(300) for _ in range(20))
    )
    assert find_candidate_segments(
        docs_df.withColumn("place", document_key()), 35
    ).isEmpty()
