"""Tests for the production queries and the pipeline on the sample corpus."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from payment_insights.llm import queries
from payment_insights.sql_definitions import load_sql_definition
from tests.llm import plain
from tests.llm.corpora import collect_by_id
from tests.support.comparing import assert_same_rows

# Queries that use training or sampling, keyed by the reference SQL for columns that use neither.
EXACT_PARTS = {
    "longest_listed_rules": queries.url_verdicts,
    "quality_measures": queries.quality_verdicts,
    "source_targets": queries.source_mix,
    "unigram_scores": queries.language_model_scores,
}


@pytest.fixture(scope="module")
def spark(spark):
    return spark.newSession()


@pytest.fixture(scope="module")
def docs(sample):
    return sample("SELECT doc_id, text FROM documents").fetchall()


@pytest.mark.parametrize(
    "name",
    ["repeated_phrase_removal", "benchmark_overlap", "near_duplicate_components"],
)
def test_query_matches_reference_sql(name, spark, sample_dir, sample, side_by_side):
    rows = side_by_side(
        lambda name: getattr(queries, name)(spark, sample_dir).collect()
    )
    expected = sample(load_sql_definition(name))
    assert list(rows[0].asDict()) == expected.columns
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", EXACT_PARTS)
def test_exact_columns_match_reference_sql(
    name, spark, sample_dir, sample, side_by_side
):
    rows = side_by_side(lambda name: EXACT_PARTS[name](spark, sample_dir).collect())
    expected = sample(load_sql_definition(name))
    assert_same_rows(
        [[row[col] for col in expected.columns] for row in rows], expected.fetchall()
    )


def test_later_occurrence_removal_matches_reference(spark, sample_dir, docs):
    result = collect_by_id(queries.later_occurrence_removal(spark, sample_dir))
    for doc_id, (repeated, later) in plain.repeated_positions(docs, 50).items():
        assert (result[doc_id].n_repeated, result[doc_id].n_removed) == (
            len(repeated),
            len(later),
        )


def test_archive_round_trip(spark, sample_dir, sample):
    pages = sample("SELECT page_id, encode(html) FROM pages").fetchall()
    expected = [
        (page_id, len(html), plain.sha1_base32(html), "response", None)
        for page_id, html in pages
    ]
    assert_same_rows(queries.archive_round_trip(spark, sample_dir).collect(), expected)


def test_url_verdicts_match_listed_rules(spark, sample_dir, sample):
    rows = collect_by_id(queries.url_verdicts(spark, sample_dir)).values()
    assert [(len(rows),)] == sample("SELECT count(*) FROM pages").fetchall()
    listed_rules = {
        (host + path, verdict) for verdict, host, path in queries.LISTED_URL_RULES
    }
    assert {(row.rule, row.verdict) for row in rows if row.rule} == listed_rules


def test_language_model_scores_high_quality_held_out_docs_better(
    spark, sample_dir, sample, docs
):
    result = collect_by_id(queries.language_model_scores(spark, sample_dir))
    expected = plain.unigram_scores(
        docs, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
    )
    assert all(
        row[2:6] == pytest.approx(expected[row.doc_id]) for row in result.values()
    )

    labels = sample("SELECT doc_id, quality FROM labels").fetchall()
    held_out = [
        (result[i].bits_per_byte, is_good)
        for i, is_good in labels
        if result[i].held_out
    ]
    assert all(bits < 3.5 for bits, is_good in held_out if is_good)
    assert not max(held_out)[1]


def test_pipeline_filters_deduplicates_and_decontaminates(
    spark, sample_dir, sample, docs
):
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert len({(row.doc_id, row.copy) for row in rows}) == len(rows)
    assert all(row.n_chars == len(row.text) and row.copy in (1, 2) for row in rows)

    output_docs = {row.doc_id: row.text for row in rows}
    assert len(output_docs) > len(docs) / 2
    assert not any(
        plain.quality_measures(text)["base_failed"]
        for i, text in docs
        if i in output_docs
    )
    line_counts = Counter(
        line
        for text in output_docs.values()
        for line in text.split("\n")
        if line.strip()
    )
    assert set(line_counts.values()) == {1}
    benchmark_ngrams = {
        ngram
        for (text,) in sample("SELECT text FROM benchmark").fetchall()
        for ngram in plain.ngrams(plain.words(text), 10)
    }
    assert all(
        benchmark_ngrams.isdisjoint(plain.ngrams(plain.words(text), 10))
        for text in output_docs.values()
    )
