"""Test all operators and stages on nulls, ties, duplicates, long texts, empty input and extra columns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, unhex

import corpus_pipeline
from payment_insights.llm.context_mixing import MixerConfig
from payment_insights.llm.decontamination import find_contamination
from payment_insights.llm.line_dedup import remove_duplicate_lines
from payment_insights.llm.lm_scoring import score_documents
from payment_insights.llm.near_duplicates import near_duplicate_groups
from payment_insights.llm.quality import judge_quality, add_quality_measures
from payment_insights.llm.queries import production_mix, read_table
from payment_insights.llm.repeated_phrases import remove_repeated_phrases
from payment_insights.llm.suffix_dedup import remove_later_occurrences
from payment_insights.llm.url_filters import filter_urls, mine_url_rules
from payment_insights.llm.warc import read_archives, write_archives
from payment_insights.sources.scratch import new_scratch_path
from tests.llm.corpora import TextGenerator, create_df

TEXT_GENERATOR = TextGenerator(9)
TWICE, NAMELESS, TIED, RIVAL, LEAK = (TEXT_GENERATOR.prose(60) for _ in range(5))
LONG_TEXT_WORD_COUNT = 60_000
LONG_TEXT = f"{TEXT_GENERATOR.prose(LONG_TEXT_WORD_COUNT - 120)}\n{LEAK}\n{TIED}"

DOCS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, case string"
)
ROWS = [
    (1, TWICE, "en", "web", 1, "twice"),
    (1, TWICE, "en", "web", 1, "twice"),
    (None, NAMELESS, None, None, None, "no id"),
    (2, NAMELESS, "en", "web", 1, "copy"),
    (3, TIED, "en", "web", 1, "tied"),
    (3, RIVAL, "en", None, 1, "rival"),
    (4, LONG_TEXT, None, "books", 1, "long"),
    (5, "", "en", "web", 0, "empty"),
    (None, None, None, None, None, "null"),
]
CONFLICTING_COLUMNS = """
    place key digest shard cell draw size words lines windows found cut matches surviving removed
    kept n_words N_REMOVED is_repeat start expected copies copy count bucket mined listed host page
    payload component_id contaminated held_out _aside_0 a.b
""".split()


def with_page_columns(docs):
    url = concat(lit("http://a.test/"), "text")
    return docs.withColumns(
        {"page_id": F.col("doc_id"), "url": url, "html": F.col("text")}
    )


def judge_urls(docs, _):
    pages_df = with_page_columns(docs)
    return filter_urls(
        pages_df, mine_url_rules(pages_df.withColumn("unwanted", F.col("doc_id") > 2))
    )


def archive(docs, _):
    archive_dir = str(new_scratch_path(docs.sparkSession, "archives"))
    write_archives(with_page_columns(docs), archive_dir)
    return read_archives(docs.sparkSession, archive_dir)


OPERATORS = {
    "urls": judge_urls,
    "phrases": lambda docs, _: remove_repeated_phrases(docs),
    "quality": lambda docs, load_table: judge_quality(docs, load_table("labels")),
    "contamination": lambda docs, load_table: find_contamination(
        docs, load_table("benchmark")
    ),
    "mix": lambda docs, _: production_mix(docs),
    "archive": archive,
    "near copies": lambda docs, _: near_duplicate_groups(docs),
    "lines": lambda docs, _: remove_duplicate_lines(docs),
    "scores": lambda docs, _: score_documents(
        docs, F.col("doc_id") == 3, MixerConfig(slot_bits=14)
    ),
    "suffixes": lambda docs, _: remove_later_occurrences(docs),
}
WORD_COUNTS = [60] * 6 + [LONG_TEXT_WORD_COUNT, 0, 0]

# For each operator, an output column to check and its expected values for `ROWS`.
EXPECTED = {
    "urls": ("host", ["a.test"] * 8 + [""]),
    "phrases": ("n_removed", [60, 60, 60, 60, 60, 0, 60, 0, 0]),
    "quality": ("kept", [True] * 7 + [False] * 2),
    "contamination": ("n_hit", [0] * 6 + [60, 0, 0]),
    "mix": ("size", WORD_COUNTS),
    "archive": ("payload", [(row[1] or "").encode() for row in ROWS]),
    "near copies": ("kept", [True, True, False] + [True] * 6),
    "lines": ("n_removed", [0, 1, 0, 1, 0, 0, 1, 0, 0]),
    "scores": ("n_tokens", [count + 1 for count in WORD_COUNTS]),
    "suffixes": ("n_removed", [0, 60, 0, 60, 0, 0, 60, 0, 0]),
}

# The `case` values of the rows each stage should drop.
EXPECTED_DROPPED = {
    "quality_rules": ["empty", "null"],
    "line_dedup": ["twice", "copy"],
    "near_dedup": ["twice", "no id"],
    "decontamination": ["long"],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("odd")
    labels = [(1, 1), (1, 0), (None, 1), (3, None)]
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{base_dir}/labels.parquet"
    )
    items = [(1, LEAK), (1, LEAK), (None, None)]
    create_df(spark, items, "item_id long, text string").write.parquet(
        f"{base_dir}/benchmark.parquet"
    )
    return str(base_dir)


def run_on_populated_and_empty(spark, transform):
    extra_cols = [lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    results = [
        transform(create_df(spark, rows, DOCS_SCHEMA).select("*", *extra_cols))
        for rows in (ROWS, [])
    ]
    assert results[0].dtypes == results[1].dtypes
    assert results[1].isEmpty()
    return results[0].columns, results[0].collect()


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases(name, spark, data_dir, side_by_side):
    def load_table(table):
        return read_table(spark, data_dir, table)

    columns, rows = side_by_side(
        lambda name: run_on_populated_and_empty(
            spark, lambda docs: OPERATORS[name](docs, load_table)
        )
    )
    column, values = EXPECTED[name]
    assert len({name.lower() for name in columns}) == len(columns)
    assert Counter(row[column] for row in rows) == Counter(values)
    if name not in ("archive", "scores"):
        cases = [row[-1] for row in ROWS]
        assert Counter((row["case"], row[column]) for row in rows) == Counter(
            zip(cases, values)
        )
        passthrough_cols = [
            "place",
            "key",
            "digest",
            "shard",
            "cell",
            "words",
            "_aside_0",
            "a.b",
        ]
        assert {row[col] for row in rows for col in passthrough_cols} == {"mine"}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases(name, spark, data_dir, side_by_side):
    stages = dict(corpus_pipeline.STAGES)
    columns, rows = side_by_side(
        lambda name: run_on_populated_and_empty(
            spark, lambda docs: stages[name](spark, docs, data_dir)
        )
    )
    assert columns == [*create_df(spark, [], DOCS_SCHEMA).columns, *CONFLICTING_COLUMNS]
    assert {
        row[col] for row in rows for col in CONFLICTING_COLUMNS if col != "copy"
    } == {"mine"}
    before = Counter(row[-1] for row in ROWS)
    after = Counter(row["case"] for row in rows)
    if name in EXPECTED_DROPPED:
        assert after == before - Counter(EXPECTED_DROPPED[name])
    else:
        assert after["long"] and not after["empty"] and not after["null"]
        assert after["twice"] == 4


def test_preserves_invalid_utf8(spark):
    # Synthetic byte sequence that is not valid UTF-8.
    text = concat(unhex(lit("61FF20C320")).cast("string"), F.col("id").cast("string"))
    docs = spark.range(2).select(F.col("id").alias("doc_id"), text.alias("text"))
    cleaned_df = remove_later_occurrences(docs, 2).select(F.hex("text"))
    assert sorted(row[0] for row in cleaned_df.collect()) == ["31", "61FF20C32030"]


def test_filtering_results_stays_linear_in_text_length(spark):
    docs = create_df(spark, [(1, "same line\n" * LONG_TEXT_WORD_COUNT)])
    assert add_quality_measures(docs).filter("base_failed").count() == 1
    assert (
        remove_duplicate_lines(docs).filter(F.col("text") == "same line\n").count() == 1
    )


def test_phrase_removal_preserves_columns_of_any_type(spark):
    extra_cols = [
        "NULL AS nothing",
        "map('k', array(1.5)) AS nested",
        "TIMESTAMP '2024-03-10' AS time",
    ]
    docs = create_df(
        spark, [("first", "a b")], "doc_id string, text string"
    ).selectExpr("*", *extra_cols)
    assert (
        remove_repeated_phrases(docs).select(docs.columns).collect() == docs.collect()
    )


@pytest.mark.parametrize("name", ["phrases", "mix", "lines", "scores"])
def test_recomputing_lost_shuffle_data_gives_same_result(name, spark):
    result_df = OPERATORS[name](create_df(spark, ROWS[:6], DOCS_SCHEMA), None)
    before = result_df.collect()
    # Simulate losing the only executor by unregistering its map outputs, as Spark would.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(map(str, result_df.collect())) == sorted(map(str, before))
