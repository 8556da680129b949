"""Queries that run the text operators with production settings on full tables in a data directory.

The directory contains `documents`, `pages`, `labels` and `benchmark` as `<name>.parquet`. Each query
returns one row per input row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, sort_array

from payment_insights.llm import mixing, warc
from payment_insights.llm.common.columns import split_words
from payment_insights.llm.decontamination import find_contamination
from payment_insights.llm.line_dedup import remove_duplicate_lines
from payment_insights.llm.lm_scoring import score_documents
from payment_insights.llm.near_duplicates import near_duplicate_groups
from payment_insights.llm.quality import judge_quality
from payment_insights.llm.repeated_phrases import remove_repeated_phrases
from payment_insights.llm.suffix_dedup import remove_later_occurrences
from payment_insights.llm.url_filters import filter_urls, mine_url_rules
from payment_insights.sources.scratch import new_scratch_path

# Allowlist and blocklist rules as (verdict, host, path prefix).
LISTED_URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Weights assigned to sources round-robin, and the size of the mix relative to the corpus.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def listed_url_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        LISTED_URL_RULES, "verdict string, host string, path string"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Pages are joined to labels by id. Blocking rules are mined from toxic or low-quality pages.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select(
        col("doc_id").alias("page_id"),
        ((col("quality") == 0) | (col("toxic") == 1)).alias("unwanted"),
    )
    mined_rules = mine_url_rules(pages.join(labels, "page_id"))
    return filter_urls(pages, mined_rules, listed_url_rules(spark)).drop("url")


def repeated_phrase_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word passages and return word counts and a hash of the remaining text."""
    cleaned = remove_repeated_phrases(_read_documents(spark, data_dir), window=35)
    digest = sha2(array_join(split_words("text"), " "), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected, using quality thresholds calibrated per language."""
    verdicts = judge_quality(
        _read_documents(spark, data_dir, "lang"), read_table(spark, data_dir, "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = production_mix(_read_documents(spark, data_dir, "source"))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def production_mix(docs: DataFrame) -> DataFrame:
    """Build the mixing plan for `docs` with the production weights and budget."""
    weights = mixing.cycled_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, budget=MIX_BUDGET, max_epochs=2)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to temporary WARC archives, read them back and return capture metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), str(archive_dir))
    captures = warc.read_archives(spark, str(archive_dir), with_payloads=False)
    archive_dir.remove()
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using two-word shingles."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=2
    ).drop("text")


def duplicate_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate document lines, keeping one line from each group of similar lines."""
    return remove_duplicate_lines(_read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on 6/7 of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(_read_documents(spark, data_dir), is_held_out)


def later_occurrence_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 50 words, keeping the first occurrence of each."""
    return remove_later_occurrences(_read_documents(spark, data_dir), min_words=50)


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *more)
