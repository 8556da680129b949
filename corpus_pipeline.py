"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the session, the previous stage's output, and the data directory, from which it
may read `labels` or `benchmark`. Its result is checkpointed to Parquet and read back, so losing an
executor never recomputes more than part of one stage.

Each stage's operator defines how nulls, ties, duplicate rows, long texts and empty tables are
handled. Stages pass all input columns through unchanged, regardless of their names. Only `text`
and `n_chars` may be rewritten, and the last stage sets `copy`.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from payment_insights.llm.common.columns import restore_columns, set_aside
from payment_insights.llm.decontamination import find_contamination
from payment_insights.llm.line_dedup import remove_duplicate_lines
from payment_insights.llm.mixing import emit_copies
from payment_insights.llm.near_duplicates import drop_near_duplicates
from payment_insights.llm.quality import judge_quality
from payment_insights.llm.queries import production_mix, read_table
from payment_insights.sources.locations import Location
from payment_insights.sources.scratch import scratch_scope, stage_sequentially


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all null and empty ones."""
    labels = read_table(spark, sf_dir, "labels")
    quality_results = judge_quality(set_aside(docs, "doc_id", "text", "lang"), labels)
    return restore_columns(docs, quality_results.filter("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line per group of similar lines, and drop documents whose lines are all removed."""
    deduped = remove_duplicate_lines(set_aside(docs, "doc_id", "text"))
    retained = deduped.filter(
        (col("n_removed") == 0) | (col("n_removed") < col("n_lines"))
    )
    if "n_chars" not in docs.columns:
        return restore_columns(docs, retained)
    return restore_columns(
        docs, retained, n_chars=length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and one copy of any duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    contamination = find_contamination(set_aside(docs, "doc_id", "text"), benchmark)
    return restore_columns(docs, contamination.filter(~col("contaminated")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering each document's copies in `copy`."""
    plan = production_mix(set_aside(docs, "doc_id", "text", "source"))
    return restore_columns(docs, emit_copies(plan), copy=col("copy"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training mix."""
    steps = [
        lambda docs, stage_fn=stage_fn: stage_fn(spark, docs, sf_dir)
        for _, stage_fn in STAGES
    ]
    return stage_sequentially(read_table(spark, sf_dir, "documents"), steps)


def run_resumably(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like `run`, but persist each stage's output in `output_dir` so the run can be resumed.

    A rerun resumes after the last completed stage. Each attempt at a stage writes to its own
    directory, `<stage>/attempt-<number>`, so nothing is overwritten or deleted. The input must not
    change between runs. Raises `ValueError` if `output_dir` was not started on the same document
    files.
    """
    docs = read_table(spark, sf_dir, "documents")
    output = Location(spark, output_dir)
    _check_input_manifest(output, docs)
    for name, stage_fn in STAGES:
        attempts = len((output / name).names())
        attempt_dir = output / name / f"attempt-{attempts}"
        if not (attempt_dir / "_SUCCESS").exists():
            attempt_dir = output / name / f"attempt-{attempts + 1}"
            with scratch_scope():
                stage_fn(spark, docs, sf_dir).write.parquet(str(attempt_dir))
        docs = spark.read.parquet(str(attempt_dir))
    return docs


def _check_input_manifest(output: Location, docs: DataFrame) -> None:
    paths_hash = hashlib.sha256(
        "\n".join(sorted(docs.inputFiles())).encode()
    ).hexdigest()
    manifest = output / "_input"
    if output.is_empty():
        manifest.write_text(paths_hash)
    if manifest.read_text() != paths_hash:
        raise ValueError(f"{output} was not started on these documents")
