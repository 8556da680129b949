"""Tests for running the text jobs from the CLI and resuming after a failure."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

import corpus_pipeline
from payment_insights.llm.__main__ import main


def test_cli_writes_output_and_refuses_to_overwrite(
    spark, sample_dir, sample, output_dir
):
    args = ["quality_verdicts", "--data", sample_dir, "--output", output_dir]
    main(args)
    with pytest.raises(SystemExit):
        main(args)
    output_df = spark.read.parquet(output_dir)
    assert [(output_df.count(),)] == sample("SELECT count(*) FROM documents").fetchall()


def test_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, output_dir, monkeypatch
):
    calls = []

    def filter_even_ids(spark, docs, sf_dir):
        calls.append("even")
        return docs.filter("id % 2 = 0")

    def filter_small_ids(spark, docs, sf_dir):
        calls.append("small")
        error_expr = raise_error("stopped").cast("boolean")
        return docs.filter(error_expr if calls.count("small") == 1 else col("id") < 5)

    def run_pipeline():
        result_df = corpus_pipeline.run_resumably(spark, str(tmp_path), output_dir)
        return sorted(row.id for row in result_df.collect())

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", filter_even_ids), ("small", filter_small_ids)],
    )
    spark.range(10).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="stopped"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == [0, 2, 4]
    assert calls == ["even", "small", "small"]
    assert Path(output_dir, "even/attempt-1/_SUCCESS").exists()

    spark.range(10, 20).write.parquet(f"{tmp_path}/documents.parquet", "append")
    with pytest.raises(ValueError, match="not started on these documents"):
        run_pipeline()
