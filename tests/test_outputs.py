"""Tests for overwriting Parquet output tables and staging data in shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from payment_insights.sources.locations import Location
from payment_insights.sources.outputs import resolve_output_dir, publish, write_table
from payment_insights.sources.schemas import USERS
from payment_insights.sources.scratch import (
    scratch_scope,
    get_checkpoint_dir,
    stage,
    stage_sequentially,
)
from payment_insights.sources.tables import Tables
from tests.support.comparing import collect_values


@pytest.fixture
def location(spark, output_dir):
    return Location(spark, output_dir)


def collect_sorted_ids(df):
    return sorted(collect_values(df, "id"))


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).filter(
        assert_true(col("id") < 99, "stopped").isNull()
    )


def test_failed_publish_leaves_existing_table_unchanged(spark, location):
    publish(spark.range(2), location)
    with pytest.raises(Exception, match="stopped"):
        publish(make_failing_df(spark), location)
    assert collect_sorted_ids(spark.read.parquet(str(location))) == [0, 1]


def test_reruns_leave_no_duplicate_rows_or_stale_files(spark, location, tmp_path):
    df = publish(spark.range(3, numPartitions=1), location)
    file_count = len(list(tmp_path.rglob("*")))
    for _ in range(2):
        df = publish(df.withColumn("id", col("id") + 1), location)
    assert collect_sorted_ids(spark.read.parquet(str(location))) == [2, 3, 4]
    assert len(list(tmp_path.rglob("*"))) == file_count


def test_incomplete_write_is_unreadable_until_retried(spark, location):
    with pytest.raises(Exception, match="stopped"):
        write_table(make_failing_df(spark), location / USERS.name)
    with pytest.raises(FileNotFoundError, match="hasn't finished"):
        Tables(spark, str(location)).read(USERS)
    write_table(spark.range(2).toDF("user_id"), location / USERS.name)
    assert spark.read.parquet(f"{location}/users").count() == 2
    assert Tables(spark, str(location)).users.count() == 2


def test_empty_partitioned_table_preserves_columns(spark, location):
    write_table(spark.range(0).withColumn("part", col("id")), location, ["part"])
    assert spark.read.parquet(str(location)).columns == ["id", "part"]


def test_publish_does_not_overwrite_externally_written_files(spark, location):
    spark.range(2).write.parquet(str(location))
    with pytest.raises(FileExistsError):
        publish(spark.range(5), location)
    assert collect_sorted_ids(spark.read.parquet(str(location))) == [0, 1]


def test_default_output_dir_is_logged(spark, caplog):
    assert str(resolve_output_dir(spark, None)) in caplog.text


def test_stage_sequentially_deletes_intermediate_files(spark):
    intermediate_files = []

    def step(df):
        staged = stage(df)
        intermediate_files.extend(df.inputFiles() + staged.inputFiles())
        return staged.withColumn("id", col("id") + 1)

    assert collect_sorted_ids(stage_sequentially(spark.range(2), [step] * 3)) == [3, 4]
    assert intermediate_files and not any(
        Path(uri.removeprefix("file:")).exists() for uri in intermediate_files
    )


def test_staged_files_remain_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope():
        files = [
            Path(uri.removeprefix("file:"))
            for uri in stage(spark.range(3)).inputFiles()
        ]
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
        assert files and all(
            file.exists() and file.is_relative_to(checkpoint_dir) for file in files
        )
    assert not any(file.exists() for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
