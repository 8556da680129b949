"""Check that a hot key is distributed across more tasks as it grows, without changing results."""

import pytest
from pyspark.sql.functions import count, expr, spark_partition_id

from payment_insights.operators import task_sizes
from payment_insights.operators.scan import RowNumber, scan
from payment_insights.operators.slices import Slices
from payment_insights.plans.payments.senders import completed_payments, with_sender


@pytest.fixture
def shuffling_spark(spark):
    """Return a session with two shuffle partitions and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def wallets_and_users(spark):
    wallets_df = spark.range(1000).selectExpr(
        "id AS wallet_id", "nullif(id div 2, 7) AS user_id"
    )
    users_df = spark.range(490).selectExpr(
        "id AS user_id",
        "string(id) AS username",
        "'Basic' AS account_tier",
        "date'2024-01-01' AS registration_date",
    )
    return wallets_df, users_df


@pytest.mark.parametrize("with_users", [False, True])
def test_owner_join_distributes_hot_wallet_across_tasks(shuffling_spark, with_users):
    wallets_df, users_df = wallets_and_users(shuffling_spark)
    transactions_df = shuffling_spark.range(4_000_000).selectExpr(
        "id AS transaction_id",
        "if(id % 2 = 0, 1, 100 + id % 800) AS sender_wallet_id",
        "'Completed' AS transaction_status",
    )
    payments_df = completed_payments(
        transactions_df, wallets_df, users_df if with_users else None
    )
    aggs = [count("*"), expr("count_if(user_id = sender_wallet_id div 2)")]
    _, sizes, match_counts = zip(
        *payments_df.groupBy(spark_partition_id()).agg(*aggs).collect()
    )
    assert sum(sizes) == sum(match_counts) == 4_000_000
    assert max(sizes) < 1_000_000


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("busy", ["1, 14, 999, 5000, NULL", "id % 1100"])
def test_salted_wallet_join_matches_unsalted_join(
    shuffling_spark, monkeypatch, how, busy
):
    sample_fn = task_sizes.task_sample
    monkeypatch.setattr(
        task_sizes, "task_sample", lambda df, key, *_: sample_fn(df, key, 1000)
    )
    wallets_df, users_df = wallets_and_users(shuffling_spark)
    transactions_df = shuffling_spark.range(10_000).selectExpr(
        "nullif(id div 2, 3) AS transaction_id",
        f"if(id % 7 < 5, get(array({busy}), int(id % 7)), id % 1100) AS sender_wallet_id",
    )
    unsalted_df = with_sender(transactions_df, wallets_df, users_df, how)
    salted_df = with_sender(
        transactions_df, wallets_df, users_df, how, "transaction_id"
    )
    assert salted_df.schema == unsalted_df.schema
    assert sorted(salted_df.collect(), key=str) == sorted(
        unsalted_df.collect(), key=str
    )
    assert salted_df.rdd.getNumPartitions() >= 10


@pytest.mark.parametrize("keys", [["key"], []])
def test_hot_key_slicing_scales_task_count_instead_of_task_size(shuffling_spark, keys):
    df = shuffling_spark.range(4_000_000).selectExpr("id div 4000000 AS key", "id")
    numbered_df = scan(df, keys, ["id"], {"number": RowNumber()}).filter(
        "number = id + 1"
    )
    sizes = [
        size for _, size in numbered_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 4_000_000
    assert max(sizes) < 1_200_000


@pytest.mark.parametrize("size", [200_000, 3_000_000])
def test_slice_boundaries_estimate_total_row_count(spark, size):
    df = spark.range(size).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    assert Slices.find(df, ["key"], ["id"]).estimated_rows == pytest.approx(
        size, rel=0.2
    )
