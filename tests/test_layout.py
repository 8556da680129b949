"""Tests that table layouts preserve the input rows and support partition pruning."""

from datetime import datetime
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq

from payment_insights.plans.loading import jobs, layout
from payment_insights.sources.schemas import LOANS, TRANSACTIONS, WALLETS
from payment_insights.sources.tables import Tables
from tests.support.comparing import assert_same_rows


def list_data_files(directory):
    return sorted(Path(directory).rglob("part-*.parquet"))


def assert_sorted_across_files(directory, *columns):
    for _, files in groupby(list_data_files(directory), key=lambda file: file.parent):
        rows = [
            row
            for file in files
            for row in pq.ParquetFile(file).read(columns).to_pylist()
        ]
        sort_keys = [
            [(row[name] is not None, row[name]) for name in columns] for row in rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_transaction_layout_preserves_rows_and_is_idempotent(
    spark, awkward_dir, output_dir
):
    for _ in range(2):
        written = jobs.layout_transactions(spark, awkward_dir, output_dir)
    assert written.schema == TRANSACTIONS.schema
    assert (
        spark.read.parquet(f"{output_dir}/{TRANSACTIONS.name}").count()
        == written.count()
    )
    assert_same_rows(
        written.collect(), Tables(spark, awkward_dir).transactions.collect()
    )
    assert_sorted_across_files(output_dir, "sender_wallet_id", "transaction_date")


def test_lookups_prune_month_and_status_partitions(spark, awkward_dir, output_dir):
    rows = jobs.layout_transactions(spark, awkward_dir, output_dir).collect()
    start = datetime(2024, 3, 10, 2, 30)
    end = datetime(2024, 3, 11, 1, 30)
    in_range = [row for row in rows if start <= (row.transaction_date or end) < end]
    df = spark.read.parquet(f"{output_dir}/{TRANSACTIONS.name}")

    def corrupt_files_outside(partition_dir):
        # Corrupt the files that should be pruned so that any attempt to read them fails.
        for file in list_data_files(output_dir):
            if partition_dir not in file.parts:
                file.write_bytes(b"x" * file.stat().st_size)

    corrupt_files_outside("transaction_month=2024-03-01")
    by_sender = layout.filter_by_sender_wallet(df, 100, start, end).collect()
    assert by_sender
    assert_same_rows(
        by_sender, [row for row in in_range if row.sender_wallet_id == 100]
    )

    corrupt_files_outside("status_group=other")
    by_status = layout.filter_by_status(df, "Completed ", start, end).collect()
    assert by_status
    assert_same_rows(
        by_status, [row for row in in_range if row.transaction_status == "Completed "]
    )


def test_wallet_and_loan_layout_preserves_rows_and_is_idempotent(
    spark, awkward_dir, output_dir
):
    for _ in range(2):
        holdings = jobs.layout_wallets_and_loans(spark, awkward_dir, output_dir)
    wallets, loans = (
        Tables(spark, awkward_dir).read(spec).collect() for spec in (WALLETS, LOANS)
    )
    assert_same_rows(Tables(spark, output_dir).wallets.collect(), wallets)
    assert_same_rows(Tables(spark, output_dir).loans.collect(), loans)
    assert_same_rows(
        holdings.collect(),
        [
            (WALLETS.name, *r[:2], r.wallet_type, r.balance, r.created_date)
            for r in wallets
        ]
        + [
            (LOANS.name, *r[:2], r.loan_status, r.loan_amount, r.application_date)
            for r in loans
        ],
    )
    assert_sorted_across_files(f"{output_dir}/{WALLETS.name}", "user_id")
    assert_sorted_across_files(f"{output_dir}/{LOANS.name}", "user_id", "loan_status")
