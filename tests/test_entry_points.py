"""Tests for the nightly run and the CLI."""

from datetime import date
from pathlib import Path

import pytest

from payment_insights.catalog import JOBS
from payment_insights.cli import main
from payment_insights.plans.reports import publish_catalog_reports, run_all_reports
from payment_insights.sources.schemas import (
    FLAGS,
    LOANS,
    STORED_TABLES,
    TRANSACTIONS,
    WALLETS,
)
from payment_insights.sources.tables import Tables
from tests.support.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_values,
    fetch_sql_records,
)

CONTROL_COLUMNS = {
    "velocity_risk": "risk_score",
    "impossible_travel": "hours_between_transactions",
    "customer_lifetime_value": "total_customer_ltv",
    "loan_default_risk": "default_risk_score",
    "engagement_metrics": "daily_volume",
    "payment_corridors": "fx_revenue",
}


def test_nightly_run_is_idempotent(spark, awkward_dir, output_dir):
    for _ in range(2):
        control_totals_df = run_all_reports(spark, awkward_dir, output_dir)

    expected = []
    for name, column in CONTROL_COLUMNS.items():
        report_df = spark.read.parquet(f"{output_dir}/reports/{name}")
        rows = report_df.collect()
        assert_matches_sql(name, awkward_dir, report_df.dtypes, rows)
        expected.append((name, len(rows), sum(row[column] or 0 for row in rows)))
    assert_same_rows(control_totals_df.collect(), expected)

    assert not spark.read.parquet(f"{output_dir}/quarantine/unscorable_loans").isEmpty()
    source_tables = Tables(spark, awkward_dir)
    output_tables = Tables(spark, f"{output_dir}/tables")
    for spec in (TRANSACTIONS, WALLETS, LOANS):
        assert_same_rows(
            output_tables.read(spec).collect(), source_tables.read(spec).collect()
        )


def test_nightly_run_fails_before_writing_if_table_is_missing(business, tmp_path):
    with pytest.raises(Exception, match="fraud_flags"):
        run_all_reports(
            business.spark, business.write(without=[FLAGS]), str(tmp_path / "output")
        )
    assert not (tmp_path / "output").exists()


def test_catalog_and_file_sources_produce_same_control_totals(
    spark, awkward_dir, tmp_path
):
    spark.sql(f"CREATE DATABASE theirs LOCATION '{tmp_path}/theirs'")
    for spec in STORED_TABLES.values():
        rows = Tables(spark, awkward_dir).read(spec)
        rows.select(*reversed(rows.columns)).write.saveAsTable(f"theirs.{spec.name}")
    expected = []
    for name, column in CONTROL_COLUMNS.items():
        rows = fetch_sql_records(name, awkward_dir)
        expected.append((name, len(rows), sum(row[column] or 0 for row in rows)))
    assert_same_rows(run_all_reports(spark, "catalog:theirs").collect(), expected)

    published_df = publish_catalog_reports(spark, "catalog:theirs").filter(
        "table_role = 'report'"
    )
    assert_same_rows(published_df.drop("table_role", "as_of").collect(), expected)
    with pytest.raises(Exception, match="users"):
        publish_catalog_reports(spark, "catalog:default")


def test_publish_overwrites_reports_and_records_as_of_date(business, output_dir):
    business.user(1, account_tier="Premium", registration_date="2024-01-01")
    business.pay(1)
    business.loan(1, "1.00", "0.00", 0)
    options = {"output_dir": output_dir, "database": "nightly"}
    first_run_df = business.run(publish_catalog_reports, as_of="today", **options)
    assert {row.as_of for row in first_run_df.collect()} == {None, date.today()}
    file_count = len(list(Path(output_dir).rglob("*.parquet")))

    second_run_df = business.run(publish_catalog_reports, as_of="2024-03-01", **options)
    rows_by_table = {
        row[0]: row[1:] for row in collect_values(second_run_df, *second_run_df.columns)
    }
    assert rows_by_table["users"] == ("source", 1, None, None)
    assert rows_by_table["customer_lifetime_value"] == (
        "report",
        1,
        "21.50",
        "2024-03-01",
    )
    assert business.spark.table("nightly.unscorable_loans").count() == 1
    assert len(list(Path(output_dir).rglob("*.parquet"))) == file_count


def test_cli_accepts_today_as_as_of_date(business, output_dir):
    registration_date = date.today().replace(year=2020, day=1)
    business.user(1, account_tier="Premium", registration_date=registration_date)
    command = ["run", "customer_value_full_tenure", "--data", business.write()]
    main([*command, "--as-of", "today", "--output", output_dir])
    result_df = business.spark.read.parquet(
        f"{output_dir}/results/customer_value_full_tenure"
    )
    assert collect_values(result_df, "tenure_months") == [
        12 * (date.today().year - 2020)
    ]


def test_cli_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)


def test_cli_run_applies_options_and_prints_or_writes_result(
    business, output_dir, capsys
):
    business.user(1, account_tier="Premium", registration_date="2024-01-01")
    command = [
        "run",
        "subscription_revenue",
        "--data",
        business.write(),
        "--as-of",
        "2024-03-01",
    ]
    main(command)
    assert "|20.00" in capsys.readouterr().out
    main([*command, "--output", output_dir])
    result_df = business.spark.read.parquet(
        f"{output_dir}/results/subscription_revenue"
    )
    assert collect_values(result_df, "subscription_revenue") == ["20.00"]


def test_cli_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "velocity_risk", "--data", "anywhere", "--as-of", "2024-03-01"])
    assert "velocity_risk takes no as_of" in capsys.readouterr().err
