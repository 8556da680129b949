"""Check that query plans have the properties needed to scale to large datasets."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, sequence

from payment_insights.catalog import JOBS
from payment_insights.operators.slices import MIN_SLICE_SETTING, bucketize
from payment_insights.sources.tables import Tables
from tests.support.comparing import collect_values, fetch_sql_records

REPORTS = [
    "velocity_risk",
    "impossible_travel",
    "customer_lifetime_value",
    "loan_default_risk",
    "engagement_metrics",
    "payment_corridors",
]
SELF_JOIN_PRONE_JOBS = [
    "borrower_debt_burden",
    "failed_payment_recovery",
    "user_velocity_windows",
    "engagement_calendar",
    "retention_cohorts",
    "monthly_revenue_by_stream",
]


def get_query_plan(df):
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def find_transaction_scans(plan):
    return [
        node for node in plan.split("\n\n") if "wallet_transactions.parquet" in node
    ]


@pytest.mark.parametrize("name", REPORTS + SELF_JOIN_PRONE_JOBS)
def test_single_pruned_scan_without_udfs_or_cross_joins(
    name, spark, sample_dir, side_by_side
):
    plan = side_by_side(lambda name: get_query_plan(JOBS[name](spark, sample_dir)))
    assert not re.search("Python|Pandas|CartesianProduct|BroadcastNestedLoopJoin", plan)
    scans = find_transaction_scans(plan)
    assert len(scans) <= 1
    assert not any("ip_address" in scan for scan in scans)


def test_velocity_risk_pushes_down_filter_and_shuffles_payments_once(spark, sample_dir):
    plan = get_query_plan(JOBS["velocity_risk"](spark, sample_dir))
    assert "EqualTo(transaction_status,Completed)" in find_transaction_scans(plan)[0]
    assert plan.count("hashpartitioning") == 1


def test_chained_per_user_transformations_share_one_shuffle(spark, sample_dir):
    plan = get_query_plan(JOBS["account_takeover_alerts"](spark, sample_dir))
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize("name", ["completed_payments", "classify_cross_border"])
def test_wallet_owners_are_not_broadcast_above_threshold(name, spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert "Broadcast" in get_query_plan(JOBS[name](spark, sample_dir))
    assert "Broadcast" not in get_query_plan(JOBS[name](session, sample_dir))


@pytest.mark.parametrize("name", ["customer_lifetime_value", "fraud_review_queue"])
def test_large_tables_are_ranked_without_a_single_partition(
    name, slicing_spark, sample_dir
):
    assert "SinglePartition" not in get_query_plan(
        JOBS[name](slicing_spark, sample_dir)
    )


# Each report's sort order, as a key function over the rows of its SQL definition.
SORT_KEYS = {
    "velocity_risk": lambda row: (
        -row["risk_score"],
        datetime.min - (row["transaction_date"] or datetime.max),
    ),
    "impossible_travel": lambda row: row["hours_between_transactions"],
    "customer_lifetime_value": lambda row: -row["total_customer_ltv"],
    "loan_default_risk": lambda row: -row["default_risk_score"],
    "loan_risk_short_card": lambda row: -row["default_risk_score"],
    "payment_corridors": lambda row: row["corridor_rank"],
}
# Number of tables each job stages when there are many hot keys.
STAGED_TABLE_COUNTS = {
    **dict.fromkeys(REPORTS, 0),
    "customer_lifetime_value": 1,
    "account_takeover_alerts": 1,
    "user_velocity_windows": 1,
    "payment_anomaly_model": 1,
    "fraud_confirmation_model": 2,
}


@pytest.mark.parametrize("name", SORT_KEYS)
def test_reports_preserve_sort_order_with_hot_keys(
    name, slicing_spark, awkward_dir, side_by_side
):
    rows = side_by_side(lambda name: JOBS[name](slicing_spark, awkward_dir).collect())
    expected = sorted(map(SORT_KEYS[name], fetch_sql_records(name, awkward_dir)))
    assert list(map(SORT_KEYS[name], rows)) == expected


@pytest.mark.parametrize("name", STAGED_TABLE_COUNTS)
def test_hot_keys_are_sliced_with_minimal_staging(
    name, spark, sample_dir, tmp_path, side_by_side
):
    def get_staged_row_counts(name):
        session = spark.newSession()
        session.conf.set(MIN_SLICE_SETTING, "500")
        session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
        session.conf.set("spark.checkpoint.dir", str(tmp_path / name))
        JOBS[name](session, sample_dir)
        staging_dirs = tmp_path.glob(f"{name}/scratch-*")
        return [
            spark.read.parquet(str(staging_dir)).count() for staging_dir in staging_dirs
        ]

    row_counts = side_by_side(get_staged_row_counts)
    assert len(row_counts) == STAGED_TABLE_COUNTS[name]
    assert (
        min(row_counts, default=0) < Tables(spark, sample_dir).transactions.count() / 4
    )


@pytest.mark.parametrize(
    "name, key",
    [("velocity_risk", "sender_wallet_id"), ("impossible_travel", "user_id")],
)
def test_hot_key_filter_is_pushed_down(name, key, spark, sample_dir):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_SETTING, "500")
    plan = get_query_plan(JOBS[name](session, sample_dir))
    assert re.search(rf"PushedFilters: .*(EqualTo|In)\({key},", plan)


def test_repartitions_by_slice_even_after_join_on_same_key(spark, sample_dir):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_SETTING, "500")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_query_plan(JOBS["wallet_statements"](session, sample_dir))
    assert re.search(r"hashpartitioning\(wallet_id#\w+, _slice#", plan)


def test_engagement_aggregates_by_wallet_and_day_before_joining_owners(
    spark, sample_dir
):
    plan = get_query_plan(JOBS["engagement_metrics"](spark, sample_dir))
    assert re.search(
        r"Keys \[2\]: \[sender_wallet_id.*\) BroadcastHashJoin", plan, re.DOTALL
    )


def test_bucketize_with_many_boundaries_avoids_optimizer_expression_blowup(spark):
    boundaries = sequence(lit(10), lit(5000), lit(10))
    bucketed_df = bucketize(spark.range(6000), col("id"), boundaries, 500, "slice")
    slice_df = bucketed_df.where("slice = 321")
    assert get_query_plan(slice_df).count("CASE") < 20
    assert sorted(collect_values(slice_df, "id")) == list(range(3210, 3220))


def test_top_senders_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_query_plan(JOBS["corridor_top_senders"](spark, sample_dir))
    assert re.search(r"row_number\(\), 5, Partial", plan)
