"""Check that jobs with exact results match their SQL definitions in rows, columns and types."""

from numbers import Number

import pytest

from payment_insights.catalog import JOBS
from payment_insights.sql_definitions import has_sql_definition
from tests.support.comparing import assert_matches_sql

JOBS_WITH_SQL_DEFINITIONS = [name for name in JOBS if has_sql_definition(name)]

# One job for each use of the operators that slice hot keys.
SLICED_JOBS = [
    "velocity_scores",
    "velocity_risk_prior",
    "velocity_bursts",
    "user_velocity_windows",
    "location_transitions",
    "travel_round_trips",
    "device_change_alerts",
    "amount_anomalies",
    "account_takeover_alerts",
    "fraud_rule_backtest",
    "fraud_review_queue",
    "raise_fraud_flags",
    "trace_fraud_funds",
    "failed_payment_recovery",
    "duplicate_payments",
    "wallet_statements",
    "applicant_activity",
    "borrower_debt_burden",
    "customer_value_full_tenure",
    "payment_corridors",
]

FIXED_ROW_COUNTS = {
    "run_all_reports": 6,
    "publish_catalog_reports": 11,
    "audit_primary_keys": 10,
    "audit_foreign_keys": 10,
}


def running(spark, data_dir):
    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        return result_df.dtypes, result_df.collect()

    return run_job


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
def test_matches_sql_on_sample_data(name, spark, sample_dir, side_by_side):
    dtypes, rows = side_by_side(running(spark, sample_dir))
    assert rows
    assert_matches_sql(name, sample_dir, dtypes, rows)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
def test_matches_sql_on_edge_case_data(name, spark, awkward_dir, side_by_side):
    dtypes, rows = side_by_side(running(spark, awkward_dir))
    assert rows
    assert_matches_sql(name, awkward_dir, dtypes, rows)


@pytest.mark.parametrize("name", SLICED_JOBS)
def test_matches_sql_with_sliced_hot_keys(
    name, slicing_spark, awkward_dir, side_by_side
):
    assert_matches_sql(
        name, awkward_dir, *side_by_side(running(slicing_spark, awkward_dir))
    )


@pytest.mark.parametrize("name", ["wallet_statements", "velocity_risk"])
def test_matches_sql_after_recomputing_lost_shuffle_data(
    name, slicing_spark, awkward_dir
):
    result_df = JOBS[name](slicing_spark, awkward_dir)
    result_df.collect()
    # Simulate losing the only executor by unregistering its map outputs, as Spark would.
    spark_env = slicing_spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(name, awkward_dir, result_df.dtypes, result_df.collect())


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(name, spark, empty_dir, side_by_side):
    dtypes, rows = side_by_side(running(spark, empty_dir))
    if name in JOBS_WITH_SQL_DEFINITIONS:
        assert_matches_sql(name, empty_dir, dtypes, rows)
    else:
        assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
        assert all(
            value == 0 for row in rows for value in row if isinstance(value, Number)
        )
        assert all(None not in row or "source" in row for row in rows)
