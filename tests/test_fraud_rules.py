"""Edge-case tests for the fraud rules, with hand-calculated expected values."""

from dataclasses import replace
from datetime import timedelta

import pytest

from payment_insights.plans.fraud import jobs, velocity
from payment_insights.rules import VelocityRules
from payment_insights.sources.schemas import FLAGS
from payment_insights.sources.tables import Tables
from tests.support.comparing import assert_same_rows, collect_values


@pytest.fixture(autouse=True)
def customers(business):
    for user_id in range(1, 7):
        business.user(user_id)


def at(time):
    return f"2024-01-01 {time}"


def test_velocity_window_includes_both_bounds_and_tied_timestamps(business):
    for time in ("10:00", "11:00", "11:00", "11:00:00.000001"):
        business.pay(1, at(time))
    scores = business.run(jobs.velocity_scores).orderBy("transaction_id")
    assert collect_values(scores, "transactions_last_hour") == [1, 3, 3, 3]


def test_velocity_report_is_sorted_by_risk_score_and_time_descending(business):
    for minute in range(10):
        business.pay(1, at(f"10:0{minute}"))
    business.pay(1, at("10:10"), "20000.00")
    report = business.run(jobs.velocity_risk)
    assert collect_values(report, "transaction_id", "risk_score", "risk_category") == [
        (11, 85, "High Risk - Block"),
        *((txn_id, 20, "Low Risk - Monitor") for txn_id in (10, 9, 8, 7, 6)),
        (5, 10, "Normal"),
        (4, 10, "Normal"),
    ]
    assert set(collect_values(report, "user_avg_transaction")) == {"1909.09"}


def test_volume_thresholds_are_exclusive(business):
    for wallet_id, amount in enumerate(
        ("5000.00", "5000.01", "10000.00", "10000.01"), start=1
    ):
        business.pay(wallet_id, amount=amount)
    business.pay(5, None, "6000.00")
    report = business.run(jobs.velocity_risk)
    assert collect_values(report, "transaction_id", "risk_score") == [
        (4, 25),
        (5, 15),
        (2, 15),
        (3, 15),
    ]


def test_velocity_excludes_failed_payments_and_other_wallets(business):
    business.wallet(11, user_id=1)
    for time in ("10:00", "10:10", "10:20"):
        business.pay(1, at(time))
    business.pay(1, at("10:15"), transaction_status="Failed")
    business.pay(11, at("10:15"))
    assert business.run(jobs.velocity_risk).isEmpty()


def test_null_amount_is_counted_but_not_summed(business):
    for time, amount in (
        ("10:00", None),
        ("10:10", "100"),
        ("10:20", "100"),
        ("10:30", "100"),
    ):
        business.pay(1, at(time), amount)
    columns = (
        "transactions_last_hour",
        "amount_last_hour",
        "user_avg_transaction",
        "risk_score",
    )
    assert collect_values(business.run(jobs.velocity_risk), *columns) == [
        (4, "300.00", "100.00", 10)
    ]


def test_only_default_baseline_includes_future_payments(business):
    business.pay(1, "2024-01-01", "2000.00")
    for day in range(11, 20):
        business.pay(1, f"2024-01-{day}")
    report = business.run(jobs.velocity_risk)
    assert collect_values(report, "user_avg_transaction", "risk_category") == [
        ("290.00", "Medium Risk - Review")
    ]
    assert business.run(jobs.velocity_risk_prior).isEmpty()


def test_velocity_rules_are_configurable(business):
    for time in ("10:00", "10:04", "10:30"):
        business.pay(1, at(time))
    strict_rules = replace(
        VelocityRules(), window=timedelta(minutes=5), count_above=((1, 50),)
    )
    tables = business.run(Tables)
    report = velocity.velocity_risk(
        tables.transactions, tables.wallets, tables.users, strict_rules
    )
    assert collect_values(report, "transaction_id", "risk_category") == [
        (2, "High Risk - Block")
    ]


def test_impossible_travel_uses_unrounded_gap_and_sorts_shortest_first(business):
    business.wallet(16, user_id=6)
    for wallet_id in range(1, 7):
        business.pay(wallet_id, at("00:00"), country_code="US")
    business.pay(1, at("04:00"), country_code="GB")
    business.pay(2, at("03:59:59"), country_code="GB")
    business.pay(3, at("12:00"), country_code="GB")
    business.pay(4, at("00:10"), country_code=None)
    business.pay(4, at("00:20"), country_code="GB")
    business.pay(5, at("00:00"), country_code="GB")
    business.pay(16, at("01:00"), country_code="GB")
    report = business.run(jobs.impossible_travel)
    assert collect_values(
        report, "username", "hours_between_transactions", "anomaly_type"
    ) == [
        ("user5", "0.00", "Impossible Travel"),
        ("user6", "1.00", "Impossible Travel"),
        ("user2", "4.00", "Impossible Travel"),
        ("user1", "4.00", "Suspicious Travel"),
    ]


def test_round_trips_may_overlap(business):
    for minute, country in enumerate(("A", "B", None, "B", "A", "B")):
        business.pay(1, at(f"10:0{minute}"), country_code=country)
    trips = business.run(jobs.travel_round_trips).orderBy("first_transaction_id")
    assert collect_values(
        trips, "first_transaction_id", "home_country", "payments", "total_amount"
    ) == [
        (2, "A", 2, "200.00"),
        (5, "B", 1, "100.00"),
    ]


def test_amount_baseline_is_robust_to_outliers(business):
    for amount in ("10", "11", "12", "13", "22", "22.01", "11", "90000"):
        business.pay(1, amount=amount)
    anomalies = business.run(jobs.amount_anomalies).orderBy("amount")
    assert collect_values(anomalies, "amount", "median_amount", "median_deviation") == [
        (amount, "12.00", "1.00") for amount in ("22.00", "22.01", "90000.00")
    ]


def test_amount_flag_requires_twice_the_mean_when_mean_is_negative(business):
    for day, amount in enumerate(("-300.00", "0.00", "0.00"), start=1):
        business.pay(1, f"2024-01-0{day}", amount)
    assert collect_values(business.run(jobs.velocity_scores), "size_points") == [
        30,
        30,
        30,
    ]
    assert sorted(
        collect_values(business.run(jobs.raise_fraud_flags), "transaction_id")
    ) == [2, 3]


@pytest.mark.parametrize(
    "stored_ids, new_id", [((1, 2, 7, 2**63 - 1), 8), ((2**63 - 1,), 1)]
)
def test_new_flag_ids_do_not_overflow_when_max_bigint_is_taken(
    business, stored_ids, new_id
):
    business.pay(1, amount="6000.00")
    for flag_id in stored_ids:
        business.flag(None, flag_id=flag_id)
    assert collect_values(business.run(jobs.raise_fraud_flags), "flag_id") == [new_id]


def test_raising_flags_is_idempotent_and_preserves_investigation_status(
    business, output_dir
):
    business.pay(1, at("10:00"), "6000.00", country_code="US", device_type="Web")
    business.pay(1, at("10:30"), "6000.00", country_code="GB", device_type="API")
    business.flag(1, "Cleared", flag_id=70, flag_type="Velocity")
    for _ in range(2):
        business.run(jobs.raise_fraud_flags, output_dir=output_dir)
    merged = business.spark.read.parquet(f"{output_dir}/fraud_flags").orderBy("flag_id")
    assert merged.schema == FLAGS.schema
    assert collect_values(
        merged, "flag_id", "transaction_id", "flag_type", "investigation_status"
    ) == [
        (70, 1, "Velocity", "Cleared"),
        (71, 2, "Device_Change", "Open"),
        (72, 2, "Geographic", "Open"),
        (73, 2, "Velocity", "Open"),
    ]

    before = merged.collect()
    business.rows[FLAGS.name] = [row.asDict() for row in before]
    assert business.run(jobs.raise_fraud_flags, output_dir=output_dir).isEmpty()
    assert_same_rows(
        business.spark.read.parquet(f"{output_dir}/fraud_flags").collect(), before
    )
