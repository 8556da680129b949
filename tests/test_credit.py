"""Tests for scorecards, repayment schedules and debt burden against hand-calculated values."""

import pytest

from payment_insights.plans.credit import jobs
from payment_insights.sources.schemas import USERS
from tests.support.comparing import collect_values


def apply_for_loan(business, user_id, rate="0.00", **overrides):
    defaults = {"monthly_income": "2000.00", "application_date": "2024-04-01"}
    return business.loan(user_id, "12000.00", rate, 12, **defaults | overrides)


def test_scorecards_return_recommendations_in_descending_risk_order(business):
    business.user(1)
    business.add(USERS, user_id=2)
    for _ in range(5):
        business.pay(1, "2024-03-01")
    apply_for_loan(business, 1, credit_score=700, employment_status="Employed")
    apply_for_loan(business, 1, credit_score=650, employment_status="Self-Employed")
    apply_for_loan(
        business, 2, "10.00", credit_score=540, employment_status="Unemployed"
    )
    apply_for_loan(business, 2, monthly_income=None)

    decision_columns = ("loan_id", "default_risk_score", "recommendation")
    report_df = business.run(jobs.loan_default_risk)
    assert collect_values(
        report_df, *decision_columns, "dti_ratio_pct", "payment_to_income_pct"
    ) == [
        (3, 100, "High Risk - Reject", "50.00", "55.00"),
        (2, 40, "Medium Risk - Manual Review", "50.00", "50.00"),
        (1, 20, "Low Risk - Approve with Conditions", "50.00", "50.00"),
        (4, 10, "Low Risk - Auto Approve", None, None),
    ]
    assert collect_values(
        business.run(jobs.loan_risk_short_card), *decision_columns
    ) == [
        (3, 80, "High Risk - Reject"),
        (1, 20, "Low Risk - Approve"),
        (2, 20, "Low Risk - Approve"),
        (4, 10, "Low Risk - Approve"),
    ]


def test_activity_window_starts_at_midnight_90_days_before_application(business):
    business.user(1)
    apply_for_loan(business, 1)
    for timestamp in (
        "2024-01-01 23:59:59",
        "2024-01-02 00:00",
        "2024-04-01 00:00",
        "2024-05-01",
    ):
        business.pay(1, timestamp)
    business.pay(1, "2024-03-01", transaction_status="Failed")
    count_columns = (
        "transaction_count_last_90_days",
        "transactions_before_application",
    )
    assert collect_values(business.run(jobs.applicant_activity), *count_columns) == [
        (4, 2)
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.loan_default_risk,
        jobs.loan_risk_short_card,
        jobs.loan_score_factors,
        jobs.loan_affordability,
    ],
)
def test_loans_with_zero_income_or_term_are_quarantined(business, output_dir, job):
    business.user(1)
    apply_for_loan(business, 1)
    apply_for_loan(business, 1, monthly_income="0.00")
    business.loan(None, "100.00", "5.00", 0)
    assert collect_values(business.run(job, output_dir=output_dir), "loan_id") == [1]
    quarantined_df = business.spark.read.parquet(
        f"{output_dir}/quarantine/unscorable_loans"
    )
    assert sorted(collect_values(quarantined_df, "loan_id", "reason")) == [
        (2, "zero_income"),
        (3, "zero_term"),
    ]


def test_extreme_ratios_preserve_precision(business):
    business.user(1)
    business.loan(1, "9999999999999.99", "999.99", 1, monthly_income="0.01")
    business.loan(
        1, "9999999999999.99", "999.99", -(2**31), monthly_income="9999999999999.99"
    )
    ratios = collect_values(
        business.run(jobs.loan_default_risk), "dti_ratio_pct", "payment_to_income_pct"
    )
    assert ratios == [
        ("99999999999999900.00", "183332499999999816.67"),
        ("0.00", "83.33"),
    ]


def test_final_instalment_absorbs_rounding_and_due_dates_do_not_drift(
    business, output_dir
):
    business.loan(1, "100.00", "0.00", 3, "Disbursed", approval_date="2024-01-31")
    business.loan(1, "100.00", None, 3, "Disbursed", approval_date="2024-01-31")
    business.loan(
        1, "100.00", "0.00", 2**31 - 1, "Disbursed", approval_date="2024-01-31"
    )
    schedule_df = business.run(jobs.loan_repayment_schedule, output_dir=output_dir)
    assert collect_values(
        schedule_df.orderBy("instalment"), "due_date", "payment", "remaining"
    ) == [
        ("2024-02-29", "33.33", "66.67"),
        ("2024-03-31", "33.33", "33.34"),
        ("2024-04-30", "33.34", "0.00"),
    ]
    quarantined_df = business.spark.read.parquet(
        f"{output_dir}/quarantine/unschedulable_loans"
    )
    assert sorted(collect_values(quarantined_df, "reason")) == [
        "missing_interest_rate",
        "term_beyond_calendar",
    ]


def test_debt_burden_counts_only_other_loans_between_approval_and_maturity(business):
    business.loan(
        1,
        "100.00",
        "0.00",
        3,
        approval_date="2024-01-31",
        application_date="2024-01-31",
    )
    business.loan(1, None, None, 2**31 - 1, approval_date="2024-04-30")
    for day in ("2024-01-30", "2024-01-31", "2024-04-29", "2024-04-30"):
        business.loan(1, "10.00", "0.00", 1, "Rejected", application_date=day)
    burden_df = business.run(jobs.borrower_debt_burden).orderBy("loan_id")
    monthly_payment = pytest.approx(100 / 3)
    assert collect_values(burden_df, "running_loans", "running_payments") == [
        (0, 0.0),
        (0, 0.0),
        (1, monthly_payment),
        (1, monthly_payment),
        (1, 0.0),
    ]
