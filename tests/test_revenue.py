"""Hand-calculated tests for customer value, which is prone to one-cent rounding errors."""

from datetime import date

from payment_insights.plans.revenue import jobs
from tests.support.comparing import collect_values

REVENUE_STREAM_COLUMNS = (
    "transaction_fee_revenue",
    "loan_interest_revenue",
    "subscription_revenue",
)
REVENUE_TOTAL_COLUMNS = ("total_customer_ltv", "avg_monthly_revenue")


def test_months_active_resets_yearly_but_full_tenure_does_not(business):
    business.user(1, account_tier="Premium", registration_date="2023-04-30")
    business.user(2, account_tier="Business", registration_date="2023-06-30")
    business.pay(1, amount="1000.00")
    business.pay(2, amount="1000.00")
    business.loan(1, "1200.00", "10.00", 12, "Disbursed")

    report_df = business.run(jobs.customer_lifetime_value)
    assert collect_values(
        report_df, "months_active", *REVENUE_STREAM_COLUMNS, *REVENUE_TOTAL_COLUMNS
    ) == [
        (2, "15.00", "120.00", "20.00", "155.00", "77.50"),
        (0, "15.00", "0.00", "0.00", "15.00", None),
    ]
    full_tenure_df = business.run(jobs.customer_value_full_tenure).orderBy("user_id")
    assert collect_values(full_tenure_df, "tenure_months", *REVENUE_TOTAL_COLUMNS) == [
        (14, "275.00", "19.64"),
        (12, "315.00", "26.25"),
    ]


def test_borrower_without_payments_appears_only_in_full_tenure_report(business):
    business.user(1)
    business.loan(1, "1200.00", "10.00", 12)
    assert business.run(jobs.customer_lifetime_value).isEmpty()
    assert collect_values(
        business.run(jobs.customer_value_full_tenure), *REVENUE_STREAM_COLUMNS
    ) == [("0.00", "120.00", "0.00")]


def test_revenue_is_divided_and_rounded_only_once(business):
    loans = [("1000000.00", "12.00", 7), ("599.99", "0.01", 1), ("5.40", "1.00", 1)]
    for user_id, (loan, payment_amount) in enumerate(
        zip(loans, ("0.00", "0.00", "0.30")), start=1
    ):
        business.user(user_id)
        business.loan(user_id, *loan)
        business.pay(user_id, amount=payment_amount)
    revenue_df = business.run(jobs.combine_revenue).orderBy("user_id")
    assert collect_values(
        revenue_df, *REVENUE_STREAM_COLUMNS[:2], "total_customer_ltv"
    ) == [
        ("0.00", "70000.00", "70000.00"),
        ("0.00", "0.00", "0.00"),
        ("0.00", "0.00", "0.01"),
    ]


def test_largest_possible_loan_does_not_overflow(business):
    business.user(1)
    business.pay(1, amount="9999999999999.99")
    business.loan(1, "9999999999999.99", "999.99", 2**31 - 1)
    assert collect_values(
        business.run(jobs.customer_lifetime_value), "total_customer_ltv"
    ) == ["17895518101512732104481.90"]


def test_tied_totals_share_a_rank_and_skip_the_next(business):
    for user_id, amount in enumerate(("500.00", "1000.00", "1000.00"), start=1):
        business.user(user_id)
        business.pay(user_id, amount=amount)
    report_df = business.run(jobs.customer_lifetime_value)
    assert collect_values(report_df, "user_id", "customer_value_rank") == [
        (2, 1),
        (3, 1),
        (1, 3),
    ]


def test_tenure_counts_completed_months_up_to_the_as_of_date(business):
    for user_id, day in enumerate(
        ("2024-05-31", "2023-04-30", "2024-08-15", None), start=1
    ):
        business.user(user_id, account_tier="Premium", registration_date=day)

    def get_tenure_months(**options):
        revenue_df = business.run(jobs.subscription_revenue, **options)
        return collect_values(revenue_df.orderBy("user_id"), "tenure_months")

    assert get_tenure_months() == [0, 14, -1, None]
    assert get_tenure_months(as_of=date(2025, 2, 28)) == [8, 21, 6, None]


def test_recurring_revenue_starts_next_month_and_ends_at_as_of_month(business):
    business.user(1, account_tier="Business", registration_date="2024-01-31")
    business.loan(1, "1200.00", "10.00", 1, approval_date="2024-01-15")
    business.loan(1, "600.00", "10.00", 2**31 - 1, approval_date="2024-02-01")
    revenue_df = business.run(jobs.monthly_revenue_by_stream, as_of=date(2024, 3, 2))
    assert sorted(
        collect_values(revenue_df, "revenue_stream", "revenue_month", "revenue")
    ) == [
        ("interest", "2024-02-01", "10.00"),
        ("interest", "2024-03-01", "5.00"),
        ("subscriptions", "2024-02-01", "25.00"),
        ("subscriptions", "2024-03-01", "25.00"),
    ]
