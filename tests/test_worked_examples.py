"""Small hand-calculated test cases, each covering a boundary value, a null and a tie."""

from datetime import date

from pytest import approx

from payment_insights.catalog import JOBS
from payment_insights.sources.schemas import DEFAULTS, REPAYMENTS, ROUTES
from tests.support.comparing import assert_same_rows, collect_values

JAN, FEB, MAR, APR = (f"2024-0{month}-01" for month in (1, 2, 3, 4))
END_OF_JAN = "2024-01-31 23:59:59.999999"


def at(time, day=1):
    return (
        f"2024-01-{day:02} {time}" if len(time) > 5 else f"2024-01-{day:02} {time}:00"
    )


def assert_job_output(business, job_name, expected, **options):
    result_df = business.run(JOBS[job_name], **options)
    assert_same_rows(collect_values(result_df, *result_df.columns), expected)


def add_users(business, count, **fields):
    for user_id in range(1, count + 1):
        business.user(user_id, **fields)


def add_users_by_country(business, *countries):
    for user_id, country in enumerate(countries, 1):
        business.user(user_id, country=country)


def test_pass_through_wallets(business):
    for wallet_id in range(1, 6):
        business.wallet(wallet_id, None)
        business.pay(None, at("10:00"), "100.00", to=wallet_id)
    business.pay(1, at("10:30"), None)
    business.pay(1, at("10:00", day=2), "80.00")
    business.pay(2, at("10:00:00.000001", day=2), "90.00")
    business.pay(3, at("10:00"), "90.00")
    business.pay(4, at("11:00"), "79.99")
    business.pay(5, at("10:01"), "100.00")
    business.pay(None, at("12:00"), "5.00", to=5)
    expected = [(1, 1, 1, "80.00", 86400.0, 1.0), (5, 2, 1, "100.00", 60.0, 0.5)]
    assert_job_output(business, "pass_through_wallets", expected)


def test_loan_book_exposure(business):
    business.user(1)
    for approval_date in ("2024-03-30", "2024-03-31", "2024-04-01", "2024-07-01", None):
        business.loan(
            1, "1200.00", "0.00", 12, "Disbursed", approval_date=approval_date
        )
    for status in ("Repaid", "Repaid", "Repaid", "Defaulted"):
        business.loan(1, None, "0.00", 12, status)
    expected = [("Low Risk - Auto Approve", 3, "2800.00", 4, 0.25, 700.0)]
    assert_job_output(business, "loan_book_exposure", expected)


def test_merchant_category_revenue(business):
    add_users(business, 2)
    for user_id, time, amount, category in [
        (1, JAN, "0.50", "Fuel"),
        (1, END_OF_JAN, "0.50", "Fuel"),
        (2, JAN, "1.00", "Water"),
        (2, JAN, None, "Fuel"),
        (2, JAN, "9.00", None),
        (2, FEB, "0.00", "Fuel"),
    ]:
        business.pay(user_id, time, amount, merchant_category=category)
    expected = [
        (JAN, "Fuel", None, 1, 2, "1.00", "0.02", 0.5),
        (JAN, "Water", None, 1, 1, "1.00", "0.02", 0.5),
        (FEB, "Fuel", None, 1, 1, "0.00", "0.00", None),
    ]
    assert_job_output(business, "merchant_category_revenue", expected)


def test_velocity_bursts(business):
    add_users(business, 2)
    for time in ("10:00", "10:00", "10:00", "10:00", "11:00"):
        business.pay(1, at(time), None)
    business.pay(1, at("12:00:00.000001"), "5000.01")
    business.pay(2, at("10:00"), "5000.00")
    expected = [
        (1, at("10:00"), at("11:00"), 5, None, 5),
        (1, at("12:00:00.000001"), at("12:00:00.000001"), 1, "5000.01", 1),
    ]
    assert_job_output(business, "velocity_bursts", expected)


def test_user_velocity_windows(business):
    business.user(1)
    business.wallet(2, 1)
    business.pay(1, at("10:00"), None, to=7)
    business.pay(2, at("11:00"), "1.00", to=7)
    business.pay(1, at("11:00"), "2.00", to=8)
    business.pay(1, at("11:00", day=2), "4.00")
    business.pay(1, at("11:00:00.000001", day=8), "8.00")
    expected = [
        (1, 1, 1, 1, 1, None, None, None, 1),
        (2, 1, 3, 3, 3, "3.00", "3.00", "3.00", 2),
        (3, 1, 3, 3, 3, "3.00", "3.00", "3.00", 2),
        (4, 1, 1, 3, 4, "4.00", "7.00", "7.00", 2),
        (5, 1, 1, 1, 2, "8.00", "8.00", "12.00", 0),
    ]
    assert_job_output(business, "user_velocity_windows", expected)


def test_account_takeover_alerts(business):
    business.user(1)
    for time, amount, receiver_id, country, device in [
        ("00:00", "1.00", 7, "XA", "Web"),
        ("12:00", "2.00", 8, "XB", "API"),
        ("12:00", "4.00", 9, "XA", None),
        ("13:00", "8.00", 9, "XB", "Web"),
        ("13:00:00.000001", None, None, "XA", "API"),
    ]:
        business.pay(
            1, at(time), amount, receiver_id, country_code=country, device_type=device
        )
    expected = [
        (3, 1, at("12:00"), False, True, 3, "14.00"),
        (5, 1, at("13:00:00.000001"), True, False, 1, None),
    ]
    assert_job_output(business, "account_takeover_alerts", expected)


def test_device_change_alerts(business):
    business.user(1)
    for time, device in [
        ("10:00", "Web"),
        ("10:00", ""),
        ("10:15", None),
        ("10:30", "Web"),
    ]:
        business.pay(1, at(time), device_type=device)
    business.pay(1, None, device_type="API")
    expected = [
        (2, 1, at("10:00"), "Web", "", 0.0, True),
        (4, 1, at("10:30"), "", "Web", 0.5, False),
    ]
    assert_job_output(business, "device_change_alerts", expected)


def test_fraud_rule_backtest(business):
    add_users(business, 4)
    velocity_hit_id, _, false_negative_id = (
        business.pay(user_id, amount=amount)
        for user_id, amount in enumerate(["5000.01", "10000.00", "5000.00"], 1)
    )
    business.pay(4, at("10:00"), None, country_code="XA")
    travel_hit_id = business.pay(4, at("14:00"), None, country_code="XB")
    for payment_id in (
        velocity_hit_id,
        velocity_hit_id,
        false_negative_id,
        travel_hit_id,
    ):
        business.flag(payment_id)
    expected = [
        ("velocity", 15, 2, 1, "5000.01", 0.5, 1 / 3),
        ("travel", 4, 0, 0, "0.00", None, 0.0),
        ("travel", 12, 1, 1, "0.00", 1.0, 1 / 3),
    ]
    assert_job_output(business, "fraud_rule_backtest", expected)


def test_fraud_flag_outcomes(business):
    payment_id = business.pay(1, amount="7.00", transaction_status="Failed")
    for flagged_id, status, score in [
        (payment_id, "Confirmed_Fraud", "10.00"),
        (payment_id, "Confirmed_Fraud", "15.00"),
        (99, "Confirmed_Fraud", None),
        (payment_id, "Cleared", None),
        (payment_id, "open", None),
    ]:
        business.flag(flagged_id, status, risk_score=score, flagged_date=END_OF_JAN)
    business.flag(payment_id, "Open", flagged_date=FEB)
    business.flag(None, None, flag_type="Velocity")
    expected = [
        (JAN, None, 5, 0, 1, 3, 0.75, 12.5, 1, "7.00"),
        (FEB, None, 1, 1, 0, 0, None, None, 0, "0.00"),
        (None, "Velocity", 1, 0, 0, 0, None, None, 0, "0.00"),
    ]
    assert_job_output(business, "fraud_flag_outcomes", expected)


def test_fraud_review_queue(business):
    business.user(1)
    unscored, undated, first, second, fraud = (
        business.pay(wallet_id) for wallet_id in (9, 1, 1, 1, 1)
    )
    business.flag(unscored, "Open", flagged_date=at("09:00"))
    business.flag(undated, "Open", risk_score="50.00")
    business.flag(second, "Open", risk_score="0.00", flagged_date=at("12:00"))
    for payment_id in (first, second, fraud):
        business.flag(payment_id, "Open", risk_score="50.00", flagged_date=at("11:00"))
    business.flag(fraud)
    business.flag(fraud)
    expected = [
        (1, first, 1, "100.00", 1, "50.00", at("11:00"), 1),
        (2, second, 1, "100.00", 2, "50.00", at("11:00"), 1),
        (3, undated, 1, "100.00", 1, "50.00", None, 1),
        (4, unscored, None, "100.00", 1, None, at("09:00"), 0),
    ]
    assert_job_output(business, "fraud_review_queue", expected)


def test_shared_ip_accounts(business):
    add_users(business, 3)
    business.wallet(4, 1)
    business.wallet(5, None)
    for wallet_id in (1, 2, 3, 4):
        business.pay(
            wallet_id, END_OF_JAN, ip_address="192.0.2.1", transaction_status="Failed"
        )
        business.pay(wallet_id, END_OF_JAN)
    for wallet_id in (1, 2, 4, 5):
        business.pay(wallet_id, FEB, ip_address="192.0.2.1")
    business.flag(1)
    business.flag(1)
    assert_job_output(
        business, "shared_ip_accounts", [("192.0.2.1", "2024-01-31", 3, 4, 1)]
    )


def test_wallet_statements(business):
    business.wallet(1, None)
    business.pay(1, at("10:00"), "5.00", to=1)
    business.pay(9, at("10:00"), "0.01", to=1)
    business.pay(1, at("09:59:59.999999"), "2.00")
    business.pay(1, None)
    business.pay(1, amount=None)
    expected = [
        (1, 1, 3, "debit", at("09:59:59.999999"), "-2.00", "-2.00"),
        (1, 2, 1, "debit", at("10:00"), "-5.00", "-7.00"),
        (1, 3, 1, "credit", at("10:00"), "5.00", "-2.00"),
        (1, 4, 2, "credit", at("10:00"), "0.01", "-1.99"),
    ]
    assert_job_output(business, "wallet_statements", expected)


def test_wallet_reconciliation(business):
    business.wallet(1, None, balance="-5.00", last_transaction_date="2024-01-31")
    business.wallet(2, None, balance="5.01", last_transaction_date="2024-01-31")
    business.wallet(3, None)
    business.wallet(4, None, balance="0.00", last_transaction_date=JAN)
    business.pay(1, END_OF_JAN, "5.00", to=2)
    business.pay(2, None, "3.00", to=2)
    expected = [
        (2, "5.01", "8.00", "3.00", "0.01", "2024-01-31", True, False),
        (3, None, "0.00", "0.00", None, None, True, False),
        (4, "0.00", "0.00", "0.00", "0.00", None, False, True),
    ]
    assert_job_output(business, "wallet_reconciliation", expected)


def test_payment_success_rates(business):
    for device, status in [
        ("Web", "Completed"),
        ("Web", "Failed"),
        (None, "completed"),
    ]:
        business.pay(1, END_OF_JAN, device_type=device, transaction_status=status)
    day = "2024-01-31"
    web = (2, 1, 1, 0, 0)
    unknown = (1, 0, 0, 0, 0)
    totals = (3, 1, 1, 0, 0)
    expected = [
        ("day_type_device", day, None, "Web", *web, 0.5),
        ("day_type_device", day, None, None, *unknown, 0.0),
        ("day_device", day, None, "Web", *web, 0.5),
        ("day_device", day, None, None, *unknown, 0.0),
        ("day_type", day, None, None, *totals, 1 / 3),
        ("day", day, None, None, *totals, 1 / 3),
    ]
    assert_job_output(business, "payment_success_rates", expected)


def test_corridor_monthly_trends(business):
    add_users_by_country(business, "A", "B", "C", None)
    for receiver_id, amount in [(2, "0.50"), (3, "0.50"), (4, "9.00"), (2, None)]:
        business.pay(1, END_OF_JAN, amount, to=receiver_id)
    business.pay(2, JAN, "0.00", to=1)
    business.pay(1, FEB, "2.00", to=2)
    business.pay(2, FEB, "1.00", to=1)
    business.pay(1, MAR, "1.00", to=3)
    expected = [
        (JAN, "A", "B", None, 1, "0.50", "0.02", None, None, 1),
        (JAN, "A", "C", None, 1, "0.50", "0.02", None, None, 1),
        (JAN, "B", "A", None, 1, "0.00", "0.00", None, None, 3),
        (FEB, "A", "B", None, 1, "2.00", "0.06", "0.50", 3.0, 1),
        (FEB, "B", "A", None, 1, "1.00", "0.03", "0.00", None, 2),
        (MAR, "A", "C", None, 1, "1.00", "0.03", None, None, 1),
    ]
    assert_job_output(business, "corridor_monthly_trends", expected)


def test_corridor_net_flows(business):
    add_users_by_country(business, "a", "Z")
    business.pay(1, END_OF_JAN, "5.00", to=2)
    business.pay(2, END_OF_JAN, "5.00", to=1)
    business.pay(1, FEB, "3.00", to=2, currency="ALV")
    business.pay(1, FEB, None, to=2)
    expected = [
        ("2024-01-31", "Z", "a", None, 2, "5.00", "5.00", "0.00"),
        (FEB, "Z", "a", "ALV", 1, "0.00", "3.00", "-3.00"),
    ]
    assert_job_output(business, "corridor_net_flows", expected)


def test_corridor_top_senders(business):
    add_users_by_country(business, *"AAAAAAB")
    for sender_id in (1, 2, 3, 4, 5, 6, 6, 6):
        business.pay(sender_id, None, "1.00", to=7)
    business.pay(5, amount=None, to=7)
    business.pay(7, amount="0.00", to=1)
    expected = [
        ("A", "B", 1, 6, 3, "3.00", 0.375),
        *(
            ("A", "B", user_id + 1, user_id, 1, "1.00", 0.125)
            for user_id in (1, 2, 3, 4)
        ),
        ("B", "A", 1, 7, 1, "0.00", None),
    ]
    assert_job_output(business, "corridor_top_senders", expected)


def test_engagement_calendar(business):
    add_users(business, 2)
    business.wallet(3, None)
    for wallet_id, day in [(1, 1), (1, 1), (2, 1), (2, 8), (2, 9), (3, 10)]:
        business.pay(wallet_id, at("00:00", day))
    expected = [
        (JAN, 2, 2, 2, 1.0, None, None),
        *((f"2024-01-0{day}", 0, 2, 2, 0.0, None, None) for day in range(2, 8)),
        ("2024-01-08", 1, 1, 2, 0.5, 2, -0.5),
        ("2024-01-09", 1, 1, 2, 0.5, 0, None),
    ]
    assert_job_output(business, "engagement_calendar", expected)


def add_monthly_activity(business):
    add_users(business, 3)
    for user_id, time, amount in [
        (1, JAN, "1.00"),
        (1, JAN, "2.00"),
        (2, END_OF_JAN, "4.00"),
        (2, FEB, None),
        (3, FEB, "8.00"),
        (1, APR, "16.00"),
        (3, None, "32.00"),
    ]:
        business.pay(user_id, time, amount)


def test_retention_cohorts(business):
    add_monthly_activity(business)
    expected = [
        (JAN, 0, 2, 2, 1.0, "7.00"),
        (JAN, 1, 2, 1, 0.5, "0.00"),
        (JAN, 2, 2, 0, 0.0, "0.00"),
        (JAN, 3, 2, 1, 0.5, "16.00"),
        (FEB, 0, 1, 1, 1.0, "8.00"),
        (FEB, 1, 1, 0, 0.0, "0.00"),
        (FEB, 2, 1, 0, 0.0, "0.00"),
    ]
    assert_job_output(business, "retention_cohorts", expected)


def test_monthly_growth_accounting(business):
    add_monthly_activity(business)
    expected = [
        (JAN, 2, 2, 0, 0, 0),
        (FEB, 2, 1, 1, 0, 1),
        (MAR, 0, 0, 0, 0, 2),
        (APR, 1, 0, 0, 1, 0),
    ]
    assert_job_output(business, "monthly_growth_accounting", expected)


def test_kyc_exposure(business):
    business.user(1, kyc_status="Pending", is_active=True)
    business.user(2, kyc_status="Pending")
    business.user(3, kyc_status="pending", is_active=False)
    business.wallet(4, 1)
    for wallet_id, amount in [(1, "5.00"), (4, "5.00"), (4, None)]:
        business.pay(wallet_id, None, amount)
    business.pay(2, transaction_status="Failed")
    for amount, status in [
        ("9.00", "Disbursed"),
        (None, "Disbursed"),
        ("1.00", "Approved"),
    ]:
        business.loan(1, amount, "0.00", 1, status)
    expected = [
        ("Pending", None, 2, 1, 1, 3, "10.00", 2, "9.00"),
        ("pending", None, 1, 0, 0, 0, "0.00", 0, "0.00"),
    ]
    assert_job_output(business, "kyc_exposure", expected)


def test_customer_risk_profile(business):
    add_users(business, 3, username="same")
    business.pay(1, amount="6000.00")
    business.pay(2, at("00:00"), "3000.00", country_code="XA")
    business.pay(2, at("11:59:59.999999"), "3000.00", country_code="XB")
    for applied_on, score, term in [
        (JAN, 549, 1),
        (JAN, 550, 1),
        (None, 700, 1),
        (FEB, 700, 0),
    ]:
        business.loan(
            3, "1.00", "0.00", term, application_date=applied_on, credit_score=score
        )
    expected = [
        (1, None, "90.00", 1, 1, 15, 0, None, None, None),
        (2, None, "90.00", 1, 0, 0, 1, None, None, None),
        (3, None, None, None, 0, 0, 0, 2, 40, "Medium Risk - Manual Review"),
    ]
    assert_job_output(business, "customer_risk_profile", expected)


def test_customer_value_segments(business):
    add_users(business, 5)
    for user_id, amount in enumerate(["200.00", "200.00", "100.00", None, "0.00"], 1):
        business.pay(user_id, amount=amount)
    expected = [
        (1, 2, "3.00", "3.00", "6.00", "6.00", "0.00", "0.00", 0.8, 0.8),
        (5, 1, "1.50", "1.50", "1.50", "1.50", "0.00", "0.00", 0.2, 1.0),
        (7, 2, "0.00", "0.00", "0.00", "0.00", "0.00", "0.00", 0.0, 1.0),
    ]
    assert_job_output(business, "customer_value_segments", expected)


def test_loan_vintages(business):
    for score, amount, rate, status in [
        (550, "100.00", "10.00", "Repaid"),
        (599, "300.00", "20.00", "Defaulted"),
        (599, "50.00", None, "Disbursed"),
        (549, "70.00", "5.00", "Rejected"),
    ]:
        business.loan(
            1,
            amount,
            rate,
            1,
            status,
            credit_score=score,
            application_date="2024-01-31",
        )
    business.loan(None, None, None, None, "Defaulted")
    expected = [
        (JAN, "550-599", 3, 0, 3, 1, 1, "450.00", "300.00", 0.5, 17.5),
        (JAN, "below 550", 1, 1, 0, 0, 0, "0.00", "0.00", None, None),
        (None, "unknown", 1, 0, 1, 0, 1, "0.00", "0.00", 1.0, None),
    ]
    assert_job_output(business, "loan_vintages", expected)


def test_scorecard_backtest(business):
    business.user(1)
    for score, amount, status in [
        (699, "5.00", "Defaulted"),
        (650, "7.00", "Repaid"),
        (700, None, "Defaulted"),
        (None, "1.00", "Repaid"),
        (None, "1.00", "Repaid"),
        (None, "1.00", "Repaid"),
        (300, "1.00", "Disbursed"),
    ]:
        business.loan(1, amount, "0.00", 1, status, credit_score=score)
    expected = [(20, 2, 1, 0.5, "5.00", 0.5, 0.25), (10, 4, 1, 0.25, "0.00", 1.0, 1.0)]
    assert_job_output(business, "scorecard_backtest", expected)


def test_loan_arrears(business, output_dir):
    for _ in range(5):
        business.loan(None, "100.00", "0.00", 3, "Repaid", approval_date="2024-03-31")
    business.loan(1, "100.00", "0.00", 0, "Defaulted", approval_date=JAN)
    business.loan(1, "100.00", "0.00", 3, "Disbursed", approval_date="2024-07-01")
    for loan_id, paid_at, amount in [
        (1, "2024-06-30 23:59:59.999999", "66.66"),
        (1, "2024-07-01", "33.34"),
        (2, APR, "33.33"),
        (2, APR, "33.33"),
        (2, APR, "-0.01"),
        (3, None, "100.00"),
        (4, JAN, "101.00"),
        (5, APR, None),
        (99, APR, "1.00"),
    ]:
        business.add(REPAYMENTS, loan_id=loan_id, paid_at=paid_at, amount=amount)
    for loan_id, default_date in [(1, "2024-07-01"), (2, None), (5, "2024-06-30")]:
        business.add(DEFAULTS, loan_id=loan_id, default_date=default_date)
    expected = [
        (1, None, "100.00", "66.66", "33.34", "0.00", 0, "current"),
        (2, None, "100.00", "66.65", "33.35", "0.01", 30, "1-30"),
        (3, None, "100.00", "0.00", "100.00", "66.66", 61, "61-90"),
        (4, None, "100.00", "101.00", "0.00", "0.00", 0, "repaid"),
        (5, None, "100.00", "0.00", "100.00", "66.66", 61, "defaulted"),
    ]
    assert_job_output(business, "loan_arrears", expected, output_dir=output_dir)

    def read_quarantine_reasons(name):
        quarantined_df = business.spark.read.parquet(f"{output_dir}/quarantine/{name}")
        return sorted(collect_values(quarantined_df, "reason"))

    assert read_quarantine_reasons("unschedulable_funded_loans") == ["term_below_one"]
    assert read_quarantine_reasons("unusable_repayments") == [
        "missing_amount",
        "missing_date",
        "unknown_loan",
    ]


def test_loan_roll_rates(business):
    reopened_loan_id, defaulted_loan_id = (
        business.loan(1, amount, "0.00", 1, approval_date="2024-01-15")
        for amount in ("100.00", "300.00")
    )
    business.add(
        REPAYMENTS,
        loan_id=reopened_loan_id,
        paid_at="2024-02-29 23:00",
        amount="100.00",
    )
    business.add(REPAYMENTS, loan_id=reopened_loan_id, paid_at=MAR, amount="-40.00")
    business.add(REPAYMENTS, loan_id=defaulted_loan_id, paid_at=None, amount="300.00")
    business.add(DEFAULTS, loan_id=defaulted_loan_id, default_date="2024-03-31")
    expected = [
        ("2024-02-29", "current", "repaid", 1, "100.00", 0.5, 0.25),
        ("2024-02-29", "current", "1-30", 1, "300.00", 0.5, 0.75),
        ("2024-03-31", "1-30", "defaulted", 1, "300.00", 1.0, 1.0),
        ("2024-04-30", "31-60", "61-90", 1, "40.00", 1.0, 1.0),
    ]
    assert_job_output(business, "loan_roll_rates", expected, as_of=date(2024, 5, 30))


def test_linked_accounts(business):
    # The email addresses and phone numbers are synthetic.
    for user_id, email, phone, status in [
        (1, " Ann@x.test ", None, "Rejected"),
        (2, "ann@x.test", "+999123", None),
        (3, "É@x.test", "00999 1-23", "rejected"),
        (4, "é@x.test", "0000999123", None),
        (5, " ", "00", None),
        (6, "", "n/a", None),
        (7, "999123", None, None),
    ]:
        business.user(user_id, email=email, phone_number=phone, kyc_status=status)
    for user_id, status in [
        (1, "Defaulted"),
        (3, "Disbursed"),
        (3, "Disbursed"),
        (4, "Defaulted"),
    ]:
        business.loan(user_id, "1.00", "0.00", 1, status)
    members = [(1, "Rejected"), (2, None), (3, "rejected")]
    expected = [(*member, 1, 3, 1, 2, 1) for member in members]
    assert_job_output(business, "linked_accounts", expected)


def test_processor_routing(business):
    outcomes_by_route = {"North": "CCCF", "South": "CFFF", " ": "CCCC", None: "CCCC"}
    for route, status_codes in outcomes_by_route.items():
        for code in status_codes:
            payment_id = business.pay(
                1, transaction_status={"C": "Completed", "F": "Failed"}[code]
            )
            business.add(ROUTES, transaction_id=payment_id, route=route)
    business.pay(1)
    (row,) = business.run(JOBS["processor_routing"]).collect()
    assert (row.recommended_route, row.routes_compared, row.attempts) == ("North", 2, 8)
    assert row.success_chance == approx((3 + 200 * 103 / 204) / 204)
