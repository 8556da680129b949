"""Tests for corridors and payment operations, with hand-calculated expected values."""

import pytest

from payment_insights.plans.corridors.jobs import payment_corridors
from payment_insights.plans.payments import jobs
from tests.support.comparing import collect_values


def test_corridors_are_directed_and_ranked_with_null_volume_first(business):
    for user_id, country in enumerate(("US", "MX", "GB", "US", None), start=1):
        business.user(user_id, country=country)
    cross_border = [
        (1, 2, "100"),
        (1, 2, "200"),
        (2, 1, "300"),
        (1, 3, "50"),
        (3, 2, None),
    ]
    for sender, receiver, amount in [
        *cross_border,
        (1, 4, "9"),
        (1, 5, "9"),
        (1, None, "9"),
    ]:
        business.pay(sender, amount=amount, to=receiver)
    business.pay(1, to=2, transaction_status="Reversed")
    columns = ("corridor", "corridor_rank", "fx_revenue", "fx_revenue_rate_pct")
    assert collect_values(business.run(payment_corridors), *columns) == [
        ("GB → MX", 1, None, None),
        ("MX → US", 2, "9.00", "3.00"),
        ("US → MX", 2, "9.00", "3.00"),
        ("US → GB", 4, "1.50", "3.00"),
    ]


def test_retry_must_be_strictly_after_failure_and_within_one_hour(business):
    for time in ("08:59:59.999999", "09:00", "09:30", "10:00"):
        business.pay(1, f"2024-01-01 {time}", transaction_status="Failed")
    retry_id = business.pay(1, "2024-01-01 10:00")
    business.pay(1, "2024-01-01 10:00")
    recovery = business.run(jobs.failed_payment_recovery).orderBy("transaction_id")
    assert collect_values(recovery, "retry_transaction_id") == [
        None,
        retry_id,
        retry_id,
        None,
    ]


def test_duplicate_chain_can_span_more_than_one_minute(business):
    for time in ("10:00", "10:01", "10:02", "10:03:00.000001", "10:03:30"):
        business.pay(1, f"2024-01-01 {time}")
    duplicates = business.run(jobs.duplicate_payments).orderBy("transaction_id")
    actual = collect_values(
        duplicates, "transaction_id", "original_transaction_id", "repeat_number"
    )
    assert actual == [(2, 1, 1), (3, 1, 2), (5, 4, 1)]


def add_payment_attempts(business, successes, failures, **overrides):
    for status in ["Completed"] * successes + ["Failed"] * failures:
        business.pay(1, transaction_status=status, **overrides)


def test_success_rate_drop_of_exactly_ten_points_is_not_flagged(business):
    for device, successes in (("Web", 14), ("API", 13)):
        add_payment_attempts(business, 16, 4, time="2024-01-01", device_type=device)
        add_payment_attempts(
            business, successes, 20 - successes, time="2024-01-08", device_type=device
        )
    assert collect_values(
        business.run(jobs.success_rate_drops).filter("is_drop"), "device_type"
    ) == ["API"]


def test_routing_shrinks_small_sample_success_rates_toward_prior(business):
    add_payment_attempts(business, 3, 0, device_type="API", transaction_type="P2P")
    add_payment_attempts(business, 90, 10, device_type="Web", transaction_type="P2P")
    add_payment_attempts(business, 47, 50, device_type="Mobile", transaction_type="P2P")
    add_payment_attempts(business, 500, 0, device_type=None, transaction_type="P2P")
    add_payment_attempts(business, 9, 1, device_type="API", transaction_type="Merchant")
    add_payment_attempts(business, 8, 2, device_type="Web", transaction_type="Merchant")
    merchant, p2p = (
        business.run(jobs.payment_routing).orderBy("transaction_type").collect()
    )
    assert (p2p.recommended_route, p2p.is_clear_winner) == ("Web", True)
    web, mobile, api = (
        (successes + 200 * (successes + 200 * 0.7) / (attempts + 200))
        / (attempts + 200)
        for successes, attempts in ((90, 100), (47, 97), (3, 3))
    )
    assert p2p.success_chance == pytest.approx(web)
    assert p2p.expected_extra_successes == round(
        97 * (web - mobile) + 3 * (web - api), 2
    )
    assert (merchant.recommended_route, merchant.is_clear_winner) == ("API", False)


def test_routing_uses_cross_currency_prior_for_rare_currency(business):
    add_payment_attempts(business, 95, 5, device_type="API", currency="ALV")
    add_payment_attempts(business, 60, 40, device_type="Web", currency="ALV")
    add_payment_attempts(business, 1, 1, device_type="API", currency=None)
    add_payment_attempts(business, 2, 0, device_type="Web", currency=None)
    assert collect_values(business.run(jobs.payment_routing), "recommended_route") == [
        "API",
        "API",
    ]
