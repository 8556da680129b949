"""Tests that approximate jobs match exact results within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from payment_insights.plans.corridors.jobs import approx_corridor_percentiles
from payment_insights.plans.engagement.jobs import approx_active_users
from payment_insights.plans.payments import ledger
from payment_insights.plans.payments.jobs import approx_busiest_wallets
from payment_insights.plans.revenue.jobs import approx_customer_value_rank
from tests.support.comparing import fetch_sql_records


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_user_estimates_use_only_persisted_sketches(spark, data_dir, output_dir):
    senders_by_period = defaultdict(list)
    for payment in fetch_sql_records("user_activity", data_dir):
        day = payment["activity_date"]
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period in period_starts.items():
            senders_by_period[period].append(payment["user_id"])

    estimates_df = approx_active_users(spark, data_dir, output_dir)
    assert all("daily_user_sketches" in path for path in estimates_df.inputFiles())
    for row in estimates_df.collect():
        user_ids = senders_by_period.pop((row.period_type, row.period_start))
        assert row.payments == len(user_ids)
        assert row.active_users == pytest.approx(len(set(user_ids)), rel=0.05, abs=2)
    assert not senders_by_period


def assert_busiest_found(estimates, exact_counts):
    totals = Counter()
    for (side, _), count in exact_counts.items():
        totals[side] += count
    estimates_by_key = {(row.side, row.wallet_id): row for row in estimates}
    assert len(estimates_by_key) == len(estimates)
    assert {
        key for key, count in exact_counts.items() if count > 0.005 * totals[key[0]]
    } <= set(estimates_by_key)
    for key, row in estimates_by_key.items():
        assert row.side_total == totals[row.side]
        assert exact_counts[key] >= 0.004 * row.side_total
        assert abs(row.payments - exact_counts[key]) <= 0.001 * row.side_total


def test_busiest_wallets_are_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        ("sender" if entry["side"] == "debit" else "receiver", entry["wallet_id"])
        for entry in fetch_sql_records("ledger_entries", data_dir)
        if entry["wallet_id"] is not None
    )
    assert_busiest_found(
        approx_busiest_wallets(spark, data_dir).collect(), exact_counts
    )


def test_finds_busiest_wallets_when_cardinality_exceeds_sketch_capacity(spark):
    transactions_df = spark.range(0, 400_000, 1, 7).selectExpr(
        "id AS transaction_id",
        "CASE WHEN id % 195 = 0 THEN -1 WHEN id % 255 = 1 THEN -2 ELSE id END AS sender_wallet_id",
        "if(id < 2100, 9000000000, id DIV 3) AS receiver_wallet_id",
        "'Completed' AS transaction_status",
        "NULL AS transaction_date",
        "NULL AS amount",
    )
    wallet_pairs = transactions_df.select(
        "sender_wallet_id", "receiver_wallet_id"
    ).toArrow()
    exact_counts = Counter(
        (side, wallet_id)
        for side in ("sender", "receiver")
        for wallet_id in wallet_pairs[f"{side}_wallet_id"].to_pylist()
    )
    estimates = ledger.approx_busiest_wallets(transactions_df).collect()
    assert len(estimates) == 2
    assert_busiest_found(estimates, exact_counts)


def test_corridor_percentiles_are_observed_amounts_within_rank_error(spark, data_dir):
    amounts_by_corridor = defaultdict(list)
    for payment in fetch_sql_records("cross_border_payments", data_dir):
        if payment["amount"] is not None:
            key = (
                payment["sender_country"],
                payment["receiver_country"],
                payment["currency"],
            )
            amounts_by_corridor[key].append(payment["amount"])

    for row in approx_corridor_percentiles(spark, data_dir).collect():
        amounts = sorted(amounts_by_corridor.pop(row[:3]))
        assert row.transaction_count == len(amounts)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(1, math.floor((quantile - 0.005) * len(amounts)))
            assert (
                estimate
                in amounts[min_rank - 1 : math.ceil((quantile + 0.005) * len(amounts))]
            )
    assert not amounts_by_corridor


def test_customer_value_percentiles_are_within_tolerance_and_monotonic(spark, data_dir):
    exact_by_user = {
        row["user_id"]: row
        for row in fetch_sql_records("customer_lifetime_value", data_dir)
    }
    estimates = approx_customer_value_rank(spark, data_dir).collect()
    assert sorted(row.user_id for row in estimates) == sorted(exact_by_user)
    for user_id, total_ltv, top_share in estimates:
        assert total_ltv == exact_by_user[user_id]["total_customer_ltv"]
        higher_ranked_count = exact_by_user[user_id]["customer_value_rank"] - 1
        assert top_share == pytest.approx(
            higher_ranked_count / len(exact_by_user), abs=0.01
        )
    sorted_pairs = sorted(
        {(total_ltv, top_share) for _, total_ltv, top_share in estimates}
    )
    assert all(
        low[0] < high[0] and low[1] >= high[1] >= 0
        for low, high in zip(sorted_pairs, sorted_pairs[1:])
    )
