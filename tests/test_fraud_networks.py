"""Tests for fraud ring detection, fund tracing and risk propagation.

Covers long chains, high-degree nodes and comparison with a brute-force reference implementation.
"""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from payment_insights.plans.fraud import jobs
from payment_insights.sources.tables import Tables
from tests.support.comparing import assert_same_rows, collect_values


def test_detects_fraud_rings_in_chain_and_star_graphs(business):
    edges = [(n, n + 1) for n in range(10, 310)] + [
        (n, 5000) for n in range(1000, 1100)
    ]
    for sender, receiver in [*edges, (7, 7), (8, None)]:
        business.flag(business.pay(sender, amount="1.00", to=receiver))
    business.flag(business.pay(10, to=5000), "Cleared")
    rings = collect_values(
        business.run(jobs.fraud_rings), "ring_id", "ring_wallets", "ring_amount"
    )
    assert Counter(rings) == {(10, 301, "300.00"): 301, (1000, 101, "100.00"): 101}


def test_trace_follows_full_payment_chain_through_wallet_cycles(business):
    start = datetime(2024, 3, 1, 17)
    one_day = timedelta(days=1)
    chain_ids = [
        business.pay(hop % 3, start + hop * one_day, to=(hop + 1) % 3)
        for hop in range(12)
    ]
    business.flag(chain_ids[0])
    business.pay(1, start, to=9)
    business.pay(0, start + 12 * one_day + timedelta.resolution, to=9)
    trace_df = business.run(jobs.trace_fraud_funds).orderBy("hops")
    assert collect_values(trace_df, "hops", "transaction_id") == list(
        enumerate(chain_ids)
    )


def test_trace_selects_origin_by_fewest_hops_then_lowest_id(business):
    far_origin_id = business.pay(1, "2024-03-01 08:00", to=2)
    business.pay(2, "2024-03-01 09:00", to=3)
    near_origin_id = business.pay(8, "2024-03-01 23:00", to=3)
    tied_origin_id = business.pay(9, "2024-03-02 01:00", to=3)
    withdrawal_id = business.pay(3, "2024-03-02 02:00")
    for origin_id in (far_origin_id, near_origin_id, tied_origin_id):
        business.flag(origin_id)
    trace_df = business.run(jobs.trace_fraud_funds)
    assert (withdrawal_id, 1, near_origin_id) in collect_values(
        trace_df, "transaction_id", "hops", "origin_transaction_id"
    )


def brute_force_exposures(tables):
    confirmed_fraud_ids = {
        flag.transaction_id
        for flag in tables.flags.collect()
        if flag.investigation_status == "Confirmed_Fraud"
    }
    edge_weights = Counter()
    outgoing_totals = Counter()
    seed_wallets = set()
    for row in tables.transactions.collect():
        edge = (row.sender_wallet_id, row.receiver_wallet_id)
        is_transfer = None not in edge and edge[0] != edge[1]
        if (
            row.transaction_status == "Completed"
            and (row.amount or 0) > 0
            and is_transfer
        ):
            edge_weights[edge] += row.amount
            outgoing_totals[edge[0]] += row.amount
            if row.transaction_id in confirmed_fraud_ids:
                seed_wallets.add(edge[1])

    base_scores = {
        wallet: (wallet in seed_wallets) / len(seed_wallets)
        for edge in edge_weights
        for wallet in edge
    }
    scores = base_scores
    for _ in range(10):
        dangling_mass = sum(
            score for wallet, score in scores.items() if wallet not in outgoing_totals
        )
        contributions = {
            wallet: dangling_mass * share for wallet, share in base_scores.items()
        }
        for (sender, receiver), amount in edge_weights.items():
            contributions[receiver] += scores[sender] * float(
                amount / outgoing_totals[sender]
            )
        scores = {
            wallet: 0.15 * base_scores[wallet] + 0.85 * contributions[wallet]
            for wallet in base_scores
        }
    return [(wallet, wallet in seed_wallets, score) for wallet, score in scores.items()]


@pytest.mark.parametrize(
    "session, data", [("spark", "sample_dir"), ("slicing_spark", "awkward_dir")]
)
def test_exposure_matches_brute_force(request, session, data):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    exposures = jobs.wallet_risk_propagation(spark, data_dir).collect()
    assert_same_rows(exposures, brute_force_exposures(Tables(spark, data_dir)))
    assert sum(row.exposure for row in exposures) == pytest.approx(1)


def test_exposure_is_zero_without_confirmed_fraud(business):
    business.flag(business.pay(1, to=2), "Open")
    exposures = business.run(jobs.wallet_risk_propagation).collect()
    assert_same_rows(exposures, [(1, False, 0.0), (2, False, 0.0)])
