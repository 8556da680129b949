"""Trace funds from confirmed fraud forward in time using breadth-first search."""

from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    when,
)

from payment_insights.functions.times import epoch_micros, to_micros
from payment_insights.operators.joins import null_safe_join, union_all
from payment_insights.operators.ranking import sort_result
from payment_insights.operators.scan import RunningMin, scan
from payment_insights.plans.fraud.verdicts import mark_confirmed_fraud
from payment_insights.plans.payments.senders import filter_completed, filter_dated
from payment_insights.sources.scratch import delete_staged, stage, stage_and_aggregate

_ORIGIN_ID_COLUMN = "origin_transaction_id"
_PAYMENT_COLUMNS = [
    "transaction_id",
    "sender_wallet_id",
    "receiver_wallet_id",
    "amount",
    "block",
    "offset",
]
_SENDER_BLOCK_KEY = ["sender_wallet_id", "block"]

# Merge the per-hop results at this interval to keep the query plan small on long chains.
_HOPS_PER_MERGE = 8


def trace_fraud_funds(
    transactions: DataFrame, flags: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return payments possibly funded by confirmed fraud, with the minimum `hops` from an origin.

    A payment is downstream of another if it is sent from that payment's receiver wallet, strictly
    later but within `max_gap`. Ties between equally near origins are broken by smallest ID. The
    search stops when it finds no new payments.
    """
    time_micros = epoch_micros(col("transaction_date"))
    block_length = lit(to_micros(max_gap))
    offset = pmod(time_micros, block_length)
    payments = stage(
        mark_confirmed_fraud(
            filter_dated(filter_completed(transactions)).filter(col("amount") > 0),
            flags,
        )
        .withColumns(
            {
                "block": call_function("div", time_micros - offset, block_length),
                "offset": offset,
            }
        )
        .select(*_PAYMENT_COLUMNS, "is_fraud")
    )
    # Most wallets don't pay soon after being paid, so their payments are pruned once for all hops.
    # The rest are staged in time order so that each hop reads only the blocks it can reach.
    candidates = _filter_candidate_payments(
        payments.filter(~col("is_fraud")).select(_PAYMENT_COLUMNS), payments
    )
    candidates = stage(sort_result(candidates, "block"))

    reached = payments.filter("is_fraud").select(
        *_PAYMENT_COLUMNS, col("transaction_id").alias(_ORIGIN_ID_COLUMN)
    )
    hop_results = []
    block = col("block")
    staged_input = payments
    for hops in count():
        frontier, (min_block, max_block) = stage_and_aggregate(
            reached.withColumn("hops", lit(hops)), array(F.min(block), F.max(block))
        )
        delete_staged(staged_input)
        if len(hop_results) >= _HOPS_PER_MERGE:
            merged = stage(union_all(hop_results))
            delete_staged(*hop_results)
            hop_results = [merged]
        hop_results.append(frontier)
        if min_block is None:
            break
        in_block_range = block.between(min_block, max_block + 1)
        visited = union_all(hop_results).filter(in_block_range)
        hop_candidates = _filter_candidate_payments(
            candidates.filter(in_block_range), frontier
        )
        staged_input = stage(
            hop_candidates.join(visited, "transaction_id", "left_anti")
        )
        reached = _find_downstream_payments(staged_input, frontier)
    delete_staged(candidates)
    return union_all(hop_results).select(
        "transaction_id",
        "hops",
        _ORIGIN_ID_COLUMN,
        "sender_wallet_id",
        "receiver_wallet_id",
        "amount",
    )


def _filter_candidate_payments(
    payments: DataFrame, incoming_payments: DataFrame
) -> DataFrame:
    """Keep payments whose sender had an incoming payment in the same or previous time block."""
    funded_keys = incoming_payments.filter(
        col("receiver_wallet_id").isNotNull()
    ).select(
        col("receiver_wallet_id").alias("sender_wallet_id"),
        explode(array("block", col("block") + 1)).alias("block"),
    )
    return null_safe_join(
        payments, funded_keys.distinct(), _SENDER_BLOCK_KEY, "left_semi"
    )


def _find_downstream_payments(
    payments: DataFrame, incoming_payments: DataFrame
) -> DataFrame:
    """Return payments downstream of any incoming payment, with the minimum matching origin ID.

    Time is bucketed into blocks the length of the maximum gap. A payment matches inflows at a
    smaller offset in its own block, and at an equal or greater offset in the previous block. A
    forward and a backward running minimum cover both, avoiding a many-to-many join on hub wallets.
    """
    looks_back = col("looks_back")
    scan_directions = explode(array(lit(False), lit(True))).alias("looks_back")
    inflows = (
        incoming_payments.filter(col("receiver_wallet_id").isNotNull())
        .select("*", scan_directions)
        .select(
            col("receiver_wallet_id").alias("sender_wallet_id"),
            (col("block") + looks_back.cast("int")).alias("block"),
            "looks_back",
            "offset",
            _ORIGIN_ID_COLUMN,
            col("transaction_id").alias("arrival_id"),
        )
    )
    events = union_all([payments.select("*", scan_directions), inflows])
    is_payment = col("transaction_id").isNotNull()
    directed_offset = when(looks_back, -col("offset")).otherwise(col("offset"))
    # On equal offsets, a payment sorts before same-block inflows but after previous-block inflows.
    sort_keys = [
        directed_offset,
        is_payment == looks_back,
        coalesce("transaction_id", "arrival_id"),
    ]
    return (
        scan(
            events,
            [*_SENDER_BLOCK_KEY, "looks_back"],
            sort_keys,
            {"least": RunningMin(_ORIGIN_ID_COLUMN)},
        )
        .filter(is_payment & col("least").isNotNull())
        .groupBy(_PAYMENT_COLUMNS)
        .agg(F.min("least").alias(_ORIGIN_ID_COLUMN))
    )
