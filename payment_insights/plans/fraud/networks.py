"""Cross-account fraud detection: shared IPs, money mules, fraud rings and risk propagation."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, when

from payment_insights.functions.money import money_sum_or_zero, ratio
from payment_insights.functions.times import (
    MICROS_PER_SECOND,
    day_of,
    to_micros,
    micros_between,
)
from payment_insights.operators.components import connected_components
from payment_insights.operators.joins import null_safe_join
from payment_insights.operators.propagation import personalized_page_rank
from payment_insights.operators.scan import Previous, scan
from payment_insights.plans.fraud.verdicts import mark_confirmed_fraud
from payment_insights.plans.payments.ledger import ledger_entries
from payment_insights.plans.payments.senders import (
    PAYMENT_ORDER,
    filter_completed,
    filter_dated,
    filter_owned_wallets,
    with_sender,
)
from payment_insights.sources.scratch import stage

_SENDER = "sender_wallet_id"
_RECEIVER = "receiver_wallet_id"


def shared_ip_accounts(
    transactions: DataFrame, wallets: DataFrame, flags: DataFrame, min_users: int = 3
) -> DataFrame:
    """Return IPs with same-day payment attempts by several users, with confirmed fraud counts."""
    transactions_with_ip = filter_dated(transactions).dropna(subset=["ip_address"])
    attempts = with_sender(
        transactions_with_ip, filter_owned_wallets(wallets), row_id="transaction_id"
    )
    return (
        mark_confirmed_fraud(attempts, flags)
        .groupBy("ip_address", day_of("transaction_date").alias("activity_date"))
        .agg(
            count_distinct("user_id").alias("user_count"),
            count("*").alias("transaction_count"),
            count_if("is_fraud").alias("confirmed_transactions"),
        )
        .filter(col("user_count") >= min_users)
    )


def pass_through_wallets(
    transactions: DataFrame,
    max_gap: timedelta = timedelta(hours=24),
    min_share: Decimal = Decimal("0.8"),
) -> DataFrame:
    """Return possible mule wallets that quickly forward incoming funds. Requires no fraud flags.

    A relay is a debit that directly follows a credit, strictly later but within `max_gap`, for
    at least `min_share` and at most all of the credited amount.
    """
    entries = ledger_entries(filter_dated(transactions).filter(col("amount") > 0))
    lag_spec = {"previous": Previous("is_credit", "transaction_date", "amount")}
    is_credit = col("is_credit")
    credited_amount = col("previous.amount")
    gap_micros = micros_between(
        col("previous.transaction_date"), col("transaction_date")
    )
    is_relay = (
        ~is_credit
        & col("previous.is_credit")
        & col("amount").between(credited_amount * min_share, credited_amount)
        & gap_micros.between(1, to_micros(max_gap))
    )
    return (
        scan(entries, ["wallet_id"], [*PAYMENT_ORDER, "is_credit"], lag_spec)
        .groupBy("wallet_id")
        .agg(
            count_if(is_credit).alias("credits"),
            count_if(is_relay).alias("relays"),
            money_sum_or_zero(when(is_relay, col("amount"))).alias("relayed_amount"),
            (F.min(when(is_relay, gap_micros)) / MICROS_PER_SECOND).alias(
                "quickest_relay_seconds"
            ),
        )
        .filter(col("relays") > 0)
        .withColumn("relay_share", ratio("relays", "credits"))
    )


def fraud_rings(transactions: DataFrame, flags: DataFrame) -> DataFrame:
    """Assign wallets to connected components of the confirmed fraud graph, with per-ring totals."""
    edges = stage(
        mark_confirmed_fraud(transactions.filter(col(_SENDER) != col(_RECEIVER)), flags)
        .filter("is_fraud")
        .groupBy(_SENDER, _RECEIVER)
        .agg(count("*").alias("links"), F.sum("amount").alias("amount"))
    )
    sender_totals = edges.groupBy(col(_SENDER).alias("wallet_id")).agg(
        F.sum("links").alias("links"), F.sum("amount").alias("amount")
    )
    members = connected_components(edges, _SENDER, _RECEIVER).toDF(
        "wallet_id", "ring_id"
    )
    rings = (
        members.join(sender_totals, "wallet_id", "left")
        .groupBy("ring_id")
        .agg(
            count("*").alias("ring_wallets"),
            F.sum("links").alias("ring_transactions"),
            money_sum_or_zero("amount").alias("ring_amount"),
        )
    )
    return null_safe_join(members, rings, ["ring_id"])


def wallet_risk_propagation(
    transactions: DataFrame,
    flags: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score wallet exposure using personalized PageRank seeded with receivers of confirmed fraud.

    Risk propagates from a wallet to its payees in proportion to the amount paid to each.
    """
    payments = filter_completed(transactions).filter(
        (col("amount") > 0) & (col(_SENDER) != col(_RECEIVER))
    )
    edges = stage(
        mark_confirmed_fraud(payments, flags)
        .groupBy(col(_SENDER).alias("node"), col(_RECEIVER).alias("target"))
        .agg(F.sum("amount").alias("weight"), bool_or("is_fraud").alias("is_fraud"))
    )
    sources = edges.filter("is_fraud").select(col("target").alias("node"))
    return personalized_page_rank(edges, sources, iterations, damping).toDF(
        "wallet_id", "is_source", "exposure"
    )
