"""Wallet ledgers built from completed payments: statements, reconciliation and heavy hitters."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    posexplode,
    spark_partition_id,
    when,
    zeroifnull,
)

from payment_insights.functions.money import to_cents
from payment_insights.operators.scan import RowNumber, RunningSum, scan
from payment_insights.plans.payments.senders import (
    PAYMENT_ORDER,
    filter_completed,
    filter_dated,
)
from payment_insights.sources.schemas import AMOUNT

# A frequent-items sketch of this size has a count error below 0.05% of the total item count.
_MAX_TRACKED_WALLETS = 6000
_SKETCH_MERGE_GROUPS = 256


def ledger_entries(transactions: DataFrame) -> DataFrame:
    """Explode completed transactions into one row per non-null `wallet_id`, with `is_credit`."""
    sides = posexplode(array("sender_wallet_id", "receiver_wallet_id"))
    return (
        filter_completed(transactions)
        .select(*PAYMENT_ORDER, "amount", sides.alias("side", "wallet_id"))
        .filter(col("wallet_id").isNotNull())
        .select(
            *PAYMENT_ORDER, "amount", "wallet_id", (col("side") == 1).alias("is_credit")
        )
    )


def wallet_statements(transactions: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return each wallet's numbered debits and credits, with a running balance starting at 0."""
    amount = col("amount")
    is_credit = col("is_credit")
    entries = (
        ledger_entries(filter_dated(transactions).filter(amount.isNotNull()))
        .join(wallets, "wallet_id", "left_semi")
        .withColumn(
            "signed_amount", when(is_credit, amount).otherwise(-amount).cast(AMOUNT)
        )
        .drop("amount")
    )
    running_aggs = {
        "entry_number": RowNumber(),
        "running_balance": RunningSum("signed_amount"),
    }
    return scan(
        entries, ["wallet_id"], [*PAYMENT_ORDER, "is_credit"], running_aggs
    ).select(
        "wallet_id",
        "entry_number",
        "transaction_id",
        when(is_credit, "credit").otherwise("debit").alias("side"),
        "transaction_date",
        "signed_amount",
        to_cents("running_balance").alias("running_balance"),
    )


def wallet_reconciliation(wallets: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find wallets whose stored balance or last transaction date does not match their payments."""
    amount = col("amount")
    is_credit = col("is_credit")
    ledger_totals = (
        ledger_entries(transactions)
        .groupBy("wallet_id")
        .agg(
            F.sum(when(is_credit, amount)).alias("inflow"),
            F.sum(when(~is_credit, amount)).alias("outflow"),
            F.max("transaction_date").cast("date").alias("latest_activity"),
        )
    )
    inflow = to_cents(zeroifnull("inflow"))
    outflow = to_cents(zeroifnull("outflow"))
    difference = to_cents(col("balance") - (inflow - outflow))
    dates_match = col("latest_activity").eqNullSafe(col("last_transaction_date"))
    return (
        wallets.join(ledger_totals, "wallet_id", "left")
        .select(
            "wallet_id",
            "balance",
            inflow.alias("inflow"),
            outflow.alias("outflow"),
            difference.alias("difference"),
            "latest_activity",
            (~difference.eqNullSafe(0)).alias("balance_break"),
            (~dates_match).alias("date_break"),
        )
        .filter(col("balance_break") | col("date_break"))
    )


def approx_busiest_wallets(
    transactions: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Find wallets whose estimated share of completed payments per side is at least `min_share`.

    Each task builds one fixed-size sketch per side, and the sketches are merged in two stages. The
    share error is below 0.0005, so the default returns all wallets above 0.5% and none below 0.4%.
    """
    side = when(col("is_credit"), "receiver").otherwise("sender")
    merge_group = spark_partition_id() % _SKETCH_MERGE_GROUPS
    sketches = (
        ledger_entries(transactions)
        .select("wallet_id", side.alias("side"), merge_group.alias("merger"))
        .groupBy("side", "merger")
        .agg(
            expr(f"approx_top_k_accumulate(wallet_id, {_MAX_TRACKED_WALLETS})").alias(
                "sketch"
            ),
            count("*").alias("payments"),
        )
        .groupBy("side")
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_WALLETS})").alias(
                "sketch"
            ),
            F.sum("payments").alias("side_total"),
        )
    )
    # Request twice as many wallets as could actually reach min_share, to allow for overestimates.
    num_candidates = min(_MAX_TRACKED_WALLETS, math.ceil(2 / min_share))
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {num_candidates})"))
    return sketches.select(
        "side", estimates.alias("wallet_id", "payments"), "side_total"
    ).filter(col("payments") >= min_share * col("side_total"))
