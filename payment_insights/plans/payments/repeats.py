"""Detect retries of failed payments and duplicate charges."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, lit, struct, when

from payment_insights.functions.times import MICROS_PER_SECOND, epoch_micros, to_micros
from payment_insights.operators.ranking import mark_runs
from payment_insights.operators.scan import LastNonNull, scan
from payment_insights.plans.payments.senders import (
    PAYMENT_ORDER,
    filter_completed,
    filter_dated,
    has_status,
)
from payment_insights.sources.schemas import COMPLETED, FAILED

_PAYMENT_MATCH_KEY = ("sender_wallet_id", "receiver_wallet_id", "amount", "currency")


def failed_payment_recovery(
    transactions: DataFrame, max_delay: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Link each failed payment to the first strictly later matching success within `max_delay`.

    Payments with the same match key are scanned newest first, so the last success seen is the
    failure's retry. Each failure is matched to at most one success.
    """
    attempts = (
        _filter_matchable_payments(transactions)
        .filter(col("transaction_status").isin(COMPLETED, FAILED))
        .select(
            "transaction_id",
            *_PAYMENT_MATCH_KEY,
            epoch_micros(col("transaction_date")).alias("at"),
            has_status(COMPLETED).alias("succeeded"),
        )
    )
    # Sort failures first on ties so they don't match a success with the same timestamp.
    newest_first = [-col("at"), "succeeded", bitwise_not("transaction_id")]
    success = when(col("succeeded"), struct("transaction_id", "at"))
    with_retry = scan(
        attempts, _PAYMENT_MATCH_KEY, newest_first, {"retry": LastNonNull(success)}
    )
    delay_micros = col("retry.at") - col("at")
    is_recovered = delay_micros <= to_micros(max_delay)
    return with_retry.filter(~col("succeeded")).select(
        "transaction_id",
        "sender_wallet_id",
        "amount",
        when(is_recovered, col("retry.transaction_id")).alias("retry_transaction_id"),
        when(is_recovered, delay_micros / MICROS_PER_SECOND).alias(
            "seconds_to_recovery"
        ),
    )


def duplicate_payments(
    transactions: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find completed payments repeated within `max_gap`, linking each to the first in its run."""
    keys = [*_PAYMENT_MATCH_KEY, "transaction_type"]
    payments = _filter_matchable_payments(filter_completed(transactions)).select(
        *PAYMENT_ORDER, *keys
    )
    gap = col("transaction_date") - col("previous.transaction_date")
    runs = mark_runs(payments, keys, PAYMENT_ORDER, continues=gap <= lit(max_gap))
    return runs.select(
        "transaction_id",
        col("run_start.transaction_id").alias("original_transaction_id"),
        (col("row_number") - col("run_start.row_number")).alias("repeat_number"),
        "sender_wallet_id",
        "amount",
        "transaction_date",
    ).filter(col("repeat_number") > 0)


def _filter_matchable_payments(transactions: DataFrame) -> DataFrame:
    return filter_dated(transactions).filter(
        col("sender_wallet_id").isNotNull() & col("amount").isNotNull()
    )
