"""Monitor payment system health: live success rates and stuck payments."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from payment_insights.functions.bands import is_true
from payment_insights.functions.money import ratio
from payment_insights.functions.times import epoch_micros, to_micros
from payment_insights.plans.payments.senders import has_status
from payment_insights.sources.schemas import COMPLETED, FAILED, FEED, PENDING, REVERSED
from payment_insights.streaming.ordering import (
    EventTimeProcessor,
    EventTimeSpan,
    EventTimePolicy,
)
from payment_insights.streaming.runner import StreamJob

_SUCCESS_RATE_SCHEMA = """
    window_start timestamp_ntz, device_type string, completed bigint, failed bigint,
    success_rate double
"""
_STUCK_PAYMENT_SCHEMA = """
    transaction_id bigint, sender_wallet_id bigint, amount decimal(15,2), device_type string,
    pending_since timestamp_ntz
"""


def success_rates(
    job: StreamJob,
    window_size: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Append success rates per device type to `windows` as each sliding window closes.

    Only a transaction's first outcome counts. Open windows are flushed when the input ends.
    """
    windows = job.journal("windows", _SUCCESS_RATE_SCHEMA)
    window = F.window(
        "published_at",
        *(f"{to_micros(duration)} microseconds" for duration in (window_size, slide)),
    )

    def emit_closed_windows(span: EventTimeSpan) -> None:
        closed_windows = (
            span.rows.groupBy(window, "device_type")
            .agg(
                count_if(has_status(COMPLETED)).alias("completed"),
                count_if(has_status(FAILED)).alias("failed"),
            )
            .filter(epoch_micros(col("window.end")).between(span.start + 1, span.end))
            .select(
                col("window.start").alias("window_start"),
                "device_type",
                "completed",
                "failed",
                ratio("completed", col("completed") + col("failed")).alias(
                    "success_rate"
                ),
            )
        )
        windows.append(closed_windows, span.batch)

    outcomes = job.read(FEED).filter(col("transaction_status").isin(COMPLETED, FAILED))
    policy = EventTimePolicy(
        col("published_at"), context=window_size, overrun=window_size
    )
    EventTimeProcessor(
        job, outcomes, policy, ["transaction_status", "device_type"]
    ).run(emit_closed_windows)
    return windows.read()


def stuck_payments(
    job: StreamJob, timeout: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Append to `alerts` each payment that starts as pending and doesn't settle within `timeout`.

    Any message advances the stream time, so an alert can fire without another message for the same
    payment. No alert fires if the stream time never passes the deadline.
    """
    alerts = job.journal("alerts", _STUCK_PAYMENT_SCHEMA)
    deadline = col("published_at") + lit(timeout)

    def emit_alerts(span: EventTimeSpan) -> None:
        is_stuck = has_status(PENDING) & ~is_true(col("settled_at") <= deadline)
        stuck = span.rows.filter(is_stuck).select(
            "transaction_id",
            "sender_wallet_id",
            "amount",
            "device_type",
            col("published_at").alias("pending_since"),
        )
        alerts.append(stuck, span.batch)

    is_settled = col("transaction_status").isin(COMPLETED, FAILED, REVERSED)
    messages = job.read(FEED).withColumn(
        "settled_at", when(is_settled, col("published_at"))
    )
    columns = ["transaction_status", "sender_wallet_id", "amount", "device_type"]
    EventTimeProcessor(
        job, messages, EventTimePolicy(deadline), columns, least=["settled_at"]
    ).run(emit_alerts)
    return alerts.read()
