"""Pass each transaction in the feed to a rule once, after the watermark passes its event time.

Spark's state store holds only a delivery count per transaction, which distinguishes a first message
from a correction however late it arrives. Transactions ahead of the watermark are buffered in a
table, from which each batch emits the next event-time span. Rules are ordinary DataFrame code over
that span, so a hot wallet is split across tasks just as in the batch jobs, whereas a stateful
function would receive all of its payments in a single call.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from payment_insights.functions.times import epoch_micros, to_micros
from payment_insights.operators.joins import union_all
from payment_insights.sources.schemas import MESSAGE_ORDER
from payment_insights.sources.scratch import scratch_scope, stage_and_aggregate
from payment_insights.streaming.runner import StreamJob

EVENT_TIME_COLUMN = "at"

_MIN_EVENT_TIME = -(2**62)


@dataclass(frozen=True)
class EventTimePolicy:
    """Defines when a rule can evaluate a row. Stream time is the latest `published_at` seen.

    `at` is the row's event time, which stream time must exceed by more than `wait`. `context` is
    the lookback period whose rows the rule also needs. When the input ends, event time advances to
    stream time plus `overrun`.
    """

    at: Column
    wait: timedelta = timedelta(0)
    context: timedelta = timedelta(0)
    overrun: timedelta = timedelta(0)


@dataclass(frozen=True)
class EventTimeSpan:
    """The half-open event-time interval [`start`, `end`), in microseconds.

    `rows` covers the span and its lookback period, with event time in `EVENT_TIME_COLUMN`. Results
    must be written under the batch ID `batch`. If `is_provisional` is set, the span will be
    reprocessed with any rows that arrive in the meantime, so a rule must not persist state from it.
    """

    rows: DataFrame
    start: int
    end: int
    batch: int
    is_provisional: bool = False

    def due(self, df: DataFrame) -> DataFrame:
        """Filter out the lookback rows that precede the span."""
        return df.filter(col(EVENT_TIME_COLUMN) >= self.start)


class EventTimeProcessor:
    """Runs a rule over successive spans of the transactions in a stream of `messages`.

    Each transaction takes `columns` from its first message, and the minimum across its messages for
    each column in `least`. Transactions first seen after their span go to the `overdue` table.
    """

    def __init__(
        self,
        job: StreamJob,
        messages: DataFrame,
        policy: EventTimePolicy,
        columns: Sequence[str],
        least: Sequence[str] = (),
    ):
        self._job = job
        self._timing = policy
        self._least = least
        self._first = [*MESSAGE_ORDER, *columns, EVENT_TIME_COLUMN]
        self._messages = messages.withColumn(
            EVENT_TIME_COLUMN, epoch_micros(policy.at)
        ).select("transaction_id", *self._first, *least)
        self._waiting = job.snapshot("state/waiting", self._messages.schema)
        self._times = job.snapshot("state/times", "clock bigint, released bigint")
        self._overdue = job.journal(
            "overdue", self._messages.drop(EVENT_TIME_COLUMN).schema
        )

    def run(self, rule: Callable[[EventTimeSpan], None]) -> None:
        delivery_counts = self._messages.groupBy("transaction_id").agg(
            count("*").alias("deliveries")
        )
        stream = union_all([self._messages, delivery_counts])
        self._job.run(stream, lambda batch, batch_id: rule(self._take(batch, batch_id)))
        if self._job.intake.flush and self._job.batches:
            with scratch_scope():
                rule(self._the_rest(self._job.batches))

    def _take(self, batch: DataFrame, batch_id: int) -> EventTimeSpan:
        stream_time, start = self._times_before(batch_id)
        lookback_start = start - to_micros(self._timing.context)
        buffered = self._waiting.before(batch_id).filter(
            col(EVENT_TIME_COLUMN) >= lookback_start
        )
        is_late = col("is_new") & (col(EVENT_TIME_COLUMN) < start)
        merged = self._merged(buffered, batch, start)
        current, has_late_rows = stage_and_aggregate(merged, bool_or(is_late))
        if has_late_rows:
            self._overdue.append(
                current.filter(is_late)
                .select(buffered.columns)
                .drop(EVENT_TIME_COLUMN),
                batch_id,
            )

        (stream_time,) = batch.agg(
            greatest(epoch_micros(F.max("published_at")), lit(stream_time))
        ).first()
        end = max(
            start,
            stream_time - to_micros(self._timing.wait + self._job.intake.disorder),
        )
        time_columns = [lit(micros).cast("long") for micros in (stream_time, end)]
        one_row = self._job.spark.range(1, numPartitions=1)
        self._times.write(
            one_row.select(time_columns).toDF("clock", "released"), batch_id
        )
        rows = self._waiting.write(
            current.filter(~is_late).select(buffered.columns), batch_id
        )
        return EventTimeSpan(
            rows.filter(col(EVENT_TIME_COLUMN) < end), start, end, batch_id
        )

    def _merged(self, buffered: DataFrame, batch: DataFrame, start: int) -> DataFrame:
        """Update the buffered transactions from the batch and add those seen for the first time."""
        was_buffered = col("was_waiting")
        is_before_watermark = col(EVENT_TIME_COLUMN) < start
        # Emitted rows keep their evaluated version, and no other row may move behind the watermark.
        precedence = when(~is_before_watermark, 1).when(was_buffered, 0).otherwise(2)
        is_message = col("message_id").isNotNull()
        sort_key = when(is_message, struct(precedence, *MESSAGE_ORDER))
        is_new = count_if(is_message & was_buffered.isNull()).eqNullSafe(
            F.max("deliveries")
        )
        return (
            union_all([buffered.withColumn("was_waiting", lit(True)), batch])
            .groupBy("transaction_id")
            .agg(
                min_by(struct(*self._first), sort_key).alias("first"),
                *(F.min(name).alias(name) for name in self._least),
                bool_or(was_buffered).alias("was_waiting"),
                is_new.alias("is_new"),
            )
            .filter(col("is_new") | was_buffered)
            .select("transaction_id", "first.*", *self._least, "is_new")
        )

    def _the_rest(self, batch_id: int) -> EventTimeSpan:
        stream_time, start = self._times_before(batch_id)
        end = max(start, stream_time + to_micros(self._timing.overrun))
        buffered = self._waiting.before(batch_id).filter(col(EVENT_TIME_COLUMN) < end)
        span_rows = buffered.filter(
            col(EVENT_TIME_COLUMN) >= start - to_micros(self._timing.context)
        )
        return EventTimeSpan(span_rows, start, end, batch_id, is_provisional=True)

    def _times_before(self, batch_id: int) -> tuple[int, int]:
        return self._times.before(batch_id).first() or (
            _MIN_EVENT_TIME,
            _MIN_EVENT_TIME,
        )
