"""Join streaming fraud flags to payments within the time limit for stopping a payment."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from payment_insights.functions.bands import first_match
from payment_insights.functions.times import (
    MICROS_PER_SECOND,
    to_micros,
    micros_between,
)
from payment_insights.operators.joins import union_all
from payment_insights.sources.schemas import FLAGS, TRANSACTIONS
from payment_insights.sources.scratch import stage
from payment_insights.streaming.runner import StreamJob

_JOIN_KEY = "transaction_id"
_FLAG_COLUMNS = ["flag_id", _JOIN_KEY, "flag_type", "risk_score"]
_PAYMENT_COLUMNS = ["sender_wallet_id", "receiver_wallet_id", "amount"]
_MATCH_SCHEMA = """
    flag_id bigint, transaction_id bigint, flag_type string, risk_score decimal(5,2),
    sender_wallet_id bigint, receiver_wallet_id bigint, amount decimal(15,2), seconds_to_flag double
"""


def flag_matching(
    job: StreamJob, max_delay: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Append to `matches` each flag raised at most `max_delay` after its payment.

    Flags are buffered until their payment arrives, and payments are kept in state by ID, so either
    stream can lag indefinitely and no late-arriving row is dropped. Flags raised too late or too
    early, or missing a timestamp or transaction ID, go to `untimely_flags` with the reason.

    Each micro-batch uses a batch join instead of a stream-stream join, whose partitioning is fixed.
    This lets adaptive query execution handle skew from a heavily flagged payment at any point.
    """
    # Overwriting a table redelivers all its rows. Payments already in state are then ignored.
    flags = (
        job.read(FLAGS)
        .select(*_FLAG_COLUMNS, "flagged_date")
        .dropDuplicates(["flag_id"])
    )
    payments = job.read(TRANSACTIONS).select(
        _JOIN_KEY, *_PAYMENT_COLUMNS, "transaction_date"
    )
    payment_state = job.history(
        "state/payments", payments.schema, _JOIN_KEY, _deduplicate_payments
    )
    flag_buffer = job.history(
        "state/early_flags", flags.schema, _JOIN_KEY, lambda df: df
    )
    matches = job.journal("matches", _MATCH_SCHEMA)
    rejected_flags = job.journal(
        "untimely_flags", flags.withColumn("reason", lit("")).schema
    )

    delay_micros = micros_between(col("transaction_date"), col("flagged_date"))
    rejection_rules = [
        (col(_JOIN_KEY).isNull(), "no_payment"),
        (delay_micros.isNull(), "undated"),
        (delay_micros < 0, "early"),
        (delay_micros > to_micros(max_delay), "late"),
    ]
    can_match = col(_JOIN_KEY).isNotNull() & col("flagged_date").isNotNull()
    should_buffer = can_match & col("has_arrived").isNull()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_flag = col("flag_id").isNotNull()
        known_payments = stage(payment_state.look_up(batch, batch_id))
        new_payments = (
            batch.filter(~is_flag)
            .select(payments.columns)
            .join(known_payments, _JOIN_KEY, "anti")
        )
        new_flags = batch.filter(is_flag).select(flags.columns)
        pending_flags = stage(
            flag_buffer.look_up(new_payments, batch_id).unionByName(new_flags)
        )
        flagged = known_payments.union(new_payments).join(
            pending_flags.select(_JOIN_KEY).distinct(), _JOIN_KEY, "semi"
        )
        flagged = stage(
            _deduplicate_payments(flagged).withColumn("has_arrived", lit(True))
        )
        joined = stage(pending_flags.join(flagged, _JOIN_KEY, "left"))

        resolved = joined.filter(~should_buffer).withColumn(
            "reason", first_match(rejection_rules)
        )
        seconds = (delay_micros / MICROS_PER_SECOND).alias("seconds_to_flag")
        matches.append(
            resolved.filter("reason IS NULL").select(
                *_FLAG_COLUMNS, *_PAYMENT_COLUMNS, seconds
            ),
            batch_id,
        )
        rejected_flags.append(
            resolved.filter("reason IS NOT NULL").select(*flags.columns, "reason"),
            batch_id,
        )
        flag_buffer.append(joined.filter(should_buffer).select(flags.columns), batch_id)
        payment_state.append(new_payments, batch_id)

    job.run(union_all([flags, payments]), process_batch)
    return matches.read()


def _deduplicate_payments(payments: DataFrame) -> DataFrame:
    return payments.dropDuplicates([_JOIN_KEY])
