"""Tables that track the latest version of each transaction, regardless of message arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from payment_insights.functions.money import money_sum_or_zero, to_cents
from payment_insights.operators.joins import latest_per_key, union_all
from payment_insights.plans.corridors.crossings import (
    CORRIDOR_KEYS,
    is_cross_border,
    with_parties,
)
from payment_insights.plans.payments.senders import filter_completed
from payment_insights.rules import Pricing
from payment_insights.sources.outputs import write_table
from payment_insights.sources.schemas import FEED, ID, MESSAGE_ORDER, TIME, TRANSACTIONS
from payment_insights.sources.scratch import stage
from payment_insights.streaming.runner import StreamJob
from payment_insights.streaming.storage import read_if_written

_PRIMARY_KEY = "transaction_id"

_CONTRIBUTION_SCHEMA = """
    transaction_id bigint, published_at timestamp_ntz, message_id bigint, amount decimal(15,2),
    sender_country string, receiver_country string
"""
_CORRIDOR_TOTAL_SCHEMA = """
    sender_country string, receiver_country string, transaction_count bigint,
    known_amounts bigint, total_volume decimal(38,2), fx_revenue decimal(38,2)
"""


def merge_transactions(job: StreamJob) -> DataFrame:
    """Copy the stored transactions to a job-owned table and upsert the change feed into it.

    Each batch appends its latest message per transaction. The latest version overall is resolved
    on read and during shard compaction.
    """
    feed = job.read(FEED)
    target = job.history(
        TRANSACTIONS.name, FEED.schema, _PRIMARY_KEY, _get_latest_versions
    )
    null_message_columns = {
        "message_id": lit(None).cast(ID),
        "published_at": lit(None).cast(TIME),
    }
    target.start_from(job.tables().transactions.withColumns(null_message_columns))
    job.run(
        feed,
        lambda messages, batch_id: target.append(
            _get_latest_versions(messages), batch_id
        ),
    )
    last_message_id = col("message_id").alias("last_message_id")
    return target.read(job.batches).select(*TRANSACTIONS.columns, last_message_id)


def corridor_totals(job: StreamJob, pricing: Pricing = Pricing()) -> DataFrame:
    """Incrementally aggregate the feed's completed cross-border payments into the `totals` table.

    Each batch retracts its transactions' previous contributions and adds their current ones.
    Contributions are stored with their corridor, so they are retracted from the correct one even if
    a user's country has since changed.
    """
    contributions = job.history(
        "state/contributions", _CONTRIBUTION_SCHEMA, _PRIMARY_KEY, _get_latest_versions
    )
    running_totals = job.snapshot("state/totals", _CORRIDOR_TOTAL_SCHEMA)
    totals_path = job.folder / "totals"

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        tables = job.tables()
        latest = stage(_get_latest_versions(messages))
        corridors = with_parties(filter_completed(latest), tables.wallets, tables.users)
        updates = latest.select(_PRIMARY_KEY, *MESSAGE_ORDER, "amount").join(
            corridors.filter(is_cross_border()).select(_PRIMARY_KEY, *CORRIDOR_KEYS),
            _PRIMARY_KEY,
            "left",
        )
        previous = stage(contributions.look_up(latest, batch_id))
        current = stage(_get_latest_versions(previous.unionByName(updates)))
        contributions.append(current, batch_id)
        parts = [
            running_totals.before(batch_id),
            _to_signed_deltas(previous, -1),
            _to_signed_deltas(current, 1),
        ]
        updated_totals = running_totals.write(
            _sum_corridor_totals(union_all(parts), pricing), batch_id
        )
        write_table(updated_totals.drop("known_amounts"), totals_path)

    job.run(job.read(FEED), process_batch)
    return read_if_written(job.spark, _CORRIDOR_TOTAL_SCHEMA, [totals_path]).drop(
        "known_amounts"
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each transaction's latest version. Versions without a message sort as oldest."""
    return latest_per_key(versions, _PRIMARY_KEY, MESSAGE_ORDER)


def _to_signed_deltas(contributions: DataFrame, sign: int) -> DataFrame:
    return contributions.filter(is_cross_border()).select(
        *CORRIDOR_KEYS,
        lit(sign).alias("transaction_count"),
        when(col("amount").isNotNull(), sign).otherwise(0).alias("known_amounts"),
        (col("amount") * sign).alias("total_volume"),
    )


def _sum_corridor_totals(partial_totals: DataFrame, pricing: Pricing) -> DataFrame:
    volume = when(F.sum("known_amounts") > 0, money_sum_or_zero("total_volume"))
    return (
        partial_totals.groupBy(*CORRIDOR_KEYS)
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("known_amounts").alias("known_amounts"),
            volume.alias("total_volume"),
            to_cents(volume * pricing.fx_markup).alias("fx_revenue"),
        )
        .filter(col("transaction_count") > 0)
    )
