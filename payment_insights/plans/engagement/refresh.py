"""Incremental, partition-level refresh of the daily activity table from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from payment_insights.functions.times import day_of
from payment_insights.operators.joins import latest_per_key
from payment_insights.operators.periods import distinct_dates, is_in_dates
from payment_insights.plans.engagement.active_users import daily_active_users
from payment_insights.plans.payments.senders import (
    filter_completed,
    completed_payments,
    filter_dated,
)
from payment_insights.sources.locations import Location
from payment_insights.sources.outputs import claim_table_dir, create_empty_table
from payment_insights.sources.schemas import MESSAGE_ORDER
from payment_insights.sources.scratch import scratch_scope, stage

_PARTITION_COLUMN = "activity_date"
_REQUIRED_COLUMNS = [
    "transaction_id",
    "sender_wallet_id",
    "amount",
    "transaction_date",
    "transaction_status",
]


class DailyActivityTable:
    """Table of daily active users, transactions and volume, partitioned by date."""

    def __init__(self, location: Location, transactions: DataFrame, wallets: DataFrame):
        self._location = claim_table_dir(location)
        self._built = location / "_built"
        self._stored = transactions.select(_REQUIRED_COLUMNS)
        self._wallets = wallets

    def exists(self) -> bool:
        return self._built.exists()

    def read(self) -> DataFrame:
        schema = self._figures(self._stored).schema
        reader = self._location.spark.read.schema(schema)
        return reader.parquet(str(self._location)).select(schema.names)

    def build(self) -> None:
        """Build the full table from the base transactions."""
        self._write(self._figures(self._stored), "static")
        self._built.write_text("")

    @scratch_scope()
    def apply_feed(self, feed: DataFrame) -> None:
        """Recompute and overwrite only the date partitions affected by the change feed.

        `feed` must contain all messages since the base transactions were written. Distinct user
        counts are not additive, so each affected date is fully recomputed. This also makes the
        refresh idempotent.
        """
        messages = feed.select(*MESSAGE_ORDER, *_REQUIRED_COLUMNS)
        updates = stage(
            latest_per_key(messages, "transaction_id", MESSAGE_ORDER).select(
                _REQUIRED_COLUMNS
            )
        )
        affected_dates = self._touched_days(feed, updates)
        merged = self._stored.join(updates, "transaction_id", "left_anti").unionByName(
            updates
        )
        affected_rows = merged.filter(
            is_in_dates(day_of("transaction_date"), affected_dates)
        )
        metrics = stage(self._figures(affected_rows))
        self._write(metrics, "dynamic")

        empty_df = create_empty_table(
            metrics.sparkSession, metrics.drop(_PARTITION_COLUMN).schema
        )
        for day in set(affected_dates).difference(
            distinct_dates(metrics, col(_PARTITION_COLUMN))
        ):
            if (
                stale_partition := self._location / f"{_PARTITION_COLUMN}={day}"
            ).exists():
                empty_df.write.parquet(str(stale_partition), "overwrite")

    def _write(self, metrics: DataFrame, overwrite_mode: str) -> None:
        num_partitions = metrics.sparkSession.sparkContext.defaultParallelism
        writer = metrics.repartition(num_partitions, _PARTITION_COLUMN).write.options(
            partitionOverwriteMode=overwrite_mode
        )
        writer.parquet(str(self._location), "overwrite", _PARTITION_COLUMN)

    def _touched_days(self, feed: DataFrame, updates: DataFrame) -> list[str]:
        """Return the distinct dates of all completed versions of the changed transactions."""
        superseded = self._stored.join(updates, "transaction_id", "left_semi")
        versions = filter_dated(
            filter_completed(superseded.unionByName(feed.select(_REQUIRED_COLUMNS)))
        )
        return distinct_dates(versions, day_of("transaction_date"))

    def _figures(self, transactions: DataFrame) -> DataFrame:
        return daily_active_users(
            completed_payments(filter_dated(transactions), self._wallets)
        )
