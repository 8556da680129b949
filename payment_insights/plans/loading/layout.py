"""Partition and cluster Parquet tables so common lookups read few files, in place of indexes.

Partition pruning narrows a lookup by status and month. Within a partition, rows are sorted across
files, so min/max statistics let the reader skip all but the row groups for one wallet or user.
Unlike hash bucketing, range partitioning spreads a hot wallet over as many files as it needs.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from payment_insights.functions.times import month_of
from payment_insights.sources.locations import Location
from payment_insights.sources.outputs import write_table
from payment_insights.sources.schemas import (
    LOANS,
    TRANSACTION_STATUSES,
    TRANSACTIONS,
    WALLETS,
    TableSpec,
)

_LOOKUP_COLUMNS = {
    TRANSACTIONS.name: ("sender_wallet_id", "transaction_date"),
    WALLETS.name: ("user_id",),
    LOANS.name: ("user_id", "loan_status"),
}

# Partition paths cannot distinguish null from an empty string and may be case-insensitive, so the
# status column stays in the data files and all unknown statuses share this partition.
_OTHER_STATUS_GROUP = "other"


def _partition_columns(spec: TableSpec) -> dict[str, Column]:
    if spec != TRANSACTIONS:
        return {}
    status = col("transaction_status")
    is_known = status.isin(*TRANSACTION_STATUSES)
    return {
        "status_group": when(is_known, status).otherwise(_OTHER_STATUS_GROUP),
        "transaction_month": month_of("transaction_date"),
    }


def write_clustered(df: DataFrame, spec: TableSpec, output: Location) -> DataFrame:
    """Overwrite the table under `output` and read it back, including its partition columns."""
    partition_columns = _partition_columns(spec)
    sort_keys = [*partition_columns, *_LOOKUP_COLUMNS.get(spec.name, ()), spec.key]
    clustered = (
        df.withColumns(partition_columns)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return write_table(clustered, output / spec.name, list(partition_columns))


def filter_by_sender_wallet(
    clustered: DataFrame, wallet_id: int, since: datetime, until: datetime
) -> DataFrame:
    """Return transactions sent by a wallet from `since` (inclusive) to `until` (exclusive)."""
    return _filter_by_time_range(
        clustered.filter(col("sender_wallet_id") == wallet_id), since, until
    )


def filter_by_status(
    clustered: DataFrame, status: str, since: datetime, until: datetime
) -> DataFrame:
    """Return transactions with this exact status from `since` (inclusive) to `until` (exclusive)."""
    status_group = status if status in TRANSACTION_STATUSES else _OTHER_STATUS_GROUP
    matches_status = (col("status_group") == status_group) & (
        col("transaction_status") == status
    )
    return _filter_by_time_range(clustered.filter(matches_status), since, until)


def _filter_by_time_range(
    clustered: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    start, end = (
        lit(bound.isoformat()).cast("timestamp_ntz") for bound in (since, until)
    )
    partition_filter = col("transaction_month").between(
        since.date().replace(day=1), until.date()
    )
    time_filter = (col("transaction_date") >= start) & (col("transaction_date") < end)
    return clustered.filter(partition_filter & time_filter).select(TRANSACTIONS.columns)
