"""Payment filters and sender enrichment shared by most analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from payment_insights.operators.joins import fits_broadcast, salted_join
from payment_insights.sources.schemas import COMPLETED

# The ID breaks ties between payments with the same timestamp.
PAYMENT_ORDER = ("transaction_date", "transaction_id")

USER_DETAIL_COLUMNS = ("username", "account_tier", "registration_date")


def has_status(status: str) -> Column:
    return col("transaction_status") == status


def filter_completed(transactions: DataFrame) -> DataFrame:
    return transactions.filter(has_status(COMPLETED))


def filter_dated(transactions: DataFrame) -> DataFrame:
    return transactions.filter(col("transaction_date").isNotNull())


def filter_owned_wallets(wallets: DataFrame) -> DataFrame:
    return wallets.filter(col("user_id").isNotNull())


def with_sender(
    df: DataFrame,
    wallets: DataFrame,
    users: DataFrame | None = None,
    how: str = "inner",
    row_id: str | None = None,
) -> DataFrame:
    """Add the `user_id` that owns `sender_wallet_id`, plus user details if `users` is given.

    Without `users`, the wallet may have no owner. Wallets are joined to users first, so the large
    side is joined only once. The owners are broadcast if they are small enough. Otherwise the join
    is salted by `row_id` to spread hot wallets across tasks. Salting samples `df`, so omit `row_id`
    if `df` is expensive to compute. Splitting skewed partitions is then left to Spark.
    """
    owners = wallets.select("wallet_id", "user_id")
    if users is None:
        can_broadcast = fits_broadcast(
            wallets, share=len(owners.columns) / len(wallets.columns)
        )
    else:
        can_broadcast = fits_broadcast(wallets, users)
        owners = owners.join(users.select("user_id", *USER_DETAIL_COLUMNS), "user_id")
        owners = broadcast(owners) if can_broadcast else owners
    if can_broadcast or row_id is None or df.isStreaming:
        join_condition = col("sender_wallet_id") == col("wallet_id")
        return df.join(owners, join_condition, how).drop("wallet_id")
    senders = owners.withColumnRenamed("wallet_id", "sender_wallet_id")
    joined = salted_join(df, senders, "sender_wallet_id", row_id, how)
    return joined.select(*df.columns, *owners.drop("wallet_id").columns)


def completed_payments(
    transactions: DataFrame, wallets: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Return completed transactions whose sender wallet (and owner, if `users` is given) exists."""
    return with_sender(
        filter_completed(transactions), wallets, users, row_id="transaction_id"
    )
