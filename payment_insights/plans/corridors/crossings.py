"""Classify cross-border payments by the parties' home countries, ignoring location and currency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from payment_insights.functions.money import to_cents
from payment_insights.operators.joins import broadcast_if_small
from payment_insights.plans.payments.senders import filter_completed
from payment_insights.rules import Pricing

CROSS_BORDER = "Cross-Border"
DOMESTIC = "Domestic"
CORRIDOR_KEYS = ("sender_country", "receiver_country")


def is_cross_border() -> Column:
    return col("sender_country") != col("receiver_country")


def with_parties(
    transactions: DataFrame,
    wallets: DataFrame,
    users: DataFrame,
    need_receiver: bool = True,
) -> DataFrame:
    """Add the user ID and home country of the sender and receiver.

    Drops rows with no matching sender and, if `need_receiver` is set, no matching receiver.
    """
    wallet_owners = wallets.join(users, "user_id").select(
        "wallet_id", "user_id", "country"
    )
    wallet_owners = broadcast_if_small(wallet_owners, wallets, users)

    def prefix_owner_columns(role: str) -> DataFrame:
        return wallet_owners.toDF(*(f"{role}_{name}" for name in wallet_owners.columns))

    return transactions.join(prefix_owner_columns("sender"), "sender_wallet_id").join(
        prefix_owner_columns("receiver"),
        "receiver_wallet_id",
        "inner" if need_receiver else "left",
    )


def classify_cross_border(
    transactions: DataFrame,
    wallets: DataFrame,
    users: DataFrame,
    pricing: Pricing = Pricing(),
) -> DataFrame:
    """Return completed payments between users, with their category and unrounded FX revenue.

    A payment with a null country is classified as domestic.
    """
    markup = to_cents("amount") * pricing.fx_markup
    return with_parties(filter_completed(transactions), wallets, users).select(
        "transaction_id",
        "transaction_date",
        "amount",
        "currency",
        "sender_user_id",
        "sender_country",
        "receiver_user_id",
        "receiver_country",
        when(is_cross_border(), CROSS_BORDER)
        .otherwise(DOMESTIC)
        .alias("transaction_category"),
        when(is_cross_border(), markup).otherwise(0).alias("fx_revenue"),
    )
