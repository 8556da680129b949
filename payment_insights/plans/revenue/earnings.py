"""Per-customer revenue from transaction fees, loan interest and subscriptions.

Amounts in different currencies are summed without conversion, as no exchange rates are available.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from payment_insights.functions.bands import lookup_value
from payment_insights.functions.money import (
    PERCENT_MONTHS_PER_YEAR,
    money_sum,
    rounded_quotient,
    to_cents,
)
from payment_insights.functions.times import whole_months_between
from payment_insights.plans.credit.affordability import scaled_interest
from payment_insights.plans.payments.senders import (
    USER_DETAIL_COLUMNS,
    filter_completed,
    with_sender,
)
from payment_insights.rules import Pricing


def monthly_price(pricing: Pricing) -> Column:
    """Return the monthly price of the user's account tier, or null for a free tier."""
    return lookup_value(col("account_tier"), pricing.monthly_price, None)


def tenure_months(as_of: date) -> Column:
    """Return whole months since registration; negative if the user registered after `as_of`."""
    return whole_months_between(col("registration_date"), lit(as_of))


def filter_earning_loans(loans: DataFrame, pricing: Pricing) -> DataFrame:
    return loans.filter(col("loan_status").isin(*pricing.earning_loan_statuses))


def aggregate_sender_totals(
    transactions: DataFrame, wallets: DataFrame, pricing: Pricing = Pricing()
) -> DataFrame:
    """Aggregate completed payments by sender: count, volume, unrounded fees and latest timestamp.

    Returns one row per `user_id`. Payments are pre-aggregated by wallet so that high-volume
    wallets do not skew the join.
    """
    wallet_totals = (
        filter_completed(transactions)
        .groupBy("sender_wallet_id")
        .agg(
            count("*").alias("payments"),
            F.sum("amount").alias("volume"),
            F.max("transaction_date").alias("latest"),
        )
    )
    return (
        with_sender(wallet_totals, wallets)
        .groupBy("user_id")
        .agg(
            F.sum("payments").alias("total_transactions"),
            money_sum("volume").alias("total_transaction_volume"),
            (money_sum("volume") * pricing.fee_rate).alias("transaction_fee_revenue"),
            F.max("latest").alias("last_transaction_date"),
        )
    )


def fee_revenue(
    transactions: DataFrame,
    wallets: DataFrame,
    users: DataFrame,
    pricing: Pricing = Pricing(),
) -> DataFrame:
    """Join the output of `aggregate_sender_totals` to user details, dropping unmatched senders."""
    sender_totals = aggregate_sender_totals(transactions, wallets, pricing)
    return users.select("user_id", *USER_DETAIL_COLUMNS).join(sender_totals, "user_id")


def loan_revenue(loans: DataFrame, pricing: Pricing = Pricing()) -> DataFrame:
    """Aggregate earning loans by `user_id`: count, principal and full-term simple interest.

    Defaulted loans count as neither revenue nor loss. `scaled_interest` is the exact interest
    multiplied by 1200.
    """
    scaled_total = F.sum(scaled_interest())
    return (
        filter_earning_loans(loans, pricing)
        .groupBy("user_id")
        .agg(
            count("*").alias("total_loans"),
            money_sum("loan_amount").alias("total_loan_amount"),
            rounded_quotient(scaled_total, PERCENT_MONTHS_PER_YEAR).alias(
                "total_interest_revenue"
            ),
            scaled_total.alias("scaled_interest"),
        )
    )


def subscription_revenue(
    users: DataFrame, as_of: date, pricing: Pricing = Pricing()
) -> DataFrame:
    """Compute subscription revenue per paid-tier user: current membership year and lifetime."""
    price = monthly_price(pricing)
    tenure = tenure_months(as_of)
    return users.filter(price.isNotNull()).select(
        "user_id",
        "account_tier",
        tenure.alias("tenure_months"),
        (tenure % 12).alias("months_active"),
        to_cents(price * (tenure % 12)).alias("subscription_revenue"),
        to_cents(price * tenure).alias("lifetime_subscription_revenue"),
    )
