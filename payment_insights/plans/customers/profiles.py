"""Customer KYC and risk profiles. Each source is aggregated to one row per user before joining."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from payment_insights.functions.money import money_sum_or_zero
from payment_insights.operators.joins import latest_per_key
from payment_insights.plans.credit.scoring import score_applications
from payment_insights.plans.fraud.travel import travel_alerts
from payment_insights.plans.fraud.velocity import velocity_alerts
from payment_insights.plans.payments.senders import (
    completed_payments,
    filter_owned_wallets,
    with_sender,
)
from payment_insights.plans.revenue.earnings import aggregate_sender_totals
from payment_insights.plans.revenue.lifetime_value import (
    customer_values,
    with_value_rank,
)
from payment_insights.sources.schemas import DISBURSED


def kyc_exposure(
    users: DataFrame, wallets: DataFrame, transactions: DataFrame, loans: DataFrame
) -> DataFrame:
    """Aggregate customers, payments and open loans by KYC status and account tier."""
    open_loans = (
        loans.filter(col("loan_status") == DISBURSED)
        .groupBy("user_id")
        .agg(count("*").alias("loans"), F.sum("loan_amount").alias("principal"))
    )
    return (
        users.join(aggregate_sender_totals(transactions, wallets), "user_id", "left")
        .join(open_loans, "user_id", "left")
        .groupBy("kyc_status", "account_tier")
        .agg(
            count("*").alias("user_count"),
            count_if("is_active").alias("active_accounts"),
            count("total_transactions").alias("paying_users"),
            F.sum(zeroifnull("total_transactions")).alias("payments"),
            money_sum_or_zero("total_transaction_volume").alias("payment_volume"),
            F.sum(zeroifnull("loans")).alias("open_loans"),
            money_sum_or_zero("principal").alias("open_principal"),
        )
    )


def customer_risk_profile(
    users: DataFrame,
    wallets: DataFrame,
    transactions: DataFrame,
    loans: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per user with lifetime value, rank, fraud alerts and latest loan decision."""
    lifetime_values = customer_values(transactions, wallets, users, loans, as_of)
    ranks = with_value_rank(lifetime_values.select("user_id", "total_customer_ltv"))
    wallet_alerts = (
        velocity_alerts(transactions)
        .groupBy("sender_wallet_id")
        .agg(count("*").alias("alerts"), F.max("risk_score").alias("score"))
    )
    velocity_stats = (
        with_sender(wallet_alerts, wallets)
        .groupBy("user_id")
        .agg(
            F.sum("alerts").alias("velocity_alerts"),
            F.max("score").alias("top_velocity_score"),
        )
    )
    payments = completed_payments(transactions, filter_owned_wallets(wallets))
    travel_stats = (
        travel_alerts(payments)
        .groupBy("user_id")
        .agg(count("*").alias("travel_alerts"))
    )
    decisions = score_applications(loans, users, wallets, transactions).select(
        "user_id",
        "application_date",
        col("loan_id").alias("latest_loan_id"),
        "default_risk_score",
        "recommendation",
    )
    latest_decisions = latest_per_key(
        decisions, "user_id", ["application_date", "latest_loan_id"]
    )

    profile = users.select("user_id", "kyc_status")
    for df in (
        ranks,
        velocity_stats,
        travel_stats,
        latest_decisions.drop("application_date"),
    ):
        profile = profile.join(df, "user_id", "left")
    return profile.fillna(0, ["velocity_alerts", "top_velocity_score", "travel_alerts"])
