"""Customer lifetime value (LTV) calculation, ranking and segmentation."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, desc, lit, when, zeroifnull

from payment_insights.functions.money import (
    PERCENT_MONTHS_PER_YEAR,
    money_sum_or_zero,
    ratio,
    rounded_quotient,
    to_cents,
)
from payment_insights.operators.ranking import quantile_buckets, rank_descending
from payment_insights.plans.payments.senders import USER_DETAIL_COLUMNS
from payment_insights.plans.revenue import earnings
from payment_insights.rules import Pricing
from payment_insights.sources.scratch import stage, stage_and_count

TenureMode = Literal["running_year", "total"]


def combine_revenue(
    users: DataFrame,
    fees: DataFrame,
    interest: DataFrame,
    as_of: date,
    pricing: Pricing = Pricing(),
    tenure: TenureMode = "running_year",
    include_inactive: bool = False,
) -> DataFrame:
    """Combine each customer's three revenue streams into a total and a monthly average.

    `fees` is the output of `aggregate_sender_totals` and `interest` is that of `loan_revenue`.
    The total is rounded once, so it may differ from the sum of the rounded components by a cent.
    By default, `months_active` resets on each registration anniversary, and customers who never
    sent a payment are excluded.
    """
    total_months = earnings.tenure_months(as_of)
    months_active = {
        "running_year": total_months % 12,
        "total": when(total_months < 0, 0).otherwise(total_months),
    }[tenure]
    subscription_revenue = zeroifnull(
        earnings.monthly_price(pricing) * col("months_active")
    )
    scaled_interest = zeroifnull("scaled_interest")
    non_interest_revenue = zeroifnull("transaction_fee_revenue") + subscription_revenue
    scaled_total = non_interest_revenue * PERCENT_MONTHS_PER_YEAR + scaled_interest
    return (
        users.join(fees, "user_id", "left" if include_inactive else "inner")
        .join(interest, "user_id", "left")
        .withColumn("months_active", months_active)
        .select(
            "user_id",
            *USER_DETAIL_COLUMNS,
            "months_active",
            zeroifnull("total_transactions").alias("total_transactions"),
            "total_transaction_volume",
            to_cents("transaction_fee_revenue").alias("transaction_fee_revenue"),
            zeroifnull("total_loans").alias("total_loans"),
            rounded_quotient(scaled_interest, PERCENT_MONTHS_PER_YEAR).alias(
                "loan_interest_revenue"
            ),
            to_cents(subscription_revenue).alias("subscription_revenue"),
            rounded_quotient(scaled_total, PERCENT_MONTHS_PER_YEAR).alias(
                "total_customer_ltv"
            ),
        )
        .withColumn(
            "avg_monthly_revenue",
            rounded_quotient("total_customer_ltv", "months_active"),
        )
    )


def customer_values(
    transactions: DataFrame,
    wallets: DataFrame,
    users: DataFrame,
    loans: DataFrame,
    as_of: date,
    pricing: Pricing = Pricing(),
    tenure: TenureMode = "running_year",
    include_inactive: bool = False,
) -> DataFrame:
    """Aggregate fees and interest from the source tables, then apply `combine_revenue`."""
    fees = earnings.aggregate_sender_totals(transactions, wallets, pricing)
    interest = earnings.loan_revenue(loans, pricing)
    return combine_revenue(
        users, fees, interest, as_of, pricing, tenure, include_inactive
    )


def with_value_rank(customer_ltv: DataFrame) -> DataFrame:
    """Add `customer_value_rank`, where 1 is the highest LTV and ties share a rank."""
    return rank_descending(
        stage(customer_ltv), "total_customer_ltv", "customer_value_rank"
    )


def customer_lifetime_value(
    transactions: DataFrame,
    wallets: DataFrame,
    users: DataFrame,
    loans: DataFrame,
    as_of: date,
    pricing: Pricing = Pricing(),
) -> DataFrame:
    """Return the output of `customer_values`, ranked and sorted by descending LTV."""
    customer_ltv = customer_values(transactions, wallets, users, loans, as_of, pricing)
    ranked = with_value_rank(customer_ltv.drop("total_loans"))
    return ranked.orderBy(desc("total_customer_ltv"), "user_id")


def customer_value_segments(customer_ltv: DataFrame) -> DataFrame:
    """Aggregate revenue by LTV decile, where 1 is the highest. Tied customers share a decile."""
    revenue_columns = {
        "total_ltv": "total_customer_ltv",
        "fee_revenue": "transaction_fee_revenue",
        "interest_revenue": "loan_interest_revenue",
        "subscription_revenue": "subscription_revenue",
    }
    customer_ltv, customer_count = stage_and_count(
        customer_ltv.select(*revenue_columns.values())
    )
    zero_based_rank = col("customer_value_rank") - 1
    decile = call_function("div", 10 * zero_based_rank, lit(max(customer_count, 1))) + 1
    decile_totals = (
        rank_descending(customer_ltv, "total_customer_ltv", "customer_value_rank")
        .groupBy(decile.cast("int").alias("decile"))
        .agg(
            count("*").alias("customers"),
            F.min("total_customer_ltv").alias("min_ltv"),
            F.max("total_customer_ltv").alias("max_ltv"),
            *(
                money_sum_or_zero(column).alias(name)
                for name, column in revenue_columns.items()
            ),
        )
    )
    grand_total = F.sum("total_ltv").over(Window.partitionBy())
    running_total = F.sum("total_ltv").over(Window.orderBy("decile"))
    return decile_totals.withColumns(
        {
            "revenue_share": ratio("total_ltv", grand_total),
            "cumulative_share": ratio(running_total, grand_total),
        }
    )


def approx_customer_value_rank(
    customer_ltv: DataFrame, num_buckets: int = 400
) -> DataFrame:
    """Estimate each customer's `top_share`, the fraction of customers with a higher LTV.

    The error is at most 2 / `num_buckets`.
    """
    totals = stage(customer_ltv.select("user_id", "total_customer_ltv"))
    bucketed = quantile_buckets(
        totals, col("total_customer_ltv"), num_buckets, "bucket"
    )
    buckets_above = num_buckets - 1 - col("bucket")
    return bucketed.select(
        *totals.columns, (buckets_above / num_buckets).alias("top_share")
    )
