"""Monthly revenue, recognized in the month it was earned."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from payment_insights.functions.money import (
    PERCENT_MONTHS_PER_YEAR,
    money_sum,
    ratio,
    rounded_quotient,
    to_cents,
)
from payment_insights.functions.times import calendar_months_between, month_of
from payment_insights.operators.joins import union_all
from payment_insights.plans.corridors.crossings import is_cross_border, with_parties
from payment_insights.plans.payments.senders import filter_completed, filter_dated
from payment_insights.plans.revenue.earnings import filter_earning_loans, monthly_price
from payment_insights.rules import Pricing


def monthly_revenue_by_stream(
    transactions: DataFrame,
    wallets: DataFrame,
    users: DataFrame,
    loans: DataFrame,
    as_of: date,
    pricing: Pricing = Pricing(),
) -> DataFrame:
    """Compute monthly fee, FX markup, interest and subscription revenue through the `as_of` month.

    Interest and subscriptions accrue from the month after loan approval or user registration.
    """
    loan_items = (
        filter_earning_loans(loans, pricing)
        .filter(col("loan_term_months") >= 1)
        .join(users, "user_id", "left_semi")
        .select(
            lit("interest").alias("revenue_stream"),
            month_of("approval_date").alias("agreed_in"),
            col("loan_term_months").alias("term"),
            (col("loan_amount") * col("interest_rate")).alias("scaled_revenue"),
        )
    )
    subscription_items = users.select(
        lit("subscriptions").alias("revenue_stream"),
        month_of("registration_date").alias("agreed_in"),
        (monthly_price(pricing) * PERCENT_MONTHS_PER_YEAR).alias("scaled_revenue"),
    )
    recurring = _recurring_revenue(union_all([loan_items, subscription_items]), as_of)
    return _payment_revenue(transactions, wallets, users, as_of, pricing).unionByName(
        recurring
    )


def merchant_category_revenue(
    payments: DataFrame, pricing: Pricing = Pricing()
) -> DataFrame:
    """Aggregate payers, volume, fees and spending share by month, merchant category and currency.

    `payments` is the output of `completed_payments`. Payments with a null category are excluded.
    """
    month = month_of("transaction_date").alias("revenue_month")
    total_volume = F.sum("volume").over(Window.partitionBy("revenue_month", "currency"))
    return (
        filter_dated(payments)
        .dropna(subset=["merchant_category", "amount"])
        .groupBy(month, "merchant_category", "currency")
        .agg(
            count_distinct("user_id").alias("payers"),
            count("*").alias("payments"),
            money_sum("amount").alias("volume"),
            money_sum(col("amount") * pricing.fee_rate).alias("fee_revenue"),
        )
        .withColumn("spending_share", ratio("volume", total_volume))
    )


def _payment_revenue(
    transactions: DataFrame,
    wallets: DataFrame,
    users: DataFrame,
    as_of: date,
    pricing: Pricing,
) -> DataFrame:
    amount = col("amount")
    month = month_of("transaction_date")
    payments = filter_completed(transactions).filter(
        amount.isNotNull() & (month <= lit(as_of))
    )

    def aggregate_revenue(stream_name: str, revenue: Column) -> Column:
        return struct(
            lit(stream_name).alias("revenue_stream"),
            count(revenue).alias("item_count"),
            to_cents(F.sum(revenue)).alias("revenue"),
        )

    fee_totals = aggregate_revenue("fees", amount * pricing.fee_rate)
    fx_totals = aggregate_revenue(
        "fx", when(is_cross_border(), amount * pricing.fx_markup)
    )
    return (
        with_parties(payments, wallets, users, need_receiver=False)
        .groupBy(month.alias("revenue_month"))
        .agg(array(fee_totals, fx_totals).alias("streams"))
        .select("revenue_month", inline("streams"))
        .filter(col("item_count") > 0)
    )


def _recurring_revenue(recurring_items: DataFrame, as_of: date) -> DataFrame:
    """Explode recurring items into monthly revenue, pre-aggregating those with the same schedule.

    An item with a null `term` accrues until `as_of`.
    """
    accrual_months = least(
        "term", calendar_months_between(col("agreed_in"), lit(as_of))
    )
    return (
        recurring_items.dropna(subset=["agreed_in", "scaled_revenue"])
        .groupBy("revenue_stream", "agreed_in", accrual_months.alias("months"))
        .agg(count("*").alias("items"), F.sum("scaled_revenue").alias("scaled_revenue"))
        .filter(col("months") >= 1)
        .withColumn("nth", explode(sequence(lit(1), "months")))
        .groupBy(
            add_months("agreed_in", col("nth")).alias("revenue_month"), "revenue_stream"
        )
        .agg(
            F.sum("items").alias("item_count"),
            rounded_quotient(F.sum("scaled_revenue"), PERCENT_MONTHS_PER_YEAR).alias(
                "revenue"
            ),
        )
    )
