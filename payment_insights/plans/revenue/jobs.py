"""Entry points for the revenue jobs. `as_of` is the cutoff date for calculating tenure."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from payment_insights.plans.payments.jobs import completed_payments
from payment_insights.plans.revenue import earnings, lifetime_value, monthly
from payment_insights.rules import REPORTING_DATE
from payment_insights.sources.tables import Tables


def _load_revenue_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    tables = Tables(spark, data_dir)
    return tables.transactions, tables.wallets, tables.users, tables.loans


def fee_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count, volume and unrounded fees for each paying customer."""
    tables = Tables(spark, data_dir)
    return earnings.fee_revenue(tables.transactions, tables.wallets, tables.users)


def loan_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, principal and interest of disbursed and repaid loans per borrower."""
    return earnings.loan_revenue(Tables(spark, data_dir).loans).drop("scaled_interest")


def subscription_revenue(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return subscription revenue per Premium or Business customer.

    Covers both the current membership year and the customer's lifetime.
    """
    return earnings.subscription_revenue(Tables(spark, data_dir).users, as_of)


def combine_revenue(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each paying customer's revenue by stream and in total, without ranking."""
    return lifetime_value.customer_values(*_load_revenue_inputs(spark, data_dir), as_of)


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Rank paying customers by combined fee, interest and subscription revenue."""
    return lifetime_value.customer_lifetime_value(
        *_load_revenue_inputs(spark, data_dir), as_of
    )


def customer_value_full_tenure(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Rank all customers, including those with no payments, by revenue over their full tenure."""
    customer_ltv = lifetime_value.customer_values(
        *_load_revenue_inputs(spark, data_dir),
        as_of,
        tenure="total",
        include_inactive=True
    )
    return lifetime_value.with_value_rank(
        customer_ltv.select(
            "user_id",
            col("months_active").alias("tenure_months"),
            zeroifnull("transaction_fee_revenue").alias("transaction_fee_revenue"),
            "loan_interest_revenue",
            "subscription_revenue",
            "total_customer_ltv",
            "avg_monthly_revenue",
        )
    )


def customer_value_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the revenue share and per-stream revenue of each customer decile."""
    return lifetime_value.customer_value_segments(
        combine_revenue(spark, data_dir, as_of)
    )


def approx_customer_value_rank(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Estimate each customer's lifetime value percentile without a global sort."""
    return lifetime_value.approx_customer_value_rank(
        combine_revenue(spark, data_dir, as_of)
    )


def monthly_revenue_by_stream(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return monthly fee, FX, interest and subscription revenue."""
    return monthly.monthly_revenue_by_stream(
        *_load_revenue_inputs(spark, data_dir), as_of
    )


def merchant_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer spending and fee revenue by merchant category."""
    return monthly.merchant_category_revenue(completed_payments(spark, data_dir))
