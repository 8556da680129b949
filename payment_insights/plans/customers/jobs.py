"""Entry points for customer analytics jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payment_insights.plans.customers import contacts, profiles
from payment_insights.rules import REPORTING_DATE
from payment_insights.sources.tables import Tables


def kyc_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment volume and open loan principal by KYC status and account tier."""
    tables = Tables(spark, data_dir)
    return profiles.kyc_exposure(
        tables.users, tables.wallets, tables.transactions, tables.loans
    )


def customer_risk_profile(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each customer's lifetime value, fraud alert counts and latest loan decision."""
    tables = Tables(spark, data_dir)
    return profiles.customer_risk_profile(
        tables.users, tables.wallets, tables.transactions, tables.loans, as_of
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that share contact details, with KYC rejection and default counts."""
    tables = Tables(spark, data_dir)
    return contacts.linked_accounts(tables.users, tables.loans)
