"""Model job entry points. Each trains on data before a cut-off date and scores the rest.

Results include the true label where known, so every run doubles as a holdout test. Jobs with an
`output_dir` save their model there, or load the saved model instead when `reuse_model` is set.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payment_insights.functions.times import day_of
from payment_insights.models import (
    anomalies,
    clusters,
    fraud_confirmation,
    loan_default,
    outlook,
)
from payment_insights.models.early_warning import predict_early_defaults
from payment_insights.models.predictors import Predictor
from payment_insights.plans.credit.scoring import applicant_activity
from payment_insights.plans.payments.jobs import completed_payments
from payment_insights.rules import REPORTING_DATE
from payment_insights.sources.outputs import resolve_output_dir
from payment_insights.sources.scratch import stage
from payment_insights.sources.tables import Tables


def loan_default_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date = date(2024, 1, 1),
    reuse_model: bool = False,
) -> DataFrame:
    """Predict the default probability of each application on or after the cut-off."""
    tables = Tables(spark, data_dir)
    applications = stage(
        applicant_activity(tables.loans, tables.wallets, tables.transactions)
    )
    is_before_cut_off = col("application_date") < cut_off
    model_dir = resolve_output_dir(spark, output_dir) / "models/loan_default"
    if reuse_model:
        predictor = Predictor.load(model_dir)
    else:
        predictor = loan_default.fit_default_model(
            applications.filter(is_before_cut_off)
        )
        predictor.save(model_dir)
    return loan_default.predict_defaults(
        applications.filter(~is_before_cut_off), predictor
    )


def loan_early_warning_model(
    spark: SparkSession, data_dir: str, cut_off: date = date(2024, 3, 31)
) -> DataFrame:
    """Predict which loans active at the cut-off will default within three months."""
    tables = Tables(spark, data_dir)
    return predict_early_defaults(
        tables.loans, tables.repayments, tables.defaults, cut_off
    )


def fraud_confirmation_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date = date(2024, 4, 1),
    reuse_model: bool = False,
) -> DataFrame:
    """Predict the fraud probability of each transaction on or after the cut-off."""
    tables = Tables(spark, data_dir)
    enriched = fraud_confirmation.enrich_transactions(
        tables.transactions, tables.wallets, tables.users, tables.flags
    )
    is_before_cut_off = day_of("transaction_date") < cut_off
    # Drop unlabelled transactions before the cut-off; they were only needed for sender history.
    enriched = stage(enriched.filter(~is_before_cut_off | col("is_fraud").isNotNull()))
    model_dir = resolve_output_dir(spark, output_dir) / "models/fraud_confirmation"
    if reuse_model:
        predictor = Predictor.load(model_dir)
    else:
        predictor = fraud_confirmation.fit_fraud_model(
            enriched.filter(is_before_cut_off)
        )
        predictor.save(model_dir)
    return fraud_confirmation.predict_fraud(
        enriched.filter(~is_before_cut_off), predictor
    )


def churn_model(
    spark: SparkSession, data_dir: str, cut_off: date = date(2024, 6, 1)
) -> DataFrame:
    """Predict which of the previous month's payers will make no payment in the cut-off month."""
    return outlook.predict_churn(completed_payments(spark, data_dir), cut_off)


def fee_revenue_forecast(
    spark: SparkSession, data_dir: str, cut_off: date = date(2024, 4, 1)
) -> DataFrame:
    """Forecast each customer's fees for the three months starting with the cut-off month."""
    return outlook.forecast_fees(completed_payments(spark, data_dir), cut_off)


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Segment customers into five clusters by payment frequency, volume and recency."""
    return clusters.customer_clusters(completed_payments(spark, data_dir), as_of)


def payment_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment's deviation from its sender's baseline and report the main reason."""
    return anomalies.payment_anomalies(completed_payments(spark, data_dir))
