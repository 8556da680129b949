"""Entry points for lending jobs.

Jobs that take an `output_dir` write excluded records to its `quarantine` directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payment_insights.plans.credit import affordability, arrears, performance, scoring
from payment_insights.rules import REPORTING_DATE
from payment_insights.sources.outputs import resolve_output_dir, quarantine
from payment_insights.sources.schemas import FUNDED_LOAN_STATUSES
from payment_insights.sources.scratch import stage
from payment_insights.sources.tables import Tables


def _quarantine_unscorable(tables: Tables, output_dir: str | None) -> None:
    output = resolve_output_dir(tables.spark, output_dir)
    quarantine(affordability.unscorable(tables.loans), output, "unscorable_loans")


def _load_scoring_inputs(
    tables: Tables,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return tables.loans, tables.users, tables.wallets, tables.transactions


def loan_default_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a risk score and a recommended decision for each loan application."""
    tables = Tables(spark, data_dir)
    _quarantine_unscorable(tables, output_dir)
    return scoring.loan_default_risk(*_load_scoring_inputs(tables))


def loan_risk_short_card(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return loan decisions from the short scorecard, which has one threshold per factor."""
    tables = Tables(spark, data_dir)
    _quarantine_unscorable(tables, output_dir)
    return scoring.loan_risk_short_card(*_load_scoring_inputs(tables))


def loan_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the points per factor for each `loan_default_risk` decision, by loan and user."""
    tables = Tables(spark, data_dir)
    _quarantine_unscorable(tables, output_dir)
    points_columns = [f"{factor}_points" for factor in scoring.FACTORS]
    return scoring.score_applications(*_load_scoring_inputs(tables)).select(
        "loan_id", "user_id", *points_columns, "default_risk_score", "recommendation"
    )


def loan_score_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Break down each score by factor, using only data available on the application date."""
    tables = Tables(spark, data_dir)
    _quarantine_unscorable(tables, output_dir)
    scored_loans = scoring.score_applications(
        *_load_scoring_inputs(tables), bounded=True
    )
    return scoring.loan_score_factors(scored_loans)


def loan_affordability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute debt-to-income, monthly payment and payment-to-income for each application."""
    tables = Tables(spark, data_dir)
    _quarantine_unscorable(tables, output_dir)
    return affordability.loan_affordability(tables.loans).select(
        "loan_id", "user_id", "dti_ratio", "monthly_payment", "payment_to_income_ratio"
    )


def applicant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions each applicant sent, starting 90 days before the application."""
    tables = Tables(spark, data_dir)
    applications = tables.loans.select("loan_id", "user_id", "application_date")
    return scoring.applicant_activity(applications, tables.wallets, tables.transactions)


def borrower_debt_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess affordability including the applicant's other open loans, to detect loan stacking."""
    return affordability.borrower_debt_burden(Tables(spark, data_dir).loans)


def loan_repayment_schedule(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the monthly repayment schedule for each disbursed loan, exact to the cent."""
    loans = Tables(spark, data_dir).loans
    output = resolve_output_dir(spark, output_dir)
    quarantine(affordability.find_unschedulable(loans), output, "unschedulable_loans")
    return affordability.loan_repayment_schedule(loans)


def loan_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loan outcomes by application month and credit band."""
    return performance.loan_vintages(Tables(spark, data_dir).loans)


def scorecard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of defaulted and repaid loans each score cut-off would have rejected."""
    scored_loans = scoring.score_applications(
        *_load_scoring_inputs(Tables(spark, data_dir))
    )
    return performance.scorecard_backtest(scored_loans)


def loan_book_exposure(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute the outstanding balance and amount at risk of open loans in each risk class.

    Uses current loan statuses, so `as_of` must not precede the snapshot date of the tables.
    """
    scored_loans = scoring.score_applications(
        *_load_scoring_inputs(Tables(spark, data_dir)), bounded=True
    )
    return performance.loan_book_exposure(stage(scored_loans), as_of)


def loan_arrears(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Return the paid, outstanding and overdue amounts and days past due for each funded loan."""
    tables = Tables(spark, data_dir)
    output = resolve_output_dir(spark, output_dir)
    loans = tables.loans
    repayments = tables.repayments
    unschedulable_loans = affordability.find_unschedulable(loans, FUNDED_LOAN_STATUSES)
    quarantine(unschedulable_loans, output, "unschedulable_funded_loans")
    quarantine(
        arrears.unusable_repayments(repayments, loans), output, "unusable_repayments"
    )
    return arrears.loan_arrears(loans, repayments, tables.defaults, as_of)


def loan_roll_rates(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute monthly cure, roll-forward, default and payoff rates for each delinquency band."""
    tables = Tables(spark, data_dir)
    return arrears.loan_roll_rates(
        tables.loans, tables.repayments, tables.defaults, as_of
    )
