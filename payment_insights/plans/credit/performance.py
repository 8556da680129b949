"""Loan performance by application vintage and risk score."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, when

from payment_insights.functions.bands import label_for
from payment_insights.functions.money import money_sum_or_zero, ratio
from payment_insights.functions.times import month_of
from payment_insights.operators.joins import union_all
from payment_insights.plans.credit.affordability import with_amount_owed
from payment_insights.sources.schemas import (
    DEFAULTED,
    FUNDED_LOAN_STATUSES,
    REJECTED,
    REPAID,
)

# Minimum credit score for each reporting band.
_CREDIT_BANDS = (
    (700, "700 and up"),
    (650, "650-699"),
    (600, "600-649"),
    (550, "550-599"),
)


def _has_status(*statuses: str) -> Column:
    return col("loan_status").isin(*statuses)


def loan_vintages(loans: DataFrame) -> DataFrame:
    """Aggregate decisions, principal and defaults by application month and credit band."""
    score = col("credit_score")
    amount = col("loan_amount")
    rate = col("interest_rate")
    band = when(score.isNull(), "unknown").otherwise(
        label_for(score, _CREDIT_BANDS, "below 550")
    )
    is_funded = _has_status(*FUNDED_LOAN_STATUSES)
    is_defaulted = _has_status(DEFAULTED)
    is_closed = _has_status(REPAID, DEFAULTED)
    principal_with_rate = when(is_funded & rate.isNotNull(), amount)
    vintage = month_of("application_date")
    return loans.groupBy(vintage.alias("vintage"), band.alias("credit_band")).agg(
        count("*").alias("applications"),
        count_if(_has_status(REJECTED)).alias("rejected"),
        count_if(is_funded).alias("funded"),
        count_if(_has_status(REPAID)).alias("repaid"),
        count_if(is_defaulted).alias("defaulted"),
        money_sum_or_zero(when(is_funded, amount)).alias("funded_principal"),
        money_sum_or_zero(when(is_defaulted, amount)).alias("defaulted_principal"),
        ratio(count_if(is_defaulted), count_if(is_closed)).alias("default_rate"),
        ratio(F.sum(principal_with_rate * rate), F.sum(principal_with_rate)).alias(
            "weighted_interest_rate"
        ),
    )


def scorecard_backtest(scored_loans: DataFrame) -> DataFrame:
    """Compute the closed-loan default rate per score and the effect of rejecting at or above it."""
    is_defaulted = _has_status(DEFAULTED)
    outcomes_by_score = (
        scored_loans.filter(_has_status(REPAID, DEFAULTED))
        .groupBy("default_risk_score")
        .agg(
            count("*").alias("loans"),
            count_if(is_defaulted).alias("defaulted_loans"),
            count_if(~is_defaulted).alias("repaid_loans"),
            money_sum_or_zero(when(is_defaulted, col("loan_amount"))).alias(
                "defaulted_principal"
            ),
        )
    )

    def rejection_rate(count_column: str) -> Column:
        rejected_count = F.sum(count_column).over(
            Window.orderBy(desc("default_risk_score"))
        )
        return ratio(rejected_count, F.sum(count_column).over(Window.partitionBy()))

    return outcomes_by_score.select(
        "default_risk_score",
        "loans",
        "defaulted_loans",
        ratio("defaulted_loans", "loans").alias("default_rate"),
        "defaulted_principal",
        rejection_rate("defaulted_loans").alias("defaults_caught_share"),
        rejection_rate("repaid_loans").alias("repaid_lost_share"),
    )


def loan_book_exposure(scored_loans: DataFrame, as_of: date) -> DataFrame:
    """Compute the outstanding balance and amount at risk of open loans per recommendation.

    Assumes instalments are paid on schedule; `loan_arrears` uses actual repayments.
    `amount_at_risk` applies the default rate of closed loans with the same recommendation,
    before recoveries.

    Loan statuses have no history, so `as_of` must be the snapshot date of the tables, or a later
    date for a projection. An earlier date would omit loans that have closed since then.
    """
    open_loans = with_amount_owed(scored_loans, as_of).filter(col("owed") != 0)
    closed_loans = scored_loans.filter(_has_status(REPAID, DEFAULTED))
    default_rate = avg(when(col("owed").isNull(), _has_status(DEFAULTED).cast("int")))
    return (
        union_all([open_loans, closed_loans])
        .groupBy("recommendation")
        .agg(
            count("owed").alias("running_loans"),
            money_sum_or_zero("owed").alias("outstanding"),
            count_if(col("owed").isNull()).alias("finished_loans"),
            default_rate.alias("default_rate"),
        )
        .withColumn("amount_at_risk", col("outstanding") * col("default_rate"))
    )
