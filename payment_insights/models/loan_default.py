"""Logistic regression model for default probability, trained on closed loans.

`applications` is the output of `applicant_activity`. Features use only information available on
the application date.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, when

from payment_insights.functions.bands import lookup_value
from payment_insights.functions.money import ratio
from payment_insights.models.predictors import Features, Predictor, log1p_clipped
from payment_insights.plans.credit.affordability import monthly_payment
from payment_insights.sources.schemas import DEFAULTED, REPAID

# Scores outside the credit bureau range are placeholders and are treated as missing.
_LOWEST_SCORE, _HIGHEST_SCORE = 300, 850


def defaulted() -> Column:
    """Return the label: 1 if defaulted, 0 if repaid, and null if the outcome is not yet known."""
    return lookup_value(col("loan_status"), ((DEFAULTED, 1), (REPAID, 0)), None)


def _features() -> Features:
    raw_score = col("credit_score")
    employment = col("employment_status")
    score = when(raw_score.between(_LOWEST_SCORE, _HIGHEST_SCORE), raw_score)
    payment_ratio = when(
        col("monthly_income") > 0, ratio(monthly_payment(), "monthly_income")
    )
    return {
        "credit_score": (score - _HIGHEST_SCORE) / 100,
        "credit_score_unknown": score.isNull(),
        "payment_to_income": least(greatest(payment_ratio, lit(0)), lit(1)),
        "payment_to_income_unknown": payment_ratio.isNull(),
        "interest_rate": log1p_clipped("interest_rate"),
        "amount": log1p_clipped("loan_amount"),
        "term": log1p_clipped("loan_term_months"),
        "unemployed": employment == "Unemployed",
        "self_employed": employment == "Self-Employed",
        "recent_transactions": log1p_clipped("transactions_before_application"),
    }


def fit_default_model(applications: DataFrame) -> Predictor:
    estimator = LogisticRegression(regParam=0.005, maxIter=50, tol=1e-4)
    return Predictor.fit(estimator, applications, ["loan_id"], _features(), defaulted())


def predict_defaults(applications: DataFrame, predictor: Predictor) -> DataFrame:
    """Return each application's `default_probability` and, where known, its actual outcome."""
    return predictor.predict(applications, _features(), "default_probability").select(
        "loan_id", defaulted().alias("defaulted"), "default_probability"
    )
