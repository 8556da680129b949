"""Predict near-term defaults of active loans from their repayment history.

The training set has one row per active loan for each prior month end whose outcome was known by
the cut-off.
"""

from datetime import date, timedelta

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, last_day

from payment_insights.functions.bands import is_true
from payment_insights.functions.money import ratio
from payment_insights.models.predictors import Features, Predictor
from payment_insights.operators.range_sums import RangeSum
from payment_insights.plans.credit.arrears import CLOSED_STATES, month_end_snapshots
from payment_insights.sources.scratch import stage

_RECENT_DAYS = (31, 62, 93)


def predict_early_defaults(
    loans: DataFrame,
    repayments: DataFrame,
    defaults: DataFrame,
    cut_off: date,
    months: int = 3,
) -> DataFrame:
    """Predict the probability of default within `months` for each loan active at `cut_off`.

    `cut_off` must be the last day of a month.
    """
    if (cut_off + timedelta(days=1)).day != 1:
        raise ValueError("the cut-off must be the last day of a month")
    amount, day = col("amount"), col("day")
    sums = {f"paid_{days}": RangeSum(amount, 1 - days, 0) for days in _RECENT_DAYS}
    sums["returned"] = RangeSum((amount < 0).cast("int"), None, 0)
    horizon_end = last_day(add_months(day, months))
    label = (
        is_true(col("default_date") <= horizon_end).cast("int").alias("defaults_soon")
    )

    feature_cols = [
        value.cast("double").alias(name) for name, value in _features().items()
    ]
    snapshots = month_end_snapshots(loans, repayments, defaults, cut_off, **sums)
    active_loans = snapshots.filter(~col("state").isin(*CLOSED_STATES))
    active_loans = stage(active_loans.select("loan_id", "day", label, *feature_cols))

    features = {name: col(name) for name in _features()}
    estimator = RandomForestClassifier(
        numTrees=40, maxDepth=6, minInstancesPerNode=10, seed=0
    )
    train_df = active_loans.filter(horizon_end <= cut_off)
    keys = ["loan_id", "day"]
    predictor = Predictor.fit(estimator, train_df, keys, features, col("defaults_soon"))
    scored = predictor.predict(
        active_loans.filter(day == cut_off), features, "default_probability"
    )
    return scored.select("loan_id", "defaults_soon", "default_probability")


def _features() -> Features:
    """Build features, dividing amounts by the instalment so loans of any size are comparable."""
    amount_cols = ["overdue", "outstanding", *(f"paid_{days}" for days in _RECENT_DAYS)]
    return {
        **{
            f"instalments_{name}": ratio(name, "regular_payment")
            for name in amount_cols
        },
        "days_past_due": col("days_past_due"),
        "missed_share": ratio("overdue", col("overdue") + col("paid")),
        "returned_payments": col("returned"),
        "months_on_book": col("months_on_book"),
        "credit_score": col("credit_score"),
        "interest_rate": col("interest_rate"),
        "payment_to_income": ratio("regular_payment", "monthly_income"),
        "is_unemployed": col("employment_status") == "Unemployed",
    }
