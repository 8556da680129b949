"""Customer churn prediction and fee revenue forecasting.

Both models train on per-user snapshots, with features from the months before a cut-off and labels
from the cut-off onward. Earlier cut-offs with a complete label window form the training set and
the latest cut-off is scored, so neither model trains on the period it predicts.
"""

from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    col,
    count,
    count_if,
    datediff,
    explode,
    expm1,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from payment_insights.functions.money import money_sum_or_zero, ratio, to_cents
from payment_insights.functions.times import calendar_months_between, day_of
from payment_insights.models.predictors import Features, Predictor, log1p_clipped
from payment_insights.plans.payments.senders import filter_dated
from payment_insights.rules import Pricing
from payment_insights.sources.scratch import stage

# Lookback windows, in months, for aggregating activity before a cut-off.
_LOOKBACKS = (1, 3, 6)


def predict_churn(payments: DataFrame, month: date) -> DataFrame:
    """Predict the probability of no payment in `month` for each user who paid the month before."""
    snapshots = _build_snapshots(payments, month, horizon=1).filter(
        col("payments_1") > 0
    )
    snapshots = snapshots.withColumn(
        "churned", (col("later_payments") == 0).cast("int")
    )
    estimator = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4)
    scored = _fit_and_predict_latest(estimator, snapshots, _features(), col("churned"))
    return scored.select(
        "user_id", "churned", col("predicted").alias("churn_probability")
    )


def forecast_fees(
    payments: DataFrame,
    first_month: date,
    months: int = 3,
    pricing: Pricing = Pricing(),
) -> DataFrame:
    """Forecast fees over `months` months from `first_month` for each user with a prior payment.

    The model is fitted on the log scale, so it predicts a typical value rather than the mean.
    Summing forecasts underestimates the expected total, which a few very large payments dominate.
    """
    fees = to_cents(col("later_volume") * pricing.fee_rate)
    snapshots = _build_snapshots(payments, first_month, months).withColumn(
        "actual_fees", fees
    )
    features = _features(float(pricing.fee_rate))
    estimator = LinearRegression(regParam=0.02)
    scored = _fit_and_predict_latest(
        estimator, snapshots, features, log1p_clipped("actual_fees")
    )
    forecast = expm1(greatest("predicted", lit(0.0)))
    return scored.select("user_id", "actual_fees", forecast.alias("predicted_fees"))


def _fit_and_predict_latest(
    estimator: Estimator, snapshots: DataFrame, features: Features, label: Column
) -> DataFrame:
    """Train on earlier cut-offs and return the latest cut-off's rows with a `predicted` column."""
    snapshots = stage(snapshots)
    is_training = col("cut_off") < 0
    keys = ["user_id", "cut_off"]
    predictor = Predictor.fit(
        estimator, snapshots.filter(is_training), keys, features, label
    )
    return predictor.predict(snapshots.filter(~is_training), features, "predicted")


def _build_snapshots(payments: DataFrame, start: date, horizon: int) -> DataFrame:
    """Build one row per user and `cut_off` (month offset from `start`) with a prior payment."""
    day = day_of("transaction_date")
    user_months = (
        filter_dated(payments)
        .groupBy("user_id", calendar_months_between(lit(start), day).alias("month"))
        .agg(
            count("*").alias("payments"),
            F.sum("amount").alias("volume"),
            F.sum(log1p_clipped("amount")).alias("sizes"),
            F.max(day).alias("last_day"),
        )
    )
    earliest = F.min("month").over(Window.partitionBy("user_id")) + 1
    latest = lit(-horizon)
    train_cut_offs = when(earliest <= latest, sequence(earliest, latest)).otherwise(
        array()
    )
    expanded = user_months.withColumn("cut_offs", array_append(train_cut_offs, 0))
    expanded = expanded.withColumn("cut_off", explode("cut_offs"))
    return _aggregate_at_cut_offs(expanded, start.replace(day=1), horizon)


def _aggregate_at_cut_offs(
    user_months: DataFrame, start: date, horizon: int
) -> DataFrame:
    months_back = col("cut_off") - col("month")
    in_history = months_back >= 1
    in_horizon = months_back.between(1 - horizon, 0)

    def sum_if(name: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col(name))))

    lookback_sums = [
        sum_if(name, months_back.between(1, months)).alias(f"{name}_{months}")
        for name in ("payments", "volume")
        for months in _LOOKBACKS
    ]
    idle_days = datediff(add_months(lit(start), col("cut_off")), "last_day")
    return (
        user_months.groupBy("user_id", "cut_off")
        .agg(
            *lookback_sums,
            sum_if("payments", in_history).alias("all_payments"),
            sum_if("sizes", in_history).alias("all_sizes"),
            count_if(in_history).alias("active_months"),
            F.max(months_back).alias("months_known"),
            F.min(when(in_history, idle_days)).alias("idle_days"),
            sum_if("payments", in_horizon).alias("later_payments"),
            money_sum_or_zero(when(in_horizon, col("volume"))).alias("later_volume"),
        )
        .filter(col("all_payments") > 0)
    )


def _features(volume_scale: float = 1.0) -> Features:
    """Build features as monthly rates so the latest cut-off's longer history doesn't bias them."""

    def monthly_rate(name: str, months: int) -> Column:
        return ratio(f"{name}_{months}", least("months_known", lit(months)))

    active_month_ratio = ratio("active_months", "months_known")
    mean_log_amount = ratio("all_sizes", "all_payments")
    return {
        **{f"pace_{n}": log1p_clipped(monthly_rate("payments", n)) for n in _LOOKBACKS},
        **{
            f"volume_{n}": log1p_clipped(monthly_rate("volume", n) * volume_scale)
            for n in _LOOKBACKS
        },
        "overall_pace": log1p_clipped(ratio("all_payments", "months_known")),
        "regularity": active_month_ratio,
        "typical_size": mean_log_amount,
        "idle_days": log1p_clipped("idle_days"),
    }
