"""Monthly cohort retention and growth accounting.

`payments` is the output of `completed_payments` without the users join. Payments are first
aggregated to one row per user and month, so high-volume users cannot skew a window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, lag

from payment_insights.functions.money import money_sum_or_zero, ratio
from payment_insights.functions.times import calendar_months_between, month_of
from payment_insights.operators.periods import fill_missing_periods
from payment_insights.plans.engagement.active_users import user_activity


def _aggregate_monthly_user_volume(payments: DataFrame) -> DataFrame:
    month = month_of("transaction_date").alias("activity_month")
    return (
        user_activity(payments)
        .groupBy("user_id", month)
        .agg(F.sum("amount").alias("volume"))
    )


def retention_cohorts(payments: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by first payment month."""
    month = col("activity_month")
    activity = (
        _aggregate_monthly_user_volume(payments)
        .withColumn("cohort_month", F.min(month).over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", month)
        .agg(
            count("*").alias("active_users"),
            money_sum_or_zero("volume").alias("volume"),
        )
    )
    cohort_size = first("active_users").over(
        Window.partitionBy("cohort_month").orderBy(month)
    )
    return fill_missing_periods(
        activity, "activity_month", "month", keys=["cohort_month"]
    ).select(
        "cohort_month",
        calendar_months_between(col("cohort_month"), month).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_users",
        ratio("active_users", cohort_size).alias("retention_rate"),
        "volume",
    )


def monthly_growth_accounting(payments: DataFrame) -> DataFrame:
    """Split monthly active users into new, retained and reactivated, and count churned users."""
    month = col("activity_month")
    previous_active_month = lag(month).over(
        Window.partitionBy("user_id").orderBy(month)
    )
    months_since_active = col("months_since_last_seen")
    monthly_counts = (
        _aggregate_monthly_user_volume(payments)
        .withColumn("last_seen", previous_active_month)
        .withColumn(
            "months_since_last_seen", calendar_months_between(col("last_seen"), month)
        )
        .groupBy(month)
        .agg(
            count("*").alias("mau"),
            count_if(months_since_active.isNull()).alias("new_users"),
            count_if(months_since_active == 1).alias("retained_users"),
            count_if(months_since_active > 1).alias("returned_users"),
        )
    )
    previous_mau = lag("mau", 1, 0).over(Window.orderBy(month))
    return fill_missing_periods(monthly_counts, "activity_month", "month").withColumn(
        "lost_users", previous_mau - col("retained_users")
    )
