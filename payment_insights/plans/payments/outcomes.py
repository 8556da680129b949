"""Payment success rates, channel outage detection and routing recommendations."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    grouping_id,
    least,
    lit,
    sqrt,
    struct,
    trim,
    unix_date,
)

from payment_insights.functions.bands import is_true, lookup_value
from payment_insights.functions.money import ratio
from payment_insights.functions.times import day_of
from payment_insights.plans.payments.senders import filter_dated, has_status
from payment_insights.sources.schemas import (
    COMPLETED,
    DEVICE_TYPES,
    FAILED,
    TRANSACTION_STATUSES,
)

# Grain label for each grouping ID. A bit is set for each column that is rolled up.
_GRAINS = (
    (0b00, "day_type_device"),
    (0b01, "day_type"),
    (0b10, "day_device"),
    (0b11, "day"),
)

# The z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def payment_success_rates(transactions: DataFrame) -> DataFrame:
    """Count attempts and outcomes by day, type and device, with subtotals labeled by `grain`."""
    date_col = "activity_date"
    type_col = "transaction_type"
    device_col = "device_type"
    counts = {"attempts": F.count("*")}
    counts |= {
        status.lower(): count_if(has_status(status)) for status in TRANSACTION_STATUSES
    }
    base_counts = transactions.groupBy(
        day_of("transaction_date").alias(date_col), type_col, device_col
    ).agg(*(count.alias(name) for name, count in counts.items()))
    grouping_sets = [
        [date_col, type_col, device_col],
        [date_col, type_col],
        [date_col, device_col],
        [date_col],
    ]
    return (
        base_counts.groupingSets(grouping_sets, date_col, type_col, device_col)
        .agg(
            grouping_id().alias("level"), *(F.sum(name).alias(name) for name in counts)
        )
        .select(
            lookup_value(col("level"), _GRAINS, None).alias("grain"),
            date_col,
            type_col,
            device_col,
            *counts,
            ratio("completed", "attempts").alias("success_rate"),
        )
    )


def success_rate_drops(
    transactions: DataFrame,
    baseline_days: int = 7,
    min_attempts: int = 20,
    min_drop: Decimal = Decimal("0.10"),
) -> DataFrame:
    """Compare each device's daily success rate with its pooled rate over the preceding days.

    `is_drop` requires at least `min_attempts` in both the day and the baseline, and a decrease of
    more than `min_drop`.
    """
    daily_counts = (
        filter_dated(transactions)
        .groupBy(day_of("transaction_date").alias("activity_date"), "device_type")
        .agg(
            F.count("*").alias("attempts"),
            count_if(has_status(COMPLETED)).alias("successes"),
        )
    )
    baseline_window = (
        Window.partitionBy("device_type")
        .orderBy(unix_date("activity_date"))
        .rangeBetween(-baseline_days, -1)
    )
    with_baseline = daily_counts.withColumns(
        {
            f"baseline_{name}": coalesce(F.sum(name).over(baseline_window), lit(0))
            for name in ("attempts", "successes")
        }
    )
    # Cross-multiply the rates to avoid rounding, so a drop of exactly min_drop is not flagged.
    attempts = col("attempts").cast("decimal(16,0)")
    baseline_attempts = col("baseline_attempts").cast("decimal(16,0)")
    scaled_drop = (
        col("baseline_successes") * attempts - col("successes") * baseline_attempts
    )
    is_drop = (least(attempts, baseline_attempts) >= min_attempts) & (
        scaled_drop > attempts * baseline_attempts * min_drop
    )
    return with_baseline.select(
        "activity_date",
        "device_type",
        "attempts",
        ratio("successes", "attempts").alias("success_rate"),
        "baseline_attempts",
        ratio("baseline_successes", "baseline_attempts").alias("baseline_rate"),
        is_drop.alias("is_drop"),
    )


def payment_routing(transactions: DataFrame, prior_attempts: int = 200) -> DataFrame:
    """Apply `recommend_routes` to the Mobile, Web and API channels."""
    with_known_device = transactions.filter(col("device_type").isin(*DEVICE_TYPES))
    return recommend_routes(
        with_known_device.withColumn("route", col("device_type")), prior_attempts
    )


def processor_routing(
    transactions: DataFrame, routes: DataFrame, prior_attempts: int = 200
) -> DataFrame:
    """Apply `recommend_routes` to the processors logged for attempts, matching names exactly."""
    non_blank_routes = routes.filter(trim("route") != "")
    return recommend_routes(
        transactions.join(non_blank_routes, "transaction_id"), prior_attempts
    )


def recommend_routes(transactions: DataFrame, prior_attempts: int) -> DataFrame:
    """Recommend the `route` with the highest estimated success rate per payment type and currency.

    To limit small-sample noise, a route's rate is smoothed towards its rate across all currencies,
    which is in turn smoothed towards the rate across all routes. Each prior has a weight of
    `prior_attempts`. `expected_extra_successes` estimates how many more payments would have
    completed on the recommended route, and `is_clear_winner` indicates whether its observed rate
    exceeds the other routes' pooled rate with 95% confidence.
    """
    group_keys = ["transaction_type", "currency"]
    attempts = col("route_attempts")
    successes = col("route_successes")
    ranking_key = struct("success_chance", "route_attempts", "route", "route_successes")
    best_routes = (
        _estimate_route_success_rates(transactions, prior_attempts)
        .groupBy(*group_keys)
        .agg(
            F.max(ranking_key).alias("best"),
            F.count("*").alias("routes_compared"),
            F.sum(attempts).alias("attempts"),
            F.sum(successes).alias("successes"),
            F.sum(attempts * col("success_chance")).alias("expected_as_routed"),
        )
        .select("*", "best.*")
    )
    expected_uplift = col("attempts") * col("success_chance") - col(
        "expected_as_routed"
    )
    best_lower_bound = _wilson_bound(successes, attempts, -_Z_95)
    others_upper_bound = _wilson_bound(
        col("successes") - successes, col("attempts") - attempts, _Z_95
    )
    return best_routes.select(
        *group_keys,
        col("route").alias("recommended_route"),
        "success_chance",
        "route_attempts",
        ratio(successes, attempts).alias("route_success_rate"),
        "routes_compared",
        "attempts",
        ratio("successes", "attempts").alias("current_success_rate"),
        F.round(expected_uplift, 2).alias("expected_extra_successes"),
        is_true(best_lower_bound > others_upper_bound).alias("is_clear_winner"),
    )


def _estimate_route_success_rates(
    transactions: DataFrame, prior_attempts: int
) -> DataFrame:
    """Estimate success rates by type, currency and route from completed and failed payments only."""
    attempts = col("route_attempts")
    successes = col("route_successes")

    def sum_counts_by(*keys: str) -> list[Column]:
        return [
            F.sum(count).over(Window.partitionBy(*keys))
            for count in (successes, attempts)
        ]

    def smooth_rate(
        prior_rate: Column, success_count: Column, attempt_count: Column
    ) -> Column:
        return (success_count + prior_attempts * prior_rate) / (
            attempt_count + prior_attempts
        )

    type_rate = ratio(*sum_counts_by("transaction_type"))
    route_rate = smooth_rate(type_rate, *sum_counts_by("transaction_type", "route"))
    return (
        transactions.filter(col("transaction_status").isin(COMPLETED, FAILED))
        .groupBy("transaction_type", "currency", "route")
        .agg(
            F.count("*").alias("route_attempts"),
            count_if(has_status(COMPLETED)).alias("route_successes"),
        )
        .withColumn("success_chance", smooth_rate(route_rate, successes, attempts))
    )


def _wilson_bound(successes: Column, attempts: Column, z: float) -> Column:
    """Return a Wilson score interval bound (lower if `z` is negative), or null for zero attempts."""
    variance = ratio(successes, attempts) * (attempts - successes)
    return (successes + z * z / 2 + z * sqrt(variance + z * z / 4)) / (attempts + z * z)
