"""Volume, revenue and concentration per corridor, a directed pair of countries.

`classified` is the result of `classify_cross_border` throughout. Rows are pre-aggregated before
each shuffle, so a dominant corridor does not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    count,
    desc,
    desc_nulls_first,
    greatest,
    lag,
    least,
    lit,
    percentile_approx,
    row_number,
    when,
)

from payment_insights.functions.money import (
    money_sum,
    money_sum_or_zero,
    ratio,
    rounded_quotient,
    to_cents,
)
from payment_insights.functions.times import day_of, month_of
from payment_insights.plans.corridors.crossings import (
    CORRIDOR_KEYS,
    CROSS_BORDER,
    classify_cross_border,
)
from payment_insights.plans.payments.senders import filter_dated
from payment_insights.rules import Pricing
from payment_insights.sources.scratch import stage

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _filter_cross_border(classified: DataFrame) -> DataFrame:
    return classified.filter(col("transaction_category") == CROSS_BORDER)


def _filter_cross_border_with_amount(classified: DataFrame) -> DataFrame:
    return _filter_cross_border(classified).filter(col("amount").isNotNull())


def corridor_totals(classified: DataFrame) -> DataFrame:
    """Compute count, volume, mean amount, unrounded revenue and first/last time per corridor."""
    return (
        _filter_cross_border(classified)
        .groupBy(*CORRIDOR_KEYS)
        .agg(
            count("*").alias("transaction_count"),
            money_sum("amount").alias("total_volume"),
            rounded_quotient(F.sum("amount"), count("amount")).alias(
                "avg_transaction_amount"
            ),
            F.sum("fx_revenue").alias("total_fx_revenue"),
            F.min("transaction_date").alias("first_transaction"),
            F.max("transaction_date").alias("last_transaction"),
        )
    )


def payment_corridors(
    transactions: DataFrame,
    wallets: DataFrame,
    users: DataFrame,
    pricing: Pricing = Pricing(),
) -> DataFrame:
    """Rank corridors by volume descending, nulls first.

    There is only one row per country pair, so an unpartitioned window is safe.
    """
    classified = classify_cross_border(transactions, wallets, users, pricing)
    revenue_rate = rounded_quotient(100 * col("total_fx_revenue"), "total_volume")
    report = corridor_totals(classified).select(
        concat("sender_country", lit(" → "), "receiver_country").alias("corridor"),
        "transaction_count",
        "total_volume",
        "avg_transaction_amount",
        to_cents("total_fx_revenue").alias("fx_revenue"),
        revenue_rate.alias("fx_revenue_rate_pct"),
        "first_transaction",
        "last_transaction",
    )
    by_volume = desc_nulls_first("total_volume")
    rank = F.rank().over(Window.orderBy(by_volume)).cast("long")
    return report.withColumn("corridor_rank", rank).orderBy(by_volume, "corridor")


def corridor_monthly_trends(classified: DataFrame) -> DataFrame:
    """Compute volume, revenue, month-over-month growth and rank by month, corridor and currency."""
    month = col("activity_month")
    volume = col("total_volume")
    trend_window = Window.partitionBy(*CORRIDOR_KEYS, "currency").orderBy(month)
    rank_window = Window.partitionBy(month, "currency").orderBy(volume.desc())
    is_consecutive = lag(month).over(trend_window) == add_months(month, -1)
    return (
        filter_dated(_filter_cross_border_with_amount(classified))
        .groupBy(
            month_of("transaction_date").alias("activity_month"),
            *CORRIDOR_KEYS,
            "currency",
        )
        .agg(
            count("*").alias("transaction_count"),
            money_sum("amount").alias("total_volume"),
            money_sum("fx_revenue").alias("fx_revenue"),
        )
        .withColumn(
            "previous_volume", when(is_consecutive, lag(volume).over(trend_window))
        )
        .withColumn("growth", ratio(volume - col("previous_volume"), "previous_volume"))
        .withColumn("corridor_rank", F.rank().over(rank_window).cast("long"))
    )


def corridor_net_flows(classified: DataFrame) -> DataFrame:
    """Compute the volume in each direction and the net flow per day, country pair and currency."""
    is_a_to_b = col("sender_country") < col("receiver_country")
    return (
        filter_dated(_filter_cross_border_with_amount(classified))
        .groupBy(
            day_of("transaction_date").alias("activity_date"),
            least(*CORRIDOR_KEYS).alias("country_a"),
            greatest(*CORRIDOR_KEYS).alias("country_b"),
            "currency",
        )
        .agg(
            count("*").alias("transaction_count"),
            money_sum_or_zero(when(is_a_to_b, col("amount"))).alias("volume_a_to_b"),
            money_sum_or_zero(when(~is_a_to_b, col("amount"))).alias("volume_b_to_a"),
        )
        .withColumn("net_a_to_b", to_cents(col("volume_a_to_b") - col("volume_b_to_a")))
    )


def corridor_top_senders(classified: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each corridor's top senders by volume, with their share of the corridor total.

    The row number filter lets Spark keep only `top_n` senders per corridor in each task before
    the shuffle, so no single partition has to hold all of a corridor's senders.
    """
    sender_volumes = stage(
        _filter_cross_border_with_amount(classified)
        .groupBy(*CORRIDOR_KEYS, col("sender_user_id").alias("user_id"))
        .agg(
            count("*").alias("transaction_count"),
            money_sum("amount").alias("total_volume"),
        )
    )
    corridor_volumes = sender_volumes.groupBy(*CORRIDOR_KEYS).agg(
        F.sum("total_volume").alias("corridor_volume")
    )
    rank_window = Window.partitionBy(*CORRIDOR_KEYS).orderBy(
        desc("total_volume"), "user_id"
    )
    return (
        sender_volumes.withColumn("sender_rank", row_number().over(rank_window))
        .filter(col("sender_rank") <= top_n)
        .join(corridor_volumes, list(CORRIDOR_KEYS))
        .select(
            *CORRIDOR_KEYS,
            "sender_rank",
            "user_id",
            "transaction_count",
            "total_volume",
            ratio("total_volume", "corridor_volume").alias("corridor_share"),
        )
    )


def approx_corridor_percentiles(
    classified: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per corridor and currency.

    Each estimate is an observed amount with a relative rank error of at most about 1 / `accuracy`.
    """
    estimates = percentile_approx("amount", list(_PERCENTILES.values()), accuracy)
    return (
        _filter_cross_border_with_amount(classified)
        .groupBy(*CORRIDOR_KEYS, "currency")
        .agg(
            count("*").alias("transaction_count"),
            *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
        )
    )
