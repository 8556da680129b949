"""Daily and monthly time series, whose size is bounded by the date range, not the data volume."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
)


def distinct_dates(df: DataFrame, date: Column) -> list[str]:
    """Return distinct dates as sorted ISO strings; Python dates would corrupt very early values."""
    dates = (
        df.select(date.alias("date"))
        .dropna()
        .distinct()
        .select(col("date").cast("string"))
    )
    return sorted(date_str for (date_str,) in dates.collect())


def is_in_dates(date: Column, dates: Sequence[str]) -> Column:
    """Check whether `date` is in `dates`, the sorted output of `distinct_dates`.

    The extra range predicate enables file skipping.
    """
    if not dates:
        return lit(False)
    literals = [expr(f"DATE '{date_str}'") for date_str in dates]
    return date.between(literals[0], literals[-1]) & date.isin(literals)


def fill_missing_periods(
    series: DataFrame,
    period_col: str,
    unit: Literal["day", "month"],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add rows for missing periods, with every metric set to 0.

    Each key's series runs from its own first period through the last period across all keys.
    """
    step = expr(f"INTERVAL 1 {unit}")
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    fill_end = coalesce(
        next_period - step, F.max(period_col).over(Window.partitionBy())
    )
    filled = series.withColumn("_until", fill_end).withColumn(
        "_filled", explode(sequence(period_col, "_until", step))
    )
    is_observed = col("_filled") == col(period_col)
    metric_cols = [name for name in series.columns if name not in (period_col, *keys)]
    return filled.select(
        *keys,
        col("_filled").alias(period_col),
        *(
            when(is_observed, col(name)).otherwise(0).alias(name)
            for name in metric_cols
        ),
    )
