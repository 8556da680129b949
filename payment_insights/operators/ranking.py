"""Runs, ranks and medians, built on scans so that no group has to fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, shiftright, struct, when

from payment_insights.functions.bands import is_true
from payment_insights.operators.joins import null_safe_join
from payment_insights.operators.scan import (
    LastNonNull,
    Previous,
    RowNumber,
    RunningSum,
    Total,
    scan,
)
from payment_insights.operators.slices import bucketize


def sort_result(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort the result of an expensive step without recomputing it.

    A global sort reads its input twice, first to sample range boundaries. Shuffling beforehand lets
    both passes reuse the shuffle output, instead of rerunning a window over all payments.
    """
    return rows.hint("rebalance").orderBy(*order)


def mark_runs(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], continues: Column
) -> DataFrame:
    """Split each key's ordered rows into consecutive runs (gaps and islands).

    `continues` is true when a row belongs to the same run as the previous row, whose `order`
    columns are available in the `previous` struct. Adds the `row_number` within each key, and a
    `run_start` struct with the `row_number` and `order` columns of the run's first row.
    """
    starts_run = col("previous").isNull() | ~is_true(continues)
    return scan(
        rows,
        keys,
        order,
        {"row_number": RowNumber(), "previous": Previous(*order)},
        {"run_start": LastNonNull(when(starts_run, struct("row_number", *order)))},
    ).drop("previous")


def rank_descending(rows: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a 1-based rank by `value_col` descending, nulls first. Ties share a rank and leave a gap.

    Only the distinct values are sorted, each with its count. The input is read several times.
    """
    value_counts = rows.groupBy(value_col).agg(count("*").alias("_ties"))
    running_counts = scan(
        value_counts, [], [-col(value_col)], {"_so_far": RunningSum("_ties")}
    )
    ranks = running_counts.select(
        value_col, (col("_so_far") - col("_ties") + 1).alias(output_col)
    )
    return null_safe_join(rows, ranks, [value_col])


def quantile_buckets(
    rows: DataFrame, value: Column, num_buckets: int, output_col: str
) -> DataFrame:
    """Add a 0-based quantile bucket index for `value`, without sorting the rows.

    One pass approximates the quantiles to within a quarter of a bucket, and a second assigns each
    row to a bucket. Equal values share a bucket, and nulls go to the first.
    """
    double_value = value.cast("double")
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = rows.select(double_value.alias("number")).approxQuantile(
        "number", probabilities, 0.25 / num_buckets
    )
    return bucketize(rows, double_value, lit(boundaries), len(boundaries), output_col)


def with_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    row_id: str = "transaction_id",
) -> DataFrame:
    """Add `group_size` and the group's exact median: the value at position ceil(size / 2).

    `value` must be numeric and non-null. `row_id` breaks ties between equal values.
    """
    is_median_row = col("_place") == shiftright(col("group_size") + 1, 1)
    value_type = rows.select(value).schema[0].dataType
    scanned = scan(
        rows,
        keys,
        [value, row_id],
        {"_place": RowNumber(), "group_size": Total(lit(1))},
        {output_col: Total(when(is_median_row, value))},
    )
    return scanned.withColumn(output_col, col(output_col).cast(value_type)).drop(
        "_place"
    )
