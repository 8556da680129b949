"""Tests for the operators against brute-force results, with and without slicing."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from payment_insights.functions.money import rounded_quotient
from payment_insights.functions.times import micros_between, whole_months_between
from payment_insights.operators import scan as scans
from payment_insights.operators.range_sums import RangeSum, range_sums
from payment_insights.operators.ranking import rank_descending, with_median
from payment_insights.operators.slices import (
    MIN_SLICE_SETTING,
    SLICE,
    Slices,
    apply_per_key,
)
from payment_insights.sources.tables import Tables

hypothesis_settings = settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=(Phase.explicit, Phase.generate),
)
parametrize_sliced = pytest.mark.parametrize("sliced", [False, True])

# Generate (key, time, value) rows with low-cardinality keys and times to force ties.
keys = st.sampled_from([1, 1, 1, 2, None])
times = st.integers(-6, 6)
values = st.integers(-9, 9)
keyed_rows = st.lists(
    st.tuples(keys, times, st.none() | values), min_size=40, max_size=80
)


def create_df(spark, rows, ddl):
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def numbered(spark, rows):
    return create_df(
        spark, [(i, *row) for i, row in enumerate(rows)], "id int, k int, t int, v int"
    )


def non_null_values(rows):
    return [row.v for row in rows if row.v is not None]


@parametrize_sliced
@hypothesis_settings
@given(keyed_rows)
def test_scan(spark, slicing_spark, sliced, rows):
    measures = {
        "number": scans.RowNumber(),
        "running": scans.RunningSum("v"),
        "least": scans.RunningMin("v"),
        "total": scans.Total("v"),
        "last": scans.LastNonNull("v"),
        "before": scans.Previous("v"),
        "after": scans.Next("v"),
    }
    df = numbered(slicing_spark if sliced else spark, rows)
    result = scans.scan(df, ["k"], [-col("t"), "id"], measures).collect()
    assert sorted(row.id for row in result) == list(range(len(rows)))
    for row in result:
        group = sorted(
            (other for other in result if other.k == row.k), key=lambda r: (-r.t, r.id)
        )
        index = group.index(row)
        prefix = non_null_values(group[: index + 1])
        padded = [None, *((other.v,) for other in group), None]
        assert (row.number, row.before, row.after) == (
            index + 1,
            padded[index],
            padded[index + 2],
        )
        expected = (
            (sum(prefix), min(prefix), prefix[-1]) if prefix else (None, None, None)
        )
        assert (row.running, row.least, row.last) == expected
        assert row.total == (
            sum(non_null_values(group)) if non_null_values(group) else None
        )


@parametrize_sliced
@hypothesis_settings
@given(keyed_rows)
def test_range_sums(spark, slicing_spark, sliced, rows):
    frames = [(-3, 0), (0, 2), (-4, -1), (0, 0), (None, -1), (-2, None), (None, None)]
    sums = {f"sum_{i}": RangeSum(col("v"), *frame) for i, frame in enumerate(frames)}
    df = numbered(slicing_spark if sliced else spark, rows)
    result = range_sums(df, ["k"], col("t"), sums, row_id="id").collect()
    assert sorted(row.id for row in result) == list(range(len(rows)))
    for row in result:
        for name, (start, end) in zip(sums, frames):
            offsets = range(
                -99 if start is None else start, 99 if end is None else end + 1
            )
            in_frame = [
                other
                for other in result
                if other.k == row.k and other.t - row.t in offsets
            ]
            assert row[name] == sum(non_null_values(in_frame))


@parametrize_sliced
def test_ranks_and_medians(spark, slicing_spark, sliced):
    totals = [None, None, *[0] * 20, *range(-9, 10), 7, 7]
    rows = [(i % 2, 0, total) for i, total in enumerate(totals)]
    df = numbered(slicing_spark if sliced else spark, rows)
    for row in rank_descending(df, "v", "rank").collect():
        higher_ranked = (
            [] if row.v is None else [v for v in totals if v is None or v > row.v]
        )
        assert row.rank == len(higher_ranked) + 1
    medians = with_median(df.where("v != 0"), ["k"], col("v"), "median", "id").collect()
    for row in medians:
        group = sorted(other.v for other in medians if other.k == row.k)
        assert (row.median, row.group_size) == (
            group[(len(group) - 1) // 2],
            len(group),
        )


@pytest.mark.parametrize("order", [["t", "id"], ["id", "t"]])
def test_skewed_key_with_tied_timestamps_is_split_into_small_slices(spark, order):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id) AS k", "0 AS t", "id")
    slices = Slices.find(df, ["k"], order)
    sizes = slices.assign(df).groupBy("k", SLICE).count()
    assert sizes.agg(F.max("count") < 20_000, F.sum("count")).first() == (True, 900_000)
    assert slices.cuts.count() == 1


def test_uniformly_distributed_keys_are_not_sliced(spark):
    df = spark.range(200_000).selectExpr("id % 1000 AS k", "id")
    assert Slices.find(df, ["k"], ["id"]) is None


def test_scan_with_skewed_key_reads_source_files_directly(slicing_spark, sample_dir):
    transactions = Tables(slicing_spark, sample_dir).transactions
    order_by = ["amount", "transaction_id"]
    measures = {"number": scans.RowNumber()}
    result = scans.scan(transactions, ["sender_wallet_id"], order_by, measures)
    assert result.inputFiles() == transactions.inputFiles()


def decimals(precision, scale):
    return st.integers(1 - 10**precision, 10**precision - 1).map(
        lambda n: Decimal(f"{n}E-{scale}")
    )


@hypothesis_settings
@given(
    st.lists(st.tuples(decimals(32, 6), decimals(4, 2) | decimals(26, 2)), min_size=100)
)
@example(
    [
        (Decimal(n), Decimal(d))
        for n in ("5.9999", "6", "-6", "2.01")
        for d in (1200, -2, 0)
    ]
)
def test_quotients_round_once_and_half_away_from_zero(spark, pairs):
    df = create_df(spark, pairs, "n decimal(38,6), d decimal(33,2)")
    for n, d, quotient in df.select("n", "d", rounded_quotient("n", "d")).collect():
        if d == 0:
            assert quotient is None
        else:
            exact = Fraction(n) / Fraction(d)
            cents = int(abs(exact) * 100 + Fraction(1, 2))
            assert Fraction(quotient) * 100 == (cents if exact >= 0 else -cents)


def test_micros_between_ignores_dst_transition(spark):
    start = datetime(2024, 3, 10, 1, 30)
    pairs = [
        (start, start + timedelta(hours=hours, microseconds=1)) for hours in (1, 2)
    ]
    df = create_df(spark, pairs, "a timestamp_ntz, b timestamp_ntz")
    durations = df.select(micros_between(col("a"), col("b"))).collect()
    assert durations == [(3_600_000_001,), (7_200_000_001,)]


def test_whole_month_requires_reaching_start_day_of_month(spark):
    january_end = date(2024, 1, 31)
    february_end = date(2024, 2, 29)
    march_end = date(2024, 3, 31)
    pairs = [
        (january_end, february_end),
        (january_end, march_end),
        (march_end, february_end),
    ]
    df = create_df(spark, [*pairs, (february_end, january_end)], "a date, b date")
    months = df.select(whole_months_between(col("a"), col("b"))).collect()
    assert months == [(0,), (2,), (-1,), (0,)]


@pytest.mark.parametrize("size", [50_000, 1_000_000])
def test_slice_sizes_scale_with_input_and_stay_balanced(size, spark):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_SETTING, "100")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    df = session.range(size).withColumn("key", lit(1))
    counts = Slices.find(df, ["key"], ["id"]).assign(df).groupBy(SLICE).count()
    num_slices, max_slice_size = counts.agg(count("*"), F.max("count")).first()
    assert num_slices == 64
    assert max_slice_size < 2.5 * size / num_slices


@pytest.mark.parametrize("size", [600_000, 3_000_000])
def test_apply_per_key_bounds_partition_size_as_input_grows(size, spark):
    def add_row_number(df):
        return scans.scan(df, ["k"], ["id"], {"number": scans.RowNumber()})

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    result = apply_per_key(
        session.range(size).selectExpr("id div 3 AS k", "id"),
        ["k"],
        add_row_number,
        "id",
    )
    partitions = (
        result.groupBy(spark_partition_id()).agg(count("*"), F.sum("number")).collect()
    )
    assert max(row_count for _, row_count, _ in partitions) < 200_000
    assert sum(row_number_sum for _, _, row_number_sum in partitions) == size // 3 * (
        1 + 2 + 3
    )
