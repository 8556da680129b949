"""Join and union helpers shared across jobs."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    grouping,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from payment_insights.operators import task_sizes
from payment_insights.sources.locations import Location

_SALTS_PER_TASK = 10

_IS_TOTAL = "_is_total"
_SALT = "_lane"
_NUM_SALTS = "_lanes"


def null_safe_join(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a table with one row per group, matching null keys as `groupBy` does.

    Also use this to join an aggregate back to skewed data. Adaptive query execution (AQE) splits a
    skewed partition only if both sides come directly from a shuffle. Plain equality prevents that
    by reusing the aggregate's partitioning; null-safe equality does not.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(groups.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(lookup: DataFrame, *tables: DataFrame) -> DataFrame:
    """Broadcast `lookup`, a many-to-one join of `tables`, if their files fit the threshold.

    Spark estimates a join's size as the product of its inputs, so it would start shuffling the
    large table before learning the actual size. If the files exceed the broadcast threshold or a
    table is not file-backed, Spark chooses the join strategy.
    """
    return broadcast(lookup) if fits_broadcast(*tables) else lookup


def fits_broadcast(*tables: DataFrame, share: float = 1.0) -> bool:
    """Return whether all tables are file-backed and together fit the broadcast threshold.

    `share` is the fraction of the total file size to compare with the threshold.
    """
    spark = tables[0].sparkSession
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    threshold_bytes = int(number) * 1024 ** " kmgtp".index(unit)
    input_files = [table.inputFiles() for table in tables]
    sizes = (
        Location(spark, unquote(file)).size() for files in input_files for file in files
    )
    return all(input_files) and all(
        total * share <= threshold_bytes for total in accumulate(sizes)
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left many-to-one join, salting skewed keys to balance task sizes.

    AQE splits a key only once its compressed rows reach hundreds of megabytes, so this detects hot
    keys by sampling. Their rows are salted by a hash of `row_id`, and the matching lookup row is
    replicated for each salt. The result does not depend on which keys are salted.
    """
    estimated_salts = count("*") / task_sizes.SAMPLES_PER_TASK * _SALTS_PER_TASK
    salt_counts = (
        task_sizes.task_sample(df, row_id)
        .rollup(key)
        .agg(
            ceil(estimated_salts).alias(_NUM_SALTS),
            (grouping(key) == 1).alias(_IS_TOTAL),
        )
    )
    skew_stats = salt_counts.filter(col(_NUM_SALTS) > 1).toArrow()
    num_tasks = max(skew_stats[_NUM_SALTS].to_pylist(), default=0) / _SALTS_PER_TASK
    if num_tasks <= 1:
        return df.join(lookup, key, how)
    num_tasks += task_sizes.estimate_task_count(lookup, key)
    hot_keys = df.sparkSession.createDataFrame(skew_stats, salt_counts.schema).filter(
        ~col(_IS_TOTAL)
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        salted = side.join(broadcast(hot_keys), key, "left").select(
            *side.columns, salt.alias(_SALT)
        )
        return task_sizes.repartition_by_key(salted, [key, _SALT], num_tasks)

    num_salts = coalesce(_NUM_SALTS, lit(1))
    row_hash = xxhash64(row_id)
    # Null join keys never match, so those rows can take any salt.
    row_salt = when(col(key).isNull(), row_hash).otherwise(pmod(row_hash, num_salts))
    all_salts = explode(sequence(lit(0).cast("long"), num_salts - 1))
    joined = add_salt(df, row_salt).join(add_salt(lookup, all_salts), [key, _SALT], how)
    return joined.drop(_SALT)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key, ordered by `order_by` ascending with nulls first.

    Uses an aggregation so that rows are partially deduplicated before the shuffle.
    """
    latest = max_by(struct(*df.columns), struct(*order_by))
    return df.groupBy(key).agg(latest.alias("latest")).select("latest.*")
