"""Mixing sources to target weights by systematic sampling (Madow, 1949).

A source's documents are assigned consecutive intervals, each as long as the document's expected
number of copies. The intervals are shifted by one random offset, and a document is sampled once per
integer in its interval, which rounds its expected count up or down. Documents are ordered by size,
so the rounding errors cancel: a source misses its target by less than its longest document.

A source may be most of the corpus, or one of millions, so running sums over large sources are
computed in slices, and the targets are derived from aggregates over the sources.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from payment_insights.llm.common.columns import (
    document_key,
    duplicate_index,
    restore_columns,
    set_aside,
    split_words,
)
from payment_insights.operators.joins import null_safe_join
from payment_insights.operators.scan import RowNumber, RunningSum, scan
from payment_insights.sources.scratch import delete_staged, stage

# Expected copies are integer multiples of 1 / _FIXED_POINT_SCALE, and weights are decimals, so
# their sums don't depend on the order of addition.
_FIXED_POINT_SCALE = 10**15
_EXACT_INT_TYPE = "decimal(38,0)"
_WEIGHT_TYPE = "decimal(38,18)"


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, `target` and `copies` to every row of `docs`.

    `docs` has `doc_id`, `text` and `source`, and `weights` has `source` and `weight`. Sizes are in
    words. A total of `budget` times the corpus size is allocated to the sources by weight. Each
    target is capped at `max_epochs` times its source's size, and the excess is redistributed by
    weight. The result is deterministic for the same rows and `seed`, regardless of partitioning.

    Null or empty texts have size 0 and get no copies. Long texts are not truncated. Null is treated
    as a separate source. Multiple weights for a source are summed, and a source without a positive
    weight is not sampled. Ids may be null or non-unique, and duplicate rows are sampled as separate
    documents. Other columns pass through unless an output column has the same name. Empty input
    produces an empty result.
    """
    if not (0 <= budget < math.inf and 0 <= max_epochs < math.inf):
        raise ValueError(
            "the budget and the number of epochs must be finite and not negative"
        )
    rows = set_aside(docs, "doc_id", "text", "source")
    rows = rows.withColumn("key", struct("source", document_key().alias("place")))
    size = F.size(split_words("text")).cast("long").alias("size")
    doc_sizes = stage(
        rows.groupBy("key", size).count().select("key.*", "size", "count")
    )
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    targets = source_targets(source_sizes, weights, budget, max_epochs)
    intervals = stage(_lay_out(doc_sizes, targets, seed))
    delete_staged(doc_sizes, targets)

    row_start = col("start") + duplicate_index("key") * col("expected")
    return restore_columns(
        docs,
        rows.join(intervals, "key").withColumn("start", row_start),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=expr(
            f"(start + expected) div {_FIXED_POINT_SCALE} - start div {_FIXED_POINT_SCALE}"
        ),
    )


def emit_copies(plan: DataFrame) -> DataFrame:
    """Replicate each row of `plan` `copies` times, with a 1-based index in `copy`."""
    sampled = plan.filter(col("copies") > 0)
    return sampled.withColumn("copy", explode(sequence(lit(1), "copies")))


def cycled_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling `pattern` over the sources in code point order, nulls last."""
    sources = stage(docs.select("source").distinct())
    ranked = scan(sources, [], [isnull("source"), "source"], {"rank": RowNumber()})
    weight = lit([float(weight) for weight in pattern])[
        (col("rank") - 1) % len(pattern)
    ]
    return ranked.select("source", weight.alias("weight"))


def source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a `target` to each row of `sizes` (`source`, `source_size`), using water-filling.

    Weights are rounded to 18 decimal places. The result is staged.
    """
    weights = weights.groupBy("source").agg(
        F.sum(col("weight").cast(_WEIGHT_TYPE)).alias("weight")
    )
    sources = stage(
        null_safe_join(sizes, weights.filter("weight > 0"), ["source"], "left")
    )
    uncapped_target = zeroifnull(
        col("weight") * _water_level(sources, budget, max_epochs)
    )
    target = least(uncapped_target, col("source_size") * float(max_epochs))
    targets = stage(sources.select("source", "source_size", target.alias("target")))
    delete_staged(sources)
    return targets


def _water_level(sources: DataFrame, budget: float, max_epochs: float) -> float:
    """Return the words allocated per unit of weight to sources that stay below their caps.

    Each iteration caps the sources that are saturated at the current level and splits the remaining
    budget among the others. This is Newton's method on a concave function, so the level increases
    monotonically and converges in a few iterations.
    """
    level = 0.0
    while True:
        is_capped = col("weight") * level >= col("source_size") * float(max_epochs)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if uncapped_weight is None:
            return level
        next_level = (budget * total_words - max_epochs * capped_words) / float(
            uncapped_weight
        )
        if next_level <= level:
            return level
        level = next_level


def _lay_out(doc_sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Return each `key` with its `expected` copies and the `start` of its sampling interval."""
    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0
    )
    interval_length = col("expected") * col("count")
    offset = pmod(xxhash64(lit(seed), "source"), lit(_FIXED_POINT_SCALE))
    rows = null_safe_join(doc_sizes, targets, ["source"])
    rows = rows.withColumn(
        "expected", (sampling_rate * _FIXED_POINT_SCALE).cast(_EXACT_INT_TYPE)
    )
    order_by = ["size", xxhash64(lit(seed), "place"), "place"]
    return scan(
        rows, ["source"], order_by, {"reached": RunningSum(interval_length)}
    ).select(
        struct("source", "place").alias("key"),
        "size",
        "source_size",
        "target",
        "expected",
        (offset + col("reached") - interval_length).alias("start"),
    )
