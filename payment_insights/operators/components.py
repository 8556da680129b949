"""Connected components by randomised contraction.

Each iteration merges every node into the lowest-hash node among itself and its neighbours. This
removes a constant fraction of the nodes, so even a long chain needs only O(log n) iterations over
a shrinking graph (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
High-degree nodes are only aggregated or joined; their adjacency lists are never collected.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from payment_insights.operators.joins import null_safe_join
from payment_insights.sources.scratch import delete_staged, stage, stage_and_count


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per non-isolated `node`, with its component's minimum node as `component`."""
    graph, _ = _distinct_edges(edges, src_col, dst_col)
    mappings = []
    for seed in count():
        mapping = stage(_choose_leaders(graph, seed))
        mappings.append(mapping)
        relabelled = graph.join(mapping.toDF("low", "a"), "low").join(
            mapping.toDF("high", "b"), "high"
        )
        contracted, edge_count = _distinct_edges(relabelled, "a", "b")
        delete_staged(graph)
        graph = contracted
        if not edge_count:
            break

    leaders = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        leaders = mapping.join(
            leaders.toDF("leader", "final"), "leader", "left"
        ).select("node", coalesce("final", "leader").alias("leader"))
    leaders = stage(leaders)
    delete_staged(graph, *mappings)
    component_ids = leaders.groupBy("leader").agg(F.min("node").alias("component"))
    return null_safe_join(leaders, component_ids, ["leader"]).drop("leader")


def _distinct_edges(
    edges: DataFrame, src_col: str, dst_col: str
) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter(col(src_col) != col(dst_col)).select(
        least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias("high")
    )
    return stage_and_count(canonical_edges.distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    low_has_min_hash = xxhash64(lit(seed), "low") <= xxhash64(lit(seed), "high")
    candidates = edges.select(
        explode(array("low", "high")).alias("node"),
        when(low_has_min_hash, col("low")).otherwise(col("high")).alias("offer"),
    )
    min_hash_candidate = min_by("offer", xxhash64(lit(seed), "offer"))
    return candidates.groupBy("node").agg(min_hash_candidate.alias("leader"))
