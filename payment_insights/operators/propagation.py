"""Personalized PageRank over weighted edges.

Edges are partitioned once and cached, so each iteration shuffles only scores. A high-degree
node's edges are salted (the `lane` column), and its score is replicated for each salt.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from payment_insights.functions.bands import is_true
from payment_insights.functions.money import ratio
from payment_insights.operators.joins import union_all
from payment_insights.operators.slices import min_slice_rows
from payment_insights.sources.scratch import delete_staged, stage_and_aggregate


def personalized_page_rank(
    edges: DataFrame, sources: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return `node`, `is_source` and `score` for every node after a fixed number of iterations.

    `edges` has one row per `node` and `target`, with a positive `weight`; `sources` lists nodes.
    Scores are initialized uniformly over the sources. Mass lost to damping or dangling nodes is
    redistributed uniformly to the sources. If there are no sources, all scores are 0.
    """
    counts = array(count_if("is_source"), zeroifnull(F.sum("edges")))
    nodes, (source_count, edge_count) = stage_and_aggregate(
        _build_nodes(edges, sources), counts
    )
    source_nodes = nodes.filter("is_source").select("node", "lanes")

    def distribute_to_sources(mass: float) -> DataFrame:
        return source_nodes.withColumn("score", lit(mass / max(source_count, 1)))

    # Spark does not coalesce cached partitions, so derive the partition count from the edge count.
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        edge_count // min_slice_rows(edges.sparkSession) + 1, max_partitions
    )
    scores, stale = distribute_to_sources(1.0), []
    salted_edges = (
        _build_salted_edges(edges, nodes)
        .repartition(num_partitions, "node", "lane")
        .persist()
    )
    try:
        for _ in range(iterations if source_count else 0):
            propagated, mass = stage_and_aggregate(
                _propagate_scores(scores, salted_edges, damping), F.sum("score")
            )
            delete_staged(*stale)
            scores, stale = propagated.unionByName(
                distribute_to_sources(1.0 - (mass or 0.0))
            ), [propagated]
    finally:
        salted_edges.unpersist()

    return (
        union_all([nodes.select("node", "is_source"), scores])
        .groupBy("node")
        .agg(
            bool_or("is_source").alias("is_source"),
            zeroifnull(F.sum("score")).alias("score"),
        )
    )


def _build_nodes(edges: DataFrame, sources: DataFrame) -> DataFrame:
    node_dfs = [
        edges.select("node", "weight"),
        edges.select(col("target").alias("node")),
        sources.select("node", lit(True).alias("is_source")),
    ]
    num_salts = ceil(count("weight") / min_slice_rows(edges.sparkSession))
    return (
        union_all(node_dfs)
        .groupBy("node")
        .agg(
            is_true(bool_or("is_source")).alias("is_source"),
            F.sum("weight").alias("total_weight"),
            count("weight").alias("edges"),
            num_salts.cast("int").alias("lanes"),
        )
    )


def _build_salted_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge with its salt, its normalized weight and its target's salt count."""
    normalized_edges = edges.join(nodes, "node").select(
        "node",
        pmod(F.hash("target"), col("lanes")).alias("lane"),
        "target",
        ratio("weight", "total_weight").alias("share"),
    )
    return normalized_edges.join(
        nodes.select(col("node").alias("target"), "lanes"), "target"
    )


def _propagate_scores(
    scores: DataFrame, salted_edges: DataFrame, damping: float
) -> DataFrame:
    salted_scores = scores.filter(col("lanes") > 0).select(
        "node", explode(sequence(lit(0), col("lanes") - 1)).alias("lane"), "score"
    )
    return (
        salted_edges.join(salted_scores, ["node", "lane"])
        .groupBy(col("target").alias("node"), "lanes")
        .agg((damping * F.sum(col("score") * col("share"))).alias("score"))
    )
