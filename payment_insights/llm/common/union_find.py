"""Connected components using distributed union-find.

Edges are hash-partitioned into blocks of bounded size, and union-find runs in memory on each block.
A node that appears in several blocks gets a root in each. Connecting those roots gives a smaller
graph for the next iteration. Roots are chosen by a hash that is reseeded every iteration, so even a
long chain loses about half of its nodes each time.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from payment_insights.llm.common.arrays import splitmix64
from payment_insights.operators.joins import null_safe_join
from payment_insights.sources.scratch import delete_staged, stage, stage_and_count

_FOREST_SCHEMA = "node long, root long"


def find_roots(edges: DataFrame, block_links: int = 500_000) -> DataFrame:
    """Map each `node` to a `root` node that uniquely identifies its connected component.

    `edges` must have two columns of non-null longs. The result is staged.
    """
    parent_levels = []
    edges, num_edges = stage_and_count(edges.toDF("node", "root"))
    for seed in count():
        if not num_edges:
            break
        block_roots = stage(
            _find_block_roots(edges, math.ceil(num_edges / block_links), seed)
        )
        delete_staged(edges)
        if num_edges <= block_links:
            edges = block_roots
            break
        parents = stage(block_roots.groupBy("node").agg(F.min("root").alias("parent")))
        conflicting_roots = null_safe_join(block_roots, parents, ["node"]).filter(
            "root != parent"
        )
        edges, num_edges = stage_and_count(
            conflicting_roots.select("root", "parent").distinct().toDF("node", "root")
        )
        delete_staged(block_roots)
        parent_levels.append(parents)

    roots = edges
    for parents in reversed(parent_levels):
        parent_roots = roots
        roots = stage(
            parents.join(parent_roots.toDF("parent", "root"), "parent", "left").select(
                "node", coalesce("root", "parent").alias("root")
            )
        )
        delete_staged(parents, parent_roots)
    return roots


def local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node in `range(num_nodes)` to the lowest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _find_block_roots(edges: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    def run_union_find(block: pa.Table) -> pa.Table:
        endpoints = np.concatenate([block["node"].to_numpy(), block["root"].to_numpy()])
        hashes = splitmix64(splitmix64(endpoints.view(np.uint64)) + seed)
        _, first_indices, ranks = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = local_roots(len(nodes), *ranks.reshape(2, -1))
        return pa.table({"node": nodes, "root": nodes[roots]})

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from run_union_find(pa.Table.from_batches([batch])).to_batches()

    # Map-side union-find leaves a high-degree node one edge per batch, so it can't skew its block.
    reduced = edges.mapInArrow(reduce_batches, _FOREST_SCHEMA)
    keyed = reduced.withColumn(
        "block", pmod(xxhash64("node", lit(seed)), lit(num_blocks))
    )
    return keyed.groupBy("block").applyInArrow(run_union_find, _FOREST_SCHEMA)
