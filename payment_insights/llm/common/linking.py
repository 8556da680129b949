"""Cluster similar texts from LSH buckets without enumerating every pair in a bucket.

Each bucket member is first compared with a few candidate neighbours. This resolves small buckets
and connects dense clusters of near duplicates in linear time. A bucket may still contain several
connected components and uncompared pairs. Members outside its largest component (the core) are
then compared with all other members, in bounded-size tiles that emit at most one edge per member.

Boilerplate can put so many unrelated texts in a bucket that tiling costs more than rehashing. These
oversized groups repeat the same steps with longer bands, and enough extra bands to maintain the
miss rate, until they are small enough to tile.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from payment_insights.llm.common.arrays import (
    to_list_array,
    byte_lengths,
    chunk_slices,
    differs_from_previous,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
)
from payment_insights.llm.common.shingles import Similarity, bucket_keys
from payment_insights.llm.common.union_find import find_roots, local_roots
from payment_insights.operators.joins import null_safe_join, union_all
from payment_insights.sources.scratch import delete_staged, stage, stage_and_aggregate

_EDGE_SCHEMA = "one long, other long"
_BLOCK_BYTES = 1024**2
_ROUTE_ENTRIES = 250_000

# Estimated cost of sending a text to one more tile, measured in MinHash values computed for it.
_VALUES_PER_TILE = 100


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters for assigning texts to buckets.

    A band holds `rows` MinHash values. The band count is chosen so that each hashing round misses
    a pair at the threshold with probability `miss_rate`, and more similar pairs far less often. A
    tile pairs two blocks of about `block_texts` texts, or fewer if the texts are long.
    """

    rows: int = 4
    miss_rate: float = 1e-3
    block_texts: int = 512

    def bands(self, similarity: Similarity) -> int:
        return similarity.trials(self.rows, self.miss_rate)


def with_buckets(
    texts: DataFrame, similarity: Similarity, banding: Banding
) -> DataFrame:
    """Add a `buckets` column with one LSH bucket key per band for each `text`."""
    bands = banding.bands(similarity)
    rows = banding.rows

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(byte_lengths(batch["text"]) + bands * rows // 4):
                signatures = similarity.signatures(batch["text"][chunk], bands * rows)
                keys = bucket_keys(signatures.reshape(-1, bands, rows))
                buckets = to_list_array(bands * np.arange(len(keys) + 1), keys.ravel())
                yield batch[chunk].append_column("buckets", buckets)

    buckets_field = StructField("buckets", ArrayType(LongType()))
    return texts.mapInArrow(hash_texts, StructType([*texts.schema, buckets_field]))


def band_neighbours(texts: DataFrame, bands: int) -> DataFrame:
    """Pair each `node` with its predecessor in each of its `buckets`, using `sorted_neighbours`."""

    def previous_in_bucket(entries: pa.RecordBatch) -> np.ndarray:
        return np.where(differs_from_previous(entries["bucket"].to_numpy()), 0, 1)

    entries = stage(
        _prune_singleton_buckets(texts, 1 + texts.count() * bands // _ROUTE_ENTRIES)
    )
    members = sorted_neighbours(entries, previous_in_bucket)
    delete_staged(entries)
    return members


def sorted_neighbours(
    entries: DataFrame, count_neighbours: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Sort the bucket entries and list each one's preceding neighbours as candidate `partners`.

    The first column of `entries` must be `bucket` and the last `node`. Given a sorted batch,
    `count_neighbours` returns how many predecessors in the same bucket to pair each entry with; at
    least one if it has any. Range partitioning spreads even a single skewed bucket across all
    tasks. Entries in known singleton buckets are dropped. The result is staged.
    """

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            counts = count_neighbours(batch)
            # The first or last entry's bucket may continue in another batch.
            may_share_bucket = (counts > 0) | np.append(counts[1:] > 0, True)
            may_share_bucket[0] = True
            rows = np.flatnonzero(may_share_bucket)
            candidates = batch["node"].take(
                concat_ranges(rows - counts[rows], counts[rows])
            )
            members = batch.select(["bucket", "node"]).take(rows)
            yield members.append_column(
                "partners", to_list_array(counts_to_offsets(counts[rows]), candidates)
            )

    ordered = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    return stage(
        ordered.mapInArrow(
            generate_candidates, "bucket long, node long, partners array<long>"
        )
    )


def cluster_similar(
    members: DataFrame, texts: DataFrame, similarity: Similarity, banding: Banding
) -> DataFrame:
    """Return the component `root` of each `node` that is similar to another in any of its buckets.

    `members` is the output of `sorted_neighbours` for buckets built with `banding`; its staged data
    is deleted by this call. `texts` must contain the `text` of every member node.
    """
    texts = texts.select("node", "text")
    edges, to_delete = [], []
    for depth in count(2):
        roots = find_roots(
            union_all([_verify_candidate_pairs(members, texts, similarity), *edges])
        )
        delete_staged(*to_delete)
        groups = stage(_unresolved_groups(members, roots).join(texts, "node"))
        block_counts, max_non_core_blocks = stage_and_aggregate(
            _block_counts(groups, banding.block_texts),
            zeroifnull(F.max("stray_blocks")),
        )
        to_delete = [members, roots, groups, block_counts]

        next_banding = replace(banding, rows=depth * banding.rows)
        # A few blocks never justify rehashing. Doubling that floor each round ensures termination.
        block_limit = max(
            next_banding.rows * next_banding.bands(similarity) // _VALUES_PER_TILE,
            2 << depth,
        )
        sized_groups = null_safe_join(groups, block_counts, ["core"])
        can_tile = F.col("stray_blocks") <= block_limit
        tile_edges = _similar_pairs_in_tiles(
            _build_tiles(sized_groups.filter(can_tile)), similarity
        )
        edges = [tile_edges, roots.toDF(*tile_edges.columns)]
        if max_non_core_blocks <= block_limit:
            break
        to_rehash = sized_groups.filter(~can_tile).select("node", "text").distinct()
        rehashed = stage(with_buckets(to_rehash, similarity, next_banding).drop("text"))
        members = band_neighbours(rehashed, next_banding.bands(similarity))
        delete_staged(rehashed)

    roots = find_roots(union_all(edges))
    delete_staged(*to_delete)
    return roots


def _prune_singleton_buckets(texts: DataFrame, n_shards: int) -> DataFrame:
    """Return `(bucket, node)` entries, dropping the large majority that are in singleton buckets.

    Entries are sharded by bucket hash (the `route` column) and shuffled as lists, one per batch and
    shard. Buckets that repeat within a batch are already known not to be singletons. To avoid skew
    from huge buckets, their entries are sharded by node instead, and a single placeholder with a
    null node is sent to the bucket's own shard.
    """

    def find_duplicates(buckets: np.ndarray) -> pa.Array:
        ordered = np.sort(buckets)
        return pc.unique(ordered[~differs_from_previous(ordered)])

    def shard_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["buckets"].flatten()
            nodes = batch["node"].take(pc.list_parent_indices(batch["buckets"]))
            shared = find_duplicates(buckets.to_numpy())
            is_shared = pc.is_in(buckets, shared)
            entries = {
                "bucket": pa.concat_arrays([buckets, shared]),
                "node": pa.concat_arrays([nodes, pa.nulls(len(shared), pa.int64())]),
                "is_shared": np.append(is_shared, np.ones(len(shared), bool)),
            }
            shard_keys = np.append(pc.if_else(is_shared, nodes, buckets), shared).view(
                np.uint64
            )
            shard_ids = (splitmix64(shard_keys) % n_shards).astype(
                np.min_scalar_type(n_shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            starts = np.flatnonzero(differs_from_previous(shard_ids[order]))
            offsets = np.append(starts, len(order))
            lists = {
                name: to_list_array(offsets, col.take(order))
                for name, col in entries.items()
            }
            yield pa.record_batch(
                {"route": shard_ids[order[starts]].astype(np.int64), **lists}
            )

    def drop_singletons(shard: pa.Table) -> pa.Table:
        buckets, nodes, is_shared = map(pc.list_flatten, shard.columns[1:])
        shares_bucket = pc.or_(
            is_shared, pc.is_in(buckets, find_duplicates(buckets.to_numpy()))
        )
        return (
            pa.table({"bucket": buckets, "node": nodes})
            .filter(shares_bucket)
            .drop_null()
        )

    schema = (
        "route long, bucket array<long>, node array<long>, is_shared array<boolean>"
    )
    sharded = texts.select("node", "buckets").mapInArrow(shard_entries, schema)
    return sharded.groupBy("route").applyInArrow(
        drop_singletons, "bucket long, node long"
    )


def _verify_candidate_pairs(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            left_texts, right_texts = batch["one_text"], batch["other_text"]
            match_masks = [
                similarity.pairs_alike(left_texts[chunk], right_texts[chunk])
                for chunk in chunk_slices(
                    byte_lengths(left_texts) + byte_lengths(right_texts)
                )
            ]
            yield batch.select(["one", "other"]).filter(np.concatenate(match_masks))

    return (
        members.select("node", explode("partners").alias("partner"))
        .select(least("node", "partner"), greatest("node", "partner"))
        .toDF("one", "other")
        .distinct()
        .join(texts.toDF("one", "one_text"), "one")
        .join(texts.toDF("other", "other_text"), "other")
        .mapInArrow(verify, _EDGE_SCHEMA)
    )


def _unresolved_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of buckets that may have missed edges, keyed by largest component (`core`).

    The same near duplicates collide in many buckets. Merging those avoids repeated comparisons.
    """
    members_with_roots = (
        members.select("bucket", "node", size("partners").alias("tried"))
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    components = members_with_roots.groupBy("bucket", "root").agg(
        F.count("*").alias("size"), F.sum("tried").alias("tried")
    )
    has_uncompared_pairs = F.sum("tried") / F.sum("size") < (F.sum("size") - 1) / 2
    buckets = components.groupBy("bucket").agg(
        F.max(struct("size", "root"))["root"].alias("core"),
        ((F.count("*") > 1) & has_uncompared_pairs).alias("is_unsettled"),
    )
    unresolved = null_safe_join(
        members_with_roots, buckets.filter("is_unsettled"), ["bucket"]
    )
    return unresolved.select("core", "node", "root").distinct()


def _block_counts(groups: DataFrame, block_texts: int) -> DataFrame:
    """Count the blocks needed for each group's non-core and core members."""
    is_non_core = F.col("root") != F.col("core")
    block_fraction = greatest(octet_length("text") / _BLOCK_BYTES, lit(1 / block_texts))
    return groups.groupBy("core").agg(
        ceil(F.sum(when(is_non_core, block_fraction))).alias("stray_blocks"),
        ceil(F.sum(when(~is_non_core, block_fraction))).alias("core_blocks"),
    )


def _build_tiles(groups: DataFrame) -> DataFrame:
    """Pair each non-core block with every other block in the same group."""
    is_non_core = F.col("root") != F.col("core")
    n_non_core = F.col("stray_blocks")
    n_core = F.col("core_blocks")
    node_hash = xxhash64("node")
    block = when(is_non_core, pmod(node_hash, n_non_core)).otherwise(
        n_non_core + pmod(node_hash, n_core)
    )
    paired_blocks = sequence(
        lit(0), when(is_non_core, n_non_core + n_core).otherwise(n_non_core) - 1
    )
    return (
        groups.withColumn("block", block)
        .withColumn("opposite", explode(paired_blocks))
        .filter("block != opposite")
        .groupBy("core", least("block", "opposite"), greatest("block", "opposite"))
        .agg(
            collect_list(struct("root", "text")).alias("members"),
            F.sum(octet_length("text")).alias("bytes"),
        )
        .select("members", "bytes")
    )


def _similar_pairs_in_tiles(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    def build_spanning_edges(members: pa.ListArray) -> pa.RecordBatch:
        roots, texts = members.flatten().flatten()
        sets = similarity.sets(texts)
        local_root_indices = [
            start
            + local_roots(
                end - start, *similarity.matrix_alike(sets[start:end]).nonzero()
            )
            for start, end in pairwise(
                counts_to_offsets(members.value_lengths().to_numpy())
            )
        ]
        src = roots.to_numpy()
        dst = src[np.concatenate(local_root_indices)]
        return pa.record_batch({"one": src, "other": dst}).filter(src != dst)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for chunk in chunk_slices(batch["bytes"].to_numpy()):
                yield build_spanning_edges(batch["members"][chunk])

    return tiles.mapInArrow(verify, _EDGE_SCHEMA)
