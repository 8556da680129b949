"""Near-duplicate document detection using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a text with a sequence of MinHash values. Sorting by label flattens the tree, so
texts with a long common prefix become neighbours. Oversized subtrees are split recursively on the
next value. Sparse subtrees therefore yield even distant neighbours as candidates, and dense ones
only the closest. Every link is verified on the full shingle sets. Pairs separated by a split are
compared afterwards, unless they are already in the same connected component.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    coalesce,
    col,
    inline,
    isnull,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from payment_insights.llm.common.arrays import (
    to_list_array,
    differs_from_previous,
    apply_in_chunks,
    counts_to_offsets,
    splitmix64,
)
from payment_insights.llm.common.columns import (
    is_duplicate_row,
    null_to_empty,
    restore_columns,
    set_aside,
)
from payment_insights.llm.common.linking import (
    Banding,
    cluster_similar,
    sorted_neighbours,
)
from payment_insights.llm.common.shingles import Similarity, bucket_keys
from payment_insights.llm.common.tokens import Words
from payment_insights.operators.joins import null_safe_join
from payment_insights.sources.scratch import delete_staged, stage

# Number of label levels beyond `min_depth`, and the hash bits stored per level.
_LEVELS = 5
_LEVEL_BITS = 12


@dataclass(frozen=True)
class LshForestConfig:
    """Parameters of the LSH forest.

    Texts are candidates if their labels share the first `min_depth` values in any tree. The number
    of trees is chosen so that the false negative rate is `miss_rate` at the threshold, and far
    lower for more similar pairs. A subtree with more than `leaf_size` texts is split. `block_texts`
    is the side length of the blocks used to compare the remaining pairs of an oversized subtree.
    """

    min_depth: int = 5
    miss_rate: float = 1e-6
    leaf_size: int = 4
    block_texts: int = 512


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `kept` to every row of `docs` (`doc_id`, `text`).

    Documents are linked if their sets of word shingles, with A to Z lower-cased, have a Jaccard
    similarity of at least `threshold`. A text with fewer words than a shingle is one shingle, and
    long texts are not truncated. `component_id` is the lowest id in the connected component, and
    `kept` marks the document with that id.

    Null or blank texts have no shingles, are never linked and are always kept. Null ids sort last.
    If several texts in a component share the lowest id, one is chosen deterministically. Duplicate
    rows get the same result. Other columns pass through unless an output column has the same name.
    Empty input produces an empty result.
    """
    rows = set_aside(docs, "doc_id", "text").withColumn("digest", _text_digest())
    rows = rows.join(
        _cluster_distinct_texts(rows, shingle_words, threshold, forest),
        "digest",
        "left",
    )
    is_blank = col("n_shingles") == 0
    return restore_columns(
        docs,
        rows,
        n_shingles=col("n_shingles"),
        component_id=when(is_blank, col("doc_id")).otherwise(col("component_id")),
        kept=is_blank
        | (col("is_leader") & col("doc_id").eqNullSafe(col("component_id"))),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Return the original rows that `near_duplicate_groups` keeps, without duplicate rows."""

    def build_join_key(id_col: str) -> Column:
        return struct("digest", col(id_col).alias("doc_id")).alias("key")

    rows = set_aside(docs, "doc_id", "text").withColumn("digest", _text_digest())
    texts = _cluster_distinct_texts(rows, shingle_words, threshold, forest)
    blank_keys = rows.join(texts.filter("n_shingles = 0"), "digest", "semi").select(
        build_join_key("doc_id")
    )
    retained_keys = (
        texts.filter("is_leader")
        .select(build_join_key("component_id"))
        .union(blank_keys)
    )
    rows = rows.select("*", build_join_key("doc_id")).join(retained_keys, "key", "semi")
    rows = rows.withColumn("is_repeat", is_duplicate_row("key"))
    return restore_columns(docs, rows.filter(~col("is_repeat")))


def _text_digest() -> Column:
    return unhex(sha2(null_to_empty("text"), 256))


def _cluster_distinct_texts(
    rows: DataFrame, shingle_words: int, threshold: float, forest: LshForestConfig
) -> DataFrame:
    """Cluster texts and return `n_shingles`, `component_id` and `is_leader` for each `digest`.

    Exact duplicates are collapsed to one text before being indexed in the forest.
    """
    similarity = Similarity(Words, shingle_words, threshold)
    texts = stage(
        rows.select("digest", "doc_id", _sketch(similarity, forest).alias("sketch"))
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), any_value("sketch").alias("sketch"))
        .select(
            monotonically_increasing_id().alias("node"), "digest", "doc_id", "sketch.*"
        )
    )
    entries = texts.select(inline("labels"), "node")
    members = sorted_neighbours(
        entries, lambda batch: _leaf_lookback_counts(batch, forest.leaf_size)
    )
    member_rows = texts.select("node", "digest").join(
        members.select("node").distinct(), "node"
    )
    member_rows = (
        rows.select("digest", "text").join(member_rows, "digest").select("node", "text")
    )
    candidates = stage(member_rows.dropDuplicates(["node"]))
    banding = Banding(forest.min_depth, forest.miss_rate, forest.block_texts)
    roots = cluster_similar(members, candidates, similarity, banding)

    clustered = texts.drop("labels").join(roots, "node", "left")
    clustered = clustered.withColumn("root", coalesce("root", "node"))
    sort_key = struct(isnull("doc_id"), "doc_id", "digest")
    representatives = clustered.groupBy("root").agg(F.min(sort_key).alias("leader"))
    result = stage(
        null_safe_join(clustered, representatives, ["root"]).select(
            "digest",
            "n_shingles",
            col("leader.doc_id").alias("component_id"),
            (col("leader.digest") == col("digest")).alias("is_leader"),
        )
    )
    delete_staged(texts, candidates, roots)
    return result


def _sketch(similarity: Similarity, forest: LshForestConfig) -> Column:
    """Compute a text's distinct shingle count and its label (`bucket`, `path`) in each tree."""
    n_trees = similarity.trials(forest.min_depth, forest.miss_rate)
    depth = forest.min_depth + _LEVELS

    def sketch_chunk(texts: pa.Array) -> pa.Array:
        sizes = np.array(
            [len(shingles) for shingles in similarity.sets(texts)], np.int64
        )
        minhashes = similarity.signatures(texts, n_trees * depth)[sizes > 0].reshape(
            -1, n_trees, depth
        )
        digits = splitmix64(minhashes[:, :, forest.min_depth :].astype(np.uint64)) >> (
            64 - _LEVEL_BITS
        )
        paths = (digits.astype(np.int64) << (_LEVEL_BITS * np.arange(_LEVELS))).sum(
            axis=2
        )
        buckets = bucket_keys(minhashes[:, :, : forest.min_depth])
        labels = pa.StructArray.from_arrays(
            [buckets.ravel(), paths.ravel()], ["bucket", "path"]
        )
        labels = to_list_array(counts_to_offsets(n_trees * (sizes > 0)), labels)
        return pa.StructArray.from_arrays([sizes, labels], ["n_shingles", "labels"])

    @arrow_udf("n_shingles long, labels array<struct<bucket: long, path: long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(sketch_chunk, texts)

    return sketch("text")


def _leaf_lookback_counts(entries: pa.RecordBatch, leaf_size: int) -> np.ndarray:
    """Return the number of preceding entries to compare with each sorted entry.

    An entry is compared with its predecessors in the same leaf: the shallowest enclosing subtree
    with at most `leaf_size` entries. The first entry of a leaf is compared with the previous entry
    in its bucket, which is the predecessor with the longest common prefix.
    """
    is_bucket_start = differs_from_previous(entries["bucket"].to_numpy())
    paths = entries["path"].to_numpy()
    lookback = np.where(is_bucket_start, 0, 1)
    for ignored_levels in range(_LEVELS + 1):
        prefixes = paths >> (_LEVEL_BITS * ignored_levels)
        subtree_starts = np.flatnonzero(
            is_bucket_start | differs_from_previous(prefixes)
        )
        sizes = np.diff(subtree_starts, append=len(paths))
        position = np.arange(len(paths)) - np.repeat(subtree_starts, sizes)
        lookback = np.maximum(lookback, position * np.repeat(sizes <= leaf_size, sizes))
    return lookback
