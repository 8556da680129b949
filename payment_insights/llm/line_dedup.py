"""Corpus-wide removal of exact and near-duplicate lines.

Each distinct line gets a MinHash signature of its character shingles, split into LSH bands. Lines
that share a band are compared on their full shingle sets, and union-find merges the verified pairs
into connected components. The earliest line of each component is retained.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
)

from payment_insights.llm.common.columns import (
    pushdown_barrier,
    has_word,
    is_duplicate_row,
    document_key,
    restore_columns,
    set_aside,
)
from payment_insights.llm.common.linking import (
    Banding,
    band_neighbours,
    cluster_similar,
    with_buckets,
)
from payment_insights.llm.common.shingles import Similarity
from payment_insights.llm.common.tokens import Characters
from payment_insights.operators.joins import null_safe_join, union_all
from payment_insights.sources.scratch import delete_staged, stage


def remove_duplicate_lines(
    docs: DataFrame,
    shingle_chars: int = 8,
    threshold: float = 0.8,
    banding: Banding = Banding(),
) -> DataFrame:
    """Deduplicate the lines of `text` across `docs`, and add `n_lines` and `n_removed`.

    Texts are split on line feeds. Lines are linked if their sets of character shingles have a
    Jaccard similarity of at least `threshold`, ignoring ASCII case and leading or trailing
    whitespace. A line shorter than a shingle is one shingle, and long lines are not truncated. Each
    connected component retains its first line in the document with the lowest `doc_id`. Blank lines
    are always retained and aren't counted.

    Null or empty texts are returned unchanged. Null ids sort first, and ties on id are broken by a
    hash. Among duplicate rows, only one retains its lines. Other columns pass through unless an
    output column has the same name. Empty input produces an empty result.
    """
    rows = set_aside(docs, "doc_id", "text").withColumn("place", document_key())
    retained_df = _retained_line_numbers(
        rows, Similarity(Characters, shingle_chars, threshold), banding
    )

    lines = col("lines")
    line_numbers = transform(lines, lambda _, number: number)
    non_blank = array_compact(transform(lines, lambda line, n: when(has_word(line), n)))
    retained_numbers = coalesce(
        when(~is_duplicate_row("place"), col("surviving")), array()
    )
    rows = (
        rows.join(retained_df, "place", "left")
        .withColumn("surviving", retained_numbers)
        .withColumn("lines", split("text", "\n"))
        .withColumn("removed", coalesce(array_except(non_blank, "surviving"), array()))
    )
    output_lines = transform(array_except(line_numbers, "removed"), lambda n: lines[n])
    cleaned = pushdown_barrier(
        text=array_join(output_lines, "\n"),
        n_lines=(size("surviving") + size("removed")).cast("long"),
        n_removed=size("removed").cast("long"),
    )
    output_cols = {
        name: col("cleaned")[name] for name in ("text", "n_lines", "n_removed")
    }
    return restore_columns(docs, rows.withColumn("cleaned", cleaned), **output_cols)


def _retained_line_numbers(
    rows: DataFrame, similarity: Similarity, banding: Banding
) -> DataFrame:
    """Return the line numbers to retain (`surviving`) for each document key (`place`)."""
    lines = (
        rows.select("place", posexplode(split("text", "\n")).alias("number", "text"))
        .filter(has_word(col("text")))
        .groupBy("text")
        .agg(F.min(struct("place", "number")).alias("first"))
        .transform(with_buckets, similarity, banding)
        .withColumn("node", monotonically_increasing_id())
        .transform(stage)
    )
    members = band_neighbours(lines, banding.bands(similarity))
    candidate_nodes = members.select("node").distinct().hint("shuffle_hash")
    candidates = stage(lines.drop("buckets").join(candidate_nodes, "node"))
    roots = cluster_similar(members, candidates, similarity, banding)

    clustered = candidates.select("node", "first").join(roots, "node")
    earliest = clustered.groupBy("root").agg(F.min("first").alias("earliest"))
    duplicates = null_safe_join(clustered, earliest, ["root"]).filter(
        "first != earliest"
    )
    line_number_dfs = [
        lines.select("first.place", "first.number"),
        duplicates.select("first.place", col("first.number").alias("beaten")),
    ]
    retained_numbers = array_except(collect_list("number"), collect_list("beaten"))
    # A document's lines are spread across all tasks, so map-side aggregation would not help.
    by_document = union_all(line_number_dfs).repartition("place").groupBy("place")
    retained_df = stage(by_document.agg(retained_numbers.alias("surviving")))
    delete_staged(lines, candidates, roots)
    return retained_df
