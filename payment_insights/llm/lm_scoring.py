"""Document scoring by likelihood under a language model trained on the corpus.

The model is a context mixer, and the baseline is a word unigram model with add-one smoothing. The
unigram vocabulary grows with the corpus, so only the most frequent words are broadcast. Rare words
are looked up with a shuffle join, which therefore has no hot keys.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from payment_insights.llm.common.arrays import (
    to_list_array,
    byte_lengths,
    chunk_slices,
    counts_to_offsets,
)
from payment_insights.llm.common.counting import count_values
from payment_insights.llm.common.tokens import Words
from payment_insights.llm.context_mixing import (
    Coder,
    ContextMixer,
    MixerConfig,
    train_context_mixer,
)
from payment_insights.sources.scratch import stage

_CHUNK_BYTES = 2 * 1024**2
_MAX_COMMON_WORD_BYTES = 64

# Per-word overhead in a join's hash table, and the target size of each task's table.
_ENTRY_BYTES = 100
_JOIN_TABLE_BYTES = 64 * 1024**2


def score_documents(
    docs: DataFrame,
    held_out: Column,
    design: MixerConfig = MixerConfig(),
    common_words: int = 100_000,
) -> DataFrame:
    """Score every row of `docs` (`doc_id`, `text`), training on the rows not `held_out`.

    A text's tokens are its words, with A to Z lower-cased, plus an end-of-text token. The result
    has `doc_id`, `held_out`, `n_tokens`, `n_known` (seen in training), `train_tokens`, the log10
    probabilities `base_score` (unigram model) and `score` (context mixer), and the mixer's
    `bits_per_byte`. `common_words` sets how many words are broadcast and doesn't affect the result.

    A null or empty text has only the end-of-text token, and long texts are not truncated. Rows
    where `held_out` is null are used for training. Ids may be null or non-unique. Duplicate rows
    are retained in both training and the output. With no training data, `base_score` is 0 and
    `bits_per_byte` is 8. Other columns are ignored. Empty input produces an empty result.
    """
    rows = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    train_df = rows.filter(~col("held_out"))
    model = train_context_mixer(train_df, design)

    vocabulary = stage(
        count_values(train_df, lambda texts: _tokenize(texts).flat, "string")
    )
    vocab_size, total_words, table_bytes = vocabulary.agg(
        count("*"),
        zeroifnull(F.sum("count")),
        zeroifnull(F.sum(octet_length("value") + _ENTRY_BYTES)),
    ).first()
    n_end_tokens = train_df.count()
    train_tokens = total_words + n_end_tokens
    train_types = vocab_size + (n_end_tokens > 0)
    common_vocab = (
        vocabulary.filter(octet_length("value") <= _MAX_COMMON_WORD_BYTES)
        .orderBy(desc("count"), "value")
        .limit(common_words)
        .toArrow()
    )

    scored = _score_texts(rows, model, common_vocab).withColumn(
        "row", monotonically_increasing_id()
    )
    scored = stage(scored)
    rare_totals = _rare_word_totals(scored, vocabulary, table_bytes)
    n_tokens = col("n_words") + 1
    log_counts = (
        col("common_sum")
        + coalesce("rare_sum", lit(0.0))
        + log10(lit(n_end_tokens + 1))
    )
    log_total = log10(lit(train_tokens + train_types + 1))
    n_known = (
        col("common_known") + coalesce("rare_known", lit(0)) + int(n_end_tokens > 0)
    )
    return scored.join(rare_totals, "row", "left").select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * log_total).alias("base_score"),
        (-col("bits") * log10(lit(2))).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts))


def _rare_word_totals(
    scored: DataFrame, vocabulary: DataFrame, table_bytes: int
) -> DataFrame:
    """Aggregate each row's known rare words. A hash join on bounded partitions avoids a sort."""
    shuffle_partitions = int(
        scored.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(shuffle_partitions, math.ceil(table_bytes / _JOIN_TABLE_BYTES))
    return (
        scored.select("row", explode("rare_words").alias("value"))
        .repartition(n_partitions, "value")
        .join(
            vocabulary.repartition(n_partitions, "value").hint("shuffle_hash"), "value"
        )
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_sum"),
        )
    )


def _score_texts(
    rows: DataFrame, model: ContextMixer, common_vocab: pa.Table
) -> DataFrame:
    """Compute each text's mixer code length, common-word totals and `rare_words` in one pass."""
    sc = rows.sparkSession.sparkContext
    mixer_config = model.design
    broadcast_model = sc.broadcast((model.counts, model.weights))
    broadcast_vocab = sc.broadcast(common_vocab.combine_chunks())

    def score_chunk(docs: pa.RecordBatch, coder: Coder) -> pa.RecordBatch:
        words = _tokenize(docs["text"])
        vocab = broadcast_vocab.value
        bits, n_bytes = coder.code_lengths(words)
        vocab_indices = pc.index_in(words.flat, vocab["value"])
        counts = vocab["count"].take(vocab_indices).fill_null(0).to_numpy()
        doc_indices = np.repeat(np.arange(len(docs)), words.counts)
        n_rare = np.bincount(doc_indices[counts == 0], minlength=len(docs))
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "held_out": docs["held_out"],
                "n_words": words.counts,
                "common_known": words.counts - n_rare,
                "common_sum": np.bincount(
                    doc_indices, np.log10(counts + 1), len(docs)
                ).astype(float),
                "rare_words": to_list_array(
                    counts_to_offsets(n_rare), words.flat.filter(counts == 0)
                ),
                "bits": bits,
                "n_bytes": n_bytes,
            }
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(ContextMixer(mixer_config, *broadcast_model.value))
        for batch in filter(len, batches):
            # Chunk texts of similar length together, so a long text is rarely encoded on its own.
            sizes = byte_lengths(batch["text"])
            size_order = np.argsort(sizes, kind="stable")
            for chunk in chunk_slices(sizes[size_order], _CHUNK_BYTES):
                yield score_chunk(batch.take(size_order[chunk]), coder)

    return rows.mapInArrow(
        score_partition,
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_words long, "
        "common_known long, common_sum double, rare_words array<string>, bits double, n_bytes long",
    )
