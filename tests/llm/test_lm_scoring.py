"""Tests that the context mixer is normalized and learns, and that unigram scores are exact."""

import math
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from payment_insights.llm import context_mixing, lm_scoring
from payment_insights.llm.common.tokens import Words
from payment_insights.llm.context_mixing import (
    Coder,
    ContextMixer,
    MixerConfig,
    train_context_mixer,
)
from payment_insights.llm.lm_scoring import score_documents
from tests.llm import plain
from tests.llm.corpora import TextGenerator, collect_by_id, create_df

SMALL_DESIGN = MixerConfig(slot_bits=18, block_bytes=16)


@pytest.fixture(scope="module")
def training():
    generator = TextGenerator(5)
    return generator.numbered(generator.prose(150) for _ in range(100))


@pytest.fixture(scope="module")
def model(spark, training):
    return train_context_mixer(create_df(spark, training), SMALL_DESIGN)


def compute_code_lengths(model, *texts):
    return model.code_lengths(Words.of(pa.array(map(plain.lower, texts))))[0]


def reference_code_length(model, text):
    """Compute the code length bit by bit, without reusing predictions across bytes."""
    config = model.design
    stream = b"\n" * 4 + " ".join(plain.words(text)).encode() + b"\n"
    bits = 0.0
    gains = np.ones(4)
    gradient = np.zeros(4)
    for pos in range(len(stream) - 4):
        logits, gates = model.predict(
            np.array([int.from_bytes(stream[pos : pos + 5], "little")])
        )
        for bit in range(8):
            weighted_logits = logits[:, 0, bit] * model.weights[:, gates[0, bit]]
            probability = 1 / (1 + math.exp(-np.clip(weighted_logits @ gains, -15, 15)))
            bits -= math.log2(probability)
            gradient += (1 - probability) * weighted_logits
        if (pos + 1) % config.block_bytes == 0:
            gains = (gains + config.adaptation_rate * gradient).clip(0, 4)
            gradient = np.zeros(4)
    return bits


def test_every_training_bit_is_counted(model, training):
    n_bytes = sum(len(" ".join(plain.words(text)).encode()) + 1 for _, text in training)
    assert model.counts.sum(dtype=float) == n_bytes * 8 * len(SMALL_DESIGN.orders)


def test_batched_code_lengths_match_bitwise_reference(model):
    generator = TextGenerator(6)
    texts = [plain.lower(generator.prose(length)) for length in (0, 1, 70, 3)] + [
        "x" * 15,
        "q \n z",
    ]
    expected = [reference_code_length(model, text) for text in texts]
    assert compute_code_lengths(model, *texts) == pytest.approx(expected, rel=1e-4)


def test_next_byte_probabilities_sum_to_one(model):
    for context in (b"balo", b"\n\n\n\n", b"????"):
        events = np.array(
            [int.from_bytes(context + bytes([n]), "little") for n in range(256)]
        )
        logits, gates = model.predict(events)
        mixed_logits = (logits * model.weights[:, gates]).sum(axis=0)
        assert (1 / (1 + np.exp(-mixed_logits))).prod(axis=1).sum() == pytest.approx(
            1, abs=1e-4
        )


def test_learned_weights_and_adaptation_reduce_code_length_on_unseen_text(model):
    generator = TextGenerator(7)
    unseen = generator.prose(3000)
    # Shuffle the same characters to produce synthetic gibberish.
    gibberish = "".join(generator.chance.sample(unseen, len(unseen)))
    uniform_model = replace(model, weights=np.full_like(model.weights, 1 / 4))
    static_model = replace(model, design=replace(SMALL_DESIGN, adaptation_rate=0))
    assert compute_code_lengths(model, unseen) < compute_code_lengths(
        uniform_model, unseen
    )
    assert (
        3 * compute_code_lengths(model, unseen)
        < compute_code_lengths(model, gibberish)
        < compute_code_lengths(static_model, gibberish)
    )


def test_unigram_baseline_is_exact_and_training_excludes_held_out_docs(
    spark, training, model
):
    generator = TextGenerator(8)
    held_out = [
        (10_000 + n, text)
        for n, text in enumerate([generator.prose(90), "NEW new", None])
    ]
    docs = training + held_out
    scores_df = score_documents(
        create_df(spark, docs), col("doc_id") >= 10_000, SMALL_DESIGN, common_words=50
    )
    result = collect_by_id(scores_df)
    expected = plain.unigram_scores(docs, lambda doc_id: doc_id >= 10_000)
    for (doc_id, _), bits in zip(
        docs, compute_code_lengths(model, *(text for _, text in docs))
    ):
        assert result[doc_id].held_out == (doc_id >= 10_000)
        assert result[doc_id][2:6] == pytest.approx(expected[doc_id], rel=1e-12)
        assert result[doc_id].score == pytest.approx(-bits * math.log10(2), rel=1e-5)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    (row,) = score_documents(
        create_df(spark, [(1, "a b")]), lit(True), SMALL_DESIGN
    ).collect()
    assert row[2:6] == (3, 0, 0, 0.0)
    assert row.bits_per_byte == 8


def test_coder_caches_predictions_across_batches(model, monkeypatch):
    event_counts = []
    original_predict = ContextMixer.predict

    def predict_spy(self, events):
        event_counts.append(len(events))
        return original_predict(self, events)

    monkeypatch.setattr(ContextMixer, "predict", predict_spy)
    coder = Coder(model)
    words = Words.of(pa.array(["one two three"]))
    for _ in range(3):
        coder.code_lengths(words)
    assert event_counts == [len("one two three\n")]


@pytest.mark.parametrize(
    "remembered, hash_bits", [(100_000, 21), (100_000, 3), (900, 21), (5, 3)]
)
def test_coder_cache_does_not_affect_results(model, monkeypatch, remembered, hash_bits):
    generator = TextGenerator(9)
    batches = [
        [plain.lower(generator.prose(n)), "", "\0" * 9] for n in (80, 5, 200, 80, 1, 90)
    ]
    expected = [compute_code_lengths(model, *texts).tolist() for texts in batches]
    monkeypatch.setattr(context_mixing, "_REMEMBERED_EVENTS", remembered)
    monkeypatch.setattr(context_mixing, "_HASH_BITS", hash_bits)
    coder = Coder(model)
    actual = [
        coder.code_lengths(Words.of(pa.array(texts)))[0].tolist() for texts in batches
    ]
    assert actual == expected


def test_rare_word_join_is_hash_partitioned_without_sort(
    spark, training, monkeypatch, capsys
):
    monkeypatch.setattr(lm_scoring, "_JOIN_TABLE_BYTES", 2_000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scores_df = score_documents(
        create_df(session, training), lit(False), SMALL_DESIGN, common_words=5
    )
    scores_df.explain()
    plan = capsys.readouterr().out
    vocabulary = {
        word for _, text in training for word in plain.words(plain.lower(text))
    }
    (n_partitions,) = set(re.findall(r"hashpartitioning\(value#\d+, (\d+)\)", plan))
    assert int(n_partitions) >= len(vocabulary) / 20
    assert "Sort [value" not in plan
    expected = plain.unigram_scores(training, lambda doc_id: False)
    for doc_id, row in collect_by_id(scores_df).items():
        assert row[2:6] == pytest.approx(expected.pop(doc_id), rel=1e-12)
    assert not expected
