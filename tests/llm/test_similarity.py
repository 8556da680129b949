"""Tests that near-duplicate detection for documents and lines matches an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payment_insights.llm.common import linking
from payment_insights.llm.common.linking import Banding
from payment_insights.llm.common.shingles import Similarity
from payment_insights.llm.common.tokens import Characters, Words
from payment_insights.llm.common.union_find import find_roots
from payment_insights.llm.line_dedup import remove_duplicate_lines
from payment_insights.llm.near_duplicates import (
    LshForestConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import plain
from tests.llm.corpora import TextGenerator, collect_by_id, create_df


def make_near_duplicates():
    """Build a corpus with a star-shaped cluster, a chain of successive edits, and singletons."""
    generator = TextGenerator(1)
    base_text = generator.prose(100)
    chain = [generator.prose(120)]
    cluster = [
        generator.edited(base_text, generator.chance.randint(1, 9)) for _ in range(150)
    ]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 2))
    boilerplate = generator.prose(60)
    templated = [
        f"{boilerplate} {generator.prose(generator.chance.randint(3, 25))}"
        for _ in range(40)
    ]
    singletons = [generator.prose(generator.chance.randint(1, 60)) for _ in range(30)]
    variants = [
        base_text,
        base_text,
        base_text.replace(" ", "\n"),
        "SOLO",
        "Two  Words",
        "É",
        "é",
    ]
    return generator.numbered(cluster + chain + templated + singletons + variants)


FOREST_CONFIGS = {
    "word pairs": (2, LshForestConfig()),
    "five words": (5, LshForestConfig()),
    "small leaves and tiles": (
        2,
        LshForestConfig(min_depth=3, leaf_size=1, block_texts=8),
    ),
}


@pytest.mark.parametrize("name", FOREST_CONFIGS)
def test_lsh_forest_matches_all_pairs_clustering(name, spark, side_by_side):
    docs = sorted(make_near_duplicates())
    result = side_by_side(
        lambda name: collect_by_id(
            near_duplicate_groups(
                create_df(spark, docs),
                FOREST_CONFIGS[name][0],
                forest=FOREST_CONFIGS[name][1],
            )
        )
    )
    shingle_sets = [
        plain.shingles(plain.words(plain.lower(text)), FOREST_CONFIGS[name][0])
        for _, text in docs
    ]
    for (doc_id, text), shingles, root_index in zip(
        docs, shingle_sets, plain.cluster_by_jaccard(shingle_sets)
    ):
        component_id = docs[root_index][0]
        assert result[doc_id] == (
            doc_id,
            text,
            len(shingles),
            component_id,
            component_id == doc_id,
        )


def test_hashing_separates_docs_that_share_only_boilerplate(spark, monkeypatch):
    generator = TextGenerator(4)
    boilerplate = generator.prose(30)
    texts = [f"{boilerplate} {generator.prose(12)}" for _ in range(400)]
    texts += [generator.edited(text, 2) for text in texts[:40]]
    row_counts = []
    original_band_neighbours = linking.band_neighbours

    def band_neighbours_spy(rows, bands):
        row_counts.append(rows.count())
        return original_band_neighbours(rows, bands)

    monkeypatch.setattr(linking, "band_neighbours", band_neighbours_spy)
    docs_df = create_df(spark.newSession(), list(enumerate(texts)))
    result = collect_by_id(
        near_duplicate_groups(docs_df, 2, forest=LshForestConfig(block_texts=4))
    )

    shingle_sets = [plain.shingles(plain.words(plain.lower(text)), 2) for text in texts]
    assert [
        result[n].component_id for n in range(len(texts))
    ] == plain.cluster_by_jaccard(shingle_sets)
    assert len(row_counts) == 1 and row_counts[0] > 400


def test_dedup_uses_inclusive_threshold_and_keeps_one_doc_per_group(spark):
    docs = [(3, "a b c d"), (2, "a b c d e"), (1, "a b c e f"), (4, None), (5, "")]
    deduped_df = drop_near_duplicates(create_df(spark, docs * 2), shingle_words=1)
    assert sorted(deduped_df.collect()) == [
        (1, "a b c e f"),
        (2, "a b c d e"),
        (4, None),
        (5, ""),
    ]


def test_removes_near_duplicate_lines(spark, monkeypatch):
    monkeypatch.setattr(linking, "_ROUTE_ENTRIES", 1000)
    generator = TextGenerator(2)
    rng = generator.chance
    common_lines = [generator.prose(rng.randint(8, 40)) for _ in range(6)]

    def generate_line():
        variant = generator.edited(rng.choice(common_lines), rng.randint(0, 3))
        return rng.choice(
            [variant, variant, f" {variant}\r", generator.prose(9), "", "ok", "OK"]
        )

    docs = generator.numbered(
        "\n".join(generate_line() for _ in range(6)) for _ in range(90)
    )
    banding = Banding(miss_rate=1e-6, block_texts=8)
    result = collect_by_id(
        remove_duplicate_lines(create_df(spark, docs), banding=banding)
    )
    expected = plain.remove_similar_lines(docs)

    def count_nonblank_lines(text):
        return sum(bool(plain.words(line)) for line in (text or "").split("\n"))

    for doc_id, text in docs:
        deduped = expected[doc_id]
        assert result[doc_id] == (
            doc_id,
            deduped,
            count_nonblank_lines(text),
            count_nonblank_lines(text) - count_nonblank_lines(deduped),
        )


def test_union_find_merges_chains_and_hubs_across_blocks(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(200)] + [(399, n) for n in range(250, 399)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    roots = collect_by_id(
        find_roots(create_df(spark, edges, "one long, other long"), block_links=60)
    )
    labels = plain.connected_components(600, edges)
    assert set(roots) == {node for edge in edges for node in edge}
    assert all(labels[root] == labels[node] for node, root in roots.values())
    assert len({root for _, root in roots.values()}) == len(
        {labels[node] for node in roots}
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aB é\n😀\0", max_size=30), min_size=1),
    st.integers(1, 30),
)
def test_shingle_sets_match_reference(texts, size):
    for unit, tokenize in (
        (Words, plain.words),
        (Characters, lambda text: text.strip(" \n")),
    ):
        similarity = Similarity(unit, size, 0.5)
        expected = [plain.shingles(tokenize(plain.lower(text)), size) for text in texts]
        shingle_sets = similarity.sets(pa.array(texts, pa.string()))
        assert list(map(len, shingle_sets)) == list(map(len, expected))
        similar_to_first = similarity.matrix_alike(shingle_sets)[0]
        for shingles, is_similar in list(zip(expected, similar_to_first))[1:]:
            intersection_size = len(shingles & expected[0])
            union_size = len(shingles | expected[0])
            assert is_similar == (0 < union_size <= 2 * intersection_size)


@pytest.mark.parametrize("unit, size", [(Words, 2), (Characters, 8)])
def test_minhash_band_collision_rate_follows_jaccard_similarity(unit, size):
    generator = TextGenerator(3)
    similarity = Similarity(unit, size, 0.8)
    originals = [generator.prose(60) for _ in range(300)]
    texts = pa.array(originals + [generator.edited(text, 3) for text in originals])
    shingle_sets = [set(shingles) for shingles in similarity.sets(texts)]
    jaccard = np.array(
        [len(a & b) / len(a | b) for a, b in zip(shingle_sets, shingle_sets[300:])]
    )
    original_bands, edited_bands = similarity.signatures(texts, 200).reshape(
        2, 300, 50, 4
    )
    assert (original_bands == edited_bands).all(axis=2).mean() == pytest.approx(
        (jaccard**4).mean(), abs=0.02
    )
