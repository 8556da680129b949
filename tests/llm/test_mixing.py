"""Tests that source mixing meets its targets and emits the expected copies of each document."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest

from payment_insights.llm.mixing import (
    cycled_weights,
    emit_copies,
    plan_mix,
    source_targets,
)
from tests.llm import plain
from tests.llm.corpora import create_df

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def corpus():
    rng = random.Random(0)
    names = ["a", "B", "b", "é", "😀", "\uffff", None]
    sources = rng.choices(names, [30, 3, 9, 9, 1, 5, 5], k=900)
    sizes = [rng.choice([0, 7, 7, rng.randint(1, 700)]) for _ in sources]
    docs = [
        (n, "w " * size, source) for n, (size, source) in enumerate(zip(sizes, sources))
    ]
    return [*docs, (-1, None, "only empty")]


def test_sources_meet_targets_regardless_of_partitioning(spark):
    docs_df = create_df(spark, corpus(), DOCS_SCHEMA)
    plans = [
        plan_mix(df, cycled_weights(df, (5, 2, 1)), budget=1.5)
        for df in (docs_df, docs_df.repartition(5, "text"))
    ]
    rows, repartitioned_rows = (sorted(plan_df.collect()) for plan_df in plans)
    assert rows == repartitioned_rows

    sizes = Counter()
    for _, text, source in corpus():
        sizes[source] += len(plain.words(text))
    sorted_sources = [*sorted(set(sizes) - {None}), None]
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    for source, target in plain.allocate_by_water_filling(
        sizes, weights, 1.5, 2
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            r.size for r in source_rows
        )

        rate = target / (sizes[source] or 1)
        allowed_copies = {math.floor(rate), math.ceil(rate)}
        assert all(
            row.copies in (allowed_copies if row.size else {0}) for row in source_rows
        )
        error_by_size = Counter()
        for row in filter(lambda row: row.size, source_rows):
            error_by_size[row.size] += row.copies - rate
        assert all(
            abs(total) < 1
            for total in accumulate(map(error_by_size.get, sorted(error_by_size)))
        )

    emitted = sorted(emit_copies(plans[0]).select("doc_id", "copy").collect())
    assert emitted == [
        (row.doc_id, copy + 1) for row in rows for copy in range(row.copies)
    ]


def test_offset_samples_single_document_sources_at_expected_rate(spark):
    docs_df = create_df(
        spark, [(n, "word", f"source {n}") for n in range(1000)], DOCS_SCHEMA
    )
    plan_df = plan_mix(docs_df, cycled_weights(docs_df, [1]), budget=0.3)
    assert 250 < sum(row.copies for row in plan_df.collect()) < 350


def test_capped_and_unweighted_sources_leave_excess_budget_unallocated(spark):
    sizes = [("a", 10), ("b", 100), ("zero", 50), ("unnamed", 40)]
    sizes = create_df(spark, sizes, "source string, source_size long")
    weights = [("a", 4.0), ("a", 5.0), ("b", 1.0), ("zero", 0.0), ("absent", 9.0)]
    for budget, expected in ((0.05, (9, 1)), (0.5, (20, 80)), (5.0, (20, 200))):
        targets = source_targets(
            sizes, create_df(spark, weights, WEIGHTS_SCHEMA), budget, 2
        ).collect()
        assert [row.target for row in sorted(targets)] == pytest.approx(
            [*expected, 0, 0]
        )


def test_slicing_does_not_affect_mix_plan(spark, slicing_spark):
    many_sources = [(1000 + n, "w " * (n % 9), f"site {n}") for n in range(200)]
    duplicates = [(2000 + n // 2, "the same text", "a") for n in range(600)]
    plans = []
    for session in (spark, slicing_spark):
        docs_df = create_df(session, corpus() + many_sources + duplicates, DOCS_SCHEMA)
        plans.append(
            sorted(plan_mix(docs_df, cycled_weights(docs_df, (5, 2, 1)), 1.5).collect())
        )
    assert plans[0] == plans[1]


def test_targets_match_reference_for_many_sources_with_skewed_weights(spark):
    rng = random.Random(1)
    sizes = {f"site {n}": int(rng.paretovariate(0.8)) - 1 for n in range(500)}
    weights = {source: 10 ** rng.uniform(-6, 6) for source in sizes}
    targets_df = source_targets(
        create_df(spark, list(sizes.items()), "source string, source_size long"),
        create_df(spark, list(weights.items()), WEIGHTS_SCHEMA),
        budget=1.9,
        max_epochs=2,
    )
    actual = {row.source: row.target for row in targets_df.collect()}
    assert actual == pytest.approx(
        plain.allocate_by_water_filling(sizes, weights, 1.9, 2)
    )


@pytest.mark.parametrize("budget", [-1, math.inf, math.nan])
def test_rejects_invalid_budget(spark, budget):
    with pytest.raises(ValueError, match="budget"):
        plan_mix(
            create_df(spark, [], DOCS_SCHEMA),
            create_df(spark, [], WEIGHTS_SCHEMA),
            budget,
        )
