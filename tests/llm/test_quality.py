"""Tests that quality measures are exact and cutoffs meet their risk bounds on unseen documents."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from payment_insights.llm.quality import (
    Rule,
    binomial_cdf,
    judge_quality,
    add_quality_measures,
    select_cutoffs,
)
from tests.llm import plain
from tests.llm.corpora import TextGenerator, collect_by_id, create_df

HOLDOUT_SCHEMA = "stratum string, is_good boolean, n_symbols double"
THRESHOLD_GRID_RULE = Rule(
    "symbols", "n_symbols", tuple(step / 50 for step in range(50)), risk=0.1
)


def test_quality_measures_match_reference(spark):
    rng = random.Random(0)
    tokens = ["a", "b", "😀é", "<#>", "a\u00a0b", "\n", "\n", " \n", "\r\n", "x\n"]
    texts = [" ".join(rng.choices(tokens, k=rng.randint(1, 90))) for _ in range(150)]
    unique_words = [f"w{i}" for i in range(26)]
    edge_cases = [" ".join(["a"] * 25 + unique_words[:count]) for count in (24, 25)] + [
        " ".join(["a"] * 4)
    ]
    docs = TextGenerator().numbered(
        texts + edge_cases + [" ".join(["a"] * 27 + unique_words)]
    )
    result = collect_by_id(add_quality_measures(create_df(spark, docs)))
    for doc_id, text in docs:
        expected = plain.quality_measures(text)
        assert {name: result[doc_id][name] for name in expected} == expected


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 29), (3, 100), (100, 100), (700, 8000)]
    cdf = binomial_cdf(col("k"), col("n"), lit(0.1))
    for k, n, actual in (
        create_df(spark, cases, "k long, n long").select("k", "n", cdf).collect()
    ):
        expected = Fraction(
            sum(math.comb(n, i) * 9 ** (n - i) for i in range(k + 1)), 10**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)


def test_cutoffs_meet_risk_bound_in_every_stratum(spark):
    # The measure is uniform for good documents, so the true false rejection rate is 1 - cutoff.
    rng = random.Random(1)
    rows = [
        (f"s{stratum}", is_good, rng.random() if is_good else rng.uniform(0.7, 1))
        for stratum in range(20)
        for is_good in [True, False] * 400
    ]
    cutoffs = select_cutoffs(
        create_df(spark, rows, HOLDOUT_SCHEMA), [THRESHOLD_GRID_RULE], confidence=0.95
    ).collect()
    assert len(cutoffs) == 20
    assert all(
        0.9 <= row.cutoff <= 0.98 and row.p_value <= 0.05 / 20 for row in cutoffs
    )


def test_applies_bonferroni_correction_across_strata(spark):
    # Zero rejections among 22 good documents gives a p-value of 0.098.
    rows = [("a", True, 0.0)] * 22 + [("a", False, 0.5)]
    single_stratum_cutoffs_df = select_cutoffs(
        create_df(spark, rows, HOLDOUT_SCHEMA), [THRESHOLD_GRID_RULE]
    )
    assert [row.cutoff for row in single_stratum_cutoffs_df.collect()] == [0.48]
    two_strata_df = create_df(spark, [*rows, (None, True, 0.0)], HOLDOUT_SCHEMA)
    assert select_cutoffs(two_strata_df, [THRESHOLD_GRID_RULE]).isEmpty()


def test_cutoffs_are_calibrated_per_language(spark):
    generator, docs, labels = TextGenerator(), [], []
    for lang, allows_symbols in (("prose", False), ("code", True), (None, False)):
        for i in range(260):
            has_symbols = i % 8 == 0
            text = generator.prose(60).replace(" ", "** " if has_symbols else " ")
            if i >= 16:
                labels.append((len(docs), int(allows_symbols or not has_symbols)))
            docs.append((len(docs), text, lang))
    docs.append((len(docs), generator.prose(60).replace(" ", "** "), "unlabelled"))
    result_df = judge_quality(
        create_df(spark, docs, "doc_id long, text string, lang string"),
        create_df(
            spark,
            [*labels, (None, 0), (0, None), labels[0]],
            "doc_id long, quality int",
        ),
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    for row in collect_by_id(result_df).values():
        is_low_quality = "**" in row.text and row.lang in ("prose", None)
        assert row.kept != is_low_quality
        assert ("symbols" in row.failed_rules) == is_low_quality
