"""Check the filtered join against a brute-force sliding-window search of every document."""

import pytest

from payment_insights.llm.decontamination import MatchConfig, find_contamination
from tests.llm import plain
from tests.llm.corpora import TextGenerator, collect_by_id, create_df

BENCHMARK_SCHEMA = "item_id long, text string"
MATCHING_CONFIGS = {
    "ten words verbatim": MatchConfig(),
    "single words as shingles": MatchConfig(window_words=5, shingle_words=1),
    "most of a whole item": MatchConfig(
        None, shingle_words=2, containment=0.7, verbatim=False
    ),
}


def make_contaminated_corpus():
    generator = TextGenerator(4)
    rng = generator.chance
    texts = [generator.prose(length) for length in (1, 2, 3, 9, 10, 11, 30, 30, 40)]
    items = [
        *enumerate(texts),
        (20, texts[6]),
        (6, texts[6]),
        (None, generator.prose(12)),
    ]
    items += [(21, None), (22, "?!"), (23, "a b " * 8), (24, "Ünï-code, a_b 1.5")]

    def make_leaked_passage():
        words = plain.words(rng.choice(items)[1]) or ["nothing"]
        text = " ".join(words[rng.randint(0, 2) :][: rng.choice([9, 10, 12, 50])])
        text = rng.choice(
            [text, text.replace(" ", ",\n"), text.upper(), generator.edited(text, 1)]
        )
        return f"{generator.prose(rng.randint(0, 6))} {text}"

    docs = [
        " ".join(make_leaked_passage() for _ in range(rng.randint(1, 3)))
        for _ in range(60)
    ]
    reversed_text = " ".join(reversed(texts[4].split()))
    return (
        generator.numbered([*docs, reversed_text, "b a " * 30, generator.prose(80)]),
        items,
    )


@pytest.mark.parametrize("name", MATCHING_CONFIGS)
def test_matches_brute_force_reference(name, spark, side_by_side):
    docs, items = make_contaminated_corpus()

    def run_case(name):
        benchmark = create_df(spark, items, BENCHMARK_SCHEMA)
        return collect_by_id(
            find_contamination(
                create_df(spark, docs), benchmark, MATCHING_CONFIGS[name]
            )
        )

    result = side_by_side(run_case)
    for doc_id, text in docs:
        n_words, hit_positions, item_ids = plain.measure_contamination(
            text, items, MATCHING_CONFIGS[name]
        )
        row = result[doc_id]
        assert plain.span_positions(row.hits) == hit_positions
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert row.contaminated == bool(hit_positions)
    assert 10 < sum(row.contaminated for row in result.values()) < len(docs) - 10


def test_empty_benchmark_yields_no_contamination(spark):
    result = find_contamination(
        create_df(spark, [(1, "some words")]), create_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert result.collect() == [(1, "some words", 2, 0, [], [], False)]
