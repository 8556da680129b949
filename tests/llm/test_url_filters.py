"""Tests that listed URL rules take precedence and mined rules generalize. All hosts are fictional."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from payment_insights.llm.queries import listed_url_rules
from payment_insights.llm.url_filters import MiningConfig, filter_urls, mine_url_rules
from tests.llm.corpora import TextGenerator, collect_by_id, create_df

EXAMPLES_SCHEMA = "url string, unwanted boolean"
PAGES_SCHEMA = "page_id long, url string"
LISTED_RULES_SCHEMA = "verdict string, host string, path string"
MINED_RULES_SCHEMA = "antecedent array<string>, index_token string, confidence double"


def test_longest_listed_rule_overrides_shorter_and_mined_rules(spark):
    cases = [
        (
            "http://WWW.Example.ORG/es/x?q#f",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("https://org/casino", "org", "/casino", "org/", "allow"),
        ("https://example.org?a=/es/", "example.org", "", None, "allow"),
        ("https://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "x://É.com/de/\nhttp://b.org/",
            "É.com",
            "/de/\nhttp://b.org/",
            "com/de/",
            "block",
        ),
        ("https://example.net/Casino7", "example.net", "/Casino7", None, "block"),
        ("example.com/de/casino", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    ids = range(40)
    examples = [
        (f"http://h.test/{'casino' if n % 2 else 'news'}/{n}", n % 2 > 0) for n in ids
    ]
    mined_df = mine_url_rules(create_df(spark, examples, EXAMPLES_SCHEMA))
    pages_df = create_df(
        spark, [(n, case[0]) for n, case in enumerate(cases)], PAGES_SCHEMA
    )
    result = collect_by_id(filter_urls(pages_df, mined_df, listed_url_rules(spark)))
    assert [tuple(result[n][1:6]) for n in range(len(cases))] == cases
    assert result[8][6:] == (["path:casino"], 1.0)


def test_handles_large_rule_list_with_ties_duplicates_and_nulls(spark):
    ids_df = spark.range(100_000).withColumn("verdict", lit("block"))
    host_rules_df = ids_df.selectExpr("verdict", "'h' || id || '.test'", "NULL")
    path_rules_df = ids_df.selectExpr("verdict", "'videos.test'", "'/v/' || id || '/'")
    edge_case_rules = [
        ("allow", "A.B.test", "/"),
        ("block", "b.test", "/xy"),
        ("block", None, "/"),
    ] * 2
    listed_df = (
        create_df(spark, edge_case_rules, LISTED_RULES_SCHEMA)
        .union(host_rules_df)
        .union(path_rules_df)
    )
    cases = {
        "http://www.h99999.test": ("h99999.test", "block"),
        "http://xh1.test/": (None, "allow"),
        f"http://{'a.' * 50_000}h7.test/": ("h7.test", "block"),
        "http://videos.test/v/123/x": ("videos.test/v/123/", "block"),
        "http://videos.test/v/123": (None, "allow"),
        "http://a.b.test/x": ("a.b.test/", "allow"),
        "http://a.b.test/xy": ("b.test/xy", "block"),
    }
    pages_df = create_df(spark, list(enumerate(cases)), PAGES_SCHEMA)
    mined_df = create_df(spark, [], MINED_RULES_SCHEMA)
    rows = collect_by_id(filter_urls(pages_df, mined_df, listed_df)).values()
    assert {row.url: (row.rule, row.verdict) for row in rows} == cases

    rows_without_rules = filter_urls(
        pages_df, mined_df, create_df(spark, [], LISTED_RULES_SCHEMA)
    ).collect()
    assert [row.verdict for row in rows_without_rules] == ["allow"] * len(cases)
    with pytest.raises(Exception, match="either allow or block"):
        filter_urls(
            pages_df,
            mined_df,
            create_df(spark, [("deny", "a.test", "/")], LISTED_RULES_SCHEMA),
        )


def test_mined_rules_recover_known_patterns_and_generalize_to_unseen_urls(spark):
    rng = random.Random(0)

    def make_example(page_id):
        first, second = rng.sample(["free", "bets", "news", "city", "shop"], 2)
        section = rng.choice(["pills", "sport", "food", "art", "tech", "cars"])
        unwanted = {first, second} == {"free", "bets"} or section == "pills"
        return f"https://{first}-{second}.test/{section}/{page_id}?ref=x", unwanted

    train, held_out = ([make_example(i) for i in range(size)] for size in (1500, 300))
    noisy_train = [(url, unwanted != (rng.random() < 0.04)) for url, unwanted in train]
    rules_df = mine_url_rules(
        create_df(
            spark, [*noisy_train, (None, True), (train[0][0], None)], EXAMPLES_SCHEMA
        )
    )

    rules_by_antecedent = {tuple(rule.antecedent): rule for rule in rules_df.collect()}
    assert set(rules_by_antecedent) == {("host:bets", "host:free"), ("path:pills",)}
    pills_labels = [unwanted for url, unwanted in noisy_train if "/pills/" in url]
    assert rules_by_antecedent[("path:pills",)][2:] == (
        sum(pills_labels) / len(noisy_train),
        sum(pills_labels) / len(pills_labels),
    )

    result_df = filter_urls(create_df(spark, held_out, EXAMPLES_SCHEMA), rules_df)
    assert all(row.unwanted == (row.verdict == "block") for row in result_df.collect())


def test_long_frequent_urls_do_not_cause_combinatorial_explosion(spark):
    path = TextGenerator().prose(300).replace(" ", "/")
    examples = [(f"http://spam.test/{path}/{i}", True) for i in range(30)]
    examples += [(f"http://fine.test/{path}/{i}", False) for i in range(30)]
    rules_df = mine_url_rules(create_df(spark, examples, EXAMPLES_SCHEMA))
    assert [rule.antecedent for rule in rules_df.collect()] == [["host:spam"]]


def test_mined_rules_match_brute_force_with_many_frequent_tokens(spark):
    rng = random.Random(1)
    letters = "abcdefghijklmnop"
    token_sets = [set(rng.sample(letters, rng.randint(5, 15))) for _ in range(120)]
    labels = [{"a", "h", "p"} <= tokens or rng.random() < 0.3 for tokens in token_sets]
    expected = []
    for rule in (
        set(itemset) for size in (1, 2, 3) for itemset in combinations(letters, size)
    ):
        matched_labels = [
            label for tokens, label in zip(token_sets, labels) if rule <= tokens
        ]
        is_minimal = not any(existing_rule < rule for existing_rule in expected)
        if (
            is_minimal
            and sum(matched_labels) >= 30
            and sum(matched_labels) / len(matched_labels) >= 0.8
        ):
            expected.append(rule)

    urls = [f"x://{i}/{'/'.join(tokens)}" for i, tokens in enumerate(token_sets)]
    rules_df = mine_url_rules(
        create_df(spark, zip(urls, labels), EXAMPLES_SCHEMA), MiningConfig(min_count=30)
    )
    actual = [
        [token.removeprefix("path:") for token in rule.antecedent]
        for rule in rules_df.collect()
    ]
    assert expected and sorted(actual) == sorted(map(sorted, expected))
