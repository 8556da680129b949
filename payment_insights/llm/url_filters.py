"""Filter URLs with a host and path allowlist/blocklist, and association rules mined from labelled URLs.

FP-growth finds frequent token itemsets among unwanted URLs. Those that meet the support and
confidence thresholds become blocking rules. Each rule is indexed by its rarest token, so a URL is
only checked against rules whose index token it contains.
"""

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from payment_insights.llm.common.columns import (
    lower_ascii,
    null_to_empty,
    restore_columns,
    set_aside,
    split_words,
)
from payment_insights.operators.joins import null_safe_join, union_all
from payment_insights.sources.scratch import (
    delete_staged,
    stage,
    stage_and_count,
    stage_and_aggregate,
)

# Captures the host, path and query after the first "://".
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"

# Cap the basket size, because FP-growth enumerates every subset of a frequent basket.
_BASKET_TOKENS = 12


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds that a token itemset must meet to become a rule.

    A rule has at most `max_tokens` tokens and must match at least `min_count` unwanted URLs. These
    must make up at least `min_support` of all labelled URLs and `min_confidence` of the URLs the rule
    matches. If tokens occur in exactly the same labelled URLs, only the alphabetically first is used.
    """

    min_support: float = 0.0005
    min_count: int = 15
    min_confidence: float = 0.8
    max_tokens: int = 3


def filter_urls(
    pages: DataFrame, mined_rules: DataFrame, listed_rules: DataFrame | None = None
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence` to every row of `pages`.

    `listed_rules` holds any number of rules, each giving a `verdict` (allow or block) for URLs on a
    `host` or its subdomains whose path starts with `path`. A null path matches every path, and a
    null host matches nothing. The longest rule matching `url` takes precedence, and block wins ties.
    If no listed rule matches, the URL is blocked if it matches a rule from `mine_url_rules`.
    `mined_rule` holds the tokens of the highest-confidence mined match, with ties broken by token order.

    A URL that is null or lacks "://" has an empty host and path and no tokens, and is allowed. Long
    URLs are not truncated, and duplicate rows get the same result. Other columns pass through unless
    an output column has the same name. Empty input produces empty output.
    """
    df = set_aside(pages, "url").withColumn("key", _url_key())
    postings = df.select("key", explode(url_tokens("url")).alias("token"))
    ranked_rule = struct((-col("confidence")).alias("doubt"), "antecedent").alias(
        "mined"
    )
    matches = [
        _match_mined_rules(postings, mined_rules).select(
            "key", ranked_rule, _null_listed_rule()
        )
    ]
    df = df.withColumns(
        {"host": lower_ascii(_url_part("url", 1)), "path": _url_part("url", 2)}
    )
    if listed_rules is not None:
        matches.append(_match_listed_rules(df, listed_rules))
    best_rule_aggs = F.min("mined").alias("mined"), F.max("listed").alias("listed")
    df = null_safe_join(
        df, union_all(matches).groupBy("key").agg(*best_rule_aggs), ["key"], "left"
    )
    mined_verdict = when(col("mined").isNull(), "allow").otherwise("block")
    return restore_columns(
        pages,
        df,
        host=col("host"),
        path=col("path"),
        rule=col("listed.rule"),
        verdict=coalesce("listed.verdict", mined_verdict),
        mined_rule=col("mined.antecedent"),
        confidence=-col("mined.doubt"),
    )


def mine_url_rules(
    examples: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine blocking rules from rows with a `url` and a boolean `unwanted` label.

    Each rule has an `antecedent` (its sorted tokens), an `index_token` (its lookup key), `support`
    and `confidence`. A rule is pruned if a proper subset of its tokens is also a rule. Rows with a
    null URL or label are ignored. URLs are deduplicated and count as unwanted if any of their rows
    is labelled unwanted. Empty input produces no rules.
    """
    labelled = examples.select("url", "unwanted").dropna()
    labelled = labelled.groupBy("url").agg(F.max("unwanted").alias("unwanted"))
    labelled, url_count = stage_and_count(
        labelled.select(
            _url_key().alias("key"), "unwanted", url_tokens("url").alias("tokens")
        )
    )
    min_count = max(config.min_count, math.ceil(config.min_support * url_count), 1)
    count_aggs = [count("*").alias("n_urls"), count_if("unwanted").alias("n_unwanted")]
    confidence = col("n_unwanted") / col("n_urls")

    postings = labelled.select("key", "unwanted", explode("tokens").alias("token"))
    frequent_tokens = stage(
        postings.groupBy("token")
        .agg(*count_aggs, bit_xor(xxhash64("key")).alias("urls"))
        .filter(col("n_unwanted") >= min_count)
        .groupBy("urls", "n_urls")
        .agg(F.min("token").alias("token"))
    )
    unwanted_urls = (
        postings.filter("unwanted").join(frequent_tokens, "token").groupBy("key")
    )
    unwanted_urls = unwanted_urls.agg(sort_array(collect_list("token")).alias("tokens"))
    baskets, basket_count = stage_and_count(
        _build_baskets(unwanted_urls, config.max_tokens)
    )
    fp_growth = FPGrowth(minSupport=min((min_count - 0.5) / max(basket_count, 1), 1.0))
    candidates = stage(
        fp_growth.fit(baskets)
        .freqItemsets.filter(size("items") <= config.max_tokens)
        .select(
            sort_array("items").alias("antecedent"), explode("items").alias("token")
        )
        .join(frequent_tokens, "token")
        .groupBy("antecedent")
        .agg(F.min(struct("n_urls", "token"))["token"].alias("index_token"))
    )
    strong_rules = stage(
        _match_mined_rules(postings, candidates)
        .groupBy("antecedent", "index_token")
        .agg(*count_aggs)
        .withColumns(
            {"support": col("n_unwanted") / max(url_count, 1), "confidence": confidence}
        )
        .filter(
            (col("n_unwanted") >= min_count)
            & (col("confidence") >= config.min_confidence)
        )
        .drop("n_urls", "n_unwanted")
    )
    rule_postings = strong_rules.select("antecedent", explode("antecedent")).toDF(
        "whole", "token"
    )
    redundant_rules = (
        _match_mined_rules(rule_postings, strong_rules)
        .filter(size("antecedent") < size("whole"))
        .select(col("whole").alias("antecedent"))
    )
    rules = stage(strong_rules.join(redundant_rules, "antecedent", "anti"))
    delete_staged(labelled, frequent_tokens, baskets, candidates, strong_rules)
    return rules


def url_tokens(url: Column | str) -> Column:
    """Split a URL into distinct lower-case letter tokens prefixed by component, e.g. `path:news`."""

    def tokenise_part(group: int, part: str) -> Column:
        words = split_words(lower_ascii(_url_part(url, group)), r"\P{L}+")
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(
            tokenise_part(1, "host"),
            tokenise_part(2, "path"),
            tokenise_part(3, "query"),
        )
    )


def _url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(null_to_empty(url), _URL_PARTS, group)


def _url_key() -> Column:
    """Hash the URL into a fixed-size join key, so long URLs aren't repeated on every token row."""
    return unhex(sha2(null_to_empty("url"), 256))


def _build_baskets(urls: DataFrame, max_tokens: int) -> DataFrame:
    """Build baskets of `items` so that any `max_tokens` of a URL's `tokens` co-occur in at least one.

    A typical URL produces one basket. Longer URLs are split into token groups, with one basket per
    combination of `max_tokens` groups. This can only overcount an itemset, which the exact count
    corrects later.
    """
    group_size = max(_BASKET_TOKENS // max_tokens, 1)
    num_extra_groups = greatest(ceil(size("tokens") / group_size) - max_tokens, lit(0))
    baskets = urls.select("tokens", lit(-1).alias("last"), array().alias("items"))
    for num_selected in range(max_tokens):
        group_index = explode(
            sequence(col("last") + 1, num_extra_groups + num_selected)
        )
        group_tokens = F.slice(
            "tokens", (col("last") * group_size + 1).cast("int"), group_size
        )
        baskets = baskets.withColumn("last", group_index).withColumn(
            "items", concat("items", group_tokens)
        )
    return baskets.select("items")


def _match_mined_rules(postings: DataFrame, rules: DataFrame) -> DataFrame:
    """Group the postings and join each group to the rules whose antecedent is a subset of its tokens.

    All columns of `postings` except `token` form the grouping key. Tokens that no rule uses are
    filtered out first.
    """
    rule_tokens = rules.select(explode("antecedent").alias("token")).distinct()
    return (
        null_safe_join(postings, rule_tokens, ["token"], "left_semi")
        .groupBy([name for name in postings.columns if name != "token"])
        .agg(collect_set("token").alias("tokens"))
        .withColumn("index_token", explode("tokens"))
        .join(rules, "index_token")
        .filter(size(array_except("antecedent", "tokens")) == 0)
    )


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return each URL's `key` with every matching rule, as a `listed` struct that sorts by precedence.

    URLs are joined on their parent domains, then on one path prefix per prefix length listed for
    that domain. This avoids comparing a URL with every rule of a host that has many rules.
    """
    rules, max_labels = stage_and_aggregate(
        _distinct_rules(listed_rules), F.max(_label_count("domain"))
    )
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    label_counts = sequence(lit(1), least(_label_count("host"), lit(max_labels or 1)))
    domains = urls.select(
        "key", "host", "path", explode(label_counts).alias("labels")
    ).select("key", "path", expr("substring_index(host, '.', -labels)").alias("domain"))
    prefixes = (
        null_safe_join(domains, prefix_lengths, ["domain"])
        .withColumn("length", explode("lengths"))
        .select("key", "domain", left("path", "length").alias("prefix"))
    )
    return prefixes.join(rules, ["domain", "prefix"]).select("key", "listed")


def _distinct_rules(listed_rules: DataFrame) -> DataFrame:
    verdict = when(col("verdict").isin("allow", "block"), col("verdict")).otherwise(
        raise_error("a verdict is either allow or block")
    )
    rule = concat("domain", "prefix")
    ranked_rule = struct(
        length(rule).alias("length"), verdict.alias("verdict"), rule.alias("rule")
    )
    return (
        listed_rules.filter(col("host").isNotNull())
        .select(
            "verdict",
            lower_ascii("host").alias("domain"),
            null_to_empty("path").alias("prefix"),
        )
        .groupBy("domain", "prefix")
        .agg(F.max(ranked_rule).alias("listed"))
    )


def _null_listed_rule() -> Column:
    return (
        lit(None)
        .cast("struct<length: int, verdict: string, rule: string>")
        .alias("listed")
    )


def _label_count(host_col: str) -> Column:
    return size(split(host_col, r"\."))
