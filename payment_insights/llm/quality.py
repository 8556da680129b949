"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

The method is Learn then Test (Angelopoulos et al., 2021). Each rule has a fixed ladder of cutoffs
and a share of the tolerated false rejections. In every stratum, an exact binomial test on labelled
documents certifies the cutoffs that stay within that share. A ladder is tested in a fixed sequence
from loose to strict, which costs no confidence, and a Bonferroni correction covers all ladders of
all strata. Any certified cutoff is then safe, so the most useful one is taken.

Only built-in expressions are used: no row passes through Python.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from payment_insights.llm.common.columns import (
    pushdown_barrier,
    has_word,
    null_to_empty,
    document_key,
    restore_columns,
    set_aside,
    split_words,
)
from payment_insights.operators.joins import null_safe_join
from payment_insights.sources.scratch import delete_staged, stage, stage_and_aggregate

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """Reject a document whose `signal`, a SQL expression on `MEASURES`, is above the cutoff.

    `cutoffs` are the candidates. `risk` is the share of good documents that the rule may reject.
    """

    name: str
    signal: str
    cutoffs: tuple[float, ...]
    risk: float


DEFAULT_RULES = (
    Rule("symbols", "n_symbols / n_words", (2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05), 0.03),
    Rule(
        "long_words",
        "word_chars / n_words",
        (20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.0),
        0.005,
    ),
    Rule("short_words", "n_words / word_chars", (0.8, 0.6, 0.5, 0.4, 0.35, 0.3), 0.005),
    Rule(
        "repeated_lines", "n_dup_lines / n_lines", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2), 0.005
    ),
    Rule(
        "repeated_words", "n_repeat_words / n_words", (0.45, 0.4, 0.35, 0.3, 0.2), 0.005
    ),
)


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = DEFAULT_RULES,
    confidence: float = 0.9,
) -> DataFrame:
    """Add the `MEASURES`, `base_failed`, `failed_rules` and `kept` to every row of `docs`.

    A document fails outright if it has under 50 words, or more than half of them in repeated
    three-word windows. The others are held to the cutoffs that `select_cutoffs` finds for their
    `stratum`, from the documents that `labels` (`doc_id`, `quality`) calls good (1) or bad (0).

    A null or empty text has no words and fails, and a long one is measured in full. A null stratum
    is a stratum of its own. A value that ties with its cutoff passes. Null ids and null labels take
    no part in calibration, repeated rows count once there, and of rival labels the good one holds.
    Without enough labels, only the fixed rules reject. Other columns pass through unless a result
    has their name, and an empty table gives an empty one.
    """
    rows = set_aside(docs, "doc_id", "text", stratum)
    rows = rows.withColumn(
        "key", struct(document_key().alias("place"), col(stratum).alias("stratum"))
    )
    measured = stage(
        add_quality_measures(rows).select("key", *MEASURES, "base_failed").distinct()
    )
    measured = measured.select("*", "key.stratum", "key.place.doc_id")

    verdicts = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("is_good")).dropna()
    )
    holdout = measured.filter(~col("base_failed")).join(verdicts, "doc_id")
    cutoffs = select_cutoffs(holdout, rules, confidence)
    by_rule = map_from_entries(collect_list(struct("rule", "cutoff")))
    limits = cutoffs.groupBy("stratum").agg(by_rule.alias("cutoffs"))

    failed = [
        when(expr(rule.signal) > try_element_at("cutoffs", lit(rule.name)), rule.name)
        for rule in rules
    ]
    failed = when(col("base_failed"), array()).otherwise(array_compact(array(*failed)))
    judged = null_safe_join(measured, limits, ["stratum"], "left").select(
        "key", *MEASURES, "base_failed", failed.alias("failed_rules")
    )
    return restore_columns(
        docs,
        rows.join(judged, "key"),
        **{name: col(name) for name in judged.columns[1:]},
        kept=~col("base_failed") & (size("failed_rules") == 0),
    )


def add_quality_measures(rows: DataFrame) -> DataFrame:
    """Add the `MEASURES` of the `text`, and whether it fails the fixed rules.

    `word_chars` counts the code points in words, and `n_lines` the lines that have a word.
    `n_dup_lines` are those equal to an earlier one. `n_repeat_words` are the words in any
    occurrence of a three-word window that the text has twice.
    """
    text = null_to_empty("text")
    lines = F.filter(split(text, "\n"), has_word)
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size("lines"),
    }
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        rows.withColumns({"words": split_words("text"), "lines": lines})
        .withColumn("windows", _sorted_windows(col("words")))
        .withColumn("counts", pushdown_barrier(**counts))
        .withColumns({name: col("counts")[name].cast("long") for name in counts})
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)
        .drop("words", "lines", "windows", "counts")
    )


def select_cutoffs(
    holdout: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, confidence: float = 0.9
) -> DataFrame:
    """The `cutoff` of each `stratum` and `rule`, with the counts and the `p_value` behind it.

    `holdout` has the `MEASURES`, `stratum` and `is_good` of labelled documents. If those are a
    random sample, then with probability `confidence` no rule in any stratum rejects more than its
    `risk` of the good documents; together, no more than the sum of the risks.

    Among certified cutoffs, the one that rejects the most bad documents net of good ones wins, and
    the loosest of equals. A rule has no row where no cutoff is certified, or none gains anything.
    """
    if not rules or not all(
        0 < share < 1 for share in (confidence, *(r.risk for r in rules))
    ):
        raise ValueError(
            "there must be a rule, and confidence and risks must lie between 0 and 1"
        )
    is_good = col("is_good")
    trials = [
        struct(
            lit(rule.name).alias("rule"),
            lit(rule.risk).alias("risk"),
            lit(float(cutoff)).alias("cutoff"),
            count_if(is_good & (expr(rule.signal) > cutoff)).alias("good_rejected"),
            count_if(~is_good & (expr(rule.signal) > cutoff)).alias("bad_rejected"),
        )
        for rule in rules
        for cutoff in rule.cutoffs
    ]
    tallies = holdout.groupBy("stratum").agg(
        count_if(is_good).alias("n_good"), array(*trials).alias("trials")
    )
    tallies, strata = stage_and_aggregate(tallies, F.count("*"))
    level = (1 - confidence) / (max(strata, 1) * len(rules))

    ladder = Window.partitionBy("stratum", "rule").orderBy(desc("cutoff"))
    p_value = binomial_cdf(col("good_rejected"), col("n_good"), col("risk"))
    gain = (col("bad_rejected") - col("good_rejected")).alias("gain")
    evidence = ("cutoff", "n_good", "good_rejected", "bad_rejected", "p_value")
    cutoffs = stage(
        tallies.select("stratum", "n_good", inline("trials"))
        .withColumn("p_value", p_value)
        .withColumn("is_certified", F.max("p_value").over(ladder) <= level)
        .filter(col("is_certified") & (gain > 0))
        .groupBy("stratum", "rule")
        .agg(F.max(struct(gain, *evidence)).alias("best"))
        .select("stratum", "rule", *(f"best.{name}" for name in evidence))
    )
    delete_staged(tallies)
    return cutoffs


def binomial_cdf(successes: Column, trials: Column, rate: Column) -> Column:
    """The exact probability of at most so many successes, added up as logarithms."""

    def add_term(sums: Column, count: Column) -> Column:
        term = sums.term + log((trials - count + 1) / count * rate / (1 - rate))
        total = greatest(sums.total, term) + log1p(exp(-F.abs(sums.total - term)))
        return struct(term.alias("term"), total.alias("total"))

    none = trials * log1p(-rate)
    counts = array_remove(sequence(lit(0), successes), 0)
    sums = aggregate(counts, struct(none.alias("term"), none.alias("total")), add_term)
    return least(exp(sums.total), lit(1.0))


def _sorted_windows(tokens: Column) -> Column:
    """Every window's words and then its position, in fields named 0, 1 and so on, sorted."""
    count = greatest(size(tokens) - _REPEAT_WINDOW + 1, lit(0))
    shifted = [F.slice(tokens, 1 + shift, count) for shift in range(_REPEAT_WINDOW)]
    return sort_array(arrays_zip(*shifted, F.slice(sequence(lit(0), count), 1, count)))


def _count_repeated_words(windows: Column) -> Column:
    def equals_next(index: Column) -> Column:
        one = get(windows, index)
        other = get(windows, index + 1)
        equal = lit(True)
        for shift in reversed(range(_REPEAT_WINDOW)):
            equal &= one[str(shift)] == other[str(shift)]
        return equal

    def positions(index: Column) -> Column:
        starts = [windows[index + side][str(_REPEAT_WINDOW)] for side in (0, 1)]
        return array(
            *(start + shift for start in starts for shift in range(_REPEAT_WINDOW))
        )

    pairs = F.filter(sequence(lit(0), size(windows)), equals_next)
    return size(array_distinct(flatten(transform(pairs, positions))))
