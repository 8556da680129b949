"""Build expressions from the tables in `rules`. The first match wins, and null never matches."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from payment_insights.rules import ScoreBands, LabelThresholds


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered `(condition, value)` pairs."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)


def points_above(value: Column, bands: ScoreBands) -> Column:
    """Return the points for the first threshold the value exceeds, or 0."""
    return first_match(((value > threshold, points) for threshold, points in bands), 0)


def points_below(value: Column, bands: ScoreBands) -> Column:
    """Return the points for the first threshold the value is below, or 0."""
    return first_match(((value < threshold, points) for threshold, points in bands), 0)


def points_above_multiple(value: Column, base: Column, bands: ScoreBands) -> Column:
    """Return the points for the first multiple of `base` the value exceeds, or 0.

    This tests a ratio without dividing, so a value exactly on a threshold is never misclassified.
    """
    return first_match(
        ((value > base * multiple, points) for multiple, points in bands), 0
    )


def lookup_value(
    key_col: Column, table: Iterable[tuple[str, Any]], default: Any = 0
) -> Column:
    """Look up `key_col` by exact match in a small table of `(key, value)` pairs."""
    return first_match(((key_col == key, value) for key, value in table), default)


def label_for(score: Column, labels: LabelThresholds, default: str) -> Column:
    """Return the first label whose minimum score is met."""
    return first_match(
        ((score >= min_score, label) for min_score, label in labels), default
    )
