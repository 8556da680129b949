"""Validate imported lines against the declared schemas and upsert valid lines into a table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    char_length,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from payment_insights.functions.bands import first_match
from payment_insights.functions.parsing import is_blank, parse_text
from payment_insights.operators.scan import RowNumber, scan
from payment_insights.sources.schemas import ID, TEXT, Field, TableSpec

NULL_KEY = "null_key"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
MISSING_PARENT = "missing_parent"
SUPERSEDED = "superseded"
UPDATED = "updated"
INSERTED = "inserted"
KEPT = "kept"

# (failure condition, resulting verdict, name of the checked column)
ValidationCheck = tuple[Column, str, str]


def _parse_field(field: Field) -> Column:
    raw_value = col(field.name)
    if field.type in (ID, TEXT):
        return raw_value
    parsed_value = parse_text(raw_value, field.type)
    if field.default is None:
        return parsed_value
    return when(is_blank(raw_value), field.default).otherwise(parsed_value)


def parse_columns(spec: TableSpec) -> list[Column]:
    """Build expressions that parse a line into typed columns. Blanks parse to a default or null."""
    return [_parse_field(field).alias(field.name) for field in spec.fields]


def _build_line_checks(spec: TableSpec) -> list[ValidationCheck]:
    parse_checks = [
        (
            ~is_blank(col(field.name)) & _parse_field(field).isNull(),
            BAD_VALUE,
            field.name,
        )
        for field in spec.fields
        if field.type not in (ID, TEXT)
    ]
    length_checks = [
        (char_length(field.name) > field.max_length, TOO_LONG, field.name)
        for field in spec.fields
        if field.max_length
    ]
    return [(col(spec.key).isNull(), NULL_KEY, spec.key), *parse_checks, *length_checks]


def _with_first_error(lines: DataFrame, checks: list[ValidationCheck]) -> DataFrame:
    first_error = first_match(
        (
            condition,
            struct(lit(verdict).alias("verdict"), lit(column).alias("faulty_column")),
        )
        for condition, verdict, column in checks
    )
    return lines.withColumn("fault", first_error).select(*lines.columns, "fault.*")


def validate_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Run row-level checks, adding `verdict` and `faulty_column` (both null for valid lines)."""
    return _with_first_error(lines, _build_line_checks(spec))


def classify_lines(
    lines: DataFrame,
    spec: TableSpec,
    target: DataFrame,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Assign each line its final `verdict`, plus the `faulty_column` if it is rejected.

    A valid line passes the row-level checks and references only rows in `parents`. The latest
    valid line per key is `updated` or `inserted`, and earlier ones are `superseded`.
    """
    checks, joined = _build_line_checks(spec), lines
    for field in spec.foreign_keys:
        parent_key = f"parent_of_{field.name}"
        joined = _with_matching_key(
            joined, field.name, parents[field.parent], parent_key
        )
        is_orphan = col(field.name).isNotNull() & col(parent_key).isNull()
        checks.append((is_orphan, MISSING_PARENT, field.name))

    validated = _with_first_error(
        _with_matching_key(joined, spec.key, target, "stored_key"), checks
    )
    newest_first = [bitwise_not("line_id")]
    ranked = scan(
        validated, [spec.key, "verdict"], newest_first, {"recency": RowNumber()}
    )
    merge_action = first_match(
        [(col("recency") > 1, SUPERSEDED), (col("stored_key").isNotNull(), UPDATED)],
        INSERTED,
    )
    verdict = coalesce("verdict", merge_action)
    return ranked.select(*lines.columns, verdict.alias("verdict"), "faulty_column")


def _with_matching_key(
    lines: DataFrame, join_key: str, lookup: DataFrame, alias: str
) -> DataFrame:
    """Left join the key (first column) of `lookup` on `join_key` as `alias`; null if unmatched."""
    keys = lookup.select(col(lookup.columns[0]).alias(alias))
    return lines.join(keys, col(join_key) == col(alias), "left")


def is_accepted() -> Column:
    """Return a predicate matching the classified lines to upsert."""
    return col("verdict").isin(UPDATED, INSERTED)


def upsert_lines(
    target: DataFrame, classified: DataFrame, spec: TableSpec
) -> DataFrame:
    """Upsert accepted lines into `target`, adding each row's `origin`: kept, updated or inserted."""
    origin = col("verdict").alias("origin")
    upserts = classified.filter(is_accepted()).select(*parse_columns(spec), origin)
    unchanged = target.join(upserts, spec.key, "left_anti").withColumn(
        "origin", lit(KEPT)
    )
    return unchanged.unionByName(upserts)
