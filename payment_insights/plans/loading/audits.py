"""Data quality audits of keys and values in the stored tables and their imports.

Parquet does not enforce constraints, so these audits count the violations a database would reject.
`tables` maps the name of every stored table and import to its DataFrame.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from payment_insights.operators.joins import union_all
from payment_insights.sources.schemas import LOANS, STORED_TABLES, TableSpec

# Columns used as divisors in the credit ratios.
_DIVISOR_COLUMNS = {LOANS.name: ("monthly_income", "loan_term_months")}


def _iter_audited_tables() -> Iterator[tuple[str, TableSpec]]:
    """Yield the name of each stored table and import, with the spec to validate it against."""
    for spec in STORED_TABLES.values():
        yield spec.name, spec
        yield spec.import_name, spec


def _count_rows_per_key(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(col(column).alias("key")).agg(count("*").alias("rows"))


def _sum_or_zero(column: Column) -> Column:
    return zeroifnull(F.sum(column))


def audit_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, null keys, duplicated keys and surplus duplicate rows per table."""
    row_count = col("rows")
    has_key = col("key").isNotNull()
    agg_exprs = [
        _sum_or_zero(row_count).alias("row_count"),
        _sum_or_zero(when(~has_key, row_count)).alias("null_keys"),
        count_if(has_key & (row_count > 1)).alias("duplicated_keys"),
        _sum_or_zero(when(has_key, row_count - 1)).alias("surplus_rows"),
    ]
    return union_all(
        _count_rows_per_key(tables[name], spec.key).agg(
            lit(name).alias("table_name"), *agg_exprs
        )
        for name, spec in _iter_audited_tables()
    )


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, null references, orphan rows and orphan keys per foreign key column.

    An imported row may reference a stored parent row or any line of the parent's import.
    """
    row_count = col("rows")
    has_key = col("key").isNotNull()
    is_orphan = has_key & col("parent").isNull()
    agg_exprs = [
        _sum_or_zero(row_count).alias("row_count"),
        _sum_or_zero(when(~has_key, row_count)).alias("null_references"),
        _sum_or_zero(when(is_orphan, row_count)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    ]

    def get_parent_keys(parent_spec: TableSpec, include_import: bool) -> DataFrame:
        keys = tables[parent_spec.name].select(col(parent_spec.key).alias("parent"))
        if include_import:
            keys = keys.union(tables[parent_spec.import_name].select(parent_spec.key))
        return keys.distinct()

    return union_all(
        _count_rows_per_key(tables[name], field.name)
        .join(
            get_parent_keys(
                STORED_TABLES[field.parent], include_import=name == spec.import_name
            ),
            col("key") == col("parent"),
            "left",
        )
        .agg(
            lit(name).alias("table_name"),
            lit(field.name).alias("column_name"),
            *agg_exprs
        )
        for name, spec in _iter_audited_tables()
        for field in spec.foreign_keys
    )


def audit_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations per table, column and rule, omitting rules with no violations."""
    violation_counts = (
        _count_violations(tables[name], name, spec)
        for name, spec in _iter_audited_tables()
    )
    return union_all(violation_counts).filter(col("violations") > 0)


def _iter_value_rules(
    table_name: str, spec: TableSpec
) -> Iterator[tuple[str, str, Column]]:
    for field in spec.fields:
        if field.max_length:
            yield field.name, "too_long", char_length(field.name) > field.max_length
        if field.known_values:
            yield field.name, "unknown_value", ~col(field.name).isin(
                *field.known_values
            )
    for column in _DIVISOR_COLUMNS.get(table_name, ()):
        yield column, "zero_divisor", col(column) == 0


def _count_violations(df: DataFrame, table_name: str, spec: TableSpec) -> DataFrame:
    findings = [
        struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule_name"),
            count_if(is_violation).alias("violations"),
        )
        for column, rule, is_violation in _iter_value_rules(table_name, spec)
    ]
    return df.agg(array(findings).alias("findings")).select(
        lit(table_name).alias("table_name"), inline("findings")
    )
