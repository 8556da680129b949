"""Column expressions for documents, and helpers for preserving passthrough columns."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    split,
    struct,
    translate,
    xxhash64,
)

_WHITESPACE = r"[\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str, separator: str = _WHITESPACE) -> Column:
    """Split the text into words, in order. Null text gives an empty array."""
    return array_remove(split(null_to_empty(text), separator), "")


def has_word(line: Column) -> Column:
    """Check whether a line is non-blank. Testing the first character usually avoids decoding it."""
    return (F.ascii(line) > 0x20) | line.rlike(r"[^\x20\x09-\x0D]")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap the columns in a struct that blocks predicate pushdown, for use with `withColumn`.

    Spark would otherwise inline their definitions into later filters, recomputing any array
    referenced by a lambda for each element. It does not inline through a generator.
    """
    return explode(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def document_key() -> Column:
    """Build a non-null document key that also serves as the corpus sort key.

    Documents are ordered by `doc_id`, nulls first, with a hash of the text as the tie-breaker.
    Only duplicate rows share a key.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def duplicate_index(key: str) -> Column:
    """Number the rows for each key from 0. Needs no extra shuffle after a join on that key."""
    return row_number().over(Window.partitionBy(key).orderBy(lit(0))) - 1


def is_duplicate_row(key: str) -> Column:
    """Flag all but one row per key as a duplicate."""
    return duplicate_index(key) > 0


def set_aside(df: DataFrame, *required_cols: str) -> DataFrame:
    """Alias all but the required columns to avoid name collisions with intermediate columns."""
    return df.toDF(*_aliased_column_names(df, required_cols))


def restore_columns(
    original_df: DataFrame, rows: DataFrame, **result_cols: Column
) -> DataFrame:
    """Undo `set_aside` on `rows`, which derives from `original_df`, and add the result columns.

    A result column replaces any column of `original_df` with the same name.
    """
    pending_cols = dict(result_cols)
    columns = []
    for index, name in enumerate(original_df.columns):
        if name.lower() in pending_cols:
            columns.append(pending_cols.pop(name.lower()).alias(name.lower()))
        elif name.lower() not in result_cols:
            alias = _passthrough_alias(index)
            columns.append(col(alias if alias in rows.columns else name).alias(name))
    return rows.select(
        *columns, *(column.alias(name) for name, column in pending_cols.items())
    )


def _passthrough_alias(index: int) -> str:
    return f"_aside_{index}"


def _aliased_column_names(df: DataFrame, required_cols: tuple[str, ...]) -> list[str]:
    required_lower = {name.lower() for name in required_cols}
    return [
        name if name.lower() in required_lower else _passthrough_alias(index)
        for index, name in enumerate(df.columns)
    ]
