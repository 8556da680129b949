"""Strict parsing of imported text.

Spark's casts accept values that a ledger should reject, such as `1e3`, `2024-03` or `yes`. Text is
therefore validated against one format per type before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    TimestampNTZType,
)

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

# The accepted format for each type.
_TYPE_PATTERNS = {
    IntegerType: r"-?[0-9]+",
    DecimalType: r"-?[0-9]+(\.[0-9]+)?",
    DateType: _DATE,
    TimestampNTZType: f"{_DATE}[ T]{_TIME_OF_DAY}",
    BooleanType: r"(?i:true|false|t|f)",
}


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only spaces (a missing value); null for null input."""
    return trim(text) == ""


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse the text as `data_type`, returning null if it is blank, malformed or out of range.

    Leading and trailing spaces are ignored. Extra decimal places round half away from zero.
    """
    trimmed = trim(text)
    well_formed = trimmed.rlike(rf"\A(?:{_TYPE_PATTERNS[type(data_type)]})\z")
    return when(well_formed, trimmed.try_cast(data_type))
