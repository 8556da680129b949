"""Exact arithmetic on money. Values stay decimal, and are divided and rounded once, at the end."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, try_mod, zeroifnull

MONEY = "decimal(38,2)"

# Interest rates are annual percentages and loan terms are in months.
PERCENT_MONTHS_PER_YEAR = 1200

Operand = Column | str | int | Decimal


def _to_column(value: Operand) -> Column:
    return col(value) if isinstance(value, str) else lit(value)


def to_cents(value: Operand) -> Column:
    """Round an exact value to two decimal places, half away from zero."""
    return _to_column(value).cast(MONEY)


def money_sum(value: Operand) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return to_cents(F.sum(_to_column(value)))


def money_sum_or_zero(value: Operand) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return zeroifnull(money_sum(value))


def rounded_quotient(dividend: Operand, divisor: Operand) -> Column:
    """Divide exactly and round to two places, half away from zero; null if the divisor is 0.

    Spark rounds a high-precision quotient to six places, so double rounding would turn 0.0049999
    into 0.01. Subtracting the remainder first truncates the quotient to three places. The dividend
    may have up to six decimal places and the divisor up to two.
    """
    dividend = _to_column(dividend).cast("decimal(38,6)")
    divisor = _to_column(divisor).cast("decimal(33,2)")
    truncated_dividend = dividend - try_mod(dividend, divisor * Decimal("0.001"))
    return to_cents(try_divide(truncated_dividend, divisor))


def ratio(dividend: Operand, divisor: Operand) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is 0."""
    return try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )
