"""Numeric casts and arithmetic that return null instead of failing on invalid values."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def as_long(column: str) -> Column:
    """Cast a column to bigint, returning null for invalid values."""
    return F.col(column).try_cast("bigint")


def as_double(column: str) -> Column:
    """Cast a column to double, returning null for invalid values.

    NaN also becomes null, since Spark orders it above every number and it would meet any target.
    """
    return F.nanvl(F.col(column).try_cast("double"), F.lit(None))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed string of digits as a bigint, returning null otherwise."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_finite(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null otherwise.

    A plain cast would also accept "NaN", "1d" or "0x1p3".
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) <= sys.float_info.max), number)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or null if ``denominator`` is zero or null."""
    return F.try_divide(numerator, denominator) * 100


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Preserves nulls, unlike ``least`` and ``greatest``."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
