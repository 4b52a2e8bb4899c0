"""Parse typed values from strings. Invalid input returns null, regardless of the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index, when
from pyspark.sql.types import DataType, DoubleType, IntegralType

_INTEGER_PATTERN = r"\A *+[+-]?+\d++(?:\.\d*+)?+ *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"

MONEY_TYPE = "decimal(18,4)"
MONEY_TOTAL_TYPE = "decimal(38,4)"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, truncating any fractional part: ``-2.7`` becomes -2.

    Exports often write integers as ``12.0``, which a plain ``try_cast`` would reject.
    """
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(data_type)
    )


def parse_double(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format. A plain cast would interpret ``19723`` as a year."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def read_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` if ``data_type`` is an integral or double type; otherwise return it unchanged."""
    if isinstance(data_type, DoubleType):
        return parse_double(text)
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type.simpleString())
    return text


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def to_money(column: str) -> Column:
    """Cast a double column to a decimal with scale 4, rounding half away from zero."""
    return col(column).try_cast(MONEY_TYPE)


def total(values: Column | str) -> Column:
    """Sum ``values``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def sum_money(amounts: Column | str) -> Column:
    """Sum monetary amounts as exact decimals, returning 0 for empty or all-null input."""
    amounts = col(amounts) if isinstance(amounts, str) else amounts
    return total(amounts.cast(MONEY_TOTAL_TYPE))
