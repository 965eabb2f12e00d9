"""Numeric conversions that return null for invalid values instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, rint, when

_INT_RANGE = (-(2**31), 2**31 - 1)
_INTEGER_TEXT = r"\A *[+-]?[0-9]+ *\z"
_NUMERIC_TEXT = r"\A(?U:\s*)(?i:([+-]?(?:(?:\d++\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf(?:inity)?))|[+-]?(nan))(?U:\s*)\z"


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def round_to_int(value: Column | str) -> Column:
    """Round a double half to even. Return null if it is not finite or overflows a 32-bit integer."""
    rounded = rint(value)
    return when(rounded.between(*_INT_RANGE), rounded.cast("int"))


def text_to_int(text: Column) -> Column:
    """Parse digits with an optional sign and surrounding spaces as a 32-bit integer, or return null."""
    return when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def text_to_double(text: Column) -> Column:
    """Parse decimal or scientific notation, NaN or Infinity. A plain cast would also accept `1d` and `0x1p3`."""
    return when(
        text.rlike(_NUMERIC_TEXT),
        regexp_replace(text, _NUMERIC_TEXT, "$1$2").cast("double"),
    )
