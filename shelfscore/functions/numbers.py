"""Numeric parsing helpers and the rounded mean used by all searches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscore.functions.text import remove, strip

# Star rating range. Search bounds must be within it, but stored ratings may fall outside it.
MIN_RATING = 0
MAX_RATING = 5

# Spark's casts also accept forms such as "4d" and "0x1p2", so validate the text before casting.
_INTEGER_PATTERN = r"(?U)\A\s*+([+-]?[0-9]++)\s*+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INFINITY_PATTERN = r"(?i)\A[+-]?inf(inity)?\z"
_NAN_PATTERN = r"(?i)\A[+-]?nan\z"


def to_int(text: Column | str) -> Column:
    """Parse trimmed text as a 32-bit integer; null unless it is ASCII digits with an optional sign."""
    digits = F.regexp_extract(text, _INTEGER_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def year_value(text: Column | str) -> Column:
    """Parse a year argument as an integer, treating commas and periods as digit separators: ``2.004`` is 2004."""
    return to_int(remove(text, ",."))


def rating_bound(text: Column | str) -> Column:
    """Parse a rating argument as a double, accepting a decimal comma or period; null if it is not numeric.

    Infinities and NaN are parsed so that validation can report them as out of range.
    """
    normalized = strip(F.replace(text, F.lit(","), F.lit(".")))
    is_numeric = normalized.rlike(_DECIMAL_PATTERN) | normalized.rlike(
        _INFINITY_PATTERN
    )
    return F.when(is_numeric, normalized.try_cast("double")).when(
        normalized.rlike(_NAN_PATTERN), float("nan")
    )


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """Return ``total / count``, rounding its exact binary value half-even to two decimal places.

    Spark's ``round`` and ``bround`` use a double's shortest decimal representation instead, and return
    2.68 for 107/40, whose double is just below 2.675. ``format_number`` uses the exact value.
    """
    formatted = F.call_function(
        "format_number", F.try_divide(total, count), F.lit("0.00")
    )
    return formatted.cast("double")


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp a non-null value to the range ``[lower, upper]``."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def decade(year: Column) -> Column:
    """Round a year down to a multiple of ten, so -5 becomes -10."""
    return (year.cast("bigint") - F.pmod(year, F.lit(10))).try_cast("int")
