"""Lenient reading of numbers held as text.

Raw values arrive as strings. A value is a number when, with surrounding white space
removed, it is a plain decimal or exponent literal. Spark's own string-to-double cast
also accepts ``12d``, hexadecimal floats, ``NaN`` and ``Infinity``, so the text is
checked against a pattern before it is cast. Everything else reads as null, which
keeps the expressions safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.text import strip_whitespace

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def is_number(col: Column) -> Column:
    """True when the stripped text reads as a decimal or exponent number; null input gives false."""
    return F.coalesce(strip_whitespace(col).rlike(NUMBER_PATTERN), F.lit(False))


def parse_double(col: Column) -> Column:
    """The stripped text as a double, or null when it is not a number."""
    text = strip_whitespace(col)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_int(col: Column) -> Column:
    """The number truncated toward zero as a 32-bit integer; null when junk or out of range.

    ``'4.0'`` gives 4, ``'1e3'`` gives 1000, ``'-3.7'`` gives -3 and ``'3000000000'``
    gives null rather than wrapping around.
    """
    return parse_double(col).try_cast("int")


def number_between(col: Column, low: float, high: float) -> Column:
    """The value reads as a number within inclusive bounds, without truncation."""
    return F.coalesce(parse_double(col).between(F.lit(low), F.lit(high)), F.lit(False))


def number_at_least(col: Column, low: float) -> Column:
    """The value reads as a number greater than or equal to ``low``."""
    return F.coalesce(parse_double(col) >= F.lit(low), F.lit(False))
