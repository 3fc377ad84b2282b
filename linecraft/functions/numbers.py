"""Strict number parsing: text that is not a valid number becomes NULL.

Spark's cast accepts surrounding whitespace, ``inf`` and ``NaN``; the record
formats here do not, so each value is checked against a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer: optional sign and ASCII digits, nothing else (leading zeros allowed).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal: optional surrounding spaces, optional sign, digits with an optional
# fraction, optional exponent.
DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c) -> Column:
    """64-bit integer value of the text, NULL if malformed or out of range."""
    s = _col(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def parse_decimal(c) -> Column:
    """Finite double value of the text, NULL if malformed or not finite."""
    s = _col(c)
    v = F.trim(s).try_cast("double")
    finite = (v != F.lit(float("inf"))) & (v != F.lit(float("-inf")))
    return F.when(s.rlike(DECIMAL_PATTERN) & finite, v)
