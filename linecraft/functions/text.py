"""Line and field splitting with the semantics of Java's ``String.split``.

Java drops trailing empty fields while Spark's ``split`` keeps them; these
helpers restore the Java behaviour: leading and inner empty fields stay,
trailing ones go, an empty string gives ``[""]`` and a string made only of
separators gives ``[]``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c) -> Column:
    """Remove exactly one trailing carriage return (from CRLF line endings)."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def split_fields(c, sep: str) -> Column:
    """Split on the literal ``sep`` left to right, dropping trailing empty fields."""
    s = _col(c)
    esc = re.escape(sep)
    if len(sep) == 1:
        # Trailing empty fields are exactly the trailing separators.
        body = F.regexp_replace(s, f"{esc}+\\z", "")
        return (F.when(s == "", F.array(F.lit("")))
                .when(body == "", F.array().cast("array<string>"))
                .otherwise(F.split(body, esc, -1)))
    parts = F.split(s, esc, -1)
    # 1-based position, from the end, of the last non-empty field (0: none).
    from_end = F.array_position(F.reverse(F.transform(parts, lambda x: x != "")), True)
    keep = F.when(from_end == 0, F.lit(0)).otherwise(F.size(parts) - from_end + 1)
    return F.when(s == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, keep))


def leading_fields(c, sep: str, k: int) -> tuple[Column, list[Column]]:
    """Whether a line has at least ``k`` fields (Java split), and fields 0..k-1.

    Cheaper than ``split_fields`` when only the first ``k`` fields matter:
    ``split`` with limit ``k`` leaves the unsplit rest in the last slot, and
    the line has ``k`` fields exactly when that rest is not made only of
    separators (those would all be trailing empty fields).
    """
    s = _col(c)
    esc = re.escape(sep)
    parts = F.split(s, esc, k)
    rest = F.get(parts, k - 1)
    enough = (F.size(parts) == k) & ~rest.rlike(f"^(?:{esc})*\\z")
    if k == 1:
        enough = enough | (s == "")  # an empty line is one empty field
    fields = [F.get(parts, i) for i in range(k - 1)] + [F.substring_index(rest, sep, 1)]
    return enough, fields


def tokens(c) -> Column:
    """Space-separated tokens of a line (U+0020 only), Java split semantics.

    With a one-character separator, trailing empty tokens are exactly the
    trailing spaces, so trimming them first avoids a higher-order function:
    an empty line gives ``[""]`` and an all-space line gives ``[]``.
    """
    s = _col(c)
    trimmed = F.rtrim(s)  # rtrim removes U+0020 only; tabs and other spaces stay
    return (F.when(s == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
