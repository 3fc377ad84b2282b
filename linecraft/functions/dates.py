"""Month/day/year date parsing and ISO weekdays (weeks start on Monday)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linecraft.functions.numbers import parse_integer

# Three-letter weekday labels in ISO order, Monday (1) to Sunday (7).
WEEKDAY_LABELS = ["MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy_date(c) -> Column:
    """``M/D/Y`` text (padding optional, year as written) to a DATE, else NULL.

    Parts beyond the third are ignored. Every date that a DATE can hold is
    accepted; impossible ones give NULL.
    """
    parts = F.split(_col(c), "/", -1)
    m = parse_integer(F.get(parts, 0))
    d = parse_integer(F.get(parts, 1))
    y = parse_integer(F.get(parts, 2))
    # DATE ends within year 5,881,580 on either side of year 0.
    size = F.when(y.between(-9999999, 9999999), F.abs(y)).cast("string")
    year = F.concat(F.when(y < 0, "-").otherwise(""),
                    F.when(F.length(size) < 4, F.lpad(size, 4, "0")).otherwise(size))
    two = [F.when(p.between(1, 31), F.lpad(p.cast("string"), 2, "0")) for p in (m, d)]
    return F.concat(year, F.lit("-"), two[0], F.lit("-"), two[1]).try_cast("date")


def iso_weekday(c) -> Column:
    """ISO day of week: 1 for Monday through 7 for Sunday."""
    return (F.weekday(_col(c)) + 1).cast("int")


def weekday_label(c) -> Column:
    """``MON`` ... ``SUN`` for a DATE column."""
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return F.element_at(labels, F.weekday(_col(c)) + 1)
