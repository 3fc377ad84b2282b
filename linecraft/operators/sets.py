"""Set operations on whole rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Bag union, duplicates kept."""
    return left.unionByName(right)


def union_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Set union (NULL appears once)."""
    return left.unionByName(right).distinct()


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present on both sides; NULL matches NULL.

    Duplicates go before the rows meet, so a frequent row costs one per task.
    """
    return left.distinct().intersect(right.distinct())


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows with no equal row on the right, left duplicates kept.

    Neither ``EXCEPT`` nor ``EXCEPT ALL``: every left row matching any right row
    goes, the rest keep their multiplicity. The right side is reduced to its
    distinct rows (combined before the shuffle) and joined with a null-safe
    anti join on every column.
    """
    probe = right.distinct()
    cond = reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(probe[c]) for c in left.columns])
    return left.join(probe, cond, "left_anti")
