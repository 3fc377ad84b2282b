"""Joins and aggregations.

All aggregates here are built-in Spark aggregates, so Spark combines partial
results inside each map task before the shuffle: a key that holds a third of
the rows still leaves each task as a single partial row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def join_inner(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Inner equi-join: m x n rows per key, unmatched rows dropped.

    The strategy is left to the planner: it broadcasts a side only when its
    measured size is below ``spark.sql.autoBroadcastJoinThreshold`` and
    otherwise shuffles both sides, splitting skewed partitions at runtime
    (adaptive skew join).
    """
    return left.join(right, on=on, how="inner")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows; NULL counts as one value."""
    return df.distinct()


def reduce_sum(df: DataFrame, col: str = "v", out: str = "total") -> DataFrame:
    """Global 64-bit sum (NULL when there is no value; overflow raises)."""
    return df.agg(F.sum(F.col(col).cast("bigint")).alias(out))


def aggregate_mean(df: DataFrame, col: str = "v") -> DataFrame:
    """Global sum, count and mean of the non-NULL values in one pass."""
    v = F.col(col).cast("bigint")
    return df.agg(F.sum(v).alias("total"), F.count(v).alias("n"),
                  F.try_divide(F.sum(v), F.count(v)).alias("mean"))


def count_by_key(df: DataFrame, keys, out: str = "n") -> DataFrame:
    """Number of rows per key."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(out))


def sum_by_key(df: DataFrame, keys, measures: Sequence[str]) -> DataFrame:
    """64-bit sums of several measures per simple or composite key."""
    return df.groupBy(*_keys(keys)).agg(
        *[F.sum(F.col(m).cast("bigint")).alias(m) for m in measures])


def mean_by_key(df: DataFrame, keys, col: str, out: str = "avg_rating") -> DataFrame:
    """Unrounded mean per key (a decomposed sum/count aggregate)."""
    return df.groupBy(*_keys(keys)).agg(F.avg(col).alias(out))


def group_values(df: DataFrame, keys, col: str, out: str = "values") -> DataFrame:
    """Each key's values as one ascending list, duplicates kept.

    The shuffle carries one ``(key, value, count)`` row per distinct value
    rather than every row, so a hot key costs no more than its distinct
    values; the list is expanded from the counts after the shuffle.
    """
    k = _keys(keys)
    counted = df.groupBy(*k, col).agg(F.count(F.lit(1)).alias("_c"))
    grouped = counted.groupBy(*k).agg(
        F.sort_array(F.collect_list(F.struct(F.col(col).alias("v"), F.col("_c").alias("c"))))
        .alias("_vc"))
    expanded = F.flatten(F.transform(F.col("_vc"),
                                     lambda x: F.array_repeat(x["v"], x["c"].cast("int"))))
    return grouped.select(*k, expanded.alias(out))
