"""Row-level operators: maps, filters and row expansion (no shuffle)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.functions.text import split_fields, strip_cr, tokens


def map_add(df: DataFrame, col: str = "v", by: int = 1) -> DataFrame:
    """Add ``by`` to ``col`` as a 64-bit integer; NULL stays NULL."""
    return df.withColumn(col, (F.col(col) + F.lit(by)).cast("bigint"))


def filter_not_equal(df: DataFrame, col: str = "v", value=1) -> DataFrame:
    """Keep rows whose ``col`` is not NULL and differs from ``value``."""
    return df.filter(F.col(col).isNotNull() & (F.col(col) != F.lit(value)))


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Keep rows whose ``col`` contains ``needle``, case-sensitively.

    Expressed as ``contains`` so the predicate can reach a columnar scan.
    """
    return df.filter(F.col(col).contains(needle))


def flatmap_range(df: DataFrame, col: str = "v", upper: int = 3, out: str = "n") -> DataFrame:
    """One row per integer from ``col`` up to ``upper`` inclusive.

    Values above ``upper`` (and NULL) give no rows: ``sequence`` would count
    down, so the range is only built when it ascends.
    """
    v = F.col(col)
    seq = F.when(v <= F.lit(upper), F.sequence(v, F.lit(upper).cast("bigint")))
    return df.select("*", F.explode(seq).alias(out))


def flatmap_tokens(df: DataFrame, col: str = "line", out: str = "word") -> DataFrame:
    """One row per space-separated token of each line (after one CR is dropped)."""
    return df.select(F.explode(tokens(strip_cr(F.col(col)))).alias(out))


def flatmap_tags(df: DataFrame, col: str = "tags", sep: str = "|", out: str = "tag",
                 keep: tuple[str, ...] = ("item_id",)) -> DataFrame:
    """One row per ``sep``-separated entry of ``col``; repeats and inner empties kept."""
    return df.select(*keep, F.explode(split_fields(F.col(col), sep)).alias(out))


def key_by(df: DataFrame, key: Column | str, value: Column | str) -> DataFrame:
    """Derive a ``(key, value)`` pair from each row."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return df.select(k.alias("key"), v.alias("value"))


def swap_pair(df: DataFrame) -> DataFrame:
    """Exchange the ``key`` and ``value`` columns."""
    return df.select(F.col("value").alias("key"), F.col("key").alias("value"))


def map_values(df: DataFrame, fn: Callable[[Column], Column]) -> DataFrame:
    """Replace ``value`` by ``fn(value)``, keeping ``key``."""
    return df.withColumn("value", fn(F.col("value")))
