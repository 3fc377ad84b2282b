"""Approximate aggregates with stated error bounds.

All are mergeable Spark aggregates (HyperLogLog++ and Greenwald-Khanna
summaries), so each task sends one small summary per key to the shuffle no
matter how skewed the key is.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, keys=(), rsd: float = 0.01,
                    out: str = "distinct") -> DataFrame:
    """Estimated distinct count of ``col`` (per key when keys are given).

    ``rsd`` is the relative standard deviation of the HyperLogLog++ estimate;
    small cardinalities are counted almost exactly (sparse encoding).
    """
    agg = F.approx_count_distinct(col, rsd).cast("bigint").alias(out)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def approx_median(df: DataFrame, keys, col: str, accuracy: int = 1000,
                  out: str = "median") -> DataFrame:
    """Approximate lower median, the value of rank ``ceil(n/2)``, per key.

    The rank error is at most ``n / accuracy``; groups smaller than
    ``accuracy`` get the exact value.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.percentile_approx(col, 0.5, accuracy).alias(out))


def heavy_hitters(counts: DataFrame, key: str, n: str = "n",
                  support: float = 0.01) -> DataFrame:
    """Keys whose count is at least ``support`` times the total count.

    ``counts`` holds one row per key (an already combined aggregate); the
    total is a scalar subquery over it, so no row leaves the executors.
    """
    total = counts.select(F.sum(n)).scalar()
    # Decimal arithmetic keeps the threshold exact (0.01 is not a binary fraction).
    threshold = F.lit(Decimal(str(support))) * total.cast("decimal(38,0)")
    return counts.filter(F.col(n).cast("decimal(38,0)") >= threshold).select(key, n)
