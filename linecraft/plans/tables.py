"""Loading the raw line tables that the jobs read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``folder``.

    Only the columns a job selects are read, and filters on stored columns
    are pushed into the scan.
    """
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
