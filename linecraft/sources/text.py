"""Text input: one row per line, blank lines included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.text import strip_cr


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every text file under ``path`` as ``(file_name, line)`` rows.

    Lines are split on LF only, so a CR inside a line survives; one trailing CR
    (a CRLF ending) is then removed. A missing final newline is fine. Files are
    split into blocks by Spark, so one large file still reads in parallel.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        strip_cr(F.col("value")).alias("line"),
    )


def stream_text_lines(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Text files arriving under ``path`` as a stream of ``file_name, arrived_at, line``.

    Lines follow the rules of ``read_text_lines``; ``arrived_at`` is the file's
    modification time. ``files_per_batch`` bounds a micro-batch.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        strip_cr(F.col("value")).alias("line"))


def source_collection(spark: SparkSession, values: list, schema) -> DataFrame:
    """Distribute a local list of rows (duplicates kept) under an explicit schema.

    For small parameter tables built on the driver, such as lookup lists.
    """
    return spark.createDataFrame(values, schema)


def text_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Normalise already-loaded lines: drop one trailing CR, keep everything else."""
    return lines.select(strip_cr(F.col(col)).alias("line"))
