"""Loading arriving files: text lines as they are, and ratings into a typed table with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.text import strip_cr
from linecraft.sources.records import classify_ratings
from linecraft.streaming.sinks import append_parquet, for_each_batch, write_batch


def start_text_ingest(lines: DataFrame, table: str, checkpoint: str, trigger=None):
    """Append every arriving line once, with its file and arrival time and without a closing CR."""
    return append_parquet(lines.select("file_name", "arrived_at", strip_cr("line").alias("line")),
                          table, checkpoint, trigger)


def start_ratings_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                         trigger=None):
    """Append valid ratings (file_name, item_id, rating) and invalid lines per batch.

    Each micro-batch is parsed once, kept while both outputs are written, and
    written as its own batch partition of both tables, so a replayed batch
    replaces its earlier output instead of adding to it.
    """
    annotated = classify_ratings(lines, keep=("file_name",))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.filter("valid").select("file_name", "item_id", "rating"),
                        table, batch_id)
            write_batch(batch.filter(~F.col("valid")).select("file_name", "line"),
                        quarantine, batch_id)
        finally:
            batch.unpersist()

    return for_each_batch(annotated, write, checkpoint, trigger)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested ratings; empty if no valid line has arrived."""
    return spark.read.schema("file_name string, item_id bigint, rating double").parquet(table) \
        .select("file_name", "item_id", "rating")
