"""The most rated items of each day, kept current as rating files arrive.

The stream counts ratings per day and item without a time limit, so a rating that
arrives late still corrects the chart of its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.plans.ratings import rating_times
from linecraft.plans.stored import newest_records
from linecraft.streaming.sinks import latest, update_log


def start_daily_chart(rating_lines: DataFrame, path: str, checkpoint: str, trigger=None):
    """Maintain the number of ratings per day (UTC, of the rating time) and item."""
    timed = rating_times(rating_lines, keep=()).filter(F.col("rated_at").isNotNull())
    counts = timed.groupBy(F.col("rated_day").alias("day"), "item_id").agg(F.count(F.lit(1)).alias("n"))
    return update_log(counts, path, ["day", "item_id"], checkpoint, trigger)


def current_daily_chart(spark: SparkSession, path: str, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most rated items of each day, ties by item id, with their newest catalog title.

    ``catalog`` holds scanned records with ``file_name`` and ``arrived_at``.
    """
    counts = latest(spark, path, "day date, item_id bigint", "n bigint")
    order = Window.partitionBy("day").orderBy(F.col("n").desc(), "item_id")
    chart = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    titles = newest_records(catalog, "item_id").select("item_id", "title")
    return chart.join(titles, "item_id", "left").select("day", "rank", "item_id", "title", "n")
