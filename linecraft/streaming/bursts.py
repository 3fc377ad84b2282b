"""Items that suddenly get far more ratings than before.

The stream counts ratings per item and hour. A rating that arrives late corrects its own
hour, and with it every burst that the hour belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.plans.ratings import rating_times
from linecraft.streaming.sinks import latest, update_log


def start_rating_hours(rating_lines: DataFrame, path: str, checkpoint: str, days: int = 30, trigger=None):
    """Maintain the number of ratings per item and hour (since 1970, UTC).

    A rating counts if it was made at most ``days`` before its file arrived, and not after
    it. Files come in the order of their arrival. So an hour gets no more ratings once newer
    ones lie ``days`` ahead of it, and the stream forgets it.
    """
    timed = rating_times(rating_lines, keep=("arrived_at",))
    timely = F.col("rated_at").between(F.col("arrived_at") - F.expr(f"INTERVAL {int(days)} DAYS"), F.col("arrived_at"))
    counts = timed.filter(timely).withWatermark("rated_at", f"{int(days)} days") \
        .groupBy("item_id", F.window("rated_at", "1 hour")).agg(F.count(F.lit(1)).alias("n"))
    hour = F.floor(F.unix_seconds("window.start") / 3600)
    return update_log(counts.select("item_id", hour.alias("hour"), "n"), path, ["item_id", "hour"],
                      checkpoint, trigger)


def current_bursts(spark: SparkSession, path: str, least: int = 20, hours: int = 24, before: int = 168) -> DataFrame:
    """Windows of ``hours`` with ``least`` ratings or more, and more than in the ``before`` hours ahead of them.

    One row per item and window, of which one starts every hour. An item's row for an hour
    has a fixed size, however many ratings it stands for.
    """
    counts = latest(spark, path, "item_id bigint, hour bigint", "n bigint")
    in_time = Window.partitionBy("item_id").orderBy("hour")
    # A window lies within ``hours`` of each of its ratings, so most hours are in none with enough of them.
    busy = F.sum("n").over(in_time.rangeBetween(1 - hours, hours - 1)) >= least
    needed = F.max("busy").over(in_time.rangeBetween(1 - hours, before + hours - 1))
    starts = F.when(F.col("busy"), F.sequence(F.col("hour") - hours + 1, "hour")).otherwise(F.array("hour"))
    rows = counts.withColumn("busy", busy).withColumn("needed", needed).filter("needed") \
        .select("item_id", F.col("hour").alias("of"), "n", F.explode(starts).alias("hour")) \
        .groupBy("item_id", "hour").agg(F.sum(F.when(F.col("of") == F.col("hour"), F.col("n")).otherwise(0)).alias("count"))
    earlier = F.coalesce(F.sum("count").over(in_time.rangeBetween(-before, -1)), F.lit(0))
    return rows.select("item_id", F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"),
                       F.sum("count").over(in_time.rangeBetween(0, hours - 1)).alias("n"), earlier.alias("before")) \
        .filter((F.col("n") >= least) & (F.col("n") > F.col("before")))
