"""Sittings in which a user rated one item after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.plans.ratings import rating_time_sql, rating_times
from linecraft.plans.record_sql import RATINGS_SQL
from linecraft.plans.tables import load
from linecraft.session import checkpoint_root


def rating_sessions(ratings: DataFrame, minutes: int = 30) -> DataFrame:
    """One row per user and session, with its first and last time, ratings and distinct items.

    ``ratings`` has ``user_id, item_id, rated_at``; rows with a null user or time are left
    out. A session ends where more than ``minutes`` pass before the user's next rating.

    Ratings are put in order within each user's days, and only one row a day is put in
    order per user. So a user with very many ratings is spread over many tasks.
    """
    checkpoint_root(ratings.sparkSession)
    timed = ratings.filter("user_id IS NOT NULL AND rated_at IS NOT NULL") \
        .select("user_id", "item_id", F.unix_micros("rated_at").alias("at")) \
        .withColumn("day", F.floor(F.col("at") / 86_400_000_000))
    # Distinct items and times of a day, with the number of ratings at each.
    moments = timed.groupBy("user_id", "day", "at", "item_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    gap = minutes * 60_000_000

    in_day = Window.partitionBy("user_id", "day").orderBy("at")
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    in_life = Window.partitionBy("user_id").orderBy("day")
    earlier = in_life.rowsBetween(Window.unboundedPreceding, -1)

    # The last rating before each day tells whether the day's first one starts a session.
    days = moments.groupBy("user_id", "day").agg(F.max("at").alias("last")) \
        .withColumn("last", F.lag("last").over(in_life))
    previous = F.coalesce(F.max("at").over(before), F.col("last"))
    starts = moments.join(days, ["user_id", "day"]).withColumn(
        "start", F.when(previous.isNull() | (F.col("at") - previous > gap), F.col("at"))).checkpoint()
    # Other ratings belong to the latest start, which may lie on an earlier day.
    open_start = starts.groupBy("user_id", "day").agg(F.max("start").alias("open")) \
        .withColumn("open", F.max("open").over(earlier))
    begun = F.coalesce(F.max("start").over(in_day), F.col("open"))
    sessions = starts.join(open_start, ["user_id", "day"]).withColumn("begun", begun)
    # Items first: a session of very many ratings leaves each task as one row per item.
    return sessions.groupBy("user_id", "begun", "item_id").agg(F.max("at").alias("at"), F.sum("n").alias("n")) \
        .groupBy("user_id", "begun").agg(F.max("at").alias("at"), F.sum("n").alias("n"),
                                         F.count(F.lit(1)).alias("items")) \
        .select("user_id", F.timestamp_micros("begun").alias("started_at"),
                F.timestamp_micros("at").alias("ended_at"), "n", "items")


def rating_sessions_query(spark: SparkSession, folder: str) -> DataFrame:
    return rating_sessions(rating_times(load(spark, folder, "rating_lines"), keep=()))


RATING_SESSIONS_SQL = f"""WITH {RATINGS_SQL},
timed AS (SELECT user_id, item_id, timezone('UTC', {rating_time_sql()}) AS rated_at FROM ratings
          WHERE user_id IS NOT NULL),
marked AS (SELECT *, coalesce(
            rated_at > lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) + INTERVAL 30 MINUTE, true) AS starts
           FROM timed WHERE rated_at IS NOT NULL),
numbered AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY rated_at) AS session FROM marked)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n, count(DISTINCT item_id) AS items
FROM numbered GROUP BY user_id, session"""
