"""Trips to expect per base and day."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.plans.tables import load
from linecraft.session import checkpoint_root, fresh_dir
from linecraft.sources.records import scan_activity

WEEKS = 4
# A base's own level and weekdays count for more, the more days it has reported: so many
# average days are added to them.
CAUTION = 14


def learn(daily: DataFrame, path: str) -> None:
    """Learn from each base's trips per day and save the model to the new folder ``path``.

    ``bases`` has a base's usual trips a day, its ``level``. ``weekdays`` has what the base
    makes on a weekday compared with that. Both lean on all bases where a base has few days.
    """
    overall = F.lit(daily.agg(F.coalesce(F.avg("trips"), F.lit(0.0))).first()[0])
    daily.groupBy("base").agg(((F.sum("trips") + overall) / (F.count(F.lit(1)) + 1)).alias("level")) \
        .select("base", "level", overall.alias("overall")).write.parquet(f"{path}/bases")
    weekday = F.weekday("day").alias("weekday")
    over = daily.join(daily.sparkSession.read.parquet(f"{path}/bases"), "base") \
        .groupBy("base", weekday).agg(F.sum(F.col("trips") - F.col("level")).alias("over"),
                                      F.sum(F.abs("level")).alias("level"), F.count(F.lit(1)).alias("days"))
    all_bases = over.groupBy("weekday").agg((F.sum("over") / F.greatest(F.sum("level"), F.lit(1.0))).alias("usual"))
    own = F.col("over") + F.col("usual") * CAUTION * F.col("level") / F.col("days")
    over.join(F.broadcast(all_bases), "weekday").select(
        "base", "weekday", "usual", (own / (F.col("days") + CAUTION)).alias("shift")).write.parquet(f"{path}/weekdays")


def expect(days: DataFrame, path: str, overall: float) -> DataFrame:
    """``days`` (base and day) with the trips that a saved model expects; a new base gets ``overall``."""
    spark = days.sparkSession
    weekdays = spark.read.parquet(f"{path}/weekdays")
    usual = weekdays.groupBy("weekday").agg(F.first("usual").alias("usual"))
    level = F.coalesce("level", F.lit(overall))
    return days.withColumn("weekday", F.weekday("day")) \
        .join(spark.read.parquet(f"{path}/bases").select("base", "level"), "base", "left") \
        .join(weekdays.drop("usual"), ["base", "weekday"], "left").join(F.broadcast(usual), "weekday", "left") \
        .select("base", "day", (level + F.coalesce("shift", F.col("usual") * level, F.lit(0.0))).alias("expected"))


def trip_forecast(daily: DataFrame, today: datetime.date, path: str) -> DataFrame:
    """Trips per base and day from four weeks before ``today`` to four weeks after it.

    ``daily`` has one row per base and day with its ``trips``. The past days are a trial: they
    are forecast from the days before them only. The new folder ``path`` gets both models
    and a ``report`` with the trial's mean error beside that of each base's mean.
    """
    spark = daily.sparkSession
    checkpoint_root(spark)
    daily = daily.checkpoint()
    trial = F.lit(today - datetime.timedelta(days=7 * WEEKS - 1))
    bases = daily.select("base").distinct()
    parts = []
    for name, known, first, last in (("trial", F.col("day") < trial, 1 - 7 * WEEKS, 0),
                                     ("current", F.col("day") <= F.lit(today), 1, 7 * WEEKS)):
        past = daily.filter(known)
        learn(past, f"{path}/{name}")
        overall = past.agg(F.coalesce(F.avg("trips"), F.lit(0.0))).first()[0]
        days = F.explode(F.sequence(*[F.lit(today + datetime.timedelta(days=d)) for d in (first, last)]))
        parts.append(expect(bases.select("base", days.alias("day")), f"{path}/{name}", overall))
        if name == "trial":
            mean = past.groupBy("base").agg(F.avg("trips").alias("mean"))
            missing = F.lit(overall)
    actual = daily.filter(F.col("day").between(trial, F.lit(today))).withColumnRenamed("trips", "actual")
    table = parts[0].unionByName(parts[1]).join(actual, ["base", "day"], "left") \
        .select("base", "day", "actual", "expected").checkpoint()
    table.filter("actual IS NOT NULL").join(mean, "base", "left").agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.abs(F.col("actual") - F.col("expected"))).alias("error"),
        F.avg(F.abs(F.col("actual") - F.coalesce("mean", missing))).alias("error_of_mean")) \
        .write.parquet(f"{path}/report")
    return table


def trip_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    lines = load(spark, folder, "trip_lines")
    daily = scan_activity(lines).records.groupBy("base", "day").agg(F.sum("trips").alias("trips"))
    latest = F.floor(F.unix_micros(F.max("arrived_at")) / 86_400_000_000)
    day = F.date_add(F.lit(datetime.date(1970, 1, 1)), latest.cast("int"))
    today = lines.agg(day).first()[0] or datetime.date(1970, 1, 1)
    return trip_forecast(daily, today, fresh_dir(spark, "trip_forecast"))
