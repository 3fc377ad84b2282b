"""Running totals over arriving text and activity files.

The totals live in Spark's streaming state store (checkpointed with the
query), and every micro-batch logs the keys it changed with their new totals
(see ``sinks.update_log``); the current table is the newest logged value per
key. A restart resumes from the checkpoint without counting a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linecraft.plans.activity import weekday_rollup
from linecraft.plans.words import word_count
from linecraft.sources.records import scan_activity
from linecraft.streaming.sinks import append_parquet, latest, update_log


def start_word_count(lines: DataFrame, path: str, checkpoint: str, trigger=None):
    """Maintain token counts of a stream of lines (``line`` column)."""
    return update_log(word_count(lines), path, ["word"], checkpoint, trigger)


def current_word_count(spark: SparkSession, path: str) -> DataFrame:
    return latest(spark, path, "word string", "n bigint")


def start_weekday_rollup(lines: DataFrame, path: str, quarantine: str, checkpoint: str,
                         trigger=None):
    """Maintain vehicle and trip totals per base and weekday of a stream of lines.

    Two queries share the input: the totals (stateful, update log) and the
    rejected lines (stateless, appended once each to ``quarantine``).
    """
    scan = scan_activity(lines)
    totals = update_log(weekday_rollup(scan.records), path, ["base", "weekday"], f"{checkpoint}/totals",
                        trigger)
    rejects = append_parquet(scan.rejects, quarantine, f"{checkpoint}/rejects", trigger)
    return totals, rejects


def current_weekday_rollup(spark: SparkSession, path: str) -> DataFrame:
    return latest(spark, path, "base string, weekday string", "vehicles bigint, trips bigint")
