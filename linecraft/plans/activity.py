"""Jobs over daily activity records (vehicles and trips per base and day)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions.dates import iso_weekday, parse_mdy_date, weekday_label
from linecraft.functions.text import leading_fields, strip_cr
from linecraft.functions.tuples import format_tuple
from linecraft.operators.keyed import sum_by_key
from linecraft.operators.order import top_k
from linecraft.operators.user import udaf_reduce
from linecraft.plans.record_sql import TRIPS_SQL
from linecraft.plans.tables import load
from linecraft.sources.records import load_to_new_folder, scan_activity, set_aside
from linecraft.sources.sinks import write_tuple_text
from linecraft.sources.text import read_text_lines


def weekday_rollup(activity: DataFrame) -> DataFrame:
    """Total vehicles and trips per base and ISO weekday label (no subtotals)."""
    labelled = activity.select("base", weekday_label("day").alias("weekday"),
                               "vehicles", "trips")
    return sum_by_key(labelled, ["base", "weekday"], ["vehicles", "trips"])


def top_bases(activity: DataFrame, k: int = 10) -> DataFrame:
    """The k bases with the most trips, ties by ascending base."""
    totals = sum_by_key(activity, ["base"], ["trips"])
    return top_k(totals, [F.col("trips").desc(), F.col("base").asc()], k) \
        .select("rank", "base", "trips")


def activity_weekdays(activity: DataFrame) -> DataFrame:
    """Each distinct day with its ISO weekday number and label."""
    days = activity.select("day").distinct()
    return days.select("day", iso_weekday("day").alias("iso_dow"),
                       weekday_label("day").alias("weekday"))


def activity_tuples(activity: DataFrame) -> DataFrame:
    """Each record as ``(base/WEEKDAY,vehicles/trips)`` tuple text."""
    return activity.select(format_tuple(["base", weekday_label("day")],
                                        ["vehicles", "trips"]).alias("line"))


def date_texts(lines: DataFrame) -> DataFrame:
    """Each distinct date field text with its parsed date (NULL if not a date)."""
    enough, fields = leading_fields(strip_cr(F.col("line")), ",", 2)
    raw = (lines.select(enough.alias("ok"), fields[1].alias("raw")).filter("ok")
           .select("raw").distinct())
    return raw.select("raw", parse_mdy_date("raw").alias("day"))


def unusual_days(activity: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Days on which a base made far more or fewer trips than it usually does on that weekday.

    The usual number is the mean over the base's days of the same weekday; a day is
    returned if it lies more than ``deviations`` population standard deviations away.
    """
    daily = sum_by_key(activity, ["base", "day"], ["trips"])
    weekday = Window.partitionBy("base", iso_weekday("day"))
    return (daily.select("base", "day", "trips", F.avg("trips").over(weekday).alias("expected"),
                         F.stddev_pop("trips").over(weekday).alias("spread"))
            .filter(F.abs(F.col("trips") - F.col("expected")) > deviations * F.col("spread"))
            .select("base", "day", "trips", "expected",
                    F.try_divide(F.col("trips") - F.col("expected"), "spread").alias("deviation")))


def unusual_days_query(spark: SparkSession, folder: str) -> DataFrame:
    return unusual_days(scan_activity(load(spark, folder, "trip_lines")).records)


UNUSUAL_DAYS_SQL = f"""WITH {TRIPS_SQL},
daily AS (SELECT base, day, sum(trips)::BIGINT AS trips FROM trips GROUP BY base, day),
usual AS (SELECT base, isodow(day) AS weekday, avg(trips) AS m, stddev_pop(trips) AS s
          FROM daily GROUP BY ALL)
SELECT d.base, day, trips, m AS expected, (trips - m) / s AS deviation
FROM daily d JOIN usual u ON d.base = u.base AND isodow(d.day) = u.weekday
WHERE abs(trips - m) > 3 * s"""


def repeated_reports(activity: DataFrame) -> DataFrame:
    """``(base, day)`` pairs reported by more than one valid record, with their count."""
    return (activity.groupBy("base", "day").agg(F.count(F.lit(1)).alias("reports"))
            .filter(F.col("reports") > 1))


def trips_by_user_sum(activity: DataFrame) -> DataFrame:
    """Trips per base folded with a user-written reducer (64-bit addition)."""
    return udaf_reduce(activity.select("base", "trips"), "trips", lambda a, b: a + b,
                       keys=["base"])


def run_weekday_rollup(spark: SparkSession, input_path: str, output_path: str,
                       quarantine: str | None = None) -> None:
    """Read activity text, total per base and weekday, write ``(base/DAY,v/t)`` lines.

    Invalid lines go to the new folder ``quarantine`` if it is given. Fails, leaving it unchanged, if ``output_path`` exists.
    """
    scan = scan_activity(read_text_lines(spark, input_path))
    set_aside(scan, quarantine)
    write_tuple_text(weekday_rollup(scan.records), ["base", "weekday"], ["vehicles", "trips"],
                     output_path)


# --- queries over the stored line tables ------------------------------------

def _activity(spark, folder):
    return scan_activity(load(spark, folder, "trip_lines")).records


def scan_activity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load all lines: valid ones as a typed table, which is returned, the others as quarantine."""
    return load_to_new_folder(scan_activity(load(spark, folder, "trip_lines")), "scan_activity")


def parse_date_query(spark: SparkSession, folder: str) -> DataFrame:
    return date_texts(load(spark, folder, "trip_lines"))


def weekday_query(spark: SparkSession, folder: str) -> DataFrame:
    return activity_weekdays(_activity(spark, folder))


def format_tuple_query(spark: SparkSession, folder: str) -> DataFrame:
    return activity_tuples(_activity(spark, folder))


def sum_by_key_query(spark: SparkSession, folder: str) -> DataFrame:
    return sum_by_key(_activity(spark, folder), ["base", "day"], ["vehicles", "trips"])


def weekday_rollup_query(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_rollup(_activity(spark, folder))


def top_bases_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_bases(_activity(spark, folder), 10)


def repeated_reports_query(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_reports(_activity(spark, folder))


def user_reduce_query(spark: SparkSession, folder: str) -> DataFrame:
    return trips_by_user_sum(_activity(spark, folder))


# --- the same results stated in DuckDB SQL, for tests -----------------------

_WD = "upper(strftime(day, '%a'))"

SCAN_ACTIVITY_SQL = f"WITH {TRIPS_SQL}\nSELECT base, day, vehicles, trips FROM trips"

PARSE_DATE_SQL = f"""WITH {TRIPS_SQL}
SELECT DISTINCT fields[2] AS raw, day FROM trips_parsed WHERE len(fields) >= 2"""

WEEKDAY_SQL = f"""WITH {TRIPS_SQL}
SELECT DISTINCT day, isodow(day)::INTEGER AS iso_dow, {_WD} AS weekday FROM trips"""

FORMAT_TUPLE_SQL = f"""WITH {TRIPS_SQL}
SELECT '(' || base || '/' || {_WD} || ',' || vehicles || '/' || trips || ')' AS line FROM trips"""

SUM_BY_KEY_SQL = f"""WITH {TRIPS_SQL}
SELECT base, day, sum(vehicles)::BIGINT AS vehicles, sum(trips)::BIGINT AS trips
FROM trips GROUP BY base, day"""

WEEKDAY_ROLLUP_SQL = f"""WITH {TRIPS_SQL}
SELECT base, {_WD} AS weekday, sum(vehicles)::BIGINT AS vehicles, sum(trips)::BIGINT AS trips
FROM trips GROUP BY 1, 2"""

TOP_BASES_SQL = f"""WITH {TRIPS_SQL}
SELECT row_number() OVER (ORDER BY trips DESC, base)::INTEGER AS rank, base, trips
FROM (SELECT base, sum(trips)::BIGINT AS trips FROM trips GROUP BY base)
ORDER BY trips DESC, base LIMIT 10"""

USER_REDUCE_SQL = f"""WITH {TRIPS_SQL}
SELECT base, sum(trips)::BIGINT AS trips FROM trips GROUP BY base"""

REPEATED_REPORTS_SQL = f"""WITH {TRIPS_SQL}
SELECT base, day, count(*) AS reports FROM trips GROUP BY base, day HAVING count(*) > 1"""
