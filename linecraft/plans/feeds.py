"""Loading all record feeds in one run, with one table for everything that was rejected."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.plans.record_sql import CATALOG_SQL, RATINGS_SQL, TRIPS_SQL
from linecraft.plans.tables import load
from linecraft.session import fresh_dir
from linecraft.sources.records import scan_activity, scan_catalog, scan_ratings

SCANS = {"movie_lines": scan_catalog, "rating_lines": scan_ratings, "trip_lines": scan_activity}
KEPT = ("file_name", "arrived_at")


def load_feeds(feeds: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each feed's valid records to ``root/<feed>`` and all other lines to ``root/quarantine``.

    ``feeds`` maps names in ``SCANS`` to lines (``file_name, arrived_at, line``). Every
    line ends in exactly one table. Returns the quarantine table, whose lines are as
    received. Fails, leaving it unchanged, if a table exists.
    """
    rejects = []
    for name, lines in feeds.items():
        scan = SCANS[name](lines, keep=KEPT)
        scan.records.drop(*KEPT).write.mode("errorifexists").parquet(f"{root}/{name}")
        rejects.append(scan.rejects.select(F.lit(name).alias("source"), *KEPT, "line"))
    together = reduce(DataFrame.unionByName, rejects)
    together.write.mode("errorifexists").parquet(f"{root}/quarantine")
    return together.sparkSession.read.schema(together.schema).parquet(f"{root}/quarantine")


def load_feeds_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's catalog, rating and activity lines; returns what was rejected."""
    return load_feeds({name: load(spark, folder, name) for name in SCANS}, fresh_dir(spark, "feeds"))


LOAD_FEEDS_SQL = f"""WITH {CATALOG_SQL},
{RATINGS_SQL},
{TRIPS_SQL}
SELECT 'movie_lines' AS source, file_name, timezone('UTC', arrived_at) AS arrived_at, line
FROM catalog_parsed WHERE item_id IS NULL
UNION ALL
SELECT 'rating_lines', r.file_name, timezone('UTC', f.arrived_at), line
FROM ratings_parsed r JOIN (SELECT DISTINCT file_name, arrived_at FROM rating_lines) f USING (file_name)
WHERE valid IS NOT TRUE
UNION ALL
SELECT 'trip_lines', t.file_name, timezone('UTC', f.arrived_at), line
FROM trips_parsed t JOIN (SELECT DISTINCT file_name, arrived_at FROM trip_lines) f USING (file_name)
WHERE (len(fields) >= 4 AND day IS NOT NULL AND vehicles IS NOT NULL AND trips IS NOT NULL) IS NOT TRUE"""
