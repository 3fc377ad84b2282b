"""Input quality: how many lines each record scan sets aside, per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.plans.record_sql import CATALOG_SQL, RATINGS_SQL, TRIPS_SQL
from linecraft.plans.tables import load
from linecraft.sources.records import classify_activity, classify_catalog, classify_ratings


def line_report(annotated: DataFrame, source: str) -> DataFrame:
    """Lines read and lines rejected per file of one classified input."""
    return annotated.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("valid"), 0).otherwise(1)).cast("bigint").alias("invalid"),
    ).select(F.lit(source).alias("source"), "file_name", "lines", "invalid")


def invalid_line_report(catalog_lines: DataFrame, rating_lines: DataFrame,
                        trip_lines: DataFrame) -> DataFrame:
    """Per source table and file: lines read and lines failing that table's rule."""
    return (line_report(classify_catalog(catalog_lines), "movie_lines")
            .unionByName(line_report(classify_ratings(rating_lines), "rating_lines"))
            .unionByName(line_report(classify_activity(trip_lines), "trip_lines")))


def invalid_line_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return invalid_line_report(load(spark, folder, "movie_lines"),
                               load(spark, folder, "rating_lines"),
                               load(spark, folder, "trip_lines"))


INVALID_LINE_REPORT_SQL = f"""WITH {CATALOG_SQL},
{RATINGS_SQL},
{TRIPS_SQL}
SELECT 'movie_lines' AS source, file_name, count(*) AS lines,
       count(*) FILTER (WHERE item_id IS NULL) AS invalid
FROM catalog_parsed GROUP BY file_name
UNION ALL
SELECT 'rating_lines', file_name, count(*), count(*) FILTER (WHERE NOT valid)
FROM ratings_parsed GROUP BY file_name
UNION ALL
SELECT 'trip_lines', file_name, count(*),
       count(*) FILTER (WHERE NOT (len(fields) >= 4 AND day IS NOT NULL
                                   AND vehicles IS NOT NULL AND trips IS NOT NULL)
                           OR fields IS NULL)
FROM trips_parsed GROUP BY file_name"""
