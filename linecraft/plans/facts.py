"""Ratings enriched with the catalog: one typed row per rating, and samples per tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.plans.ratings import rating_time_sql, rating_times
from linecraft.plans.record_sql import RATINGS_SQL
from linecraft.plans.stored import CATALOG_HISTORY_SQL, catalog_versions, newest_records
from linecraft.plans.tables import load
from linecraft.session import checkpoint_root, fresh_dir
from linecraft.sources.records import scan_catalog


def rating_facts(ratings: DataFrame, versions: DataFrame) -> DataFrame:
    """Each rating with the title and tags that its item had when it was made.

    ``versions`` says from when to when (exclusively, null: for good) each version of an
    item was in force. An item's spans don't overlap, so a rating meets one at most; one
    without a time, without an item or from before the first version has null title and tags.
    """
    spans = versions.select(F.col("item_id").alias("of_item"), "title", "tags", "valid_from", "valid_to")
    in_force = (F.col("valid_from") <= F.col("rated_at")) \
        & (F.col("valid_to").isNull() | (F.col("rated_at") < F.col("valid_to")))
    return ratings.join(spans, (F.col("item_id") == F.col("of_item")) & in_force, "left") \
        .select("user_id", "item_id", "rating", "rated_at", "title", "tags")


def write_rating_facts(catalog_lines: DataFrame, rating_lines: DataFrame, path: str) -> None:
    """Write the facts of all valid ratings to the new table ``path``."""
    records = scan_catalog(catalog_lines, keep=("file_name", "arrived_at")).records
    versions = catalog_versions(newest_records(records, "item_id", "arrived_at"))
    rating_facts(rating_times(rating_lines, keep=()), versions).write.mode("errorifexists").parquet(path)


def rating_facts_query(spark: SparkSession, folder: str) -> DataFrame:
    place = fresh_dir(spark, "rating_facts")
    write_rating_facts(load(spark, folder, "movie_lines"), load(spark, folder, "rating_lines"), place)
    return spark.read.parquet(place)


def tag_rating_sample(catalog: DataFrame, ratings: DataFrame, size: int = 100, seed: int = 7) -> DataFrame:
    """``size`` ratings of each tag, drawn without replacement, or all if it has fewer.

    ``catalog`` has one row per item (``item_id, tags``), ``ratings`` any number of equal
    rows. Each rating gets a number from a hash of its values, the seed and, for equal rows,
    its place among them. A tag's smallest numbers are the sample, so it doesn't depend on
    the order or the files of the input.

    The numbers are spread evenly, so a tag's number of ratings tells below which number
    its smallest ones lie. Only those are sorted; the bound rises until every tag has enough.
    """
    checkpoint_root(ratings.sparkSession)
    columns = ratings.columns
    # Few rows are equal, so counting them before they meet would only take memory.
    tasks = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    equal = ratings.repartition(tasks, *columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    single = equal.select("item_id", "rating", F.xxhash64(*columns).alias("row"),
                          F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    tags = catalog.select("item_id", F.explode(F.array_distinct(F.split("tags", r"\|", -1))).alias("tag")) \
        .filter("tag != ''").checkpoint()
    totals = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).join(tags, "item_id") \
        .groupBy("tag").agg(F.sum("n").alias("total")).checkpoint()
    draw = F.xxhash64(F.lit(seed), "tag", "row", "copy")
    # An item has few tags: they are looked up, so that the ratings needn't be sorted.
    drawn = single.join(tags.join(totals, "tag").checkpoint().hint("shuffle_hash"), "item_id") \
        .select("tag", "item_id", "rating", "total", draw.alias("draw"))
    expected = 4 * size + 50
    while True:
        # From 0 for the smallest number to 1 for the largest.
        smallest = drawn.filter((F.col("draw") / 2.0**64 + 0.5) * F.col("total") <= expected).checkpoint()
        found = smallest.groupBy("tag").agg(F.count(F.lit(1)).alias("found"))
        if totals.join(found, "tag", "left").filter(F.coalesce("found", F.lit(0)) < F.least("total", F.lit(size))).isEmpty():
            break
        expected *= 8
    rank = F.row_number().over(Window.partitionBy("tag").orderBy("draw", "item_id", "rating"))
    return smallest.withColumn("rank", rank).filter(F.col("rank") <= size).select("tag", "item_id", "rating", "total")


def tag_rating_sample_query(spark: SparkSession, folder: str) -> DataFrame:
    records = scan_catalog(load(spark, folder, "movie_lines"), keep=("file_name", "arrived_at")).records
    ratings = rating_times(load(spark, folder, "rating_lines"), keep=())
    return tag_rating_sample(newest_records(records, "item_id").select("item_id", "tags"),
                             ratings.select("item_id", "rating", "user_id", "rated_at"))


RATING_FACTS_SQL = f"""WITH {RATINGS_SQL},
timed AS (SELECT user_id, item_id, rating, timezone('UTC', {rating_time_sql()}) AS rated_at FROM ratings),
versions AS ({CATALOG_HISTORY_SQL})
SELECT user_id, r.item_id, rating, rated_at, title, tags
FROM timed r LEFT JOIN versions v ON r.item_id = v.item_id AND valid_from <= rated_at
                                  AND (valid_to IS NULL OR rated_at < valid_to)"""

# Number of ratings per tag, of which the sample is drawn.
TAG_TOTALS_SQL = f"""WITH {RATINGS_SQL},
tags AS (SELECT DISTINCT item_id, unnest(string_split(tags, '|')) AS tag
         FROM ({CATALOG_HISTORY_SQL}) WHERE valid_to IS NULL)
SELECT tag, count(*) AS total FROM tags JOIN ratings USING (item_id) WHERE tag <> '' GROUP BY tag"""
