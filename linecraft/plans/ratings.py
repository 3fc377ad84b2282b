"""Jobs over the movie catalog and its ratings.

Every job that pairs catalog records with ratings first reduces the ratings
to one ``(item_id, sum, count)`` row per item. Pairing a record with all of
an item's ratings and then averaging per title equals joining the record
with that item's totals, so the join never sees the raw ratings: the hot
item, a tenth of all ratings, arrives as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions.numbers import parse_decimal, parse_integer
from linecraft.functions.text import leading_fields, split_fields, strip_cr
from linecraft.operators.keyed import group_values, join_inner, mean_by_key
from linecraft.operators.order import top_k
from linecraft.operators.rows import filter_contains, key_by, map_values
from linecraft.operators.sketches import approx_median
from linecraft.operators.user import udaf_aggregate
from linecraft.plans.record_sql import CATALOG_SQL, RATINGS_SQL, RECORD_TAGS_SQL
from linecraft.plans.tables import load
from linecraft.sources.records import (
    classify_ratings, load_to_new_folder, scan_catalog, scan_ratings, set_aside,
)
from linecraft.sources.text import read_text_lines


def item_totals(ratings: DataFrame) -> DataFrame:
    """One row per rated item: ``item_id, rating_sum, rating_count``."""
    return ratings.groupBy("item_id").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count"))


def record_tags(catalog: DataFrame) -> DataFrame:
    """Each record's distinct non-empty tags: ``item_id, title, tag``."""
    tags = F.array_distinct(split_fields(F.col("tags"), "|"))
    return (catalog.select("item_id", "title", F.explode(tags).alias("tag"))
            .filter(F.col("tag") != ""))


def _title_order():
    return [F.col("avg_rating").desc(), F.col("title").asc()]


def top_rated(catalog: DataFrame, ratings: DataFrame, tag: str = "Fantasy",
              k: int = 10) -> DataFrame:
    """The k titles with the highest mean rating among records whose tags contain ``tag``.

    Records sharing a title pool their ratings; ties go to the smaller title.
    """
    matched = filter_contains(catalog, "tags", tag).select("item_id", "title")
    pooled = (join_inner(matched, item_totals(ratings), "item_id")
              .groupBy("title")
              .agg((F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating")))
    return top_k(pooled, _title_order(), k).select("rank", "title", "avg_rating")


def top_rated_per_tag(catalog: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """For every tag, the k best titles by mean rating, ranked within the tag.

    The rank filter lets Spark keep only k rows per tag inside each task
    before the shuffle (a partial window group limit), so a tag carried by
    most records still sends at most k rows per task.
    """
    pooled = (join_inner(record_tags(catalog), item_totals(ratings), "item_id")
              .groupBy("tag", "title")
              .agg((F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating")))
    w = Window.partitionBy("tag").orderBy(*_title_order())
    return (pooled.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= max(int(k), 0))
            .select("tag", "rank", "title", "avg_rating"))


def tag_mean_rating(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per tag: number of (record, rating) pairs and their mean rating."""
    return (join_inner(record_tags(catalog), item_totals(ratings), "item_id")
            .groupBy("tag")
            .agg(F.sum("rating_count").alias("n"),
                 (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating")))


def movies_without_ratings(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct ``(item_id, title)`` of records whose item has no valid rating."""
    rated = ratings.select("item_id").distinct()
    return catalog.select("item_id", "title").distinct().join(rated, "item_id", "left_anti")


def ratings_unknown_movies(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated items without any catalog record, with their number of ratings."""
    known = catalog.select("item_id").distinct()
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(known, "item_id", "left_anti")


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per item: count, unrounded mean, minimum and maximum rating."""
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user (ratings whose user field is an integer): count and mean."""
    return (ratings.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Number of ratings per numeric rating value."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def approx_rating_median(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate lower median rating per item (rank error below n/accuracy)."""
    return approx_median(ratings, "item_id", "rating", accuracy)


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Estimated number of distinct users per item.

    Each task sends one sketch per item, however many users it has. With 2^14
    registers the standard error is 0.8%, and small counts are exact.
    """
    return ratings.filter(F.col("user_id").isNotNull()).groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14)).alias("raters"))


def mean_of_all_ratings(ratings: DataFrame) -> DataFrame:
    """Total, count and mean of all ratings through a user-written aggregate.

    The accumulator is a ``(total, count)`` pair; the callbacks show the shape
    of any user aggregate (zero, add, merge, finish).
    """
    return udaf_aggregate(
        ratings, "rating", zero=(0.0, 0),
        add=lambda acc, v: (acc[0] + v, acc[1] + 1),
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
        finish=lambda acc: (acc[0], acc[1], acc[0] / acc[1] if acc[1] else None),
        result_schema="total double, n bigint, mean double")


def parse_rating_fields(lines: DataFrame) -> DataFrame:
    """Raw item and rating texts of lines with three or more fields, and their values."""
    enough, fields = leading_fields(strip_cr(F.col("line")), "::", 3)
    split = lines.select(enough.alias("ok"), fields[1].alias("raw_item"),
                         fields[2].alias("raw_rating"))
    return split.filter("ok").select(
        "raw_item", "raw_rating",
        parse_integer(F.col("raw_item")).alias("item_id"),
        parse_decimal(F.col("raw_rating")).alias("rating"))


# --- entry points over text files -------------------------------------------

def run_top_rated(spark: SparkSession, catalog_path: str, ratings_path: str,
                  k: int = 10, tag: str = "Fantasy", quarantine: str | None = None) -> list[str]:
    """Read both text inputs, rank titles and return ``(title,avg_rating)`` lines.

    At most k lines come back to the caller, in rank order. Invalid lines of both
    inputs go to new folders under ``quarantine`` if it is given.
    """
    catalog = scan_catalog(read_text_lines(spark, catalog_path))
    ratings = scan_ratings(read_text_lines(spark, ratings_path))
    if quarantine:
        set_aside(catalog, f"{quarantine}/catalog")
        set_aside(ratings, f"{quarantine}/ratings")
    ranked = top_rated(catalog.records, ratings.records, tag, k)
    lines = ranked.select(
        "rank", F.concat(F.lit("("), F.col("title"), F.lit(","),
                         F.col("avg_rating").cast("string"), F.lit(")")).alias("line"))
    return [r.line for r in lines.orderBy("rank").collect()]


# --- queries over the stored line tables ------------------------------------

def _catalog(spark, folder, keep=()):
    return scan_catalog(load(spark, folder, "movie_lines"), keep=keep).records


def _ratings(spark, folder, with_user=False):
    return scan_ratings(load(spark, folder, "rating_lines"), with_user=with_user).records


def scan_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load all lines: valid ones as a typed table, which is returned, the others as quarantine."""
    return load_to_new_folder(scan_ratings(load(spark, folder, "rating_lines")), "scan_ratings")


def parse_number_query(spark: SparkSession, folder: str) -> DataFrame:
    return parse_rating_fields(load(spark, folder, "rating_lines"))


def join_inner_query(spark: SparkSession, folder: str) -> DataFrame:
    pairs = join_inner(_catalog(spark, folder), _ratings(spark, folder), "item_id")
    return pairs.select("item_id", "title", "rating")


def group_values_query(spark: SparkSession, folder: str) -> DataFrame:
    return group_values(_ratings(spark, folder), "item_id", "rating", out="ratings")


def tag_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalog record's tags turned into their number by ``map_values``."""
    return map_values(key_by(_catalog(spark, folder), "item_id", "tags"),
                      lambda tags: F.size(split_fields(tags, "|")))


def tag_trends_query(spark: SparkSession, folder: str) -> DataFrame:
    return tag_trends(_catalog(spark, folder), load(spark, folder, "rating_lines"))


def mean_by_key_query(spark: SparkSession, folder: str) -> DataFrame:
    return mean_by_key(_ratings(spark, folder), "item_id", "rating")


def item_rating_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    return item_rating_stats(_ratings(spark, folder))


def user_rating_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    return user_rating_stats(_ratings(spark, folder, with_user=True))


def rating_histogram_query(spark: SparkSession, folder: str) -> DataFrame:
    return rating_histogram(_ratings(spark, folder))


def approx_rating_median_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_rating_median(_ratings(spark, folder))


def approx_distinct_raters_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_raters(_ratings(spark, folder, with_user=True))


def mean_of_all_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    return mean_of_all_ratings(_ratings(spark, folder))


def top_rated_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_rated(_catalog(spark, folder), _ratings(spark, folder), "Fantasy", 10)


def top_rated_per_tag_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_rated_per_tag(_catalog(spark, folder), _ratings(spark, folder), 10)


def tag_mean_rating_query(spark: SparkSession, folder: str) -> DataFrame:
    return tag_mean_rating(_catalog(spark, folder), _ratings(spark, folder))


def movies_without_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    return movies_without_ratings(_catalog(spark, folder), _ratings(spark, folder))


def ratings_unknown_movies_query(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_unknown_movies(_catalog(spark, folder), _ratings(spark, folder))


# --- the same results stated in DuckDB SQL, for tests -----------------------

_BOTH = f"WITH {CATALOG_SQL},\n{RATINGS_SQL}"

SCAN_RATINGS_SQL = f"WITH {RATINGS_SQL}\nSELECT item_id, rating FROM ratings"

PARSE_NUMBER_SQL = f"""WITH {RATINGS_SQL}
SELECT fields[2] AS raw_item, fields[3] AS raw_rating, item_id, rating
FROM ratings_parsed WHERE len(fields) >= 3"""

JOIN_INNER_SQL = f"""{_BOTH}
SELECT c.item_id, c.title, r.rating FROM catalog c JOIN ratings r USING (item_id)"""

GROUP_VALUES_SQL = f"""WITH {RATINGS_SQL}
SELECT item_id, list(rating ORDER BY rating) AS ratings FROM ratings GROUP BY item_id"""

TAG_COUNTS_SQL = f"""WITH {CATALOG_SQL}
SELECT item_id AS key,
       CASE WHEN tags <> '' AND rtrim(tags, '|') = '' THEN 0
            ELSE len(string_split(rtrim(tags, '|'), '|')) END::INTEGER AS value
FROM catalog"""

MEAN_BY_KEY_SQL = f"""WITH {RATINGS_SQL}
SELECT item_id, avg(rating) AS avg_rating FROM ratings GROUP BY item_id"""

ITEM_RATING_STATS_SQL = f"""WITH {RATINGS_SQL}
SELECT item_id, count(*) AS n, avg(rating) AS avg_rating, min(rating) AS min_rating,
       max(rating) AS max_rating
FROM ratings GROUP BY item_id"""

USER_RATING_STATS_SQL = f"""WITH {RATINGS_SQL}
SELECT user_id, count(*) AS n, avg(rating) AS avg_rating
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id"""

RATING_HISTOGRAM_SQL = f"""WITH {RATINGS_SQL}
SELECT rating, count(*) AS n FROM ratings GROUP BY rating"""

EXACT_RATING_MEDIAN_SQL = f"""WITH {RATINGS_SQL}
SELECT item_id, quantile_disc(rating, 0.5) AS median FROM ratings GROUP BY item_id"""

EXACT_DISTINCT_RATERS_SQL = f"""WITH {RATINGS_SQL}
SELECT item_id, count(DISTINCT user_id) AS raters
FROM ratings WHERE user_id IS NOT NULL GROUP BY item_id"""

MEAN_OF_ALL_RATINGS_SQL = f"""WITH {RATINGS_SQL}
SELECT coalesce(sum(rating), 0.0) AS total, count(rating) AS n, avg(rating) AS mean
FROM ratings"""

TOP_RATED_SQL = f"""{_BOTH}
SELECT row_number() OVER (ORDER BY avg_rating DESC, title)::INTEGER AS rank, title, avg_rating
FROM (SELECT c.title, avg(r.rating) AS avg_rating
      FROM catalog c JOIN ratings r USING (item_id)
      WHERE contains(c.tags, 'Fantasy') GROUP BY c.title)
ORDER BY avg_rating DESC, title LIMIT 10"""

TOP_RATED_PER_TAG_SQL = f"""{_BOTH},
{RECORD_TAGS_SQL}
SELECT tag, rank, title, avg_rating FROM (
  SELECT tag, title, avg_rating,
         row_number() OVER (PARTITION BY tag ORDER BY avg_rating DESC, title)::INTEGER AS rank
  FROM (SELECT t.tag, t.title, avg(r.rating) AS avg_rating
        FROM record_tags t JOIN ratings r USING (item_id) GROUP BY t.tag, t.title))
WHERE rank <= 10"""

TAG_MEAN_RATING_SQL = f"""{_BOTH},
{RECORD_TAGS_SQL}
SELECT t.tag, count(*) AS n, avg(r.rating) AS avg_rating
FROM record_tags t JOIN ratings r USING (item_id) GROUP BY t.tag"""

MOVIES_WITHOUT_RATINGS_SQL = f"""{_BOTH}
SELECT DISTINCT item_id, title FROM catalog
WHERE item_id NOT IN (SELECT item_id FROM ratings)"""

RATINGS_UNKNOWN_MOVIES_SQL = f"""{_BOTH}
SELECT item_id, count(*) AS n FROM ratings
WHERE item_id NOT IN (SELECT item_id FROM catalog) GROUP BY item_id"""


# --- rating activity over time ----------------------------------------------

def rating_times(lines: DataFrame, keep=("file_name", "arrived_at")) -> DataFrame:
    """Valid ratings with the time field (field 3, epoch seconds) as a timestamp.

    Columns: ``keep``, ``user_id``, ``item_id``, ``rating``, ``rated_at`` and
    ``rated_day`` (the UTC calendar day). Lines whose time field is missing or
    not an integer keep a NULL time.
    """
    annotated = classify_ratings(lines, keep=tuple(keep))
    enough, fields = leading_fields(strip_cr(F.col("line")), "::", 4)
    seconds = F.when(enough, parse_integer(fields[3]))
    # What a TIMESTAMP can hold, as 64-bit microseconds.
    seconds = F.when(seconds.between(-9223372036854, 9223372036854), seconds)
    # The UTC calendar day comes from whole days since the epoch, so it does not
    # depend on the session time zone.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))
    with_time = annotated.select(*keep, "user_id", "item_id", "rating", "valid",
                                 F.timestamp_seconds(seconds).alias("rated_at"),
                                 day.alias("rated_day"))
    packed = F.inline(F.array(F.struct(*[F.col(c) for c in with_time.columns])))
    return with_time.select(packed).filter("valid").drop("valid")


def ratings_by_month(lines: DataFrame) -> DataFrame:
    """Number and mean of valid ratings per calendar month (UTC) of the rating time."""
    timed = rating_times(lines).filter(F.col("rated_at").isNotNull())
    month = F.trunc(F.col("rated_day"), "month").alias("month")
    return timed.groupBy(month).agg(F.count(F.lit(1)).alias("n"),
                                    F.avg("rating").alias("avg_rating"))


def tag_trends(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Number and mean of ratings per tag and calendar month (UTC) of the rating time.

    A rating counts once for every catalog record of its item that carries the tag;
    a tag repeated inside one record counts once. Ratings are totalled per item and
    month before the tags are joined.
    """
    monthly = rating_times(lines, keep=()).filter(F.col("rated_at").isNotNull()) \
        .groupBy("item_id", F.trunc("rated_day", "month").alias("month")) \
        .agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("ratings"))
    tags = F.array_distinct(F.split("tags", r"\|", -1))
    carried = catalog.select("item_id", F.explode(tags).alias("tag")).filter("tag != ''") \
        .groupBy("item_id", "tag").agg(F.count(F.lit(1)).alias("records"))
    n = F.sum(F.col("ratings") * F.col("records"))
    return monthly.join(carried, "item_id").groupBy("tag", "month").agg(
        n.alias("n"), (F.sum(F.col("total") * F.col("records")) / n).alias("avg_rating"))


def late_ratings(lines: DataFrame, days: int = 30) -> DataFrame:
    """Per ratings file: valid ratings, and those made more than ``days`` before arrival."""
    timed = rating_times(lines)
    late = F.col("rated_at") < F.col("arrived_at") - F.expr(f"INTERVAL {int(days)} DAYS")
    return timed.drop("rated_day").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count(F.when(late, 1)).alias("late"))


def rating_changes(lines: DataFrame) -> DataFrame:
    """Users who rated one item more than once: first and last rating by rating time.

    Ratings need an integer user and a valid time; equal times are ordered by
    rating value, so the answer does not depend on input order.
    """
    timed = rating_times(lines, keep=()).filter(
        F.col("user_id").isNotNull() & F.col("rated_at").isNotNull())
    return (timed.groupBy("user_id", "item_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min(F.struct("rated_at", "rating")).alias("_first"),
                 F.max(F.struct("rated_at", "rating")).alias("_last"))
            .filter(F.col("n") > 1)
            .select("user_id", "item_id", "n", F.col("_first.rating").alias("first_rating"),
                    F.col("_last.rating").alias("last_rating")))


def rating_changes_query(spark: SparkSession, folder: str) -> DataFrame:
    return rating_changes(load(spark, folder, "rating_lines"))


def ratings_by_month_query(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_by_month(load(spark, folder, "rating_lines"))


def late_ratings_query(spark: SparkSession, folder: str) -> DataFrame:
    return late_ratings(load(spark, folder, "rating_lines"))


def rating_time_sql() -> str:
    secs = "TRY_CAST(fields[4] AS BIGINT)"
    return ("CASE WHEN len(fields) >= 4 AND regexp_full_match(fields[4], '[+-]?[0-9]+') "
            f"AND {secs} BETWEEN -62135596800 AND 253402300799 "
            f"THEN to_timestamp({secs}) END")


RATINGS_BY_MONTH_SQL = f"""WITH {RATINGS_SQL},
timed AS (SELECT rating, {rating_time_sql()} AS rated_at FROM ratings)
SELECT CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month,
       count(*) AS n, avg(rating) AS avg_rating
FROM timed WHERE rated_at IS NOT NULL GROUP BY 1"""

LATE_RATINGS_SQL = f"""WITH {RATINGS_SQL},
timed AS (SELECT r.file_name, {rating_time_sql()} AS rated_at, l.arrived_at
          FROM ratings r JOIN (SELECT DISTINCT file_name, arrived_at FROM rating_lines) l
          USING (file_name))
SELECT file_name, count(*) AS ratings,
       count(*) FILTER (WHERE rated_at < arrived_at - INTERVAL 30 DAY) AS late
FROM timed GROUP BY file_name"""

RATING_CHANGES_SQL = f"""WITH {RATINGS_SQL},
timed AS (SELECT user_id, item_id, rating, {rating_time_sql()} AS rated_at FROM ratings
          WHERE user_id IS NOT NULL)
SELECT user_id, item_id, count(*) AS n,
       min({{'t': rated_at, 'r': rating}}).r AS first_rating,
       max({{'t': rated_at, 'r': rating}}).r AS last_rating
FROM timed WHERE rated_at IS NOT NULL GROUP BY user_id, item_id HAVING count(*) > 1"""
