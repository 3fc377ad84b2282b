"""A continuously maintained top-k of titles by mean rating for one tag.

Two streams feed two stored tables: per-item rating totals (a streaming
aggregation, update log) and the catalog records matching the tag (append).
Ratings and catalog records may arrive in any order; the ranking is computed
from the two tables, which are small next to the raw ratings (one row per
rated item, and the matching records).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators.order import top_k
from linecraft.operators.rows import filter_contains
from linecraft.plans.ratings import item_totals
from linecraft.sources.records import scan_catalog, scan_ratings
from linecraft.streaming.sinks import append_parquet, latest, update_log


def start_top_rated(catalog_lines: DataFrame, rating_lines: DataFrame, totals: str,
                    matches: str, checkpoint: str, tag: str = "Fantasy", trigger=None):
    """Start both feeding queries; returns them as a pair."""
    ratings = scan_ratings(rating_lines).records
    records = filter_contains(scan_catalog(catalog_lines).records, "tags", tag)
    q_totals = update_log(item_totals(ratings), totals, ["item_id"], f"{checkpoint}/totals", trigger)
    q_records = append_parquet(records.select("item_id", "title"), matches,
                               f"{checkpoint}/records", trigger)
    return q_totals, q_records


def current_top_rated(spark: SparkSession, totals: str, matches: str, k: int = 10) -> DataFrame:
    """Rank titles from the stored totals and matching records."""
    per_item = latest(spark, totals, "item_id bigint", "rating_sum double, rating_count bigint")
    records = spark.read.schema("item_id bigint, title string").parquet(matches)
    pooled = (records.join(per_item, "item_id")
              .groupBy("title")
              .agg((F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating")))
    return top_k(pooled, [F.col("avg_rating").desc(), F.col("title").asc()], k) \
        .select("rank", "title", "avg_rating")
