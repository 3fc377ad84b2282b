"""Items that many of the same users rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.plans.record_sql import RATINGS_SQL
from linecraft.plans.tables import load
from linecraft.session import checkpoint_root
from linecraft.sources.records import scan_ratings


def rated_together(ratings: DataFrame, percent: int = 1) -> DataFrame:
    """Ordered pairs of items that at least ``percent`` percent of all users rated both.

    Only items that so many users rated can be in such a pair. There are at most
    ``100 / percent`` times as many of them as a user rates on average, however many
    users and items there are, so the pairs of one user stay bounded; they are counted
    inside each task before they are shuffled.
    """
    checkpoint_root(ratings.sparkSession)
    rated = ratings.filter(F.col("user_id").isNotNull()).select("user_id", "item_id").distinct().checkpoint()
    n_users = rated.agg(F.count_distinct("user_id")).first()[0]

    def enough(column: str):
        return F.col(column) * 100 >= n_users * percent

    popular = rated.groupBy("item_id").agg(F.count(F.lit(1)).alias("raters")).filter(enough("raters")).checkpoint()
    mine = rated.join(popular, "item_id", "left_semi").select("user_id", "item_id")
    pairs = mine.join(mine.toDF("user_id", "other_id"), "user_id").filter("item_id < other_id") \
        .groupBy("item_id", "other_id").agg(F.count(F.lit(1)).alias("users")).filter(enough("users"))
    both = F.array(F.struct("item_id", "other_id"), F.struct(F.col("other_id").alias("item_id"),
                                                             F.col("item_id").alias("other_id")))
    confidence = F.col("users") / F.col("raters")
    return pairs.select("users", F.inline(both)).join(popular, "item_id") \
        .join(popular.toDF("other_id", "other_raters"), "other_id") \
        .select("item_id", "other_id", "users", confidence.alias("confidence"),
                # The product first: both directions of a pair get the same value.
                (F.col("users") * n_users / (F.col("raters") * F.col("other_raters"))).alias("lift"))


def rated_together_query(spark: SparkSession, folder: str) -> DataFrame:
    return rated_together(scan_ratings(load(spark, folder, "rating_lines"), with_user=True).records)


RATED_TOGETHER_SQL = f"""WITH {RATINGS_SQL},
rated AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE user_id IS NOT NULL),
everyone AS (SELECT count(DISTINCT user_id) AS u FROM rated),
popular AS (SELECT item_id, count(*) AS r FROM rated GROUP BY item_id),
pairs AS (SELECT a.item_id, b.item_id AS other_id, count(*) AS users
          FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.item_id <> b.item_id
          WHERE a.item_id IN (SELECT item_id FROM popular, everyone WHERE r * 100 >= u)
            AND b.item_id IN (SELECT item_id FROM popular, everyone WHERE r * 100 >= u)
          GROUP BY ALL)
SELECT p.item_id, other_id, users, users / a.r AS confidence, users / a.r * u / b.r AS lift
FROM pairs p JOIN popular a ON p.item_id = a.item_id JOIN popular b ON other_id = b.item_id, everyone
WHERE users * 100 >= u"""
