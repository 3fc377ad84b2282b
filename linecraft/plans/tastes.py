"""Users grouped by the tags of what they rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators.order import sort_by_key
from linecraft.plans.stored import newest_records
from linecraft.plans.tables import load
from linecraft.session import checkpoint_root, fresh_dir
from linecraft.sources.records import scan_catalog, scan_ratings


def tag_profiles(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each user's tags with their share of all tags of the items that the user rated.

    An item's tag counts once for every rating of it. ``catalog`` has one row per item.
    """
    tags = catalog.select("item_id", F.explode(F.array_distinct(F.split("tags", r"\|", -1))).alias("tag")) \
        .filter("tag != ''")
    # Users rarely rate an item twice, so counting before their ratings meet would only take memory.
    # An item has few tags: they are looked up, so that the counts needn't be sorted.
    tasks = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = ratings.filter("user_id IS NOT NULL").repartition(tasks, "user_id", "item_id") \
        .groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n")) \
        .join(tags.hint("shuffle_hash"), "item_id").groupBy("user_id", "tag").agg(F.sum("n").alias("n")).checkpoint()
    totals = counts.groupBy("user_id").agg(F.sum("n").alias("total"))
    return counts.join(totals, "user_id").select("user_id", "tag", (F.col("n") / F.col("total")).alias("share"))


def taste_groups(profiles: DataFrame, path: str, groups: int = 8, tries: int = 6) -> DataFrame:
    """Split users into ``groups`` so that profiles lie close to the mean of their group.

    Of several clusterings from different starts, the one with fewest empty groups and then
    the least distances is taken. The new folder ``path`` gets each group's number of users
    and its ``centre``, the mean share of every tag.
    """
    spark = profiles.sparkSession
    checkpoint_root(spark)
    profiles = profiles.checkpoint()
    numbered = sort_by_key(profiles.select("tag").distinct(), [F.col("tag")], pos="place")
    n_tags = numbered.count()
    if not n_tags:
        return spark.createDataFrame([], "user_id bigint, group_id int")
    vector = F.udf(lambda pairs: Vectors.sparse(n_tags, sorted((p[0], p[1]) for p in pairs)), VectorUDT())
    users = profiles.join(numbered, "tag").groupBy("user_id").agg(
        F.collect_list(F.struct(F.col("place").cast("int"), "share")).alias("pairs")) \
        .select("user_id", vector("pairs").alias("features")).checkpoint()

    models = [KMeans(k=groups, seed=seed, maxIter=50, tol=1e-6).fit(users) for seed in range(tries)]
    best = max(models, key=lambda m: (sum(n > 0 for n in m.summary.clusterSizes), -m.summary.trainingCost))
    placed = best.transform(users).select("user_id", (F.col("prediction") + 1).cast("int").alias("group_id")).checkpoint()

    sizes = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("users"))
    profiles.join(placed, "user_id").groupBy("group_id", "tag").agg(F.sum("share").alias("share")) \
        .join(sizes, "group_id").groupBy("group_id", "users") \
        .agg(F.map_from_entries(F.collect_list(F.struct("tag", F.col("share") / F.col("users")))).alias("centre")) \
        .write.parquet(path)
    return placed


def taste_groups_query(spark: SparkSession, folder: str) -> DataFrame:
    records = scan_catalog(load(spark, folder, "movie_lines"), keep=("file_name", "arrived_at")).records
    ratings = scan_ratings(load(spark, folder, "rating_lines"), with_user=True).records
    return taste_groups(tag_profiles(newest_records(records, "item_id"), ratings), fresh_dir(spark, "taste_groups"))
