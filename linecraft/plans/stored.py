"""Stored tables kept current by merging new input files into them.

A stored table is a folder of versions (``version=1``, ``version=2``, ...). Each
merge reads the newest version, computes the next one and writes it as a new
folder. Spark puts a ``_SUCCESS`` marker there as its last step, and only marked
versions count: readers never see half a version, and what a failed merge leaves
behind is passed over by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.plans.record_sql import CATALOG_SQL
from linecraft.plans.tables import load
from linecraft.plans.words import WORD_COUNT_SQL, word_count
from linecraft.session import fresh_dir
from linecraft.sources.records import scan_catalog

VERSION = "version"


def _versions(spark: SparkSession, store: str) -> dict[int, bool]:
    """Version numbers taken in a store, and whether each is complete (from folder names only)."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(store)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    found = {}
    for entry in files.listStatus(path):
        name = entry.getPath().getName()
        if name.startswith(f"{VERSION}="):
            found[int(name.partition("=")[2])] = files.exists(hadoop.Path(entry.getPath(), "_SUCCESS"))
    return found


def read_version(spark: SparkSession, store: str, schema: T.StructType) -> tuple[DataFrame, int]:
    """The newest version of a stored table (an empty frame if there is none)."""
    version = max((v for v, complete in _versions(spark, store).items() if complete), default=0)
    if version == 0:
        return spark.createDataFrame([], schema), 0
    table = spark.read.schema(schema).parquet(os.path.join(store, f"{VERSION}={version}"))
    return table.select(*[f.name for f in schema.fields]), version


def write_version(df: DataFrame, store: str) -> int:
    """Write the next version. Of two merges at once, the second finds the folder taken and fails."""
    version = max(_versions(df.sparkSession, store), default=0) + 1
    df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true") \
        .parquet(os.path.join(store, f"{VERSION}={version}"))
    return version


# --- word counts --------------------------------------------------------------

WORD_STORE = T.StructType([
    T.StructField("word", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("merged_file", T.StringType()),
])


def merge_word_counts(spark: SparkSession, lines: DataFrame, store: str) -> int:
    """Add the token counts of files not merged before; returns the new version.

    ``lines`` holds ``file_name, line``; every row of a file belongs to the
    same merge. Files already recorded in the store are skipped, so running
    a merge twice changes nothing. Counts and the list of merged files are
    written together, in one version.
    """
    current, version = read_version(spark, store, WORD_STORE)
    merged = current.filter(F.col("merged_file").isNotNull()).select("merged_file")
    new_lines = lines.join(merged, lines.file_name == merged.merged_file, "left_anti")
    new_files = new_lines.select(F.col("file_name").alias("merged_file")).distinct()
    if new_files.isEmpty():
        return version
    counts = (current.filter(F.col("word").isNotNull()).select("word", "n")
              .unionByName(word_count(new_lines))
              .groupBy("word").agg(F.sum("n").alias("n")))
    files = merged.unionByName(new_files)
    table = (counts.select("word", "n", F.lit(None).cast("string").alias("merged_file"))
             .unionByName(files.select(F.lit(None).cast("string").alias("word"),
                                       F.lit(None).cast("bigint").alias("n"),
                                       "merged_file")))
    return write_version(table, store)


def stored_word_counts(spark: SparkSession, store: str) -> DataFrame:
    current, _ = read_version(spark, store, WORD_STORE)
    return current.filter(F.col("word").isNotNull()).select("word", "n")


# --- catalog ------------------------------------------------------------------

CATALOG_STORE = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("tags", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()), T.StructField("merged_file", T.StringType()),
])


def newest_records(records: DataFrame, *by: str) -> DataFrame:
    """For each ``by``, the record with the latest arrival, then the greatest file name, title and tags."""
    best = F.max(F.struct("arrived_at", "file_name", "title", "tags", "item_id")).alias("w")
    return records.groupBy(*by).agg(best).select(
        "w.item_id", "w.title", "w.tags", "w.file_name", "w.arrived_at")


def merge_catalog(spark: SparkSession, lines: DataFrame, store: str, quarantine: str,
                  history: bool = False) -> int:
    """Upsert the valid records of files not merged before; returns the newest version.

    ``lines`` holds ``file_name, arrived_at, line``; every row of a file belongs to
    the same merge. The winner per item is the record with the latest ``arrived_at``,
    then the greatest file name, title and tags (binary order), so files can be
    merged in any order or grouping with the same result. With ``history`` the store
    keeps one record per item and arrival time instead. Invalid lines go, with
    their file name, to the merge's own folder under ``quarantine``.
    """
    current, version = read_version(spark, store, CATALOG_STORE)
    merged = current.filter(F.col("merged_file").isNotNull()).select("merged_file")
    new_lines = lines.join(merged, lines.file_name == merged.merged_file, "left_anti")
    new_files = new_lines.select(F.col("file_name").alias("merged_file")).distinct()
    if new_files.isEmpty():
        return version
    scan = scan_catalog(new_lines, keep=("file_name", "arrived_at"))
    record = ["item_id", "title", "tags", "file_name", "arrived_at"]
    candidates = current.filter(F.col("merged_file").isNull()).select(*record) \
        .unionByName(scan.records.select(*record))
    table = newest_records(candidates, "item_id", *(["arrived_at"] if history else []))
    # Rejects first: a merge that fails after them runs again and replaces them.
    scan.rejects.write.mode("overwrite").parquet(os.path.join(quarantine, f"after={version}"))
    return write_version(
        table.unionByName(merged.unionByName(new_files), allowMissingColumns=True)
        .select(*CATALOG_STORE.fieldNames()), store)


def stored_catalog(spark: SparkSession, store: str) -> DataFrame:
    current, _ = read_version(spark, store, CATALOG_STORE)
    return current.filter(F.col("merged_file").isNull()).drop("merged_file")


def catalog_versions(records: DataFrame) -> DataFrame:
    """Each item's versions with the time they were in force (``valid_to`` is null for the last).

    ``records`` has one row per item and arrival time. A version begins when the title
    or tags differ from the record before.
    """
    in_time = Window.partitionBy("item_id").orderBy("arrived_at")
    content = F.struct("title", "tags")
    changed = F.lag(content).over(in_time).isNull() | (F.lag(content).over(in_time) != content)
    return records.withColumn("changed", changed).filter("changed").select(
        "item_id", "title", "tags", F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(in_time).alias("valid_to"))


# --- queries over the stored line tables ------------------------------------

def word_count_merge_query(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every corpus file into a new store, then merge again (a no-op)."""
    store = fresh_dir(spark, "word_count_store")
    lines = load(spark, folder, "corpus_lines").select("file_name", "line")
    merge_word_counts(spark, lines, store)
    merge_word_counts(spark, lines, store)
    return stored_word_counts(spark, store)


def catalog_upsert_query(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every catalog file into a new store, then upsert them again."""
    root = fresh_dir(spark, "catalog_store")
    store, quarantine = os.path.join(root, "catalog"), os.path.join(root, "quarantine")
    lines = load(spark, folder, "movie_lines")
    merge_catalog(spark, lines, store, quarantine)
    merge_catalog(spark, lines, store, quarantine)
    return stored_catalog(spark, store)


def catalog_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the catalog files in two groups, without regard to their age, then all again."""
    root = fresh_dir(spark, "catalog_history")
    lines = load(spark, folder, "movie_lines")
    group = F.xxhash64("file_name") % 2 == 0
    for part in (lines.filter(group), lines.filter(~group), lines):
        merge_catalog(spark, part, f"{root}/records", f"{root}/quarantine", history=True)
    return catalog_versions(stored_catalog(spark, f"{root}/records"))


CATALOG_HISTORY_SQL = f"""WITH {CATALOG_SQL},
single AS (SELECT * FROM catalog QUALIFY row_number() OVER (
             PARTITION BY item_id, arrived_at ORDER BY file_name DESC, title DESC, tags DESC) = 1),
marked AS (SELECT *, lag(title) OVER w IS DISTINCT FROM title OR lag(tags) OVER w IS DISTINCT FROM tags
             AS changed FROM single WINDOW w AS (PARTITION BY item_id ORDER BY arrived_at))
SELECT item_id, title, tags, timezone('UTC', arrived_at) AS valid_from,
       timezone('UTC', lead(arrived_at) OVER (PARTITION BY item_id ORDER BY arrived_at)) AS valid_to
FROM marked WHERE changed"""

WORD_COUNT_MERGE_SQL = WORD_COUNT_SQL

CATALOG_UPSERT_SQL = f"""WITH {CATALOG_SQL}
SELECT item_id, w.title AS title, w.tags AS tags, w.file_name AS file_name,
       timezone('UTC', w.arrived_at) AS arrived_at
FROM (SELECT item_id, max({{'a': arrived_at, 'f': file_name, 't': title, 'g': tags}}) AS w0,
             max_by({{'title': title, 'tags': tags, 'file_name': file_name,
                      'arrived_at': arrived_at}},
                    {{'a': arrived_at, 'f': file_name, 't': title, 'g': tags}}) AS w
      FROM catalog GROUP BY item_id)"""
