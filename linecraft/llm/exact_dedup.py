"""Exact de-duplication by a tree of merges over runs of text digests.

Each input partition is a run of digests. In every round, neighbouring runs are
merged ``fan_in`` at a time, and each digest keeps its best row and its count. A
text that fills a third of the table so reaches any task as at most ``fan_in``
rows. Digests stay spread over all tasks in every round; no task or driver sees
them all. Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.rows import IDENTITY, keep_listed, row_identity
from linecraft.session import checkpoint_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# A group needs the SHA-256 digest, the length and a second hash to agree.
GROUP = ["digest", "bare_length", "second_hash"]


def without_space(text: str) -> Column:
    """The text with every ASCII white-space character deleted; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def _digests(docs: DataFrame, key: str, text: str) -> DataFrame:
    row = F.monotonically_increasing_id()
    return docs.select(
        F.col(key).alias("id"), *row_identity(key, text),
        F.coalesce(F.length(text), F.lit(0)).alias("n_chars"),
        row.alias("row"), F.spark_partition_id().alias("run"), without_space(text).alias("bare"),
    ).select(
        "id", *IDENTITY, "n_chars", "row", "run",
        F.unhex(F.sha2("bare", 256)).alias("digest"), F.length("bare").alias("bare_length"),
        F.xxhash64("bare").alias("second_hash"))


def merge_runs(rows: DataFrame, fan_in: int = 16) -> DataFrame:
    """One row per group: its best row (longest text, then smallest id) and its size.

    ``min`` over a struct makes Spark aggregate by sorting, so each round merges
    sorted runs of digests.
    """
    best = F.struct((-F.col("n_chars")).alias("order"), F.col("id").isNull().alias("no_id"),
                    "id", "row", *IDENTITY)
    level = rows.select(*GROUP, "run", best.alias("best"), F.lit(1).cast("bigint").alias("size"))
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        level = level.groupBy(*GROUP, F.floor(F.col("run") / fan_in).alias("run")) \
            .agg(F.min("best").alias("best"), F.sum("size").alias("size"))
        runs = -(-runs // fan_in)
        if runs == 1:
            return level.drop("run")


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 fan_in: int = 16) -> DataFrame:
    """Each document with the one that stays of all documents with its text.

    Texts are equal when they agree after white space is deleted; the longest
    original stays, then the one with the smallest id (null ids last). Null texts
    count as empty, and all empty texts are one group. Of rows that repeat
    exactly, one is kept.
    """
    checkpoint_root(docs.sparkSession)
    rows = _digests(docs, key, text).checkpoint()
    # Both inputs of the join are plain tables, so that Spark can split the
    # partition of a text with very many copies.
    groups = merge_runs(rows, fan_in).checkpoint()
    return rows.join(groups, GROUP).select(
        F.col("id").alias(key), F.col("best.id").alias("keep_id"),
        F.col("size").alias("group_size"), (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                fan_in: int = 16) -> DataFrame:
    """``docs`` with one row left of each group of equal texts."""
    checkpoint_root(docs.sparkSession)
    groups = merge_runs(_digests(docs, key, text).checkpoint(), fan_in)
    return keep_listed(docs, groups.select("best.*"), key, text)


def exact_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Group the folder's ``documents`` by equal text."""
    return exact_groups(spark.read.parquet(f"{folder}/documents.parquet"))
