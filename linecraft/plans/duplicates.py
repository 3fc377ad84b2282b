"""Catalog items that may be one film entered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators.graph import components
from linecraft.plans.stored import newest_records
from linecraft.plans.tables import load
from linecraft.session import checkpoint_root
from linecraft.sources.records import scan_catalog


def plain_title(title: str) -> Column:
    """The title in lower case, without outer spaces and with single inner ones."""
    return F.regexp_replace(F.trim(F.lower(F.col(title))), " +", " ")


def one_edit_apart(titles: DataFrame) -> DataFrame:
    """Links that join all titles one character apart with the same digits.

    ``titles`` has ``node`` and a distinct ``plain`` title. Two titles are one edit apart if
    one is the other without a character, or if both are equal but for the character at
    one place. So each title is hashed without each of its characters. Titles that agree
    in such a hash and its place all match each other, and link to the first of them.

    Titles take far more room than the stored files suggest, by which Spark would
    send them whole through its driver; so all joins here are merge joins.
    """
    same_digits = F.regexp_replace("plain", "[^0-9]", "")
    hashed = titles.select("node", "plain", same_digits.alias("digits")).select(
        "node", "digits", F.xxhash64("plain").alias("whole"), F.posexplode(F.transform(
            F.sequence(F.lit(1), F.length("plain")),
            lambda i: F.xxhash64(F.concat(F.substring("plain", F.lit(1), i - 1),
                                          F.substring("plain", i + 1, F.length("plain")))))).alias("at", "rest")) \
        .checkpoint()
    whole = titles.select(F.col("node").alias("other"), same_digits.alias("digits"), F.xxhash64("plain").alias("rest"))
    shorter = hashed.join(whole.hint("merge"), ["digits", "rest"]).select("node", "other")
    place = ["digits", "at", "rest"]
    first = hashed.groupBy(*place).agg(F.min("node").alias("other"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    changed = hashed.join(first.hint("merge"), place).select("node", "other")
    links = shorter.unionByName(changed).filter("node != other").distinct()
    # Hashes may agree by chance.
    text = titles.select("node", "plain").hint("merge")
    return links.join(text, "node").join(text.toDF("other", "other_plain").hint("merge"), "other") \
        .filter(F.levenshtein("plain", "other_plain", 1) >= 0).select("node", "other")


def catalog_duplicates(catalog: DataFrame) -> DataFrame:
    """Groups of items whose titles are equal but for case, spacing or one typing error.

    ``catalog`` has one row per ``item_id`` with its ``title``. Titles with different
    digits never match, so years and part numbers keep films apart. One row per item that
    matches another, directly or through others; ``group_id`` is the group's smallest item.
    Items without a title are left out.
    """
    checkpoint_root(catalog.sparkSession)
    items = catalog.select("item_id", "title", plain_title("title").alias("plain")).filter("plain != ''").checkpoint()
    titles = items.groupBy("plain").agg(F.min("item_id").alias("node")).checkpoint()
    labels = components(one_edit_apart(titles), "node", "other")
    named = titles.join(labels, "node", "left").select("plain", F.coalesce("label", "node").alias("group_id"))
    grouped = items.join(named.hint("merge"), "plain").checkpoint()
    several = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return grouped.join(several, "group_id", "left_semi").select("item_id", "title", "group_id")


def catalog_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    records = scan_catalog(load(spark, folder, "movie_lines"), keep=("file_name", "arrived_at")).records
    return catalog_duplicates(newest_records(records, "item_id"))
