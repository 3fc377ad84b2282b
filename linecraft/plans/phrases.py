"""Word sequences that many lines share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.text import strip_cr, tokens
from linecraft.plans.tables import load
from linecraft.session import checkpoint_root


def _phrase(start: Column, words: int) -> Column:
    return F.array_join(F.slice("words", start + 1, words), " ")


def frequent_phrases(lines: DataFrame, least: int = 5, share: int = 1000) -> DataFrame:
    """Runs of two or more words found in ``least`` different lines and in one of ``share``.

    Equal lines count once. ``strength`` compares how often a phrase occurs with how often
    its words would meet by chance (logarithm of the ratio).

    A phrase can only be frequent if its parts are. So each round looks for phrases one
    word longer, only where two frequent ones overlap, and in fewer lines than the last.
    """
    checkpoint_root(lines.sparkSession)
    unique = lines.select(strip_cr("line").alias("line")).distinct().checkpoint()
    n_lines = unique.count()
    texts = unique.select(F.monotonically_increasing_id().alias("id"),
                          F.filter(tokens("line"), lambda w: w != "").alias("words")).checkpoint()

    def enough(n: str) -> Column:
        return (F.col(n) >= least) & (F.col(n) * share >= n_lines)

    held = texts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word") \
        .agg(F.count(F.lit(1)).alias("held")).filter(enough("held")).checkpoint()
    # ``starts`` are the places where a phrase of the round's length may begin.
    open_lines = texts.filter(F.size("words") >= 2) \
        .withColumn("starts", F.sequence(F.lit(0), F.size("words") - 2))
    found, words = [], 2
    while True:
        n = words
        here = F.transform("starts", lambda at: _phrase(at, n))
        frequent = open_lines.select(F.explode(F.array_distinct(here)).alias("phrase")).groupBy("phrase") \
            .agg(F.count(F.lit(1)).alias("n")).filter(enough("n")).withColumn("words", F.lit(words)).checkpoint()
        if frequent.isEmpty():
            break
        found.append(frequent)
        places = open_lines.select("id", F.explode("starts").alias("at"), "words") \
            .select("id", "at", _phrase(F.col("at"), n).alias("phrase")).join(frequent, "phrase", "left_semi") \
            .groupBy("id").agg(F.collect_list("at").alias("at"))
        both = F.array_intersect("at", F.transform("at", lambda x: x - 1))
        open_lines = texts.join(places.select("id", both.alias("starts")).filter(F.size("starts") > 0), "id").checkpoint()
        words += 1
    if not found:
        return lines.sparkSession.createDataFrame([], "phrase string, words int, n bigint, strength double")
    phrases = reduce(DataFrame.unionByName, found)
    chance = phrases.select("phrase", F.explode(F.split("phrase", " ")).alias("word")).join(held, "word") \
        .groupBy("phrase").agg(F.sum(F.log(F.col("held") / n_lines)).alias("chance"))
    return phrases.join(chance, "phrase").select(
        "phrase", "words", "n", (F.log(F.col("n") / n_lines) - F.col("chance")).alias("strength"))


def frequent_phrases_query(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_phrases(load(spark, folder, "corpus_lines"))
