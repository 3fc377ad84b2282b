"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight and a slope: its share of the mix changes linearly over
the course of training, and its integral is the source's target number of words.
A source's documents are laid out in a fixed pseudo-random order, repeated as
often as the target asks. The words before a document give the moment at which
training has demanded that many words of its source; sorting by that moment
yields the training order. Everything runs as built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.llm.rows import unused

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1),
                   slopes: Sequence[float] = (-0.5, 0.0, 0.5), share: float = 1.0,
                   max_repeats: int = 3) -> DataFrame:
    """Target words of each source.

    ``sizes`` has ``source`` and ``size`` (its words). Sources in code-point order,
    null last, take ``weights`` and ``slopes`` in turn. ``share`` of all words is dealt
    by weight; no target exceeds ``max_repeats`` times its source's size, and what is
    over goes to the others by weight. With sources ordered by the size at which
    they fill up, one running sum finds who is full.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    pick = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    slope = F.pmod(F.row_number().over(order) - 1, F.lit(len(slopes))) + 1
    dealt = sizes.select(
        "*", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), pick).alias("weight"),
        F.element_at(F.array(*[F.lit(float(s)) for s in slopes]), slope).alias("slope"),
        (F.col("size") * F.lit(max_repeats)).cast("double").alias("most"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source") \
        .rowsBetween(Window.unboundedPreceding, -1)
    # What one unit of weight gets if all sources before this one are full.
    level = ((F.sum("size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum("most").over(filling), F.lit(0.0)))
             / (F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))))
    # It rises while sources fill up and falls from the first that does not.
    return dealt.withColumn("level", level).withColumn(
        "target", F.least("most", F.max("level").over(everything) * F.col("weight"))
    ).select("source", F.col("size").alias("source_size"), "n_docs", "slope", "target")


def moment(done: Column, slope: Column) -> Column:
    """Time (0 to 1) at which a share ``done`` of a source's words has been demanded.

    Demand at time t runs as ``1 + slope * (2t - 1)``; its integral is
    ``(1 - slope) * t + slope * t^2``, inverted here.
    """
    b = 1 - slope
    return F.when(F.abs(slope) < 1e-9, done).otherwise(
        2 * done / (b + F.sqrt(F.greatest(b * b + 4 * slope * done, F.lit(0.0)))))


def place(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
          rows_per_block: int = 5000, **mix) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with size, source size, target and training moments of each row.

    Returns the rows and the names of the added columns, which avoid those of ``docs``.
    A source's order is cut into blocks of about ``rows_per_block`` documents, so a
    source with a third of all rows is summed by many tasks; block totals give each
    block its start. A document is taken once for each pass over its source in which
    its middle lies before the target.
    """
    plain = ["size", "source_size", "target", "moments", "src", "draw", "block", "offset",
             "before", "slope", "n_docs", "of_source", "of_block", "words"]
    n = dict(zip(plain, unused(docs, *plain)))
    name = F.col(source)
    draw = F.xxhash64(F.col(key), F.col(text)) / F.lit(2.0**64) + 0.5
    rows = docs.select("*", word_count(text).alias(n["size"]), name.alias(n["src"]),
                       draw.alias(n["draw"]))

    sizes = rows.groupBy(F.col(n["src"]).alias("source")).agg(
        F.sum(n["size"]).alias("size"), F.count(F.lit(1)).alias("n_docs"))
    targets = source_targets(sizes, **mix).select(
        F.col("source").alias(n["of_source"]), *[F.col(c).alias(n[c])
                                       for c in ("source_size", "n_docs", "slope", "target")])
    block = F.floor(F.col(n["draw"]) * F.ceil(F.col(n["n_docs"]) / rows_per_block))
    placed = rows.join(targets, F.col(n["src"]).eqNullSafe(F.col(n["of_source"]))).drop(n["of_source"]) \
        .withColumn(n["block"], block)

    order = Window.partitionBy(n["of_source"]).orderBy(n["of_block"]).rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(F.col(n["src"]).alias(n["of_source"]), F.col(n["block"]).alias(n["of_block"])) \
        .agg(F.sum(n["size"]).alias(n["words"])) \
        .select(n["of_source"], n["of_block"],
                F.coalesce(F.sum(n["words"]).over(order), F.lit(0)).alias(n["offset"]))
    inside = Window.partitionBy(n["src"], n["block"]).orderBy(n["draw"], key) \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn(n["before"], F.coalesce(F.sum(n["size"]).over(inside), F.lit(0))) \
        .join(starts, F.col(n["src"]).eqNullSafe(F.col(n["of_source"]))
              & (F.col(n["block"]) == F.col(n["of_block"]))).drop(n["of_source"], n["of_block"])

    begin = F.col(n["before"]) + F.col(n["offset"])
    left = F.col(n["target"]) - begin - F.col(n["size"]) / 2
    passes = F.when(F.col(n["size"]) > 0, F.greatest(
        F.ceil(left / F.col(n["source_size"])), F.lit(0))).otherwise(0).cast("int")
    moments = F.when(passes > 0, F.transform(
        F.sequence(F.lit(0), passes - 1),
        lambda k: moment(F.least((begin + k * F.col(n["source_size"])) / F.col(n["target"]),
                                 F.lit(1.0)), F.col(n["slope"])))
    ).otherwise(F.array().cast("array<double>"))
    keep = ["size", "source_size", "target", "moments"]
    return (placed.withColumn(n["moments"], moments).select(*docs.columns, *[n[k] for k in keep]),
            {k: n[k] for k in keep})


def mixed(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The training order: rows of ``docs`` sorted by moment, repeated or left out as the mix says.

    Documents without words are left out.
    """
    rows, names = place(docs, key=key, **options)
    at, = unused(rows, "moment")
    return rows.select(*docs.columns, F.explode(names["moments"]).alias(at)) \
        .orderBy(at, key).select(*docs.columns)


def mix_sources(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """One row per document with the words the mix takes of it, in training order.

    Null and empty texts have size 0 and are taken 0 times; a null source is a
    source of its own. ``first_moment`` is null for documents that are left out;
    they come last.
    """
    rows, names = place(docs, key=key, **options)
    first = F.when(F.size(names["moments"]) > 0, F.element_at(names["moments"], 1))
    return rows.select(
        key, F.col(names["size"]).alias("size"), F.col(names["source_size"]).alias("source_size"),
        F.col(names["target"]).alias("target"),
        (F.col(names["size"]) * F.size(names["moments"])).alias("taken"),
        first.alias("first_moment"), F.col(names["moments"]).alias("moments"),
    ).orderBy(F.col("first_moment").asc_nulls_last(), key)


def mix_sources_query(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all of the folder's ``documents``."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
