"""Labelled rows for fitting classifiers, with a held-out share that is never learnt from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.llm.rows import unused


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept for testing (a null id does not)."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                    limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Id, text and label of at most ``limit`` labelled documents outside the held-out fold.

    The sample is the ``limit`` smallest hashes of the ids, so reruns agree. Null
    labels are skipped; of contradicting ones the largest counts, and of rows that share
    an id the text with the smallest hash. The chosen ids are bounded by ``limit`` and so
    may be sent to every task.
    """
    chosen = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()
                           & ~held_out(key, folds, fold)) \
        .groupBy(key).agg(F.max(label).cast("int").alias("label")) \
        .orderBy(F.xxhash64(key), key).limit(limit)
    other, = unused(docs, "labelled_id")
    chosen = chosen.select(F.col(key).alias(other), "label")
    return docs.select(F.col(key).alias(key), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .join(F.broadcast(chosen), F.col(key) == F.col(other)) \
        .groupBy(F.col(key).alias("id"), "label").agg(F.min_by("text", F.xxhash64("text")).alias("text")) \
        .select("id", "text", "label")
