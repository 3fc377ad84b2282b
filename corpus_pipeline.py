"""From raw documents to a tokenized training corpus.

Five stages, each over all that the one before kept: quality rules, exact
de-duplication, near de-duplication, mixing of sources and tokenizing. Every
stage is written as Parquet under the cluster's shared checkpoint folder and read
again by the next, so lost executors cost at most one stage.

Null, empty and very short texts fail the quality rules. Of rows that repeat exactly one
stays; documents with a null id or source are treated like others. An empty table gives
an empty result, and further columns are carried up to the encoding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.curriculum import mixed
from linecraft.llm.exact_dedup import drop_copies
from linecraft.llm.near_dedup import drop_near_copies
from linecraft.llm.pieces import encode_texts
from linecraft.llm.quality_rules import keep_good, language_references
from linecraft.session import fresh_dir


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike running prose."""
    return keep_good(docs, language_references(docs))


def exact_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return drop_copies(docs)


def near_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each class of near copies."""
    return drop_near_copies(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in training order, repeated or left out as the mix asks."""
    return mixed(docs)


def encoding_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents with the SentencePiece model in ``TOKENIZER_DIR``.

    ``docs`` is read from the sorted files of the mixing stage. Spark reads files in any
    order, so ``position`` keeps each row's place: sorted by it, rows are in training order.
    """
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("bigint")
    placed = docs.select("doc_id", "text", (file * 2**33 + F.col("_metadata.row_index")).alias("position"))
    return encode_texts(placed, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
                        keep=["position"])


STAGES = [
    ("quality rules", quality_stage),
    ("exact dedup", exact_stage),
    ("near dedup", near_stage),
    ("source mixing", mixing_stage),
    ("encoding", encoding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        place = fresh_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(place)
        docs = spark.read.parquet(place)
    return STAGES[-1][1](spark, docs, sf_dir)
