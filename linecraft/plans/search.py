"""A stored word index over text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.text import strip_cr, tokens
from linecraft.plans.record_sql import TOKENS_SQL
from linecraft.plans.tables import load
from linecraft.session import checkpoint_root, fresh_dir

INDEX = "word string, file_name string, n bigint, files bigint, weight double"


def word_index(lines: DataFrame) -> DataFrame:
    """How often each file holds each word, and how much the word sets the file apart.

    ``weight`` is ``n * ln(all files / files with the word)``. Words are the non-empty
    tokens of the word count; files without any still count as files.
    """
    checkpoint_root(lines.sparkSession)
    counts = lines.select("file_name", F.explode(tokens(strip_cr("line"))).alias("word")) \
        .filter("word != ''").groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    n_files = lines.agg(F.count_distinct("file_name")).first()[0]
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weight = F.col("n") * F.log(F.lit(float(n_files)) / F.col("files"))
    return counts.join(spread, "word").select("word", "file_name", "n", "files", weight.alias("weight"))


def write_index(lines: DataFrame, path: str, rows_per_file: int = 2_000_000) -> None:
    """Write the index to the new folder ``path``, sorted by word over files of about equal size.

    So there are as many files, and tasks that write them, as the index needs. A word of
    very many text files fills several.
    """
    index = word_index(lines).checkpoint()
    n_files = 1 + index.count() // rows_per_file
    index.repartitionByRange(n_files, "word", "file_name").sortWithinPartitions("word", "file_name") \
        .write.mode("errorifexists").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(path)


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files that hold ``word``; the least and greatest word of each part of a file tell which to read."""
    return read_index(spark, path).filter(F.col("word") == word)


def search_index_query(spark: SparkSession, folder: str) -> DataFrame:
    """Index the folder's text files and return the stored index."""
    place = fresh_dir(spark, "search_index")
    write_index(load(spark, folder, "corpus_lines"), place)
    return read_index(spark, place)


SEARCH_INDEX_SQL = f"""WITH {TOKENS_SQL.replace("SELECT regexp", "SELECT file_name, regexp").replace(
    "SELECT unnest", "SELECT file_name, unnest")},
counts AS (SELECT word, file_name, count(*) AS n FROM tokens WHERE word <> '' GROUP BY ALL),
spread AS (SELECT word, count(*) AS files FROM counts GROUP BY word)
SELECT word, file_name, n, files,
       n * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / files) AS weight
FROM counts JOIN spread USING (word)"""
