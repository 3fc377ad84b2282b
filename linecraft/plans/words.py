"""Word frequency jobs over a text corpus.

Tokens are split on U+0020 only and compared byte for byte; the empty token
(from leading or doubled spaces, or an empty line) is a token like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators.keyed import count_by_key
from linecraft.operators.order import top_k
from linecraft.operators.rows import flatmap_tokens
from linecraft.operators.sketches import approx_distinct, heavy_hitters
from linecraft.operators.user import udtf_flatmap
from linecraft.plans.record_sql import TOKENS_SQL
from linecraft.plans.tables import load
from linecraft.sources.sinks import write_tuple_text
from linecraft.sources.text import read_text_lines, text_lines


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every token (map-side combined before the shuffle)."""
    return count_by_key(flatmap_tokens(lines, "line"), "word")


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent tokens, ties by ascending token."""
    order = [F.col("n").desc(), F.col("word").asc()]
    return top_k(word_count(lines), order, k).select("rank", "word", "n")


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct tokens, without shuffling the tokens."""
    return approx_distinct(flatmap_tokens(lines, "line"), "word", rsd=rsd,
                           out="distinct_words")


def approx_top_words(lines: DataFrame, support: float = 0.01) -> DataFrame:
    """Tokens making up at least ``support`` of all tokens, with their counts.

    Counts come from the combined word count, so every reported count is
    exact and every token above the support is reported.
    """
    return heavy_hitters(word_count(lines), "word", "n", support)


def split_on_spaces(line: str) -> list[str]:
    """Plain-Python tokenizer with the word-count rules (for user-function jobs)."""
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return [""]
    return line.rstrip(" ").split(" ") if line.rstrip(" ") else []


def user_tokens(lines: DataFrame) -> DataFrame:
    """Tokens produced by a user-written Python function, one row per token."""
    return udtf_flatmap(lines, "line", split_on_spaces, out="word")


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Read text files, count tokens and write ``(word,n)`` lines to a new folder.

    Fails, leaving it unchanged, if ``output_path`` exists.
    """
    write_tuple_text(word_count(read_text_lines(spark, input_path)), ["word"], ["n"],
                     output_path)


# --- queries over the stored line tables ------------------------------------

def _lines(spark, folder):
    return load(spark, folder, "corpus_lines").select("line")


def scan_text_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    return text_lines(_lines(spark, folder))


def flatmap_tokens_query(spark: SparkSession, folder: str) -> DataFrame:
    return flatmap_tokens(_lines(spark, folder), "line")


def word_count_query(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(_lines(spark, folder))


def top_words_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_words(_lines(spark, folder), 20)


def approx_distinct_words_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_words(_lines(spark, folder))


def approx_top_words_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_words(_lines(spark, folder))


def user_tokens_query(spark: SparkSession, folder: str) -> DataFrame:
    return user_tokens(_lines(spark, folder))


# --- the same results stated in DuckDB SQL, for tests -----------------------

SCAN_TEXT_LINES_SQL = "SELECT regexp_replace(line, '\\r$', '') AS line FROM corpus_lines"

FLATMAP_TOKENS_SQL = f"WITH {TOKENS_SQL}\nSELECT word FROM tokens"

WORD_COUNT_SQL = f"WITH {TOKENS_SQL}\nSELECT word, count(*) AS n FROM tokens GROUP BY word"

TOP_WORDS_SQL = f"""WITH {TOKENS_SQL}
SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n
FROM (SELECT word, count(*) AS n FROM tokens GROUP BY word)
ORDER BY n DESC, word LIMIT 20"""

EXACT_DISTINCT_WORDS_SQL = f"""WITH {TOKENS_SQL}
SELECT count(DISTINCT word) AS distinct_words FROM tokens"""

EXACT_TOP_WORDS_SQL = f"""WITH {TOKENS_SQL}
SELECT word, n FROM (SELECT word, count(*) AS n FROM tokens GROUP BY word)
WHERE n >= 0.01 * (SELECT count(*) FROM tokens)"""
