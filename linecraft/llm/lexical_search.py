"""Ranked lexical search over bit-sliced Bloom signatures.

The index holds blocks of documents of similar size. A block has one Bloom signature per
document, stored by bit: row ``i`` is a bitmap that says which documents have bit ``i``
set. The bitmaps of a term's bits, taken together, name all documents that hold the
term, and a few others. Repeated terms enter again at 2, 4, 8, ... occurrences. Summed
up with the terms' weights, the bitmaps so give each document a score that it can't
exceed. Only documents whose bound reaches the score of the last place are read and
scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh3_64_intdigest

from linecraft.llm.spans import text_slices
from linecraft.session import fresh_dir

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z change case.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20
                   for b in range(256))
# A term enters a signature once for each of these numbers of occurrences that it reaches.
STEPS = (1, 2, 4, 8, 16)
HASHES = 3
BLOCK_BYTES = 1 << 23
DOCS_PER_BLOCK = 2048
# Rows take megabytes, and writers and readers hold a whole row group: it ends at this size.
ROW_GROUP_BYTES = 1 << 24
# Queries are answered this many at a time, which bounds what the tasks are sent.
QUERIES_AT_ONCE = 1000


def terms(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


def _bits(term: bytes, step: int, width: int) -> np.ndarray:
    """The signature bits of a term that occurs at least ``STEPS[step]`` times."""
    h = xxh3_64_intdigest(term, step)
    first, second = h & 0xFFFFFFFF, h >> 32 | 1
    return np.array([(first + i * second) % width for i in range(HASHES)])


def block_of(counts: list[Counter]) -> tuple[int, bytes]:
    """Signature width and bit-sliced signatures of a block's documents.

    The width suits the document with the most entries, so about a quarter of its bits are set.
    """
    entries = [[xxh3_64_intdigest(term, step) for term, n in count.items()
                for step, least in enumerate(STEPS) if n >= least] for count in counts]
    width = max(64, 10 * max(map(len, entries)))
    slices = np.zeros((width, len(counts)), bool)
    for at, hashes in enumerate(entries):
        h = np.array(hashes, np.uint64)
        first, second = h & np.uint64(0xFFFFFFFF), h >> np.uint64(32) | np.uint64(1)
        for i in range(HASHES):
            slices[(first + np.uint64(i) * second) % np.uint64(width), at] = True
    return width, np.packbits(slices, axis=1).tobytes()


INDEX = ("width int, slices binary, lengths array<bigint>, n_docs bigint, n_terms bigint, "
         "terms array<binary>, holders array<int>")


def write_index(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the search index of ``docs`` to the new folder ``path``.

    A row is a block of documents, ordered by their number of different terms so that
    signatures fit. It also has the documents' texts, for exact scores, and in how many
    of them each term occurs.
    """
    schema = T.StructType([T.StructField("ids", T.ArrayType(docs.schema[key].dataType)),
                           T.StructField("texts", T.ArrayType(T.StringType())), *T.DataType.fromDDL(INDEX).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1), BLOCK_BYTES):
                part = batch.slice(a, b - a)
                texts = part.column(1).to_pylist()
                counts = [Counter(terms(t or "")) for t in texts]
                order = sorted(range(len(texts)), key=lambda i: len(counts[i]))
                for start in range(0, len(order), DOCS_PER_BLOCK):
                    chosen = order[start:start + DOCS_PER_BLOCK]
                    width, slices = block_of([counts[i] for i in chosen])
                    holders = Counter(term for i in chosen for term in counts[i])
                    lengths = [counts[i].total() for i in chosen]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([part.column(0).take(pa.array(chosen))], type=pa.list_(part.column(0).type)),
                        pa.array([[texts[i] or "" for i in chosen]]), pa.array([width], pa.int32()),
                        pa.array([slices]), pa.array([lengths], pa.list_(pa.int64())),
                        pa.array([sum(n > 0 for n in lengths)]), pa.array([sum(lengths)]),
                        pa.array([list(holders)], pa.list_(pa.binary())),
                        pa.array([list(holders.values())], pa.list_(pa.int32()))],
                        names=schema.fieldNames())

    docs.select(key, text).mapInArrow(run, schema) \
        .write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP_BYTES) \
        .option("parquet.page.size.row.check.min", 1).option("parquet.page.size.row.check.max", 1).parquet(path)


@dataclass
class Queries:
    """A bounded batch of queries with the weights of their terms."""

    weights: list[dict[bytes, int]]
    n_docs: int
    n_terms: int

    def lengths(self, n: np.ndarray) -> np.ndarray:
        """How long documents of ``n`` terms are: half of 100, and half of their share of the mean."""
        return 50 + 50 * n * self.n_docs // max(self.n_terms, 1)

    def bounds(self, width: int, slices: bytes, n: np.ndarray) -> Iterator[np.ndarray]:
        """For each query, scores that a block's documents can't exceed."""
        rows = np.frombuffer(slices, np.uint8).reshape(width, -1)
        length = self.lengths(n)
        # What a term adds when its number of occurrences may reach the next step.
        most = [_share(np.full(len(n), least - 1), length) for least in STEPS[1:]] + [
            _share(np.maximum(n, STEPS[-1]), length)]
        gain = np.diff(most, axis=0, prepend=0)
        held: dict[bytes, np.ndarray] = {}
        for query in self.weights:
            total = np.zeros(len(n), np.int64)
            for term, weight in query.items():
                if term not in held:
                    found = np.zeros(len(n), np.int64)
                    for step in range(len(STEPS)):
                        bitmap = np.bitwise_and.reduce(rows[_bits(term, step, width)])
                        if not bitmap.any():
                            break
                        found += gain[step] * np.unpackbits(bitmap, count=len(n))
                    held[term] = found
                total += weight * held[term]
            yield total

    def score(self, query: int, counts: Counter, length: int) -> int:
        return sum(weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 20 * length))
                   for term, weight in self.weights[query].items() if term in counts)


def _share(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * count // (1000 * count + 20 * length)


def _weighed(index: DataFrame, texts: list[str | None]) -> Queries:
    """Query texts with the weights of those of their terms that some document holds."""
    spark = index.sparkSession
    asked = [set(terms(t or "")) for t in texts]
    wanted = spark.createDataFrame([(t,) for t in sorted(set().union(*asked))], "term binary")
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs = n_docs or 0
    holders = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select("t.*") \
        .join(F.broadcast(wanted), F.col("terms") == F.col("term")).groupBy("term").agg(F.sum("holders"))
    weight = {bytes(t): math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holders.collect()}
    return Queries([{t: weight[t] for t in sorted(ask) if weight.get(t, 0) > 0} for ask in asked],
                   n_docs, n_terms or 0)


def _kth_bounds(index: DataFrame, queries: Queries, k: int) -> dict[int, int]:
    """The ``k``-th highest bound of each query that has so many; reads signatures only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * len(queries.weights)
        for batch in batches:
            for width, slices, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                for q, bound in enumerate(queries.bounds(width, slices, np.array(lengths))):
                    joined = np.concatenate((best[q], bound[bound > 0]))
                    best[q] = np.partition(joined, len(joined) - k)[-k:] if len(joined) > k else joined
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), [len(b) for b in best])),
                                          pa.array(np.concatenate([*best, np.zeros(0, np.int64)]))],
                                         names=["query", "bound"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound")))
    found = index.select("width", "slices", "lengths").mapInArrow(run, "query bigint, bound bigint") \
        .withColumn("rank", rank).filter(F.col("rank") <= k).filter(F.col("rank") == k)
    return {r["query"]: r.bound for r in found.collect()}


def _scored(index: DataFrame, queries: Queries, least: dict[int, int], k: int) -> DataFrame:
    """The ``k`` best of each query among all documents whose bound reaches ``least``."""
    def order(hit: tuple) -> tuple:
        return -hit[1], hit[0] is None, hit[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: defaultdict[int, list] = defaultdict(list)
        for batch in batches:
            for at in range(batch.num_rows):
                width, slices, lengths, ids, texts = (batch.column(c)[at] for c in range(5))
                n = np.array(lengths.as_py())
                length = queries.lengths(n)
                asking = defaultdict(list)
                for q, bound in enumerate(queries.bounds(width.as_py(), slices.as_py(), n)):
                    for place in np.flatnonzero(bound >= max(least.get(q, 1), 1)).tolist():
                        asking[place].append(q)
                for place, wanted in asking.items():
                    counts = Counter(terms(texts[place].as_py()))
                    for q in wanted:
                        score = queries.score(q, counts, int(length[place]))
                        if score > 0:
                            best[q].append((ids[place].as_py(), score))
                            if len(best[q]) > 4 * k:
                                best[q] = sorted(best[q], key=order)[:k]
        hits = [(q, *hit) for q, found in best.items() for hit in sorted(found, key=order)[:k]]
        yield pa.RecordBatch.from_pylist([dict(zip(("query", "id", "score"), h)) for h in hits],
                                         pa.schema([("query", pa.int64()), ("id", kind), ("score", pa.int64())]))

    id_type = index.schema["ids"].dataType.elementType
    kind = to_arrow_type(id_type)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return index.select("width", "slices", "lengths", "ids", "texts").mapInArrow(run, T.StructType([
        T.StructField("query", T.LongType()), T.StructField("id", id_type), T.StructField("score", T.LongType())])) \
        .withColumn("rank", rank).filter(F.col("rank") <= k)


def search(index: DataFrame, items: DataFrame, k: int = 50, query: str = "item_id", text: str = "text",
           key: str = "doc_id") -> DataFrame:
    """The ``k`` best documents of an index for each row of ``items``, with rank and score.

    A document scores for each different term that it shares with the query: more for
    rare terms, for more occurrences and in shorter documents. Equal scores are ranked by
    ascending id, null ids last. Queries without a known term, null and empty ones have no
    rows, and of queries that repeat exactly one is answered.

    The best bounds lead to ``k`` exact scores; the last of those is a score that every
    document in the result must reach, so all others can be left unread.
    """
    asked = items.select(F.col(query).alias("id"), F.col(text).alias("text")).distinct()
    batches = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    found = []
    for i in range(batches):
        rows = asked.filter(F.pmod(F.xxhash64("id", "text"), F.lit(batches)) == i).orderBy("id", "text").collect()
        queries = _weighed(index, [r.text for r in rows])
        first = _scored(index, queries, _kth_bounds(index, queries, k), k)
        last = {r["query"]: r.least for r in first.groupBy("query").agg(
            F.min("score").alias("least"), F.count(F.lit(1)).alias("n")).filter(F.col("n") == k).collect()}
        names = index.sparkSession.createDataFrame([(q, r.id) for q, r in enumerate(rows)], T.StructType([
            T.StructField("query", T.LongType()), T.StructField(query, items.schema[query].dataType)]))
        found.append(_scored(index, queries, last, k).join(F.broadcast(names), "query")
                     .select(query, F.col("rank").cast("int").alias("rank"), F.col("id").alias(key), "score"))
    return reduce(DataFrame.unionByName, found)


def search_query(spark: SparkSession, folder: str) -> DataFrame:
    """Index the folder's ``documents`` and rank them for every text in ``benchmark``."""
    place = fresh_dir(spark, "lexical_search")
    write_index(spark.read.parquet(f"{folder}/documents.parquet"), place)
    return search(spark.read.parquet(place), spark.read.parquet(f"{folder}/benchmark.parquet"))
