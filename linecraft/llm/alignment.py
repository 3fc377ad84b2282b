"""Alignment of two tokenizers' tokens over the same bytes.

Both tokenizers cut a text into tokens that end at byte offsets. The shorter of the
two end lists drives a galloping search into the longer one: doubling steps from a
first guess, then a binary search inside the last step. Offsets where both end cut
the tokens into groups, and the ranks of neighbouring ends say which tokens overlap.
Over the whole corpus, every pair of overlapping tokens is counted once a document.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from linecraft.llm.spans import text_slices
from linecraft.session import fresh_dir

# How byte-level vocabularies cut a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"
BYTE = 6


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take the code points from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevel:
    """Byte-level BPE from a tokenizer's JSON file, without its special tokens."""

    def __init__(self, data: bytes):
        model = json.loads(data)
        letters = byte_letters()
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items()
                 if token not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        built = [model["model"]["vocab"]["".join(m)] for m in merges]
        if built != sorted(built):
            raise ValueError("only vocabularies numbered in the order of their merges can be used")
        self.surface = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.surface[i] = token
        self._encoding = tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: Sequence[str]) -> list[Sequence[int]]:
        return [self._encoding.encode_ordinary(" " + t) for t in texts]


class Pieces:
    """A SentencePiece model, which puts a space before each text itself."""

    def __init__(self, data: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(data)
        self.surface = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE
                        else p.piece.replace(SPACE, " ").encode() for p in model.pieces]
        self._processor = SentencePieceProcessor(model_proto=data)

    def encode(self, texts: Sequence[str]) -> list[Sequence[int]]:
        return self._processor.encode(texts, num_threads=1)


class Side:
    """The tokens of a slice of texts by one tokenizer."""

    def __init__(self, model, texts: Sequence[str], surface: pa.Array):
        lists = model.encode(texts)
        self.n = np.fromiter(map(len, lists), np.int64, len(lists))
        self.ids = np.fromiter(chain.from_iterable(lists), np.int64, int(self.n.sum()))
        joined = surface.take(pa.array(self.ids))
        _, offsets, data = joined.buffers()
        self.ends = np.frombuffer(offsets, np.int64)[1:len(joined) + 1]
        self.text = np.repeat(np.arange(len(lists)), self.n)
        last = self.n.cumsum()
        bounds = np.concatenate(([0], self.ends))[np.concatenate(([0], last))]
        view = memoryview(data).cast("B") if data else b""
        self.bytes = [view[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def keep(self, texts: np.ndarray) -> None:
        """Leave out the tokens of all other texts; ends then count the bytes of those that stay."""
        stay = texts[self.text]
        sizes = np.diff(self.ends, prepend=0)[stay]
        self.ids, self.text, self.ends = self.ids[stay], self.text[stay], sizes.cumsum()
        self.n = np.where(texts, self.n, 0)


def gallop(needles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many of ``ends`` lie before each needle.

    Both are ascending and finish alike. Every search starts at a proportional place,
    moves off in doubling steps until it has passed its needle, and halves the last
    step. All needles take each step together.
    """
    if not len(needles):
        return np.zeros(0, np.int64)
    ends = np.concatenate(([-1], ends))
    last = len(ends) - 1
    far = 1 + np.arange(len(needles)) * last // len(needles)
    ahead = ends[far] < needles
    near = far.copy()
    going, step = np.arange(len(needles)), 1
    while len(going):
        near[going] = far[going]
        far[going] = np.clip(far[going] + np.where(ahead[going], step, -step), 0, last)
        going = going[(ends[far[going]] < needles[going]) == ahead[going]]
        step *= 2
    low, high = np.where(ahead, near, far), np.where(ahead, far, near)
    while (high - low > 1).any():
        middle = (low + high) // 2
        before = ends[middle] < needles
        low, high = np.where(before, middle, low), np.where(before, high, middle)
    return high - 1


def overlaps(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which tokens overlap, given the ends of two tokenizations of the same bytes.

    Returns the places of the shared ends in both lists, then the places of the two
    tokens of every overlapping pair.
    """
    rank = gallop(short, long)
    shared = long[rank] == short
    # A token overlaps those from the first that ends behind its start to the one at its end.
    first = np.concatenate(([0], (rank + shared)[:-1]))[:len(rank)]
    count = rank - first + 1
    here = np.repeat(np.arange(len(short)), count)
    there = np.arange(len(here)) - np.repeat(count.cumsum() - count - first, count)
    return np.flatnonzero(shared), rank[shared], here, there


class Aligner:
    """Two tokenizers and their vocabularies as Arrow columns."""

    def __init__(self, a: bytes, b: bytes):
        self.a, self.b = ByteLevel(a), Pieces(b)
        self.surface = [pa.array(m.surface, pa.large_binary()) for m in (self.a, self.b)]
        # Decimal ids, each followed by the mark that may come after it.
        self.names = pa.array([f"{i}{mark}" for m, marks in ((self.a, ",|"), (self.b, ",;")) for mark in marks
                               for i in range(len(m.surface))], pa.large_binary())

    def align(self, texts: list[str]) -> pa.RecordBatch:
        """One row of ``MEASURES`` per text."""
        a, b = (Side(m, texts, s) for m, s in zip((self.a, self.b), self.surface))
        whole = np.array([t != "" and x == y and x == (" " + t).encode()
                          for t, x, y in zip(texts, a.bytes, b.bytes)], bool)
        a.keep(whole)
        b.keep(whole)
        cut_a, cut_b = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
        text, pair = [], []
        fewer = a.n <= b.n
        for a_is_short in (True, False):
            at_a = np.flatnonzero(fewer[a.text] == a_is_short)
            at_b = np.flatnonzero(fewer[b.text] == a_is_short)
            if a_is_short:
                shared_a, shared_b, of_a, of_b = overlaps(a.ends[at_a], b.ends[at_b])
            else:
                shared_b, shared_a, of_b, of_a = overlaps(b.ends[at_b], a.ends[at_a])
            cut_a[at_a[shared_a]] = cut_b[at_b[shared_b]] = True
            text.append(a.text[at_a[of_a]])
            pair.append(a.ids[at_a[of_a]] * len(self.b.surface) + b.ids[at_b[of_b]])
        text, pair = np.concatenate(text), np.concatenate(pair)
        n = len(texts)
        # Pairs of one text, each with the number of its links.
        size = len(self.a.surface) * len(self.b.surface)
        keys, times = np.unique(text * size + pair, return_counts=True)
        bounds = np.searchsorted(keys, np.arange(n + 1) * size).astype(np.int32)
        bounds = pa.array(bounds)
        return pa.RecordBatch.from_arrays([
            pa.array(a.n), pa.array(b.n), pa.array(np.bincount(a.text[cut_a], minlength=n)),
            pa.array(np.bincount(text, minlength=n)), pa.array(self._digests(a, b, cut_a, cut_b)),
            pa.ListArray.from_arrays(bounds, pa.array(keys % size)),
            pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32)))], names=MEASURES)

    def _digests(self, a: Side, b: Side, cut_a: np.ndarray, cut_b: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        ends_a, ends_b = np.flatnonzero(cut_a) + 1, np.flatnonzero(cut_b) + 1
        group_a, group_b = cut_a.cumsum() - cut_a, cut_b.cumsum() - cut_b
        code = np.empty(len(a.ids) + len(b.ids), np.int64)
        size_a, size_b = len(self.a.surface), len(self.b.surface)
        code[np.arange(len(a.ids)) + np.concatenate(([0], ends_b))[group_a]] = a.ids + cut_a * size_a
        code[np.arange(len(b.ids)) + ends_a[group_b]] = b.ids + 2 * size_a + cut_b * size_b
        written = self.names.take(pa.array(code))
        _, offsets, data = written.buffers()
        bounds = np.frombuffer(offsets, np.int64)[np.concatenate(([0], (a.n + b.n).cumsum()))].tolist()
        view = memoryview(data) if data else b""
        # The last mark has no group behind it.
        return [hashlib.sha256(view[i:j - 1]).hexdigest() if i < j else "" for i, j in zip(bounds, bounds[1:])]


MEASURES = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]


@lru_cache(maxsize=1)
def _ready(a: bytes, b: bytes) -> Aligner:
    return Aligner(a, b)


def write_tokens(docs: DataFrame, a_file: str, b_file: str, place: str, key: str = "doc_id",
                 text: str = "text") -> None:
    """Align every text and write its measures, with its pairs of token ids, to the new folder ``place``."""
    a, b = Path(a_file).read_bytes(), Path(b_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _ready(a, b)
        for batch in batches:
            for i, j in text_slices(batch.column(2)):
                texts = [t or "" for t in batch.column(2).slice(i, j - i).to_pylist()]
                found = aligner.align(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), batch.column(1).slice(i, j - i), *found.columns],
                    names=["row", "id", *MEASURES])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"),
                       F.col(text).alias("text"))
    rows.mapInArrow(run, T.StructType([*rows.schema.fields[:2], *T.DataType.fromDDL(
        "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
        "pairs array<bigint>, times array<int>").fields])) \
        .write.option("compression", "zstd").parquet(place)


def align_tokens(docs: DataFrame, a_file: str, b_file: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """How the tokens of ``a_file`` (byte-level BPE) and ``b_file`` (SentencePiece) lie to each other.

    One row per document: tokens ``n_a`` and ``n_b``, groups between shared ends, links
    (overlapping tokens), ``n_best`` and ``count_sum``. A pair of ids counts once for each
    document that links it; ``count_sum`` adds the counts of a document's links, and
    ``n_best`` counts the links whose B id is the most frequent partner of their A id.

    Null and empty texts, and those that a tokenizer doesn't give back byte for byte, have
    no tokens: their numbers are 0 and the digest of their groups is empty. Repeated rows
    give a row each.
    """
    spark = docs.sparkSession
    place = fresh_dir(spark, "alignment")
    write_tokens(docs, a_file, b_file, f"{place}/tokens", key, text)
    tokens = spark.read.parquet(f"{place}/tokens")

    # The table of counts grows with the vocabularies, not with the corpus. Once it is
    # written, Spark knows its size and sends it along only if it is small.
    n_b = SentencePieceProcessor(model_file=b_file).get_piece_size()
    counts = tokens.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
    most = F.max("count").over(Window.partitionBy(F.floor(F.col("pair") / n_b)))
    counts.withColumn("best", F.col("count") == most).write.parquet(f"{place}/counts")

    links = tokens.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")) \
        .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")) \
        .join(spark.read.parquet(f"{place}/counts"), "pair").groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    none = F.lit(0).cast("bigint")
    return tokens.join(links, "row", "left").select(
        F.col("id").alias(key), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"),
        "groups_sha256")


def alignment_query(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of all the folder's ``documents``; the vocabularies lie in ``TOKENIZER_DIR``."""
    place = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                        os.path.join(place, "byte_bpe_50k.json"), os.path.join(place, "piece_bpe_32k.model"))
