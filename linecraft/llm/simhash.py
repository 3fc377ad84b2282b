"""Near copies by SimHash fingerprints, found through a perfect error-correcting code.

A fingerprint has 64 bits, each the majority of one bit over the hashes of a text's
word runs. To find all pairs that differ in at most two bits, a fingerprint is cut into
three segments. At least one of them then has no error; it is part of the key as it
stands. Of its neighbour the key has the index of a nearby codeword of the binary Golay
code. The spheres of radius three around its codewords fill the whole space, so two
segments that differ in up to two bits always have a nearby codeword in common.
Fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from linecraft.operators.graph import components
from linecraft.session import checkpoint_root

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
RUNS_AT_ONCE = 1 << 16

# The Golay code: multiples of this polynomial with up to 23 binary coefficients.
GENERATOR, LENGTH, CHECKS = 0b110001110101, 23, 11
# First bit and number of bits of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: str | None, run: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text; 0 without words.

    A-Z count as lower case, words are parted by ASCII white space, and a text of fewer
    than ``run`` words is a single run.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    run = min(run, len(words))
    n = len(words) - run + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, n, RUNS_AT_ONCE):
        part = words[start:start + RUNS_AT_ONCE + run - 1]
        runs = map(b" ".join, zip(*[part[i:] for i in range(run)]))
        hashes = np.array([xxh64_intdigest(r, seed) for r in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of binary polynomials divided by ``GENERATOR``; 0 for codewords."""
    for bit in range(LENGTH - 1, CHECKS - 1, -1):
        words = np.where(words >> bit & 1, words ^ GENERATOR << (bit - CHECKS), words)
    return words


def _errors() -> np.ndarray:
    """For each remainder the up to three bits that lead to the nearest codeword."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(LENGTH), n)])
    errors = np.empty(1 << CHECKS, np.int64)
    errors[_remainders(patterns)] = patterns
    return errors


ERRORS = _errors()


def nearby_codewords(segments: np.ndarray, bits: int) -> np.ndarray:
    """Indices of the codewords nearest to each segment and to its variants with one bit changed."""
    variants = segments[:, None] ^ np.concatenate(([0], 1 << np.arange(bits)))
    return (variants ^ ERRORS[_remainders(variants)]) >> CHECKS


def search_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of each fingerprint, as index of the fingerprint and key."""
    parts = [(fingerprints >> np.uint64(first)).astype(np.int64) & (1 << bits) - 1 for first, bits in SEGMENTS]
    found = []
    for i, exact in enumerate(parts):
        j = (i + 1) % len(parts)
        near = nearby_codewords(parts[j], SEGMENTS[j][1])
        keys = np.sort((i << 34 | exact << 12)[:, None] | near, axis=1)
        new = np.diff(keys, axis=1, prepend=-1) != 0
        found.append((np.nonzero(new)[0], keys[new]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _with_keys(nodes: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, keys = search_keys(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(keys)],
                                             names=["node", "bucket"])

    return nodes.mapInArrow(run, "node bigint, bucket bigint")


def link_fingerprints(nodes: DataFrame, pairwise: int = 64) -> DataFrame:
    """Links between distinct fingerprints (``node``) that join all those two or fewer bits apart.

    Buckets of up to ``pairwise`` members are compared pair by pair. Members of larger ones
    offer themselves and every variant with one bit changed: fingerprints at most two bits
    apart meet at a variant, and all that meet at one are at most two bits apart. So each
    row gives 65 others at most, however large its bucket.
    """
    keyed = _with_keys(nodes).checkpoint()
    sizes = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = keyed.join(sizes, "bucket").checkpoint()
    small = shared.filter(F.col("size") <= pairwise).select("bucket", "node")
    pairs = small.join(small.toDF("bucket", "leader"), "bucket") \
        .filter((F.col("leader") < F.col("node"))
                & (F.bit_count(F.col("node").bitwiseXOR(F.col("leader"))) <= 2)).select("node", "leader")

    bits = F.array(F.lit(0).cast("bigint"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("bigint")
                                              for i in range(64)])
    offers = shared.filter(F.col("size") > pairwise).select("node").distinct() \
        .select("node", F.explode(bits).alias("bit")) \
        .select("node", F.col("node").bitwiseXOR(F.col("bit")).alias("variant"))
    meetings = offers.groupBy("variant").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("size")) \
        .filter("size > 1")
    met = offers.join(meetings, "variant").filter("node != leader").select("node", "leader")
    return pairs.unionByName(met).distinct()


def fingerprint_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document with its fingerprint (16 hexadecimal digits) and the group it belongs to.

    Documents whose fingerprints differ in at most two bits are linked, and linked ones
    form a group, named by its smallest id. All texts without words have fingerprint zero
    and are linked like others. Null ids name no group, unless all of a group are null.
    Repeated rows give a row each.
    """
    checkpoint_root(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py()) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             names=["id", "node"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(run, T.StructType([
        T.StructField("id", docs.schema[key].dataType), T.StructField("node", T.LongType())])).checkpoint()
    # One row for each fingerprint: copies, however many, enter the search once.
    nodes = rows.groupBy("node").agg(F.min("id").alias("first")).checkpoint()
    labels = components(link_fingerprints(nodes.select("node")))
    labelled = nodes.join(labels, "node", "left").select("node", "first", F.coalesce("label", "node").alias("label"))
    groups = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    named = labelled.join(groups, "label").select("node", "component_id").checkpoint()
    return rows.join(named, "node").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_query(spark: SparkSession, folder: str) -> DataFrame:
    """Group all of the folder's ``documents`` by their fingerprints."""
    return fingerprint_groups(spark.read.parquet(f"{folder}/documents.parquet"))
