"""Quality classifier: histogram gradient-boosted trees over document statistics.

Each text becomes a short row of statistics (lengths, shares of character
classes, repetition, layout). Trees are grown on binned statistics of a bounded
labelled sample, all with the same depth, and kept as flat arrays: following a
document through every tree takes one array step per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from linecraft.llm.labels import held_out, labelled_sample
from linecraft.llm.quality_rules import QualityLimits, _vocabulary, base_counts, histograms
from linecraft.llm.spans import TextBlock, mix, repeats, text_slices

STATISTICS = [
    "log_words", "word_length", "letters", "capitals", "digits", "spaces", "marks", "other_ascii",
    "beyond_ascii", "symbols_per_word", "repeated_lines", "repeated_words", "distinct_words",
    "words_per_line", "common_words", "marked_words", "capital_words", "single_byte_words",
]


def statistics(block: TextBlock, vocabulary: tuple) -> np.ndarray:
    """One row of ``STATISTICS`` per text; shares of empty texts are 0."""
    counts = base_counts(block)
    chars, words = histograms(block, vocabulary)
    n = np.maximum(counts["n_words"], 1)
    _, _, line_text = block.lines()
    lines = np.maximum(np.bincount(line_text, minlength=block.n), 1)
    salt = mix(np.arange(block.n, dtype=np.uint64))
    _, again = repeats(block.word_hash ^ salt[block.word_text])

    def share(flags: np.ndarray) -> np.ndarray:
        return np.bincount(block.word_text[flags], minlength=block.n) / n

    first = block.data[block.starts]
    last = block.data[block.ends - 1]
    return np.column_stack([
        np.log1p(counts["n_words"]), counts["word_chars"] / n,
        *(chars / np.maximum(chars.sum(1, keepdims=True), 1)).T,
        counts["n_symbols"] / n, counts["n_dup_lines"] / lines, counts["n_repeat_words"] / n,
        share(~again), counts["n_words"] / lines, words[:, :-1].sum(1) / n,
        share((last < 0x30) | (last == 0x3F)), share((first >= 0x41) & (first <= 0x5A)),
        share(block.ends - block.starts == 1)]).astype(np.float32)


@dataclass(frozen=True)
class Boosting:
    """Settings of the trees and of the sample they are fitted on."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    rate: float = 0.15
    smoothing: float = 5.0
    sample: int = 20_000
    folds: int = 3
    test_fold: int = 1


@dataclass(frozen=True)
class Trees:
    """Complete binary trees as arrays of (tree, node); node i has children 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        n_trees, n_inner = self.feature.shape
        node = np.zeros((len(x), n_trees), np.int64)
        tree = np.arange(n_trees)
        rows = np.arange(len(x))[:, None]
        while n_trees and node.size and node[0, 0] < n_inner:
            right = x[rows, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        total = self.leaf[tree, node - n_inner].sum(1) if n_trees else np.zeros(len(x))
        return 1 / (1 + np.exp(-(self.start + total)))


def fit(x: np.ndarray, y: np.ndarray, how: Boosting = Boosting()) -> Trees:
    """Boost trees on the logistic loss, choosing splits from per-bin gradient sums.

    With no rows, or one label only, the result has no trees and scores every
    document by the smoothed share of label 1.
    """
    positive = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(positive / (1 - positive)))
    n_inner = 2**how.depth - 1
    if len(np.unique(y)) < 2:
        return Trees(np.zeros((0, n_inner), int), np.zeros((0, n_inner), np.float32),
                     np.zeros((0, n_inner + 1)), start)
    n, width = x.shape
    edges = np.quantile(x, np.linspace(0, 1, how.bins + 1)[1:-1], axis=0).T.astype(np.float32)
    binned = np.column_stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)])
    column = np.arange(width) * how.bins
    raw = np.full(n, start)
    features, thresholds, leaves = [], [], []
    for _ in range(how.trees):
        p = 1 / (1 + np.exp(-raw))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        feature = np.zeros(n_inner, np.int64)
        threshold = np.full(n_inner, np.inf, np.float32)
        for level in range(how.depth):
            nodes = 2**level
            at = (node[:, None] * (width * how.bins) + column + binned).ravel()
            shape = (nodes, width, how.bins)
            g = np.bincount(at, np.repeat(slope, width), nodes * width * how.bins).reshape(shape)
            h = np.bincount(at, np.repeat(bend, width), nodes * width * how.bins).reshape(shape)
            gl, hl = g.cumsum(2)[:, :, :-1], h.cumsum(2)[:, :, :-1]
            ga, ha = g.sum(2, keepdims=True), h.sum(2, keepdims=True)
            gain = (gl**2 / (hl + how.smoothing) + (ga - gl)**2 / (ha - hl + how.smoothing)
                    - ga**2 / (ha + how.smoothing)).reshape(nodes, -1)
            best = gain.argmax(1)
            chosen, cut = np.divmod(best, how.bins - 1)
            useful = gain[np.arange(nodes), best] > 1e-6
            cut = np.where(useful, cut, how.bins)
            first = nodes - 1
            feature[first:first + nodes] = chosen
            threshold[first:first + nodes] = np.where(
                useful, edges[chosen, np.minimum(cut, how.bins - 2)], np.inf)
            node = 2 * node + (binned[np.arange(n), chosen[node]] > cut[node])
        g = np.bincount(node, slope, n_inner + 1)
        h = np.bincount(node, bend, n_inner + 1)
        leaf = how.rate * g / (h + how.smoothing)
        raw += leaf[node]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves), start)


def train(docs: DataFrame, labels: DataFrame, how: Boosting = Boosting(),
          key: str = "doc_id", text: str = "text") -> Trees:
    """Fit trees on at most ``how.sample`` labelled documents outside the test fold.

    Tasks compute the statistics; only these few numbers per sampled document
    reach the driver.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(QualityLimits())
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                x = statistics(TextBlock(batch.column(1).slice(a, b - a)), vocabulary)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(2).slice(a, b - a),
                     pa.array(list(x), pa.list_(pa.float32()))], names=["id", "label", "x"])

    sample = labelled_sample(docs, labels, "quality", how.folds, how.test_fold, how.sample, key, text)
    rows = sample.mapInArrow(measure, T.StructType([
        sample.schema["id"], sample.schema["label"],
        T.StructField("x", T.ArrayType(T.FloatType()))])).toArrow().sort_by("id")
    x = np.array(rows["x"].to_pylist(), np.float32).reshape(-1, len(STATISTICS))
    return fit(x, rows["label"].to_numpy().astype(float), how)


def score_quality(docs: DataFrame, model: Trees, how: Boosting = Boosting(),
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text.

    Null and empty texts are scored from their (all zero) statistics; repeated rows
    get equal scores. No column besides ``text`` takes part in a score.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(QualityLimits())
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                part = batch.slice(a, b - a)
                score = model.score(statistics(TextBlock(part.column(1)), vocabulary))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(score),
                     pa.array((score >= 0.5).astype(np.int32))],
                    names=[key, "held_out", "score", "predicted"])

    rows = docs.select(key, text, held_out(key, how.folds, how.test_fold).alias("held_out"))
    return rows.mapInArrow(run, T.StructType([
        docs.schema[key], T.StructField("held_out", T.BooleanType()),
        T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]))


def quality_model_query(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the folder's ``labels`` and score all its ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_quality(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
