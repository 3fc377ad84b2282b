"""Quality rules: repetition limits and divergence from a language's profile.

Every text is described by two histograms, one over character classes and one
over the common words of a few languages. The whole corpus gives each language
a reference for both. A text whose Jensen-Shannon distance to its nearest reference
is large (rows of symbols, shouting, word lists) is not running prose and fails;
texts too short for a stable histogram are guarded from that test. Fixed limits
on length and repetition come first.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.llm.spans import LEAD, TextBlock, mix, repeats, text_slices

# Very common words by language code.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf",
           "für", "ist", "im", "dem", "nicht", "ein", "eine", "als"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was", "with",
           "be", "by", "on", "not", "he", "this", "are"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por",
           "con", "no", "una", "su", "para", "es", "al"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour",
           "qui", "dans", "a", "par", "plus", "pas", "au"],
}

SYMBOLS = b"#*$%&|<>"

# Character classes: letters, capitals, digits, spaces, sentence marks, other ASCII, beyond ASCII.
N_CLASSES = 7
_CLASS = np.full(256, 5, np.int64)
_CLASS[ord("a"):ord("z") + 1] = 0
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[ord("0"):ord("9") + 1] = 2
_CLASS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 3
_CLASS[list(b".,;:!?'\"()-")] = 4
_CLASS[0x80:] = 6
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the rules.

    Distances lie between 0 (alike) and 1. The one over words is divided by the
    distance of a text without any common word, so 1 means none were found.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    window: int = 5
    # Texts below these lengths have too few counts for the divergence tests.
    guard_chars: int = 100
    guard_words: int = 50
    max_char_distance: float = 0.28
    max_word_distance: float = 0.93
    common_words: Mapping[str, Sequence[str]] = field(default_factory=lambda: COMMON_WORDS)


def _vocabulary(limits: QualityLimits) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the common words, and the histogram bin of each."""
    words = sorted({w for ws in limits.common_words.values() for w in ws})
    hashes = TextBlock(pa.array(words, pa.string())).word_hash
    order = np.argsort(hashes)
    return hashes[order], order


def histograms(block: TextBlock, vocabulary: tuple[np.ndarray, np.ndarray]
               ) -> tuple[np.ndarray, np.ndarray]:
    """Per text: code points by character class, and words by common word (the last bin: others)."""
    lead = LEAD[block.data]
    text = np.repeat(np.arange(block.n), np.diff(block.offsets))
    chars = np.bincount((text * N_CLASSES + _CLASS[block.data])[lead],
                        minlength=block.n * N_CLASSES).reshape(block.n, N_CLASSES)
    hashes, bins = vocabulary
    width = len(hashes) + 1
    at = np.minimum(np.searchsorted(hashes, block.word_hash), len(hashes) - 1)
    bin_of = np.where(hashes[at] == block.word_hash, bins[at], width - 1)
    words = np.bincount(block.word_text * width + bin_of,
                        minlength=block.n * width).reshape(block.n, width)
    return chars, words


def base_counts(block: TextBlock, window: int = 5) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    starts, ends, text = block.lines()
    salt = mix(np.arange(block.n, dtype=np.uint64))
    _, again = repeats(block.span_hash(starts, ends) ^ salt[text])
    first, keys = block.windows(window)
    twice, _ = repeats(keys ^ salt[block.word_text[first]])
    covered = np.zeros(len(block.starts), bool)
    for k in range(window):
        covered[first[twice] + k] = True
    return {
        "n_words": block.n_words,
        "word_chars": block.count(LEAD[block.data] & block.inside),
        "n_symbols": block.count(_SYMBOL[block.data]),
        "n_dup_lines": np.bincount(text[again], minlength=block.n),
        "n_repeat_words": np.bincount(block.word_text[covered], minlength=block.n),
    }


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of counts ``p`` to the counts ``q``."""
    p = p / np.maximum(p.sum(1, keepdims=True), 1)
    q = q / max(q.sum(), 1e-300)
    m = (p + q) / 2

    def relative(a: np.ndarray) -> np.ndarray:
        a = np.broadcast_to(a, m.shape)
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(m > 0, m, 1)), 0).sum(1)

    return np.sqrt(np.clip((relative(p) + relative(q)) / 2, 0, 1))


def word_distance(words: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Distance of each word histogram, as a share of that of a text without common words.

    A language whose reference hardly holds any common word can't tell (0).
    """
    none = np.zeros((1, len(reference)))
    none[0, -1] = 1
    ceiling = js_distance(none, reference)[0]
    return js_distance(words, reference) / ceiling if ceiling >= 0.1 else np.zeros(len(words))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang",
                        limits: QualityLimits = QualityLimits()) -> dict[str, tuple]:
    """Each language's mean histograms over the whole corpus.

    Tasks send one row of totals per language; the driver receives as many rows
    as there are language codes. Texts without a code add to none.
    """
    width = len({w for ws in limits.common_words.values() for w in ws}) + 1

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(limits)
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                block = TextBlock(batch.column(1).slice(a, b - a))
                # Every text weighs the same, in millionths, so that long junk can't
                # bend a reference and sums don't depend on their order.
                counts = np.hstack([np.rint(1e6 * h / np.maximum(h.sum(1, keepdims=True), 1))
                                    for h in histograms(block, vocabulary)]).astype(np.int64)
                codes = np.array(batch.column(0).slice(a, b - a).to_pylist(), object)
                usable = block.n_words >= limits.min_words
                for code in set(codes[usable]) - {None}:
                    rows = counts[usable & (codes == code)].sum(0)
                    sums[code] = sums.get(code, 0) + rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()),
             pa.array([x.tolist() for x in sums.values()], pa.list_(pa.int64()))],
            names=["lang", "counts"])

    parts = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")) \
        .mapInArrow(totals, "lang string, counts array<bigint>")
    size = N_CLASSES + width
    rows = parts.groupBy("lang").agg(
        *[F.sum(F.col("counts")[i]).alias(f"c{i}") for i in range(size)]).collect()
    out = {}
    for row in sorted(rows, key=lambda r: r["lang"]):
        counts = np.array(row[1:], float)
        out[row["lang"]] = (counts[:N_CLASSES], counts[N_CLASSES:])
    return out


def judge(block: TextBlock, references: Mapping[str, tuple], vocabulary: tuple,
          limits: QualityLimits) -> dict[str, np.ndarray]:
    """Counts, distances to the nearest reference and the verdict for each text."""
    out = base_counts(block, limits.window)
    chars, words = histograms(block, vocabulary)
    failed = (out["n_words"] < limits.min_words) | (
        100 * out["n_repeat_words"] > limits.max_repeat_percent * out["n_words"])
    by_char, by_word = np.zeros(block.n), np.zeros(block.n)
    if references:
        each = np.array([(js_distance(chars, c), word_distance(words, w))
                         for c, w in references.values()])
        by_char, by_word = each[each.sum(1).argmin(0), :, np.arange(block.n)].T
    diverges = ((chars.sum(1) >= limits.guard_chars) & (by_char > limits.max_char_distance)) | (
        (out["n_words"] >= limits.guard_words) & (by_word > limits.max_word_distance))
    return out | {"base_failed": failed, "char_distance": by_char, "word_distance": by_word,
                  "kept": ~failed & ~diverges}


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def quality_rules(docs: DataFrame, references: Mapping[str, tuple], key: str = "doc_id",
                  text: str = "text", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row per document with its counts, distances and verdict.

    A null or empty text has no words and fails the length rule. Repeated rows
    are judged each on its own; columns other than ``key`` and ``text`` are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(limits)
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                found = judge(TextBlock(batch.column(1).slice(a, b - a)), references, vocabulary,
                              limits)
                names = [*COUNTS, "base_failed", "kept", "char_distance", "word_distance"]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), *[pa.array(found[n]) for n in names]],
                    names=[key, *names])

    schema = T.StructType([docs.schema[key], *[T.StructField(n, T.LongType()) for n in COUNTS],
                           T.StructField("base_failed", T.BooleanType()),
                           T.StructField("kept", T.BooleanType()),
                           T.StructField("char_distance", T.DoubleType()),
                           T.StructField("word_distance", T.DoubleType())])
    return docs.select(key, text).mapInArrow(run, schema)


def keep_good(docs: DataFrame, references: Mapping[str, tuple], text: str = "text",
              limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns and nothing else."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(limits)
        for batch in batches:
            for a, b in text_slices(batch.column(at)):
                part = batch.slice(a, b - a)
                found = judge(TextBlock(part.column(at)), references, vocabulary, limits)
                yield part.filter(pa.array(found["kept"]))

    return docs.mapInArrow(run, docs.schema)


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return quality_rules(docs, language_references(docs))
