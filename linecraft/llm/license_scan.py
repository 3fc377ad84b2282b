"""Licence notices found by conditional compression.

A block of text that repeats a notice compresses far better when the notice is
given as a dictionary. Candidate blocks are cut into overlapping pieces of a few
kilobytes and compressed with every notice. Those that save anything are compared word
by word, most first, and the one with most of its words in place wins if the
differences leave its meaning intact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.llm.license_texts import NOTICES

# A line with one of these may begin or continue a notice.
CUE = r"(?i)licen[cs]e|copyright|permission|redistribut|warrant|free software"
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


class Notices:
    """Notices ready for comparison: one compressor and one word list each."""

    def __init__(self, notices: Mapping[str, str]):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.words = {name: [w.lower() for w in WORD.findall(text)] for name, text in notices.items()}
        self.counts = {name: Counter(words) for name, words in self.words.items()}
        self.vocabulary = {w for words in self.words.values() for w in words}
        # A notice takes up fewer words than this, with what may be changed or put in.
        self.room = 5 * max(map(len, self.words.values()), default=0) // 4 + 1
        self.given = {name: zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for name, text in notices.items()}

    def savings(self, piece: str) -> list[tuple[int, str]]:
        """Bytes that each notice saves as a dictionary, largest first; only those that save any."""
        data = piece.encode()
        size = len(self.plain.compress(data))
        saved = ((size - len(c.compress(data)), name) for name, c in self.given.items())
        return sorted((x for x in saved if x[0] > 0), key=lambda x: (-x[0], x[1]))

    def compare(self, name: str, words: list[str]) -> tuple[int, int, int, list[str], int] | None:
        """How a notice stands in ``words``: words found in order, where, the differences and their words.

        None if the differences change its meaning: those with digits or with names
        (versions, licence families) would make it another licence.
        """
        notice = self.words[name]
        steps = SequenceMatcher(None, notice, words, autojunk=False).get_opcodes()
        same = [s for s in steps if s[0] == "equal"]
        if not same:
            return None
        begin, end = same[0][3], same[-1][4]
        found, changed = [], []
        for kind, a, b, c, d in steps:
            if kind == "equal" or kind == "insert" and (d <= begin or c >= end):
                continue
            c, d = max(c, begin), max(max(c, begin), min(d, end))
            found.append(f"{' '.join(notice[a:b])} -> {' '.join(words[c:d])}")
            changed += notice[a:b] + words[c:d]
        if any(re.search(r"\d", w) or w in DECISIVE for w in changed):
            return None
        return sum(s[2] - s[1] for s in same), begin, end, found, len(changed)

    def best(self, piece: str, words: list[str], least: float) -> tuple | None:
        """The notice that fits ``words`` best: name, first and last word, bytes saved, share, differences."""
        best = None
        held = Counter(words)
        for saved, name in self.savings(piece):
            size = len(self.words[name])
            # The words must be there before their order matters.
            if (self.counts[name] & held).total() < least * size:
                continue
            hit = self.compare(name, words)
            if hit and hit[0] >= least * size and (best is None or hit[0] - hit[4] > best[0]):
                best = (hit[0] - hit[4], name, hit[1], hit[2], saved, hit[0] / size, hit[3])
        return best and best[1:]

    def find(self, block: str, offset: int, least: float) -> Iterator[tuple]:
        """Notices in ``block``: name, start, end, bytes saved, share found and differences."""
        spans = [m.span() for m in WORD.finditer(block)]
        words = [block[a:b].lower() for a, b in spans]
        first = 0
        while first < len(words):
            last = min(first + 4 * self.room, len(words))
            # Notices that begin in the last quarter are left to the next piece, which has them whole.
            owned = last if last == len(words) else last - self.room
            hits, ranges = [], [(first, last)]
            while ranges:
                a, b = ranges.pop()
                piece = block[spans[a][0]:spans[b - 1][1]] if a < b else ""
                hit = self.best(piece, words[a:b], least) if re.search(CUE, piece) else None
                if hit:
                    name, begin, end, *rest = hit
                    hits.append((a + begin, a + end, name, *rest))
                    ranges += [(a, a + begin), (a + end, b)]
            hits = sorted(h for h in hits if h[0] < owned)
            for begin, end, name, *rest in hits:
                yield name.split(" ")[0], offset + spans[begin][0], offset + spans[end - 1][1], *rest
            first = max([owned, *(h[1] for h in hits)])


# Words that tell licences apart.
DECISIVE = {"mit", "apache", "gnu", "lesser", "affero", "mozilla", "attribution", "noncommercial",
            "sharealike", "noderivatives", "attribution-noncommercial", "attribution-sharealike",
            "attribution-noderivatives", "by", "by-nc", "by-sa", "by-nd", "by-nc-sa", "by-nc-nd", "not"}


def blocks(text: str, vocabulary: set[str]) -> Iterator[tuple[int, str]]:
    """Offset and text of the lines with a cue, joined with neighbours in the same wording."""
    lines, at = [], 0
    for line in text.split("\n"):
        words = WORD.findall(line.lower())
        close = len(words) > 0 and sum(w in vocabulary for w in words) >= 0.6 * len(words)
        lines.append((at, line, bool(re.search(CUE, line)), close))
        at += len(line) + 1
    run: list = []
    for row in [*lines, (at, "", False, False)]:
        if row[2] or row[3]:
            run.append(row)
            continue
        if any(r[2] for r in run):
            yield run[0][0], "\n".join(r[1] for r in run)
        run = []


@lru_cache(maxsize=4)
def _ready(notices: tuple[tuple[str, str], ...]) -> Notices:
    return Notices(dict(notices))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  notices: Mapping[str, str] = NOTICES, least: float = 0.8) -> DataFrame:
    """One row per licence notice in a document, with its place and exact differences.

    ``start`` and ``end`` are character offsets; ``share`` is the part of the notice's
    words found in order, at least ``least``. Texts without a notice, null and empty
    ones give no row; repeated notices and repeated rows give one each.
    """
    known = tuple(sorted(notices.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = _ready(known)
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.match_substring_regex(batch.column(1), CUE), False))
            rows, found = [], []
            for i, value in enumerate(batch.column(1)):
                for offset, block in blocks(value.as_py(), ready.vocabulary):
                    for hit in ready.find(block, offset, least):
                        rows.append(i)
                        found.append(hit)
            columns = list(zip(*found)) or [()] * 6
            kinds = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                names=[key, "license", "start", "end", "saved_bytes", "share", "differences"])

    return docs.select(key, F.col(text).alias("text_")).mapInArrow(run, T.StructType([
        docs.schema[key], *T.DataType.fromDDL(
            "license string, start int, end int, saved_bytes int, share double, "
            "differences array<string>").fields]))


def license_query(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licence notices of all the folder's ``documents``."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
