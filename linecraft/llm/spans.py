"""Vectorised text measurements over Arrow string columns.

Texts are measured on their UTF-8 bytes with numpy, a slice of about a megabyte
at a time, so memory stays bounded by the longest single text and no Python
code runs per word. Words are maximal runs of bytes other than space, tab,
newline, vertical tab, form feed and carriage return. Any span (a word, a line)
gets a 64-bit hash from one running sum, so spans of any length compare in
constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Bytes that begin a code point (all but UTF-8 continuation bytes).
LEAD = (np.arange(256) & 0xC0) != 0x80

_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INV = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for offsets 0 to n."""
    if len(_powers[0]) <= n:
        size = max(n + 1, 2 * SLICE_BYTES)
        for i, base in enumerate((_BASE, _BASE_INV)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class TextBlock:
    """A slice of a text column as bytes, with word and line spans and hashes."""

    def __init__(self, texts: pa.Array):
        if texts.null_count:
            texts = texts.fill_null("")
        width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, offsets, data = texts.buffers()
        self.n = len(texts)
        if self.n == 0 or data is None:
            self.offsets, self.data = np.zeros(self.n + 1, np.int64), np.zeros(0, np.uint8)
            return
        at = np.frombuffer(offsets, width)[texts.offset:texts.offset + self.n + 1]
        self.offsets = (at - at[0]).astype(np.int64)
        self.data = np.frombuffer(data, np.uint8)[at[0]:at[-1]]

    @cached_property
    def _marks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inside = ~SPACE[self.data]
        cut = np.zeros(len(self.data) + 1, bool)
        cut[self.offsets] = True
        before = np.concatenate(([False], inside))
        after = np.concatenate((inside, [False]))
        starts = np.flatnonzero(after & (~before | cut))
        ends = np.flatnonzero(before & (~after | cut))
        return inside, starts, ends

    @property
    def inside(self) -> np.ndarray:
        """Whether each byte belongs to a word."""
        return self._marks[0]

    @property
    def starts(self) -> np.ndarray:
        return self._marks[1]

    @property
    def ends(self) -> np.ndarray:
        return self._marks[2]

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Index of each text's first word, and one past the last."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_bounds)

    @cached_property
    def word_text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(self.n), self.n_words)

    @cached_property
    def _sums(self) -> np.ndarray:
        powers, _ = _power_tables(len(self.data))
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_CODES[self.data] * powers[:len(self.data)], out=out[1:])
        return out

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span; equal bytes give equal hashes."""
        _, inverse = _power_tables(len(self.data))
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts]
                   + (ends - starts).astype(np.uint64))

    @cached_property
    def word_hash(self) -> np.ndarray:
        return self.span_hash(self.starts, self.ends)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags (one per byte) in each text."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.offsets])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every newline-separated line with a word."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate((self.offsets[:-1], breaks + 1))
        text = np.concatenate((np.arange(self.n),
                               np.searchsorted(self.offsets, breaks, "right") - 1))
        order = np.lexsort((starts, text))
        starts, text = starts[order], text[order]
        ends = np.empty_like(starts)
        ends[:-1] = starts[1:] - 1
        last = np.ones(len(starts), bool)
        last[:-1] = text[1:] != text[:-1]
        ends[last] = self.offsets[1:][text[last]]
        words = np.searchsorted(self.starts, starts) < np.searchsorted(self.starts, ends)
        return starts[words], ends[words], text[words]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        h = self.word_hash
        n = len(h) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.word_text[:n] == self.word_text[size - 1:])
        total = h[first].copy()
        for k in range(1, size):
            total = total * _BASE + h[first + k]
        return first, mix(total)


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs twice or more, and whether an equal one precedes it."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    twice = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, again


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text, or of one longer text."""
    if pa.types.is_large_string(texts.type) or pa.types.is_string(texts.type):
        sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0))
    else:
        raise TypeError(f"expected a string column, not {texts.type}")
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total + size > limit and i > start:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
