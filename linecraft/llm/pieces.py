"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the model's pieces reads a text once. At every
position its output links name all pieces that end there; each offers to extend
the best segmentation up to its start, and the best offer wins (Viterbi). For a
unigram model an offer is worth the sum of the pieces' scores. For a BPE model
only offers count whose last two pieces the merge rules would leave apart; then
exactly one segmentation survives, the one that merging gives.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from linecraft.llm.spans import text_slices

SPACE = "▁"
NORMAL, UNKNOWN, USER_DEFINED, UNUSED, BYTE = 1, 2, 4, 5, 6
BPE = 2
CACHED_CHUNKS = 500_000
# Space marks with the letters, or the other characters, that follow. Raised digits
# count as others.
LETTER, OTHER = "[^\\W\\d_¹²³]", f"(?:(?!{SPACE})[\\W\\d_¹²³])"
WORDS = f"{SPACE}*{LETTER}+|{SPACE}*{OTHER}+|{SPACE}+"
# Space marks with all that follows up to the next one: one or more of ``WORDS``.
CHUNKS = f"{SPACE}*[^{SPACE}]+|{SPACE}+"


class Known(dict):
    """Answers found before; ``find`` works out any other and decides whether to store it."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, key):
        return self.find(key)


class PieceModel:
    """A SentencePiece model with identity normalisation."""

    def __init__(self, data: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(data)
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces \
                or any(p.type == USER_DEFINED for p in model.pieces):
            raise ValueError("only models that leave texts as they are can be used")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.merges = model.trainer_spec.model_type == BPE
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.known = {p for p in self.scores if len(p) == 1}
        self.worst = min(self.scores.values(), default=0.0) - 10
        self.names = [p.piece for p in model.pieces]
        self._apart = Known(self._stay_apart)
        # Token ids of chunks and of the words in them, as the bytes of 32-bit integers.
        self._chunks = Known(self._encode_chunk)
        # Whether all words encoded since this was last set decode to themselves.
        self._faithful = True
        self.surface = [self._bytes_of(p) for p in model.pieces]

        self.automaton = ahocorasick.Automaton()
        for i, p in enumerate(model.pieces):
            # A piece that merging never builds can't be part of a BPE result.
            if p.type == NORMAL and (not self.merges or self.merge(p.piece) == [p.piece]):
                self.automaton.add_word(p.piece, (i, len(p.piece), p.score))
        self.automaton.make_automaton()
        # If no piece reaches across words, or from letters to other characters, each word is
        # encoded once for all its occurrences.
        parted = all(re.fullmatch(WORDS, p) for p in self.scores)
        self._split_words = re.compile(WORDS if parted else "(?s).+").findall
        self._split = re.compile(CHUNKS if parted else "(?s).+").findall

    @staticmethod
    def _bytes_of(piece) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        if piece.type == UNKNOWN:
            return " ⁇ ".encode()
        return piece.piece.replace(SPACE, " ").encode() if piece.type in (NORMAL, UNUSED) else b""

    def merge(self, text: str) -> list[str]:
        """Merge neighbours by the best score, leftmost first, until none can merge."""
        parts = list(text)
        while len(parts) > 1:
            offers = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                      if a + b in self.scores]
            if not offers:
                break
            _, i = min(offers)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stay_apart(self, pair: int) -> bool:
        """Whether merging leaves two neighbouring pieces (left id * number of pieces + right id) as they are."""
        if len(self._apart) >= 4 * CACHED_CHUNKS:
            self._apart.clear()
        names = [self.names[i] for i in divmod(pair, len(self.names))]
        known = self._apart[pair] = self.merge("".join(names)) == names
        return known

    def segment(self, text: str) -> array:
        """Ids of the best segmentation of ``text``, in which spaces are marks."""
        n, n_pieces = len(text), len(self.names)
        merges, apart = self.merges, self._apart
        best: list[float | None] = [0.0] + [None] * n
        last = [(-1, 0)] * (n + 1)
        strange = [] if self.known.issuperset(text) else [
            i for i, c in enumerate(text) if c not in self.known]
        for end, (piece, size, score) in self.automaton.iter(text):
            while strange and strange[0] < end:
                self._cross(best, last, strange.pop(0))
            end += 1
            now = best[end]
            if now is not None and merges:
                continue
            start = end - size
            before = best[start]
            if before is None or now is not None and before + score <= now:
                continue
            left = last[start][0]
            if not merges or left < 0 or apart[left * n_pieces + piece]:
                best[end] = before + score
                last[end] = (piece, size)
        for at in strange:
            self._cross(best, last, at)
        found = []
        while n:
            piece, size = last[n]
            found.append(piece if piece >= 0 else text[n - 1])
            n -= size
        ids = array("i")
        for piece in reversed(found):
            if isinstance(piece, int):
                ids.append(piece)
            elif self.bytes:
                ids.extend(self.bytes[b] for b in piece.encode())
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return ids

    def _cross(self, best: list, last: list, at: int) -> None:
        """Offer to step over the unknown character at ``at``."""
        if best[at] is not None and (best[at + 1] is None or best[at] + self.worst > best[at + 1]):
            best[at + 1] = best[at] + self.worst
            last[at + 1] = (-1, 1)

    def _encode_word(self, word: str) -> bytes:
        ids = self.segment(word)
        if b"".join(map(self.surface.__getitem__, ids)) != word.replace(SPACE, " ").encode():
            # Not remembered, so that every text with this word is noticed.
            self._faithful = False
        return ids.tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        before, self._faithful = self._faithful, True
        words = self._split_words(chunk)
        ids = self._encode_word(chunk) if len(words) == 1 else b"".join(map(self._chunks.__getitem__, words))
        if self._faithful and len(chunk) < 50 and len(self._chunks) < CACHED_CHUNKS:
            self._chunks[chunk] = ids
        self._faithful &= before
        return ids

    def encode_checked(self, text: str) -> tuple[array, bool]:
        """Token ids of a text, and whether they decode to it; an empty text has none."""
        if not text:
            return array("i"), True
        if len(self._chunks) >= CACHED_CHUNKS:
            self._chunks.clear()
        self._faithful = True
        chunks = self._split(self.prefix + text.replace(" ", SPACE))
        ids = array("i", b"".join(map(self._chunks.__getitem__, chunks)))
        # Words that decode to themselves make up the text, unless it held marks for spaces.
        return ids, self._faithful and SPACE not in text or self.decode(ids) == text

    def encode(self, text: str) -> array:
        """Token ids of a text."""
        return self.encode_checked(text)[0]

    def decode(self, ids) -> str:
        """The text of token ids; bytes that form no character become replacement marks."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def load_model(data: bytes) -> PieceModel:
    """A model from its file's content, built once per process."""
    return PieceModel(data)


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text",
                 keep: Sequence[str] = ()) -> DataFrame:
    """Token ids of every whole text, and whether they decode to it; columns in ``keep`` come along.

    Null and empty texts have no tokens. A text that holds the space mark itself
    decodes with spaces in its place, so ``exact`` is false there. No other
    columns are read. The file is read once and sent along with the job.
    """
    data = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(data)
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                ids, ends, exact = array("i"), [0], []
                for value in batch.column(1).slice(a, b - a).to_pylist():
                    found, same = model.encode_checked(value or "")
                    exact.append(same)
                    ids.extend(found)
                    ends.append(len(ids))
                ends = np.array(ends, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(a, b - a) for i in (0, *range(2, 2 + len(keep)))),
                     pa.array(np.diff(ends)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(ids, np.int32)
                                                                       if ids else [], pa.int32())),
                     pa.array(exact)], names=[key, *keep, "n_tokens", "token_ids", "exact"])

    return docs.select(key, text, *keep).mapInArrow(run, T.StructType([
        *(docs.schema[c] for c in (key, *keep)), T.StructField("n_tokens", T.IntegerType()),
        T.StructField("token_ids", T.ArrayType(T.IntegerType())),
        T.StructField("exact", T.BooleanType())]))


def decode_ids(tokens: DataFrame, model_file: str, key: str = "doc_id", ids: str = "token_ids",
               out: str = "text") -> DataFrame:
    """The text of each row's token ids (null ids give a null text)."""
    data = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(data)
        for batch in batches:
            texts = [None if x is None else model.decode(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             names=[key, out])

    return tokens.select(key, ids).mapInArrow(
        run, T.StructType([tokens.schema[key], T.StructField(out, T.StringType())]))


def pieces_query(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Encode all of the folder's ``documents``; the model comes from ``TOKENIZER_DIR`` by default."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), model_file)
