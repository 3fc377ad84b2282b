"""Toxicity: a bidirectional gated recurrent network with attention over text windows.

A word enters as the sum of an embedding of the whole word and embeddings of its
character trigrams, so unseen spellings share what their parts have in common.
Overlapping windows of words cover the whole text; a text is as toxic as
its worst window. The network is fitted in numpy on a bounded number of windows, which
tasks choose from a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.llm.labels import held_out, labelled_sample
from linecraft.llm.spans import TextBlock, mix, text_slices
from linecraft.session import checkpoint_root

# States of a slice's windows should fit into the processor's cache.
SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class Network:
    """Sizes, and settings of the fit.

    ``sample`` bounds the labelled documents used, ``windows`` the windows drawn at random
    from harmless ones and ``worst`` those chosen from each text. Windows of more than
    ``bytes`` bytes aren't learnt from. Windows begin every ``step`` words, at least half of
    their length, so any phrase of up to ``window - step`` words lies whole in one of them.
    """

    window: int = 16
    step: int = 8
    bytes: int = 1000
    width: int = 16
    hidden: int = 8
    word_rows: int = 1 << 13
    char_rows: int = 1 << 14
    sample: int = 6000
    windows: int = 20_000
    worst: int = 4
    epochs: int = 5
    batch: int = 512
    rate: float = 0.02
    # Whole words are learnt more slowly than their parts, which keeps rare ones from
    # being remembered.
    word_rate: float = 0.1
    folds: int = 4
    test_fold: int = 2


_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0x20


def _rows(block: TextBlock, net: Network) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows: one per word, and one per byte for the trigram around it."""
    low = _LOWER[block.data].astype(np.uint32)
    before = np.concatenate(([0x20], low))[:-1].astype(np.uint32)
    after = np.concatenate((low, [0x20]))[1:].astype(np.uint32)
    # A text's first and last byte have no neighbour in the next text.
    filled = block.offsets[:-1] < block.offsets[1:]
    before[block.offsets[:-1][filled]] = after[block.offsets[1:][filled] - 1] = 0x20
    tri = (before * np.uint32(0x9E3779B1)) ^ (low * np.uint32(0x85EBCA77)) ^ (after * np.uint32(0xC2B2AE3D))
    tri = (tri ^ (tri >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return ((block.word_hash % np.uint64(net.word_rows)).astype(np.int64),
            ((tri >> np.uint32(12)) % np.uint32(net.char_rows)).astype(np.int64))


def _windows(block: TextBlock, net: Network) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text index of every window."""
    n = block.n_words
    count = np.where(n > 0, 1 + np.maximum(0, -(-(n - net.window) // net.step)), 0)
    text = np.repeat(np.arange(block.n), count)
    k = np.arange(len(text)) - np.repeat(count.cumsum() - count, count)
    first = block.word_bounds[:-1][text] + k * net.step
    return first, np.minimum(net.window, block.word_bounds[1:][text] - first), text


def start_weights(net: Network, seed: int = 7) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    d, h = net.width, net.hidden

    def normal(*shape: int, scale: float) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    return {"word": normal(net.word_rows, d, scale=0.05), "char": normal(net.char_rows, d, scale=0.05),
            "enter": normal(2, d, 3 * h, scale=d**-0.5), "gate_bias": np.zeros((2, 1, 3 * h), np.float32),
            "recur": normal(2, h, 3 * h, scale=h**-0.5), "attend": normal(2 * h, scale=0.1),
            "out": normal(2 * h, scale=0.3), "out_bias": np.full(1, -2, np.float32),
            "line": np.array([1.0, 0.0])}


def embed(w: dict[str, np.ndarray], words: np.ndarray, chars: np.ndarray, starts: np.ndarray,
          sizes: np.ndarray) -> np.ndarray:
    """One vector per word: its own embedding plus those of its trigrams.

    ``starts`` and ``sizes`` place each word's bytes in ``chars``.
    """
    order = np.argsort(-sizes, kind="stable")
    begin, left = starts[order], np.searchsorted(np.sort(-sizes), -np.arange(1, sizes.max(initial=0) + 1),
                                                 "right")
    x = w["word"][words[order]]
    for k, n in enumerate(left.tolist()):
        x[:n] += w["char"][chars[begin[:n] + k]]
    out = np.empty_like(x)
    out[order] = x
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def _recur(w: dict[str, np.ndarray], side: int, gates: Sequence[np.ndarray],
           trace: list | None) -> list[np.ndarray]:
    """States after each step; ``gates`` holds what the words at that step put in."""
    matrix = w["recur"][side]
    h = len(matrix)
    state = np.zeros((len(gates[0]), h), np.float32)
    states = []
    for enter in gates:
        back = state @ matrix
        zr = enter[:, :2 * h] + back[:, :2 * h]
        np.negative(zr, out=zr)
        np.exp(zr, out=zr)
        zr += 1
        np.reciprocal(zr, out=zr)
        z, r = zr[:, :h], zr[:, h:]
        new = r * back[:, 2 * h:]
        new += enter[:, 2 * h:]
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((state, back[:, 2 * h:], z, r, new))
        state = new + z * (state - new)
        states.append(state)
    return states


def forward(w: dict[str, np.ndarray], ahead: Sequence[np.ndarray], behind: Sequence[np.ndarray],
            length: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Logit of each window.

    ``ahead`` and ``behind`` hold, for each word position, the gate inputs of the two
    directions. Short windows are filled up with zero vectors, which get no attention.
    """
    steps = len(ahead)
    left = _recur(w, 0, ahead, trace)
    right = _recur(w, 1, behind[::-1], trace)[::-1]
    h = left[0].shape[1]
    focus = np.stack([a @ w["attend"][:h] + b @ w["attend"][h:] for a, b in zip(left, right)])
    focus[np.arange(steps)[:, None] >= length] = -np.inf
    focus = np.exp(focus - focus.max(0))
    focus /= focus.sum(0)
    pooled = np.zeros((len(length), 2 * h), np.float32)
    for t in range(steps):
        pooled[:, :h] += focus[t][:, None] * left[t]
        pooled[:, h:] += focus[t][:, None] * right[t]
    if trace is not None:
        trace.append((np.concatenate((left, right), 2), focus, pooled))
    return pooled @ w["out"] + w["out_bias"][0]


def backward(w: dict[str, np.ndarray], trace: list, error: np.ndarray
             ) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the weights and of both directions' gate inputs, given those of the logits."""
    states, focus, pooled = trace.pop()
    h, steps = w["recur"].shape[1], len(states)
    to_pool = error[:, None] * w["out"]
    to_focus = (states * to_pool).sum(2)
    to_focus = focus * (to_focus - (focus * to_focus).sum(0))
    to_states = focus[:, :, None] * to_pool + to_focus[:, :, None] * w["attend"]
    grad = {"out": pooled.T @ error, "out_bias": error.sum(keepdims=True),
            "attend": np.einsum("tn,tnh->h", to_focus, states),
            "recur": np.zeros_like(w["recur"])}
    to_gates = np.zeros((2, steps, states.shape[1], 3 * h), np.float32)
    for side in (1, 0):
        carry = np.zeros((states.shape[1], h), np.float32)
        for k in reversed(range(steps)):
            state, back_new, z, r, new = trace.pop()
            t = steps - 1 - k if side else k
            carry = carry + to_states[t, :, side * h:(side + 1) * h]
            to_new = carry * (1 - z) * (1 - new**2)
            to_z = carry * (state - new) * z * (1 - z)
            to_r = to_new * back_new * r * (1 - r)
            to_gates[side, t] = np.concatenate((to_z, to_r, to_new), 1)
            back = np.concatenate((to_z, to_r, to_new * r), 1)
            grad["recur"][side] += state.T @ back
            carry = carry * z + back @ w["recur"][side].T
    return grad, to_gates


def seen_rows(block: TextBlock, labels: np.ndarray, net: Network) -> np.ndarray:
    """In how many texts of each label every embedding row occurs: words first, then trigrams."""
    words, chars = _rows(block, net)
    out = []
    for rows, owner, size in ((words, block.word_text, net.word_rows),
                              (chars, np.repeat(np.arange(block.n), np.diff(block.offsets)), net.char_rows)):
        pairs = np.unique(owner * size + rows)
        out.append([np.bincount(pairs[labels[pairs // size] == k] % size, minlength=size) for k in (0, 1)])
    return np.concatenate(out, axis=1)


def telling(seen: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
    """How much more often each row occurs in texts of label 1 than in others (log ratio)."""
    good, bad = seen / np.maximum(1, n_texts)[:, None]
    return np.log((bad + 0.01) / (good + 0.01))


def tell_windows(block: TextBlock, net: Network, ratios: np.ndarray) -> np.ndarray:
    """How telling the most telling word of each window is."""
    words, chars = _rows(block, net)
    if not len(words):
        return np.zeros(0)
    # reduceat takes the most telling trigram from each word to the next one; the space
    # between words tells next to nothing.
    best = np.maximum.reduceat(ratios[net.word_rows:][chars], block.starts) + ratios[words]
    first, length, _ = _windows(block, net)
    return np.maximum.reduceat(np.append(best, -np.inf), np.column_stack((first, first + length)).ravel())[::2]


def _add_up(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the values that fall on each of ``size`` rows."""
    return np.column_stack([np.bincount(rows, v, size) for v in values.T]).astype(np.float32)


class Fit:
    """A network in training on labelled windows, each given as a text of its own."""

    def __init__(self, net: Network, ratios: np.ndarray, seed: int = 7):
        self.net, self.rng, self.count = net, np.random.default_rng(seed), 0
        self.weights = start_weights(net, seed)
        # The fit starts from what the counts already tell.
        self.weights["char"][:, 0] += (ratios[net.word_rows:] / 4).astype(np.float32)
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items() if k != "line"}

    def run(self, windows: pa.Array, labels: np.ndarray, epochs: range) -> None:
        """Train on all windows once in each of ``epochs``; later ones take smaller steps."""
        net, w = self.net, self.weights
        block = TextBlock(windows)
        words, chars = _rows(block, net)
        starts, sizes = block.starts, block.ends - block.starts
        first, length, y = block.word_bounds[:-1], block.n_words, labels.astype(np.float32)
        for epoch in epochs:
            for chosen in np.array_split(self.rng.permutation(len(y)), max(1, len(y) // net.batch)):
                at = first[chosen] + np.arange(net.window)[:, None]
                real = np.arange(net.window)[:, None] < length[chosen]
                word = at[real]
                x = np.zeros((*at.shape, net.width), np.float32)
                x[real] = embed(w, words[word], chars, starts[word], sizes[word])
                trace: list = []
                gates = [x @ w["enter"][side] + w["gate_bias"][side] for side in (0, 1)]
                logit = forward(w, *gates, length[chosen], trace)
                error = ((_sigmoid(logit) - y[chosen]) / len(chosen)).astype(np.float32)
                grad, to_gates = backward(w, trace, error)
                flat = to_gates.reshape(2, -1, to_gates.shape[-1])
                grad["gate_bias"] = flat.sum(1, keepdims=True)
                grad["enter"] = x.reshape(-1, net.width).T @ flat
                to_x = sum(to_gates[side] @ w["enter"][side].T for side in (0, 1))[real]
                grad["word"] = _add_up(words[word], to_x, net.word_rows)
                size = sizes[word]
                byte = np.repeat(starts[word] - (size.cumsum() - size), size) + np.arange(size.sum())
                grad["char"] = _add_up(chars[byte], np.repeat(to_x, size, axis=0), net.char_rows)
                self._step(grad, net.rate * (1 - epoch / net.epochs))

    def _step(self, grad: dict[str, np.ndarray], rate: float) -> None:
        self.count += 1
        rate *= np.sqrt(1 - 0.999**self.count) / (1 - 0.9**self.count)
        for k, g in grad.items():
            m, v = self.moments[k]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            pace = rate * self.net.word_rate if k == "word" else rate
            self.weights[k] -= (pace * m / (np.sqrt(v) + 1e-7)).astype(np.float32)


def calibrate(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Slope and shift that turn the scores of whole texts into probabilities (logistic fit).

    The worst of many windows scores higher than a single one.
    """
    start = line = np.array([1.0, 0.0])
    if len(np.unique(labels)) < 2:
        return start
    x = np.column_stack((_logit(scores), np.ones(len(labels))))
    for _ in range(30):
        p = _sigmoid(x @ line)
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.1, 0.01])
        step = np.linalg.solve(bend, x.T @ (labels - p) - np.array([0.1 * (line[0] - 1), 0.01 * line[1]]))
        # Where all scores are far from the middle, a full step would leap over the best line.
        line = line + np.clip(step, -1, 1)
    return line if line[0] > 0 else start


def score_texts(w: dict[str, np.ndarray], block: TextBlock, net: Network = Network()) -> np.ndarray:
    """Probability that each text is toxic, by its worst window; 0 without words."""
    out = np.zeros(block.n)
    np.maximum.at(out, _windows(block, net)[2], score_windows(w, block, net))
    return np.where(block.n_words > 0, _sigmoid(w["line"][0] * _logit(out) + w["line"][1]), 0)


def score_windows(w: dict[str, np.ndarray], block: TextBlock, net: Network) -> np.ndarray:
    """Probability that each window is toxic."""
    if not len(block.starts):
        return np.zeros(0)
    words, chars = _rows(block, net)
    first, length, text = _windows(block, net)
    _, one, which = np.unique(block.word_hash, return_index=True, return_inverse=True)
    x = embed(w, words[one], chars, block.starts[one], (block.ends - block.starts)[one])

    # Each text is laid out in blocks of ``step`` words, with one block of filling
    # behind it; window k is then block k and the start of block k + 1.
    count = np.bincount(text, minlength=block.n)
    begin = np.cumsum(count + (count > 0)) - count - (count > 0)
    place = begin[block.word_text] * net.step + np.arange(len(words)) - block.word_bounds[block.word_text]
    blocks = int((count + (count > 0)).sum())
    index = np.full(blocks * net.step, len(one))
    index[place] = which
    window = begin[text] + np.arange(len(text)) - (count.cumsum() - count)[text]
    lengths = np.ones(blocks - 1, np.int64)
    lengths[window] = length
    gates = []
    for side in (0, 1):
        rows = np.vstack((x @ w["enter"][side], np.zeros((1, 3 * net.hidden), np.float32)))
        laid = (rows + w["gate_bias"][side])[index].reshape(blocks, net.step, -1)
        gates.append([laid[:-1, t] if t < net.step else laid[1:, t - net.step]
                      for t in range(net.window)])
    return _sigmoid(forward(w, *gates, lengths)[window].astype(float))


def _each_slice(rows: DataFrame, schema: str, measure) -> DataFrame:
    """``measure(block, ids, labels)`` for each slice of the sample's texts; it returns columns."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(0), SLICE_BYTES):
                part = batch.slice(a, b - a)
                columns = measure(TextBlock(part.column(0)), part.column(1).to_numpy(), part.column(2).to_numpy())
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=names)

    return rows.select("text", "number", "label").mapInArrow(run, schema)


def _window_texts(block: TextBlock, net: Network, chosen: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The text that each chosen window belongs to, and its words; overlong ones are left out."""
    first, length, text = _windows(block, net)
    begin, end = block.starts[first[chosen]], block.ends[(first + length - 1)[chosen]]
    short = end - begin <= net.bytes
    data = block.data.tobytes()
    return text[chosen][short], [data[a:b].decode() for a, b in zip(begin[short], end[short])]


def _highest(value: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest values of each text."""
    order = np.lexsort((-value, text))
    return order[np.arange(len(order)) - np.searchsorted(text, text[order]) < n]


def train(docs: DataFrame, labels: DataFrame, net: Network = Network(), key: str = "doc_id",
          text: str = "text") -> dict[str, np.ndarray]:
    """Fit the network on at most ``net.sample`` labelled documents outside the test fold.

    Texts stay in the tasks. The driver gets how often each embedding row occurs, a few
    windows of each text and, from a fifth of the texts, which is kept out of the fit, the
    scores for calibration. With one label only, the weights stay as they start.
    """
    checkpoint_root(docs.sparkSession)
    sample = labelled_sample(docs, labels, "toxic", net.folds, net.test_fold, net.sample, key, text) \
        .withColumn("number", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 40))).checkpoint()
    aside = F.col("number") % 5 == 4
    rows, rest = sample.filter(~aside), sample.filter(aside)

    n_texts = np.zeros(2)
    for r in rows.groupBy("label").count().collect():
        n_texts[r.label] = r["count"]
    if not n_texts.all():
        return start_weights(net)
    size = net.word_rows + net.char_rows

    def count_rows(block, numbers, labels):
        seen = seen_rows(block, labels, net).ravel()
        return np.flatnonzero(seen), seen[seen > 0]

    seen = np.zeros(2 * size)
    total = _each_slice(rows, "place bigint, n bigint", count_rows).groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    seen[total["place"].to_numpy()] = total["n"].to_numpy()
    ratios = telling(seen.reshape(2, size), n_texts)
    drawn = max(1, round(net.windows / n_texts[0]))

    def first_windows(block, numbers, labels):
        """Most windows of a toxic text are harmless, so only its most telling ones are taken."""
        text = _windows(block, net)[2]
        place = np.arange(len(text)) - np.searchsorted(text, text)
        chance = mix(mix(numbers[text].astype(np.uint64)) + place.astype(np.uint64)) / 2.0**64
        toxic = labels[text] == 1
        best = _highest(np.where(toxic, tell_windows(block, net, ratios), chance), text, max(net.worst, drawn))
        rank = np.arange(len(best)) - np.searchsorted(text[best], text[best])
        chosen = best[rank < np.where(toxic[best], net.worst, drawn)]
        text, windows = _window_texts(block, net, chosen)
        return pa.array(windows, pa.string()), labels[text].astype(np.int32)

    def collected(frame: DataFrame) -> tuple[pa.Array, np.ndarray]:
        found = frame.orderBy("window", "label").toArrow()
        windows = pa.array(found["window"].to_pylist(), pa.string())
        return windows, found["label"].to_numpy().astype(int)

    fit = Fit(net, ratios)
    windows, y = collected(_each_slice(rows, "window string, label int", first_windows))
    fit.run(windows, y, range(net.epochs - 2))
    half_fitted = fit.weights

    def mistaken_windows(block, numbers, labels):
        """Harmless windows that still look toxic teach more than new ones."""
        text, score = _windows(block, net)[2], score_windows(half_fitted, block, net)
        worst = _highest(score, text, net.worst)
        text, windows = _window_texts(block, net, worst[(score[worst] > 0.1) & (labels[text[worst]] == 0)])
        return pa.array(windows, pa.string()), labels[text].astype(np.int32)

    more, z = collected(_each_slice(rows, "window string, label int", mistaken_windows))
    keep = (y == 1) | (np.arange(len(y)) % 2 == 0)
    fit.run(pa.concat_arrays([windows.filter(pa.array(keep)), more]), np.concatenate((y[keep], z)),
            range(net.epochs - 2, net.epochs))

    fitted = fit.weights

    def whole_scores(block, numbers, labels):
        return score_texts(fitted, block, net), labels.astype(np.int32)

    scores = _each_slice(rest, "score double, label int", whole_scores).toArrow()
    return fitted | {"line": calibrate(scores["score"].to_numpy(), scores["label"].to_numpy())}


def score_toxicity(docs: DataFrame, model: dict[str, np.ndarray], net: Network = Network(),
                   key: str = "doc_id", text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Score every whole text; null and empty texts score 0, repeated rows alike.

    No column besides ``text`` takes part in a score.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(a, b - a)
                score = score_texts(model, TextBlock(part.column(1)), net)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(score),
                     pa.array((score >= threshold).astype(np.int32))],
                    names=[key, "held_out", "score", "predicted"])

    rows = docs.select(key, text, held_out(key, net.folds, net.test_fold).alias("held_out"))
    return rows.mapInArrow(run, T.StructType([
        docs.schema[key], T.StructField("held_out", T.BooleanType()),
        T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]))


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the folder's ``labels`` and score all its ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_toxicity(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
