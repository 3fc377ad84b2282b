"""Scores against versions that go through one text, tree or word at a time."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from helpers_llm import ODD, docs, prose
from linecraft.llm import quality_model, toxicity
from linecraft.llm.pieces import encode_texts
from linecraft.llm.quality_rules import COMMON_WORDS, language_references, quality_rules
from linecraft.llm.spans import TextBlock

CLASSES = [r"[a-z]", r"[A-Z]", r"[0-9]", r"[ \t-\r]", r"[.,;:!?'\"()-]", r"[\x00-\x7F]", r"."]


def plain_histograms(text):
    chars = Counter(next(i for i, c in enumerate(CLASSES) if re.match(c, x, re.S)) for x in text)
    known = {w for words in COMMON_WORDS.values() for w in words}
    words = Counter(w if w in known else None for w in re.findall(r"[^\x20\x09-\x0D]+", text))
    return [{k: n / max(1, h.total()) for k, n in h.items()} for h in (chars, words)]


def plain_distance(p, q):
    total = 0
    for a, b in ((p, q), (q, p)):
        total += sum(x * math.log2(2 * x / (x + b.get(k, 0))) for k, x in a.items() if x) / 2
    return math.sqrt(max(total, 0))


def test_quality_distances_match_a_plain_version(spark):
    known = [prose(100, i) for i in range(20)]
    texts = [*known, "Weird 99 %% text, no. 12!" * 10, prose(60, 3).upper(), "é ü 日本 🙂 the of and" * 8]
    df = docs(spark, texts)
    parts = [plain_histograms(t) for t in texts]
    reference = [{k: sum(p[i].get(k, 0) for p in parts) / len(texts) for k in {k for p in parts for k in p[i]}}
                 for i in (0, 1)]
    rows = {r.doc_id: r for r in quality_rules(df, language_references(df)).collect()}
    for i, (chars, words) in enumerate(parts):
        assert rows[i].char_distance == pytest.approx(plain_distance(chars, reference[0]), abs=1e-4)
        assert rows[i].word_distance == pytest.approx(
            plain_distance(words, reference[1]) / plain_distance({None: 1.0}, reference[1]), abs=1e-4)


def test_trees_match_walking_down_each(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 6)).astype(np.float32)
    model = quality_model.fit(x, (x[:, 0] * x[:, 1] > 0).astype(float), quality_model.Boosting(trees=10))
    scores = model.score(x)
    for row, score in zip(x[:100], scores):
        total = model.start
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        assert score == pytest.approx(1 / (1 + math.exp(-total)))


def plain_network(w, words, net):
    """One window through both directions, step by step."""
    h = net.hidden
    x = []
    for word in words:
        rows, chars = toxicity._rows(TextBlock(pa.array([" " + word + " "])), net)
        x.append(w["word"][rows[0]] + w["char"][chars[1:-1]].sum(0))

    def run(side, inputs):
        state, states = np.zeros(h), []
        for v in inputs:
            enter, back = v @ w["enter"][side] + w["gate_bias"][side][0], state @ w["recur"][side]
            z, r = (1 / (1 + np.exp(-(enter + back)[i * h:(i + 1) * h])) for i in (0, 1))
            new = np.tanh(enter[2 * h:] + r * back[2 * h:])
            state = z * state + (1 - z) * new
            states.append(state)
        return states

    both = np.hstack([run(0, x), run(1, x[::-1])[::-1]])
    focus = np.exp(both @ w["attend"])
    return 1 / (1 + np.exp(-(focus @ both / focus.sum() @ w["out"] + w["out_bias"][0])))


def test_network_matches_one_word_at_a_time():
    net = toxicity.Network()
    weights = {k: v * 3 if k in ("word", "char") else v for k, v in toxicity.start_weights(net).items()}
    texts = [prose(n, n) for n in (1, 5, 16, 17, 40)]
    block = TextBlock(pa.array(texts))
    first, length, text = toxicity._windows(block, net)
    begin = block.word_bounds
    expected = [plain_network(weights, texts[t].split()[f - begin[t]:f - begin[t] + n], net)
                for f, n, t in zip(first, length, text)]
    assert toxicity.score_windows(weights, block, net) == pytest.approx(expected, abs=1e-4)


def test_scores_of_no_rows_and_repeated_rows(spark):
    df = docs(spark, [prose(30, 1), prose(30, 1), *ODD], ids=[1, 1, *range(100, 100 + len(ODD))], extra=True)
    trees = quality_model.fit(np.zeros((0, 18), np.float32), np.zeros(0))
    weights = toxicity.start_weights(toxicity.Network())
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for score in (lambda d: quality_model.score_quality(d, trees), lambda d: toxicity.score_toxicity(d, weights),
                  lambda d: quality_rules(d, {}), lambda d: encode_texts(d, model)):
        rows = score(df).collect()
        assert len(rows) == len(ODD) + 2 and rows.count(rows[0]) == 2
        assert score(df.limit(0)).count() == 0
    labels = spark.createDataFrame([(1, 1, 1)], "doc_id bigint, quality int, toxic int")
    for train in (quality_model.train, toxicity.train):
        train(df.limit(0), labels)
        train(df, labels.limit(0))
