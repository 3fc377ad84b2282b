import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from helpers_llm import ODD, docs, prose
from linecraft.llm import quality_model, toxicity
from linecraft.llm.license_scan import scan_licenses
from linecraft.llm.license_texts import NOTICES
from linecraft.llm.pieces import PieceModel, decode_ids, encode_texts
from linecraft.llm.quality_rules import keep_good, language_references, quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1
                for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_verdicts(spark):
    good = [prose(120, i) for i in range(40)]
    bad = [" ".join(w + "%%%" for w in prose(120, 50).split()), ("same old line here again\n" * 30)]
    texts = [*good, *bad, *ODD, "a b\n\na b\n a b\nc #|"]
    df = docs(spark, texts, extra=True)
    references = language_references(df)
    rows = {r.doc_id: r for r in quality_rules(df, references).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        r = rows[i]
        n = plain_counts(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 10 or 100 * n[4] > 20 * n[0])
    assert all(rows[i].kept for i in range(40)) and not rows[40].kept and not rows[41].kept
    assert keep_good(df, references).columns == df.columns
    assert {r.doc_id for r in keep_good(df, references).collect()} == {i for i in rows if rows[i].kept}
    assert quality_rules(df.limit(0), language_references(df.limit(0))).count() == 0


def test_trees_learn_and_score_odd_texts(spark):
    texts = [prose(60, i) if i % 2 else prose(60, i).upper() for i in range(200)] + ODD
    df = docs(spark, texts, extra=True)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(3, None), (None, 1)],
                                   "doc_id bigint, quality int")
    model = quality_model.train(df, labels)
    rows = {r.doc_id: r for r in quality_model.score_quality(df, model).collect()}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows.values())
    tested = [i for i in range(200) if rows[i].held_out]
    assert len(tested) > 40 and np.mean([rows[i].predicted == i % 2 for i in tested]) > 0.95
    nothing = quality_model.train(df, labels.limit(0))
    assert {r.score for r in quality_model.score_quality(df, nothing).collect()} == {0.5}


def test_network_gradients_match_differences():
    net = toxicity.Network(window=5, step=3, width=4, hidden=3)
    w = {k: v.astype(np.float64) for k, v in toxicity.start_weights(net).items()}
    rng = np.random.default_rng(1)
    gates = rng.standard_normal((2, 5, 6, 9))
    length = np.array([5, 5, 3, 1, 4, 5])
    trace = []
    toxicity.forward(w, *gates, length, trace)
    grad, to_gates = toxicity.backward(w, trace, np.ones(6))
    for name in ("recur", "attend", "out"):
        at = tuple(0 for _ in w[name].shape)
        totals = []
        for step in (1e-3, -1e-3):
            w[name][at] += step
            totals.append(toxicity.forward(w, *gates, length).sum())
            w[name][at] -= step
        assert grad[name][at] == pytest.approx((totals[0] - totals[1]) / 2e-3, abs=2e-3)
    gates[1, 2, 0, 4] += 1e-3
    assert np.isfinite(to_gates).all()


def test_toxic_words_are_found_anywhere_in_a_text(spark):
    def toxic(i):
        words = prose(80, i).split()
        # An insult made up for the test, at changing places and with changing ends.
        for k in range(3):
            words[(i * 7 + 29 * k) % 80] = "zwurgo" + "abc"[k]
        return " ".join(words)

    texts = [toxic(i) if i % 4 == 0 else prose(80, i) for i in range(1200)] + ODD
    df = docs(spark, texts, extra=True)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1200)], "doc_id bigint, toxic int")
    rows = {r.doc_id: r for r in toxicity.score_toxicity(df, toxicity.train(df, labels)).collect()}
    assert len(rows) == len(texts) and rows[1200].score == rows[1201].score == 0
    tested = [i for i in range(1200) if rows[i].held_out]
    assert np.mean([rows[i].predicted == (i % 4 == 0) for i in tested]) > 0.95


def test_windows_cover_every_word():
    net = toxicity.Network()
    for n in (0, 1, 15, 16, 17, 28, 29, 100):
        block = toxicity.TextBlock(pa.array(["x " * 3, "w " * n]))
        first, length, text = toxicity._windows(block, net)
        seen = {j for a, b, t in zip(first, length, text) if t == 1 for j in range(a, a + b)}
        assert seen == set(range(3, 3 + n))


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


TEXTS = ["", " ", "  two  spaces ", "tabs\tand\nlines\n", "naïve café 日本語 🙂", "aaaaaaaaaa", "don't (stop)!! 123"]


def test_pieces_equal_those_of_the_library(spark, model_file):
    texts = TEXTS + [prose(200, 5), ODD[4][:3000]]
    with open(model_file, "rb") as file:
        data = file.read()
    theirs = SentencePieceProcessor(model_proto=data)
    ours = PieceModel(data)
    assert [list(ours.encode(t)) for t in texts] == theirs.encode(texts)
    # The same pieces read as a unigram model. Its lowest scores would drown the others in
    # the library's 32-bit sums.
    proto = sentencepiece_model_pb2.ModelProto.FromString(data)
    proto.trainer_spec.model_type = 1
    for piece in proto.pieces:
        piece.score = max(piece.score, -32000)
    data = proto.SerializeToString()
    ours, theirs = PieceModel(data), SentencePieceProcessor(model_proto=data)
    assert [list(ours.encode(t)) for t in texts] == theirs.encode(texts)


def test_encoding_round_trip(spark, model_file):
    texts = TEXTS + ODD
    tokens = encode_texts(docs(spark, texts, extra=True), model_file)
    assert all(r.exact and r.n_tokens == len(r.token_ids) for r in tokens.collect())
    back = {r.doc_id: r.text for r in decode_ids(tokens, model_file).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}


def test_licences_by_wording(spark):
    wrapped = NOTICES["MIT"].replace(", free of charge", "\n, free of cost")
    texts = ["x\nReleased under the MIT License.\ny", "Licensed under CC BY-NC 4.0.", f"intro\n{wrapped}\nend",
             "Licensed under the Apache License, Version 1.1.", "A license to thrill.",
             "Licensed under CC BY 4.0. Released under the MIT License.", *ODD]
    got = scan_licenses(docs(spark, texts, extra=True)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [
        (0, "MIT"), (1, "CC-BY-NC-4.0"), (2, "MIT"), (5, "CC-BY-4.0"), (5, "MIT")]
    by_doc = {r.doc_id: r for r in got}
    assert texts[0][by_doc[0].start:by_doc[0].end] == "Released under the MIT License"
    assert by_doc[2].differences == ["charge -> cost"]


def test_licences_in_long_and_crowded_texts(spark):
    half = [NOTICES[n][len(NOTICES[n]) // 2:] for n in ("MIT", "BSD-3-Clause", "GPL-3.0", "Apache-2.0")]
    filler = prose(10_000, 1)
    texts = ["Released under the MIT License. " * 5000, f"{filler} {NOTICES['MIT']} {filler}",
             "\n".join([*half, "Released under the MIT License."]),
             NOTICES["BSD-3-Clause"].replace("copyright holder", "owner"), NOTICES["GPL-2.0"]]
    found = [[] for _ in texts]
    for r in scan_licenses(docs(spark, texts + texts[-1:]), key="doc_id").filter("doc_id < 5").collect():
        found[r.doc_id].append((r.license, texts[r.doc_id][r.start:r.end]))
    assert found[0] == [("MIT", "Released under the MIT License")] * 5000
    assert found[1] == [("MIT", NOTICES["MIT"][:-1])]
    assert found[2] == [("MIT", "Released under the MIT License")]
    assert [x[0] for x in found[3] + found[4]] == ["BSD-3-Clause", "GPL-2.0"]


def test_licences_of_no_rows_and_repeated_rows(spark):
    df = docs(spark, ["Released under the MIT License."] * 2, ids=[None, None], extra=True)
    assert [r.license for r in scan_licenses(df).collect()] == ["MIT", "MIT"]
    assert scan_licenses(df.limit(0)).count() == 0
