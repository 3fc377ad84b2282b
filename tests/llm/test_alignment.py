import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from helpers_llm import ODD, docs, prose
from linecraft.llm.alignment import align_tokens, gallop


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(sizes):
    ends = np.cumsum(sizes).tolist()
    return list(zip([0, *ends], ends))


def plain_alignment(text, a, b):
    """Groups and links of one text, comparing each token with each."""
    ids_b = b.encode(text or "")
    pieces = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i)
              else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or b"".join(pieces) != (" " + text).encode():
        return [], [], [], []
    coded = a.encode(" " + text, add_special_tokens=False)
    spans_a = spans([len(a.id_to_token(i)) for i in coded.ids])
    spans_b = spans(list(map(len, pieces)))
    links = [(coded.ids[i], ids_b[j]) for i, (s, e) in enumerate(spans_a)
             for j, (t, f) in enumerate(spans_b) if s < f and t < e]
    groups, start = [], 0
    for end in sorted({e for _, e in spans_a} & {e for _, e in spans_b}):
        groups.append([[x for x, (_, e) in zip(ids, sp) if start < e <= end]
                       for ids, sp in ((coded.ids, spans_a), (ids_b, spans_b))])
        start = end
    return coded.ids, ids_b, groups, links


def test_alignment_matches_comparing_all_tokens(spark, files):
    texts = ["two  spaces ", "tabs\tand\nlines\n", "naïve café 日本語 🙂", "don't (stop)!! 12345", "a ▁ mark",
             "a <|endoftext|> </s> <0x41> b", "a" * 300, "\x00 \x7f é\r\n", *[prose(40, i) for i in range(12)],
             *ODD[:4], "x" * 500, "naïve café 日本語 🙂"]
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=files[1])
    expected = [plain_alignment(t, a, b) for t in texts]
    count = Counter(pair for *_, links in expected for pair in set(links))
    best = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    got = {r.doc_id: r for r in align_tokens(docs(spark, texts, extra=True), *files).collect()}
    assert len(got) == len(texts)
    for k, (ids_a, ids_b, groups, links) in enumerate(expected):
        r = got[k]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == tuple(map(len, (ids_a, ids_b, groups, links))), texts[k]
        assert r.count_sum == sum(count[p] for p in links)
        assert r.n_best == sum(count[p] == best[p[0]] for p in links)
        written = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_repeated_rows_null_ids_and_no_rows(spark, files):
    df = docs(spark, ["same text", "same text", "same text", None], ids=[1, 1, None, None])
    rows = align_tokens(df, *files).collect()
    assert len(rows) == 4 and len({r[1:] for r in rows}) == 2
    assert align_tokens(df.limit(0), *files).count() == 0


def test_galloping_finds_the_rank_of_every_needle():
    rng = np.random.default_rng(1)
    for _ in range(200):
        ends = np.unique(rng.integers(1, 300, rng.integers(1, 80)))
        needles = np.unique(np.append(rng.integers(1, ends[-1] + 1, rng.integers(0, 40)), ends[-1]))
        assert gallop(needles, ends).tolist() == np.searchsorted(ends, needles).tolist()
