import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from helpers_llm import ODD, docs, prose
from linecraft.llm.simhash import fingerprint, fingerprint_groups, link_fingerprints, nearby_codewords
from linecraft.operators.graph import components


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """Smallest index reachable over values at most two bits apart."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            least = min(group[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= 2)
            changed |= least < group[i]
            group[i] = least
    return group


def test_fingerprints_and_groups_match_a_plain_version(spark):
    texts = [*ODD, "One Two\tÀ", "one two à", "a b a b a b", *[prose(300, i) for i in range(40)]]
    texts += [t.replace(" the ", " one ", 1) for t in texts[-40:]] + [None, "same words here", "same words here"]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    expected = plain_groups([plain_fingerprint(t) for t in texts])
    rows = {r.doc_id: r for r in fingerprint_groups(docs(spark, texts, extra=True)).collect()}
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{plain_fingerprint(t):016x}" for t in texts]
    assert [rows[i].component_id for i in range(len(texts))] == expected


def test_null_ids_repeated_rows_and_no_rows(spark):
    df = docs(spark, ["a b c", "a b c", "a b c", "x y z"], ids=[5, 5, None, None])
    assert sorted(f"{r.doc_id} {r.component_id}" for r in fingerprint_groups(df).collect()) == [
        "5 5", "5 5", "None 5", "None None"]
    assert fingerprint_groups(df.limit(0)).count() == 0


def test_segments_up_to_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 1 << 21, 3000)
    b = a ^ (1 << rng.integers(0, 21, 3000)) ^ (1 << rng.integers(0, 21, 3000))
    near = [set(x) & set(y) for x, y in zip(nearby_codewords(a, 21).tolist(), nearby_codewords(b, 21).tolist())]
    assert all(near)
    assert max(len(set(x)) for x in nearby_codewords(a, 21).tolist()) <= 6


@pytest.mark.parametrize("pairwise", [2, 64])
def test_all_close_fingerprints_are_joined(spark, pairwise):
    rng = np.random.default_rng(pairwise)
    values = set()
    for centre in rng.integers(0, 2**63, 12).tolist():
        # Many fingerprints around one, some two and some more bits away from the next.
        for _ in range(25):
            values.add(centre ^ int(np.bitwise_or.reduce(1 << rng.integers(0, 64, 3, dtype=np.uint64))))
    values = sorted(v - (1 << 64) if v >= 1 << 63 else v for v in values)
    nodes = spark.createDataFrame([(v,) for v in values], "node bigint")
    labels = {r.node: r.label for r in components(link_fingerprints(nodes, pairwise)).collect()}
    expected = plain_groups([v % (1 << 64) for v in values])
    assert [labels.get(v, v) for v in values] == [values[i] for i in expected]
