import hashlib
import re

import numpy as np

from helpers_llm import ODD, docs, prose
from linecraft.llm.exact_dedup import drop_copies, exact_groups
from linecraft.llm import near_dedup
from linecraft.llm.near_dedup import aligned_words, drop_near_copies, near_groups, similar
from linecraft.operators.graph import components


def test_exact_groups_match_a_plain_grouping(spark):
    texts = [*ODD, "a b", "ab", " a  b ", "ab", None] + ["hot text"] * 500
    df = docs(spark, texts, extra=True).repartition(20)
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    for fan_in in (2, 16):
        got = exact_groups(df, fan_in=fan_in).collect()
        assert len(got) == len(texts)
        for r in got:
            bare = re.sub(r"[\x20\x09-\x0D]", "", texts[r.doc_id] or "")
            keep = min(groups[bare])[1]
            assert (r.keep_id, r.group_size, r.kept) == (keep, len(groups[bare]), r.doc_id == keep)
            assert r.text_sha256 == hashlib.sha256(bare.encode()).hexdigest()


def test_one_row_stays_of_repeated_rows_and_null_ids(spark):
    df = docs(spark, ["a b", "a b", "a b", "c", "c"], ids=[1, 1, None, None, None], extra=True)
    assert sum(r.kept for r in exact_groups(df).collect()) == 2
    kept = drop_copies(df)
    assert kept.columns == df.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(1, "a b"), (None, "c")]
    assert drop_copies(df.limit(0)).count() == 0 and exact_groups(df.limit(0)).count() == 0


def longest_common(a, b):
    table = [[0] * (len(b) + 1)]
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(table[-1][j] + 1 if x == y else max(table[-1][j + 1], row[j]))
        table.append(row)
    return table[-1][-1]


def test_alignment_matches_the_full_table():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = (rng.integers(0, 5, rng.integers(1, 25)) for _ in range(2))
        assert aligned_words(a, b, 30) == longest_common(a.tolist(), b.tolist())


def test_near_copies_share_a_class_and_others_do_not(spark):
    texts = [prose(200, i) for i in range(6)]
    changed = []
    for k in range(30):
        words = texts[0].split()
        words[(7 * k) % 200] = "changed"
        changed.append(" ".join([*words, f"tail{k}"]))
    half = texts[1][:len(texts[1]) // 2] + prose(100, 99)
    everything = [*texts, *changed, half, *ODD, ODD[-1]]
    df = docs(spark, everything, extra=True)
    got = {r.doc_id: r for r in near_groups(df).collect()}
    assert len(got) == len(everything)
    assert {got[i].class_id for i in range(6, 36)} == {0}
    assert all(got[i].class_id == i for i in [0, 1, 2, 3, 4, 5, 36])
    last = len(everything) - 1
    assert got[last].class_id == last - 1 and not got[last].kept
    # Texts without words stay by themselves.
    assert all(got[i].kept for i in (37, 38, 39))
    kept = drop_near_copies(df)
    assert kept.columns == df.columns and kept.count() == len(everything) - 31
    assert near_groups(df.limit(0)).count() == 0


def with_changes(text, at, tag):
    words = text.split()
    for i in at:
        words[i] = f"{tag}x{i}"
    return " ".join(words)


def test_copies_with_scattered_changes_are_found(spark):
    rng = np.random.default_rng(5)
    texts = []
    for k in range(200):
        size = (10, 30, 45, 100, 300)[k % 5]
        text = " ".join(f"w{i}" for i in rng.integers(0, 5000, size))
        share = (0.13, 0.15, 0.18, 0.2)[k // 5 % 4]
        texts += [text, with_changes(text, rng.permutation(size)[:int(share * size)], f"c{k}")]
    # One changed word in the middle, and one missing word.
    texts += ["a b c d e f g h i j", "a b c d e X g h i j", "k l m n o", "k l m n"]
    got = {r.doc_id: r.class_id for r in near_groups(docs(spark, texts)).collect()}
    missed = [i for i in range(0, len(texts), 2) if got[i + 1] != i]
    assert len(missed) <= 1 and not {400, 402} & set(missed)
    assert all(got[i] == i for i in range(0, len(texts), 2))


def test_copies_that_only_resemble_their_original_join_it(spark):
    rng = np.random.default_rng(6)
    original = " ".join(f"w{i}" for i in range(200))
    copies = [with_changes(original, rng.permutation(200)[:28], f"c{k}") + f" tail{k}" for k in range(300)]
    texts = [*copies[:150], original, *copies[150:]]
    assert {r.class_size for r in near_groups(docs(spark, texts)).collect()} == {301}


def test_large_groups_of_different_texts_are_searched_whole(spark):
    rng = np.random.default_rng(7)
    # All texts share their first half; each has one near copy.
    shared = " ".join(f"s{i}" for i in range(60))
    texts = []
    for k in range(150):
        text = shared + " " + " ".join(f"w{i}" for i in rng.integers(0, 5000, 60))
        texts += [text, with_changes(text, rng.permutation(120)[:12], f"c{k}")]
    got = {r.doc_id: r.class_id for r in near_groups(docs(spark, texts)).collect()}
    assert all(got[i] == got[i + 1] == i for i in range(0, len(texts), 2))


def test_most_similar_pairs_are_found_among_templated_texts(spark):
    rng = np.random.default_rng(8)
    template = [f"t{i}" for i in range(77)]
    texts = []
    for k in range(200):
        words = [*template, *(f"w{i}" for i in rng.integers(0, 3000, 23))]
        texts.append(" ".join(words[i] for i in np.argsort(np.arange(100) * 37 % 100)))
        if k % 4 == 0:
            texts.append(with_changes(texts[-1], rng.permutation(100)[:rng.integers(1, 20)], f"c{k}"))
    coded = np.unique(" ".join(texts).split(), return_inverse=True)[1].reshape(-1, 100)
    close = [(i, j) for i in range(len(texts)) for j in range(i) if similar(coded[i], coded[j], 0.8)]
    got = {r.doc_id: r.class_id for r in near_groups(docs(spark, texts)).collect()}
    assert len(close) >= 45 and sum(got[i] == got[j] for i, j in close) >= 0.9 * len(close)
    linked = {i for pair in close for i in pair}
    assert all(got[i] == i for i in range(len(texts)) if i not in linked)


def test_copies_are_found_where_many_texts_share_every_run(spark):
    rng = np.random.default_rng(9)
    # Ten passages in four versions each, which begin and end alike.
    versions = [[f"a{p} " + " ".join(f"p{p}v{v}w{i}" for i in range(10)) + f" z{p}" for v in range(4)] for p in range(10)]
    chosen = np.unique(rng.integers(0, 4, (600, 10)), axis=0)
    texts = [" ".join(versions[p][v] for p, v in enumerate(row)) for row in chosen]
    # Passages that differ still share two of their twelve words.
    close = [(i, j) for i in range(len(texts)) for j in range(i)
             if 120 - 10 * (chosen[i] != chosen[j]).sum() >= 96]
    got = {r.doc_id: r.class_id for r in near_groups(docs(spark, texts)).collect()}
    assert len(close) >= 30 and all(got[i] == got[j] for i, j in close)
    linked = {i for pair in close for i in pair}
    assert all(got[i] == i for i in range(len(texts)) if i not in linked)


def test_texts_that_share_only_a_passage_are_not_aligned(spark, monkeypatch):
    rng = np.random.default_rng(10)
    shared = " ".join(f"s{i}" for i in range(60))
    texts = [shared + " " + " ".join(f"w{i}" for i in rng.integers(0, 5000, 60)) for _ in range(300)]
    texts.append(with_changes(texts[0], rng.permutation(120)[:12], "c"))
    aligned, confirmed = [], near_dedup._confirmed
    monkeypatch.setattr(near_dedup, "_confirmed", lambda pairs, *rest: (
        aligned.append(pairs.count()), confirmed(pairs, *rest))[1])
    got = {r.doc_id: r.class_id for r in near_groups(docs(spark, texts)).collect()}
    assert got[300] == 0 and len(set(got.values())) == 300
    # The leaders of a text's groups, and no pairs beside them.
    assert aligned[-1] <= 10


def test_no_pair_that_shares_enough_words_is_missed():
    rng = np.random.default_rng(11)
    # Few different words, so that texts repeat them and often share most.
    texts = [rng.integers(0, rng.integers(3, 12), rng.integers(5, 25)).astype(np.uint16) for _ in range(200)]
    length = np.array([len(t) for t in texts])
    counts = np.array([np.bincount(t, minlength=12) for t in texts])
    expected = {(i, j) for i in range(200) for j in range(i + 1, 200)
                if np.minimum(counts[i], counts[j]).sum() >= 0.8 * max(length[i], length[j])}
    found = near_dedup.sharing_words(np.concatenate(texts), length, lambda one, others: others > one, 0.8)
    assert {(int(i), int(j)) for i, others in found for j in others} == expected and len(expected) > 50


def test_pairs_that_join_classes_grow_with_the_texts_only():
    rng = np.random.default_rng(12)
    # Texts near one original, all in classes of their own, and some that resemble none.
    original = np.arange(100)
    texts = [np.where(rng.random(100) < 0.07, rng.integers(100, 5000, 100), original) for _ in range(200)]
    texts += [rng.integers(100, 5000, 100) for _ in range(20)]
    codes, length, label = np.concatenate(texts).astype(np.uint16), np.full(220, 100), np.arange(220)
    pairs = near_dedup.joining_pairs(codes, length, label, lambda one, others: others > one, 0.8)
    assert len(pairs) <= 2 * len(texts)
    for a, b in pairs:
        if similar(texts[a], texts[b], 0.8):
            label[label == label[b]] = label[a]
    close = [(i, j) for i in range(220) for j in range(i) if similar(texts[i], texts[j], 0.8)]
    assert len(close) > 10_000 and all(label[i] == label[j] for i, j in close)


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91)], "node bigint, leader bigint")
    assert {r.node: r.label for r in components(links).collect()} == {
        **{i: 0 for i in range(41)}, 90: 90, 91: 90}
