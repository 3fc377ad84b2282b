import glob
import math
import re

import numpy as np
import pyarrow.parquet as pq

from helpers_llm import ODD, docs, prose
from linecraft.llm import lexical_search
from linecraft.llm.lexical_search import search, write_index

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(TERM, text or "")]


def plain_search(texts, ids, queries, k):
    found = [plain_terms(t) for t in texts]
    n_docs, n_terms = sum(map(bool, found)), sum(map(len, found))
    result = []
    for query in queries:
        scores = []
        for i, words in zip(ids, found):
            m = 50 + 50 * len(words) * n_docs // n_terms
            score = 0
            for term in set(plain_terms(query)) & set(words):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in w for w in found) + 1)))
                score += weight * (10**9 * words.count(term) // (1000 * words.count(term) + 20 * m))
            if score > 0:
                scores.append((-score, i is None, i or 0))
        result.append([(None if none else i, -s) for s, none, i in sorted(scores)[:k]])
    return result


def answers(rows, n):
    return [[(r.doc_id, r.score) for r in sorted(rows, key=lambda r: r["rank"]) if r.item_id == q] for q in range(n)]


def test_search_matches_scoring_every_document(spark, scratch, monkeypatch):
    rng = np.random.default_rng(4)
    texts = [*ODD, "Tie one", "tie ONE", "tie-one", *[prose(int(n), i) for i, n in enumerate(rng.integers(1, 400, 250))]]
    # Repeated terms, up to far more than the signatures tell apart.
    texts += [prose(30, i) + " the_of" * (3 * i) for i in range(12)]
    queries = [prose(300, 3)[:200], "the of AND to", "tie one", "é 日本 🙂", "", None, "nowhere-found", "of",
               *[" ".join(t.split()[3:30]) for t in texts[20:60]]]
    ids = [None, *range(1, len(texts))]
    df = docs(spark, texts, ids=ids, extra=True).repartition(3)
    items = spark.createDataFrame(list(enumerate(queries)) + [(7, "of")], "item_id bigint, text string")
    expected = plain_search(texts, ids, queries, 10)
    monkeypatch.setattr(lexical_search, "DOCS_PER_BLOCK", 50)
    write_index(df, f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    rows = search(index, items, k=10).collect()
    assert answers(rows, len(queries)) == expected
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 20)
    assert sorted(search(index, items, k=10).collect()) == sorted(rows)


def test_bounds_leave_most_documents_out(spark, scratch):
    # Five documents have each query's words, so no other can be among its best five.
    texts = [prose(100, i // 5) for i in range(2000)]
    write_index(docs(spark, texts).coalesce(1), f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    asked = [" ".join(texts[5 * i].split()[:40]) for i in range(20)]
    queries = lexical_search._weighed(index, asked)
    reached = 0
    for r in index.collect():
        for q, bound in enumerate(queries.bounds(r.width, r.slices, np.array(r.lengths))):
            exact = np.array([queries.score(q, lexical_search.Counter(lexical_search.terms(t)), int(m))
                              for t, m in zip(r.texts, queries.lengths(np.array(r.lengths)))])
            assert (bound >= exact).all()
            reached += (bound >= np.sort(exact)[-5]).sum()
    assert reached < 0.1 * len(asked) * len(texts)


def test_no_documents_or_no_queries(spark, scratch):
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    df = docs(spark, ["a b", "c"])
    for name, these, those in (("a", df.limit(0), items), ("b", df, items.limit(0))):
        write_index(these, f"{scratch}/{name}")
        assert search(spark.read.parquet(f"{scratch}/{name}"), those).count() == 0


def test_large_index_rows_get_row_groups_of_their_own(spark, scratch, monkeypatch):
    monkeypatch.setattr(lexical_search, "ROW_GROUP_BYTES", 1 << 16)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 1 << 17)
    write_index(docs(spark, [prose(2000, i) for i in range(60)]).coalesce(1), f"{scratch}/index")
    groups = [pq.ParquetFile(f).metadata for f in glob.glob(f"{scratch}/index/*.parquet")]
    assert sum(g.num_rows for g in groups) >= 4
    assert all(g.row_group(i).num_rows == 1 for g in groups for i in range(g.num_row_groups))
