"""Small made-up document tables for the tests of the training-data operators."""

import random

DOCS = "doc_id bigint, text string, lang string, source string, n_chars int"


def docs(spark, texts, ids=None, extra=False):
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", f"s{k % 3}", len(t or "")) for k, (i, t) in enumerate(zip(ids, texts))]
    df = spark.createDataFrame(rows, DOCS)
    # Names that operators use themselves must not disturb them.
    return df.selectExpr("*", "1 AS size", "'x' AS kept", "2 AS id_text", "3 AS row") if extra else df


def prose(n, seed):
    """``n`` invented words, many of them common ones."""
    rng = random.Random(seed)
    common = ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it"]
    return " ".join(rng.choice(common) if rng.random() < 0.4 else
                    "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(3, 9)))
                    for _ in range(n))


ODD = [None, "", " \t\n", "a", "x" * 200_000, "word " * 30_000, "é ü 日本 🙂", "one two three four five"]
