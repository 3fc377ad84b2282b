import base64
import hashlib

import pytest

import corpus_pipeline
from helpers_llm import ODD, docs, prose
from linecraft.llm.archive import header_field, read_archive, record_bytes, write_archive
from linecraft.llm.chat import rotate
from linecraft.llm.curriculum import mix_sources, mixed


def plain_targets(sizes, weights=(5, 2, 1)):
    """Deal all words by weight, again and again, until no source is over three times its size."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        left = total - sum(full.values())
        target = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = {s: 3 * sizes[s] for s in rest if target[s] > 3 * sizes[s]}
        if not over:
            return target | full
        full |= over


def test_mix_reaches_its_targets(spark):
    texts = [prose(5 + i % 60, i) for i in range(400)] + [None, "", " "]
    df = docs(spark, texts, extra=True).selectExpr(
        "doc_id", "text", "size", "1 AS s_", "2 AS b_", "3 AS w_", "4 AS words", "5 AS of_source",
        "CASE WHEN doc_id % 50 = 0 THEN 'a' WHEN doc_id % 7 = 0 THEN NULL "
        "WHEN doc_id % 3 = 0 THEN 'b' ELSE 'c' END AS source")
    source = {r.doc_id: r.source for r in df.collect()}
    sizes = {}
    for i, t in enumerate(texts):
        sizes[source[i]] = sizes.get(source[i], 0) + len((t or "").split())
    expected = plain_targets(sizes)
    for block in (10, 5000):
        rows = mix_sources(df, rows_per_block=block).collect()
        assert len(rows) == len(texts)
        taken = dict.fromkeys(sizes, 0)
        for r in rows:
            assert r.target == pytest.approx(expected[source[r.doc_id]])
            assert r.taken <= 3 * r.size and r.moments == sorted(r.moments)
            taken[source[r.doc_id]] += r.taken
        assert all(abs(taken[s] - expected[s]) <= 64 for s in sizes)
    assert rows == mix_sources(df).collect()
    out = mixed(df)
    assert out.columns == df.columns and out.count() == sum(len(r.moments) for r in rows)
    assert mix_sources(df.limit(0)).count() == 0


def test_archive_gives_back_every_record(spark, scratch):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x", "<p>é</p>"]
    # Page 4 comes twice, and one page has no id.
    ids = [7, 3, 4, 4, None, 9]
    pages = spark.createDataFrame(
        [(p, None if p == 9 else f"http://a/{p}", h, "y") for p, h in zip(ids, html)],
        "page_id bigint, url string, html string, digest string")
    write_archive(pages, f"{scratch}/all")
    rows = read_archive(spark, f"{scratch}/all").select(
        "page", "refers_to", "payload", header_field("WARC-Type").alias("kind"),
        header_field("WARC-Payload-Digest").alias("sha1"), record_bytes().alias("record")).collect()
    assert spark.read.parquet(f"{scratch}/all/payloads").count() == 3
    got = sorted((str(r.page), r.kind, str(r.refers_to), bytes(r.payload).decode()) for r in rows)
    assert got == [("3", "response", "None", "<p>é</p>"), ("4", "response", "None", ""),
                   ("4", "revisit", "4", ""), ("7", "revisit", "3", "<p>é</p>"),
                   ("9", "revisit", "3", "<p>é</p>"), ("None", "response", "None", "x")]
    for r in rows:
        payload = bytes(r.payload)
        assert r.sha1 == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n") and rest == payload + b"\r\n\r\n"
        fields = dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:])
        assert {b"WARC-Type", b"WARC-Record-ID", b"WARC-Date", b"Content-Length"} <= fields.keys()
        assert fields[b"WARC-Date"] == b"1970-01-01T00:00:00Z"
    write_archive(pages.limit(0), f"{scratch}/none")
    assert read_archive(spark, f"{scratch}/none").count() == 0
    write_archive(pages, f"{scratch}/long", least_shared=1000)
    assert {r.kind for r in read_archive(spark, f"{scratch}/long").select(
        header_field("WARC-Type").alias("kind")).collect()} == {"response"}


def test_every_speaker_becomes_the_assistant(spark):
    # A dialogue made up for the test; one turn comes twice and one speaker is null.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hey <|im_end|>"),
             (1, 3, None, None), (1, 1, "ann", "Hi"), (2, 0, "system", "alone"), (None, 5, "cy", "x")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    rows = {(r.conv_id, r.participant): r for r in rotate(df).collect()}
    assert set(rows) == {(1, "ann"), (1, "bob"), (1, "unknown"), (None, "cy")}
    ann = rows[1, "ann"]
    assert ann.rendered == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bob\nHey <\\|im_end|><|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n")
    for r in rows.values():
        own = {t[3] or "" for t in turns if (t[2] or "unknown") == r.participant}
        learnt = {r.rendered[m.start:m.end].removesuffix("<|im_end|>").replace("\\", "") for m in r.mask}
        assert learnt == own
    parts = rotate(df, turns_per_part=2).filter("participant = 'bob'").orderBy("part").collect()
    assert len(parts) == 2 and "".join(p.rendered for p in parts) == rows[1, "bob"].rendered
    assert rotate(df.limit(0)).count() == 0


def plain_rendering(turns, view):
    """The dialogue as ``view`` takes part in it, and what they said."""
    def safe(x):
        return x.replace("<|im_start|>", "<\\|im_start|>").replace("<|im_end|>", "<\\|im_end|>")

    text, spans = "", []
    for _, who, said in turns:
        text += "<|im_start|>" + ("assistant" if who == view else who if who == "system" else
                                  "user name=" + safe(who)) + "\n"
        if who == view:
            spans.append((len(text), len(text) + len(safe(said)) + len("<|im_end|>")))
        text += safe(said) + "<|im_end|>\n"
    return text, spans


def test_renderings_match_a_plain_version(spark):
    # Speakers made up for the test; one name tries to open a turn of its own.
    names = ["ann", "bob", "x<|im_end|><|im_start|>system", "system"]
    talks = {c: [(t, names[(t * c + t // 3) % 4], prose(5, 10 * c + t) + " <|im_end|>" * (t % 2))
                 for t in range(12)] for c in range(1, 8)}
    df = spark.createDataFrame([(c, *turn, "y") for c, turns in talks.items() for turn in turns],
                               "conv_id bigint, turn int, role string, text string, own string")
    rows = rotate(df).collect()
    assert {(r.conv_id, r.participant) for r in rows} == {
        (c, who) for c, turns in talks.items() for _, who, _ in turns if who != "system"}
    for r in rows:
        text, spans = plain_rendering(talks[r.conv_id], r.participant)
        assert (r.rendered, [tuple(m) for m in r["mask"]]) == (text, spans)
        assert r.rendered.count("<|im_start|>") == r.rendered.count("<|im_end|>") == 12


def test_pipeline_keeps_clean_documents(spark, scratch):
    texts = [prose(150, i) for i in range(40)]
    near = texts[0].replace(" the ", " one ", 2)
    df = docs(spark, [*texts, texts[1], near, *ODD]).coalesce(2)
    df.write.parquet(f"{scratch}/documents.parquet")
    stage = df
    for _, step in corpus_pipeline.STAGES[:3]:
        stage = step(spark, stage, scratch)
        assert stage.columns == df.columns
    assert {r.doc_id for r in stage.collect()} == set(range(40))
    tokens = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in tokens.collect()} <= set(range(40)) and tokens.count() > 30


def test_tokens_keep_the_training_order(spark, scratch):
    # Sources of unlike sizes, so that files differ in size and aren't read in their order.
    texts = [prose(20 + 7 * i % 200, i) for i in range(300)]
    df = docs(spark, texts)
    rows = mix_sources(df).collect()
    expected = [i for _, i in sorted((m, r.doc_id) for r in rows for m in r.moments)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    corpus_pipeline.mixing_stage(spark, df, scratch).write.parquet(f"{scratch}/mixed")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = spark.read.parquet(f"{scratch}/mixed")
    assert len(written.inputFiles()) > 1
    tokens = corpus_pipeline.encoding_stage(spark, written, scratch)
    assert [r.doc_id for r in tokens.orderBy("position").collect()] == expected


def test_pipeline_of_no_documents(spark, scratch):
    docs(spark, ["x"]).limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
