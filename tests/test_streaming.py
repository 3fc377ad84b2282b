import datetime
import os
import re
import time

import pandas as pd

from linecraft.plans.greetings import folded_replies
from linecraft.plans.words import word_count
from linecraft.streaming import bursts, counts, greetings, ingest, sinks, stalls, top_rated
from linecraft.streaming.sinks import run_to_end

from helpers import bag

# All lines, names and records in this module are made up for the tests,
# including the deliberately malformed ones.
REQ_SCHEMA = ("call_id long, seq long, name string, is_end boolean, is_error boolean, "
              "arrived_at timestamp")
T0 = datetime.datetime(2024, 1, 1)


def req(call, seq, name=None, end=False, err=False, minute=0):
    return (call, seq, name, end, err, T0 + datetime.timedelta(minutes=minute))


class Feed:
    """Writes Parquet files into a folder that a stream reads one file per batch."""

    def __init__(self, spark, folder, schema):
        self.spark, self.folder, self.schema = spark, folder, schema
        self.n = 0

    def add(self, rows):
        df = self.spark.createDataFrame(rows, self.schema).coalesce(1)
        df.write.parquet(os.path.join(self.folder, f"batch={self.n:04d}"))
        self.n += 1

    def stream(self):
        return (self.spark.readStream.schema(self.spark.createDataFrame([], self.schema).schema)
                .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
                .parquet(self.folder))


def test_fold_waits_for_every_message_and_emits_once(spark, scratch):
    feed = Feed(spark, os.path.join(scratch, "in"), REQ_SCHEMA)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    # The end row arrives first, then the names out of order, one per batch.
    feed.add([req(1, 2, end=True), req(2, 0, "x"), req(3, 0, end=True)])
    feed.add([req(1, 1, "b", minute=1), req(2, 1, err=True, minute=1), req(4, 0, "a")])
    run_to_end(greetings.start_fold(feed.stream(), out, ck))
    first = bag(spark.read.parquet(out).collect())
    assert first == [(3, "Hello ")]
    # Restart from the checkpoint with the last message and a re-delivery.
    feed.add([req(1, 0, "a", minute=2), req(1, 1, "b", minute=3), req(1, 2, end=True, minute=3)])
    run_to_end(greetings.start_fold(feed.stream(), out, ck))
    assert bag(spark.read.parquet(out).collect()) == [(1, "Hello  a!  b! "), (3, "Hello ")]


def test_fold_keeps_calls_that_pause_for_days(spark, scratch):
    feed = Feed(spark, os.path.join(scratch, "in"), REQ_SCHEMA)
    day = 24 * 60
    feed.add([req(1, 0, "a")])
    for d in range(1, 6):
        feed.add([req(10 + d, 0, end=True, minute=d * day)])
    feed.add([req(1, 1, end=True, minute=6 * day)])
    out = os.path.join(scratch, "out")
    run_to_end(greetings.start_fold(feed.stream(), out, os.path.join(scratch, "ck")))
    assert (1, "Hello  a! ") in bag(spark.read.parquet(out).collect())


def test_fold_stream_equals_batch(spark, scratch):
    rows = [req(c, s, f"n{c}{s}", minute=(c * 7 + s * 3) % 50) for c in range(1, 30)
            for s in range(c % 5)]
    rows += [req(c, c % 5, end=(c % 4 != 0), err=(c % 4 == 0), minute=51) for c in range(1, 30)]
    rows += [req(99, 0, "never closed")]
    feed = Feed(spark, os.path.join(scratch, "in"), REQ_SCHEMA)
    ordered = sorted(rows, key=lambda r: r[5])
    for i in range(0, len(ordered), 17):
        feed.add(ordered[i:i + 17])
    out = os.path.join(scratch, "out")
    run_to_end(greetings.start_fold(feed.stream(), out, os.path.join(scratch, "ck")))
    batch = folded_replies(spark.createDataFrame(rows, REQ_SCHEMA))
    assert bag(spark.read.parquet(out).collect()) == bag(batch.collect())


def test_fold_keeps_calls_apart_that_share_a_state(spark, scratch):
    calls = range(1500)
    feed = Feed(spark, os.path.join(scratch, "in"), REQ_SCHEMA)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    feed.add([req(c, 0, f"n{c}") for c in calls] + [req(c, 2, err=True) for c in calls if c % 5 == 0])
    feed.add([req(c, 1, end=True, minute=1) for c in calls if c % 2 == 0])
    run_to_end(greetings.start_fold(feed.stream(), out, ck))
    # After the restart every message comes again, and the other calls end.
    feed.add([row for c in calls for row in (req(c, 0, f"n{c}", minute=2), req(c, 1, end=True, minute=2))])
    query = greetings.start_fold(feed.stream(), out, ck)
    run_to_end(query)
    assert bag(spark.read.parquet(out).collect()) == bag([(c, f"Hello  n{c}! ") for c in calls if c % 5])
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < len(calls)


def test_replies_and_fanout(spark, scratch):
    rows = [req(1, 0, "world"), req(1, 1, ""), req(1, 2, end=True), req(2, 0, None)]
    df = spark.createDataFrame(rows, REQ_SCHEMA)
    assert bag(greetings.replies(df).collect()) == [(1, 0, "Hello world"), (1, 1, "Hello "),
                                                   (2, 0, None)]
    fan = greetings.fanout(df.filter("call_id = 1 AND seq = 0"), 10).orderBy("i").collect()
    assert [r.message for r in fan] == [f"Hello[{i}] world" for i in range(10)]
    assert greetings.fanout(df, 0).count() == 0
    feed = Feed(spark, os.path.join(scratch, "in"), REQ_SCHEMA)
    feed.add(rows[:2])
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_to_end(greetings.start_replies(feed.stream(), out, ck))
    feed.add(rows[2:])
    run_to_end(greetings.start_replies(feed.stream(), out, ck))
    assert spark.read.parquet(out).count() == 3


LINE_SCHEMA = "file_name string, arrived_at timestamp, line string"


def test_word_count_stream_survives_restart(spark, scratch):
    texts = [["The cat", "", "the  dog"], ["cat cat", "   "], ["dog\r"]]
    feed = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for i, lines in enumerate(texts):
        feed.add([(f"f{i}", T0, x) for x in lines])
        run_to_end(counts.start_word_count(feed.stream(), out, ck))
    every = spark.createDataFrame([(x,) for t in texts for x in t], "line string")
    assert bag(counts.current_word_count(spark, out).collect()) == bag(word_count(every).collect())


def test_ratings_ingest_writes_each_line_once(spark, scratch):
    feed = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA)
    table, quarantine = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    ck = os.path.join(scratch, "ck")
    feed.add([("r1", T0, "1::5::4::0"), ("r1", T0, "1::5::4::0"), ("r1", T0, "bad")])
    run_to_end(ingest.start_ratings_ingest(feed.stream(), table, quarantine, ck))
    feed.add([("r2", T0, "2::6::3.5::0"), ("r2", T0, "2::x::3::0")])
    run_to_end(ingest.start_ratings_ingest(feed.stream(), table, quarantine, ck))
    got = bag(ingest.read_ingested(spark, table).collect())
    assert got == [("r1", 5, 4.0), ("r1", 5, 4.0), ("r2", 6, 3.5)]
    assert spark.read.parquet(quarantine).count() == 2


def test_top_rated_stream_matches_late_partners(spark, scratch):
    cat = Feed(spark, os.path.join(scratch, "cat"), LINE_SCHEMA)
    rat = Feed(spark, os.path.join(scratch, "rat"), LINE_SCHEMA)
    paths = {k: os.path.join(scratch, k) for k in ("totals", "records", "ck")}

    def run():
        for q in top_rated.start_top_rated(cat.stream(), rat.stream(), paths["totals"],
                                           paths["records"], paths["ck"]):
            run_to_end(q)

    rat.add([("r", T0, "7::1::5::0"), ("r", T0, "7::2::3::0")])
    cat.add([("c", T0, "2::Two::Fantasy")])
    run()
    cat.add([("c", T0, "1::One::Fantasy"), ("c", T0, "3::Three::Drama")])
    rat.add([("r", T0, "7::1::4::0"), ("r", T0, "7::3::5::0")])
    run()
    got = [tuple(r) for r in top_rated.current_top_rated(
        spark, paths["totals"], paths["records"]).orderBy("rank").collect()]
    assert got == [(1, "One", 4.5), (2, "Two", 3.0)]


def test_weekday_rollup_stream_quarantines_once(spark, scratch):
    feed = Feed(spark, os.path.join(scratch, "in"), LINE_SCHEMA)
    out, q, ck = (os.path.join(scratch, k) for k in ("out", "q", "ck"))
    feed.add([("t", T0, "N1,3/4/2024,1,2"), ("t", T0, "junk")])
    for query in counts.start_weekday_rollup(feed.stream(), out, q, ck):
        run_to_end(query)
    feed.add([("t", T0, "N1,3/11/2024,3,4")])
    for query in counts.start_weekday_rollup(feed.stream(), out, q, ck):
        run_to_end(query)
    assert bag(counts.current_weekday_rollup(spark, out).collect()) == [("N1", "MON", 4, 6)]
    assert [r.line for r in spark.read.parquet(q).collect()] == ["junk"]


def test_stalled_calls_are_reported_once_per_silence(spark, scratch):
    feed = Feed(spark, f"{scratch}/in", REQ_SCHEMA)
    found = []
    batches = [
        # Call 1 goes silent; call 2 completes; call 3 pauses for exactly an hour.
        [req(1, 0, "a"), req(2, 0, "b"), req(2, 1, end=True, minute=1), req(3, 0, "c"), req(3, 1, "d", minute=60)],
        # Only another call's message moves the clock on.
        [req(4, 0, "x", minute=70)],
        # Call 1 resumes, with a name that came before, and goes silent again inside one batch.
        [req(1, 0, "a", minute=200), req(1, 1, "e", minute=201), req(1, 2, err=True, minute=300)],
    ]
    for rows in batches:
        feed.add(rows)
        run_to_end(stalls.start_stalled_calls(feed.stream(), f"{scratch}/out", f"{scratch}/ckpt"))
        found.append(sorted((r.call_id, (r.silent_since - T0).total_seconds() / 60, r.names)
                            for r in spark.read.parquet(f"{scratch}/out").collect()))
    assert found[0] == []
    assert found[1] == [(1, 0, 1)]
    assert found[2] == [(1, 0, 1), (1, 201, 2), (3, 60, 2), (4, 70, 1)]


def test_late_ratings_withdraw_a_burst(spark, scratch):
    feed = Feed(spark, f"{scratch}/in", "file_name string, arrived_at timestamp, line string")
    day = 86400
    epoch = int(T0.replace(tzinfo=datetime.timezone.utc).timestamp())

    def file(name, n, made, arrived):
        return [(name, T0 + datetime.timedelta(days=arrived), f"{i}::5::4::{epoch + made * day}") for i in range(n)]

    out = []
    for rows in (file("a", 20, 10, 11), file("b", 20, 8, 12), file("c", 9, -30, 13)):
        feed.add(rows)
        run_to_end(bursts.start_rating_hours(feed.stream(), f"{scratch}/out", f"{scratch}/ckpt"))
        out.append({(r.window_start, r.n, r.before) for r in bursts.current_bursts(spark, f"{scratch}/out").collect()})
    start = T0 + datetime.timedelta(days=10)
    assert {w for w, *_ in out[0]} == {start - datetime.timedelta(hours=h) for h in range(24)}
    # The late ratings are as many, two days earlier: the first burst is none, theirs is one.
    assert {w for w, *_ in out[1]} == {start - datetime.timedelta(days=2, hours=h) for h in range(24)}
    # Ratings made more than thirty days before they arrive don't count.
    assert out[2] == out[1]


def test_snapshots_shorten_what_readers_need(spark, scratch):
    feed = Feed(spark, f"{scratch}/in", "w string")
    expected = {}

    def run():
        words = feed.stream().groupBy("w").count()
        run_to_end(sinks.update_log(words, f"{scratch}/out", ["w"], f"{scratch}/ckpt", fold_every=3))
        return sinks.latest(spark, f"{scratch}/out", "w string", "count bigint")

    for i in range(8):
        rows = [(w,) for w in ("all", f"w{i % 3}", f"once{i}")]
        feed.add(rows)
        for w, in rows:
            expected[w] = expected.get(w, 0) + 1
        if i in (1, 4, 7):
            # Each run resumes from the checkpoint.
            assert {r.w: r["count"] for r in run().collect()} == expected
    plan = run()._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[isnotnull\(batch_id#\d+L?\), \(batch_id#\d+L? > 5\)\]", plan)


def test_a_call_of_many_arrivals_takes_little_time():
    class State:
        exists = hasTimedOut = False

        def update(self, value):
            self.value = value

        def setTimeoutTimestamp(self, at):
            self.timeout = at

    n, state = 10_000, State()
    rows = pd.DataFrame({"at": range(n), "seq": range(n), "is_end": False, "is_error": False})
    begun = time.process_time()
    assert list(stalls._watch(60_000_000)((1,), iter([rows]), state)) == []
    assert state.value == ([0, n - 1], None, False, n - 1) and state.timeout == (n - 1 + 60_000_000) // 1000
    assert time.process_time() - begun < 2
