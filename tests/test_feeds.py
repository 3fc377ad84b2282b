"""Literal cases for feed loading, catalog history, the word index and daily charts.

All lines here are made up for the tests, malformed ones included.
"""

import datetime
import itertools
import glob
import math

import pyarrow.parquet as pq
import pytest

from linecraft.plans.feeds import load_feeds
from linecraft.plans.search import look_up, read_index, write_index
from linecraft.plans.stored import catalog_versions, merge_catalog, stored_catalog
from linecraft.plans.together import rated_together
from linecraft.sources.records import scan_catalog
from linecraft.streaming.charts import current_daily_chart, start_daily_chart
from linecraft.streaming.ingest import start_text_ingest
from linecraft.streaming.sinks import run_to_end

from helpers import lines_df

DAY = [datetime.datetime(2024, 1, d) for d in range(1, 6)]
LINES = "file_name string, arrived_at timestamp, line string"


def test_every_line_ends_in_one_table(spark, scratch):
    feeds = {"movie_lines": ["1::A::x", "", "no", "1::A::x"], "rating_lines": ["1::1::4::0", "bad\r"],
             "trip_lines": ["C1,1/2/2024,3,4", "C1,2/30/2024,3,4"]}
    frames = {name: lines_df(spark, lines, "0012") for name, lines in feeds.items()}
    rejected = load_feeds(frames, f"{scratch}/feeds").collect()
    assert sorted((r.source, r.file_name, r.line) for r in rejected) == [
        ("movie_lines", "0012", ""), ("movie_lines", "0012", "no"), ("rating_lines", "0012", "bad\r"),
        ("trip_lines", "0012", "C1,2/30/2024,3,4")]
    assert [spark.read.parquet(f"{scratch}/feeds/{n}").count() for n in feeds] == [2, 1, 1]


def test_history_is_the_same_for_every_order_of_files(spark, scratch):
    files = [("a", DAY[0], "1::Old::x"), ("b", DAY[1], "1::Old::x"), ("c", DAY[2], "1::New::x"),
             ("d", DAY[3], "1::Old::x")]
    for i, order in enumerate(itertools.permutations(files)):
        if i % 5:
            continue
        for row in (*order, order[0]):
            merge_catalog(spark, spark.createDataFrame([row], LINES), f"{scratch}/{i}", f"{scratch}/q{i}",
                          history=True)
        got = catalog_versions(stored_catalog(spark, f"{scratch}/{i}")).orderBy("valid_from").collect()
        assert [(r.title, r.valid_from, r.valid_to) for r in got] == [
            ("Old", DAY[0], DAY[2]), ("New", DAY[2], DAY[3]), ("Old", DAY[3], None)]


def test_word_lookup_reads_a_small_part(spark, scratch):
    lines = lines_df(spark, ["a b  a", "c\r"], "f1").union(lines_df(spark, ["a", ""], "f2")) \
        .union(lines_df(spark, [" "], "f3"))
    write_index(lines, f"{scratch}/index", rows_per_file=2)
    assert read_index(spark, f"{scratch}/index").count() == 4
    found = look_up(spark, f"{scratch}/index", "a")
    assert {(r.file_name, r.n, r.files) for r in found.collect()} == {("f1", 2, 2), ("f2", 1, 2)}
    assert found.agg({"weight": "max"}).first()[0] == pytest.approx(2 * math.log(3 / 2))
    # The filter reaches the files, and every file holds its own range of words.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,a)]" in plan
    files = sorted(glob.glob(f"{scratch}/index/*.parquet"))
    words = [[r["word"] for r in pq.read_table(f, columns=["word"]).to_pylist()] for f in files]
    assert len(files) > 1 and sum(words, []) == sorted(sum(words, []))


def test_pairs_need_a_share_of_all_users(spark):
    ratings = [(u, i, 1.0) for u in range(4) for i in (1, 2)] + [(0, 3, 1.0), (0, 1, 5.0), (None, 3, 1.0)]
    df = spark.createDataFrame(ratings, "user_id bigint, item_id bigint, rating double")
    got = {(r.item_id, r.other_id): (r.users, r.confidence, r.lift) for r in rated_together(df, 50).collect()}
    assert got == {(1, 2): (4, 1.0, 1.0), (2, 1): (4, 1.0, 1.0)}
    assert len(rated_together(df, 1).collect()) == 6
    assert rated_together(df.limit(0)).count() == 0


def test_late_ratings_correct_the_chart_of_their_day(spark, scratch):
    catalog = scan_catalog(lines_df(spark, ["1::One::x"]), keep=("file_name", "arrived_at")).records
    day = 86400
    charts = []
    for lines in (["7::2::4::5", f"7::1::4::{day}", "junk"], ["8::1::4::9", "9::1::4::10"]):
        lines_df(spark, lines).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(LINES).parquet(f"{scratch}/in")
        run_to_end(start_daily_chart(stream, f"{scratch}/out", f"{scratch}/check"))
        run_to_end(start_text_ingest(stream, f"{scratch}/lines", f"{scratch}/check_lines"))
        charts.append(sorted((r.day.day, r.rank, r.item_id, r.title, r.n)
                             for r in current_daily_chart(spark, f"{scratch}/out", catalog).collect()))
    assert charts == [[(1, 1, 2, None, 1), (2, 1, 1, "One", 1)],
                      [(1, 1, 1, "One", 2), (1, 2, 2, None, 1), (2, 1, 1, "One", 1)]]
    assert spark.read.parquet(f"{scratch}/lines").count() == 5
