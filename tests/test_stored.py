import datetime
import itertools
import os

from linecraft.plans.stored import (
    merge_catalog, merge_word_counts, stored_catalog, stored_word_counts,
)
from linecraft.plans.words import word_count

from helpers import bag

# All lines, names and records in this module are made up for the tests,
# including the deliberately malformed ones.
T0 = datetime.datetime(2024, 1, 1)
SCHEMA = "file_name string, arrived_at timestamp, line string"


def test_word_count_merge_is_order_free_and_idempotent(spark, scratch):
    files = {"a": ["x y", "x"], "b": ["", "y  z"], "c": ["x\r"]}
    rows = [(f, T0, line) for f, lines in files.items() for line in lines]
    everything = spark.createDataFrame(rows, SCHEMA)
    expected = bag(word_count(everything).collect())
    for i, order in enumerate(itertools.permutations(files)):
        store = os.path.join(scratch, f"s{i}")
        for name in order:
            part = spark.createDataFrame([r for r in rows if r[0] == name], SCHEMA)
            merge_word_counts(spark, part, store)
        before = merge_word_counts(spark, everything, store)
        assert merge_word_counts(spark, everything, store) == before
        assert bag(stored_word_counts(spark, store).collect()) == expected


def test_catalog_upsert_picks_latest_record(spark, scratch):
    old, new = T0, T0 + datetime.timedelta(days=1)
    rows = [("m1", old, "1::Old::Drama"), ("m1", old, "2::Keep::Comedy"), ("m1", old, "bad"),
            ("m2", new, "1::New::Drama|Fantasy"), ("m2", new, "3::Third::War")]
    df = spark.createDataFrame(rows, SCHEMA)
    expected = [(1, "New", "Drama|Fantasy", "m2", new), (2, "Keep", "Comedy", "m1", old),
                (3, "Third", "War", "m2", new)]
    for i, order in enumerate((["m1", "m2"], ["m2", "m1"])):
        store, quarantine = os.path.join(scratch, f"c{i}"), os.path.join(scratch, f"q{i}")
        for name in order + order:
            merge_catalog(spark, df.filter(df.file_name == name), store, quarantine)
        assert bag(stored_catalog(spark, store).collect()) == bag(expected)
        assert spark.read.parquet(quarantine).count() == 1


def test_a_failed_write_does_not_block_later_merges(spark, scratch):
    store = os.path.join(scratch, "words")
    lines = spark.createDataFrame([("a", T0, "x y")], SCHEMA)
    # What a killed writer leaves behind: a version folder without its marker.
    os.makedirs(os.path.join(store, "version=1", "_temporary"))
    assert stored_word_counts(spark, store).count() == 0
    assert merge_word_counts(spark, lines, store) == 2
    assert bag(stored_word_counts(spark, store).collect()) == [("x", 1), ("y", 1)]


def test_merged_catalog_files_are_skipped_and_rejects_keep_their_file(spark, scratch):
    store, quarantine = os.path.join(scratch, "c"), os.path.join(scratch, "q")
    lines = spark.createDataFrame([("0012", T0, "1::A::War"), ("0012", T0, "bad")], SCHEMA)
    assert merge_catalog(spark, lines, store, quarantine) == 1
    assert merge_catalog(spark, lines, store, quarantine) == 1
    rejects = spark.read.parquet(quarantine).select("file_name", "line")
    assert bag(rejects.collect()) == [("0012", "bad")]
