import datetime
import os

import pytest

from linecraft.sources import (
    read_text_lines, scan_activity, scan_catalog, scan_ratings,
)

from helpers import bag, lines_df


# All lines, names and records in this module are made up for the tests,
# including the deliberately malformed ones.
def test_catalog_scan_sets_invalid_lines_aside(spark):
    lines = ["1::Ember::Fantasy|Drama\r", '3::"Moss": Part 2, The::Fantasy', "", "   ",
             "tt5::X::Drama", " 6::Y::Drama", "007::Z::Comedy::extra", "8::No tags",
             "9::::Romance", "10::T::"]
    scan = scan_catalog(lines_df(spark, lines))
    assert bag(scan.records.collect()) == bag([
        (1, "Ember", "Fantasy|Drama"), (3, '"Moss": Part 2, The', "Fantasy"),
        (7, "Z", "Comedy"), (9, "", "Romance")])
    assert scan.rejects.count() == 6
    assert set(scan.rejects.columns) == {"file_name", "line"}


def test_ratings_scan_reads_item_and_rating(spark):
    lines = ["7::1::5::0", "7::2::4.5::0\r", "x::3:: 4", "7::4::+4::0", "7::5::4e0",
             "7::6::NaN::0", "7::7::4,5::0", "7::8::", "7::tt9::4", "7,10,4,0", "", "7::11"]
    got = bag(scan_ratings(lines_df(spark, lines)).records.collect())
    assert got == bag([(1, 5.0), (2, 4.5), (3, 4.0), (4, 4.0), (5, 4.0)])


def test_activity_scan_validates_dates_and_counts(spark):
    lines = ["N1,2/29/2024,3,10\r", "N1,03/07/2024,4,20", "N1,1/5/24,1,5", "N1,2/30/2024,1,1",
             "N1,3/4/2024,x,1", "N1,3/4/2024,1", "", "N1,3/4/2024,1.5,2", "N1,2024-03-04,1,2",
             "n1,3/4/2024,-2,7,extra"]
    got = bag(scan_activity(lines_df(spark, lines)).records.collect())
    d = datetime.date
    assert got == bag([("N1", d(2024, 2, 29), 3, 10), ("N1", d(2024, 3, 7), 4, 20),
                       ("N1", d(24, 1, 5), 1, 5), ("n1", d(2024, 3, 4), -2, 7)])


def test_text_files_keep_blank_lines_and_strip_one_cr(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "wb") as f:
        f.write(b"one\r\n\r\n  \r\nlast\r")
    with open(os.path.join(folder, "b.txt"), "wb") as f:
        f.write(b"x\ny\rz\n")
    got = bag((r.file_name, r.line) for r in read_text_lines(spark, folder).collect())
    assert got == bag([("a.txt", "one"), ("a.txt", ""), ("a.txt", "  "), ("a.txt", "last"),
                       ("b.txt", "x"), ("b.txt", "y\rz")])


def test_source_collection_keeps_duplicates(spark):
    from linecraft.sources import source_collection
    df = source_collection(spark, [(1,), (2,), (3,), (3,)], "v long")
    assert sorted(r.v for r in df.collect()) == [1, 2, 3, 3]


def test_load_puts_every_line_in_one_output(spark, scratch):
    from linecraft.sources.records import load_records, scan_catalog
    # Lines made up for the test, one of them malformed.
    lines = lines_df(spark, ["1::A::War", "bad", "2::B::"], file_name="0012")
    table = load_records(scan_catalog(lines), f"{scratch}/table", f"{scratch}/quarantine")
    assert bag(table.collect()) == [(1, "A", "War")]
    rejects = spark.read.parquet(f"{scratch}/quarantine").select("file_name", "line")
    assert bag(rejects.collect()) == [("0012", "2::B::"), ("0012", "bad")]


def test_text_stream_counts_words_across_a_restart(spark, scratch):
    from linecraft.sources.text import stream_text_lines
    from linecraft.streaming.counts import current_word_count, start_word_count
    from linecraft.streaming.sinks import run_to_end
    os.makedirs(f"{scratch}/in")
    for name, text in (("a.txt", b"x y\r\nx\r\n"), ("b.txt", b"x\nz")):
        with open(f"{scratch}/in/{name}", "wb") as out:
            out.write(text)
        run_to_end(start_word_count(stream_text_lines(spark, f"{scratch}/in"), f"{scratch}/out",
                                    f"{scratch}/checkpoint"))
    assert bag(current_word_count(spark, f"{scratch}/out").collect()) == [("x", 3), ("y", 1), ("z", 1)]
