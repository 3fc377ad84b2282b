import datetime

import pytest
from pyspark.sql import functions as F

from linecraft.functions import (
    iso_weekday, parse_decimal, parse_integer, parse_mdy_date,
    split_fields, strip_cr, tokens, weekday_label,
)
from linecraft.functions.text import leading_fields

SPLIT_CASES = [
    (" ", "", [""]),
    (" ", "   ", []),
    (" ", " a", ["", "a"]),
    (" ", "a  b ", ["a", "", "b"]),
    (" ", "a\tb", ["a\tb"]),
    ("::", "a:::", ["a", ":"]),
    ("::", "a::::b", ["a", "", "b"]),
    ("::", "::a", ["", "a"]),
    ("::", "::::", []),
    ("|", "a|b|", ["a", "b"]),
    ("|", "|||", []),
    ("|", "a||b", ["a", "", "b"]),
    (",", "x,,", ["x"]),
]


@pytest.mark.parametrize("sep,text,expected", SPLIT_CASES)
def test_split_fields_matches_java_split(spark, sep, text, expected):
    row = spark.createDataFrame([(text,)], "s string").select(
        split_fields("s", sep).alias("f")).first()
    assert row.f == expected


@pytest.mark.parametrize("sep,text,expected", SPLIT_CASES)
def test_leading_fields_agree_with_full_split(spark, sep, text, expected):
    for k in (1, 2, 3):
        enough, fields = leading_fields(F.col("s"), sep, k)
        row = spark.createDataFrame([(text,)], "s string").select(
            enough.alias("ok"), *[f.alias(f"f{i}") for i, f in enumerate(fields)]).first()
        assert row.ok == (len(expected) >= k)
        if row.ok:
            assert [row[f"f{i}"] for i in range(k)] == expected[:k]


def test_tokens_follow_space_rules(spark):
    cases = [("", [""]), ("   ", []), (" a  b ", ["", "a", "", "b"]),
             ("a b　c\td", ["a b　c\td"]), ("x\r", ["x\r"])]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r.t for r in df.select(tokens("s").alias("t")).collect()]
    assert got == [e for _, e in cases]


def test_strip_cr_removes_exactly_one(spark):
    df = spark.createDataFrame([("a\r\r",), ("b\r",), ("c",), ("\r",)], "s string")
    assert [r.t for r in df.select(strip_cr("s").alias("t")).collect()] == ["a\r", "b", "c", ""]


def test_parse_integer_is_strict(spark):
    texts = ["7", "007", "+4", "-3", " 4", "4 ", "4.0", "", "x", "9223372036854775807",
             "9223372036854775808", "12\r"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(parse_integer("s").alias("v")).collect()]
    assert got == [7, 7, 4, -3, None, None, None, None, None, 9223372036854775807, None, None]


def test_parse_decimal_accepts_only_finite_numbers(spark):
    texts = ["4", "3.5", " 4", "+4", "4e0", "3.5e0", "", "NaN", "five", "4,5", "4.5.0",
             "inf", "1e999", "-2.5"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(parse_decimal("s").alias("v")).collect()]
    assert got == [4.0, 3.5, 4.0, 4.0, 4.0, 3.5, None, None, None, None, None, None, None, -2.5]


def test_parse_mdy_date(spark):
    texts = ["3/7/2024", "03/07/2024", "1/5/24", "2/29/2024", "2/29/2023", "2/30/2024",
             "13/1/2024", "2024-03-07", "", "1/2/2023/x", "0/1/2024"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(parse_mdy_date("s").alias("d")).collect()]
    d = datetime.date
    assert got == [d(2024, 3, 7), d(2024, 3, 7), d(24, 1, 5), d(2024, 2, 29), None, None,
                   None, None, None, d(2023, 1, 2), None]


def test_weekdays_start_on_monday(spark):
    days = [datetime.date(2024, 2, 29), datetime.date(2024, 3, 3), datetime.date(2024, 3, 4),
            datetime.date(24, 1, 5)]
    df = spark.createDataFrame([(x,) for x in days], "d date")
    got = [(r.n, r.w) for r in df.select(iso_weekday("d").alias("n"),
                                          weekday_label("d").alias("w")).collect()]
    assert got == [(4, "THU"), (7, "SUN"), (1, "MON"), (5, "FRI")]


def test_dates_beyond_year_9999_are_kept(spark):
    df = spark.createDataFrame([("1/1/200001",), ("12/31/-4",)], "s string")
    got = [r.d for r in df.select(parse_mdy_date("s").cast("string").alias("d")).collect()]
    assert got == ["+200001-01-01", "-0004-12-31"]
