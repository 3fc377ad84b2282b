from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linecraft.operators import (
    aggregate_mean, count_by_key, distinct_rows, filter_contains, filter_not_equal,
    flatmap_range, group_values, intersect_distinct, join_inner, map_add, reduce_sum,
    subtract_rows, sum_by_key, udaf_aggregate, udaf_reduce,
    udf_scalar, udtf_flatmap, union_all, union_distinct,
)
from linecraft.operators.rows import key_by, map_values, swap_pair

from helpers import bag


def ints(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v long")


def vals(df, col="v"):
    return sorted((r[col] for r in df.collect()), key=lambda x: (x is None, x))


def test_integer_drills(spark):
    a = ints(spark, [1, 2, 3, 3])
    assert vals(map_add(a)) == [2, 3, 4, 4]
    assert vals(filter_not_equal(a)) == [2, 3, 3]
    assert vals(flatmap_range(a, upper=3), "n") == [1, 2, 2, 3, 3, 3, 3]
    assert vals(distinct_rows(a)) == [1, 2, 3]
    assert reduce_sum(a).first().total == 9
    assert tuple(aggregate_mean(a).first()) == (9, 4, 2.25)


def test_set_operations(spark):
    left, right = ints(spark, [1, 2, 3]), ints(spark, [3, 4, 5])
    assert vals(union_all(left, right)) == [1, 2, 3, 3, 4, 5]
    assert vals(union_distinct(left, right)) == [1, 2, 3, 4, 5]
    assert vals(intersect_distinct(left, right)) == [3]
    assert vals(subtract_rows(left, right)) == [1, 2]


def test_subtract_keeps_left_duplicates_and_matches_nulls(spark):
    left = ints(spark, [1, 1, 2, 3, 3, None])
    right = ints(spark, [3, None])
    assert vals(subtract_rows(left, right)) == [1, 1, 2]


def test_range_never_descends(spark):
    assert flatmap_range(ints(spark, [5, None]), upper=3).count() == 0


def test_empty_and_wide_aggregates(spark):
    empty = ints(spark, [])
    assert tuple(aggregate_mean(empty).first()) == (None, 0, None)
    assert reduce_sum(empty).first().total is None
    assert reduce_sum(ints(spark, [2147483647, 1])).first().total == 2147483648


def test_keyed_aggregates(spark):
    df = spark.createDataFrame([("a", 1, 2), ("a", 3, 4), ("b", 5, 6)], "k string, x long, y long")
    assert bag(count_by_key(df, "k").collect()) == [("a", 2), ("b", 1)]
    assert bag(sum_by_key(df, ["k"], ["x", "y"]).collect()) == [("a", 4, 6), ("b", 5, 6)]


def test_group_values_keeps_duplicates_in_order(spark):
    df = spark.createDataFrame([(1, 3.0), (1, 1.0), (1, 3.0), (2, 5.0)], "k long, r double")
    got = {r.k: r.values for r in group_values(df, "k", "r").collect()}
    assert got == {1: [1.0, 3.0, 3.0], 2: [5.0]}


def test_pairs(spark):
    df = spark.createDataFrame([(1, "x")], "id long, t string")
    pair = key_by(df, "id", "t")
    assert tuple(pair.first()) == (1, "x")
    assert tuple(swap_pair(pair).first()) == ("x", 1)
    assert tuple(map_values(pair, F.upper).first()) == (1, "X")


def test_join_multiplies_matches(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "id long, t string")
    right = spark.createDataFrame([(1, 5.0), (1, 4.0), (3, 1.0)], "id long, r double")
    assert join_inner(left, right, "id").count() == 4


def test_filter_contains_is_case_sensitive(spark):
    df = spark.createDataFrame([("DarkFantasy",), ("fantasy",), ("Fantasy|Drama",)], "tags string")
    assert vals(filter_contains(df, "tags", "Fantasy"), "tags") == ["DarkFantasy", "Fantasy|Drama"]


def test_user_functions(spark):
    df = ints(spark, [1, 2, 3, 3])
    keep = udf_scalar(lambda v: v != 1, "boolean")
    bump = udf_scalar(lambda v: v + 1, "long")
    assert vals(df.filter(keep("v")).select(bump("v").alias("v"))) == [3, 4, 4]
    lines = spark.createDataFrame([("a b",), ("",), ("   ",)], "line string")
    words = udtf_flatmap(lines, "line", lambda s: s.rstrip(" ").split(" ") if s.strip(" ") or s == "" else [],
                         out="word")
    assert sorted(r.word for r in words.collect()) == ["", "a", "b"]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-1000, 1000)),
                max_size=40),
       st.integers(1, 6))
def test_user_aggregates_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v long").repartition(parts)
    expected = Counter()
    for k, v in rows:
        expected[k] += v
    got = {r.k: r.v for r in udaf_reduce(df, "v", lambda a, b: a + b, keys=["k"]).collect()}
    assert got == dict(expected)
    mean = udaf_aggregate(
        df, "v", zero=[0, 0],
        add=lambda acc, v: (acc.__setitem__(0, acc[0] + v), acc.__setitem__(1, acc[1] + 1), acc)[2],
        merge=lambda a, b: [a[0] + b[0], a[1] + b[1]],
        finish=lambda acc: (float(acc[0]), acc[1], acc[0] / acc[1] if acc[1] else None),
        result_schema="total double, n bigint, mean double").collect()
    assert len(mean) == 1
    total = sum(v for _, v in rows)
    assert mean[0].n == len(rows) and mean[0].total == float(total)


def test_user_aggregates_keep_large_integers_next_to_nulls(spark):
    big = 9007199254740993
    df = spark.createDataFrame([(big, big), (None, 1), (big, None)], "k bigint, v bigint").coalesce(1)
    assert bag(udaf_reduce(df, "v", lambda a, b: a + b, keys=["k"]).collect()) == bag([(big, big), (None, 1)])
    total = udaf_aggregate(df, "v", 0, lambda a, v: a + v, lambda a, b: a + b, lambda a: (a,), "s bigint",
                           keys=["k"])
    assert bag(total.collect()) == bag([(big, big), (None, 1)])
