"""Jobs over bags of integers: maps, filters, aggregates, ordering and set algebra.

The ``left`` and ``right`` bags are the rows whose ``bag`` is exactly that
word; stray labels (other case, trailing spaces) belong to neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.operators.keyed import aggregate_mean, distinct_rows, reduce_sum
from linecraft.operators.order import sort_by_key, top_k
from linecraft.operators.rows import filter_not_equal, flatmap_range, map_add
from linecraft.operators.sets import (
    intersect_distinct, subtract_rows, union_all, union_distinct,
)
from linecraft.operators.user import udf_scalar
from linecraft.plans.tables import load
from linecraft.sources.sinks import sink_foreach


def bag_order():
    """v descending with NULLs last, then bag ascending."""
    return [F.col("v").desc_nulls_last(), F.col("bag").asc()]


def side(bags: DataFrame, name: str) -> DataFrame:
    """The values of one bag (``left`` or ``right``)."""
    return bags.filter(F.col("bag") == name).select("v")


def keep_unless_one(v: int) -> bool:
    """User predicate: keep every value except 1."""
    return v != 1


def plus_one(v: int) -> int:
    """User mapper: add one."""
    return v + 1


def user_filter_map(bags: DataFrame) -> DataFrame:
    """Apply a user predicate, then a user mapper, to the non-NULL values."""
    keep = udf_scalar(keep_unless_one, T.BooleanType())
    bump = udf_scalar(plus_one, T.LongType())
    present = bags.filter(F.col("v").isNotNull())
    return present.filter(keep(F.col("v"))).select("bag", bump(F.col("v")).alias("v"))


def tally_rows(bags: DataFrame) -> tuple[int, int]:
    """Rows and their sum, counted by a side effect: every row adds to two accumulators.

    Spark adds up a task's part once, when the task succeeds.
    """
    context = bags.sparkSession.sparkContext
    rows, total = context.accumulator(0), context.accumulator(0)

    def effect(row: Row) -> None:
        rows.add(1)
        total.add(row.v or 0)

    sink_foreach(bags, effect)
    return rows.value, total.value


# --- queries over the stored tables -----------------------------------------

def _bags(spark, folder):
    return load(spark, folder, "number_bags").select("bag", "v")


def map_add_query(spark: SparkSession, folder: str) -> DataFrame:
    return map_add(_bags(spark, folder), "v", 1)


def filter_not_equal_query(spark: SparkSession, folder: str) -> DataFrame:
    return filter_not_equal(_bags(spark, folder), "v", 1)


def flatmap_range_query(spark: SparkSession, folder: str) -> DataFrame:
    return flatmap_range(_bags(spark, folder), "v", 3)


def distinct_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_rows(_bags(spark, folder))


def reduce_sum_query(spark: SparkSession, folder: str) -> DataFrame:
    return reduce_sum(_bags(spark, folder), "v")


def aggregate_mean_query(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate_mean(_bags(spark, folder), "v")


def sort_by_key_query(spark: SparkSession, folder: str) -> DataFrame:
    return sort_by_key(_bags(spark, folder), bag_order())


def top_k_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_k(_bags(spark, folder), bag_order(), 10)


def union_all_query(spark: SparkSession, folder: str) -> DataFrame:
    b = _bags(spark, folder)
    return union_all(side(b, "left"), side(b, "right"))


def union_distinct_query(spark: SparkSession, folder: str) -> DataFrame:
    b = _bags(spark, folder)
    return union_distinct(side(b, "left"), side(b, "right"))


def intersect_distinct_query(spark: SparkSession, folder: str) -> DataFrame:
    b = _bags(spark, folder)
    return intersect_distinct(side(b, "left"), side(b, "right"))


def subtract_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    b = _bags(spark, folder)
    return subtract_rows(side(b, "left"), side(b, "right"))


def user_filter_map_query(spark: SparkSession, folder: str) -> DataFrame:
    return user_filter_map(_bags(spark, folder))


def foreach_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run a side effect on every row of the bag table and return what it tallied."""
    return spark.createDataFrame([tally_rows(_bags(spark, folder))], "n bigint, total bigint")


# --- the same results stated in DuckDB SQL, for tests -----------------------

MAP_ADD_SQL = "SELECT bag, v + 1 AS v FROM number_bags"
FILTER_NOT_EQUAL_SQL = "SELECT bag, v FROM number_bags WHERE v <> 1"
FLATMAP_RANGE_SQL = """SELECT bag, v, unnest(generate_series(v, 3)) AS n
FROM number_bags WHERE v <= 3"""
DISTINCT_ROWS_SQL = "SELECT DISTINCT bag, v FROM number_bags"
REDUCE_SUM_SQL = "SELECT sum(v)::BIGINT AS total FROM number_bags"
AGGREGATE_MEAN_SQL = """SELECT sum(v)::BIGINT AS total, count(v) AS n, avg(v) AS mean
FROM number_bags"""
SORT_BY_KEY_SQL = """SELECT (row_number() OVER (ORDER BY v DESC NULLS LAST, bag) - 1)::BIGINT AS pos,
       bag, v FROM number_bags"""
TOP_K_SQL = """SELECT row_number() OVER (ORDER BY v DESC NULLS LAST, bag)::INTEGER AS rank, bag, v
FROM number_bags ORDER BY v DESC NULLS LAST, bag LIMIT 10"""
_SIDES = """WITH lhs AS (SELECT v FROM number_bags WHERE bag = 'left'),
     rhs AS (SELECT v FROM number_bags WHERE bag = 'right')
"""
UNION_ALL_SQL = _SIDES + "SELECT v FROM lhs UNION ALL SELECT v FROM rhs"
UNION_DISTINCT_SQL = _SIDES + "SELECT v FROM lhs UNION SELECT v FROM rhs"
INTERSECT_DISTINCT_SQL = _SIDES + "SELECT v FROM lhs INTERSECT SELECT v FROM rhs"
SUBTRACT_ROWS_SQL = _SIDES + """SELECT v FROM lhs
WHERE NOT EXISTS (SELECT 1 FROM rhs WHERE rhs.v IS NOT DISTINCT FROM lhs.v)"""
USER_FILTER_MAP_SQL = "SELECT bag, v + 1 AS v FROM number_bags WHERE v <> 1"
FOREACH_SQL = "SELECT count(*) AS n, sum(v)::BIGINT AS total FROM number_bags"
