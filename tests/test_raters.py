import datetime
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linecraft.plans import facts, sessions
from linecraft.plans.stored import catalog_versions

from helpers import bag


def at(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


@pytest.mark.parametrize("query, sql", [(sessions.rating_sessions_query, sessions.RATING_SESSIONS_SQL),
                                        (facts.rating_facts_query, facts.RATING_FACTS_SQL)])
def test_query_matches_sql(spark, small_folder, duck, query, sql):
    assert bag(query(spark, small_folder).collect()) == bag(duck.execute(sql).fetchall())


def test_sessions_end_after_the_gap_and_cross_midnight(spark):
    times = ["2024-01-01 23:20", "2024-01-01 23:50", "2024-01-02 00:20", "2024-01-02 00:50:01",
             "2024-01-05 10:00", "2024-01-05 10:00"]
    rows = [(1, i % 2, at(t)) for i, t in enumerate(times)] + [(2, 5, at(times[0])), (None, 1, at(times[0])), (2, 1, None)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rated_at timestamp")
    assert bag(sessions.rating_sessions(df).collect()) == bag([
        (1, at(times[0]), at(times[2]), 3, 2), (1, at(times[3]), at(times[3]), 1, 1),
        (1, at(times[4]), at(times[4]), 2, 2), (2, at(times[0]), at(times[0]), 1, 1)])
    assert sessions.rating_sessions(df.limit(0)).count() == 0


def test_facts_take_the_version_of_the_time(spark):
    records = spark.createDataFrame(
        [(1, "old", "a", at("2024-01-01")), (1, "new", "b", at("2024-02-01"))],
        "item_id bigint, title string, tags string, arrived_at timestamp")
    ratings = spark.createDataFrame(
        [(7, 1, 3.0, at("2024-01-01")), (7, 1, 3.0, at("2024-01-31")), (None, 1, 4.0, at("2024-02-01")),
         (7, 1, 5.0, at("2023-12-31")), (7, 1, 5.0, None), (7, 2, 5.0, at("2024-02-01"))],
        "user_id bigint, item_id bigint, rating double, rated_at timestamp")
    got = facts.rating_facts(ratings, catalog_versions(records)).orderBy("rating", "rated_at").collect()
    assert sorted((str(r.title), r.rating) for r in got) == [
        ("None", 5.0), ("None", 5.0), ("None", 5.0), ("new", 4.0), ("old", 3.0), ("old", 3.0)]


def test_sample_is_fair_and_repeatable(spark, small_folder, duck):
    rows = facts.tag_rating_sample_query(spark, small_folder).collect()
    totals = dict(duck.execute(facts.TAG_TOTALS_SQL).fetchall())
    drawn = Counter(r.tag for r in rows)
    assert {r.tag: r.total for r in rows} == totals
    assert drawn == {tag: min(100, n) for tag, n in totals.items()}

    items = spark.createDataFrame([(i, "x|y|x|" if i else "y") for i in range(40)], "item_id bigint, tags string")
    ratings = spark.createDataFrame([(i % 40, float(i % 5), i // 2) for i in range(400)] * 2,
                                    "item_id bigint, rating double, user_id bigint")
    seen = defaultdict(int)
    for seed in range(12):
        sample = facts.tag_rating_sample(items, ratings, 100, seed).collect()
        assert sorted(sample) == sorted(facts.tag_rating_sample(items, ratings.repartition(7), 100, seed).collect())
        assert Counter(r.tag for r in sample) == {"x": 100, "y": 100}
        for r in sample:
            seen[r.item_id] += r.tag == "y"
    # Each of the 40 items has a fortieth of the ratings, and 30 draws on average.
    assert len(seen) == 40 and all(8 < n < 60 for n in seen.values())


@pytest.fixture()
def tastes(spark):
    """Users of two kinds who like opposite halves of the items."""
    rng = np.random.default_rng(3)
    rows = [(u, 2**40 + i, 4.5 - 3 * (u % 2 != i % 2) + float(rng.normal(0, 0.2)))
            for u in range(120) for i in range(60) if rng.random() < 0.4]
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double").checkpoint()


def test_only_the_smallest_numbers_of_a_tag_are_sorted(spark):
    items = spark.createDataFrame([(i, f"tag{i}|all") for i in range(40)], "item_id bigint, tags string")
    ratings = spark.range(8000).select((F.col("id") % 40).alias("item_id"), (F.col("id") % 5).cast("double").alias("rating"),
                                       (F.col("id") % 4000).alias("user_id"))
    sample = facts.tag_rating_sample(items, ratings, 1)
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Join" not in plan
    # One rating of each tag, also where none has a number as small as most tags' smallest.
    assert {(r.tag, r.total) for r in sample.collect()} == {("all", 8000), *((f"tag{i}", 200) for i in range(40))}
    assert sample.count() == 41
