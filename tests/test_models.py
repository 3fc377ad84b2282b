"""Learned jobs on data made up for the tests, and on the stored tables."""

import datetime
from collections import Counter

import numpy as np

from linecraft.plans import forecast, tastes


def test_users_of_one_taste_share_a_group(spark, scratch):
    tags = [f"t{i}" for i in range(8)]
    catalog = spark.createDataFrame([(i, f"{tags[i]}|common|{tags[i]}|") for i in range(8)], "item_id bigint, tags string")
    ratings = [(u, u % 8, 3.0) for u in range(160)] * 3 + [(None, 1, 2.0)]
    ratings += [(u, (u + 1) % 8, 3.0) for u in range(0, 160, 3)]
    profiles = tastes.tag_profiles(catalog, spark.createDataFrame(ratings, "user_id bigint, item_id bigint, rating double"))
    rows = tastes.taste_groups(profiles, f"{scratch}/groups").collect()
    group = {r.user_id: r.group_id for r in rows}
    assert len(rows) == len(group) == 160 and set(group.values()) == set(range(1, 9))
    assert len({(group[u], u % 8) for u in range(160)}) == 8
    described = spark.read.parquet(f"{scratch}/groups").collect()
    assert {r.group_id: r.users for r in described} == Counter(group.values())
    assert all(abs(sum(r.centre.values()) - 1) < 1e-9 for r in described)
    assert tastes.taste_groups(profiles.limit(0), f"{scratch}/none").count() == 0


def test_forecast_learns_levels_and_weekdays(spark, scratch):
    rng = np.random.default_rng(1)
    today = datetime.date(2024, 12, 15)
    rows = [(f"b{b}", today - datetime.timedelta(days=d),
             int(100 * (b + 1) * (1.5 if d % 7 < 2 else 0.8) + rng.normal(0, 5)))
            for b in range(6) for d in range(200) if b or d < 20]
    table = forecast.trip_forecast(spark.createDataFrame(rows, "base string, day date, trips bigint"), today, scratch)
    got = table.collect()
    assert len(got) == 6 * 56 and len({(r.base, r.day) for r in got}) == len(got)
    assert {r.day for r in got} == {today + datetime.timedelta(days=d) for d in range(-27, 29)}
    actual = {(b, d): n for b, d, n in rows}
    assert all(r.actual == (actual.get((r.base, r.day)) if r.day <= today else None) for r in got)
    assert all(np.isfinite(r.expected) for r in got)
    report = spark.read.parquet(f"{scratch}/report").first()
    assert report.days == 5 * 28 + 20 and report.error < 0.7 * report.error_of_mean


def test_forecast_of_the_activity_files(spark, small_folder):
    rows = forecast.trip_forecast_query(spark, small_folder).collect()
    known = [r for r in rows if r.actual is not None]
    assert len(rows) % 56 == 0 and all(np.isfinite(r.expected) for r in rows)
    assert len(known) > 0


def test_groups_of_the_stored_ratings(spark, small_folder):
    rows = tastes.taste_groups_query(spark, small_folder).collect()
    assert {r.group_id for r in rows} == set(range(1, 9))


def test_profiles_are_counted_without_sorting_the_ratings(spark, monkeypatch):
    catalog = spark.createDataFrame([(1, "a|b"), (2, "b")], "item_id bigint, tags string")
    ratings = spark.createDataFrame([(7, 1), (7, 1), (7, 2), (8, 2)], "user_id bigint, item_id bigint")
    plans, checkpoint = [], type(ratings).checkpoint
    monkeypatch.setattr(type(ratings), "checkpoint", lambda df, *rest: (
        plans.append(df._jdf.queryExecution().executedPlan().toString()), checkpoint(df, *rest))[1])
    got = {(r.user_id, r.tag): r.share for r in tastes.tag_profiles(catalog, ratings).collect()}
    assert got == {(7, "a"): 2 / 5, (7, "b"): 3 / 5, (8, "b"): 1.0}
    assert "ShuffledHashJoin" in plans[0] and "Sort" not in plans[0].replace("SortAggregate", "")
