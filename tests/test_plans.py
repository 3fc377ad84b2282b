import datetime
import os

import pytest

from linecraft.plans import (
    activity, bags, feeds, greetings, quality, ratings, search, stored, together, words,
)

from helpers import bag, lines_df

# Each table query of the library and the DuckDB statement of its result.
QUERIES_WITH_SQL = [
    (words.scan_text_lines_query, words.SCAN_TEXT_LINES_SQL),
    (words.flatmap_tokens_query, words.FLATMAP_TOKENS_SQL),
    (words.word_count_query, words.WORD_COUNT_SQL),
    (words.top_words_query, words.TOP_WORDS_SQL),
    (words.user_tokens_query, words.FLATMAP_TOKENS_SQL),
    (ratings.scan_ratings_query, ratings.SCAN_RATINGS_SQL),
    (ratings.parse_number_query, ratings.PARSE_NUMBER_SQL),
    (ratings.join_inner_query, ratings.JOIN_INNER_SQL),
    (ratings.group_values_query, ratings.GROUP_VALUES_SQL),
    (ratings.mean_by_key_query, ratings.MEAN_BY_KEY_SQL),
    (ratings.item_rating_stats_query, ratings.ITEM_RATING_STATS_SQL),
    (ratings.user_rating_stats_query, ratings.USER_RATING_STATS_SQL),
    (ratings.rating_histogram_query, ratings.RATING_HISTOGRAM_SQL),
    (ratings.mean_of_all_ratings_query, ratings.MEAN_OF_ALL_RATINGS_SQL),
    (ratings.top_rated_query, ratings.TOP_RATED_SQL),
    (ratings.top_rated_per_tag_query, ratings.TOP_RATED_PER_TAG_SQL),
    (ratings.tag_mean_rating_query, ratings.TAG_MEAN_RATING_SQL),
    (ratings.movies_without_ratings_query, ratings.MOVIES_WITHOUT_RATINGS_SQL),
    (ratings.ratings_unknown_movies_query, ratings.RATINGS_UNKNOWN_MOVIES_SQL),
    (activity.scan_activity_query, activity.SCAN_ACTIVITY_SQL),
    (activity.parse_date_query, activity.PARSE_DATE_SQL),
    (activity.weekday_query, activity.WEEKDAY_SQL),
    (activity.format_tuple_query, activity.FORMAT_TUPLE_SQL),
    (activity.sum_by_key_query, activity.SUM_BY_KEY_SQL),
    (activity.weekday_rollup_query, activity.WEEKDAY_ROLLUP_SQL),
    (activity.top_bases_query, activity.TOP_BASES_SQL),
    (activity.user_reduce_query, activity.USER_REDUCE_SQL),
    (bags.map_add_query, bags.MAP_ADD_SQL),
    (bags.filter_not_equal_query, bags.FILTER_NOT_EQUAL_SQL),
    (bags.flatmap_range_query, bags.FLATMAP_RANGE_SQL),
    (bags.distinct_rows_query, bags.DISTINCT_ROWS_SQL),
    (bags.reduce_sum_query, bags.REDUCE_SUM_SQL),
    (bags.aggregate_mean_query, bags.AGGREGATE_MEAN_SQL),
    (bags.sort_by_key_query, bags.SORT_BY_KEY_SQL),
    (bags.top_k_query, bags.TOP_K_SQL),
    (bags.union_all_query, bags.UNION_ALL_SQL),
    (bags.union_distinct_query, bags.UNION_DISTINCT_SQL),
    (bags.intersect_distinct_query, bags.INTERSECT_DISTINCT_SQL),
    (bags.subtract_rows_query, bags.SUBTRACT_ROWS_SQL),
    (bags.user_filter_map_query, bags.USER_FILTER_MAP_SQL),
    (bags.foreach_query, bags.FOREACH_SQL),
    (quality.invalid_line_report_query, quality.INVALID_LINE_REPORT_SQL),
    (greetings.call_status_query, greetings.CALL_STATUS_SQL),
    (stored.word_count_merge_query, stored.WORD_COUNT_MERGE_SQL),
    (stored.catalog_upsert_query, stored.CATALOG_UPSERT_SQL),
    (ratings.ratings_by_month_query, ratings.RATINGS_BY_MONTH_SQL),
    (ratings.late_ratings_query, ratings.LATE_RATINGS_SQL),
    (activity.repeated_reports_query, activity.REPEATED_REPORTS_SQL),
    (ratings.tag_counts_query, ratings.TAG_COUNTS_SQL),
    (activity.unusual_days_query, activity.UNUSUAL_DAYS_SQL),
    (search.search_index_query, search.SEARCH_INDEX_SQL),
    (feeds.load_feeds_query, feeds.LOAD_FEEDS_SQL),
    (stored.catalog_history_query, stored.CATALOG_HISTORY_SQL),
    (together.rated_together_query, together.RATED_TOGETHER_SQL),
    (ratings.rating_changes_query, ratings.RATING_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES_WITH_SQL, ids=lambda x: getattr(x, "__name__", "sql"))
def test_query_matches_its_sql(spark, duck, small_folder, query, sql):
    got = query(spark, small_folder).collect()
    assert bag(got) == bag(duck.execute(sql).fetchall())


def test_folded_replies_match_sql(spark, duck, small_folder):
    from linecraft.plans.tables import load
    got = greetings.folded_replies(load(spark, small_folder, "greeting_requests")).collect()
    assert bag(got) == bag(duck.execute(greetings.FOLDED_REPLIES_SQL).fetchall())


# All lines, names and records in this module are made up for the tests,
# including the deliberately malformed ones.
CATALOG = ["1::Ember::Fantasy|Drama", "2::Ember::Fantasy", '3::"Moss": Part 2, The::Fantasy',
           "4::Ash::DarkFantasy", "5::Fantasy Road::Drama", "6::Unrated::Fantasy",
           "7::Lower::fantasy"]
RATINGS = ["7::1::5::0", "7::1::5::0", "8::2::2::0", "7::3::4.5::0", "7::4::4::0",
           "7::5::5::0", "7::7::5::0", "7::99::5::0"]


def test_top_rated_text_entry_point(spark, scratch):
    for name, rows in (("catalog", CATALOG), ("ratings", RATINGS)):
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "part.dat"), "w", newline="") as f:
            f.write("\r\n".join(rows))
    got = ratings.run_top_rated(spark, os.path.join(scratch, "catalog"),
                                os.path.join(scratch, "ratings"), 10)
    assert got == ['("Moss": Part 2, The,4.5)', "(Ash,4.0)", "(Ember,4.0)"]


def test_weekday_rollup_text_entry_point(spark, scratch):
    src = os.path.join(scratch, "trips")
    os.makedirs(src)
    with open(os.path.join(src, "t.txt"), "w", newline="") as f:
        f.write("N1,2/29/2024,3,10\r\nN1,03/07/2024,4,20\r\nN1,3/3/2024,1,5\r\nN2,3/4/2024,2,8")
    out = os.path.join(scratch, "out")
    activity.run_weekday_rollup(spark, src, out)
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == ["(N1/SUN,1/5)", "(N1/THU,7/30)", "(N2/MON,2/8)"]
    with pytest.raises(Exception):
        activity.run_weekday_rollup(spark, src, out)


def test_word_count_text_entry_point(spark, scratch):
    src = os.path.join(scratch, "text")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", newline="") as f:
        f.write("The the  cat,\r\n\r\n   \r\ncat\tdog")
    out = os.path.join(scratch, "out")
    words.run_word_count(spark, src, out)
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == sorted(["(The,1)", "(the,1)", "(,2)", "(cat,,1)", "(cat\tdog,1)"])


def test_call_status_rules(spark):
    rows = [(1, 0, "a", False, False), (1, 1, "b", False, False), (1, 2, None, True, False),
            (1, 1, "b", False, False),
            (2, 0, "x", False, False), (2, 1, None, False, True),
            (3, 0, None, True, False),
            (4, 0, "a", False, False),
            (5, 1, "b", False, False), (5, 2, None, True, False)]
    df = spark.createDataFrame(rows, "call_id long, seq long, name string, is_end boolean, "
                                     "is_error boolean")
    got = {r.call_id: (r.status, r.names) for r in greetings.call_status(df).collect()}
    assert got == {1: ("completed", 2), 2: ("failed", 1), 3: ("completed", 0),
                   4: ("open", 1), 5: ("open", 1)}
    replies = {r.call_id: r.message for r in greetings.folded_replies(df).collect()}
    assert replies == {1: "Hello  a!  b! ", 3: "Hello "}


def test_record_parse_is_not_pushed_into_the_scan(spark, small_folder):
    # The validity filter must run on parsed values: if it were pushed into the
    # scan, the whole split and parse would be evaluated twice per line.
    plan = ratings.mean_by_key_query(spark, small_folder)._jdf.queryExecution() \
        .executedPlan().toString()
    scan_lines = [x for x in plan.splitlines() if "FileScan" in x or "Scan parquet" in x]
    assert scan_lines and not any("split(" in x for x in scan_lines)
    assert "Generate inline" in plan


def test_tag_trends_counts_each_pair_once(spark):
    # Records and ratings made up for the test.
    catalog = spark.createDataFrame(
        [(1, "A", "War|War|Drama"), (1, "A2", "War"), (2, "B", "Drama|")],
        "item_id bigint, title string, tags string")
    jan, feb = 1704067200, 1706745600
    lines = lines_df(spark, [f"7::1::4::{jan}", f"8::1::2::{jan}", f"7::2::5::{feb}", "9::1::3", "9::1::3::x"])
    got = ratings.tag_trends(catalog, lines).collect()
    first = datetime.date
    assert bag(got) == bag([("War", first(2024, 1, 1), 4, 3.0), ("Drama", first(2024, 1, 1), 2, 3.0),
                            ("Drama", first(2024, 2, 1), 1, 5.0)])
