"""Reports over time, against plain Python on small tables built here."""

import datetime as dt
import random

from tidepool.operators.activity import rolling_users, weekly_retention
from tidepool.plans import trends

DAY_0 = dt.date(1970, 1, 1)


def activity():
    rng = random.Random(5)
    return sorted({(f"u{rng.randrange(12)}", rng.choice([3, 4, 5, 9, 10, 31, 38, 60, 90])) for _ in range(50)})


def test_rolling_users_count_each_user_once_per_period(spark):
    rows = activity()
    found = rolling_users(spark.createDataFrame(rows * 2, "uid string, day int")).collect()
    users = lambda day, n: len({u for u, d in rows if day - n < d <= day})
    assert sorted(map(tuple, found)) == [(DAY_0 + dt.timedelta(d), users(d, 1), users(d, 7), users(d, 28)) for d in sorted({d for _, d in rows})]


def test_weekly_retention(spark):
    rows = activity()
    monday = lambda d: (day := DAY_0 + dt.timedelta(d)) - dt.timedelta(day.weekday())
    weeks = {(u, monday(d)) for u, d in rows}
    first = {u: min(w for v, w in weeks if v == u) for u, _ in weeks}
    expected = {}
    for user, week in weeks:
        key = first[user], (week - first[user]).days // 7
        expected[key] = expected.get(key, 0) + 1
    found = weekly_retention(spark.createDataFrame(rows, "uid string, day int")).collect()
    assert {(r.cohort_week, r.weeks_later): r.active_users for r in found} == expected
    assert all(r.share == r.active_users / expected[r.cohort_week, 0] for r in found)


def test_user_days_need_a_user_and_a_whole_time(spark):
    values = ['{"uid":"a","event_time":86400000}', '{"uid":"b","event_time":"172800000"}', '{"uid":"c","event_time":1.5}', '{"uid":"d","event_time":-5}', '{"uid":1,"event_time":5}', "x", None]
    records = spark.createDataFrame([(v and v.encode(),) for v in values], "value binary")
    assert sorted(map(tuple, trends.user_days(records).collect())) == [("a", 1), ("b", 2)]


def test_rising_words_compare_calendar_days(spark):
    at = lambda day: dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame([(at(1), "a a b"), (at(2), "a b b  c"), (at(4), "b a")], "timestamp timestamp, line string")
    found = [(r.day.day, r.pos, r.word, r.n, r.previous_n) for r in trends.rising_words(lines).orderBy("day", "pos").collect()]
    assert found == [(2, 1, "b", 2, 1), (2, 2, "c", 1, 0), (4, 1, "a", 1, 0), (4, 2, "b", 1, 0)]


def test_liked_films_use_the_latest_rating(spark):
    ratings = spark.createDataFrame([("1", "007", 5, "10"), ("1", "7", 1, "9"), ("2", "7", 4, None), ("2", "7", 2, "1"), ("1", "8", 3, "x")], "u string, i string, r int, t string")
    movies = spark.createDataFrame([("7", "B", "War|Drama|"), ("7", "A", "War"), ("8", None, "War"), ("x", "C", "War")], "movieid string, title string, genres string")
    found = sorted(map(tuple, trends.liked_films(ratings, movies).collect()))
    assert found == [("Drama", 1, 7, "A", 1, 2), ("War", 1, 7, "A", 1, 2), ("War", 2, 8, None, 1, 1)]


def test_articles_take_current_values(spark):
    cells = [(b"k", "info", "title", 1, b"old"), (b"k", "info", "title", 2, b"\xff"), (b"k", "info", "lang", 1, b""), (b"k", "stats", "views", 3, (-2).to_bytes(8, "big", signed=True)), (b"m", "x", "y", 9, b"z")]
    table = spark.createDataFrame(cells, "row_key binary, family string, qualifier string, ts bigint, value binary")
    found = {bytes(r.row_key): tuple(r)[1:] for r in trends.articles(table).collect()}
    assert found == {b"k": (None, "", None, None, -2, 3), b"m": (None, None, None, None, None, 9)}
