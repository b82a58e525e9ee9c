"""Operators on small tables built by the tests."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from tidepool.operators.cells import first_cells, latest_versions, cell_summary
from tidepool.operators.ratings import center_and_label, clamp, split_bucket
from tidepool.operators.sketches import frequent_items
from tidepool.operators.windows import series_measures


def test_series_measures_golden(spark):
    rows = [("user1", 1, 50), ("user1", 2, 45), ("user1", 3, 55),
            ("user2", 1, 43), ("user2", 2, 58), ("user2", 3, 49)]
    df = spark.createDataFrame(rows, "uid string, day int, n int")
    got = {(r.uid, r.day): (r.moving_avg, r.expanding_avg, r.prev, r.day_rank)
           for r in series_measures(df, "uid", "day", "n", "prev").collect()}
    assert got[("user1", 1)] == (47.5, 47.5, None, 1)
    assert got[("user1", 2)] == (50.0, 50.0, 50, 2)
    assert got[("user2", 3)] == (53.5, 50.0, 58, 3)


def test_series_measures_ties_and_nulls(spark):
    rows = [("u", 1, 5), ("u", 1, None), ("u", 2, 7), ("u", 2, 3), ("u", 4, None)]
    df = spark.createDataFrame(rows, "uid string, day int, n int")
    got = [tuple(r) for r in series_measures(df, "uid", "day", "n", "prev")
           .orderBy("day", F.col("n").asc_nulls_first())
           .select("n", "moving_avg", "expanding_avg", "prev", "day_rank").collect()]
    assert got == [(None, 5.0, 5.0, None, 1), (5, 4.0, 4.0, None, 1),
                   (3, 5.0, 5.0, 5, 3), (7, 5.0, 5.0, 3, 3), (None, 7.0, 5.0, 7, 5)]


def test_implicit_evaluation_by_hand(spark):
    rows = [(1.0, -0.2), (2.5, 0.5), (4.0, 0.5), (5.0, 1.3)]
    df = center_and_label(spark.createDataFrame(rows, "rating double, p double"))
    df = df.withColumn("s", clamp(F.col("p")))
    got = [(r.centred, r.label, r.s) for r in df.collect()]
    assert got == [(-1.5, 0.0, 0.0), (0.0, 0.0, 0.5), (1.5, 1.0, 0.5), (2.5, 1.0, 1.0)]
    rmse = math.sqrt(df.agg(F.avg((F.col("s") - F.col("label")) ** 2)).first()[0])
    assert abs(rmse - math.sqrt(0.125)) < 1e-9


def test_clamp_keeps_null_and_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (2.0,)], "p double")
    got = [r[0] for r in df.select(clamp(F.col("p"))).collect()]
    assert got[0] is None and math.isnan(got[1]) and got[2] == 1.0


def test_split_bucket_matches_md5(spark):
    import hashlib
    df = spark.createDataFrame([(1, 2), (300, 7), (2147483647, 0)], "user_id int, item_id int")
    for u, i, b in df.select("user_id", "item_id", split_bucket(F.col("user_id"), F.col("item_id"))).collect():
        want = int(hashlib.md5(f"111:{u}:{i}".encode()).hexdigest()[:8], 16) % 100
        assert b == want


def _cells(spark, rows):
    return spark.createDataFrame(
        [(bytearray(k), f, q, ts, bytearray(v)) for k, f, q, ts, v in rows],
        "row_key binary, family string, qualifier string, ts bigint, value binary")


def test_cell_reads(spark):
    # Made-up cells: row r1 has two versions of info:title and one stats cell.
    cells = _cells(spark, [(b"r1", "stats", "views", 5, b"\x00\x01"),
                           (b"r1", "info", "title", 1, b"old"),
                           (b"r1", "info", "title", 3, b"new"),
                           (b"r2", "info", "lang", 2, b"\xff")])
    first = {bytes(r.row_key): (r.family, r.qualifier, r.ts, r.value_text)
             for r in first_cells(cells).collect()}
    assert first == {b"r1": ("info", "title", 3, "new"), b"r2": ("info", "lang", 2, None)}
    latest = {(bytes(r.row_key), r.qualifier): r.ts for r in latest_versions(cells).collect()}
    assert latest == {(b"r1", "views"): 5, (b"r1", "title"): 3, (b"r2", "lang"): 2}
    assert tuple(cell_summary(cells).first()) == (2, 4, 3)


def test_frequent_items_bounds(spark):
    # A skewed made-up vocabulary: a few heavy words and a long tail.
    words = (["heavy"] * 3000 + ["mid"] * 300 + ["edge"] * 20
             + [f"w{i % 5000}" for i in range(20000)])
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    n = len(words)
    found = {r.item: r.n_est for r in frequent_items(df, "word", 0.01, 0.001).collect()}
    exact = {}
    for w in words:
        exact[w] = exact.get(w, 0) + 1
    assert {"heavy", "mid"} <= set(found)
    for w, est in found.items():
        assert exact[w] >= (0.01 - 0.001) * n
        assert exact[w] <= est <= exact[w] + 0.001 * n


def test_frequent_items_with_more_items_than_tracked(spark):
    # 60,000 distinct items against 35,000 tracked ones; item i of the first 50 occurs 20 i times.
    rows = spark.range(60000).selectExpr("id", "explode(sequence(1, CASE WHEN id BETWEEN 1 AND 50 THEN 20 * id ELSE 1 END)) AS copy")
    n = rows.count()
    found = frequent_items(rows.selectExpr("string(id) AS word").repartition(5), "word", 0.001, 0.0001)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    found = {int(r.item): r.n_est for r in found.collect()}
    assert {i for i in range(1, 51) if 20 * i >= 0.001 * n} <= set(found)
    assert all(abs(20 * i - est) <= 0.0001 * n and 20 * i >= 0.0009 * n for i, est in found.items())


def test_bulk_load_checks_families(spark):
    import tempfile
    import pytest
    from tidepool.operators.cells import bulk_load, ensure_cell_table, stage_sorted
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sql("CREATE DATABASE IF NOT EXISTS celltest_db")
    ensure_cell_table(spark, "celltest_db.t1", f"{work}/table", families=["info"])
    good = _cells(spark, [(b"k1", "info", "title", 1, b"x")])
    stage_sorted(good, f"{work}/s1", 1)
    bulk_load(spark, f"{work}/s1", "celltest_db.t1")
    bad = _cells(spark, [(b"k2", "stats", "views", 1, b"y")])
    stage_sorted(bad, f"{work}/s2", 1)
    with pytest.raises(Exception):
        bulk_load(spark, f"{work}/s2", "celltest_db.t1")
    assert spark.table("celltest_db.t1").count() == 1


def _series_brute_force(rows):
    """The four measures computed directly from their definitions."""
    out = []
    by_key = {}
    for k, d, v in rows:
        by_key.setdefault(k, []).append((d, v))
    for k, items in by_key.items():
        items.sort(key=lambda dv: (dv[0], dv[1] is not None, dv[1] if dv[1] is not None else 0))

        def mean(vals):
            vals = [x for x in vals if x is not None]
            return sum(vals) / len(vals) if vals else None

        for i, (d, v) in enumerate(items):
            prev = items[i - 1][1] if i > 0 else None
            window = [items[j][1] for j in range(max(0, i - 1), min(len(items), i + 2))]
            upto = [items[j][1] for j in range(0, min(len(items), i + 2))]
            rank = 1 + sum(1 for d2, _ in items if d2 < d)
            out.append((k, d, v, mean(window), mean(upto), prev, rank))
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(1, 5),
                          st.one_of(st.none(), st.integers(0, 4))), min_size=1, max_size=30))
def test_series_measures_match_definitions(spark, rows):
    df = spark.createDataFrame(rows, "uid string, day int, n int")
    got = sorted((tuple(r) for r in series_measures(df, "uid", "day", "n", "prev").collect()), key=repr)
    want = sorted(_series_brute_force(rows), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and g[5:] == w[5:]
        for a, b in zip(g[3:5], w[3:5]):
            assert (a is None and b is None) or abs(a - b) < 1e-9


def test_staged_files_hold_sorted_disjoint_key_ranges(spark):
    import os
    import tempfile

    import pyarrow.parquet as pq

    from tidepool.operators.cells import read_staged, stage_sorted
    # Made-up keys, including accented, fullwidth-digit and emoji row keys.
    keys = [f"n{i}" for i in range(200)] + ["né", "n１", "n\U0001F600", "A", "z"]
    rows = []
    for k in keys:
        for ts in (1, 2):
            rows.append((k.encode(), "info", "title", ts, f"{k}-{ts}".encode()))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/staged"
    stage_sorted(_cells(spark, rows), folder, 5)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    ranges = []
    for f in files:
        t = pq.read_table(os.path.join(folder, f)).to_pylist()
        order = [(r["row_key"], r["family"], r["qualifier"], -r["ts"]) for r in t]
        assert order == sorted(order)
        ranges.append((t[0]["row_key"], t[-1]["row_key"]))
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 < lo2
    staged = read_staged(spark, folder)
    assert staged.count() == len(rows)
    per_key = staged.groupBy("row_key").agg(F.countDistinct("file_no").alias("k"))
    assert per_key.where("k > 1").count() == 0
    assert "n１".encode() < "n\U0001F600".encode()


def test_metrics_with_constant_labels_give_null_r2(spark):
    from tidepool.plans.ratings import metrics_with_cold
    df = spark.createDataFrame([(3.0, 3.5), (3.0, 2.5), (3.0, None)], "rating double, prediction double")
    row = metrics_with_cold(df).first()
    assert (row.n_scored, row.n_cold, row.r2) == (2, 1, None)
    assert abs(row.rmse - 0.5) < 1e-12


def test_sessions_cross_midnight_and_split_at_the_gap(spark):
    import datetime as dt

    from tidepool.operators.clicks import sessions

    def t(h, m):
        return dt.datetime(2026, 3, 2, 0, 0) + dt.timedelta(hours=h, minutes=m)
    # Made-up click events: one session spanning midnight that also takes an
    # event exactly 30 minutes after the previous one, a new session after
    # 31 minutes, and another user with a single event.
    rows = [("u", t(23, 50), 1), ("u", t(24, 5), 2), ("u", t(24, 20), None),
            ("u", t(24, 50), 4), ("u", t(25, 21), 6), ("v", t(3, 0), 5)]
    df = spark.createDataFrame(rows, "uid string, ts timestamp, click_count int")
    got = sorted(tuple(r) for r in sessions(df, "uid", "ts").collect())
    gap = dt.timedelta(minutes=30)
    assert got == [("u", t(23, 50), t(24, 50) + gap, 4, 7), ("u", t(25, 21), t(25, 21) + gap, 1, 6),
                   ("v", t(3, 0), t(3, 0) + gap, 1, 5)]


def test_series_measures_keep_rows_without_a_day(spark):
    df = spark.createDataFrame([("u", None, 4), ("u", 1, 6), ("u", 2, 8)], "uid string, day int, n int")
    got = {r.day: (r.moving_avg, r.prev, r.day_rank)
           for r in series_measures(df, "uid", "day", "n", "prev").collect()}
    assert got == {None: (5.0, None, 1), 1: (6.0, 4, 2), 2: (7.0, 6, 3)}


def test_days_of_extreme_times_are_null_not_errors(spark):
    from tidepool.operators.clicks import utc_day_of_millis
    df = spark.createDataFrame([(9_000_000_000_000_000_000,), (-9_000_000_000_000_000_000,),
                                (1772409767157,)], "ms bigint")
    got = [r[0] for r in df.select(utc_day_of_millis("ms")).collect()]
    assert got[:2] == [None, None] and str(got[2]) == "2026-03-02"


def test_first_cell_with_extreme_versions(spark):
    cells = _cells(spark, [(b"r", "info", "a", -(2 ** 63), b"oldest"),
                           (b"r", "info", "a", 2 ** 63 - 1, b"newest")])
    row = first_cells(cells).first()
    assert (row.ts, row.value_text) == (2 ** 63 - 1, "newest")


def test_very_long_quoted_name(spark):
    from tidepool.operators.people import parse_people

    name = 'n""' * 50_000
    row = parse_people(spark.createDataFrame([(f'"{name}",7',)], "line string")).first()
    assert (row.name, row.age, row.malformed) == ('n"' * 50_000, 7, False)


def test_text_after_a_click_object_is_no_json(spark):
    from tidepool.functions.clicks import decode_clicks

    # Made-up payloads, all but the first corrupted on purpose.
    good = '{"uid": "a", "event_time": 1, "os_type": "x", "click_count": 2}'
    rows = [(text.encode(),) for text in (f" {good} ", good + " trailing", good + good, f"{good},{good}", "", "oops")]
    assert [r.is_object for r in decode_clicks(spark.createDataFrame(rows, "value binary")).collect()] == [True] + [False] * 5
