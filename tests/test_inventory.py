"""Smaller building blocks: text and CSV sources, message projections,
views, previews, window measures, prediction joins, continuous relay."""

import os
import tempfile
import time

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from tidepool.operators.messages import decode_messages, message_values, preview, sql_over_view
from tidepool.operators.ratings import parse_rating_lines, regression_metrics
from tidepool.operators.recommend import join_predictions
from tidepool.operators.windows import (expanding_average, moving_average, previous_value,
                                        rank_in_group)
from tidepool.sinks.topics import memory_sink
from tidepool.sources.tables import csv_stream, text_scan
from tidepool.streaming.runner import run_until_drained


def test_text_scan_and_ratings(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up ratings file with a header, a short line and a carriage return.
    with open(os.path.join(folder, "r.tsv"), "w") as f:
        f.write("user\titem\trating\ttime\n1\t2\t4.5\t100\n3\t4\t5\n5\t6\t1\t7\r\n")
    from tidepool.operators.ratings import load_ratings_file
    ratings, quarantine = load_ratings_file(spark, folder, strict=True)
    assert ratings.count() == 2 and quarantine.count() == 2
    lines = text_scan(spark, folder)
    strict = parse_rating_lines(lines, strict=True).where("valid").select("user_id").collect()
    lenient = parse_rating_lines(lines, strict=False).where("valid").select("user_id").collect()
    # The text reader ends lines at "\r\n", so the last line arrives without
    # its carriage return and is valid; the header and the short line are not.
    assert sorted(r.user_id for r in strict) == [1, 5]
    assert sorted(r.user_id for r in lenient) == [1, 3, 5]


def test_csv_stream_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up people file: names and ages are invented for the test.
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write('ann,31\nbob,x\ncy\n"d,e",5\nf,6,extra\n')
    q = run_until_drained(memory_sink(csv_stream(spark, folder, "name string, age int"), "people_mem"))
    assert q.recentProgress
    got = {tuple(r) for r in spark.table("people_mem").collect()}
    assert got == {("ann", 31), ("bob", None), ("cy", None), ("d,e", 5), ("f", 6)}


def test_message_projections(spark):
    df = spark.createDataFrame([(None, bytearray(b"hi"), 7)], "key binary, value binary, offset int")
    assert tuple(decode_messages(df).first()) == (None, "hi", 7)
    assert message_values(df).first()[0] == "hi"


def test_view_and_preview(spark):
    df = spark.createDataFrame([(i, str(i)) for i in range(30)], "id int, s string")
    assert sql_over_view(spark, df, "ids_view", "SELECT * FROM ids_view").count() == 30
    assert [r.id for r in preview(df, 3, [F.col("id").desc()]).collect()] == [29, 28, 27]


def test_single_window_measures(spark):
    df = spark.createDataFrame([("u", 1, 10), ("u", 2, 20), ("u", 3, 60)], "k string, d int, v int")
    df = moving_average(df, "k", "d", "v")
    df = expanding_average(df, "k", "d", "v")
    df = previous_value(df, "k", "d", "v")
    df = previous_value(df, "k", "d", "v", offset=-1, name="next")
    df = rank_in_group(df, "k", "d")
    got = [tuple(r) for r in df.orderBy("d").select("moving_avg", "expanding_avg", "prev", "next", "rank").collect()]
    assert got == [(15.0, 15.0, None, 20, 1), (30.0, 30.0, 10, 60, 2), (40.0, 30.0, 20, None, 3)]


def test_join_predictions_counts_each_rating_once(spark):
    actual = spark.createDataFrame([(1, 1, 4.0), (1, 1, 5.0), (2, 1, 3.0)],
                                   "user_id int, item_id int, rating double")
    pred = spark.createDataFrame([(1, 1, 4.5), (1, 1, 4.5), (2, 1, 3.0)],
                                 "user_id int, item_id int, prediction double")
    joined = join_predictions(pred, actual)
    assert joined.count() == 3
    m = regression_metrics(joined).first()
    ev = RegressionEvaluator(labelCol="rating", predictionCol="prediction")
    assert abs(m.rmse - ev.setMetricName("rmse").evaluate(joined)) < 1e-12
    assert abs(m.mae - ev.setMetricName("mae").evaluate(joined)) < 1e-12
    assert abs(m.r2 - ev.setMetricName("r2").evaluate(joined)) < 1e-12


def test_continuous_trigger_relay_from_rate(spark):
    # Continuous tasks hold a slot each for the query's lifetime; one source
    # partition leaves the other slots free for the checking query.
    rate = (spark.readStream.format("rate").option("rowsPerSecond", "50")
            .option("numPartitions", "1").load())
    relay = rate.select(F.col("value").cast("string").cast("binary").alias("value"))
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    q = (memory_sink(relay, "relay_mem").option("checkpointLocation", checkpoint)
         .trigger(continuous="1 second").start())
    try:
        deadline = time.time() + 120
        while time.time() < deadline and spark.sql("SELECT count(*) FROM relay_mem").first()[0] == 0:
            time.sleep(0.5)
    finally:
        q.stop()
    assert spark.sql("SELECT count(*) FROM relay_mem").first()[0] > 0


def test_job_outcomes_from_log_files(spark):
    import json
    from tidepool.operators.joblogs import job_outcomes, parse_events
    from tidepool.sources.eventlogs import read_event_logs
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up event logs: one finished application, a partial copy of it
    # under another name, and one still running with a truncated last line.
    done = [{"Event": "SparkListenerLogStart"},
            {"Event": "SparkListenerApplicationStart", "App Name": "etl", "App ID": "app-1"},
            {"Event": "SparkListenerJobEnd", "Job ID": 0, "Job Result": {"Result": "JobSucceeded"}},
            {"Event": "SparkListenerJobEnd", "Job ID": 1, "Job Result": {"Result": "JobFailed"}},
            {"Event": "SparkListenerApplicationEnd"}]
    with open(os.path.join(folder, "app-1"), "w") as f:
        f.write("\n".join(json.dumps(e) for e in done) + "\n")
    with open(os.path.join(folder, "app-1-copy"), "w") as f:
        f.write("\n".join(json.dumps(e) for e in done[:3]) + "\n")
    with open(os.path.join(folder, "app-2.inprogress"), "w") as f:
        f.write(json.dumps({"Event": "SparkListenerApplicationStart", "App Name": "adhoc",
                            "App ID": "app-2"}) + "\n")
        f.write(json.dumps({"Event": "SparkListenerJobEnd", "Job ID": 0,
                            "Job Result": {"Result": "JobSucceeded"}}) + "\n")
        f.write('{"Event":"SparkListenerJobEnd","Job ID":1,"Compl')
    got = {tuple(r) for r in job_outcomes(parse_events(read_event_logs(spark, folder))).collect()}
    assert got == {("app-1", "etl", 1, 1, True), ("app-2", "adhoc", 1, 0, False)}


def test_catalog_registration_is_idempotent_and_per_folder(spark, sf01):
    from tidepool.sources.catalog import catalog_scan, database_for, register_tables
    db = register_tables(spark, sf01, ["movies"])
    assert db == database_for(sf01) == database_for(sf01 + "/")
    assert register_tables(spark, sf01, ["movies"]) == db
    assert database_for(sf01) != database_for(sf01 + "x")
    assert catalog_scan(spark, db, "movies").count() > 0


def test_write_topic_needs_a_destination(spark):
    import pytest
    from tidepool.sinks.topics import write_topic
    df = spark.createDataFrame([(None, "v")], "key binary, value string")
    with pytest.raises(ValueError):
        write_topic(df, "t")
