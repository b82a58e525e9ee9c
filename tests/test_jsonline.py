from tidepool.operators.cells import parse_news
from tidepool.operators.joblogs import parse_events


def test_news_needs_one_object_with_a_text_or_integer_id(spark):
    lines = ['{"id":"a"}', '{"id":7}', '{"id":5.0}', '{"id":8} more', '{"id":9}{"id":10}', '{"id":123456789012345678901}', "[1]"]
    records, rejects = parse_news(spark.createDataFrame([(line,) for line in lines], "value string"))
    assert sorted(r.id for r in records.collect()) == ["123456789012345678901", "7", "a"]
    assert rejects.count() == 4


def test_events_with_text_after_the_object_are_ignored(spark):
    end = '{"Event":"SparkListenerApplicationEnd"}'
    assert parse_events(spark.createDataFrame([("p", end), ("q", end + " x")], "log_path string, line string")).first().log_path == "p"
    assert parse_events(spark.createDataFrame([("q", end + " x")], "log_path string, line string")).count() == 0
