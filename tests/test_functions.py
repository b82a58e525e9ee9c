"""Column functions: tokenizer, click decoding, byte codecs, CSV fields."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.functions.binary import decimal_int32, int32_be, utf8_text
from tidepool.functions.clicks import click_status, decode_clicks, encode_click
from tidepool.functions.text import split_words
from tidepool.operators.people import parse_people


@pytest.mark.parametrize("line,words", [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("  ", []),
    (None, None),
    ("tab\there new\nline", ["tab\there", "new\nline"]),
    ("The the, THE!", ["The", "the,", "THE!"]),
])
def test_split_words(spark, line, words):
    got = spark.createDataFrame([(line,)], "s string").select(split_words(F.col("s"))).first()[0]
    assert got == words


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "b", " ", "\t", "é", "語"]), max_size=12),
                min_size=1, max_size=8))
def test_split_words_round_trip(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    for s, words in df.select("s", split_words(F.col("s"))).collect():
        if s.rstrip(" ") == "" and s != "":
            assert words == []
        else:
            assert " ".join(words) == s.rstrip(" ")


# Payloads made up for the test, covering the producer's sloppy encodings.
CLICK_CASES = [
    ('{"uid":"a","event_time":1700000000000,"os_type":"ios","click_count":3}',
     ("a", 3, 1700000000000, "ios", "ok")),
    ('{"uid":"a","click_count":3.0,"event_time":"17"}', ("a", 3, 17, None, "ok")),
    ('{"uid":"a","click_count":"3","event_time":1}', ("a", 3, 1, None, "ok")),
    ('{"uid":"a","click_count":2.7,"event_time":1}', ("a", 2, 1, None, "ok")),
    ('{"uid":"a","click_count":-1.5,"event_time":1}', ("a", -1, 1, None, "ok")),
    ('{"uid":"a"}', ("a", None, None, None, "missing_count")),
    ('{"uid":"a","click_count":true,"event_time":1}', ("a", None, 1, None, "missing_count")),
    ('{"uid":"a","click_count":1,"event_time":"12a"}', ("a", 1, None, None, "missing_time")),
    ('{"click_count":1}', (None, 1, None, None, "missing_uid")),
    ('{"uid":null,"click_count":1}', (None, 1, None, None, "missing_uid")),
    ('{"uid":123,"click_count":1}', (None, 1, None, None, "missing_uid")),
    ('{"uid":"B", "os_type": null, "extra": [1], "event_time": 5, "click_count": 0}',
     ("B", 0, 5, None, "ok")),
    ("oops", (None, None, None, None, "not_json")),
    ('{"uid":"a","event_t', (None, None, None, None, "not_json")),
    ("[1,2]", (None, None, None, None, "not_json")),
    ("", (None, None, None, None, "not_json")),
    (None, (None, None, None, None, "null_value")),
]


@pytest.mark.parametrize("payload,want", CLICK_CASES)
def test_decode_clicks(spark, payload, want):
    value = None if payload is None else bytearray(payload.encode())
    df = decode_clicks(spark.createDataFrame([(value,)], "value binary"))
    row = df.select("uid", "click_count", "event_time_ms", "os_type",
                    click_status(df).alias("s")).first()
    assert tuple(row) == want


def test_decode_rejects_invalid_utf8(spark):
    df = decode_clicks(spark.createDataFrame([(bytearray(b'{"uid":"\xff"}'),)], "value binary"))
    assert df.select("is_object").first()[0] is False


def test_encode_click_round_trip(spark):
    df = spark.createDataFrame([("u1", 1700000000123, None, 3)],
                               "uid string, t bigint, os string, c int")
    text = df.select(encode_click(F.col("uid"), F.col("t"), F.col("os"), F.col("c"))).first()[0]
    assert text == '{"uid":"u1","event_time":1700000000123,"os_type":null,"click_count":3}'
    back = decode_clicks(spark.createDataFrame([(bytearray(text.encode()),)], "value binary"))
    assert tuple(back.select("uid", "event_time_ms", "os_type", "click_count").first()) == (
        "u1", 1700000000123, None, 3)


@pytest.mark.parametrize("value,hexed", [
    (1, "00000001"), (2, "00000002"), (10, "0000000A"), (128, "00000080"), (256, "00000100"),
    (-1, "FFFFFFFF"), (2147483647, "7FFFFFFF"), (-2147483648, "80000000"), (None, None)])
def test_int32_be(spark, value, hexed):
    got = spark.createDataFrame([(value,)], "v int").select(F.hex(int32_be(F.col("v")))).first()[0]
    assert got == hexed


def test_int_keys_sort_unsigned(spark):
    df = spark.createDataFrame([(v,) for v in [256, -1, 10, 1, 128, 2]], "v int")
    order = [r.v for r in df.select("v", int32_be(F.col("v")).alias("k")).orderBy("k").collect()]
    assert order == [1, 2, 10, 128, 256, -1]


@pytest.mark.parametrize("text,value", [
    ("42", 42), ("00042", 42), ("-7", -7), ("2147483648", None), ("4a", None), (" 4", None),
    ("", None), ("4\n", None)])
def test_decimal_int32(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(decimal_int32(F.col("t"))).first()[0]
    assert got == value


@settings(max_examples=30, deadline=None)
@given(st.lists(st.binary(max_size=8), min_size=1, max_size=10))
def test_utf8_text_round_trip(spark, blobs):
    df = spark.createDataFrame([(bytearray(b),) for b in blobs], "b binary")
    for b, text in df.select("b", utf8_text(F.col("b"))).collect():
        try:
            expected = bytes(b).decode("utf-8")
        except UnicodeDecodeError:
            expected = None
        assert text == expected
        if text is not None:
            assert text.encode("utf-8") == bytes(b)


# Made-up people lines: names and ages are invented for the test.
@pytest.mark.parametrize("line,row", [
    ("ann,31", ("ann", 31, False)),
    ("bob,x", ("bob", None, True)),
    ("cy", ("cy", None, True)),
    ('"d,e",5', ("d,e", 5, False)),
    ("f,6,extra", ("f", 6, True)),
    ("g, 7", ("g", None, True)),
    (",8", (None, 8, False)),
    ("h,-9", ("h", -9, False)),
    ('"say ""hi""",1', ('say "hi"', 1, False)),
    ("zoë,40", ("zoë", 40, False)),
])
def test_parse_people(spark, line, row):
    df = parse_people(spark.createDataFrame([(line,)], "line string"))
    assert tuple(df.first()) == row


def test_parse_people_skips_empty_lines(spark):
    df = parse_people(spark.createDataFrame([("",), ("a,1",)], "line string"))
    assert df.count() == 1


def test_digit_time_rejects_trailing_newline(spark):
    # Made-up payload whose event time string ends in a newline.
    payload = '{"uid":"a","click_count":1,"event_time":"123\\n"}'
    df = decode_clicks(spark.createDataFrame([(bytearray(payload.encode()),)], "value binary"))
    assert df.select("has_time").first()[0] is False


def _python_rules(payload):
    """The click field rules stated directly in Python."""
    import json
    import math
    import re
    try:
        obj = json.loads(payload)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None, None, None, None, False)

    def number(x):
        return isinstance(x, (int, float)) and not isinstance(x, bool)

    uid = obj.get("uid") if isinstance(obj.get("uid"), str) else None
    os_type = obj.get("os_type") if isinstance(obj.get("os_type"), str) else None
    c = obj.get("click_count")
    count = None
    if number(c):
        v = c
    elif isinstance(c, str) and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", c):
        v = float(c) if re.search(r"[eE]", c) else None
        if v is None:
            from decimal import Decimal
            v = Decimal(c.strip())
    else:
        v = None
    if v is not None and not (isinstance(v, float) and (math.isnan(v) or math.isinf(v))):
        t = int(v)
        count = t if -2**31 <= t < 2**31 else None
    e = obj.get("event_time")
    ms = None
    if number(e):
        ms = int(e)
    elif isinstance(e, str) and re.fullmatch(r"[0-9]+", e) and int(e) < 2**63:
        ms = int(e)
    return (uid, count, ms, os_type, True)


_VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(-10**12, 10**13),
    st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: round(x, 12)),
    st.sampled_from(["3", "-7", "2.9999999996", "0.5", "1e2", " 4 ", "x", "", "12a", "007",
                     "1772409767157", "  "]),
    st.text(alphabet="ab1", max_size=4), st.lists(st.integers(), max_size=2))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(["uid", "event_time", "os_type", "click_count",
                                                 "extra"]), _VALUES, max_size=5),
                min_size=1, max_size=12))
def test_decode_matches_python_rules(spark, objects):
    import json
    payloads = [json.dumps(o) for o in objects]
    df = decode_clicks(spark.createDataFrame([(bytearray(p.encode()),) for p in payloads],
                                             "value binary"))
    got = [tuple(r) for r in df.select("uid", "click_count", "event_time_ms", "os_type",
                                       "is_object").collect()]
    assert sorted(got, key=repr) == sorted((_python_rules(p) for p in payloads), key=repr)


@pytest.mark.parametrize("path,local", [
    ("/data/x", "/data/x"), ("file:/data/x", "/data/x"), ("file:///data/x", "/data/x"),
    ("hdfs://nn:8020/data/x", None), ("s3a://bucket/x", None), ("rel/dir", "rel/dir")])
def test_local_path(path, local):
    from tidepool.session import local_path
    assert local_path(path) == local


def _python_split(line):
    """The splitting rule in plain Python: split at single spaces after
    dropping trailing spaces; an all-space line gives no words."""
    if line is None:
        return None
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return [] if trimmed == "" else trimmed.split(" ")


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from([" ", "a", "B", "\t", "\n", ",", "é", "😀"]),
                                             max_size=10)), min_size=1, max_size=10))
def test_split_words_matches_python_rule(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    got = [r[0] for r in df.select(split_words(F.col("s"))).collect()]
    assert got == [_python_split(s) for s in lines]


def test_event_time_is_text_only_if_a_number_or_string(spark):
    # Made-up payloads; the last two name a field twice.
    values = {'5': "5", '"x"': "x", '"5"': "5", 'true': None, '[5]': None, '{"a":5}': None, 'null': None, '5,"event_time":6': None, '5,"uid":"b"': None}
    rows = spark.createDataFrame([(v, f'{{"uid":"a","event_time":{v}}}'.encode()) for v in values], "written string, value binary")
    found = {r.written: r for r in decode_clicks(rows).collect()}
    assert {v: r.event_time for v, r in found.items()} == values
    assert [v for v, r in found.items() if not r.is_object] == ['5,"event_time":6', '5,"uid":"b"']
