"""Properties that must hold whatever the data: per-batch results add up to
running totals, the split is disjoint and complete, encodings round-trip."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import oracle
from tidepool.functions.binary import int32_be
from tidepool.operators.ratings import with_part
from tidepool.plans import ratings, words


def test_batch_word_counts_add_up_to_totals(spark, sf01):
    per_batch = words.batch_word_counts(spark, sf01).groupBy("word").agg(F.sum("n").alias("n"))
    totals = words.word_totals(spark, sf01)
    assert dict(per_batch.collect()) == dict(totals.collect())


def test_split_is_disjoint_and_complete(spark, sf01):
    split = ratings.split_ratings(spark, sf01)
    whole = ratings.load_ratings_strict(spark, sf01)
    assert split.count() == whole.count()
    assert sorted(map(tuple, split.drop("part").collect())) == sorted(map(tuple, whole.collect()))
    pairs = split.groupBy("user_id", "item_id").agg(F.count_distinct("part").alias("k"))
    assert pairs.where("k > 1").count() == 0
    share = split.where("part = 'test'").count() / split.count()
    assert 0.1 < share < 0.3


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2**31 - 1), st.integers(0, 2**31 - 1)),
                min_size=1, max_size=20))
def test_split_bucket_is_the_md5_rule(spark, pairs):
    df = with_part(spark.createDataFrame(pairs, "user_id int, item_id int"))
    for u, i, part in df.collect():
        bucket = int(hashlib.md5(f"111:{u}:{i}".encode()).hexdigest()[:8], 16) % 100
        assert part == ("test" if bucket >= 80 else "train")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(-2**31, 2**31 - 1), min_size=1, max_size=20))
def test_int_keys_round_trip_and_order(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int").select("v", int32_be(F.col("v")).alias("k"))
    rows = df.collect()
    for v, k in rows:
        assert int.from_bytes(bytes(k), "big", signed=True) == v
    ordered = [r.v for r in df.orderBy("k").collect()]
    assert ordered == sorted(values, key=lambda v: v & 0xFFFFFFFF)
