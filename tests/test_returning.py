import random

from pyspark.sql import functions as F

from tidepool.operators.returning import habits, return_chances
from tidepool.plans.insights import predict_returning_users


def ranked_right(rows):
    """The share of pairs of a returned and another user in which the former has the higher chance."""
    came, stayed = ([r.probability for r in rows if r.returned == value] for value in (True, False))
    return sum((a > b) + (a == b) / 2 for a in came for b in stayed) / (len(came) * len(stayed))


def test_chances_of_history_users(spark, sf01):
    rows = predict_returning_users(spark, sf01.replace("sf0.01", "sf0.1")).collect()
    came = sum(r.returned for r in rows) / len(rows)
    assert len({r.uid for r in rows}) == len(rows) > 1000
    assert ranked_right(rows) >= 0.62 and abs(sum(r.probability for r in rows) / len(rows) - came) <= 0.05


def test_later_days_only_fill_returned(spark):
    dice = random.Random(3)
    days = sorted({(f"u{i}", dice.randrange(100)) for i in range(80) for _ in range(dice.randrange(1, 12))})
    week = 70
    activity = spark.createDataFrame(days + days[:50], "uid string, day int")
    found = {r.uid: r for r in return_chances(activity, week).collect()}
    before = {r.uid: r for r in return_chances(activity.where(F.col("day") < week), week).collect()}
    assert {u for u, d in days if d < week} == set(found) == set(before)
    assert all(found[u].probability == before[u].probability and not before[u].returned for u in found)
    assert {u for u in found if found[u].returned} == {u for u, d in days if week <= d < week + 7} & set(found)


def test_habits_and_missing_history(spark):
    activity = spark.createDataFrame([("a", 3), ("a", 3), ("a", 9), ("a", 10), ("b", 12), ("c", 18)], "uid string, day int")
    found = {r.uid: r for r in habits(activity, [10]).collect()}
    assert set(found) == {"a"} and found["a"].returned and found["a"].silent == 0 and abs(found["a"].share - 2 / 7) < 1e-9
    assert [tuple(r) for r in return_chances(activity, 7).collect()] == [("a", 0.5, True)]
    assert return_chances(activity.limit(0), 7).count() == 0
