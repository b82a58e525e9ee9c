import random
from collections import Counter
from statistics import mean

from pyspark.sql import functions as F

from tidepool.llm.weighted_sampling import DIGITS, SAMPLES, fingerprint_versions, fingerprints, likeness


def similarity(one, other):
    """Generalised Jaccard similarity of the words of two texts."""
    a, b = Counter((one or "").split()), Counter((other or "").split())
    return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0


def test_collision_rate_is_the_similarity(spark):
    dice = random.Random(3)
    rows = []
    for i in range(300):
        words = [f"w{int(dice.paretovariate(0.7)) % 500}" for _ in range(dice.randrange(20, 400))]
        edited = list(words)
        for _ in range(int(len(words) * dice.random())):
            edited[dice.randrange(len(edited))] = f"w{dice.randrange(900)}"
        rows.append((i, " ".join(words), "\n".join(edited)))
    found = fingerprint_versions(spark.createDataFrame(rows, "id long, text string, edited string").repartition(5))
    found = {r.id: r.like for r in found.select("id", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("like")).collect()}
    errors = [found[i] - similarity(one, other) for i, one, other in rows]
    assert abs(mean(errors)) < 0.012  # of about 19,200 samples
    assert mean(e * e for e in errors) < 0.25 / SAMPLES  # no more than independent samples scatter


def test_weights_count(spark):
    rows = [(i, f"a{i} " * 8 + f"b{i} c{i}", f"a{i} b{i} c{i}") for i in range(400)]  # 3 of 10
    found = fingerprint_versions(spark.createDataFrame(rows, "id long, text string, edited string"))
    assert abs(found.agg(F.avg(likeness(F.col("fingerprint"), F.col("edited_fingerprint")))).first()[0] - 0.3) < 0.02


def test_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, "a"), (5, "a"), (5, "a"), (None, "a"), (6, "x " * 70_000), (7, "é b"), (5, "b"), (8, " b\r")]
    rows = spark.createDataFrame(texts, "id long, text string").withColumns({"kept": F.lit(True), "fingerprint": F.lit("old")})
    found = fingerprints(rows)
    assert found.columns == ["id", "kept", "fingerprint"]
    found = [(r.id, r.fingerprint) for r in found.collect()]
    assert Counter(i for i, _ in found) == Counter(i for i, _ in texts)
    assert all(len(f) == DIGITS * SAMPLES for _, f in found)
    of = lambda i: {f for j, f in found if j == i}
    assert of(1) == of(2) == of(3) != of(4)
    assert of(4) == of(None) and of(5) == of(4) | of(8)
    assert len(of(1) | of(4) | of(6) | of(7) | of(8)) == 5


def test_no_python_on_the_way(spark):
    plan = fingerprints(spark.createDataFrame([(1, "a b")], "id long, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan


def test_no_texts(spark):
    assert fingerprints(spark.createDataFrame([], "id long, text string")).count() == 0
