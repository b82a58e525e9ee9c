import random
import re

from pyspark.sql import functions as F

from tidepool.llm.periodic_runs import runs, strongest, with_runs


def brute_force(words):
    """Try every period everywhere."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def texts(dice, count):
    word = lambda kinds: f"w{dice.randrange(kinds)}"
    for _ in range(count):
        words = []
        while len(words) < dice.randrange(10, 200):
            kinds = dice.choice((1, 2, 3, 50))
            unit = [word(kinds) for _ in range(dice.randrange(1, 30))]
            words += (unit * dice.choice((1, 2, 3, 5, 9)))[:dice.randrange(1, 200)]
        yield words


def test_same_as_brute_force():
    for words in texts(random.Random(5), 1500):
        assert runs([w.encode() for w in words]) == brute_force(words), words


def test_long_texts():
    assert runs([b"x"] * 300_000) == [(0, 300_000, 1)]
    unit = [b"%d" % i for i in range(30_000)]
    assert runs(unit * 3 + [b"end"]) == [(0, 90_000, 30_000)]
    assert runs((unit * 3)[:-1]) == []


def test_documents(spark):
    # Made-up texts, most of which repeat some words.
    dice = random.Random(9)
    rows = [(i, dice.choice((" ", "\n", " \t ")).join(words)) for i, words in enumerate(texts(dice, 120))]
    rows += [(200, None), (201, ""), (202, " \x0b "), (203, "é  " * 30), (203, "é  " * 30), (None, "a b " * 12 + "c")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"runs": F.lit("old"), "kept": F.lit("x")}).repartition(4)
    found = with_runs(documents)
    assert found.columns == ["doc_id", "text", "kept", "runs", "collapsed"]
    found = found.withColumn("best", strongest(F.col("runs"))).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in found) == sorted((i or -1, text or "") for i, text in rows)
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        expected = brute_force(words)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [tuple(run) for run in r.runs] == expected
        assert r.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)
        assert (tuple(r.best) if r.best else None) == min(expected, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=None)


def test_no_documents(spark):
    assert with_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
