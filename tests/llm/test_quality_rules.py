import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tidepool.llm import quality_rules as rules


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    twice = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    lines = text.split("\n")
    again = sum(line in lines[:i] and bool(re.search(r"[^\x20\x09-\x0D]", line)) for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(twice)


def test_measures():
    dice = random.Random(2)
    for _ in range(300):
        text = "".join(dice.choice(["a ", "b ", "é ", "\n", "a b a b c d\n", "#|", "\x1c", "\t", "C"]) for _ in range(dice.randrange(60)))
        assert rules.measured(text)[:5] == brute_force(text)


def test_cutoff_is_proven_and_separates():
    good, bad = np.zeros(101), np.zeros(101)
    good[[0, 1, 40]], bad[[0, 30, 50]] = [9000, 990, 10], [50, 100, 100]
    assert rules.choose_cutoff(good, bad, 0.005, 0.001) == 29
    assert rules.choose_cutoff(good, bad, 0.0005, 0.001) is None
    assert rules.choose_cutoff(good / 100, bad, 0.005, 0.001) is None  # too few to prove anything
    assert abs(rules.at_most(0.5, 1, 3) - 0.5) < 1e-12


def test_odd_documents(spark):
    long = " ".join(str(i) for i in range(100_000))
    rows = [(1, None, None, 5), (2, "", "en", 5), (3, "one two " * 20, "en", 5), (4, long, "en", 5), (4, long, "en", 5), (None, long, "xx", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")
    labels = spark.createDataFrame([(1, 0), (1, 1), (4, None), (None, 1)], "doc_id long, quality int")
    found = rules.judge(documents, labels).select("doc_id", "n_words", "kept").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 0, False), (2, 0, False), (3, 40, False), (4, 100_000, True), (4, 100_000, True), (None, 100_000, True)], key=str)
    assert rules.judge(documents.limit(0), labels.limit(0)).count() == 0


def test_labelled_documents(spark):
    """On documents whose labels the cutoffs were not chosen from: junk goes, good documents stay."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    documents = documents.where("lang = 'en'")  # of the others there are too few labels to prove a cutoff
    half = F.xxhash64("doc_id") % 4 == 0
    shares = (rules.judge(documents, labels.where(~half)).where("n_words >= 10").join(labels.where(half), "doc_id")
              .groupBy("quality").agg(F.avg(F.col("kept").cast("double"))).collect())
    shares = dict(map(tuple, shares))
    print(shares)
    assert shares[1] > 0.99 and shares[0] < 0.1
