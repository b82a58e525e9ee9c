import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import repeated_text


def brute_force(texts):
    """Cover every 400-byte string that starts in two places."""
    data = [(text or "").encode() for text in texts]
    starts = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    found = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 399):
            if starts[d[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        found.append((len(d), int(gone.sum()), int((gone & ~np.roll(gone, 1)).sum()), hashlib.sha256(kept).hexdigest()))
    return found


def check(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("x")).repartition(5).write.parquet(f"{folder}/documents.parquet")
    found = repeated_text.cleaned_documents(spark, str(folder)).collect()
    assert all(hashlib.sha256((r.text or "").encode()).hexdigest() == r.kept_sha256 for r in found if (r.text or "").isascii() and not r.n_removed)
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(((doc_id, *rest) for (doc_id, _), rest in zip(rows, brute_force([t for _, t in rows]))), key=str)


def test_same_as_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repeated_text, "SLICE", 1500)
    dice = random.Random(11)
    prose = lambda n: "".join(dice.choice("abcdefgh éüß\n") for _ in range(n))
    shared, other = prose(900), prose(401)
    rows = [(i, prose(dice.randrange(900)) + shared[dice.randrange(500):dice.randrange(500, 900)] + prose(dice.randrange(300))) for i in range(60)]
    rows += [(i, prose(50) + other + prose(50)) for i in range(60, 64)]
    rows += [(70, None), (71, ""), (72, "x" * 399), (73, "x" * 400), (74, "y" * 401), (75, "ab" * 2500), (76, prose(5000)), (77, shared + prose(9) + shared)]
    rows += [(80, whole := prose(700)), (81, whole), (82, whole), (82, whole), (82, prose(600)), (None, prose(30) + whole)]
    rows += [(90 + i, whole[:i * 60] + "#" + whole[i * 60:]) for i in range(12)]
    check(spark, tmp_path, rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_real_documents(spark, tmp_path, folder):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in documents.where("length(text) < 5000 OR text IS NULL").collect()]
    check(spark, tmp_path, rows[:350])


def test_no_documents(spark, tmp_path):
    check(spark, tmp_path, [])


def test_remaining_text_has_no_split_characters():
    data = "xé�é".encode()
    kept, text, removed, spans = repeated_text.without(data, [2], [1], 1, 0)  # the second byte of é goes
    assert (kept, text, removed, spans) == (b"x\xc3" + "�é".encode(), "x�é", 1, 1)


def test_positions_are_passed_on_in_parts(spark, monkeypatch):
    """Made-up copies with a changed word: hardly any of their strings can be told apart by segments."""
    dice = random.Random(5)
    whole = "".join(dice.choice("abcdefgh ") for _ in range(3000))
    rows = [(i, whole[:i * 70] + "#" + whole[i * 70:]) for i in range(40)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).select("doc_id", F.hash("text").alias("version"), F.col("text").cast("binary").alias("data"))
    found = repeated_text.repeated_segments(texts, 400).cache()
    sizes = []
    monkeypatch.setattr(repeated_text, "STARTS", 2000, raising=False)
    monkeypatch.setattr(repeated_text, "candidates", lambda batch, parts: sizes.append(sum(len(part[0]) for part in parts)))
    monkeypatch.setattr(type(texts), "mapInPandas", lambda rows, find, _: list(find([rows.toPandas()])) and texts.limit(0).selectExpr(
        "doc_id", "version", "0L bucket", "0L id", "0L start", "0L count", "0L copies", "0L open"))
    repeated_text.repeated_positions(texts, found, 400)
    assert sum(sizes) > 4000 and max(sizes) < 2000 + 400
