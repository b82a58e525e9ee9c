import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidepool.llm import packing


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages(spark, folder, tmp_path):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
    long_enough = {r.doc_id for r in docs.collect() if len((r.text or "").split()) >= 10}
    schema, kept = docs.schema.simpleString(), [set(r.doc_id for r in docs.collect())]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, path).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept.append(set(r.doc_id for r in docs.select("doc_id").collect()))
        assert kept[-1] <= kept[-2] and (docs.schema.simpleString() == schema or number == 4)
    assert kept[3] == kept[4] == kept[5]  # the last two stages drop no document
    good = [doc_id for doc_id, quality in labels.items() if quality == 1 and doc_id in long_enough]
    assert len(kept[2].intersection(good)) > 0.97 * len(good)
    assert len(kept[3]) < len(kept[2])


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    """Of equal texts exactly one stays whole.  The texts are made up for the test."""
    dice = random.Random(8)
    word = lambda: "".join(dice.choice("aeioulnrst") for _ in range(dice.randrange(2, 8)))
    texts = [" ".join(["the", "of", "and", *(word() for _ in range(150))]) + "." for _ in range(6)]
    ids = [[1, 1], [2, None], [None, None], [3, 4, 4], [5], [5]]  # the last two are different texts of one id
    rows = [(doc_id, text, "en", "web", len(text)) for text, own in zip(texts, ids) for doc_id in own]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = packing.load_tokenizer(packing.default_vocabulary())
    whole = [(str(doc_id), len(ids) + 1) for doc_id, ids in zip([1, 2, None, 3, 5, 5], tokenizer.encode(texts))]
    packed = corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").collect()
    assert sorted((str(r.doc_id), r.doc_tokens) for r in packed) == sorted(whole)


def test_short_words_make_a_passage(spark):
    """Shared runs of 51 words go, however short the words are; shorter runs stay."""
    dice = random.Random(9)
    words = lambda n: " ".join("".join(dice.choice("aeioulnrst") for _ in range(dice.randrange(1, 5))) for _ in range(n))
    long, short = words(53), words(40)
    own = [words(60) for _ in range(4)]
    rows = [(i, f"{text} | {(long, long, short, short)[i]} | {text[::-1]}") for i, text in enumerate(own)]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, n_chars long")
    found = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_text(spark, docs, "").collect()}
    assert len(long) < 400 and found == {i: text.replace(f" | {long} | ", "") for i, text in rows}


def test_other_scripts_are_judged(spark, tmp_path):
    """Made-up text in a script of 400 letters: the classifier keeps its usual order and drops a scrambled one."""
    letters = [chr(0x4E00 + i) for i in range(400)]
    rows = [(i, "".join(letters[(7 * i + k) % 400] for k in range(200)), "zh") for i in range(400)]
    rows += [(1000, "".join(letters[50:250]), "zh"), (1001, "".join(chr(0x9000 + k) for k in range(200)), "zh")]
    spark.createDataFrame([(i, 1, 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.apply_quality_classifier(spark, docs, str(tmp_path))
    assert [r.doc_id for r in found.where("doc_id >= 1000").collect()] == [1000]


def test_empty_tables(spark, tmp_path):
    for name, schema in {"documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_own_columns_stay(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    own = {name: F.concat(F.lit(name), F.col("doc_id")) for name in ("kept", "stratum", "perplexity", "n_bytes", "n_removed", "remaining", "Group")}
    docs = spark.read.parquet(f"{path}/documents.parquet").withColumns(own)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, path)
        assert found.schema.simpleString() == docs.schema.simpleString()
        rows = found.select("doc_id", *own).collect()
        assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in own)
