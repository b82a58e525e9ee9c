"""Texts are the bulk of a corpus: joins with short tables leave them in their partitions."""

import random

import pytest
from tidepool.llm.common import among


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    """Made-up documents, much larger than the tables that may be broadcast."""
    dice = random.Random(3)
    rows = [(i, " ".join("".join(dice.choices("abcdefgh", k=5)) for _ in range(60)), "en") for i in range(2000)] + [(None, "no id", None)]
    path = f"{tmp_path_factory.mktemp('texts')}/documents"
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(path)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "12000")
    yield spark.read.parquet(path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def stays(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_listed_documents_stay(spark, documents):
    ids = spark.range(0, 100_000, 3).selectExpr("id AS doc_id")
    found = among(documents, ids)
    assert stays(found) and sorted(r.doc_id for r in found.collect()) == list(range(0, 2000, 3))
