"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept.  All but the last
return the columns of ``documents``; further columns that the caller adds are
kept as they are, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import chosen_path, language_model, packing, quality_rules, repeated_text
from tidepool.llm.common import stored, table


PASSAGE = 51  # words of a passage that may not occur twice
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """``stage`` with the caller's own columns under names that it doesn't use."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        own = {c: f"own column {i}" for i, c in enumerate(docs.columns) if c not in COLUMNS}
        return stage(spark, docs.withColumnsRenamed(own), sf_dir).withColumnsRenamed({new: c for c, new in own.items()})

    return run


@keeping_columns
def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality_rules.judge(docs, table(spark, sf_dir, "labels")).where("kept").select(docs.columns)


@keeping_columns
def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a language model of trusted text finds plausible."""
    return language_model.judge(docs, table(spark, sf_dir, "labels")).where("kept").select(docs.columns)


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near duplicates, that of the smallest doc_id.

    Rows are told apart by their text, so that repeated rows and copies without
    a doc_id are duplicates too, and different texts of one doc_id are not."""
    text, row = F.xxhash64("text"), F.xxhash64("doc_id", "text")
    groups = chosen_path.groups(docs.select(text.alias("doc_id"), "text"))
    groups = groups.groupBy(F.col("doc_id").alias("_text")).agg(F.first("component_id").alias("group"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row.alias("_row")))
    kept = (docs.groupBy(text.alias("_text")).agg(first.alias("first")).join(groups, "_text")
            .groupBy("group").agg(F.min("first").alias("first")).select("first._row"))
    return docs.withColumn("_row", row).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


@keeping_columns
def remove_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once.  Of a
    character that a passage's edge splits, nothing stays.

    So many words have at least a byte each and one between them."""
    found = repeated_text.remove_repeated(docs, length=2 * PASSAGE - 1, words=PASSAGE)
    return found.withColumn("text", F.col("remaining")).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated text removal", remove_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES):
            docs = stored(docs, f"stage-{number}")
    return docs
