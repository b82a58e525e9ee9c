"""Projections of message-log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def decode_messages(messages: DataFrame) -> DataFrame:
    """``key`` and ``value`` as text, ``offset`` as a long."""
    return messages.select(F.col("key").cast("string").alias("key"),
                           F.col("value").cast("string").alias("value"),
                           F.col("offset").cast("bigint").alias("offset"))


def message_values(messages: DataFrame) -> DataFrame:
    """Only the payload, as text."""
    return messages.select(F.col("value").cast("string").alias("value"))


def sql_over_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view ``name`` and run ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)


def preview(df: DataFrame, n: int = 20, order: list | None = None) -> DataFrame:
    """The first ``n`` rows in a given order (a distributed top-k), so a
    preview is repeatable."""
    order = order or df.columns
    return df.orderBy(*order).limit(n)
