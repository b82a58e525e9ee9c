"""Writing records to a topic.

With Kafka servers given, rows go to Kafka through Spark's Kafka sink.
Otherwise the topic is a folder of Parquet files holding ``topic, key,
value`` rows - the same layout the message-log sources read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_topic(messages: DataFrame, topic: str, folder: str | None = None,
                servers: str | None = None, mode: str = "append") -> None:
    """Write ``key`` (binary, may be null) and ``value`` columns to a topic."""
    out = messages.select(F.col("key").cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"))
    if servers:
        (out.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
        return
    if folder is None:
        raise ValueError("either servers or folder is required")
    out.withColumn("topic", F.lit(topic)).write.mode(mode).parquet(folder)


def console_sink(stream: DataFrame, mode: str = "append", rows: int = 20, truncate: bool = False):
    """A writer showing each micro-batch's result on standard output."""
    return (stream.writeStream.outputMode(mode).format("console")
            .option("numRows", str(rows)).option("truncate", str(truncate).lower()))


def memory_sink(stream: DataFrame, name: str, mode: str = "append"):
    """A writer keeping results in an in-memory table ``name`` (small results
    and tests only: the table lives on the driver)."""
    return stream.writeStream.outputMode(mode).format("memory").queryName(name)


def preview_sink(stream: DataFrame, checkpoint: str, rows: int = 20):
    """A writer that prints the first ``rows`` of each micro-batch; no more of
    them reach the driver."""
    show = lambda batch, _: batch.show(rows, truncate=False)
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(show)
