"""Message-log sources.

A message log is a table of records ``topic, partition, offset, timestamp,
key, value`` - the columns a Kafka source yields.  Jobs read it three ways:

* as a bounded batch (``read_topics``), e.g. a dump of the log or a bounded
  Kafka read from earliest to latest offsets;
* as a stream of files (``topic_stream``) that a running job follows;
* as a live Kafka subscription (``kafka_stream`` / ``kafka_batch``) when the
  Kafka connector is on the classpath.

A record is identified by ``(topic, partition, offset)``.  A dump may hold the
same record more than once; ``distinct_records`` keeps one copy.  Because
copies are byte-identical, callers may first project the few columns they
need and deduplicate afterwards, so the shuffle moves only small rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table, stream_table

RECORD_ID = ["topic", "partition", "offset"]
MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]
# The message-log columns as a schema, for following folders of log files.
MESSAGE_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, "
                  "key binary, value binary")


def parse_topic_list(topics: str | Iterable[str]) -> list[str]:
    """Accept ``"a, b"`` or ``["a", "b"]``; blanks around names are ignored."""
    if isinstance(topics, str):
        topics = topics.split(",")
    names = [t.strip() for t in topics]
    return [t for t in names if t]


def select_topics(messages: DataFrame, topics: str | Iterable[str] | None) -> DataFrame:
    if topics is None:
        return messages
    return messages.where(F.col("topic").isin(parse_topic_list(topics)))


def read_topics(spark: SparkSession, data_dir: str,
                topics: str | Iterable[str] | None = None,
                table: str = "topic_messages") -> DataFrame:
    """Bounded read of the given topics (the topic filter reaches the scan)."""
    return select_topics(read_table(spark, data_dir, table), topics)


def topic_stream(spark: SparkSession, data_dir: str,
                 topics: str | Iterable[str] | None = None,
                 table: str = "topic_messages",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the log's files as a stream, limited to the given topics."""
    return select_topics(
        stream_table(spark, data_dir, table, max_files_per_trigger), topics)


def stream_folder(spark: SparkSession, folder: str, schema,
                  topics: str | Iterable[str] | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a folder of message-log Parquet files as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return select_topics(reader.parquet(folder), topics)


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record id; copies in a dump are identical, so any one is kept."""
    return messages.dropDuplicates(RECORD_ID)


def kafka_stream(spark: SparkSession, servers: str, topics: str | Iterable[str],
                 starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Subscribe to one or more Kafka topics (needs the Kafka connector jar)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(parse_topic_list(topics)))
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(*MESSAGE_COLUMNS)


def kafka_batch(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Bounded read of a whole topic, earliest to latest offset per partition."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(*MESSAGE_COLUMNS)
