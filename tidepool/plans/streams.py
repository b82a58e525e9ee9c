"""Streaming whole jobs over the message log, the event-log lines and CSV
folders.

Drained runs start their queries with one state partition per core (see
:func:`tidepool.streaming.runner.state_partitions`); the count is kept in the
checkpoint from then on.

Each job here follows its source as a stream with a checkpoint, writes to an
idempotent sink and - when run to completion - returns the sink's contents.
``trigger`` picks how the stream runs: ``None`` drains what the source holds
now (``availableNow``) and returns the result; a live deployment passes e.g.
``{"processingTime": "1 second"}`` to the ``start_*`` builders and keeps the
query running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.clicks import CLICK_TOPICS
from tidepool.operators.stalls import stalls
from tidepool.plans.clicks import DECODED_CLICKS_SQL
from tidepool.session import fresh_dir
from tidepool.sinks.topics import preview_sink
from tidepool.sources.tables import stream_table
from tidepool.sources.topics import MESSAGE_SCHEMA, kafka_stream, stream_folder, topic_stream
from tidepool.streaming import jobs
from tidepool.streaming.runner import default_state_partitions, run_until_drained, start_live

TEXT_TOPIC = "text_lines"

# --- relational definitions (DuckDB) -----------------------------------------

# Each record of the text topic once, key and value as text.
MESSAGE_DECODE_STREAM_SQL = """
SELECT DISTINCT ON ("partition", "offset") "partition", "offset",
       CAST(decode(key) AS VARCHAR) AS key, CAST(decode(value) AS VARCHAR) AS value
FROM topic_messages WHERE topic = 'text_lines'
"""

# Key and value of each record of app_clicks once.
TOPIC_RELAY_SQL = """
SELECT DISTINCT ON ("partition", "offset") key, value FROM topic_messages
WHERE topic = 'app_clicks'
"""

# Spans of over 30 minutes between neighbouring times of an application, or up
# to the latest time of all if it has no end.
STALLED_APPLICATIONS_SQL = """
WITH e AS (SELECT log_path, j, json_extract_string(j, '$.Event') AS event
           FROM (SELECT log_path, try(json(line)) AS j FROM job_event_lines) WHERE json_type(j) = 'OBJECT'),
     logs AS (SELECT DISTINCT log_path, json_extract_string(j, '$."App ID"') AS app_id, json_extract_string(j, '$."App Name"') AS app_name
              FROM e WHERE event = 'SparkListenerApplicationStart' AND json_extract_string(j, '$."App ID"') IS NOT NULL),
     fields AS (SELECT log_path, unnest([json_extract(j, '$.Timestamp'), json_extract(j, '$."Submission Time"'), json_extract(j, '$."Completion Time"')]) AS t FROM e),
     times AS (SELECT DISTINCT app_id, t::BIGINT AS t FROM fields JOIN logs USING (log_path)
               WHERE json_type(t) IN ('BIGINT', 'UBIGINT') AND t::BIGINT BETWEEN 0 AND 253402300799999),
     ended AS (SELECT DISTINCT app_id FROM logs JOIN e USING (log_path) WHERE event = 'SparkListenerApplicationEnd'),
     spans AS (SELECT app_id, t, lead(t) OVER (PARTITION BY app_id ORDER BY t) AS resumed, (SELECT max(t) FROM times) AS clock FROM times)
SELECT app_id, (SELECT min(app_name) FROM logs l WHERE l.app_id = s.app_id) AS app_name, epoch_ms(t) AS silent_since, epoch_ms(resumed) AS resumed_at
FROM spans s WHERE coalesce(resumed, CASE WHEN app_id NOT IN (FROM ended) THEN clock END) - t > 1800000
"""

# Each app click with the latest web click of the user in the ten minutes before.
CROSS_TOPIC_VISITS_SQL = f"""
WITH c AS (SELECT DISTINCT topic, uid, raw_time AS t FROM ({DECODED_CLICKS_SQL})
           WHERE has_uid AND has_time AND try_cast(event_time AS DECIMAL(38, 18)) = raw_time AND raw_time BETWEEN 0 AND 253402300799999
             AND epoch_us("timestamp") - raw_time::HUGEINT * 1000 BETWEEN -60000000 AND 172800000000)
SELECT a.uid, epoch_ms(a.t) AS app_time, epoch_ms(max(w.t)) AS web_time, a.t - max(w.t) AS delay_ms
FROM c a JOIN c w ON a.uid = w.uid AND a.t - w.t BETWEEN 0 AND 600000
WHERE a.topic = 'app_clicks' AND w.topic = 'user_clicks' GROUP BY a.uid, a.t
"""

# Clean events of both click topics, each once.
CLICK_EVENT_TABLE_SQL = f"""
SELECT DISTINCT DATE '1970-01-01' + floor(raw_time / 86400000)::INTEGER AS day, topic, uid, raw_time AS event_time_ms, os_type, raw_count AS click_count
FROM ({DECODED_CLICKS_SQL}) WHERE has_uid AND has_count AND has_time
  AND try_cast(event_time AS DECIMAL(38, 18)) = raw_time AND raw_time BETWEEN 0 AND 253402300799999
"""
# Live trigger intervals of the jobs when they run as services.
WORD_COUNT_INTERVAL = {"processingTime": "1 second"}
CLICK_BATCH_INTERVAL = {"processingTime": "2 seconds"}
EVENT_COUNT_INTERVAL = {"processingTime": "5 seconds"}
DECODE_INTERVAL = {"processingTime": "1 second"}
RELAY_CHECKPOINT_INTERVAL = {"continuous": "1 second"}

ALERT_SCHEMA = "app_id string, app_name string, job_id bigint, failed_at timestamp, message string"
FILES_PER_BATCH = 1000  # CSV files taken at once


def click_counts_to_counter_store(spark: SparkSession, data_dir: str,
                                  work: str | None = None) -> DataFrame:
    """Follow ``user_clicks``, keep a running event count per uid and set
    each changed total in a counter store; returns the store contents."""
    work = work or fresh_dir(spark, "click-counter-store")
    writer, store = jobs.running_click_totals(topic_stream(spark, data_dir, ["user_clicks"]),
                                              f"{work}/store", f"{work}/checkpoint")
    run_until_drained(writer, spark=spark, partitions=default_state_partitions(spark))
    return store.read(spark).select("uid", "events")


def click_sums_counter_increments(spark: SparkSession, data_dir: str,
                                  work: str | None = None) -> DataFrame:
    """Follow both click topics as one stream and add each micro-batch's
    per-uid click sums to lasting counters exactly once."""
    work = work or fresh_dir(spark, "click-increments")
    writer, store = jobs.click_sum_increments(topic_stream(spark, data_dir, CLICK_TOPICS),
                                              f"{work}/store", f"{work}/checkpoint")
    run_until_drained(writer, spark=spark, partitions=default_state_partitions(spark))
    return store.read(spark).select("uid", "clicks")


def running_word_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Follow the text topic and keep a running count per word (complete
    mode: the newest snapshot is the answer)."""
    work = work or fresh_dir(spark, "running-words")
    writer, store = jobs.running_word_counts(topic_stream(spark, data_dir, [TEXT_TOPIC]),
                                             f"{work}/store", f"{work}/checkpoint", complete=True)
    run_until_drained(writer, spark=spark, partitions=default_state_partitions(spark))
    return store.read(spark).select("word", "n")


def word_counts_to_counter_store(spark: SparkSession, data_dir: str,
                                 work: str | None = None) -> DataFrame:
    """Running word counts in update mode, setting each changed word's total
    in a counter store after every batch."""
    work = work or fresh_dir(spark, "word-counter-store")
    writer, store = jobs.running_word_counts(topic_stream(spark, data_dir, [TEXT_TOPIC]),
                                             f"{work}/store", f"{work}/checkpoint", complete=False)
    run_until_drained(writer, spark=spark, partitions=default_state_partitions(spark))
    return store.read(spark).select("word", "n")


def message_decode_stream(spark: SparkSession, data_dir: str, topic: str = TEXT_TOPIC,
                          work: str | None = None) -> DataFrame:
    """Stream one topic and append each record once as text key, text value,
    partition and offset."""
    work = work or fresh_dir(spark, "decode-" + topic)
    writer = jobs.decoded_messages(topic_stream(spark, data_dir, [topic]), f"{work}/out",
                                   f"{work}/checkpoint")
    run_until_drained(writer, spark=spark, partitions=default_state_partitions(spark))
    return spark.read.parquet(f"{work}/out").select("partition", "offset", "key", "value")


def topic_relay(spark: SparkSession, data_dir: str, source_topic: str = "app_clicks",
                target_topic: str = "app_clicks_copy", work: str | None = None) -> DataFrame:
    """Copy every record's key and value from one topic to another; returns
    the target topic's contents once the source is drained."""
    work = work or fresh_dir(spark, "relay-" + source_topic)
    writer = jobs.relay(topic_stream(spark, data_dir, [source_topic]), target_topic,
                        f"{work}/checkpoint", folder=f"{work}/target")
    run_until_drained(writer, spark=spark, partitions=default_state_partitions(spark))
    return (spark.read.parquet(f"{work}/target").where(F.col("topic") == target_topic)
            .select("key", "value"))


def job_outcomes_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Follow event-log lines as a stream, keep per-file outcome state and
    set each touched application's outcome after every batch; returns the
    application store."""
    work = work or fresh_dir(spark, "job-outcomes-stream")
    lines = stream_table(spark, data_dir, "job_event_lines")
    writer, apps = jobs.job_outcome_stream(lines, f"{work}/files", f"{work}/apps",
                                           f"{work}/checkpoint")
    run_until_drained(writer, spark=spark, partitions=default_state_partitions(spark))
    return apps.read(spark).select("app_id", "app_name", "jobs_succeeded", "jobs_failed", "ended")


def job_failure_alerts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Follow event-log lines and raise one alert per failed job; a second
    query follows the alerts and prints the first of each batch.  Returns all alerts."""
    work = work or fresh_dir(spark, "job-failure-alerts")
    lines = stream_table(spark, data_dir, "job_event_lines")
    run_until_drained(jobs.failure_alerts(lines, f"{work}/alerts", f"{work}/checkpoint"), spark=spark, partitions=default_state_partitions(spark))
    raised = spark.read.schema(ALERT_SCHEMA).parquet(f"{work}/alerts")
    run_until_drained(preview_sink(spark.readStream.schema(ALERT_SCHEMA).parquet(f"{work}/alerts"), f"{work}/printed"))
    return raised


def stalled_applications(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Follow event-log lines and report applications that log nothing for over
    30 minutes while they run, for as long as they do and afterwards."""
    work = work or fresh_dir(spark, "stalled-applications")
    lines = stream_table(spark, data_dir, "job_event_lines")
    run_until_drained(jobs.application_activity(lines, f"{work}/activity", f"{work}/checkpoint"), spark=spark, partitions=default_state_partitions(spark))
    return stalls(spark.read.parquet(f"{work}/activity"))


def cross_topic_visits(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Follow the web and the app click topic and find the app clicks that users
    make within ten minutes of a web click, each with the latest of these."""
    work = work or fresh_dir(spark, "cross-topic-visits")
    web, app = (topic_stream(spark, data_dir, [topic]) for topic in CLICK_TOPICS)
    run_until_drained(jobs.topic_visits(web, app, f"{work}/pairs", f"{work}/checkpoint"), spark=spark, partitions=default_state_partitions(spark))
    return jobs.latest_visits(spark.read.parquet(f"{work}/pairs"))


def click_event_table(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Load both click topics into a daily table of clean events, each once, and
    all other records into a quarantine.  Returns the table."""
    work = work or fresh_dir(spark, "click-event-table")
    for job, name in ((jobs.click_event_table, "events"), (jobs.click_quarantine, "quarantine")):
        writer = job(topic_stream(spark, data_dir, CLICK_TOPICS), f"{work}/{name}", f"{work}/{name}-checkpoint")
        run_until_drained(writer, spark=spark, partitions=default_state_partitions(spark))
    schema = ", ".join(f"{name} {kind}" for name, kind in {**jobs.CLICK_EVENT, "day": "date"}.items())
    return spark.read.schema(schema).parquet(f"{work}/events").select("day", *jobs.CLICK_EVENT)


def ingest_people_folder(spark: SparkSession, folder: str, work: str,
                         max_files_per_trigger: int | None = None,
                         named_by_folder: bool = False):
    """Writer that ingests a folder of headerless ``name,age`` CSV files as
    they arrive (oldest first), appending typed rows with a malformed flag.

    Each file is read whole so its lines keep their numbers.  The file name
    is the file's own name, or - with ``named_by_folder`` - the value of the
    ``file_name=<name>`` folder holding it.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if named_by_folder:
        files = reader.schema("value string, file_name string").load(folder)
        files = files.select("file_name", F.col("value").alias("text"))
    else:
        files = reader.schema("value string").load(folder)
        files = files.select(F.col("_metadata.file_name").alias("file_name"),
                             F.col("value").alias("text"))
    return jobs.people_ingest(files, f"{work}/out", f"{work}/checkpoint")


def people_csv_ingest_folder(spark: SparkSession, folder: str, work: str | None = None,
                             named_by_folder: bool = False) -> DataFrame:
    """Ingest every CSV file in ``folder`` (each once) and return the rows."""
    work = work or fresh_dir(spark, "people-ingest")
    run_until_drained(ingest_people_folder(spark, folder, work, max_files_per_trigger=FILES_PER_BATCH,
                                           named_by_folder=named_by_folder),
                      spark=spark, partitions=default_state_partitions(spark))
    return spark.read.parquet(f"{work}/out").select("file_name", "line_no", "name", "age",
                                                    "malformed")


# --- long-running services ----------------------------------------------------
# Each takes the message stream to follow (a file folder or a Kafka
# subscription) and a working folder, and starts the query with its trigger.

def start_batch_click_sums(messages: DataFrame, work: str):
    """Click sums per uid of every 2-second micro-batch, stored by batch id."""
    writer = jobs.per_batch(jobs.click_record_stream(messages), jobs.batch_user_sums,
                            f"{work}/out", f"{work}/checkpoint")
    return start_live(writer, CLICK_BATCH_INTERVAL)


def start_batch_event_counts(messages: DataFrame, work: str):
    """Events per uid of every 5-second micro-batch, stored by batch id."""
    writer = jobs.per_batch(jobs.click_record_stream(messages), jobs.batch_user_counts,
                            f"{work}/out", f"{work}/checkpoint")
    return start_live(writer, EVENT_COUNT_INTERVAL)


def start_batch_word_counts(messages: DataFrame, work: str):
    """Word counts of every 2-second micro-batch, stored by batch id."""
    writer = jobs.per_batch(jobs.line_stream(messages), jobs.batch_words,
                            f"{work}/out", f"{work}/checkpoint")
    return start_live(writer, CLICK_BATCH_INTERVAL)


def start_running_word_counts(messages: DataFrame, work: str):
    """Complete-mode running word counts, every second."""
    writer, _ = jobs.running_word_counts(messages, f"{work}/store", f"{work}/checkpoint")
    return start_live(writer, WORD_COUNT_INTERVAL)


def start_click_counter_store(messages: DataFrame, work: str):
    """Running per-user event counts set in a counter store every 2 seconds."""
    writer, _ = jobs.running_click_totals(messages, f"{work}/store", f"{work}/checkpoint")
    return start_live(writer, CLICK_BATCH_INTERVAL)


def start_decoded_messages(messages: DataFrame, work: str):
    """Each record once as text, appended every second."""
    return start_live(jobs.decoded_messages(messages, f"{work}/out", f"{work}/checkpoint"),
                      DECODE_INTERVAL)


def start_kafka_relay(messages: DataFrame, servers: str, target_topic: str, checkpoint: str):
    """Record-at-a-time copy to another Kafka topic with 1-second
    checkpoints (Kafka source and sink only)."""
    writer = jobs.relay(messages, target_topic, checkpoint, servers=servers)
    return start_live(writer, RELAY_CHECKPOINT_INTERVAL)


def start_click_totals_by_topic(spark: SparkSession, topics: str, work: str,
                                servers: str | None = None, folder: str | None = None):
    """Subscribe to a comma-separated list of click topics at once and keep
    events and clicks per (topic, uid) current in a counter store, every
    2 seconds (Kafka with ``servers``, else a followed log folder)."""
    if servers:
        messages = kafka_stream(spark, servers, topics, starting_offsets="earliest")
    else:
        messages = stream_folder(spark, folder, MESSAGE_SCHEMA, topics)
    writer, _ = jobs.running_click_totals(messages, f"{work}/store", f"{work}/checkpoint",
                                          copies=not servers,
                                          with_clicks=True, by_topic=True)
    return start_live(writer, CLICK_BATCH_INTERVAL)
