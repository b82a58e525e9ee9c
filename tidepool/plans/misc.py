"""Batch jobs on the remaining inputs: job outcomes from event logs, the
per-user daily series windows, search-term pairs and topic replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidepool.functions.text import split_words
from tidepool.operators.joblogs import job_outcomes as outcomes
from tidepool.operators.joblogs import parse_events, run_times
from tidepool.operators.windows import series_measures
from tidepool.session import fresh_dir
from tidepool.sources.tables import read_table
from tidepool.sources.topics import distinct_records, read_topics

# --- relational definitions (DuckDB) -----------------------------------------

_EVENTS_SQL = """
SELECT log_path, json_extract_string(j, '$.Event') AS event,
       json_extract_string(j, '$."App ID"') AS app_id,
       json_extract_string(j, '$."App Name"') AS app_name,
       try_cast(json_extract(j, '$."Job ID"') AS BIGINT) AS job_id,
       json_extract_string(j, '$."Job Result".Result') AS result,
       try_cast(json_extract(j, '$."Submission Time"') AS BIGINT) AS submitted,
       try_cast(json_extract(j, '$."Completion Time"') AS BIGINT) AS completed,
       json_extract_string(j, '$."Job Result".Exception.Message') AS message
FROM (SELECT log_path, try(json(line)) AS j FROM job_event_lines)
WHERE json_type(j) = 'OBJECT'
"""

# Per application: name, distinct succeeded / failed job ids, ended flag.
JOB_OUTCOMES_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
     apps AS (SELECT log_path, min(app_id) AS app_id, min(app_name) AS app_name FROM e
              WHERE event = 'SparkListenerApplicationStart' AND app_id IS NOT NULL GROUP BY 1),
     jobs AS (SELECT DISTINCT a.app_id, e.job_id, e.result FROM e JOIN apps a USING (log_path)
              WHERE e.event = 'SparkListenerJobEnd' AND e.job_id IS NOT NULL
                AND e.result IN ('JobSucceeded', 'JobFailed'))
SELECT a.app_id, min(a.app_name) AS app_name,
       (SELECT count(*) FROM jobs j WHERE j.app_id = a.app_id AND result = 'JobSucceeded')::BIGINT
         AS jobs_succeeded,
       (SELECT count(*) FROM jobs j WHERE j.app_id = a.app_id AND result = 'JobFailed')::BIGINT
         AS jobs_failed,
       bool_or(EXISTS (SELECT 1 FROM e WHERE e.log_path = a.log_path
                         AND e.event = 'SparkListenerApplicationEnd')) AS ended
FROM apps a GROUP BY a.app_id
"""

# Per application name and day: number of jobs and how long they ran.
JOB_RUN_TIMES_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
     apps AS (SELECT log_path, app_id, app_name FROM e
              WHERE event = 'SparkListenerApplicationStart' AND app_id IS NOT NULL),
     names AS (SELECT app_id, min(app_name) AS app_name FROM apps GROUP BY 1),
     jobs AS (SELECT a.app_id, e.job_id,
                     min(submitted) FILTER (event = 'SparkListenerJobStart') AS start_ms,
                     max(completed) FILTER (event = 'SparkListenerJobEnd') AS end_ms,
                     bool_or(event = 'SparkListenerJobEnd' AND result = 'JobFailed') AS failed
              FROM apps a JOIN e USING (log_path) WHERE e.job_id IS NOT NULL GROUP BY 1, 2)
SELECT app_name, DATE '1970-01-01' + floor(start_ms / 86400000)::INTEGER AS day, count(*) AS jobs,
       count(*) FILTER (failed) AS failed_jobs, avg(end_ms - start_ms) AS mean_ms,
       quantile_disc(end_ms - start_ms, 0.95) AS p95_ms, max(end_ms - start_ms) AS max_ms
FROM jobs JOIN names USING (app_id) WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL GROUP BY 1, 2
"""

# Each failed job of a known application once.
JOB_FAILURE_ALERTS_SQL = f"""
WITH e AS ({_EVENTS_SQL})
SELECT DISTINCT a.app_id, a.app_name, f.job_id, epoch_ms(f.completed) AS failed_at, f.message
FROM e a JOIN e f USING (log_path)
WHERE a.event = 'SparkListenerApplicationStart' AND a.app_id IS NOT NULL
  AND f.event = 'SparkListenerJobEnd' AND f.result = 'JobFailed'
"""

# Daily click series windows over the daily_counts table.
DAILY_WINDOW_METRICS_SQL = """
SELECT uid, day::DATE AS day, clicks,
       avg(clicks) OVER w1 AS moving_avg, avg(clicks) OVER w2 AS expanding_avg,
       lag(clicks) OVER w AS prev_clicks,
       (rank() OVER (PARTITION BY uid ORDER BY day::DATE))::INTEGER AS day_rank
FROM daily_counts
WINDOW w AS (PARTITION BY uid ORDER BY day::DATE, clicks NULLS FIRST),
       w1 AS (w ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING),
       w2 AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 FOLLOWING)
"""

_TOKENS_SQL = """
SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(value, ' '), ' ') END AS t
FROM search_lines
"""

# Search word and language of every line with at least two tokens.
SEARCH_TOKEN_PAIRS_SQL = f"SELECT t[1] AS search_word, t[2] AS lang FROM ({_TOKENS_SQL}) WHERE len(t) >= 2"

# One row per distinct record of app_clicks, all columns as stored.
TOPIC_REPLAY_SQL = """
SELECT DISTINCT ON ("partition", "offset") topic, "partition", "offset",
       make_timestamp(epoch_us("timestamp")) AS "timestamp", key, value
FROM topic_messages WHERE topic = 'app_clicks'
"""


# --- jobs --------------------------------------------------------------------

def job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application id across many event logs: name, succeeded and failed
    job counts (distinct job ids, so copies of a log do not double count)
    and whether it ended."""
    return outcomes(parse_events(read_table(spark, data_dir, "job_event_lines")))


def job_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the jobs of each application ran per day, and how many failed."""
    return run_times(parse_events(read_table(spark, data_dir, "job_event_lines")))


def daily_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user daily click series with centred moving average, expanding
    average (through the next row), previous value and rank by date."""
    series = read_table(spark, data_dir, "daily_counts").select(
        F.col("uid"), F.try_to_date("day", "yyyy-MM-dd").alias("day"),
        F.col("clicks").cast("int").alias("clicks"))
    return series_measures(series, "uid", "day", "clicks", "prev_clicks").select(
        "uid", "day", "clicks", "moving_avg", "expanding_avg", "prev_clicks", "day_rank")


def schema_from_names(names: list[str]) -> StructType:
    """A nullable string schema built from field names at run time."""
    return StructType([StructField(n, StringType(), True) for n in names])


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Name and type positional columns by a schema."""
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name)
                       for c, f in zip(df.columns, schema.fields)])


def search_pairs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pairs, rejects): first two single-space tokens of each line as
    search word and language; lines with fewer than two tokens are rejected."""
    tokens = lines.select(F.col("value"), split_words(F.col("value")).alias("t"))
    ok = F.coalesce(F.size("t") >= 2, F.lit(False))
    pairs = tokens.where(ok).select(F.col("t")[0], F.col("t")[1])
    return (apply_schema(pairs, schema_from_names(["search_word", "lang"])),
            tokens.where(~ok).select("value"))


def search_token_pairs(spark: SparkSession, data_dir: str, view: str = "search_pairs",
                       rejects_path: str | None = None) -> DataFrame:
    """Split search lines into (search_word, lang), register the typed table
    as a temporary view and select everything from it."""
    pairs, rejects = search_pairs(read_table(spark, data_dir, "search_lines"))
    rejects_path = rejects_path or fresh_dir(spark, "search-rejects") + "/rejects"
    rejects.write.mode("errorifexists").parquet(rejects_path)
    pairs.createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


def topic_replay(spark: SparkSession, data_dir: str, topic: str = "app_clicks") -> DataFrame:
    """Bounded read of a whole topic: one row per record, nothing filtered."""
    return distinct_records(read_topics(spark, data_dir, [topic])).select(
        "topic", "partition", "offset", "timestamp", "key", "value")
