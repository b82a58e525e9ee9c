"""Job outcomes from application event logs (one JSON listener event per
line).  This is the offline form of a listener that reports job results and
application ends: it reads many logs at once and survives copies of a log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.jsonline import with_json_value
from tidepool.operators.clicks import in_time_range, utc_day_of_millis

START = "SparkListenerApplicationStart"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
APP_END = "SparkListenerApplicationEnd"
SUCCEEDED = "JobSucceeded"
FAILED = "JobFailed"


def parse_events(lines: DataFrame, path_col: str = "log_path",
                 line_col: str = "line") -> DataFrame:
    """Application starts and ends, job starts and ends as ``log_path, event,
    app_id, app_name, job_id, result, submitted, completed, message`` (times in
    epoch milliseconds); lines that are not JSON objects are ignored."""
    parsed = with_json_value(lines.select(F.col(path_col).alias("log_path"), F.col(line_col).alias("_line")), "_v", F.col("_line"))
    fields = {"event": ("$.Event", "string"), "app_id": ("$['App ID']", "string"), "app_name": ("$['App Name']", "string"),
              "job_id": ("$['Job ID']", "bigint"), "result": ("$['Job Result'].Result", "string"),
              "submitted": ("$['Submission Time']", "bigint"), "completed": ("$['Completion Time']", "bigint"),
              "message": ("$['Job Result'].Exception.Message", "string")}
    found = F.struct(*[F.try_variant_get("_v", path, kind).alias(name) for name, (path, kind) in fields.items()])
    # The filter would move down to the scan and parse every line again, but not past a generator.
    return parsed.select("log_path", F.inline(F.array(found))).where(F.col("event").isin(START, JOB_START, JOB_END, APP_END))


def file_states(events: DataFrame) -> DataFrame:
    """One row per log file: the application id and name of its start
    event, the sets of succeeded and failed job ids, and whether it ended.

    Works on a batch or a streaming DataFrame.  Sets make a re-read or
    copied line harmless, and state can only grow as lines arrive.  The
    aggregation is partial per task, so one huge log is pre-combined before
    the shuffle.
    """
    is_start = F.col("event") == START
    is_end = F.col("event") == JOB_END
    return events.groupBy("log_path").agg(
        F.min(F.when(is_start, F.col("app_id"))).alias("app_id"),
        F.min(F.when(is_start & F.col("app_id").isNotNull(), F.col("app_name"))).alias("app_name"),
        F.collect_set(F.when(is_end & (F.col("result") == SUCCEEDED), F.col("job_id")))
        .alias("succeeded"),
        F.collect_set(F.when(is_end & (F.col("result") == FAILED), F.col("job_id"))).alias("failed"),
        F.coalesce(F.max(F.col("event") == APP_END), F.lit(False)).alias("ended"))


def outcomes_from_file_states(states: DataFrame) -> DataFrame:
    """Application outcomes from per-file states: files without a start
    event are ignored and files of one application id are merged."""
    apps = states.where(F.col("app_id").isNotNull())
    return apps.groupBy("app_id").agg(
        F.min("app_name").alias("app_name"),
        F.size(F.array_distinct(F.flatten(F.collect_list("succeeded")))).cast("bigint")
        .alias("jobs_succeeded"),
        F.size(F.array_distinct(F.flatten(F.collect_list("failed")))).cast("bigint")
        .alias("jobs_failed"),
        F.coalesce(F.max("ended"), F.lit(False)).alias("ended"))


def log_apps(events: DataFrame) -> DataFrame:
    """``log_path, app_id, app_name`` of the application starts in each file."""
    return events.where((F.col("event") == START) & F.col("app_id").isNotNull()).select("log_path", "app_id", "app_name")


def job_outcomes(events: DataFrame) -> DataFrame:
    """One row per application id: app_name, distinct succeeded and failed
    job ids over all of its files, and whether any file has an end event.

    Jobs are counted as rows, so no application's ids meet in one task.  The
    few events kept of the logs are checkpointed, since files are matched with
    their applications by a join.
    """
    events = events.checkpoint()
    files = log_apps(events).groupBy("log_path").agg(F.min("app_id").alias("app_id"), F.min("app_name").alias("app_name"))
    ends = events.where(F.col("event").isin(JOB_END, APP_END)).select("log_path", "event", "job_id", "result")
    done = lambda result: F.count_distinct(F.when((F.col("event") == JOB_END) & (F.col("result") == result), F.col("job_id")))
    return files.join(ends, "log_path", "left").groupBy("app_id").agg(
        F.min("app_name").alias("app_name"), done(SUCCEEDED).alias("jobs_succeeded"), done(FAILED).alias("jobs_failed"),
        F.coalesce(F.max(F.col("event") == APP_END), F.lit(False)).alias("ended"))


def failed_jobs(events: DataFrame) -> DataFrame:
    """Each failed job once: ``app_id, app_name, job_id, failed_at, message``.

    Works on a stream, too: a failure waits for its file's application start,
    and a row once given stays.
    """
    failed_at = F.when(in_time_range("completed"), F.timestamp_millis("completed"))
    failures = events.where((F.col("event") == JOB_END) & (F.col("result") == FAILED)).select("log_path", "job_id", failed_at.alias("failed_at"), "message")
    return log_apps(events).join(failures, "log_path").select("app_id", "app_name", "job_id", "failed_at", "message").dropDuplicates()


def run_times(events: DataFrame) -> DataFrame:
    """Per application name and UTC day of the jobs' start: number of jobs and
    of failed ones, mean, 95th percentile and maximum of their durations.

    A job runs from its first logged start to its last logged end, over all
    files of its application; jobs without either are left out.
    """
    events = events.checkpoint()
    apps = log_apps(events)
    names = apps.groupBy("app_id").agg(F.min("app_name").alias("app_name"))
    logged = events.where(F.col("event").isin(JOB_START, JOB_END) & F.col("job_id").isNotNull()).drop("app_id", "app_name")
    jobs = apps.select("log_path", "app_id").distinct().join(logged, "log_path").groupBy("app_id", "job_id").agg(
        F.min(F.when(F.col("event") == JOB_START, F.col("submitted"))).alias("start"),
        F.max(F.when(F.col("event") == JOB_END, F.col("completed"))).alias("end"),
        F.max(F.when((F.col("event") == JOB_END) & (F.col("result") == FAILED), 1)).alias("failed"))
    timed = jobs.where("start IS NOT NULL AND end IS NOT NULL").join(names, "app_id").withColumn("ms", F.col("end") - F.col("start"))
    return timed.groupBy("app_name", utc_day_of_millis("start").alias("day")).agg(
        F.count("ms").alias("jobs"), F.count("failed").alias("failed_jobs"), F.avg("ms").alias("mean_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY ms)").cast("bigint").alias("p95_ms"), F.max("ms").alias("max_ms"))
