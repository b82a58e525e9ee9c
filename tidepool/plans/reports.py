"""Operational reports on the raw inputs: how late click events arrive, how
complete the message log is, and how cell versions accumulate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.clicks import decode_clicks
from tidepool.operators.clicks import (CLICK_TOPICS, MAX_EPOCH_MS, MIN_EPOCH_MS, click_records,
                                       in_time_range, sessions, utc_day_of_millis)
from tidepool.plans.clicks import CLICK_RECORDS_SQL, TIME_IN_RANGE_SQL
from tidepool.plans.ratings import (LOAD_RATINGS_STRICT_SQL, NORMALIZE_CATALOG_RATINGS_SQL,
                                    catalog_ratings, strict_ratings)
from tidepool.sources.catalog import catalog_scan, register_tables
from tidepool.sources.tables import read_table
from tidepool.sources.topics import RECORD_ID, read_topics

LATE_AFTER_MS = 3_600_000  # an event is late when it arrives over an hour after it happened

# --- relational definitions (DuckDB) -----------------------------------------

# Per topic and UTC append day: records with an event time, late and future ones.
LATE_CLICK_REPORT_SQL = f"""
SELECT topic, (DATE '1970-01-01' + to_days(CAST(floor(epoch_ms("timestamp") / 86400000) AS INTEGER)))::DATE AS day,
       count(*)::BIGINT AS records,
       count(*) FILTER (WHERE event_time_ms < epoch_ms("timestamp") - {LATE_AFTER_MS})::BIGINT AS late,
       count(*) FILTER (WHERE event_time_ms > epoch_ms("timestamp"))::BIGINT AS future,
       max(epoch_ms("timestamp") - event_time_ms) / 1000.0 AS max_lateness_s
FROM ({CLICK_RECORDS_SQL}) WHERE {TIME_IN_RANGE_SQL} GROUP BY 1, 2
"""

# Per topic partition: dump rows, distinct records, offset range, missing offsets, copies.
TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, "partition", sum(c)::BIGINT AS dump_rows, count(*)::BIGINT AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing_offsets,
       (sum(c) - count(*))::BIGINT AS copies
FROM (SELECT topic, "partition", "offset", count(*) AS c FROM topic_messages GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""

# Per family and qualifier: rows holding the column, stored versions, the
# most versions of one cell and the mean value size.
CELL_VERSION_STATS_SQL = """
SELECT family, qualifier, count(*)::BIGINT AS n_rows, sum(v)::BIGINT AS n_versions,
       max(v)::BIGINT AS max_versions, sum(b) / sum(v) AS avg_value_bytes
FROM (SELECT row_key, family, qualifier, count(*) AS v, sum(octet_length(value)) AS b
      FROM wide_cells GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""


# Per normalized OS (lower-cased, trimmed; missing or empty as 'unknown'):
# events, clicks and distinct users of both click topics.
OS_CLICK_MIX_SQL = f"""
SELECT coalesce(nullif(lower(trim(os_type)), ''), 'unknown') AS os, count(*)::BIGINT AS events,
       coalesce(sum(click_count), 0)::BIGINT AS clicks, count(DISTINCT uid)::BIGINT AS users
FROM (SELECT r.*, d.os_type FROM ({CLICK_RECORDS_SQL}) r
      JOIN (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
                   CASE WHEN json_type(j, '$.os_type') = 'VARCHAR'
                        THEN json_extract_string(j, '$.os_type') END AS os_type
            FROM (SELECT topic, "partition", "offset", try(json(try(decode(value)))) AS j
                  FROM topic_messages WHERE topic IN ('user_clicks', 'app_clicks'))) d
      USING (topic, "partition", "offset"))
GROUP BY 1
"""

# Per item and ISO week (Monday start, UTC) of the rating time: ratings and
# mean rating, strict ratings.
WEEKLY_ITEM_RATINGS_SQL = f"""
SELECT item_id, (day - CAST(isodow(day) - 1 AS INTEGER))::DATE AS week_start,
       count(*)::BIGINT AS n, avg(rating::DOUBLE) AS mean_rating
FROM (SELECT item_id, rating, (DATE '1970-01-01' + to_days(CAST(floor(time / 86400) AS INTEGER)))::DATE AS day
      FROM ({LOAD_RATINGS_STRICT_SQL}) WHERE time BETWEEN -62135596800 AND 253402300799)
GROUP BY 1, 2
"""


SESSION_GAP_MS = 30 * 60 * 1000

# Per user, sessions of click events (event time) split where more than 30
# minutes pass without an event: first event, last event plus the gap,
# events and clicks.
CLICK_SESSIONS_SQL = f"""
SELECT uid, make_timestamp(min(t) * 1000) AS session_start,
       make_timestamp((max(t) + {SESSION_GAP_MS}) * 1000) AS session_end,
       count(*)::BIGINT AS events, coalesce(sum(click_count), 0)::BIGINT AS clicks
FROM (SELECT *, sum(CASE WHEN p IS NULL OR t - p > {SESSION_GAP_MS} THEN 1 ELSE 0 END)
                  OVER (PARTITION BY uid ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM (SELECT uid, event_time_ms AS t, click_count,
                   lag(event_time_ms) OVER (PARTITION BY uid ORDER BY event_time_ms) AS p
            FROM ({CLICK_RECORDS_SQL}) WHERE {TIME_IN_RANGE_SQL}))
GROUP BY uid, sid
"""


# Per first-active UTC day (event time) and day offset: users active that
# many days later, the cohort size and their share.
DAILY_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT uid, (DATE '1970-01-01' + to_days(CAST(floor(event_time_ms / 86400000) AS INTEGER)))::DATE AS day
  FROM ({CLICK_RECORDS_SQL}) WHERE {TIME_IN_RANGE_SQL}),
first AS (SELECT uid, min(day) AS cohort_day FROM active GROUP BY uid),
sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM first GROUP BY 1)
SELECT f.cohort_day, (a.day - f.cohort_day)::INTEGER AS day_offset, count(*)::BIGINT AS users,
       s.cohort_users::BIGINT AS cohort_users, count(*) / s.cohort_users AS retention
FROM active a JOIN first f USING (uid) JOIN sizes s USING (cohort_day)
GROUP BY f.cohort_day, a.day - f.cohort_day, s.cohort_users
"""


# Per catalog item: ratings, distinct raters, mean rating and the smallest
# non-null title among movies rows whose movieid has that integer value.
ITEM_RATING_SUMMARY_SQL = f"""
WITH r AS ({NORMALIZE_CATALOG_RATINGS_SQL}),
     t AS (SELECT try_cast(try_cast(movieid AS DECIMAL(38, 0)) AS INTEGER) AS item_id, min(title) AS title
           FROM movies WHERE regexp_full_match(movieid, '-?[0-9]+') GROUP BY 1)
SELECT r.item_id, t.title, count(*)::BIGINT AS n_ratings, count(DISTINCT r.user_id)::BIGINT AS n_users,
       avg(r.rating) AS mean_rating
FROM r LEFT JOIN t USING (item_id)
GROUP BY r.item_id, t.title
"""


# --- jobs --------------------------------------------------------------------

def late_click_report(spark: SparkSession, data_dir: str,
                      late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per click topic and UTC day of arrival: records with an event time,
    how many arrived more than ``late_after_ms`` after their event time, how
    many claim a time after their arrival, and the largest lateness in
    seconds - the figures a watermark delay is chosen from."""
    rec = click_records(read_topics(spark, data_dir, CLICK_TOPICS), with_time=True)
    arrival = F.unix_millis(F.col("timestamp"))
    rec = (rec.where(in_time_range("event_time_ms"))
           .withColumn("_arrival", arrival)
           .withColumn("day", utc_day_of_millis("_arrival")))
    lag = F.col("_arrival") - F.col("event_time_ms")
    return rec.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(lag > late_after_ms, 1)).alias("late"),
        F.count(F.when(lag < 0, 1)).alias("future"),
        (F.max(lag) / F.lit(1000.0)).alias("max_lateness_s"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition of the log dump: rows, distinct records, the
    offset range, offsets missing inside it and extra copies - to spot lost
    records and double deliveries."""
    per_offset = read_table(spark, data_dir, "topic_messages").groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("c"))
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("c").cast("bigint").alias("dump_rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).cast("bigint")
        .alias("missing_offsets"),
        (F.sum("c") - F.count(F.lit(1))).cast("bigint").alias("copies"))


def cell_version_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column family and qualifier of the cell table: rows holding it,
    stored versions, the most versions kept for one cell and the mean value
    size in bytes - to tune version limits and spot bloated columns."""
    cells = read_table(spark, data_dir, "wide_cells")
    per_cell = cells.groupBy("row_key", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("v"), F.sum(F.length("value")).alias("b"))
    return per_cell.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("v").cast("bigint").alias("n_versions"),
        F.max("v").cast("bigint").alias("max_versions"),
        (F.sum("b") / F.sum("v")).alias("avg_value_bytes"))


def os_click_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operating system (os_type lower-cased and trimmed, missing or
    empty as 'unknown'): events, clicks and distinct users over both click
    topics - the device mix of the traffic."""
    rec = decode_clicks(read_topics(spark, data_dir, CLICK_TOPICS)).select(
        *RECORD_ID, "uid", "click_count", "os_type", "has_uid")
    rec = rec.dropDuplicates(RECORD_ID).where(F.col("has_uid"))
    os_name = F.coalesce(F.nullif(F.lower(F.trim(F.col("os_type"))), F.lit("")), F.lit("unknown"))
    return rec.groupBy(os_name.alias("os")).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(F.col("click_count").cast("bigint")), F.lit(0)).cast("bigint").alias("clicks"),
        F.count_distinct("uid").alias("users"))


def weekly_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and ISO week (Monday start, UTC) of the rating time: number
    of ratings and mean rating - to see whether item means drift over time
    before using them as baselines."""
    ratings = strict_ratings(spark, data_dir)[0]
    # Times outside the years 1 to 9999 have no week and are left out.
    ratings = ratings.where(F.col("time").between(F.lit(MIN_EPOCH_MS // 1000),
                                                  F.lit(MAX_EPOCH_MS // 1000)))
    day = F.date_from_unix_date(F.floor(F.col("time") / F.lit(86400)).cast("int"))
    week_start = F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))
    return ratings.groupBy("item_id", week_start.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("rating").cast("double")).alias("mean_rating"))


def click_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per user, sessions of click events in event time, split where more
    than ``gap_minutes`` pass without an event: session start, end (last
    event plus the gap), events and clicks - for engagement analysis that is
    not fooled by late-arriving events."""
    rec = click_records(read_topics(spark, data_dir, CLICK_TOPICS), with_time=True)
    rec = (rec.where(in_time_range("event_time_ms"))
           .withColumn("event_ts", F.timestamp_millis(F.col("event_time_ms"))))
    return sessions(rec, "uid", "event_ts", gap_minutes)


def daily_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-active UTC day of event time (a user's cohort) and day
    offset: how many of the cohort's users are active that many days later,
    the cohort size, and their share."""
    rec = click_records(read_topics(spark, data_dir, CLICK_TOPICS), with_time=True)
    active = (rec.select("uid", utc_day_of_millis("event_time_ms").alias("day"))
              .where(F.col("day").isNotNull()).distinct())
    first = active.groupBy("uid").agg(F.min("day").alias("cohort_day"))
    sizes = first.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_users"))
    per_offset = (active.join(first, "uid")
                  .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
                  .agg(F.count(F.lit(1)).alias("users")))
    return (per_offset.join(sizes, "cohort_day")
            .select("cohort_day", "day_offset", "users", "cohort_users",
                    (F.col("users") / F.col("cohort_users")).alias("retention")))


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item of the normalized catalog ratings: ratings, distinct raters,
    mean rating and its title (the smallest title among catalog rows with
    that numeric movie id) - for catalog curation and spotting items too
    thinly rated to recommend."""
    ratings = catalog_ratings(spark, data_dir)[0]
    db = register_tables(spark, data_dir, ["film_ratings", "movies"])
    movies = catalog_scan(spark, db, "movies")
    movie_id = F.when(F.col("movieid").rlike(r"^-?[0-9]+\z"),
                      F.col("movieid").try_cast("decimal(38,0)").try_cast("int"))
    titles = (movies.select(movie_id.alias("item_id"), "title").where(F.col("item_id").isNotNull())
              .groupBy("item_id").agg(F.min("title").alias("title")))
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"))
    return per_item.join(titles, "item_id", "left").select(
        "item_id", "title", "n_ratings", "n_users", "mean_rating")
