"""Click-event records and the aggregations over them.

Every function here is a plain DataFrame transform, so the same code runs on
a bounded dump of the log, inside ``foreachBatch`` on a micro-batch, or on a
streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.clicks import click_status, decode_clicks
from tidepool.sources.topics import RECORD_ID

CLICK_TOPICS = ["user_clicks", "app_clicks"]


def batch_start(ts_col: str, seconds: int):
    """Start of the ``seconds``-long slice of append time holding ``ts_col``
    (slices are aligned to the epoch, so this is time-zone independent)."""
    return F.window(F.col(ts_col), f"{seconds} seconds")["start"]


def decoded_records(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every record of the log decoded, one row per record id.

    Decoding happens before deduplication and only small columns are kept, so
    the deduplicating shuffle carries no payload bytes.
    """
    decoded = decode_clicks(messages).select(
        *RECORD_ID, "timestamp", "value", "is_object", "has_uid", "has_count", "has_time",
        "uid", "event_time", "event_time_ms", "os_type", "click_count")
    decoded = decoded.withColumn("status", click_status(decoded)).drop("value")
    return decoded.dropDuplicates(RECORD_ID) if dedupe else decoded


def click_records(messages: DataFrame, dedupe: bool = True,
                  with_time: bool = False) -> DataFrame:
    """Records whose payload is a JSON object with a string uid.

    Columns: topic, partition, offset, timestamp, uid, click_count (and
    event_time_ms when ``with_time``).  Records with a null count are kept.
    """
    cols = [*RECORD_ID, "timestamp", "uid", "click_count"]
    if with_time:
        cols.append("event_time_ms")
    rec = decode_clicks(messages).select(*cols, "has_uid")
    # Deduplicate before filtering: a filter on a decoded field placed first
    # would be pushed below the decoding projection and parse every payload
    # twice; above the deduplication it stays where it is.
    if dedupe:
        rec = rec.dropDuplicates(RECORD_ID)
    return rec.where(F.col("has_uid")).drop("has_uid")


def whole_event_time(earliest: int = 0) -> Column:
    """The event time of decoded clicks in epoch milliseconds if it is a whole
    number up to the year 9999, else null."""
    whole = F.col("event_time").try_cast("decimal(38,18)") == F.col("event_time_ms")
    return F.when(whole & F.col("event_time_ms").between(earliest, MAX_EPOCH_MS), F.col("event_time_ms"))


def totals_by(records: DataFrame, keys: list) -> DataFrame:
    """events = number of records, clicks = sum of non-null counts (0 if none).
    Partial aggregation runs before the shuffle, so a hot key is pre-combined."""
    return (records.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("events"),
                 F.coalesce(F.sum(F.col("click_count").cast("bigint")), F.lit(0)).cast("bigint")
                 .alias("clicks")))


def event_counts_by(records: DataFrame, keys: list) -> DataFrame:
    return records.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))


def click_sums_by(records: DataFrame, keys: list) -> DataFrame:
    return (records.groupBy(*keys)
            .agg(F.coalesce(F.sum(F.col("click_count").cast("bigint")), F.lit(0)).cast("bigint")
                 .alias("clicks")))


def with_batch(records: DataFrame, seconds: int, ts_col: str = "timestamp") -> DataFrame:
    return records.withColumn("batch_start", batch_start(ts_col, seconds))


def running_totals_log(batch_counts: DataFrame, key: str = "uid", value: str = "events",
                       chunk_seconds: int = 86400) -> DataFrame:
    """Turn per-batch counts into the update-mode log of running totals.

    Input: one row per (batch_start, key) with its count in that batch.
    Output: the same rows with ``value`` replaced by the key's total over all
    batches up to and including that one.

    The prefix sum is split in two so no window partition grows with a hot
    key's history: running sums within (key, day) chunks, plus each chunk's
    offset - the key's total over earlier days, from a window over one row
    per (key, day) - joined back on (key, day).
    """
    chunk = F.floor(F.unix_seconds(F.col("batch_start")) / F.lit(chunk_seconds))
    rows = batch_counts.withColumn("_chunk", chunk)
    within = (Window.partitionBy(key, "_chunk").orderBy("batch_start")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_run", F.sum(value).over(within))
    earlier = (Window.partitionBy(key).orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (rows.groupBy(key, "_chunk").agg(F.sum(value).alias("_total"))
               .withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
               .select(key, "_chunk", "_offset"))
    out = rows.join(offsets, [key, "_chunk"])
    others = [c for c in batch_counts.columns if c != value]
    return out.select(*others, (F.col("_run") + F.col("_offset")).cast("bigint").alias(value))


def top_users(totals: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with most clicks, ties by uid; ``rank`` 1..n.

    The limit is taken first (a distributed top-k), so the ranking window only
    ever sees ``n`` rows.
    """
    order = [F.col("clicks").desc(), F.col("uid").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "uid", F.col("clicks").cast("bigint").alias("clicks"))


# Epoch milliseconds of 0001-01-01T00:00Z and of the last millisecond of
# 9999-12-31, the range Spark dates and timestamps can hold.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def in_time_range(ms_col: str):
    return F.col(ms_col).between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS))


def utc_day_of_millis(ms_col: str):
    """UTC calendar date of epoch milliseconds (independent of session zone);
    null outside the representable range."""
    return F.when(in_time_range(ms_col),
                  F.date_from_unix_date(F.floor(F.col(ms_col) / F.lit(86400000)).cast("int")))


def sessions(events: DataFrame, key: str, ts: str, gap_minutes: int = 30,
             chunk_seconds: int = 86400) -> DataFrame:
    """Activity sessions per key: events at most ``gap_minutes`` apart (in
    ``ts`` order) belong to one session, as with Spark's session windows.

    Output: ``key, session_start`` (first event), ``session_end`` (last
    event plus the gap, as Spark's session windows end), ``events`` and
    ``clicks``.

    Two phases keep a very active key from landing in one task: sessions are
    first built within (key, day) groups with ``session_window``, then the
    partial sessions of a key - a handful per day - are merged across day
    boundaries where one ends after the next starts.
    """
    gap = f"{gap_minutes} minutes"
    chunk = F.floor(F.unix_seconds(F.col(ts)) / F.lit(chunk_seconds))
    partial = (events.withColumn("_chunk", chunk)
               .groupBy(key, "_chunk", F.session_window(F.col(ts), gap).alias("_w"))
               .agg(F.count(F.lit(1)).alias("events"),
                    F.sum(F.col("click_count").cast("bigint")).alias("clicks"))
               .select(key, F.col("_w.start").alias("_start"), F.col("_w.end").alias("_end"),
                       "events", "clicks"))
    order = Window.partitionBy(key).orderBy("_start")
    earlier_end = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = partial.withColumn(
        "_new", F.when(earlier_end.isNull() | (F.col("_start") > earlier_end), 1).otherwise(0))
    numbered = starts.withColumn(
        "_sid", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy(key, "_sid")
            .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
                 F.sum("events").cast("bigint").alias("events"),
                 F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"))
            .drop("_sid"))
