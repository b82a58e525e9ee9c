"""Applications that stop logging while they run, from their event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.clicks import NUMERIC_TYPE
from tidepool.functions.jsonline import with_json_value
from tidepool.operators.clicks import MAX_EPOCH_MS
from tidepool.operators.joblogs import APP_END, START

SILENCE_MS = 1_800_000
TIME_FIELDS = ("Timestamp", "Submission Time", "Completion Time")


def log_activity(lines: DataFrame) -> DataFrame:
    """What the lines (log_path, line) tell of their application: ``log_path``,
    ``app_id`` and ``app_name`` of its start, whether it ``ended``, and ``times``
    in epoch milliseconds, three at most.  Lines that tell nothing are left out.
    Works line by line, so also on a stream."""
    parsed = with_json_value(lines.select("log_path", "line"), "_v", F.col("line"))

    def time(name: str):
        path = f"$['{name}']"
        number = F.when(F.schema_of_variant(F.try_variant_get("_v", path, "variant")).rlike(NUMERIC_TYPE), F.try_variant_get("_v", path, "decimal(38,18)"))
        return F.when((number == F.floor(number)) & number.between(0, MAX_EPOCH_MS), number.cast("bigint"))

    event = F.try_variant_get("_v", "$.Event", "string")
    start = lambda name: F.when(event == START, F.try_variant_get("_v", f"$['{name}']", "string"))
    found = F.struct(start("App ID").alias("app_id"), start("App Name").alias("app_name"), F.coalesce(event == APP_END, F.lit(False)).alias("ended"),
                     F.array_compact(F.array(*(time(name) for name in TIME_FIELDS))).alias("times"))
    # The filter would move down to the scan and parse every line again, but not past a generator.
    return parsed.select("log_path", F.inline(F.array(found))).where("app_id IS NOT NULL OR ended OR size(times) > 0")


def stalls(activity: DataFrame, silence_ms: int = SILENCE_MS) -> DataFrame:
    """Spans of more than ``silence_ms`` without a time in any log of an
    application: ``app_id, app_name, silent_since, resumed_at``, the latter null
    while the span lasts, measured by the latest time of all applications.

    Times are first reduced to the first and last of each slot of ``silence_ms``
    of a log, within which no stall fits, so that long logs are a few rows."""
    logs = activity.where("app_id IS NOT NULL").select("log_path", "app_id", "app_name").distinct()
    slots = activity.select("log_path", F.explode("times").alias("time")).groupBy("log_path", F.floor(F.col("time") / silence_ms).alias("slot"))
    slots = slots.agg(F.min("time").alias("first"), F.max("time").alias("last"))
    owners = logs.select("log_path", "app_id").distinct()
    slots = slots.join(owners, "log_path").groupBy("app_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last")).checkpoint()
    clock = slots.agg(F.max("last")).first()[0]
    ended = activity.where("ended").select("log_path").distinct().join(owners, "log_path").select("app_id", F.lit(True).alias("ended")).distinct()
    names = logs.groupBy("app_id").agg(F.min("app_name").alias("app_name"))
    resumed = F.lead("first").over(Window.partitionBy("app_id").orderBy("slot"))
    spans = slots.withColumn("resumed", resumed).join(names, "app_id").join(ended, "app_id", "left")
    until = F.coalesce("resumed", F.when(F.col("ended").isNull(), F.lit(clock).cast("bigint")))
    return spans.where(until - F.col("last") > silence_ms).select(
        "app_id", "app_name", F.timestamp_millis("last").alias("silent_since"), F.timestamp_millis("resumed").alias("resumed_at"))
