"""What was known before each row: counts and means of earlier rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN = 86_400  # time units that are added up together


def earlier_totals(rows: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Per (key, time): ``earlier_count`` and ``earlier_sum`` of the key's values
    at strictly smaller times.

    Totals run within spans of time, to which those of all earlier spans are
    added, so that a key with many rows is not one task: a window holds at most
    SPAN rows, or one for each span of a key."""
    moments = rows.groupBy(key, time).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(value).cast("double")).alias("_s"))
    moments = moments.withColumn("_span", F.floor(F.col(time) / SPAN))
    spans = moments.groupBy(key, "_span").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))

    def before(column: str, order: str, *within: str):
        window = Window.partitionBy(key, *within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    spans = spans.select(key, "_span", before("_n", "_span").alias("_n_before"), before("_s", "_span").alias("_s_before"))
    moments = moments.select(key, time, "_span", before("_n", time, "_span").alias("_n"), before("_s", time, "_span").alias("_s"))
    return moments.join(spans, [key, "_span"]).select(key, time, (F.col("_n") + F.col("_n_before")).alias("earlier_count"), (F.col("_s") + F.col("_s_before")).alias("earlier_sum"))


def with_history(rows: DataFrame, key: str, time: str, value: str, count: str, mean: str) -> DataFrame:
    """``rows`` with the number and the mean (null if there are none) of the key's
    values at strictly smaller times.  Rows without a key or time have no history."""
    totals = earlier_totals(rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()), key, time, value)
    joined = rows.join(totals, [key, time], "left")
    n = F.coalesce("earlier_count", F.lit(0))
    return joined.select(*rows.columns, n.alias(count), F.when(n > 0, F.col("earlier_sum") / n).alias(mean))
