"""Per-key series measures: centred moving average, expanding average,
previous value and rank by date.

``series_measures`` computes all four without a window over a whole key
(see its docstring); the single-measure helpers below are plain windows for
small or evenly spread keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def series_measures(df: DataFrame, key: str, order: str, value: str,
                    prev_name: str) -> DataFrame:
    """Add moving_avg, expanding_avg, ``prev_name`` and day_rank.

    Rows are ordered per key by ``order``, ties by ``value`` ascending with
    nulls first.  ``moving_avg`` averages the non-null values of the
    previous, current and next rows (shrinking at the edges);
    ``expanding_avg`` averages from the first row through the next row;
    ``prev_name`` is the previous row's value; ``day_rank`` ranks by
    ``order`` alone (ties share a rank, gaps follow).  Averages of no values
    are null.  Rows with a null ``order`` sort first.

    No window spans a whole key, so a key holding a large share of the rows
    is still spread over many tasks: row-level windows run within
    (key, order) groups, and what a group needs from the rest of its key -
    the neighbouring rows across the group edge, the sums and row counts of
    earlier groups - comes from a window over one summary row per group,
    joined back on (key, order).
    """
    v = F.col(value)
    within = Window.partitionBy(key, order).orderBy(v.asc_nulls_first())
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.select(
        "*",
        F.row_number().over(within).alias("_rn"),
        F.lag(value).over(within).alias("_lag"),
        F.lead(value).over(within).alias("_lead"),
        F.sum(value).over(upto).alias("_psum"),
        F.count(value).over(upto).alias("_pcnt"))

    n, c = F.count(F.lit(1)), F.count(value)
    groups = df.groupBy(key, order).agg(
        n.alias("_n"), F.sum(value).alias("_s"), c.alias("_c"),
        # first in the group's order (nulls first) and last (largest value)
        F.when(n > c, F.lit(None)).otherwise(F.min(value)).alias("_first"),
        F.max(value).alias("_last"))
    across = Window.partitionBy(key).orderBy(F.col(order))
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select(
        F.col(key).alias("_gk"), F.col(order).alias("_go"), "_n",
        F.lag("_last").over(across).alias("_prev_last"),
        F.lead("_first").over(across).alias("_next_first"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off_s"),
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off_c"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"))

    # Null-safe, so a row whose key or order value is null is kept too.
    joined = rows.join(groups, rows[key].eqNullSafe(groups["_gk"])
                       & rows[order].eqNullSafe(groups["_go"]))
    prev = F.when(F.col("_rn") > 1, F.col("_lag")).otherwise(F.col("_prev_last"))
    nxt = F.when(F.col("_rn") < F.col("_n"), F.col("_lead")).otherwise(F.col("_next_first"))

    def present(x):
        return F.when(x.isNotNull(), F.lit(1)).otherwise(F.lit(0))

    def val(x):
        return F.coalesce(x.cast("double"), F.lit(0.0))

    m_cnt = present(prev) + present(v) + present(nxt)
    e_cnt = F.col("_off_c") + F.col("_pcnt") + present(nxt)
    e_sum = val(F.col("_off_s")) + val(F.col("_psum")) + val(nxt)
    out = joined.select(
        *df.columns,
        F.when(m_cnt > 0, (val(prev) + val(v) + val(nxt)) / m_cnt).alias("moving_avg"),
        F.when(e_cnt > 0, e_sum / e_cnt).alias("expanding_avg"),
        prev.cast(df.schema[value].dataType).alias(prev_name),
        (F.col("_off_n") + 1).cast("int").alias("day_rank"))
    return out


def _ordered(key: str, order: str) -> Window:
    return Window.partitionBy(key).orderBy(F.col(order).asc())


def moving_average(df: DataFrame, key: str, order: str, value: str,
                   before: int = 1, after: int = 1, name: str = "moving_avg") -> DataFrame:
    """Mean of ``value`` from ``before`` rows back to ``after`` rows ahead."""
    return df.withColumn(name, F.avg(value).over(
        _ordered(key, order).rowsBetween(-before, after)))


def expanding_average(df: DataFrame, key: str, order: str, value: str,
                      after: int = 1, name: str = "expanding_avg") -> DataFrame:
    """Mean of ``value`` from the first row through ``after`` rows ahead."""
    return df.withColumn(name, F.avg(value).over(
        _ordered(key, order).rowsBetween(Window.unboundedPreceding, after)))


def previous_value(df: DataFrame, key: str, order: str, value: str, offset: int = 1,
                   name: str = "prev") -> DataFrame:
    """The value ``offset`` rows back (a negative offset looks ahead)."""
    w = _ordered(key, order)
    col = F.lag(value, offset).over(w) if offset >= 0 else F.lead(value, -offset).over(w)
    return df.withColumn(name, col)


def rank_in_group(df: DataFrame, key: str, order: str, name: str = "rank") -> DataFrame:
    """Rank by ``order`` within each key (ties share a rank, gaps follow)."""
    return df.withColumn(name, F.rank().over(_ordered(key, order)))
