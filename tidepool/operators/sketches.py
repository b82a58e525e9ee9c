"""Frequent items, counted approximately in bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """Items of ``col`` (nulls ignored) with count >= ``support * N`` as ``item, n_est``.

    Every item with exact count >= support*N is present, none with exact
    count < (support - error)*N, and each estimate is at most ``error * N``
    above the exact count.  A frequent-items sketch that tracks m items errs
    by at most 3.5 N / m; every task fills one, and only these are merged.
    """
    tracked, k = math.ceil(3.5 / error), math.ceil(1 / (support - error))
    items = df.select(F.col(col).alias("item")).where(F.col("item").isNotNull())
    top = items.agg(F.count("item").alias("total"), F.expr(f"approx_top_k(item, {k}, {tracked})").alias("top"))
    found = top.select("total", F.inline("top").alias("item", "n_est"))
    return found.where(F.col("n_est") >= F.lit(support) * F.col("total")).select("item", "n_est")
