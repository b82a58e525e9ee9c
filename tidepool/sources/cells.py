"""Reading a wide-column cell table.

The table is one row per stored cell version (``row_key binary, family,
qualifier, ts bigint, value binary``).  By default it is Parquet files; with
``fmt`` and options a connector that yields the same columns can be used
(for example a wide-column store's Spark data source).  Scans take no key
range or column filter; callers' filters are pushed down by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.cells import CELL_COLUMNS


def cell_scan(spark: SparkSession, location: str | None = None, fmt: str = "parquet",
              **options: str) -> DataFrame:
    reader = spark.read.format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    frame = reader.load(location) if location else reader.load()
    return frame.select(*CELL_COLUMNS)
