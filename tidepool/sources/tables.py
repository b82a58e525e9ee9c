"""Locating and reading the input tables of a data folder.

A data folder holds one Parquet table per input (``<name>.parquet``, a file or
a folder of part files).  Reads always go through ``spark.read.parquet`` so
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import local_path


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's files as they appear.

    A table stored as a folder is watched as is.  A table stored as a single
    file is watched through its parent folder with a file-name filter, since
    Spark's file stream source only accepts folders.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = local_path(path)
    if local is not None and os.path.isfile(local):
        parent, base = os.path.split(local)
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text files (column ``value``)."""
    return spark.read.text(path)


def csv_stream(spark: SparkSession, folder: str, schema: str, sep: str = ",",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a folder of headerless delimited files with a declared schema
    (permissive: unparsable fields become null)."""
    reader = spark.readStream.schema(schema).option("sep", sep).option("header", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)
