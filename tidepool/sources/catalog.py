"""Catalog access: registering data-folder tables in a database and reading
tables by name, as jobs do against a metastore."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tidepool.sources.tables import table_path


def database_for(data_dir: str, prefix: str = "shop") -> str:
    """A database name tied to one data folder, so two folders never share
    (and silently mix) table definitions within a session."""
    return f"{prefix}_{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:10]}"


def register_tables(spark: SparkSession, data_dir: str, names: list[str],
                    database: str | None = None) -> str:
    """Create ``database`` if missing and an external Parquet table for each
    name pointing at the data folder (existing definitions are kept)."""
    db = database or database_for(data_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    for name in names:
        path = table_path(data_dir, name).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name} USING parquet "
                  f"OPTIONS (path '{path}')")
    return db


def catalog_scan(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a whole table of a catalog database."""
    return spark.table(f"{database}.{table}")
