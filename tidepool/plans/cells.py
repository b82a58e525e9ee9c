"""Wide-column jobs: scanning the cell table, first and latest cells,
decoding, row-key encoding, key-ordered staging and bulk loading of news
titles."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.binary import decimal_int32, int32_be, utf8_bytes, utf8_text
from tidepool.operators.cells import (bulk_load, cell_summary, decode_cells as decode,
                                      ensure_cell_table, fields_to_cells, first_cells,
                                      greatest_value_cells, latest_versions, parse_news,
                                      read_staged, stage_sorted)
from tidepool.session import fresh_dir
from tidepool.sources.catalog import database_for
from tidepool.sources.cells import cell_scan
from tidepool.sources.tables import read_table, table_path

NEWS_FAMILY = "info"
NEWS_FIELDS = ["title", "source", "published"]

# --- relational definitions (DuckDB) -----------------------------------------

# Logical rows, stored cells and distinct columns of the cell table.
CELL_TABLE_SUMMARY_SQL = """
SELECT count(DISTINCT row_key)::BIGINT AS n_rows, count(*)::BIGINT AS n_cells,
       count(DISTINCT (row_key, family, qualifier))::BIGINT AS n_columns
FROM wide_cells
"""

# Each row's first cell: smallest family, qualifier, then newest version.
FIRST_CELL_PER_ROW_SQL = """
SELECT row_key, family, qualifier, ts, value, try(decode(value)) AS value_text
FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY family, qualifier, ts DESC) AS rn
      FROM wide_cells) WHERE rn = 1
"""

# Newest version of every cell.
LATEST_CELL_VALUES_SQL = """
SELECT row_key, family, qualifier, ts, value, try(decode(value)) AS value_text
FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS rn
      FROM wide_cells) WHERE rn = 1
"""

# Every cell version with its bytes decoded.
DECODE_CELLS_SQL = """
SELECT row_key, family, qualifier, ts, try(decode(row_key)) AS row_key_text,
       try(decode(value)) AS value_text
FROM wide_cells
"""

_NEWS_SQL = """
SELECT CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id')
            ELSE CAST(json_extract(j, '$.id') AS VARCHAR) END AS id,
       json_extract_string(j, '$.title') AS title, json_extract_string(j, '$.source') AS source,
       json_extract_string(j, '$.published') AS published
FROM (SELECT try(json(value)) AS j FROM news_lines)
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT')
"""

# One cell per kept news record and non-null field.
ROWS_TO_CELLS_SQL = f"""
SELECT encode(id) AS row_key, 'info' AS family, qualifier, encode(text) AS value
FROM (SELECT id, 'title' AS qualifier, title AS text FROM ({_NEWS_SQL})
      UNION ALL SELECT id, 'source', source FROM ({_NEWS_SQL})
      UNION ALL SELECT id, 'published', published FROM ({_NEWS_SQL}))
WHERE text IS NOT NULL
"""

# Loaded news titles read back: greatest title per id.
NEWS_BULK_LOAD_SQL = f"""
SELECT encode(id) AS row_key, decode(max(encode(title))) AS title
FROM ({_NEWS_SQL}) WHERE title IS NOT NULL GROUP BY id
"""

_INT_ID = ("CASE WHEN regexp_full_match(id, '-?[0-9]+') "
           "THEN try_cast(try_cast(id AS DECIMAL(38, 0)) AS INTEGER) END")
_BE4 = "from_hex(printf('%08X', ({x})::BIGINT & 4294967295))"

# Distinct ids with their text and 4-byte integer row keys.
ENCODE_ROW_KEYS_SQL = f"""
SELECT id, encode(id) AS key_text,
       CASE WHEN k IS NOT NULL THEN {_BE4.format(x='k')} END AS key_int
FROM (SELECT DISTINCT id, {_INT_ID} AS k FROM ({_NEWS_SQL}))
"""

# Integer-id title cells under family f, qualifier q.
INT_KEY_CELLS_EXPORT_SQL = f"""
SELECT {_BE4.format(x='k')} AS row_key, 'f' AS family, 'q' AS qualifier, max(encode(title)) AS value
FROM (SELECT {_INT_ID} AS k, title FROM ({_NEWS_SQL}))
WHERE k IS NOT NULL AND title IS NOT NULL GROUP BY k
"""


# --- jobs --------------------------------------------------------------------

def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_scan(spark, table_path(data_dir, "wide_cells"))


def cell_table_summary(spark: SparkSession, data_dir: str,
                       first_cells_path: str | None = None) -> DataFrame:
    """Full scan (no key range or column filter): logical rows, stored cells
    and distinct columns.  Also emits each row's first cell (to a fresh
    folder unless a new path is given)."""
    cells = _cells(spark, data_dir)
    first_cells_path = first_cells_path or fresh_dir(spark, "first-cells") + "/first_cells"
    first_cells(cells).write.mode("errorifexists").parquet(first_cells_path)
    return cell_summary(cells)


def first_cell_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logical row's first cell in scan order, decoded."""
    return first_cells(_cells(spark, data_dir))


def latest_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of the table: newest version of every cell, decoded."""
    latest = latest_versions(_cells(spark, data_dir))
    return latest.withColumn("value_text", utf8_text(F.col("value")))


def decode_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored version with row key and value bytes as text."""
    return decode(_cells(spark, data_dir))


def news_records(spark: SparkSession, data_dir: str,
                 rejects_path: str | None = None) -> DataFrame:
    """Kept news records; bad lines are written to a rejects output (a fresh
    folder unless a new path is given)."""
    records, rejects = parse_news(read_table(spark, data_dir, "news_lines"))
    rejects_path = rejects_path or fresh_dir(spark, "news-rejects") + "/rejects"
    rejects.write.mode("errorifexists").parquet(rejects_path)
    return records


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """News records as cells: one per record and non-null field among
    title, source and published, under family ``info``."""
    records = news_records(spark, data_dir)
    return fields_to_cells(records, utf8_bytes(F.col("id")), NEWS_FAMILY, NEWS_FIELDS)


def encode_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct record ids with text keys (UTF-8) and 4-byte big-endian
    integer keys (null when the id is not a 32-bit integer)."""
    ids = news_records(spark, data_dir).select("id").distinct()
    return ids.select("id", utf8_bytes(F.col("id")).alias("key_text"),
                      int32_be(decimal_int32(F.col("id"))).alias("key_int"))


def news_title_cells(spark: SparkSession, data_dir: str, version: int,
                     key_prefix: str = "", rejects_path: str | None = None) -> DataFrame:
    """One ``info:title`` cell per news id (greatest title wins), row key =
    UTF-8 of ``key_prefix || id``, at the given version."""
    records = news_records(spark, data_dir, rejects_path)
    key = utf8_bytes(F.concat(F.lit(key_prefix), F.col("id")))
    return greatest_value_cells(records, key, NEWS_FAMILY, "title", F.col("title"), version)


def load_cells(spark: SparkSession, cells: DataFrame, table: str, staging_root: str,
               files: int | None) -> str:
    """Stage cells in row-key order under a new folder of ``staging_root``
    and append them to ``table``.  Returns the staging folder."""
    staged = f"{staging_root.rstrip('/')}/load-{int(time.time() * 1000)}"
    stage_sorted(cells, staged, files)
    bulk_load(spark, staged, table)
    return staged


def news_bulk_load(spark: SparkSession, data_dir: str, table: str | None = None,
                   location: str | None = None, version: int | None = None,
                   files: int | None = None) -> DataFrame:
    """Create the cell table if missing, turn news lines into title cells,
    stage them in row-key order, load them and read the table back:
    ``row_key, title`` of every row with a title."""
    work = fresh_dir(spark, "news-load")
    table = table or f"{database_for(data_dir)}.news_cells_{work.rsplit('-', 1)[-1]}"
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rsplit('.', 1)[0]}")
    ensure_cell_table(spark, table, location or f"{work}/table", families=[NEWS_FAMILY])
    version = version if version is not None else int(time.time() * 1000)
    cells = news_title_cells(spark, data_dir, version, rejects_path=f"{work}/rejects")
    load_cells(spark, cells, table, f"{work}/staging", files)
    latest = latest_versions(spark.table(table))
    return latest.where((F.col("family") == NEWS_FAMILY) & (F.col("qualifier") == "title")).select(
        "row_key", utf8_text(F.col("value")).alias("title"))


def int_key_cells_export(spark: SparkSession, data_dir: str, files: int | None = None,
                         folder: str | None = None) -> DataFrame:
    """Title cells keyed by 4-byte big-endian integer ids (ids that are not
    32-bit integers are dropped), staged in ascending byte order."""
    records = news_records(spark, data_dir)
    key = int32_be(decimal_int32(F.col("id")))
    cells = greatest_value_cells(records, key, "f", "q", F.col("title"), version=0)
    folder = folder or fresh_dir(spark, "int-key-export") + "/staged"
    stage_sorted(cells, folder, files)
    return spark.read.parquet(folder).select("row_key", "family", "qualifier", "value")


def sorted_cell_export(spark: SparkSession, data_dir: str, files: int | None = None,
                       folder: str | None = None) -> DataFrame:
    """Stage every cell version in total row-key byte order across
    ``files`` files (each row key in exactly one file) and return the staged
    cells with their ``file_no``."""
    folder = folder or fresh_dir(spark, "sorted-export") + "/staged"
    stage_sorted(_cells(spark, data_dir), folder, files)
    return read_staged(spark, folder).select("row_key", "family", "qualifier", "ts", "value",
                                             "file_no")
