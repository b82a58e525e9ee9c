"""Wide-column cells: one row per stored cell version
``row_key binary, family string, qualifier string, ts bigint, value binary``.

Reads aggregate with ``min`` / ``max`` over structs instead of ranking
windows, so a very wide row (one row key holding a large share of all cells)
is pre-aggregated in every task before the shuffle rather than gathered into
one task.  Byte order is Spark's binary order (unsigned, lexicographic), and
strings compare by their UTF-8 bytes, which is code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.binary import utf8_bytes, utf8_text
from tidepool.functions.jsonline import with_json_value

CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]
CELL_SCHEMA_DDL = "row_key binary, family string, qualifier string, ts bigint, value binary"

_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"


# --- news records ------------------------------------------------------------

def parse_news(lines: DataFrame, col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of news JSON lines.

    A line is kept when it is a JSON object whose ``id`` is a string or an
    integer number (taken as its decimal text).  Records carry ``id``,
    ``title``, ``source`` and ``published`` as text (null when missing or
    JSON null); rejects keep the line.
    """
    parsed = with_json_value(lines.select(F.col(col).alias("line")), "_v", F.col("line"))
    is_obj = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    id_type = F.schema_of_variant(F.try_variant_get("_v", "$.id", "variant"))
    # Whole numbers are decimals only if too large for a bigint, or written like 5.0.
    fraction = id_type.startswith("DECIMAL") & F.try_variant_get("_v", "$.id", "bigint").isNotNull()
    id_ok = is_obj & F.coalesce((id_type == "STRING") | (id_type.rlike(_INTEGER_TYPE) & ~fraction), F.lit(False))

    def text(field: str) -> Column:
        return F.try_variant_get("_v", f"$.{field}", "string")

    marked = parsed.select("line", id_ok.alias("ok"), text("id").alias("id"),
                           text("title").alias("title"), text("source").alias("source"),
                           text("published").alias("published"))
    return (marked.where("ok").drop("ok", "line"),
            marked.where(~F.col("ok")).select("line"))


def fields_to_cells(records: DataFrame, key: Column, family: str,
                    fields: list[str]) -> DataFrame:
    """One cell per record and non-null field: ``row_key, family,
    qualifier, value`` (value = UTF-8 of the field's text)."""
    stacked = records.select(key.alias("row_key"), *fields).unpivot(
        "row_key", fields, "qualifier", "text")
    return stacked.where(F.col("text").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier",
        utf8_bytes(F.col("text")).alias("value"))


def greatest_value_cells(records: DataFrame, key: Column, family: str, qualifier: str,
                         value: Column, version: int | None = None) -> DataFrame:
    """One cell per row key from ``value`` (null values give no cell); when
    a key has several values the greatest in unsigned byte order wins."""
    cells = (records.select(key.alias("row_key"), utf8_bytes(value).alias("value"))
             .where(F.col("row_key").isNotNull() & F.col("value").isNotNull())
             .groupBy("row_key").agg(F.max("value").alias("value")))
    out = cells.select("row_key", F.lit(family).alias("family"),
                       F.lit(qualifier).alias("qualifier"), "value")
    if version is not None:
        out = out.select("row_key", "family", "qualifier", F.lit(version).cast("bigint").alias("ts"),
                         "value")
    return out


# --- reads -------------------------------------------------------------------

def cell_summary(cells: DataFrame) -> DataFrame:
    """n_rows (distinct row keys), n_cells (stored versions) and n_columns
    (distinct row key, family, qualifier).  Two partially aggregated
    shuffles; no distinct-count expansion."""
    per_column = cells.groupBy("row_key", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("versions"))
    per_row = per_column.groupBy("row_key").agg(F.count(F.lit(1)).alias("columns"),
                                                F.sum("versions").alias("versions"))
    return per_row.agg(F.count(F.lit(1)).alias("n_rows"),
                       F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("n_cells"),
                       F.coalesce(F.sum("columns"), F.lit(0)).cast("bigint").alias("n_columns"))


def first_cells(cells: DataFrame) -> DataFrame:
    """Each row's first cell in scan order: smallest family, then qualifier,
    then newest version; with the value decoded as text."""
    # Bitwise NOT reverses the order of ts (newest first) without the
    # overflow a negation has at the smallest long.
    first = cells.groupBy("row_key").agg(F.min(F.struct(
        "family", "qualifier", F.bitwise_not(F.col("ts")).alias("rev_ts"), "value")).alias("c"))
    return first.select("row_key", F.col("c.family").alias("family"),
                        F.col("c.qualifier").alias("qualifier"),
                        F.bitwise_not(F.col("c.rev_ts")).alias("ts"),
                        F.col("c.value").alias("value"),
                        utf8_text(F.col("c.value")).alias("value_text"))


def latest_versions(cells: DataFrame) -> DataFrame:
    """The newest version of every cell (row key, family, qualifier)."""
    latest = cells.groupBy("row_key", "family", "qualifier").agg(
        F.max(F.struct("ts", "value")).alias("c"))
    return latest.select("row_key", "family", "qualifier", F.col("c.ts").alias("ts"),
                         F.col("c.value").alias("value"))


def decode_cells(cells: DataFrame) -> DataFrame:
    """Row key and value bytes as UTF-8 text (null when not valid UTF-8)."""
    return cells.select("row_key", "family", "qualifier", "ts",
                        utf8_text(F.col("row_key")).alias("row_key_text"),
                        utf8_text(F.col("value")).alias("value_text"))


# --- staging and loading -----------------------------------------------------

def sort_by_row_key(cells: DataFrame, partitions: int | None = None) -> DataFrame:
    """Total order by row key (unsigned bytes) across ``partitions`` range
    partitions (by default as many as the session shuffles to), sorted inside each by row key, family, qualifier and newest
    version.  The range is on the row key alone, so a row never straddles
    two partitions."""
    keys = [partitions, "row_key"] if partitions else ["row_key"]
    return (cells.repartitionByRange(*keys)
            .sortWithinPartitions("row_key", "family", "qualifier", F.col("ts").desc()))


def stage_sorted(cells: DataFrame, folder: str, files: int | None = None) -> None:
    """Write cells as ``files`` Parquet files with disjoint, ascending row-key
    ranges, each sorted (see ``sort_by_row_key``), as a bulk loader needs."""
    sort_by_row_key(cells, files).write.mode("errorifexists").parquet(folder)


def read_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Staged cells with ``file_no``: the range index of the file a cell is
    in (file names carry their partition number)."""
    df = spark.read.parquet(folder)
    return df.withColumn("file_no", F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
                         .cast("int"))


FAMILIES_PROPERTY = "cell.families"


def ensure_cell_table(spark: SparkSession, table: str, location: str,
                      families: list[str] | None = None) -> None:
    """Create the cell table if missing, recording its column families as a
    table property (an existing table is left as it is)."""
    def quoted(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    props = ""
    if families:
        props = f" TBLPROPERTIES ('{FAMILIES_PROPERTY}' = {quoted(','.join(families))})"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({CELL_SCHEMA_DDL}) USING parquet "
              f"LOCATION {quoted(location)}{props}")


def table_families(spark: SparkSession, table: str) -> list[str] | None:
    """The families recorded on a cell table, or None when it records none."""
    for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect():
        if row["key"] == FAMILIES_PROPERTY:
            return [f for f in row["value"].split(",") if f]
    return None


def bulk_load(spark: SparkSession, staged_folder: str, table: str) -> None:
    """Append staged cells to the table; reads take the newest version.

    When the table records its families, a cell of any other family fails
    the load (checked inside the write, no extra pass)."""
    staged = spark.read.parquet(staged_folder).select(*CELL_COLUMNS)
    families = table_families(spark, table)
    if families:
        checked = F.when(F.col("family").isin(families), F.col("family")).otherwise(
            F.raise_error(F.concat(F.lit("cell family not in table: "), F.col("family"))))
        staged = staged.withColumn("family", checked.cast("string"))
    staged.write.insertInto(table)
