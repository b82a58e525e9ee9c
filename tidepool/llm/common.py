"""Reading tables and cutting lineage, shared by the operators of this package."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tidepool.session import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps
    neither recompute it nor depend on the executors that made it."""
    path = f"{fresh_dir(df.sparkSession, label)}/data"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text"):
    return F.coalesce(F.col(column), F.lit(""))


#: Bits of a filter, whatever the number of ids in it; 8 MB.
FILTER_BITS = 1 << 26


def likely_among(ids: DataFrame, column: Column) -> Column:
    """True for every value of ``column`` that ``ids`` (one column) holds, and
    for few others while ids are far fewer than FILTER_BITS.

    Keeps rows that a following join would drop anyway from being shuffled."""
    places = lambda value: [F.pmod(F.xxhash64(value, F.lit(seed)), F.lit(FILTER_BITS)).cast("int") for seed in (1, 2)]
    place = ids.select(F.explode(F.array(*places(F.col(ids.columns[0])))).alias("place"))
    words = place.groupBy(F.shiftright("place", 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, place & 31)")).alias("bits")).toArrow().to_pandas()
    held = np.zeros(FILTER_BITS >> 5, np.uint32)
    held[words["word"]] = words["bits"]

    @F.pandas_udf("boolean")
    def among(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series(np.logical_and(*((held[place >> 5] >> (place & 31).astype(np.uint32)) & 1 for place in (one.to_numpy(), other.to_numpy()))))

    return among(*places(column))


def among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose doc_id is one of ``ids`` (doc_id), without shuffling them:
    of those that are likely among them, the few others are looked up first."""
    likely = rows.where(F.col("doc_id").isNotNull() & likely_among(ids, F.col("doc_id")))
    others = stored(likely.select("doc_id").distinct().join(ids, "doc_id", "left_anti"), "unlisted")
    return likely.join(others, "doc_id", "left_anti")


def releasing_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, giving its memory back to the system at its end, since Python
    workers live on and would keep it from those of later stages."""

    @functools.wraps(task)
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
        if trim:
            trim(0)

    return run


#: Documents that a task converts together, which bounds its memory.
ROWS = 256


def parts(values: pa.Array) -> Iterator[list]:
    """The values as Python objects, a few at a time."""
    for start in range(0, len(values), ROWS):
        yield values.slice(start, ROWS).to_pylist()


def with_column(documents: DataFrame, source: str, name: str, kind: DataType, convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``documents`` with the column ``name`` made from ``source``, a few rows at a time."""
    documents = documents.drop(name)

    @releasing_memory
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, convert(part.column(source))], names=[*part.schema.names, name])

    return documents.mapInArrow(add, StructType([*documents.schema, StructField(name, kind)]))


def positions(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``position``, their place from 0 on within the group in the
    given order, and ``members``, the group's size.  Group columns hold no nulls.

    Rows are sorted over all tasks, so that no group has to fit one; only the
    number of a group's rows in each task is then added up."""
    ordered = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order).withColumn("_row", F.monotonically_increasing_id())
    ordered = stored(ordered, "ordered").withColumn("_task", F.shiftright("_row", 33))
    counts = ordered.groupBy(*group, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    group_ = Window.partitionBy(*group)
    so_far = F.sum("_rows").over(group_.orderBy("_task")) - F.col("_rows")
    counts = counts.select(*group, "_task", (so_far - F.col("_first")).alias("_shift"), F.sum("_rows").over(group_).alias("members"))
    return ordered.join(counts, [*group, "_task"]).withColumn("position", F.col("_row") + F.col("_shift")).drop("_row", "_task", "_shift")
