"""Application event-log folders as line tables ``log_path, line``.

Spark writes one JSON listener event per line; compressed logs (for
example ``.zstd``) are decompressed by the Hadoop codecs when read as text.
Logs that are still being written are followed by :class:`GrowingLogs`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

BLOCK = 1 << 20           # bytes read at a time
PART_BYTES = 64 * BLOCK   # most new bytes of a file that one task reads


def read_event_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every log under ``folder`` with the path of its file."""
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    return lines.select(F.col("_metadata.file_path").alias("log_path"), F.col("value").alias("line"))


@dataclass
class Span(InputPartition):
    """New bytes of a file, from ``start`` up to ``end``."""
    path: str
    start: int
    end: int


def line_start(file, at: int) -> int:
    """Where the line that holds the byte before ``at`` begins: after the last
    newline before ``at``."""
    while at > 0:
        begin = max(0, at - BLOCK)
        file.seek(begin)
        found = file.read(at - begin).rfind(b"\n")
        if found >= 0:
            return begin + found + 1
        at = begin
    return 0


def lines_ending_in(file, start: int, end: int) -> Iterator[bytes]:
    """Lines whose newline lies in the span, whole even if they begin before it."""
    at = line_start(file, start)
    file.seek(at)
    pieces = []
    while at < end and (block := file.read(min(BLOCK, end - at))):
        at += len(block)
        first, *others = block.split(b"\n")
        pieces.append(first)
        for piece in others:
            yield b"".join(pieces)
            pieces = [piece]


class GrowingLogsReader(DataSourceStreamReader):
    """The offset is the size of every file.  A line belongs to the span that
    holds its newline, so one that is half written waits for its end."""

    def __init__(self, folder: str):
        self.folder = folder

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        store, root = fs.FileSystem.from_uri(self.folder)
        files = store.get_file_info(fs.FileSelector(root, recursive=True))
        return {f.path: f.size for f in files if f.type == fs.FileType.File and not f.base_name.startswith((".", "_"))}

    def partitions(self, start: dict, end: dict) -> list[Span]:
        return [Span(path, at, min(at + PART_BYTES, size)) for path, size in end.items() for at in range(start.get(path, 0), size, PART_BYTES)]

    def read(self, partition: Span) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(self.folder)
        with store.open_input_file(partition.path) as file:
            for line in lines_ending_in(file, partition.start, partition.end):
                yield partition.path, line.decode("utf-8", "replace")


class GrowingLogs(DataSource):
    """Streaming source ``growing_logs``: each line of the files under ``path``
    once, also those appended after a file was first read."""

    @classmethod
    def name(cls) -> str:
        return "growing_logs"

    def schema(self) -> str:
        return "log_path string, line string"

    def streamReader(self, schema) -> GrowingLogsReader:
        return GrowingLogsReader(self.options["path"])


def follow_event_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of uncompressed logs under ``folder`` (an absolute path or URI of
    a store that pyarrow reads) as a stream; files may appear and grow."""
    spark.dataSource.register(GrowingLogs)
    return spark.readStream.format("growing_logs").load(folder)
