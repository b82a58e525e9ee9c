"""Writing web pages as WARC archives and reading archives in byte ranges.

Every record is a gzip member of its own, so an archive can be read from any
record on.  A reading task takes a byte range, looks for the gzip magic,
accepts a candidate only if it decodes to a WARC header, and owns the records
that start inside its range, wherever they end.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import stored, table
from tidepool.session import fresh_dir

MAGIC = b"\x1f\x8b\x08"
ARCHIVE_BYTES = 256 << 20   # an archive is closed beyond this size
SPLIT_BYTES = 32 << 20      # byte range of one reading task
MIN_REVISIT_BYTES = 1000    # shorter payloads are always written in full
READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def record_uri(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def record_bytes(page_id: int, url: str, payload: bytes, size: int, sha1: str, refers_to: int | None, date: str) -> bytes:
    """A response record with the payload, or a revisit record that names the
    record holding it and keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_uri(page_id)}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]') or 'about:blank'}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {record_uri(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def with_originals(pages: DataFrame) -> DataFrame:
    """Pages as (page_id, url, payload, size, sha1, refers_to).  Of equal
    payloads of at least MIN_REVISIT_BYTES, the one with the largest page_id
    is written in full and the others refer to it."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    full = pages.select("page_id", "url", payload.alias("payload"))
    full = full.withColumns({"size": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload"), "check": F.xxhash64("payload")})
    same = ["sha1", "check", "size"]
    kept = (full.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy(*same)
            .agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    return full.join(kept, same, "left").select(
        "page_id", "url", "payload", "size", "sha1", F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page below ``folder``, which all executors share,
    and return the archives' (path, bytes).

    A null html counts as an empty payload; a null url is written as
    about:blank; repeated rows are written repeatedly; pages without an id
    are left out.  Archives of task attempts that failed stay behind unlisted."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = file_system(folder)
        path, out, written = "", None, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    path, written = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{base}/{path}", compression=None)
                refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(record_bytes(row.page_id, row.url or "", row.payload, row.size, row.sha1, refers_to, date)) + packer.flush()
                out.write(member)
                written += len(member)
                if written >= ARCHIVE_BYTES:
                    out.close()
                    yield pd.DataFrame({"path": [f"{folder}/{path}"], "bytes": [written]})
                    out = None
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{path}"], "bytes": [written]})

    records = with_originals(pages.where("page_id IS NOT NULL")).withColumn("refers_to", F.col("refers_to").cast("string"))
    return stored(records.mapInPandas(write, "path string, bytes long"), "archives")


class Window:
    """A file read forward in pieces; positions are those of the file."""

    def __init__(self, source, start: int) -> None:
        self.source, self.start, self.data = source, start, b""
        source.seek(start)

    def more(self) -> bool:
        piece = self.source.read(READ_BYTES)
        self.data += piece
        return bool(piece)

    def drop(self, count: int) -> None:
        self.data, self.start = self.data[count:], self.start + count


def read_member(window: Window) -> bytes | None:
    """Decode the gzip member at the window's start and move past it; None,
    without moving, if it isn't a whole member that begins like a WARC record."""
    unpacker, parts, used, head = zlib.decompressobj(31), [], 0, b""
    while not unpacker.eof:
        if used == len(window.data) and not window.more():
            return None
        try:
            part = unpacker.decompress(window.data[used:])
        except zlib.error:
            return None
        used = len(window.data) - len(unpacker.unused_data)
        parts.append(part)
        head = head if len(head) >= 7 else head + part[:7]
        if not head.startswith(b"WARC/1."[:len(head)]):
            return None
    if len(head) < 7:
        return None
    window.drop(used)
    return b"".join(parts)


def records_from(source, start: int, stop: int) -> Iterator[bytes]:
    """Records of an open archive that start in [start, stop)."""
    window = Window(source, start)
    while True:
        while (at := window.data.find(MAGIC)) < 0:
            window.drop(max(0, len(window.data) - len(MAGIC) + 1))
            if window.start >= stop or not window.more():
                return
        window.drop(at)
        if window.start >= stop:
            return
        record = read_member(window)
        if record is None:
            window.drop(1)
        else:
            yield record


def parse_record(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda uri: uri.removeprefix("<urn:page:").removesuffix(">") if uri else None
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    return {"page_id": page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload": payload if fields["WARC-Type"] == "response" else None, "payload_bytes": size,
            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
            "refers_to": page(fields.get("WARC-Refers-To"))}


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of the archives (path, bytes), each read by the task in whose
    byte range it starts.  Revisits have no payload but its digest and size."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                files, path = file_system(row.path)
                rows, held = [], 0
                with files.open_input_file(path) as source:
                    for record in records_from(source, row.start, row.start + split_bytes):
                        rows.append(parse_record(record))
                        held += len(record)
                        if held >= 8 * READ_BYTES:
                            yield pd.DataFrame(rows)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    ranges = archives.select("path", starts.alias("start"))
    # The rows are tiny, so Spark would join them in one task if left to itself.
    found = ranges.repartition(max(1, ranges.count())).mapInPandas(
        read, "page_id string, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to string")
    return found.withColumns({"page_id": F.col("page_id").cast("long"), "refers_to": F.col("refers_to").cast("long")})


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives in the shared folder, read the archives
    back, and list the records found.  Size and digest of a response are those
    of the payload that was read, of a revisit those that its record states."""
    archives = write_archives(table(spark, folder, "pages"), fresh_dir(spark, "warc"))
    return read_archives(archives).select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type", "refers_to")
