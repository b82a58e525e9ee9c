import gzip
import hashlib
import io
import random

from pyspark.sql import functions as F

from tidepool.llm import warc


def expected(rows):
    size = lambda html: len((html or "").encode())
    largest = {}
    for page_id, _, html in rows:
        largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    found = []
    for page_id, _, html in rows:
        kept = largest[html or ""]
        revisit = size(html) >= 1000 and kept != page_id
        found.append((page_id, size(html), hashlib.sha1((html or "").encode()).hexdigest(), "revisit" if revisit else "response", kept if revisit else None))
    return sorted(found, key=str)


def test_pages_survive_the_archives(spark, tmp_path):
    long, other = "é<p>text</p>" * 100, "x" * 1000
    rows = [(1, "http://a.example/?q=1\r\nX: y", long), (2, None, long), (3, "http://b.example", long), (4, "u", other), (5, "u", None), (6, "u", ""),
            (7, "u", "short"), (8, "u", "short"), (2**60, "u", other), (-9, "ü", "WARC/1.1\r\n\r\n"), (10, "u", long * 2000)]
    rows += [(7, "u", "short")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = warc.archive_pages(spark, str(tmp_path))
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows)


def test_ranges_are_read_by_many_tasks(spark):
    rows = [(i, "u", random.Random(i).randbytes(2000).hex()) for i in range(60)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), warc.fresh_dir(spark, "warc-test"))
    found = warc.read_archives(archives, split_bytes=20_000).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.page_id for r in found) == list(range(60))
    assert len({r.task for r in found}) >= 4


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archive_pages(spark, str(tmp_path)).count() == 0


def test_every_record_belongs_to_one_range():
    dice = random.Random(1)
    # Made-up payloads: random bytes, some with the gzip magic or a whole gzip member that is no record.
    payloads = [dice.randbytes(dice.randrange(3000)) + dice.choice([b"", warc.MAGIC, gzip.compress(b"not a record")]) for _ in range(60)]
    records = [warc.record_bytes(i, "u", p, len(p), hashlib.sha1(p).hexdigest(), None, "2026-01-01T00:00:00Z") for i, p in enumerate(payloads)]
    archive = b"".join(map(gzip.compress, records))
    for step in (97, 5000, len(archive)):
        found = [r for start in range(0, len(archive), step) for r in warc.records_from(io.BytesIO(archive), start, start + step)]
        assert found == records
    assert warc.parse_record(records[5])["payload"] == payloads[5]
