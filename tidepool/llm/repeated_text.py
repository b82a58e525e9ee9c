"""Removing every string of a given length that the corpus holds more than once.

The starts of such strings are found like equal suffixes in a suffix array
that is sorted by bucket-pointer refinement: positions are put in buckets by
a first few bytes, and buckets are refined by the bucket identifiers of later
offsets, each refinement reusing the last.  An identifier is a hash of the
bytes it stands for, so that all tasks give equal strings the same one and
only buckets with several members have to meet.

Not every position takes part at first.  All strings of that length around the
same minimum ("anchor") form a segment, and equal strings have equal anchors.
A segment whose anchor's bucket has no other member holds nothing repeated; one
that is repeated as a whole is settled; only what lies between is refined to
single positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.common import ROWS, likely_among, releasing_memory, stored, table

LENGTH = 400          # bytes of a string that may not occur twice
SLICE = 1 << 20       # bytes of a text that are looked at together
STARTS = 1 << 20      # strings that a task holds together
ONE, OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
NAME = ["doc_id", "version"]


def refined(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of longer strings from those of two parts."""
    ids = first * ONE
    ids ^= ids >> np.uint64(29)
    ids += later
    ids *= OTHER
    ids ^= ids >> np.uint64(32)
    return ids


def bucket_size(length: int) -> int:
    """Bytes of an anchor's bucket: a power of two above half the length."""
    return 1 << (length // 2).bit_length()


def identifiers(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the bucket and of the ``length`` bytes from each position on."""
    ids, size = np.frombuffer(data, np.uint8).astype(np.uint64), 1
    while size < bucket_size(length):
        ids = refined(ids[:-size], ids[size:])
        size *= 2
    return ids, refined(ids[:len(data) - length + 1], ids[length - size:])


def anchors(ids: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes, where its least bucket begins (the first, if several are equal)."""
    width = length - bucket_size(length) + 1
    count = len(ids) - width + 1
    placed = np.full(-(-len(ids) // width) * width, 2**64 - 1, np.uint64)
    placed[:len(ids)] = ids >> np.uint64(32) << np.uint64(32) | np.arange(len(ids), dtype=np.uint64)
    rows = placed.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:count], ahead[width - 1:width - 1 + count]) & np.uint64(2**32 - 1)).astype(np.int64)


def segments(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket, identifier of the whole segment, first start and number of starts."""
    for begin in range(0, len(data) - length + 1, SLICE):
        buckets, strings = identifiers(data[begin:begin + SLICE + length - 1], length)
        anchor = anchors(buckets, length)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        count = np.diff(np.append(first, len(anchor)))
        whole = refined(refined(strings[first], strings[first + count - 1]), count.astype(np.uint64))
        yield buckets[anchor[first]], whole, first + begin, count


def candidates(batch: pd.DataFrame, rows: list[tuple]) -> pd.DataFrame:
    """Rows (row of the batch, bucket, id, start, count) as a table in which
    strings that the batch itself repeats are settled: the first one stays as a
    candidate with ``copies``, and all of them are known to be repeated."""
    if not rows:
        return pd.DataFrame({name: pd.Series(dtype="int64") for name in (*NAME, "bucket", "id", "start", "count", "copies", "open")})
    owner, bucket, ids, start, count, open_ = (np.concatenate([row[i] for row in rows]) for i in range(6))
    _, first, group, copies = np.unique(ids, return_index=True, return_inverse=True, return_counts=True)
    known = np.flatnonzero(copies[group] > 1)
    joined = (np.diff(owner[known]) == 0) & (start[known][1:] == start[known][:-1] + count[known][:-1])
    begins = np.flatnonzero(np.concatenate([[True], ~joined])) if len(known) else known
    ends = np.append(begins[1:], len(known)) - 1 if len(known) else known
    merged = start[known[ends]] + count[known[ends]] - start[known[begins]]
    own = refined(refined(owner[known[begins]].astype(np.uint64), start[known[begins]].astype(np.uint64)), ids[known[begins]])
    owner = np.concatenate([owner[first], owner[known[begins]]])
    return pd.DataFrame({
        **{name: batch[name].to_numpy()[owner] for name in NAME},
        "bucket": np.concatenate([bucket[first], own]).view(np.int64), "id": np.concatenate([ids[first], own]).view(np.int64),
        "start": np.concatenate([start[first], start[known[begins]]]), "count": np.concatenate([count[first], merged]),
        "copies": np.concatenate([copies, np.full(len(begins), 2)]), "open": np.concatenate([open_[first], np.ones(len(begins), np.int64)])})


CANDIDATES = "doc_id long, version int, bucket long, id long, start long, count long, copies long, open long"


def repeated_segments(documents: DataFrame, length: int) -> DataFrame:
    """(doc_id, version, start, count, repeated, open): starts of strings known
    to be repeated, and segments that still have to be looked at."""

    @releasing_memory
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield candidates(batch, [(np.full(len(found[0]), row), *found, np.ones(len(found[0]), np.int64))
                                     for row, data in enumerate(batch["data"]) for found in segments(data, length)])

    bucket = Window.partitionBy("bucket").orderBy("id")
    before, after = F.lag("id").over(bucket), F.lead("id").over(bucket)
    found = documents.where(F.length("data") >= length).mapInPandas(find, CANDIDATES).withColumns({"before": before, "after": after})
    repeated = (F.col("copies") > 1) | F.coalesce(F.col("before") == F.col("id"), F.lit(False)) | F.coalesce(F.col("after") == F.col("id"), F.lit(False))
    other = F.coalesce(F.col("before") != F.col("id"), F.lit(False)) | F.coalesce(F.col("after") != F.col("id"), F.lit(False))
    return found.select(*NAME, "start", "count", repeated.alias("repeated"), other.alias("open")).where("repeated OR open")


def repeated_positions(documents: DataFrame, segments_: DataFrame, length: int) -> DataFrame:
    """(doc_id, version, start, count) of repeated strings in the open segments.
    One of each repeated segment stands for the others."""

    @releasing_memory
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, held = [], 0
            for row, (data, *parts) in enumerate(zip(batch["data"], batch["starts"], batch["counts"], batch["repeated"])):
                for start, count, repeated in zip(*parts):
                    buckets, strings = identifiers(data[start:start + count + length - 1], length)
                    size = len(strings)
                    rows.append((np.full(size, row), buckets[:size] ^ buckets[length - bucket_size(length):], strings, start + np.arange(size), np.ones(size, np.int64),
                                 np.full(size, not repeated, np.int64)))
                    held += size
                    if held >= STARTS:
                        yield candidates(batch, rows)
                        rows, held = [], 0
            yield candidates(batch, rows)

    parts = segments_.where("open").groupBy(*NAME).agg(F.collect_list(F.struct("start", "count", "repeated")).alias("parts"))
    parts = parts.select(*NAME, *(F.col(f"parts.{old}").alias(new) for old, new in (("start", "starts"), ("count", "counts"), ("repeated", "repeated"))))
    same = Window.partitionBy("id", "bucket").orderBy("doc_id")
    near = documents.where(likely_among(segments_.where("open").select("doc_id"), F.col("doc_id")))
    found = near.join(parts, NAME).mapInPandas(find, CANDIDATES).withColumns({"before": F.lag("id").over(same), "after": F.lead("id").over(same)})
    return found.where("open = 1 AND (copies > 1 OR before IS NOT NULL OR after IS NOT NULL)").select(*NAME, "start", "count")


def without(data: bytes, starts: list[int], counts: list[int], length: int, words: int) -> tuple[bytes, str | None, int, int]:
    """The bytes that no repeated string covers, these as text without characters
    that a cut splits, and how many bytes and runs are gone.  Runs of less than LENGTH bytes stay if they have fewer than ``words`` words."""
    runs: list[list[int]] = []
    for start, count in sorted(zip(starts, counts)):
        stop = start + count + length - 1
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], stop)
        else:
            runs.append([start, stop])
    runs = [(start, stop) for start, stop in runs if stop - start >= LENGTH or len(data[start:stop].split()) >= words]
    kept = [data[end:start] for (_, end), (start, _) in zip([(0, 0), *runs], [*runs, (len(data), 0)])]
    return b"".join(kept), "".join(part.decode(errors="ignore") for part in kept) if runs else None, sum(stop - start for start, stop in runs), len(runs)


def remove_repeated(documents: DataFrame, length: int = LENGTH, words: int = 0) -> DataFrame:
    """``documents`` with ``kept`` (binary), ``remaining`` (the same as text),
    n_bytes, n_removed and n_spans.

    Works on the UTF-8 bytes of ``text``; null counts as empty.  Strings are
    judged on the input: of repeated ones none stays, repeated rows included.
    They have ``length`` bytes or more; runs of them that are shorter than
    LENGTH are only removed if they have at least so many ``words``.
    Columns of ``documents`` named like a result are replaced."""
    results = ["kept", "remaining", "n_bytes", "n_removed", "n_spans"]
    documents = documents.drop(*results)
    name = [F.coalesce(F.col("doc_id"), F.lit(0)).cast("long").alias("doc_id"), F.hash("text").alias("version")]
    texts = documents.select(*name, F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"))
    found = stored(repeated_segments(texts, length), "segments")
    ranges = found.where("repeated").select(*NAME, "start", "count").union(repeated_positions(texts, found, length))
    ranges = ranges.groupBy(*NAME).agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))

    @F.pandas_udf("kept binary, remaining string, n_removed long, n_spans long")
    @releasing_memory
    def clean(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts_, starts, counts in ((column[at:at + ROWS] for column in batch) for batch in columns for at in range(0, len(batch[0]), ROWS)):
            yield pd.DataFrame([(data, None, 0, 0) if at is None else without(data, at.tolist(), sizes.tolist(), length, words) for data, at, sizes in zip(texts_, starts, counts)],
                               columns=["kept", "remaining", "n_removed", "n_spans"])

    rest = documents.select(*(F.col(c).alias(f"_{c}") for c in documents.columns), *name, F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"))
    rest = rest.join(ranges, NAME, "left").withColumn("clean", clean("data", "starts", "counts"))
    return rest.select(*(F.col(f"_{c}").alias(c) for c in documents.columns), F.length("data").cast("long").alias("n_bytes"), "clean.*").withColumn(
        "remaining", F.coalesce("remaining", F.col("text")))


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, also as a digest, and how much is gone."""
    found = remove_repeated(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.col("remaining").alias("text"))
