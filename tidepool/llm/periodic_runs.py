"""Finding and collapsing passages that repeat the same words over and over.

A run is a stretch of words with a smallest period: words that far apart are
equal.  Runs come from an enhanced suffix array.  The last square of a run (two
copies of its period) ends where the next word breaks the period, so its two
copies begin suffixes that share exactly one period of words: they lie in
different children of the LCP interval of that depth.  For each interval, the
suffixes of the smaller child look up whether the suffix one period before or
after lies in the other child.  Squares found this way are rotated to the left
as far as they go, which gives the whole run.  Intervals are spans of the suffix
array; no tree is built.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tidepool.llm.common import parts, with_column

LEAST_WORDS = 24    # of a run
LEAST_PERIODS = 3   # in a run
RUN = ("start", "length", "period")
FOUND = StructType([StructField("runs", ArrayType(StructType([StructField(name, LongType()) for name in RUN]))), StructField("collapsed", StringType())])


def may_hold_runs(words: list[bytes]) -> bool:
    """False for most texts without runs: the words that a run begins with, all
    but one period of its least length, come again one period later."""
    size = LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS
    if len(words) < LEAST_WORDS:
        return False
    mixed, width = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), 1
    while width < size:
        step = min(width, size - width)
        first = mixed[:-step] * np.uint64(0x9E3779B97F4A7C15)
        mixed = (first ^ first >> np.uint64(29)) + mixed[step:]
        width += step
    mixed = np.sort(mixed)
    return bool((mixed[1:] == mixed[:-1]).any())


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the suffixes in order, the place of each suffix, and how many
    words the suffix at each place shares with the one before it."""
    count, width = len(words), 1
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    while ranks[-1].max() < count - 1:
        pairs = ranks[-1].astype(np.int64) * (count + 1)
        pairs[:-width] += ranks[-1][width:] + 1
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
        width *= 2
    order = np.argsort(ranks[-1])
    shared, one, other = np.zeros(count, np.int64), order[:-1].copy(), order[1:].copy()
    for level in reversed(range(len(ranks))):
        inside = np.flatnonzero(np.maximum(one, other) + (1 << level) <= count)
        same = inside[ranks[level][one[inside]] == ranks[level][other[inside]]]
        for at in (one, other):
            at[same] += 1 << level
        shared[same + 1] += 1 << level
    return order, ranks[-1], shared


def intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place whose suffix shares words with the one before it: where the
    child before it begins, the place itself, and where the interval ends."""
    begins, ends, open_ = np.zeros(len(shared), np.int64), np.full(len(shared), len(shared)), [(0, 0)]
    for place, depth in enumerate(shared.tolist()[1:], 1):
        while open_[-1][1] > depth:
            ends[open_.pop()[0]] = place
        begins[place] = open_[-1][0]
        open_.append((place, depth))
    middles = np.flatnonzero(shared)
    return begins[middles], middles, ends[middles]


def last_squares(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of the squares after which the next word breaks the period."""
    order, place, shared = suffix_array(words)
    begins, middles, ends = intervals(shared)
    left = middles - begins <= ends - middles  # is the smaller child
    low, size = np.where(left, begins, middles), np.where(left, middles - begins, ends - middles)
    owner = np.repeat(np.arange(len(middles)), size)
    starts = order[np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + low[owner]]
    other_low, other_high = np.where(left, middles, begins)[owner], np.where(left, ends, middles)[owner]
    period = shared[middles][owner]
    found = []
    for partner in (starts + period, starts - period):
        inside = np.flatnonzero((partner >= 0) & (partner < len(words)))
        at = place[partner[inside]]
        inside = inside[(at >= other_low[inside]) & (at < other_high[inside])]
        found.append((np.minimum(starts, partner)[inside], period[inside]))
    return tuple(np.concatenate(column) for column in zip(*found))


def rotated(words: np.ndarray, start: int, period: int) -> int:
    """Where the run of the square at ``start`` begins."""
    width = 64
    while start:
        low = max(0, start - width)
        other = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(other):
            return low + int(other[-1]) + 1
        start, width = low, width * 2
    return 0


def runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and then period."""
    if not may_hold_runs(words):
        return []
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    starts, periods = last_squares(ids)
    # A run holds more than a square, so its last one can be rotated.
    longer = (starts > 0) & (ids[starts - 1] == ids[starts - 1 + periods])
    ending: dict[int, list[tuple[int, int]]] = {}
    for period, start in sorted(zip(periods[longer].tolist(), starts[longer].tolist())):
        known = ending.setdefault(start + 2 * period, [])
        if all(start < first for first, _ in known):  # else it repeats the shorter period of a known run
            known.append((rotated(ids, start, period), period))
    return sorted((start, end - start, period) for end, known in ending.items() for start, period in known
                  if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period))


def collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats."""
    if found:
        kept = np.ones(len(words), bool)
        for start, length, period in found:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def with_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``runs``, an array of (start, length, period) in words
    by start and period, and ``collapsed``, the text with one period left of each.

    Words are what stands between ASCII white space; case counts.  Runs have
    LEAST_WORDS words and LEAST_PERIODS periods or more and may overlap.  Null
    texts have no words.  Every row is kept, and so are other columns, except
    those named like a result."""
    def convert(texts: pa.Array) -> pa.Array:
        rows = []
        for some in parts(texts):
            for text in some:
                words = (text or "").encode().split()
                found = runs(words)
                rows.append({"runs": [dict(zip(RUN, run)) for run in found], "collapsed": collapsed(words, found).decode()})
        kind = pa.struct([("runs", pa.list_(pa.struct([(name, pa.int64()) for name in RUN]))), ("collapsed", pa.string())])
        return pa.array(rows, kind)

    found = with_column(documents.drop(*FOUND.names), "text", "_found", FOUND, convert)
    return found.select(*(c for c in found.columns if c != "_found"), "_found.*")


def strongest(runs: Column) -> Column:
    """The run with the most periods, exactly compared; of equal ones the first, then that of the smaller period."""
    def order(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.signum(F.when(more != 0, more).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])).cast("int")
    return F.get(F.array_sort(runs, order), 0)
