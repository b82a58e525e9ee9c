"""Fingerprints of texts by consistent weighted sampling.

A text is a set of words, each with its number of occurrences as weight.  For
each of SAMPLES samples, every word draws a step from a gamma distribution,
rounds the logarithm of its weight down to a grid of such steps with a random
offset, and gets a rank from the grid point and a second gamma draw.  The word of
the lowest rank is the sample.  The draws depend only on the word and the
sample's number, so two texts agree in a sample with a probability equal to
their generalised Jaccard similarity: the sum of the smaller weights of all words
over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import text_or_empty

SAMPLES = 64
DIGITS = 4            # hexadecimal digits of a sample; unlike ones agree once in 65,536
COUNT_BITS = 31       # a word's number of occurrences, below the bits of its hash


def with_counted_words(texts: DataFrame, text: str, name: str) -> DataFrame:
    """``texts`` with the array ``name``: for each distinct word of ``text`` the
    upper bits of its hash, followed by its number of occurrences."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    texts = texts.withColumn("_words", F.sort_array(F.transform(words, lambda word: F.xxhash64(word).bitwiseAND(F.lit(-1 << COUNT_BITS)))))
    # Where a word begins in the sorted array, and the array's end.
    begins = F.filter(F.sequence(F.lit(0), F.size("_words")), lambda i: (i == 0) | ~F.get("_words", i).eqNullSafe(F.get("_words", i - 1)))
    texts = texts.withColumn("_begins", begins)
    counted = F.zip_with(F.slice("_begins", F.lit(1), F.size("_begins") - 1), F.slice("_begins", F.lit(2), F.size("_begins")),
                         lambda begin, end: F.get("_words", begin).bitwiseOR((end - begin).cast("bigint")))
    return texts.withColumn(name, counted).drop("_words", "_begins")


def rank(word: Column, sample: int) -> Column:
    """The rank of a counted word in a sample; equal ranks mean the same word and grid point."""
    dice = F.xxhash64(F.shiftright(word, COUNT_BITS), F.lit(sample))
    uniform = lambda first, bits: (F.shiftrightunsigned(dice, first).bitwiseAND((1 << bits) - 1) + 0.5) / float(1 << bits)
    step = -F.ln(uniform(0, 11) * uniform(11, 11))            # both gamma draws have shape 2
    threshold = F.ln(-F.ln(uniform(22, 14) * uniform(36, 14)))
    offset = uniform(50, 14)
    grid_point = F.floor(F.col("_weight") / step + offset)
    return threshold - step * (grid_point + 1 - offset)


def fingerprint_versions(texts: DataFrame) -> DataFrame:
    """``texts`` (text, edited, others) with fingerprint and edited_fingerprint
    instead of both texts.

    Words that occur equally often in both are ranked once.  Null counts as
    empty; texts without words have a fingerprint of their own.  Each row of the
    input gives one, repeated rows included.  Nothing is shuffled if ``texts`` is
    partitioned by some of its other columns."""
    others = [c for c in texts.columns if c not in ("text", "edited", "fingerprint", "edited_fingerprint")]
    texts = texts.select(*others, text_or_empty("text").alias("text"), text_or_empty("edited").alias("edited"))
    texts = with_counted_words(with_counted_words(texts, "text", "_text"), "edited", "_edited")
    key = [*others, "_version"]
    # The shared words also hold a null, which stands for the row itself.
    words = F.array(F.array_append(F.array_intersect("_text", "_edited"), F.lit(None)), F.array_except("_text", "_edited"), F.array_except("_edited", "_text"))
    words = texts.select(*others, F.xxhash64("text", "edited").alias("_version"), F.posexplode(words).alias("_part", "_words"))
    words = words.select(*key, "_part", F.explode_outer("_words").alias("_word"))
    words = words.withColumn("_weight", F.ln(F.col("_word").bitwiseAND((1 << COUNT_BITS) - 1)))
    parts = words.groupBy(*key, "_part").agg(F.count_if(F.col("_word").isNull()).alias("_rows"), *(F.min(rank(F.col("_word"), i)).alias(f"_{i}") for i in range(SAMPLES)))
    parts = parts.select(*key, "_part", "_rows", F.array(*(f"_{i}" for i in range(SAMPLES))).alias("_lowest"))
    part = lambda number, column: F.max(F.when(F.col("_part") == number, F.col(column)))
    found = parts.groupBy(*key).agg(part(0, "_rows").alias("_rows"), *(part(i, "_lowest").alias(f"_part{i}") for i in range(3)))
    digits = lambda lowest: F.lpad(F.hex(F.hash(lowest).bitwiseAND((1 << 4 * DIGITS) - 1)), DIGITS, "0")
    joined = lambda own: F.array_join(F.zip_with("_part0", own, lambda a, b: digits(F.least(a, b))), "")
    found = found.select(*others, joined("_part1").alias("fingerprint"), joined("_part2").alias("edited_fingerprint"), F.explode(F.sequence(F.lit(1), "_rows")).alias("_row"))
    return found.drop("_row")


def fingerprints(texts: DataFrame) -> DataFrame:
    """``texts`` (text, others) with the fingerprint instead of the text."""
    return fingerprint_versions(texts.withColumn("edited", F.col("text"))).drop("edited_fingerprint")


def likeness(one: Column, other: Column) -> Column:
    """The share of samples in which two fingerprints agree: 1 for equal texts."""
    sample = lambda fingerprint, i: F.substring(fingerprint, i * DIGITS + 1, F.lit(DIGITS))
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: sample(one, i) == sample(other, i))) / SAMPLES
