"""Word counting over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import explode_words, split_words
from tidepool.functions.binary import utf8_text
from tidepool.sources.topics import RECORD_ID


def text_lines(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per distinct record: ``topic, partition, offset, timestamp,
    line`` with the payload decoded as UTF-8 (null when not valid UTF-8)."""
    lines = messages.select(*RECORD_ID, "timestamp", utf8_text(F.col("value")).alias("line"))
    return lines.dropDuplicates(RECORD_ID) if dedupe else lines


def word_counts(lines: DataFrame, keys: list | None = None) -> DataFrame:
    """Occurrences per word (and per extra keys); partial counts are combined
    before the shuffle."""
    keys = keys or []
    words = explode_words(lines, "line", keep=keys)
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words_per(counts: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words per ``key`` (count descending, then word
    in code-point order) with ``pos`` 1..n.  Spark pushes the ``pos <= n``
    limit below the shuffle, so each task forwards at most ``n`` rows per key."""
    w = Window.partitionBy(key).orderBy(F.col("n").desc(), F.col("word").asc())
    return (counts.withColumn("pos", F.row_number().over(w))
            .where(F.col("pos") <= n))


def neighbours(lines: DataFrame) -> DataFrame:
    """``first_word, second_word`` of every two words that stand side by side in
    a line; empty words are left out first."""
    words = lines.select(F.filter(split_words(F.col("line")), lambda word: word != "").alias("words"))
    before, after = F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words"))
    pairs = F.when(F.size("words") > 1, F.zip_with(before, after, lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word"))))
    # Plain inline would have the pairs built twice, once to leave out lines without any.
    return words.select(F.inline_outer(pairs)).where("first_word IS NOT NULL")


def collocations(pairs: DataFrame, least: int = 5, least_score: float = 10.83) -> DataFrame:
    """Pairs that occur ``least`` times or more and more often than chance would
    have it, with their number and log-likelihood ratio; its default limit leaves
    one in a thousand pairs of unrelated words.

    Pairs are counted before anything else, so that a frequent word is a number
    of rows as large as the vocabulary at most.  The counts are checkpointed, as
    they are added up by each word and in total."""
    counts = pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    first = counts.groupBy("first_word").agg(F.sum("n").alias("f"))
    second = counts.groupBy("second_word").agg(F.sum("n").alias("s"))
    found = counts.where(F.col("n") >= least).join(first, "first_word").join(second, "second_word")
    n, f, s, all_ = F.col("n"), F.col("f").cast("double"), F.col("s").cast("double"), F.lit(float(total))
    cells = [(n, f * s), (f - n, f * (all_ - s)), (s - n, (all_ - f) * s), (all_ - f - s + n, (all_ - f) * (all_ - s))]
    terms = [F.when(seen > 0, seen * F.ln(seen * all_ / expected)).otherwise(0.0) for seen, expected in cells]
    found = found.withColumn("score", 2 * (terms[0] + terms[1] + terms[2] + terms[3]))
    return found.where((n * all_ > f * s) & (F.col("score") >= least_score)).select("first_word", "second_word", "n", "score")
