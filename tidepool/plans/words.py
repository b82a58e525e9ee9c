"""Word-count jobs over the text topic (``text_lines``) of the message log.

Lines are the distinct records of the topic, decoded as UTF-8; words follow
the single-space rule of :mod:`tidepool.functions.text`.  A "batch" is a
2-second slice of append time, so per-batch results are reproducible from the
log alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import explode_words
from tidepool.operators.clicks import batch_start
from tidepool.operators.sketches import frequent_items
from tidepool.operators.words import text_lines, top_words_per, word_counts
from tidepool.sources.topics import parse_topic_list, read_topics

TEXT_TOPIC = "text_lines"

# --- relational definitions (DuckDB) -----------------------------------------
# DuckDB's string_split matches Spark's split with a literal separator; the
# rtrim / empty-line cases are spelled out.

TEXT_LINES_SQL = """
SELECT "partition", "offset", "timestamp", try(decode(value)) AS line
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages
      WHERE topic = 'text_lines')
"""

WORDS_SQL = f"""
SELECT "partition", "offset", "timestamp", w.pos - 1 AS pos, w.word
FROM (SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END AS words
      FROM ({TEXT_LINES_SQL}) WHERE line IS NOT NULL) l,
     LATERAL (SELECT unnest(generate_series(1, len(words))) AS pos,
                     unnest(words) AS word) w
"""

# One row per word occurrence with its 0-based position.
TOKENIZE_LINES_SQL = f"""SELECT "partition", "offset", pos::INTEGER AS pos, word FROM ({WORDS_SQL})"""

# Occurrences per word over all lines.
RUNNING_WORD_COUNTS_SQL = f"""SELECT word, count(*)::BIGINT AS n FROM ({WORDS_SQL}) GROUP BY word"""

# Occurrences per word within each 2-second slice of append time.
BATCH_WORD_COUNTS_SQL = f"""
SELECT make_timestamp(CAST(floor(epoch_ms("timestamp") / 2000) * 2000000 AS BIGINT)) AS batch_start, word,
       count(*)::BIGINT AS n
FROM ({WORDS_SQL}) GROUP BY 1, 2
"""

# The ten most frequent words of each 2-second slice.
BATCH_TOP_WORDS_SQL = f"""
SELECT batch_start, pos::INTEGER AS pos, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, word) AS pos
  FROM ({BATCH_WORD_COUNTS_SQL})) WHERE pos <= 10
"""


# --- jobs --------------------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str, topics=TEXT_TOPIC) -> DataFrame:
    return text_lines(read_topics(spark, data_dir, parse_topic_list(topics)))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence: partition, offset, 0-based pos, word."""
    lines = _lines(spark, data_dir)
    return explode_words(lines, "line", keep=["partition", "offset"], with_position=True)


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over the whole topic (bounded read)."""
    return word_counts(_lines(spark, data_dir))


def batch_word_counts(spark: SparkSession, data_dir: str, topics: str = TEXT_TOPIC,
                      seconds: int = 2) -> DataFrame:
    """Word counts within each ``seconds`` slice of append time, with no
    state carried between slices."""
    lines = _lines(spark, data_dir, topics).withColumn(
        "batch_start", batch_start("timestamp", seconds))
    return word_counts(lines, ["batch_start"]).select("batch_start", "word", "n")


def batch_top_words(spark: SparkSession, data_dir: str, n: int = 10,
                    seconds: int = 2) -> DataFrame:
    """The ``n`` most frequent words of each slice, ``pos`` 1..n."""
    counts = batch_word_counts(spark, data_dir, seconds=seconds)
    return top_words_per(counts, "batch_start", n).select("batch_start", "pos", "word", "n")


def approx_top_words(spark: SparkSession, data_dir: str, support: float = 0.001,
                     error: float = 0.0001) -> DataFrame:
    """Words with at least ``support`` of all occurrences, counted
    approximately by a frequent-items sketch.

    Every word at or above ``support * N`` is returned, none below
    ``(support - error) * N``, and ``n_est`` is at most ``error * N`` above
    the exact count.
    """
    words = explode_words(_lines(spark, data_dir), "line")
    found = frequent_items(words, "word", support, error)
    return found.select(F.col("item").alias("word"), F.col("n_est").cast("bigint"))
