"""The single-space word splitter used by every word-count job.

Rule: drop trailing spaces, then split at each single space (U+0020).
Leading or doubled spaces give empty-string words, a line of only spaces gives
no words, an empty line gives one empty word, and a null line gives none.
Tabs and newlines are ordinary characters; case, punctuation and Unicode forms
are kept as they are.  (This matches a JVM ``String.split(" ")``, which drops
trailing empty strings but keeps leading and inner ones.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_words(line: Column) -> Column:
    """Array of words of ``line`` under the single-space rule (null for null)."""
    trimmed = F.rtrim(line)
    return (F.when(line.isNull(), F.lit(None).cast("array<string>"))
            .when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def explode_words(df: DataFrame, line_col: str, keep: list[str] | None = None,
                  with_position: bool = False) -> DataFrame:
    """One row per word occurrence, optionally with its 0-based position."""
    keep = keep or []
    words = split_words(F.col(line_col))
    if with_position:
        return df.select(*keep, F.posexplode(words).alias("pos", "word"))
    return df.select(*keep, F.explode(words).alias("word"))
