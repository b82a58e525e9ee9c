"""Rule-based document filtering with controlled false rejections.

Each rule rejects documents in which one measure is above a cutoff.  The
cutoffs are chosen for every language from labelled documents: walking from
lenient to strict, an exact binomial test must show that the rule rejects at
most a given share of good documents; the walk ends at the first cutoff that
fails, and the error level is divided among all rules and languages, so that
all chosen cutoffs hold together.  Among the proven cutoffs, the one that
separates bad from good documents best is taken.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidepool.llm.common import stored, table, with_column

WHITE_SPACE, SYMBOLS, CAPITALS = " \t\n\v\f\r", "#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5
MAX_LOSS = 0.005   # share of good documents of a language that a rule may reject
ERROR = 0.05       # probability that any chosen cutoff exceeds that share
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
#: What each rule looks at, as a share of 0 to 1 in steps of a hundredth.
RULES = {"symbols": ("n_symbols", "word_chars"), "capitals": ("n_capitals", "word_chars"),
         "repeats": ("n_repeat_words", "n_words"), "lines": ("n_dup_lines", "n_words")}
STEPS = 100


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside any run of ``window`` words that the text has twice or more."""
    if len(words) < window + 1:
        return 0
    runs = np.fromiter(map(hash, zip(*(words[i:] for i in range(window)))), np.int64, len(words) - window + 1)
    order = np.argsort(runs, kind="stable")
    equal = runs[order[1:]] == runs[order[:-1]]
    if not equal.any():
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(order[1:][equal], order[:-1][equal])
    covered[starts] += 1
    covered[starts + window] -= 1
    return int((np.cumsum(covered) > 0).sum())


def measured(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(data) - len(data.translate(None, CAPITALS)))


def measures(texts: pa.Array) -> pa.Array:
    found = np.array([measured(text or "") for text in texts.to_pylist()], np.int64)
    return pa.StructArray.from_arrays([pa.array(column) for column in found.T], names=list(MEASURES))


def at_most(share: float, rejected: int, seen: int) -> float:
    """Probability of so few rejections if the true share were ``share``: the exact binomial p-value."""
    term = seen * math.log1p(-share)
    total = math.exp(term)
    for k in range(1, rejected + 1):
        term += math.log((seen - k + 1) / k) + math.log(share) - math.log1p(-share)
        total += math.exp(term)
    return min(total, 1.0)


def choose_cutoff(good: np.ndarray, bad: np.ndarray, max_loss: float, level: float) -> int | None:
    """The cutoff (reject above it) for counts of documents at each step, or None if no rejection is safe."""
    best, gain = None, 0.0
    for cutoff in range(STEPS - 1, -1, -1):
        lost, caught = good[cutoff + 1:].sum(), bad[cutoff + 1:].sum()
        if lost > max_loss * good.sum() or at_most(max_loss, int(lost), int(good.sum())) > level:
            break
        if bad.sum() and caught / bad.sum() - lost / good.sum() > gain + 1e-12:
            best, gain = cutoff, caught / bad.sum() - lost / good.sum()
    return best


def step(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.least(F.coalesce(F.floor(F.try_divide(F.col(part) * STEPS, F.col(whole))), F.lit(0)), F.lit(STEPS)).cast("int")


def with_measures(documents: DataFrame) -> DataFrame:
    kind = StructType([StructField(name, LongType()) for name in MEASURES])
    return with_column(documents, "text", "_measures", kind, measures).select("*", "_measures.*").drop("_measures")


def cutoffs(documents: DataFrame, labels: DataFrame, max_loss: float, error: float) -> DataFrame:
    """(stratum, one column for each rule): the chosen cutoffs, null where none is safe."""
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    seen = with_measures(documents.select("doc_id", "text", stratum())).select("doc_id", "stratum", *(step(rule).alias(rule) for rule in RULES))
    held = seen.join(labels, "doc_id").select("stratum", "quality", F.explode(F.create_map(*(x for r in RULES for x in (F.lit(r), F.col(r))))).alias("rule", "step"))
    counts = held.groupBy("stratum", "rule", "step").agg(F.count_if(F.col("quality") > 0).alias("good"), F.count_if(F.col("quality") <= 0).alias("bad"))
    strata = max(1, documents.select(stratum()).distinct().count())

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        good, bad = np.zeros(STEPS + 1), np.zeros(STEPS + 1)
        good[rows["step"]], bad[rows["step"]] = rows["good"], rows["bad"]
        return pd.DataFrame({"stratum": [key[0]], "rule": [key[1]], "cutoff": pd.array([choose_cutoff(good, bad, max_loss, error / (strata * len(RULES)))], dtype="Int32")})

    chosen = counts.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff int")
    return chosen.groupBy("stratum").agg(*(F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"_{rule}") for rule in RULES))


def stratum() -> Column:
    return F.coalesce(F.col("lang"), F.lit("")).alias("stratum")


def judge(documents: DataFrame, labels: DataFrame, max_loss: float = MAX_LOSS, error: float = ERROR) -> DataFrame:
    """``documents`` (doc_id, text, lang and any others) with their measures, ``base_failed`` and ``kept``.

    Documents of fewer than 10 words, or with over a fifth of their words in
    repeated runs, fail always; null texts have no words.  ``labels`` (doc_id,
    quality: good if above 0) need not cover all documents; of contradicting
    labels the worst counts, and a language without enough labelled documents
    has no further rules.  Columns of ``documents`` named like a result are replaced."""
    names = [*MEASURES, "base_failed", "kept", "stratum", *(f"_{rule}" for rule in RULES)]
    documents = documents.drop(*names)
    # Stored, a few rows are known to be few, and the texts that they join stay where they are.
    chosen = stored(cutoffs(documents, labels, max_loss, error), "cutoffs")
    found = with_measures(documents.withColumn("stratum", stratum())).join(chosen, "stratum", "left")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    above = [F.coalesce(step(rule) > F.col(f"_{rule}"), F.lit(False)) for rule in RULES]
    rejected = above[0]
    for one in above[1:]:
        rejected = rejected | one
    found = found.withColumn("base_failed", failed).withColumn("kept", ~failed & ~rejected)
    return found.drop("stratum", *(f"_{rule}" for rule in RULES))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    found = judge(table(spark, folder, "documents").select("doc_id", "text", "lang"), table(spark, folder, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_capitals")
