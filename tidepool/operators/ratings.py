"""Preparing ratings: parsing text lines, normalizing catalog rows, the
repeatable hash split, implicit confidences and baseline metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-field patterns.  \z (end of input) rather than $ so that a trailing
# carriage return is not accepted as a line end.
_DIGITS = r"^[0-9]+\z"
_RATING = r"^[0-9]+(\.[0-9]+)?\z"
_INT32 = r"^-?[0-9]+\z"

SPLIT_SALT = "111"
TEST_BUCKET_FROM = 80  # buckets 80..99 of 100 are held out (a 80/20 split)


def _id32(field: Column) -> Column:
    """A non-negative decimal digit string within 32-bit range as int, else null."""
    return F.when(field.rlike(_DIGITS), field.try_cast("decimal(38,0)").try_cast("int"))


def parse_rating_lines(lines: DataFrame, strict: bool = True, col: str = "value") -> DataFrame:
    """Parse tab-separated ``user, item, rating[, time]`` lines.

    ``strict``: exactly four fields, output ``user_id int, item_id int,
    rating float, time bigint``.  Lenient: at least three fields, later ones
    ignored, output ``user_id int, item_id int, rating double``.  Adds
    ``valid`` (bool); invalid lines keep their text in ``line``.
    """
    f = F.split(F.col(col), "\t", -1)
    n = F.size(f)
    user = _id32(f.getItem(0))
    item = _id32(F.get(f, 1))
    rating_txt = F.get(f, 2)
    rating_ok = F.coalesce(rating_txt.rlike(_RATING), F.lit(False))
    if strict:
        time_txt = F.get(f, 3)
        time = F.when(time_txt.rlike(_DIGITS), time_txt.try_cast("bigint"))
        valid = ((n == 4) & user.isNotNull() & item.isNotNull() & rating_ok & time.isNotNull())
        fields = [user.alias("user_id"), item.alias("item_id"),
                  F.when(rating_ok, rating_txt.try_cast("float")).alias("rating"),
                  time.alias("time")]
    else:
        valid = (n >= 3) & user.isNotNull() & item.isNotNull() & rating_ok
        fields = [user.alias("user_id"), item.alias("item_id"),
                  F.when(rating_ok, rating_txt.try_cast("double")).alias("rating")]
    return lines.select(*fields, F.coalesce(valid, F.lit(False)).alias("valid"),
                        F.col(col).alias("line"))


def load_ratings_file(spark, path: str, strict: bool = True,
                      fail_on_invalid: bool = False) -> tuple[DataFrame, DataFrame]:
    """(ratings, quarantine) from tab-separated rating text files at
    ``path``: four fields when ``strict``, else the first three."""
    parsed = parse_rating_lines(spark.read.text(path), strict=strict)
    cols = ["user_id", "item_id", "rating", "time"] if strict else ["user_id", "item_id", "rating"]
    return valid_and_quarantine(parsed, cols, fail_on_invalid)


def valid_and_quarantine(parsed: DataFrame, columns: list[str],
                         fail_on_invalid: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into typed rows and a quarantine of line texts.

    With ``fail_on_invalid`` the typed output raises on the first bad line.
    """
    keep = F.col("valid")
    if fail_on_invalid:
        keep = F.when(~keep, F.raise_error(F.concat(F.lit("invalid rating line: "),
                                                   F.coalesce(F.col("line"), F.lit("null")))))
        keep = keep.otherwise(F.lit(True))
    good = parsed.where(keep).select(*columns)
    bad = parsed.where(~F.col("valid")).select("line")
    return good, bad


def mark_positional(df: DataFrame) -> DataFrame:
    """Type catalog ratings read by position (user, item, rating, time).

    Adds ``user_id`` and ``item_id`` (decimal integers within 32-bit range,
    leading zeros allowed, optional minus sign), ``rating`` as double, and
    ``ok`` when all three are present.  The time column is not used.
    """
    c_user, c_item, c_rating = df.columns[0], df.columns[1], df.columns[2]

    def as_int(c: str) -> Column:
        txt = F.col(c).cast("string")
        return F.when(txt.rlike(_INT32), txt.try_cast("decimal(38,0)").try_cast("int"))

    typed = df.select(*[F.col(c).alias(f"_src_{i}") for i, c in enumerate(df.columns)],
                      as_int(c_user).alias("user_id"), as_int(c_item).alias("item_id"),
                      F.col(c_rating).try_cast("double").alias("rating"))
    ok = (F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
          & F.col("rating").isNotNull())
    return typed.withColumn("ok", ok)


def normalize_positional(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept ``user_id int, item_id int, rating double``, rejects with the
    original columns) of catalog ratings read by position."""
    marked = mark_positional(df)
    kept = marked.where(F.col("ok")).select("user_id", "item_id", "rating")
    rejects = marked.where(~F.col("ok")).select(
        *[F.col(f"_src_{i}").alias(c) for i, c in enumerate(df.columns)])
    return kept, rejects


def split_bucket(user: Column, item: Column, salt: str = SPLIT_SALT) -> Column:
    """0..99 from the first 8 hex digits of md5('salt:user:item') read as an
    unsigned integer.  Depends only on the pair, so repeats stay together and
    the split is independent of partitioning."""
    digest = F.md5(F.concat_ws(":", F.lit(salt), user.cast("string"), item.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def with_part(ratings: DataFrame, test_from: int = TEST_BUCKET_FROM) -> DataFrame:
    bucket = split_bucket(F.col("user_id"), F.col("item_id"))
    return ratings.withColumn("part", F.when(bucket >= test_from, F.lit("test"))
                              .otherwise(F.lit("train")))


def split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test): disjoint, together every row; test is ~20%."""
    parted = with_part(ratings)
    return (parted.where(F.col("part") == "train").drop("part"),
            parted.where(F.col("part") == "test").drop("part"))


def center_and_label(ratings: DataFrame, midpoint: float = 2.5) -> DataFrame:
    """Signed confidence ``centred = rating - midpoint`` and 0/1 ``label``."""
    centred = F.col("rating").cast("double") - F.lit(midpoint)
    return ratings.withColumn("centred", centred).withColumn(
        "label", F.when(F.col("centred") > 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def clamp(c: Column, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Clamp to [lo, hi]; null and NaN pass through unchanged."""
    return (F.when(c.isNull() | F.isnan(c), c)
            .when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c))


def regression_metrics(scored: DataFrame, prediction: str = "prediction",
                       label: str = "rating") -> DataFrame:
    """One row: n_scored, rmse, mse, mae, r2 over rows with a prediction.

    r2 = 1 - SSE / SST, with SST the squared deviations of the labels from
    their own mean (population variance times n).  Computed in one pass.
    """
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    agg = scored.agg(F.count(F.lit(1)).alias("n_scored"),
                     F.avg(err * err).alias("mse"),
                     F.avg(F.abs(err)).alias("mae"),
                     F.sum(err * err).alias("sse"),
                     (F.var_pop(F.col(label).cast("double")) * F.count(F.lit(1))).alias("sst"))
    return agg.select("n_scored", F.sqrt("mse").alias("rmse"), "mse", "mae",
                      (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"))


def item_mean_scores(train: DataFrame, test: DataFrame, value: str = "rating") -> DataFrame:
    """Each test row with ``prediction`` = mean ``value`` of its item's
    training rows (null when the item has no training row).

    The per-item means are one row per item; the join is left to the planner
    (broadcast when small, otherwise a shuffle join whose skewed partitions
    adaptive execution splits).
    """
    means = train.groupBy("item_id").agg(F.avg(F.col(value).cast("double")).alias("prediction"))
    return test.join(means, "item_id", "left")
