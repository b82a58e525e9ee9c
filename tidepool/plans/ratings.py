"""Rating-preparation jobs: loading the ratings file, profiling, the 80/20
split, implicit confidences, catalog normalization, the ratings-movies join
and exact baseline metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.ratings import (center_and_label, clamp, item_mean_scores,
                                        mark_positional, normalize_positional, parse_rating_lines,
                                        split_ratings as split_parts,
                                        valid_and_quarantine, with_part)
from tidepool.session import fresh_dir
from tidepool.sources.catalog import catalog_scan, register_tables
from tidepool.sources.tables import read_table

STRICT_COLUMNS = ["user_id", "item_id", "rating", "time"]
LENIENT_COLUMNS = ["user_id", "item_id", "rating"]

# --- relational definitions (DuckDB) -----------------------------------------

_FIELDS_SQL = "SELECT value, string_split(value, chr(9)) AS f FROM rating_lines"

_ID_OK = ("regexp_full_match({x}, '[0-9]+') AND try_cast({x} AS DECIMAL(38, 0)) IS NOT NULL "
          "AND try_cast({x} AS DECIMAL(38, 0)) <= 2147483647")

# Lines with exactly four valid fields, typed.
LOAD_RATINGS_STRICT_SQL = f"""
SELECT CAST(f[1] AS INTEGER) AS user_id, CAST(f[2] AS INTEGER) AS item_id,
       CAST(f[3] AS FLOAT) AS rating, CAST(f[4] AS BIGINT) AS time
FROM ({_FIELDS_SQL})
WHERE len(f) = 4 AND {_ID_OK.format(x='f[1]')} AND {_ID_OK.format(x='f[2]')}
  AND regexp_full_match(f[3], '[0-9]+(\\.[0-9]+)?') AND regexp_full_match(f[4], '[0-9]+')
  AND try_cast(f[4] AS BIGINT) IS NOT NULL
"""

# Lines whose first three fields are valid, typed.
LOAD_RATINGS_LENIENT_SQL = f"""
SELECT CAST(f[1] AS INTEGER) AS user_id, CAST(f[2] AS INTEGER) AS item_id,
       CAST(f[3] AS DOUBLE) AS rating
FROM ({_FIELDS_SQL})
WHERE len(f) >= 3 AND {_ID_OK.format(x='f[1]')} AND {_ID_OK.format(x='f[2]')}
  AND regexp_full_match(f[3], '[0-9]+(\\.[0-9]+)?')
"""

# Count, distinct users and distinct items of the strictly valid lines.
RATING_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS n_ratings, count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT item_id)::BIGINT AS n_items
FROM ({LOAD_RATINGS_STRICT_SQL})
"""

_PART_SQL = ("CASE WHEN (('0x' || substr(md5('111:' || user_id || ':' || item_id), 1, 8))::UBIGINT"
             " % 100) >= 80 THEN 'test' ELSE 'train' END")

# Strict ratings with their train/test part.
SPLIT_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, time, {_PART_SQL} AS part FROM ({LOAD_RATINGS_STRICT_SQL})
"""

# Lenient ratings with centred value and 0/1 label.
CENTER_BINARIZE_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, rating - 2.5 AS centred,
       CASE WHEN rating - 2.5 > 0 THEN 1.0 ELSE 0.0 END AS label
FROM ({LOAD_RATINGS_LENIENT_SQL})
"""

_CATALOG_INT = ("CASE WHEN regexp_full_match(CAST({x} AS VARCHAR), '-?[0-9]+') "
                "THEN try_cast(try_cast({x} AS DECIMAL(38, 0)) AS INTEGER) END")

_CATALOG_TYPED_SQL = f"""
SELECT {_CATALOG_INT.format(x='userid')} AS user_id, {_CATALOG_INT.format(x='movieid')} AS item_id,
       CAST(rating AS DOUBLE) AS rating
FROM film_ratings
"""

# Catalog ratings as integer ids and double rating.
NORMALIZE_CATALOG_RATINGS_SQL = f"""
SELECT * FROM ({_CATALOG_TYPED_SQL})
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
"""

# Profile of the normalized catalog ratings with the reject count.
CATALOG_RATING_PROFILE_SQL = f"""
SELECT count(*) FILTER (WHERE ok)::BIGINT AS n_ratings,
       count(DISTINCT user_id) FILTER (WHERE ok)::BIGINT AS n_users,
       count(DISTINCT item_id) FILTER (WHERE ok)::BIGINT AS n_items,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS n_rejected
FROM (SELECT *, user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AS ok
      FROM ({_CATALOG_TYPED_SQL}))
"""

# Every matched (rating row, movie row) pair on movieid text.
RATINGS_MOVIES_JOIN_SQL = """
SELECT r.movieid, r.userid, r.rating, r.ts, m.title, m.genres, m.year
FROM film_ratings r JOIN movies m ON r.movieid = m.movieid
"""

# Item-mean baseline on strict ratings.
ITEM_MEAN_BASELINE_METRICS_SQL = f"""
WITH s AS ({SPLIT_RATINGS_SQL}),
     means AS (SELECT item_id, avg(rating::DOUBLE) AS p FROM s WHERE part = 'train' GROUP BY 1),
     t AS (SELECT s.rating::DOUBLE AS r, means.p FROM s LEFT JOIN means USING (item_id)
           WHERE part = 'test')
SELECT count(p)::BIGINT AS n_scored, count(*) FILTER (WHERE p IS NULL)::BIGINT AS n_cold,
       sqrt(avg((p - r) ^ 2) FILTER (WHERE p IS NOT NULL)) AS rmse,
       avg((p - r) ^ 2) FILTER (WHERE p IS NOT NULL) AS mse,
       avg(abs(p - r)) FILTER (WHERE p IS NOT NULL) AS mae,
       1 - sum((p - r) ^ 2) FILTER (WHERE p IS NOT NULL)
           / (var_pop(r) FILTER (WHERE p IS NOT NULL) * count(p)) AS r2
FROM t
"""

# Item positive-share baseline against binarized labels, lenient ratings.
IMPLICIT_BASELINE_METRICS_SQL = f"""
WITH s AS (SELECT *, {_PART_SQL} AS part, CASE WHEN rating > 2.5 THEN 1.0 ELSE 0.0 END AS label
           FROM ({LOAD_RATINGS_LENIENT_SQL})),
     means AS (SELECT item_id, greatest(least(avg(label), 1.0), 0.0) AS p FROM s
               WHERE part = 'train' GROUP BY 1),
     t AS (SELECT s.label, means.p FROM s LEFT JOIN means USING (item_id) WHERE part = 'test')
SELECT count(p)::BIGINT AS n_scored, count(*) FILTER (WHERE p IS NULL)::BIGINT AS n_cold,
       count(*) FILTER (WHERE p IS NOT NULL AND label = 1.0)::BIGINT AS n_positive,
       sqrt(avg((p - label) ^ 2) FILTER (WHERE p IS NOT NULL)) AS rmse
FROM t
"""


# --- jobs --------------------------------------------------------------------

def strict_ratings(spark: SparkSession, data_dir: str,
                   fail_on_invalid: bool = False) -> tuple[DataFrame, DataFrame]:
    """(ratings, quarantine) of the four-field reading of the ratings file."""
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"), strict=True)
    return valid_and_quarantine(parsed, STRICT_COLUMNS, fail_on_invalid)


def lenient_ratings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(ratings, quarantine) of the three-field reading of the ratings file."""
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"), strict=False)
    return valid_and_quarantine(parsed, LENIENT_COLUMNS)


def load_ratings_strict(spark: SparkSession, data_dir: str, quarantine_path: str | None = None,
                        fail_on_invalid: bool = False) -> DataFrame:
    """Typed ratings from lines with exactly four valid fields; other lines
    are written to a quarantine (a fresh folder unless a new path is given)
    or, with ``fail_on_invalid``, fail the job."""
    good, bad = strict_ratings(spark, data_dir, fail_on_invalid)
    quarantine_path = quarantine_path or fresh_dir(spark, "rating-quarantine") + "/quarantine"
    bad.write.mode("errorifexists").parquet(quarantine_path)
    return good


def load_ratings_lenient(spark: SparkSession, data_dir: str,
                         quarantine_path: str | None = None) -> DataFrame:
    """Typed ratings from the first three fields of each line."""
    good, bad = lenient_ratings(spark, data_dir)
    quarantine_path = quarantine_path or fresh_dir(spark, "rating-quarantine") + "/quarantine"
    bad.write.mode("errorifexists").parquet(quarantine_path)
    return good


def profile(ratings: DataFrame) -> DataFrame:
    """Count, distinct users and distinct items in one aggregation."""
    return ratings.agg(F.count(F.lit(1)).alias("n_ratings"),
                       F.count_distinct("user_id").alias("n_users"),
                       F.count_distinct("item_id").alias("n_items"))


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_ratings, n_users, n_items of the strictly valid lines in one pass."""
    return profile(strict_ratings(spark, data_dir)[0])


def approx_rating_cardinality(spark: SparkSession, data_dir: str,
                              rsd: float = 0.01) -> DataFrame:
    """Exact rating count with HyperLogLog++ estimates of distinct users and
    items (relative standard deviation ``rsd``; 1% keeps the error far
    inside 5%).  One pass, no shuffle of ids."""
    ratings = strict_ratings(spark, data_dir)[0]
    return ratings.agg(F.count(F.lit(1)).alias("n_ratings"),
                       F.approx_count_distinct("user_id", rsd).cast("bigint").alias("n_users_est"),
                       F.approx_count_distinct("item_id", rsd).cast("bigint").alias("n_items_est"))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict ratings with ``part`` = train (buckets 0..79) or test (80..99)."""
    return with_part(strict_ratings(spark, data_dir)[0])


def center_binarize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient ratings with ``centred = rating - 2.5`` and a 0/1 ``label``."""
    return center_and_label(lenient_ratings(spark, data_dir)[0])


def catalog_ratings(spark: SparkSession, data_dir: str,
                    database: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(normalized ratings, rejects) of the catalog ratings table."""
    db = register_tables(spark, data_dir, ["film_ratings"], database)
    return normalize_positional(catalog_scan(spark, db, "film_ratings"))


def normalize_catalog_ratings(spark: SparkSession, data_dir: str,
                              rejects_path: str | None = None) -> DataFrame:
    """Catalog rows (read by position) as integer user, integer item and
    double rating; unusable rows go to a rejects output."""
    kept, rejects = catalog_ratings(spark, data_dir)
    rejects_path = rejects_path or fresh_dir(spark, "catalog-rejects") + "/rejects"
    rejects.write.mode("errorifexists").parquet(rejects_path)
    return kept


def catalog_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the normalized catalog ratings plus the reject count, all
    from one scan and one aggregation."""
    db = register_tables(spark, data_dir, ["film_ratings"])
    marked = mark_positional(catalog_scan(spark, db, "film_ratings"))
    ok = F.col("ok")
    return marked.agg(
        F.count(F.when(ok, 1)).alias("n_ratings"),
        F.count_distinct(F.when(ok, F.col("user_id"))).alias("n_users"),
        F.count_distinct(F.when(ok, F.col("item_id"))).alias("n_items"),
        F.count(F.when(~ok, 1)).alias("n_rejected"))


def join_ratings_movies(ratings: DataFrame, movies: DataFrame, key: str = "movieid") -> DataFrame:
    """Inner equi-join on ``key`` (exact text; nulls match nothing): the key
    once and first, then the ratings columns, then the movies columns.

    No hint: the planner broadcasts the catalog side when its statistics are
    small and otherwise sort-merge joins, with adaptive execution splitting
    partitions of very popular movies.
    """
    return ratings.join(movies, key, "inner")


def ratings_movies_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matched pair of a catalog rating and a movie, read from a catalog
    database."""
    db = register_tables(spark, data_dir, ["film_ratings", "movies"])
    return join_ratings_movies(catalog_scan(spark, db, "film_ratings"),
                               catalog_scan(spark, db, "movies"))


def item_mean_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MSE, MAE and R-squared of the item-mean prediction on held-out
    strict ratings; items without training rows are counted as cold."""
    train, test = split_parts(strict_ratings(spark, data_dir)[0])
    scored = item_mean_scores(train, test)
    return metrics_with_cold(scored)


def metrics_with_cold(scored: DataFrame, prediction: str = "prediction",
                      label: str = "rating") -> DataFrame:
    """n_scored, n_cold, rmse, mse, mae, r2 in one aggregation; rows with a
    null prediction are cold and left out of the metrics."""
    has = F.col(prediction).isNotNull()
    r = F.col(label).cast("double")
    err = F.col(prediction).cast("double") - r
    agg = scored.agg(F.count(F.when(has, 1)).alias("n_scored"),
                     F.count(F.when(~has, 1)).alias("n_cold"),
                     F.avg(F.when(has, err * err)).alias("mse"),
                     F.avg(F.when(has, F.abs(err))).alias("mae"),
                     F.sum(F.when(has, err * err)).alias("sse"),
                     F.var_pop(F.when(has, r)).alias("var"))
    return agg.select("n_scored", "n_cold", F.sqrt("mse").alias("rmse"), "mse", "mae",
                      (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("var") * F.col("n_scored")))
                      .alias("r2"))


def implicit_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of each item's share of positive training labels (clamped to
    [0, 1]) against binarized held-out labels, lenient ratings."""
    labelled = center_and_label(lenient_ratings(spark, data_dir)[0])
    train, test = split_parts(labelled)
    scored = item_mean_scores(train, test, value="label").withColumn(
        "prediction", clamp(F.col("prediction")))
    err = F.col("prediction") - F.col("label")
    has = F.col("prediction").isNotNull()
    return scored.agg(
        F.count(F.when(has, 1)).alias("n_scored"),
        F.count(F.when(~has, 1)).alias("n_cold"),
        F.count(F.when(has & (F.col("label") == 1.0), 1)).alias("n_positive"),
        F.sqrt(F.avg(F.when(has, err * err))).alias("rmse"))
