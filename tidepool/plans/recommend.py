"""Recommendation jobs: fitting ALS on the ratings, hold-out evaluation,
scoring, top-N lists, model persistence and factor publishing.

The hold-out split is the repeatable md5 bucket split of
:func:`tidepool.operators.ratings.split_bucket`.  A test row is *scored* when
its user and item both occur in training, otherwise it is *cold*.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import similar
from tidepool.operators.ratings import SPLIT_SALT, TEST_BUCKET_FROM, center_and_label, clamp, item_mean_scores, split_bucket
from tidepool.operators.ratings import split_ratings as split_parts
from tidepool.operators.recommend import (CONFIGURABLE, EVALUATE, RECOMMEND, AlsSettings,
                                          factor_tables, fit_als, fit_biased_als, fold_in,
                                          holdout_summary, predict_known, recommend_for_all,
                                          recommend_for_users, score, score_biased, score_folded_in)
from tidepool.plans.ratings import catalog_ratings, lenient_ratings, profile, strict_ratings
from tidepool.session import fresh_dir

# Settings for the quality fit, picked from a small grid of rank (4-12),
# regularization (0.05-0.4), bias shrinkage (5-10) and iterations (8-20):
# rank 4 with regularization 0.1 on the residuals of shrunken biases gave the
# lowest hold-out error at every data size tried; 10 iterations are as good
# as 20.
QUALITY = AlsSettings(rank=4, max_iter=10, reg=0.1)

# Settings that the tuning job compares.
GRID = tuple(AlsSettings(rank=rank, max_iter=5, reg=reg) for rank in (10, 12) for reg in (0.01, 0.1, 1.0))


def _with_n_train(summary: DataFrame, train: DataFrame) -> DataFrame:
    n_train = train.count()
    return summary.select(F.lit(n_train).cast("bigint").alias("n_train"), "*")


def als_evaluate_explicit(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          quarantine_path: str | None = None) -> DataFrame:
    """Strict ratings, 80/20 split, explicit ALS (rank 10, 5 iterations,
    regularization 0.01); writes the scored test predictions and reports
    n_train, n_test, n_scored, n_cold and the hold-out RMSE recomputed from
    the written predictions."""
    ratings, bad = strict_ratings(spark, data_dir)
    out_dir = out_dir or fresh_dir(spark, "als-evaluate")
    bad.write.mode("errorifexists").parquet(quarantine_path or f"{out_dir}/quarantine")
    train, test = split_parts(ratings)
    model = fit_als(train, EVALUATE)
    score(model, test).write.mode("errorifexists").parquet(f"{out_dir}/predictions")
    written = spark.read.parquet(f"{out_dir}/predictions")
    return _with_n_train(holdout_summary(written), train).select(
        "n_train", "n_test", "n_scored", "n_cold", "rmse")


def train_configurable(spark: SparkSession, data_dir: str, quarantine_path: str | None = None):
    """Lenient ratings split 80/20 and the rank-10, 20-iteration,
    regularization-1.0 fit: returns (ratings, train, test, model).  Lines
    that fail go to a quarantine when a path is given."""
    ratings, bad = lenient_ratings(spark, data_dir)
    if quarantine_path:
        bad.write.mode("errorifexists").parquet(quarantine_path)
    train, test = split_parts(ratings)
    return ratings, train, test, fit_als(train, CONFIGURABLE)


def als_train_evaluate_save(spark: SparkSession, data_dir: str,
                            model_path: str | None = None) -> DataFrame:
    """Profile, split, fit (rank 10, 20 iterations, regularization 1.0),
    evaluate and save the model to ``model_path`` (a fresh folder under the
    shared folder when not given).  The RMSE comes from the saved model."""
    work = fresh_dir(spark, "als-train")
    ratings, train, test, model = train_configurable(spark, data_dir, f"{work}/quarantine")
    model_path = model_path or f"{work}/model"
    model.write().save(model_path)
    saved = ALSModel.load(model_path)
    prof = profile(ratings).first()
    summary = _with_n_train(holdout_summary(score(saved, test)), train)
    return summary.select(F.lit(prof["n_ratings"]).cast("bigint").alias("n_ratings"),
                          F.lit(prof["n_users"]).cast("bigint").alias("n_users"),
                          F.lit(prof["n_items"]).cast("bigint").alias("n_items"),
                          "n_train", "n_test", "n_scored", "n_cold", "rmse")


def als_recommend_top5(spark: SparkSession, data_dir: str, user_id: int = 1,
                       n: int = 5) -> DataFrame:
    """Catalog ratings, profile (logged), fit rank 12 / 5 iterations /
    regularization 0.01 on the training part and list the user's ``n`` best
    items (already-rated items included; an unknown user gives no rows)."""
    ratings = catalog_ratings(spark, data_dir)[0]
    prof = profile(ratings).first()
    print(f"ratings={prof['n_ratings']} users={prof['n_users']} items={prof['n_items']}")
    train, _ = split_parts(ratings)
    model = fit_als(train, RECOMMEND)
    users = spark.range(1).select(F.lit(user_id).cast("int").alias("user_id"))
    return recommend_for_users(model, users, n)


def als_implicit_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit ALS on centred ratings (sign = preference, size = confidence;
    rank 10, 20 iterations, regularization 1.0, alpha 1.0); RMSE of the
    clamped scores against binarized held-out labels."""
    labelled = center_and_label(lenient_ratings(spark, data_dir)[0])
    train, test = split_parts(labelled)
    model = fit_als(train, AlsSettings(rank=10, max_iter=20, reg=1.0, implicit=True, alpha=1.0),
                    rating_col="centred")
    scored = score(model, test.drop("centred")).withColumn(
        "prediction", clamp(F.col("prediction").cast("double")))
    return _with_n_train(holdout_summary(scored, label="label"), train).select(
        "n_train", "n_test", "n_scored", "n_cold", "rmse")


def score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held-out strict rating with the explicit model's prediction
    (NaN when the user or item was not in training)."""
    ratings = strict_ratings(spark, data_dir)[0]
    train, test = split_parts(ratings)
    model = fit_als(train, EVALUATE)
    return score(model, test).select("user_id", "item_id", "rating",
                                     F.col("prediction").cast("float").alias("prediction"))


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the distinct held-out (user, item) pairs whose user
    and item were both in training."""
    _, _, test, model = train_configurable(spark, data_dir)
    pairs = test.select("user_id", "item_id").distinct()
    return predict_known(model, pairs).select(
        "user_id", "item_id", F.col("prediction").cast("double").alias("prediction"))


def als_quality_holdout(spark: SparkSession, data_dir: str,
                        settings: AlsSettings = QUALITY) -> DataFrame:
    """Hold-out RMSE of a biased factorization (mean + item and user biases
    + ALS on the residuals, predictions clipped to the rating range) next to
    the item-mean baseline on the same scored rows (strict ratings)."""
    ratings = strict_ratings(spark, data_dir)[0]
    train, test = split_parts(ratings)
    model = fit_biased_als(train, settings)
    return against_item_means(train, score_biased(model, test))


def against_item_means(train: DataFrame, scored: DataFrame) -> DataFrame:
    """n_scored, rmse of the predictions, and baseline_rmse of each item's mean
    training rating on the same rows (those with a prediction)."""
    both = item_mean_scores(train, scored.withColumnRenamed("prediction", "model")).withColumnRenamed("prediction", "baseline")
    r = F.col("rating").cast("double")
    err = F.col("model") - r
    berr = F.col("baseline") - r
    return both.where(~F.isnan(F.col("model"))).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(berr * berr)).alias("baseline_rmse"))


def als_tune_settings(spark: SparkSession, data_dir: str, grid: tuple[AlsSettings, ...] = GRID) -> DataFrame:
    """Compare ALS settings on validation ratings and measure the best once on
    test ratings: one row per setting, ``test_rmse`` only where ``chosen``.

    64% of the user-item pairs fit, 16% validate, 20% test.  The best setting
    is fitted again on all but the test ratings, which play no part before.
    """
    ratings = strict_ratings(spark, data_dir)[0].withColumn("bucket", split_bucket(F.col("user_id"), F.col("item_id"))).checkpoint()
    fitted, known = ratings.where("bucket < 64"), ratings.where("bucket < 80")
    validation, test = ratings.where("bucket BETWEEN 64 AND 79"), ratings.where("bucket >= 80")
    errors = {s: holdout_summary(score(fit_als(fitted, s), validation)).first()["rmse"] for s in grid}
    best = min(grid, key=lambda s: (math.inf if errors[s] is None else errors[s], s.rank, s.reg))
    final = against_item_means(known, score(fit_als(known, best), test)).first()
    rows = [(s.rank, s.reg, errors[s], s == best, final["rmse"] if s == best else None, final["baseline_rmse"]) for s in grid]
    return spark.createDataFrame(rows, "rank int, reg_param double, validation_rmse double, chosen boolean, test_rmse double, baseline_rmse double")


def similar_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` items most alike in taste to every item, by each user's latest
    rating (the highest of equally late ones)."""
    latest = strict_ratings(spark, data_dir)[0].groupBy("user_id", "item_id").agg(F.max(F.struct("time", "rating")).alias("r"))
    return similar.similar_items(latest.select("user_id", "item_id", (F.col("r.rating").cast("double") - 2.5).alias("value")), n)


def recommend_top_n_all_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best items for every user of the configurable model."""
    _, _, _, model = train_configurable(spark, data_dir)
    return recommend_for_all(model, n)


def model_save_reload(spark: SparkSession, data_dir: str,
                      model_path: str | None = None) -> DataFrame:
    """Save the configurable model, load it back and compare predictions on
    the distinct known test pairs: n_pairs and max_abs_diff (expected 0)."""
    _, _, test, model = train_configurable(spark, data_dir)
    model_path = model_path or fresh_dir(spark, "als-model") + "/model"
    model.write().save(model_path)
    reloaded = ALSModel.load(model_path)
    pairs = test.select("user_id", "item_id").distinct()
    a = predict_known(model, pairs).withColumnRenamed("prediction", "p1")
    b = predict_known(reloaded, pairs).withColumnRenamed("prediction", "p2")
    return (a.join(b, ["user_id", "item_id"])
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 F.coalesce(F.max(F.abs(F.col("p1").cast("double") - F.col("p2").cast("double"))),
                            F.lit(0.0)).alias("max_abs_diff")))


def publish_factors(model: ALSModel, path: str) -> DataFrame:
    """Write the factor tables under ``path`` and return them read back."""
    factor_tables(model).write.mode("errorifexists").partitionBy("side").parquet(path)
    spark = model.userFactors.sparkSession
    return spark.read.parquet(path).select("side", "id", "features")


def als_explicit_factors(spark: SparkSession, data_dir: str, path: str | None = None,
                         settings: AlsSettings = CONFIGURABLE) -> DataFrame:
    """Fit explicit ALS on the training part and publish user and item
    factors (``side`` = user / item, ``id``, ``features``)."""
    _, _, _, model = train_configurable(spark, data_dir)
    return publish_factors(model, path or fresh_dir(spark, "als-factors") + "/explicit")


def als_implicit_factors(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit implicit-preference ALS on centred ratings and publish its user
    and item factors."""
    labelled = center_and_label(lenient_ratings(spark, data_dir)[0])
    train, _ = split_parts(labelled)
    model = fit_als(train, AlsSettings(rank=10, max_iter=20, reg=1.0, implicit=True, alpha=1.0),
                    rating_col="centred")
    return publish_factors(model, path or fresh_dir(spark, "als-factors") + "/implicit")


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings of users who joined after the fit, predicted from their
    other ratings without fitting the model again, beside the items' means.

    A fifth of the users, chosen by a hash of their id, stands for newcomers."""
    ratings = strict_ratings(spark, data_dir)[0].select("user_id", "item_id", "rating")
    digest = F.md5(F.concat(F.lit(f"{SPLIT_SALT}:"), F.col("user_id").cast("string")))
    new = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100 >= TEST_BUCKET_FROM
    fitted, newcomers = ratings.where(~new), ratings.where(new)
    if fitted.isEmpty():
        return newcomers.where("false").withColumns({"prediction": F.lit(0.0), "baseline": F.lit(0.0)})
    model = fit_biased_als(fitted, QUALITY)
    known, held_out = split_parts(newcomers)
    scored = score_folded_in(model, fold_in(model, known), held_out)
    means = fitted.groupBy("item_id").agg(F.avg(F.col("rating").cast("double")).alias("baseline"))
    return scored.join(means, "item_id").select("user_id", "item_id", "rating", "prediction", "baseline")
