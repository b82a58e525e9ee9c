"""Matrix factorization with alternating least squares (Spark MLlib).

Ratings are ``user_id int, item_id int, rating`` rows.  Fits are always
seeded.  The training input is persisted for the fit (ALS reads it several
times) and released afterwards; with a checkpoint folder set on the session,
ALS cuts its lineage every ``checkpoint_interval`` iterations so a lost
executor never replays the whole fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEED = 111


@dataclass(frozen=True)
class AlsSettings:
    rank: int = 10
    max_iter: int = 10
    reg: float = 0.1
    implicit: bool = False
    alpha: float = 1.0
    # The model depends on how ids are dealt into blocks, so the numbers are
    # fixed; raise them where a block of ratings outgrows an executor's memory.
    user_blocks: int = 10
    item_blocks: int = 10
    seed: int = SEED
    checkpoint_interval: int = 10


# The three settings the recommendation jobs use.
EVALUATE = AlsSettings(rank=10, max_iter=5, reg=0.01)
CONFIGURABLE = AlsSettings(rank=10, max_iter=20, reg=1.0)
RECOMMEND = AlsSettings(rank=12, max_iter=5, reg=0.01)


def fit_als(train: DataFrame, settings: AlsSettings, rating_col: str = "rating") -> ALSModel:
    """Fit ALS on ``train`` (cached during the fit, released after)."""
    als = ALS(userCol="user_id", itemCol="item_id", ratingCol=rating_col,
              rank=settings.rank, maxIter=settings.max_iter, regParam=settings.reg,
              implicitPrefs=settings.implicit, alpha=settings.alpha, seed=settings.seed,
              numUserBlocks=settings.user_blocks,
              numItemBlocks=settings.item_blocks,
              checkpointInterval=settings.checkpoint_interval,
              coldStartStrategy="nan")
    data = train.select("user_id", "item_id", F.col(rating_col).cast("float").alias(rating_col))
    data = data.persist()
    try:
        return als.fit(data)
    finally:
        data.unpersist()


def score(model: ALSModel, rows: DataFrame) -> DataFrame:
    """Every row with ``prediction`` (float); NaN when its user or item has
    no factors (not seen in training)."""
    return model.setColdStartStrategy("nan").transform(rows)


def predict_known(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Predictions for pairs whose user and item both have factors; other
    pairs are dropped."""
    return model.setColdStartStrategy("drop").transform(pairs)


def holdout_summary(scored: DataFrame, n_train: int | None = None, label: str = "rating",
                    prediction: str = "prediction") -> DataFrame:
    """n_test, n_scored, n_cold, rmse over rows; NaN predictions are cold.

    Each test row counts once: scoring happens on the rows themselves, so a
    repeated (user, item) pair is never multiplied by a join.
    """
    p = F.col(prediction).cast("double")
    has = ~F.isnan(p)
    err = p - F.col(label).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n_test"),
                      F.count(F.when(has, 1)).alias("n_scored"),
                      F.count(F.when(~has, 1)).alias("n_cold"),
                      F.sqrt(F.avg(F.when(has, err * err))).alias("rmse"))


def join_predictions(predictions: DataFrame, actual: DataFrame) -> DataFrame:
    """Predictions next to the observed ratings of the same (user, item).

    Predictions are taken once per distinct pair, so a pair rated several
    times contributes one row per rating, never rating x prediction copies.
    """
    pred = predictions.select("user_id", "item_id", "prediction").dropDuplicates(
        ["user_id", "item_id"])
    return actual.join(pred, ["user_id", "item_id"])


def top_items(recs: DataFrame, n: int) -> DataFrame:
    """Flatten ``recommendations`` arrays to ``user_id, rank, item_id, score``,
    ranking by score descending with ties broken by item id ascending."""
    flat = recs.select("user_id", F.explode("recommendations").alias("r")).select(
        "user_id", F.col("r.item_id").alias("item_id"), F.col("r.rating").alias("score"))
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    return (flat.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("user_id", "rank", "item_id", F.col("score").cast("float").alias("score")))


def best_items(model: ALSModel, users: DataFrame | None, n: int) -> DataFrame:
    """``recommendations`` of the given users, or of all, that hold every item
    whose score could be among the best ``n``.

    MLlib scores users against items block by block and keeps a bounded number
    for each user, so no user-item cross product is ever materialized.  Users for
    whom the last kept item still equals the ``n``-th get more of them."""
    items, kept, found = model.itemFactors.count(), 2 * n, None
    recs = model.recommendForAllUsers(kept) if users is None else model.recommendForUserSubset(users, kept)
    while True:
        recs = recs.checkpoint()
        scores = F.col("recommendations.rating")
        open_ = F.coalesce(F.lit(kept < items) & (F.get(scores, n - 1) == F.get(scores, kept - 1)), F.lit(False))
        done = recs.where(~open_)
        found = done if found is None else found.unionByName(done)
        more = recs.where(open_).select("user_id")
        if kept >= items or more.isEmpty():
            return found
        kept *= 4
        recs = model.recommendForUserSubset(more, kept)


def recommend_for_users(model: ALSModel, users: DataFrame, n: int) -> DataFrame:
    """Top ``n`` items per given user (users without factors get no rows); equal
    scores in the order of their items."""
    return top_items(best_items(model, users, n), n)


def recommend_for_all(model: ALSModel, n: int) -> DataFrame:
    """Top ``n`` items for every user with factors."""
    return top_items(best_items(model, None, n), n)


def factor_tables(model: ALSModel) -> DataFrame:
    """User and item factors as ``side, id, features``."""
    return (model.userFactors.select(F.lit("user").alias("side"), "id", "features")
            .unionByName(model.itemFactors.select(F.lit("item").alias("side"), "id", "features")))


@dataclass(frozen=True)
class BiasedModel:
    """Global mean, per-item and per-user biases, and ALS factors of what the
    biases leave unexplained."""
    mean: float
    item_bias: DataFrame
    user_bias: DataFrame
    factors: ALSModel
    low: float
    high: float


def fit_biased_als(train: DataFrame, settings: AlsSettings, item_reg: float = 10.0,
                   user_reg: float = 10.0) -> BiasedModel:
    """Fit rating = mean + item bias + user bias + factor product.

    Biases are shrunken means of the residuals (a count-dependent
    regularization ``item_reg`` / ``user_reg``), computed with two grouped
    aggregations; ALS then factorizes the remaining residuals.  The bias
    tables (one row per item / user) are checkpointed to the shared folder,
    since both the fit and every scoring read them.
    """
    r = F.col("rating").cast("double")
    stats = train.agg(F.avg(r), F.min(r), F.max(r)).first()
    mean, low, high = stats[0], stats[1], stats[2]
    item_bias = (train.groupBy("item_id")
                 .agg((F.sum(r - F.lit(mean)) / (F.count(F.lit(1)) + F.lit(item_reg))).alias("b_item"))
                 .checkpoint())
    with_item = train.join(item_bias, "item_id")
    user_bias = (with_item.groupBy("user_id")
                 .agg((F.sum(r - F.lit(mean) - F.col("b_item"))
                       / (F.count(F.lit(1)) + F.lit(user_reg))).alias("b_user"))
                 .checkpoint())
    residual = (with_item.join(user_bias, "user_id")
                .select("user_id", "item_id",
                        (r - F.lit(mean) - F.col("b_item") - F.col("b_user")).alias("residual")))
    factors = fit_als(residual, settings, rating_col="residual")
    return BiasedModel(mean, item_bias, user_bias, factors, low, high)


def score_biased(model: BiasedModel, rows: DataFrame) -> DataFrame:
    """Every row with ``prediction`` clipped to the training rating range;
    NaN when the user or item was not in training."""
    scored = (score(model.factors, rows).join(model.item_bias, "item_id", "left")
              .join(model.user_bias, "user_id", "left"))
    full = F.lit(model.mean) + F.col("b_item") + F.col("b_user") + F.col("prediction").cast("double")
    clipped = F.least(F.greatest(full, F.lit(model.low)), F.lit(model.high))
    return (scored.withColumn("prediction", F.when(F.isnan("prediction"), F.lit(float("nan")))
                              .otherwise(clipped))
            .drop("b_item", "b_user"))


def fold_in(model: BiasedModel, known: DataFrame, reg: float = 2.0) -> DataFrame:
    """``user_id, weights`` of users who were not in the fit, from their known
    ratings of items that were: the user's bias, then their factors.

    Each user's are the ridge regression of what mean and item biases leave
    unexplained on the items' factors, which stay as they are.  Only the sums of
    the normal equations are grouped by user, combined in every task first, so no
    user's ratings have to fit one task."""
    size = model.factors.rank + 1
    items = model.factors.itemFactors.join(model.item_bias.withColumnRenamed("item_id", "id"), "id")
    items = items.select(F.col("id").alias("item_id"), "b_item", F.concat(F.array(F.lit(1.0)), F.col("features").cast("array<double>")).alias("x"))
    rows = known.join(items, "item_id").withColumn("y", F.col("rating").cast("double") - F.lit(model.mean) - F.col("b_item"))
    x = [F.col("x")[i] for i in range(size)]
    products = F.array(*(F.sum(x[i] * x[j]) for i in range(size) for j in range(size)))
    sums = rows.groupBy("user_id").agg(products.alias("products"), F.array(*(F.sum(value * F.col("y")) for value in x)).alias("targets"))

    @F.pandas_udf("array<double>")
    def solve(products: pd.Series, targets: pd.Series) -> pd.Series:
        left = np.stack(products).reshape(-1, size, size) + reg * np.eye(size)
        return pd.Series(list(np.linalg.solve(left, np.stack(targets)[:, :, None])[:, :, 0]))

    return sums.select("user_id", solve("products", "targets").alias("weights"))


def score_folded_in(model: BiasedModel, weights: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with a ``prediction`` within the range of ratings; those whose
    user has no weights or whose item was not in the fit are left out."""
    items = model.factors.itemFactors.select(F.col("id").alias("item_id"), "features").join(model.item_bias, "item_id")
    scored = rows.join(weights, "user_id").join(items, "item_id")
    product = F.aggregate(F.zip_with(F.slice("weights", 2, model.factors.rank), "features", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    full = F.lit(model.mean) + F.col("b_item") + F.col("weights")[0] + product
    return scored.select(*rows.columns, F.least(F.greatest(full, F.lit(model.low)), F.lit(model.high)).alias("prediction"))
