"""ALS invariants on planted low-rank ratings built by the test."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from tidepool.operators.recommend import (AlsSettings, fit_als, holdout_summary, predict_known,
                                          recommend_for_all, recommend_for_users, score)


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(7)
    users = {u: [rng.gauss(0, 1), rng.gauss(0, 1)] for u in range(60)}
    items = {i: [rng.gauss(0, 1), rng.gauss(0, 1)] for i in range(40)}
    rows = []
    for u, uf in users.items():
        for i, itf in items.items():
            if rng.random() < 0.5:
                r = 3 + uf[0] * itf[0] + uf[1] * itf[1] + rng.gauss(0, 0.1)
                rows.append((u, i, float(r)))
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    train = df.where(F.hash("user_id", "item_id") % 5 != 0)
    test = df.where(F.hash("user_id", "item_id") % 5 == 0)
    model = fit_als(train, AlsSettings(rank=3, max_iter=15, reg=0.01))
    return train, test, model


def test_beats_mean_on_planted_data(planted):
    train, test, model = planted
    mean = train.agg(F.avg("rating")).first()[0]
    scored = score(model, test)
    summary = holdout_summary(scored).first()
    base = test.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert summary.n_cold == 0
    assert summary.rmse < 0.5 * base


def test_prediction_is_factor_product(planted):
    _, test, model = planted
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    for r in score(model, test).limit(50).collect():
        assert abs(float(users[r.user_id] @ items[r.item_id]) - r.prediction) < 1e-4


def test_top_n_equals_brute_force(planted):
    _, _, model = planted
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = sorted((r.id, np.array(r.features)) for r in model.itemFactors.collect())
    got = {}
    for r in recommend_for_all(model, 5).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.item_id))
    for u, uf in users.items():
        scores = sorted(((-float(np.float32(uf @ f)), i) for i, f in items))
        want = [i for _, i in scores[:5]]
        assert [i for _, i in sorted(got[u])] == want


def test_unknown_user_gets_no_rows(spark, planted):
    _, _, model = planted
    users = spark.createDataFrame([(10_000,)], "user_id int")
    assert recommend_for_users(model, users, 5).count() == 0


def test_cold_rows_are_nan_and_counted(spark, planted):
    _, _, model = planted
    rows = spark.createDataFrame([(0, 0, 3.0), (9999, 0, 3.0), (0, 9999, 3.0)],
                                 "user_id int, item_id int, rating double")
    s = holdout_summary(score(model, rows)).first()
    assert (s.n_test, s.n_scored, s.n_cold) == (3, 1, 2)
    assert predict_known(model, rows).count() == 1


def test_saved_model_scores_identically(planted):
    _, test, model = planted
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    model.write().save(path)
    again = ALSModel.load(path)
    a = {(r.user_id, r.item_id): r.prediction for r in score(model, test).collect()}
    b = {(r.user_id, r.item_id): r.prediction for r in score(again, test).collect()}
    assert a == b


def test_biased_model_decomposes_and_beats_plain_means(spark):
    from tidepool.operators.recommend import fit_biased_als, score_biased
    rng = random.Random(11)
    # Made-up ratings: strong per-user and per-item offsets plus a rank-1 taste.
    ub = {u: rng.gauss(0, 0.8) for u in range(50)}
    ib = {i: rng.gauss(0, 0.8) for i in range(30)}
    uf = {u: rng.gauss(0, 1) for u in range(50)}
    itf = {i: rng.gauss(0, 1) for i in range(30)}
    rows = [(u, i, float(min(5, max(1, 3 + ub[u] + ib[i] + 0.5 * uf[u] * itf[i] + rng.gauss(0, 0.1)))))
            for u in range(50) for i in range(30) if rng.random() < 0.6]
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    train = df.where(F.hash("user_id", "item_id") % 5 != 0)
    test = df.where(F.hash("user_id", "item_id") % 5 == 0)
    model = fit_biased_als(train, AlsSettings(rank=2, max_iter=10, reg=0.05))
    scored = score_biased(model, test).collect()
    ib_t = {r.item_id: r.b_item for r in model.item_bias.collect()}
    ub_t = {r.user_id: r.b_user for r in model.user_bias.collect()}
    users = {r.id: np.array(r.features) for r in model.factors.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.factors.itemFactors.collect()}
    for r in scored[:30]:
        raw = model.mean + ib_t[r.item_id] + ub_t[r.user_id] + float(users[r.user_id] @ items[r.item_id])
        assert abs(min(max(raw, model.low), model.high) - r.prediction) < 1e-4
    mse = sum((r.prediction - r.rating) ** 2 for r in scored) / len(scored)
    item_means = {i: np.mean([x[2] for x in rows if x[1] == i]) for i in ib}
    base = sum((item_means[r.item_id] - r.rating) ** 2 for r in scored) / len(scored)
    assert mse < 0.5 * base


def test_tuning_measures_only_the_best_setting_on_test_ratings(spark, sf01):
    from tidepool.plans.recommend import GRID, als_tune_settings
    rows = als_tune_settings(spark, sf01).collect()
    assert [(r["rank"], r.reg_param) for r in rows] == [(s.rank, s.reg) for s in GRID]
    best, = (r for r in rows if r.chosen)
    assert best.validation_rmse == min(r.validation_rmse for r in rows)
    assert best.test_rmse <= 0.9 * best.baseline_rmse
    assert all(r.test_rmse is None for r in rows if not r.chosen)


def test_equal_scores_are_settled_by_item_among_all_of_them(spark):
    # Every user rates all 40 items alike, so their factors and scores are equal.
    rows = [(u, i, 4.0) for u in range(6) for i in range(40)]
    model = fit_als(spark.createDataFrame(rows, "user_id int, item_id int, rating double"), AlsSettings(rank=2, max_iter=3, reg=0.1))
    assert len({tuple(r.features) for r in model.itemFactors.collect()}) == 1
    some = recommend_for_users(model, spark.createDataFrame([(3,), (99,)], "user_id int"), 3).collect()
    assert [(r.user_id, r.rank, r.item_id) for r in some] == [(3, 1, 0), (3, 2, 1), (3, 3, 2)]
    every = recommend_for_all(model, 3).collect()
    assert sorted((r.user_id, r.rank, r.item_id) for r in every) == [(u, i + 1, i) for u in range(6) for i in range(3)]


def test_folded_in_users_solve_their_own_regression(spark, planted):
    from tidepool.operators.recommend import fit_biased_als, fold_in, score_folded_in
    ratings = planted[0]
    model = fit_biased_als(ratings.where("user_id < 50"), AlsSettings(rank=2, max_iter=5, reg=0.05))
    known = ratings.where("user_id >= 50").unionByName(spark.createDataFrame([(99, 12345, 3.0)], "user_id int, item_id int, rating double"))
    weights = {r.user_id: np.array(r.weights) for r in fold_in(model, known, reg=1.5).collect()}
    features = {r.id: np.array([1.0, *r.features]) for r in model.factors.itemFactors.collect()}
    bias = {r.item_id: r.b_item for r in model.item_bias.collect()}
    assert set(weights) == set(range(50, 60))  # 99 rated nothing that was in the fit
    for user, found in weights.items():
        rows = [r for r in known.where(F.col("user_id") == user).collect() if r.item_id in features]
        x, y = np.array([features[r.item_id] for r in rows]), np.array([r.rating - model.mean - bias[r.item_id] for r in rows])
        assert np.allclose(found, np.linalg.solve(x.T @ x + 1.5 * np.eye(3), x.T @ y))
    for r in score_folded_in(model, fold_in(model, known, reg=1.5), known).collect():
        full = model.mean + bias[r.item_id] + weights[r.user_id] @ features[r.item_id]
        assert abs(r.prediction - min(max(full, model.low), model.high)) < 1e-9


def test_newcomers_are_predicted_better_than_by_item_means(spark, sf01):
    from tidepool.plans.recommend import fold_in_users
    error = lambda column: F.sqrt(F.avg((F.col(column) - F.col("rating")) ** 2))
    found = fold_in_users(spark, sf01).agg(F.count("*"), error("prediction"), error("baseline")).first()
    assert found[0] > 100 and found[1] <= 0.9 * found[2]
