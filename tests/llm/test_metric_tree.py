import numpy as np
import pytest

from tidepool.llm import metric_tree


def brute_force(rows, k, every):
    usable = {i: np.floor(np.array(v, dtype=np.float32).astype(float) * 64).astype(np.int64) for i, v in rows
              if v is not None and None not in v and np.isfinite(np.array(v, dtype=np.float32)).all()}
    found = []
    for q, vector in usable.items():
        if q % every == 0:
            ranked = sorted((-int(vector @ other), i) for i, other in usable.items() if i != q)[:k]
            found += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(ranked)]
    return sorted(found)


@pytest.mark.parametrize("shard_rows", [150, 100_000])
def test_same_as_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(metric_tree, "PAGE", 32)
    dice = np.random.default_rng(5)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(dice.normal(size=(900, 6)) * (1 if shard_rows < 1000 else 10**5))]
    rows += [(i, rows[40][1]) for i in range(900, 1300)]  # many copies of one vector
    rows += [(1300, None), (1320, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1340, [float("nan")] * 6), (1360, [float("inf")] * 6), (1380, [0.0] * 6)]
    vectors = metric_tree.integer_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding", 64)
    found = metric_tree.top_k(vectors.where("id % 20 = 0"), vectors.union(vectors.limit(3)), 20, shard_rows)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 20, 20)


def test_fewer_candidates_than_asked_and_no_rows(spark, tmp_path):
    rows = [(0, [1.0, 0.5]), (1, [0.5, 0.5])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/a/embeddings.parquet")
    assert [tuple(r) for r in metric_tree.nearest_embeddings(spark, f"{tmp_path}/a").collect()] == [(0, 1, 1, 64 * 32 + 32 * 32)]
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/b/embeddings.parquet")
    assert metric_tree.nearest_embeddings(spark, f"{tmp_path}/b").count() == 0
