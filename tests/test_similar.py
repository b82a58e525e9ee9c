"""Similar items against plain Python on random ratings built here."""

import math
import random

import numpy as np
import pandas as pd

from tidepool.operators import similar


def test_similar_items_equal_brute_force(spark):
    rng = random.Random(3)
    # Ids far apart fall into several blocks; user 1 rated nearly everything.
    users, items = [1, 2, 5, 2047, 2048, 4100, 9000, 9001, 9002], [1, 2, 3, 511, 512, 513, 1500, 1501]
    rows = {(u, i): rng.choice([-1.5, -0.5, 0.5, 1.5, 2.5]) for u in users for i in items if u == 1 or rng.random() < 0.8}
    rows |= {(u, 3): rows[u, 2] for u in users if (u, 2) in rows}  # ties with item 2
    expected = set()
    for a in items:
        found = []
        for b in items:
            common = [u for u in users if (u, a) in rows and (u, b) in rows]
            norm = math.prod(math.sqrt(sum(v * v for (_, i), v in rows.items() if i == x)) for x in (a, b))
            likeness = sum(rows[u, a] * rows[u, b] for u in common) / norm
            if a != b and len(common) >= 5 and likeness > 0:
                found.append((-round(likeness, 12), b, len(common)))
        expected |= {(a, pos, b, -likeness, n) for pos, (likeness, b, n) in enumerate(sorted(found)[:3], 1)}
    table = spark.createDataFrame([(u, i, v) for (u, i), v in rows.items()], "user_id int, item_id int, value double")
    got = similar.similar_items(table, n=3).collect()
    assert expected and {(r.item_id, r.pos, r.similar_item, round(r.similarity, 12), r.common_users) for r in got} == expected
    assert similar.similar_items(table.limit(0)).count() == 0


def test_active_users_and_distant_items(spark):
    """Made-up ratings: half of the users rated nearly everything, the others little."""
    dice = np.random.default_rng(4)
    items = np.concatenate([np.arange(150), 5000 + np.arange(150)])
    users = np.concatenate([np.arange(6), 10**6 + np.arange(8)])
    rated = dice.random((14, 300)) < np.where(np.arange(14) % 2, 0.95, 0.2)[:, None]
    values = np.where(rated, dice.integers(-3, 6, rated.shape) / 2, 0)
    common = rated.T.astype(int) @ rated
    likeness = (values.T @ values / np.sqrt(np.outer(*[(values**2).sum(axis=0)] * 2))).round(12)
    expected = {}
    for a in range(300):
        near = [b for b in range(300) if a != b and common[a, b] >= 5 and likeness[a, b] > 0]
        expected[int(items[a])] = [int(items[b]) for b in sorted(near, key=lambda b: (-likeness[a, b], b))[:10]]
    rows = [(int(users[u]), int(items[i]), float(values[u, i])) for u, i in zip(*np.nonzero(rated))]
    got = {int(item): [] for item in items}
    for r in similar.similar_items(spark.createDataFrame(rows, "user_id int, item_id int, value double")).orderBy("item_id", "pos").collect():
        got[r.item_id].append(r.similar_item)
    assert got == expected


def test_only_the_best_pairs_leave_a_task():
    cells = np.array([(user, item, 1) for user in range(6) for item in range(100)], similar.CELL)
    sums = similar.Products()
    sums.add(cells, cells)
    found = pd.concat(sums.best(0, 0, 10, 5))
    assert len(found) == 1000 and set(found.loc[found["item_id"] == 3, "similar_item"]) == {0, 1, 2, 4, 5, 6, 7, 8, 9, 10}
