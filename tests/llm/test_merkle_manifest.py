import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tidepool.llm import merkle_manifest
from tidepool.llm.merkle_manifest import folded, leaf_digest, with_proofs


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves, fanout):
    """The root, and the siblings of every leaf as (before, after) by level."""
    proofs, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for proof, place in zip(proofs, places):
            run = place // fanout * fanout
            proof.append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + fanout])))
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
        places = [place // fanout for place in places]
    return nodes[0], proofs


def brute_force(rows, fanout):
    """(part, id, leaf, subroot, root, proof) of (part, id, leaf) rows."""
    order = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2]))
    parts = [list(members) for _, members in groupby(order, key=lambda r: r[0])]
    trees = [tree([leaf for _, _, leaf in members], fanout) for members in parts]
    root, above = tree([subroot for subroot, _ in trees], fanout)
    return [(*row, subroot, root, proof + top) for members, (subroot, proofs), top in zip(parts, trees, above) for row, proof in zip(members, proofs)]


@pytest.mark.parametrize("fanout, block", [(2, 4096), (2, 4), (3, 9), (4, 4)])
def test_same_as_brute_force(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEAVES", block)
    dice = random.Random(7)
    sizes = {"en": 150, "de": 37, "": 16, None: 5, "é": 1, "fr": 2, "zh": 17}
    rows = [(part, 2**60 + dice.randrange(999), digest(f"{part}{i}")) for part, n in sizes.items() for i in range(n)]
    rows += [rows[3], rows[3], ("en", None, digest("x")), ("en", None, digest("y"))]
    dice.shuffle(rows)
    found = with_proofs(spark.createDataFrame(rows, "part string, id long, leaf string").withColumns({"tree": F.lit(1), "root": F.lit("own")}).repartition(5), fanout)
    assert found.columns == ["part", "id", "leaf", "tree", "subroot", "root", "before", "after"]
    found = [(r.part, r.id, r.leaf, r.subroot, r.root, list(zip(r.before, r.after))) for r in found.collect()]
    assert sorted(found, key=str) == sorted(brute_force(rows, fanout), key=str)


def test_proof_leads_to_the_root_unless_the_row_changed(spark):
    # Made-up rows, one of which is altered after the manifest was made.
    rows = spark.range(50).select(F.lit("en").alias("part"), "id", (F.col("id") % 3).alias("value"))
    found = with_proofs(rows.withColumn("leaf", leaf_digest("id", "value")))
    changed = found.withColumn("value", F.when(F.col("id") == 7, 99).otherwise(F.col("value")))
    same = folded(leaf_digest("id", "value"), F.col("before"), F.col("after")) == F.col("root")
    assert [r.id for r in changed.where(~same).collect()] == [7]


def test_leaves_of_different_rows_differ(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), (None, "b"), ("-", "b"), ("é", None)], "x string, y string")
    leaves = {r.leaf for r in rows.select(leaf_digest("x", "y").alias("leaf")).collect()}
    assert leaves == {digest(t) for t in ("1:a1:b", "2:ab0:", "-1:b", "1:-1:b", "2:é-")}


def test_no_rows(spark):
    assert with_proofs(spark.createDataFrame([], "part string, id long, leaf string")).count() == 0
