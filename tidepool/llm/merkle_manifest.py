"""A Merkle tree over a dataset: one root for all rows, and for each row a proof.

The rows of every part of the dataset (a language, say) are the leaves of a
tree whose root is one of the leaves of the tree on top.  Leaves lie in blocks
of a whole number of levels.  Above them blocks exchange nodes as in a
butterfly: in each round, groups of ``fanout`` blocks, one below every node of a
run, send each other the node they have reached, and each hashes the run by
itself.  So every block climbs to the root on its own and has then seen all
siblings on its way, and no proofs have to be passed down the tree.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tidepool.llm.common import positions, stored

BLOCK_LEAVES = 4096  # at most, whatever the fanout
RESULTS = {"subroot": StringType(), "root": StringType(), "before": ArrayType(StringType()), "after": ArrayType(StringType())}


def leaf_digest(*columns: str) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon
    and the value, or as - if it is null, so that no two rows read alike."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, before: Column, after: Column) -> Column:
    """The root to which a leaf leads with the siblings of a proof."""
    steps = F.arrays_zip(before.alias("before"), after.alias("after"))
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def height(nodes: int, fanout: int) -> int:
    """Levels above ``nodes`` nodes until one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // fanout), levels + 1
    return levels


def block_levels(fanout: int) -> int:
    levels = 1
    while fanout ** (levels + 1) <= BLOCK_LEAVES:
        levels += 1
    return levels


def climb(nodes: list[str], fanout: int, levels: int) -> list[list[str]]:
    """The nodes of a block, level by level."""
    found = [nodes]
    for _ in range(levels):
        nodes = [sha256("".join(nodes[i:i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)]
        found.append(nodes)
    return found


def siblings(levels: list[list[str]], place: int, fanout: int) -> tuple[list[str], list[str]]:
    """What stands before and after the path from a leaf, up to the block's root."""
    before, after = [], []
    for nodes in levels[:-1]:
        run = place - place % fanout
        before.append("".join(nodes[run:place]))
        after.append("".join(nodes[place + 1:run + fanout]))
        place //= fanout
    return before, after


def exchange(blocks: DataFrame, fanout: int, below: int) -> DataFrame:
    """One round: blocks know their node ``below`` blocks wide and learn its parent.

    A block takes each node of its run from the block that has the same place
    below that node, or from one of those there are if it has fewer blocks."""
    here = F.floor(F.col("block") / below)
    first = here - here % fanout
    last = F.least(first + fanout - 1, F.floor((F.col("blocks") - 1) / below))
    width = lambda node: F.least(F.lit(below), F.col("blocks") - node * below)
    offset = F.col("block") - here * below
    receivers = lambda node: F.when(offset < width(node), F.sequence(node * below + offset, node * below + width(node) - 1, width(here))).otherwise(F.array().cast("array<bigint>"))
    growing = F.col("blocks") > below
    sent = blocks.select("tree", "blocks", F.col("block").alias("sender"), F.struct((here - first).alias("place"), "node").alias("sent"), "before", "after",
                         F.explode(F.when(growing, F.flatten(F.transform(F.sequence(first, last), receivers))).otherwise(F.array("block"))).alias("block"))
    own = lambda column: F.first(F.when(F.col("sender") == F.col("block"), F.col(column)), ignorenulls=True).alias(column)
    run = sent.groupBy("tree", "block", "blocks").agg(F.sort_array(F.collect_list("sent")).alias("run"), own("before"), own("after"))
    place = here - first
    joined = lambda nodes: F.array_join(nodes["node"], "")
    before, after = joined(F.slice("run", F.lit(1), place.cast("int"))), joined(F.slice("run", place.cast("int") + 2, F.lit(fanout)))
    return run.select("tree", "block", "blocks", F.when(growing, F.sha2(joined(F.col("run")), 256)).otherwise(F.col("run")[0]["node"]).alias("node"),
                      F.when(growing, F.concat("before", F.array(before))).otherwise(F.col("before")).alias("before"),
                      F.when(growing, F.concat("after", F.array(after))).otherwise(F.col("after")).alias("after"))


def climbed(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """The leaves (tree, leaf, position, members) with their ``block``, and every
    block with the root of its tree as ``node`` and the siblings above the block."""
    levels = block_levels(fanout)
    size = fanout ** levels
    leaves = leaves.withColumn("block", F.floor(F.col("position") / size))

    def block_root(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        members = block["members"][0].as_py()
        root = climb(block["leaf"].to_pylist(), fanout, min(levels, height(members, fanout)))[-1][0]
        return pa.table({"tree": block["tree"][:1], "block": block["block"][:1], "blocks": [-(-members // size)], "node": [root]})

    blocks = leaves.select("tree", "leaf", "position", "members", "block").groupBy("tree", "block").applyInArrow(block_root, "tree string, block long, blocks long, node string")
    blocks = stored(blocks, "blocks").select("*", *(F.array().cast("array<string>").alias(c) for c in ("before", "after")))
    widest = blocks.agg(F.max("blocks")).first()[0] or 0
    below = 1
    while below < widest:
        blocks, below = exchange(blocks, fanout, below), below * fanout
    return leaves, stored(blocks, "climbed")


def proven(leaves: DataFrame, blocks: DataFrame, fanout: int, kept: str) -> DataFrame:
    """The column ``kept`` of every leaf with the roots above it and its proof,
    whose upper part ``blocks`` hold."""
    levels = block_levels(fanout)

    def prove(leaves: pa.Table, above: pa.Table) -> pa.Table:
        leaves, above = leaves.sort_by("position"), above.to_pylist()[0]
        nodes = climb(leaves["leaf"].to_pylist(), fanout, min(levels, height(leaves["members"][0].as_py(), fanout)))
        proofs = [siblings(nodes, place, fanout) for place in range(leaves.num_rows)]
        roots = {name: pa.array([above[name]] * leaves.num_rows, pa.string()) for name in ("subroot", "root")}
        sides = {name: pa.array([proof[i] + above[name] for proof in proofs], pa.list_(pa.string())) for i, name in enumerate(("before", "after"))}
        return pa.table({kept: leaves[kept], **roots, **sides})

    leaves = leaves.select("tree", "block", kept, "leaf", "position", "members")
    schema = StructType([leaves.schema[kept], *(StructField(*result) for result in RESULTS.items())])
    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, schema)


def with_proofs(rows: DataFrame, fanout: int = 2) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and the siblings ``before`` and
    ``after`` the path from the row's leaf to the root, level by level.

    ``rows`` has the columns part (text or null), id and leaf (see leaf_digest);
    rows of a part are ordered by id, null first, equal ids by leaf.  While
    several nodes are left, every ``fanout`` neighbours become the SHA-256 of
    their digests, even if the last run has one node only.  The roots of the
    parts, ordered by part, are the leaves of the tree above.  Repeated rows are
    leaves of their own.  Other columns are kept, except those named like a result."""
    rows = rows.drop(*RESULTS)
    # The text of a part after a mark, so that null comes before the empty text and joins find it.
    tree = F.coalesce(F.concat(F.lit("1"), F.col("part")), F.lit("0"))
    keyed = rows.select(tree.alias("tree"), F.col("id").alias("_id"), "leaf", F.struct(*rows.columns).alias("row"))
    leaves, blocks = climbed(positions(keyed, ["tree"], ["_id", "leaf"]), fanout)

    subroots = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("below"), F.col("node").alias("leaf"))
    tops, top_blocks = climbed(positions(subroots, ["tree"], ["below"]), fanout)
    roots = lambda root: [F.col("node").alias("subroot"), F.col(root).alias("root")]
    above = proven(tops, top_blocks.select("tree", "block", *roots("node"), "before", "after"), fanout, "below")
    above = above.select(F.col("below").alias("tree"), "root", F.col("before").alias("_before"), F.col("after").alias("_after"))
    blocks = blocks.join(above, "tree").select("tree", "block", *roots("root"), F.concat("before", "_before").alias("before"), F.concat("after", "_after").alias("after"))
    return proven(leaves, blocks, fanout, "row").select("row.*", *RESULTS)
