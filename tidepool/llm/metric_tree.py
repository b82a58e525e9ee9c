"""Exact top-k inner products with an M-tree.

Inner products are searched as distances: with one more coordinate that lifts
every vector to the same length, the largest product belongs to the nearest
vector.  Each shard of the vectors becomes a tree of pages.  A page keeps its
pivot, a covering radius, and each entry's distance to the pivot, so that the
triangle inequality rules out entries whose distance is never computed.
Pages are visited best first until none can hold a better vector.
"""

from __future__ import annotations

import heapq
import io
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidepool.llm.common import stored, table
from tidepool.session import parallelism

PAGE = 1024          # entries of a leaf page
FANOUT = 16          # children of an inner page at most
SHARD_ROWS = 16_384  # vectors of one tree
QUERY_BLOCK = 256   # queries that travel together


def distances(vectors: np.ndarray, lifts: np.ndarray, pivot: np.ndarray, lift: float) -> np.ndarray:
    gap = vectors.astype(np.float64) - pivot
    return np.sqrt((gap * gap).sum(axis=1) + (lifts - lift) ** 2)


def build_tree(ids: np.ndarray, vectors: np.ndarray, longest: float) -> dict[str, np.ndarray]:
    """An M-tree over the vectors, as flat arrays: pages refer to a range of
    ``children`` (inner pages) or of the reordered vectors (leaves)."""
    lifts = np.sqrt(np.maximum(longest - (vectors.astype(np.float64) ** 2).sum(axis=1), 0))
    pages: list[list[float]] = []   # pivot row, radius, distance to the parent's pivot, leaf?, start, stop
    children: list[int] = []
    order: list[np.ndarray] = []
    to_pivot: list[np.ndarray] = []
    placed = 0
    page_of = [(np.arange(len(ids)), 0, 0.0, -1)]
    waiting: dict[int, list[int]] = {}
    while page_of:
        rows, pivot, from_parent, parent = page_of.pop()
        away = distances(vectors[rows], lifts[rows], vectors[pivot], lifts[pivot])
        number = len(pages)
        waiting.setdefault(parent, []).append(number)
        if len(rows) <= PAGE:
            pages.append([pivot, away.max(initial=0), from_parent, 1, placed, placed + len(rows)])
            order.append(rows)
            to_pivot.append(away)
            placed += len(rows)
            continue
        pages.append([pivot, away.max(), from_parent, 0, 0, 0])
        fanout = min(FANOUT, -(-2 * len(rows) // PAGE))
        pivots = rows[np.linspace(0, len(rows) - 1, fanout).astype(int)]
        nearest = np.argmin([distances(vectors[rows], lifts[rows], vectors[p], lifts[p]) for p in pivots], axis=0)
        if np.bincount(nearest).max() > 0.9 * len(rows):  # copies of few vectors: any even split will do
            nearest = np.arange(len(rows)) * fanout // len(rows)
        for child in range(fanout):
            if len(part := rows[nearest == child]):
                near = distances(vectors[pivots[child]][None], lifts[pivots[child]][None], vectors[pivot], lifts[pivot])[0]
                page_of.append((part, pivots[child], near, number))
    for number, page in enumerate(pages):
        if not page[3]:
            page[4], page[5] = len(children), len(children) + len(waiting[number])
            children += waiting[number]
    rows = np.concatenate(order)
    facts = np.array(pages, dtype=np.float64)
    return {
        "ids": ids[rows], "vectors": vectors[rows], "to_pivot": np.concatenate(to_pivot), "children": np.array(children, dtype=np.int64),
        "pivots": vectors[facts[:, 0].astype(int)], "lifts": lifts[facts[:, 0].astype(int)], "radius": facts[:, 1],
        "from_parent": facts[:, 2], "leaf": facts[:, 3].astype(bool), "start": facts[:, 4].astype(int), "stop": facts[:, 5].astype(int),
        "longest": np.array(longest),
    }


def search_tree(tree: dict[str, np.ndarray], query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` largest inner products, best first, ties to
    the smaller id, without the vector whose id is the query's own."""
    query = query.astype(tree["vectors"].dtype)
    base = float((query.astype(np.float64) ** 2).sum()) + float(tree["longest"])
    slack = 1e-6 * (1 + math.sqrt(base))  # of floating-point distances
    best_ids, best_scores, reach = np.empty(0, np.int64), np.empty(0, query.dtype), math.inf
    first = float(distances(tree["pivots"][:1], tree["lifts"][:1], query, 0.0)[0])
    pages = [(max(first - tree["radius"][0], 0), 0, first)]
    while pages and pages[0][0] <= reach:
        _, page, away = heapq.heappop(pages)
        span = slice(tree["start"][page], tree["stop"][page])
        if not tree["leaf"][page]:
            inner = tree["children"][span]
            inner = inner[np.abs(away - tree["from_parent"][inner]) - tree["radius"][inner] <= reach]
            for child, near in zip(inner, distances(tree["pivots"][inner], tree["lifts"][inner], query, 0.0)):
                if near - tree["radius"][child] <= reach:
                    heapq.heappush(pages, (max(near - tree["radius"][child], 0), int(child), float(near)))
            continue
        open_ = np.flatnonzero(np.abs(away - tree["to_pivot"][span]) <= reach)
        if 4 * len(open_) > span.stop - span.start:  # cheaper than picking vectors out
            ids, scores = tree["ids"][span], tree["vectors"][span] @ query
        else:
            ids, scores = tree["ids"][span][open_], tree["vectors"][span][open_] @ query
        better = (ids != query_id) & (scores >= (best_scores[-1] if len(best_scores) == k else -math.inf))
        ids, scores = np.concatenate([best_ids, ids[better]]), np.concatenate([best_scores, scores[better]])
        top = np.lexsort((ids, -scores))[:k]
        best_ids, best_scores = ids[top], scores[top]
        if len(top) == k:
            reach = math.sqrt(max(base - 2.0 * float(best_scores[-1]), 0)) + slack
    return best_ids, best_scores.astype(np.int64)


def pack(arrays: dict[str, np.ndarray]) -> bytes:
    np.savez(out := io.BytesIO(), **arrays)
    return out.getvalue()


def unpack(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return dict(arrays)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return out


def integer_vectors(embeddings: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, vector) with every component x as floor(scale * x).  Rows without
    an id, null vectors and vectors with a null or non-finite component are left out."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (embeddings.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(finite)
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def top_k(queries: DataFrame, candidates: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both tables have (id long, vector array<long>).  Ties go to the smaller
    id; a candidate with the query's id is not its own neighbour; repeated
    rows count once; missing components of a shorter vector count as 0.
    Returns query_id, rank, vec_id, score; nothing for empty tables."""
    spark = candidates.sparkSession
    candidates, queries = candidates.dropDuplicates(), queries.dropDuplicates()
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    (count, width, longest), (asked, widest, furthest) = (rows.agg(F.count("*"), F.max(F.size("vector")), F.max(length)).first() for rows in (candidates, queries))
    width = max(width or 0, widest or 0, 1)
    largest = max(longest or 0, furthest or 0)  # no product or partial sum is larger
    kind = np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64  # exact for integers of that size
    shards, blocks = max(1, -(-count // shard_rows)), max(1, -(-asked // QUERY_BLOCK))
    copies = min(blocks, max(1, 2 * parallelism(spark) // shards))  # of each tree, to use every core

    def grow(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        tree = build_tree(rows["id"].to_numpy(np.int64), matrix(rows["vector"], width).astype(kind), longest)
        return pd.DataFrame({"shard": [int(key[0])], "tree": [pack(tree)]})

    def block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [int(key[0])], "queries": [pack({"ids": rows["id"].to_numpy(np.int64), "vectors": matrix(rows["vector"], width)})]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, asked_data in zip(batch["tree"], batch["queries"]):
                tree, some = unpack(data), unpack(asked_data)
                found = [search_tree(tree, int(query_id), query, k) for query_id, query in zip(some["ids"], some["vectors"])]
                yield pd.DataFrame({"query_id": np.repeat(some["ids"], [len(ids) for ids, _ in found]),
                                    "vec_id": np.concatenate([ids for ids, _ in found]), "score": np.concatenate([scores for _, scores in found])})

    spread = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    trees = stored(candidates.groupBy(spread(shards).alias("shard")).applyInPandas(grow, "shard int, tree binary"), "trees")
    asked_blocks = queries.groupBy(spread(blocks).alias("block")).applyInPandas(block, "block int, queries binary")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    trees = trees.withColumn("copy", every(copies)).repartition(shards * copies, "shard", "copy")
    asked_blocks = (asked_blocks.withColumn("copy", F.col("block") % copies).withColumn("shard", every(shards))
                    .repartition(shards * copies, "shard", "copy"))
    found = trees.join(asked_blocks, ["shard", "copy"]).select("tree", "queries").mapInPandas(search, "query_id long, vec_id long, score long")
    best = F.row_number().over(_by_score())
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _by_score() -> WindowSpec:
    return Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 20, scale: int = 64, every: int = 20) -> DataFrame:
    """For every embedding whose id is divisible by ``every``: the ``k``
    embeddings with the largest inner product of floor(scale * x) components."""
    vectors = integer_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", scale)
    return top_k(vectors.where(F.col("id") % every == 0), vectors, k)
