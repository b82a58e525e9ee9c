"""Items alike in taste: cosine similarity between the columns of a rating matrix.

The matrix is cut into blocks of users and items.  A task takes two blocks of
items and adds up their products over all blocks of users, one after the other,
so its memory is bounded by the block sizes however many users there are.  It
then knows the similarity of all pairs between its items and passes only the
best of each item on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USERS = 16384  # user ids in a block
ITEMS = 2048   # item ids in a block
ACTIVE = 16384  # pairs of a user's items between two blocks, from which on whole rows are multiplied
AT_ONCE = 1 << 21  # pairs that are added up together
CELL = np.dtype([("user", np.int32), ("item", np.int32), ("value", np.float64)])


def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The cells of one block as bytes, ordered by user."""
    cells = np.empty(len(rows), CELL)
    cells["user"], cells["item"], cells["value"] = rows["user_id"] - key[0] * USERS, rows["item_id"] - key[1] * ITEMS, rows["value"]
    return pd.DataFrame({"user_block": [key[0]], "item_block": [key[1]], "cells": [np.sort(cells, order=["user", "item"]).tobytes()]})


class Products:
    """Sums over users for all pairs between two blocks of items."""

    def __init__(self) -> None:
        self.product, self.common = np.zeros((ITEMS, ITEMS)), np.zeros((ITEMS, ITEMS), np.int32)
        self.squares = np.zeros((2, ITEMS))

    def add(self, first: np.ndarray, second: np.ndarray) -> None:
        """Take in the cells of one block of users."""
        for squares, cells in zip(self.squares, (first, second)):
            squares += np.bincount(cells["item"], cells["value"] ** 2, ITEMS)
        rated = [np.bincount(cells["user"], minlength=USERS) for cells in (first, second)]
        active = np.flatnonzero(rated[0] * rated[1] >= ACTIVE)
        for start in range(0, len(active), 512):
            self._add_rows(active[start:start + 512], first, second)
        others = first[rated[0][first["user"]] * rated[1][first["user"]] < ACTIVE]
        begins = np.cumsum(rated[1]) - rated[1]
        ends = np.cumsum(rated[1][others["user"]])
        at = 0
        while at < len(others):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + AT_ONCE)))
            self._add_pairs(others[at:stop], second, rated[1], begins)
            at = stop

    def _add_rows(self, users: np.ndarray, *blocks: np.ndarray) -> None:
        values = []
        for cells in blocks:
            cells = cells[np.isin(cells["user"], users)]
            rows = np.zeros((2, len(users), ITEMS))
            rows[:, np.searchsorted(users, cells["user"]), cells["item"]] = cells["value"], np.ones(len(cells))
            values.append(rows)
        self.product += values[0][0].T @ values[1][0]
        self.common += (values[0][1].T @ values[1][1]).astype(np.int32)

    def _add_pairs(self, first: np.ndarray, second: np.ndarray, rated: np.ndarray, begins: np.ndarray) -> None:
        times = rated[first["user"]]
        one = np.repeat(np.arange(len(first)), times)
        other = np.arange(len(one)) + np.repeat(begins[first["user"]] - np.cumsum(times) + times, times)
        place = first["item"][one].astype(np.int64) * ITEMS + second["item"][other]
        np.add.at(self.product.reshape(-1), place, first["value"][one] * second["value"][other])
        np.add.at(self.common.reshape(-1), place, 1)

    def best(self, block_a: int, block_b: int, n: int, least_common: int) -> Iterator[pd.DataFrame]:
        """The ``n`` most similar items that each item has in the other block."""
        for product, common, (own, norms), (block, others) in (
                (self.product, self.common, self.squares, (block_a, block_b)), (self.product.T, self.common.T, self.squares[::-1], (block_b, block_a)))[:1 + (block_a != block_b)]:
            for start in range(0, ITEMS, 256):
                part = slice(start, start + 256)
                near = (common[part] >= least_common) & (product[part] > 0)
                if block == others:
                    near[np.arange(256), np.arange(start, start + 256)] = False
                likeness = np.zeros(near.shape)
                np.divide(product[part], np.sqrt(own[part, None]) * np.sqrt(norms), out=likeness, where=near)
                rounded = np.where(near, likeness.round(12), -1)
                places = np.argsort(-rounded, axis=1, kind="stable")[:, :n]
                item, rank = np.nonzero(np.take_along_axis(near, places, 1))
                other = places[item, rank]
                yield pd.DataFrame({"item_id": block * ITEMS + start + item, "similar_item": others * ITEMS + other, "similarity": likeness[item, other],
                                    "rounded": rounded[item, other], "common_users": common[part][item, other]})


def similar_items(ratings: DataFrame, n: int = 10, least_common: int = 5) -> DataFrame:
    """The ``n`` most similar items of each item: ``item_id, pos, similar_item,
    similarity, common_users``.

    ``ratings`` has one row per user and item with a centred ``value``.  Pairs
    need ``least_common`` users who rated both and a similarity above 0; ties
    (to 12 decimals) go to the smaller id.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, users, sums, sides = None, None, None, {}
        none = np.empty(0, CELL)

        def add() -> None:
            sums.add(*(sides.get(block, none) for block in pair))

        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            if (row.block_a, row.block_b, row.user_block) != (*(pair or (None, None)), users):
                if pair:
                    add()
                if (row.block_a, row.block_b) != pair:
                    if pair:
                        yield from sums.best(*pair, n, least_common)
                    pair, sums = (row.block_a, row.block_b), Products()
                users, sides = row.user_block, {}
            sides[row.item_block] = np.frombuffer(row.cells, CELL)
        if pair:
            add()
            yield from sums.best(*pair, n, least_common)

    block = lambda column, size: F.floor(F.col(column) / size).cast("int")
    blocks = (ratings.groupBy(block("user_id", USERS).alias("user_block"), block("item_id", ITEMS).alias("item_block"))
              .applyInPandas(packed, "user_block int, item_block int, cells binary"))
    other = ratings.select(block("item_id", ITEMS).alias("other")).distinct()
    pairs = blocks.join(F.broadcast(other)).select("*", F.least("item_block", "other").alias("block_a"), F.greatest("item_block", "other").alias("block_b")).drop("other")
    found = (pairs.repartition("block_a", "block_b").sortWithinPartitions("block_a", "block_b", "user_block")
             .mapInPandas(compare, "item_id int, similar_item int, similarity double, rounded double, common_users bigint"))
    order = Window.partitionBy("item_id").orderBy(F.desc("rounded"), "similar_item")
    return found.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= n).select("item_id", "pos", "similar_item", "similarity", "common_users")
