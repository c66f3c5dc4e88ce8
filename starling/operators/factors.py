"""Latent factors of ratings by alternating least squares, for models with many factors.

Most users and items have far fewer ratings than a model has factors.  Their
equations are then solved with one unknown per rating instead of one per factor,
which gives the same vector: ``Y' (Y Y' + c I)^-1 r = (Y' Y + c I)^-1 Y' r``.  So a
user with six ratings costs a system of six equations, not of 150.

Users and items are dealt into blocks.  In each half step a block of one side
sends every block of the other side the vectors that it has ratings for, once each.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.session import checkpoint_dir, materialize

#: Numbers that are gathered at a time while solving, and vectors in one row while they are written.
CELLS, STRIP = 4_000_000, 10_000
#: Iterations after which the lineage is cut.
CUT_AFTER = 5


@dataclass
class FactorModel:
    """Vectors ``(id, features)`` of users and items; the product of two is the predicted value."""

    user: str
    item: str
    userFactors: DataFrame
    itemFactors: DataFrame
    cold_start: str = "nan"

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``; without a vector it is NaN, or the row is dropped if ``cold_start`` says so."""
        how = "inner" if self.cold_start == "drop" else "left"
        users = self.userFactors.select(F.col("id").alias("_factor_user"), F.col("features").alias("_factors_x"))
        items = self.itemFactors.select(F.col("id").alias("_factor_item"), F.col("features").alias("_factors_y"))
        joined = rows.join(users, F.col(self.user) == F.col("_factor_user"), how).join(items, F.col(self.item) == F.col("_factor_item"), how)
        product = F.aggregate(F.zip_with("_factors_x", "_factors_y", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda a, x: a + x)
        return joined.select(*rows.columns, F.coalesce(product, F.lit(float("nan"))).cast("float").alias("prediction"))


def solve(vectors: np.ndarray, column: np.ndarray, value: np.ndarray, ends: np.ndarray, reg: float) -> np.ndarray:
    """Ridge solutions, one row for each run of ratings between ``ends``; the penalty is ``reg`` times their number.

    Rating ``k`` is ``value[k]``, given to the owner of ``vectors[column[k]]``.
    """
    rank, sizes = vectors.shape[1], np.diff(ends)
    out = np.zeros((len(sizes), rank), np.float32)
    for n in np.unique(sizes[sizes > 0]):
        mine = np.flatnonzero(sizes == n)
        if n < rank:
            for part in np.array_split(mine, -(-len(mine) * n * rank // CELLS)):
                at = ends[part][:, None] + np.arange(n)
                y = vectors[column[at]].astype(np.float64)
                inner = y @ y.transpose(0, 2, 1) + reg * n * np.eye(n)
                out[part] = (np.linalg.solve(inner, value[at][:, :, None]).transpose(0, 2, 1) @ y)[:, 0]
            continue
        for one in mine:
            left, right = reg * n * np.eye(rank), np.zeros(rank)
            for at in range(ends[one], ends[one + 1], CELLS // rank):
                here = slice(at, min(at + CELLS // rank, ends[one + 1]))
                y = vectors[column[here]].astype(np.float64)
                left += y.T @ y
                right += value[here] @ y
            out[one] = np.linalg.solve(left, right)
    return out


def _block(key: int) -> int:
    return key


def _sides(ratings: DataFrame, own: str, other: str, value: str, blocks: int) -> RDD:
    """``(block, ("ratings", ids, ends, column, values, needed))`` with the ratings of each block of ``own``.

    ``needed`` lists the ids wanted from each block of ``other``; ``column`` counts through them.
    """

    def build(group: pa.Table) -> pa.Table:
        mine, theirs, given = (group[c].to_numpy() for c in ("own", "other", "value"))
        order = np.argsort(mine, kind="stable")
        ids, starts = np.unique(mine[order], return_index=True)
        wanted = np.unique(theirs)
        wanted = wanted[np.argsort(wanted % blocks, kind="stable")]
        by_id = np.argsort(wanted)
        column = by_id[np.searchsorted(wanted, theirs[order], sorter=by_id)]
        needed = np.split(wanted, np.searchsorted(wanted % blocks, np.arange(1, blocks)))
        held = ("ratings", ids, np.r_[starts, len(mine)], column.astype(np.int32), given[order], needed)
        return pa.table([pa.array([int(mine[0] % blocks)], pa.int32()), pa.array([pickle.dumps(held)], pa.binary())], ["block", "held"])

    rows = ratings.select(F.col(own).cast("int").alias("own"), F.col(other).cast("int").alias("other"), F.col(value).cast("double").alias("value"))
    grouped = rows.groupBy(F.pmod("own", F.lit(blocks)).alias("block")).applyInArrow(build, "block int, held binary")
    held = grouped.rdd.map(lambda row: (row.block, pickle.loads(row.held))).partitionBy(blocks, _block)
    return held.persist(StorageLevel.MEMORY_AND_DISK)


def _routes(held: RDD, asking: RDD, blocks: int) -> RDD:
    """``(block, ("routes", [(to, places)]))``: which of its vectors a block of ``held`` sends to each block of ``asking``."""

    def ask(row):
        return [(block, ("asked", row[0], ids)) for block, ids in enumerate(row[1][5]) if len(ids)]

    def place(rows: Iterator) -> Iterator:
        known, asked = {}, []
        for block, what in rows:
            if what[0] == "ratings":
                known[block] = what[1]
            else:
                asked.append((block, what))
        for block, ids in known.items():
            yield block, ("routes", [(to, np.searchsorted(ids, wanted)) for b, (_, to, wanted) in asked if b == block])

    return held.union(asking.flatMap(ask).partitionBy(blocks, _block)).mapPartitions(place, True).persist(StorageLevel.MEMORY_AND_DISK)


def _half_step(vectors: RDD, routes: RDD, held: RDD, blocks: int, rank: int, reg: float) -> RDD:
    """Vectors of the side that ``held`` has the ratings of, from those of the other side."""

    def send(rows: Iterator) -> Iterator:
        ways, found = {}, {}
        for block, what in rows:
            (ways if what[0] == "routes" else found)[block] = what[1]
        for block, matrix in found.items():
            for to, places in ways[block]:
                yield to, ("sent", block, matrix[places])

    def fit(rows: Iterator) -> Iterator:
        rated, sent = {}, {}
        for block, what in rows:
            if what[0] == "ratings":
                rated[block] = what
                sent[block] = np.empty((sum(map(len, what[5])), rank), np.float32)
            else:
                start = sum(map(len, rated[block][5][: what[1]]))
                sent[block][start : start + len(what[2])] = what[2]
        for block, (_, _, ends, column, value, _) in rated.items():
            yield block, ("vectors", solve(sent[block], column, value, ends, reg))

    messages = routes.union(vectors).mapPartitions(send).partitionBy(blocks, _block)
    return held.union(messages).mapPartitions(fit, True)


def _table(held: RDD, vectors: RDD, like: DataFrame, rank: int) -> DataFrame:
    """``(id, features)`` of all blocks."""

    def pack(rows: Iterator) -> Iterator:
        ids = {}
        for block, what in rows:
            if what[0] == "ratings":
                ids[block] = what[1]
                continue
            for at in range(0, len(what[1]), STRIP):
                yield bytearray(ids[block][at : at + STRIP].astype(np.int32).tobytes()), bytearray(what[1][at : at + STRIP].tobytes())

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, flat in zip(batch.column("ids"), batch.column("flat")):
                keys, numbers = np.frombuffer(ids.as_py(), np.int32), np.frombuffer(flat.as_py(), np.float32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * rank), pa.array(numbers))
                yield pa.RecordBatch.from_arrays([pa.array(keys), lists], ["id", "features"])

    packed = like.sparkSession.createDataFrame(held.union(vectors).mapPartitions(pack), "ids binary, flat binary")
    return materialize(packed.mapInArrow(unpack, "id int, features array<float>"))


def fit_factors(
    ratings: DataFrame, user: str, item: str, value: str, rank: int, max_iter: int, reg: float, blocks: int, seed: int = 42, cold_start: str = "nan",
) -> FactorModel:
    """Fit ``value`` as the product of a user's and an item's vector; ids are integers.

    The penalty of a vector grows with its number of ratings.  Each user starts from a
    random direction that depends on ``seed`` and the block alone.
    """
    checkpoint_dir(ratings.sparkSession)
    users, items = _sides(ratings, user, item, value, blocks), _sides(ratings, item, user, value, blocks)
    from_users, from_items = _routes(users, items, blocks), _routes(items, users, blocks)

    def start(row):
        drawn = np.random.default_rng([seed, row[0]]).standard_normal((len(row[1][1]), rank)).astype(np.float32)
        return row[0], ("vectors", drawn / np.linalg.norm(drawn, axis=1, keepdims=True))

    x, kept = users.map(start, True), None
    for step in range(1, max_iter + 1):
        y = _half_step(x, from_users, items, blocks, rank, reg)
        if step == max_iter:
            y.persist(StorageLevel.MEMORY_AND_DISK)
        x = _half_step(y, from_items, users, blocks, rank, reg)
        if step % CUT_AFTER == 0 and step < max_iter:
            x.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
            x.count()
            if kept is not None:
                kept.unpersist()
            kept = x
    model = FactorModel(user, item, _table(users, x, ratings, rank), _table(items, y, ratings, rank), cold_start)
    for held in (users, items, from_users, from_items, y, *([kept] if kept is not None else [])):
        held.unpersist()
    return model
