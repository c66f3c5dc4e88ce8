"""Hard negatives for contrastive training: close vectors of another label, by one-bit codes.

Vectors are compared by integer inner product.  Each is rotated at random and
kept as the signs of its parts, with the length of its projection on those
signs.  A product with an anchor is then estimated by counting bits.  The part
of the vector that the signs miss is at right angles to them, so by the
Cauchy-Schwarz inequality the estimate is off by a known amount at most.  Only
rows whose interval reaches the best ones are scored in full.

Anchors and rows meet in tiles.  A task returns a few best rows per anchor,
however many rows are equally close.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.session import materialize

#: Rows and anchors that meet in one task, and anchors whose products are estimated at a time.
ROW_TILE, ANCHOR_TILE, STRIP = 4096, 8192, 64
#: Bits to which an anchor's rotated parts are rounded for counting.
PLANES = 8
#: Random sign flips before each of the transforms that make up the rotation.
ROTATIONS = 3
#: Products up to this size are exact in double precision.
EXACT = float(1 << 53)


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Rows of ``vectors`` after a fixed random rotation, filled up to a power of two of at least 64 parts."""
    n, d = vectors.shape
    width = max(64, 1 << (d - 1).bit_length())
    out = np.zeros((n, width))
    out[:, :d] = vectors
    signs = np.random.default_rng(width).choice((-1.0, 1.0), (ROTATIONS, width))
    for flips in signs:
        out *= flips
        half = 1
        while half < width:
            pairs = out.reshape(n, -1, 2, half)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(n, width)
            half *= 2
        out /= np.sqrt(width)
    return out


def sign_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(code, along, across)``: packed signs of the rotated vectors, and their lengths along and across those signs."""
    turned = rotated(vectors)
    along = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
    across = np.sqrt(np.maximum((turned**2).sum(axis=1) - along**2, 0))
    return np.packbits(turned > 0, axis=1).view(np.uint64), along, across


def product_bounds(anchors: np.ndarray, code: np.ndarray, along: np.ndarray, across: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of each anchor's product with each coded vector."""
    turned = rotated(anchors)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**PLANES - 1), 1e-300)
    level = np.rint((turned - low) / step).astype(np.uint8)
    rounded = low + step * level
    off = np.sqrt(((turned - rounded) ** 2).sum(axis=1, keepdims=True))
    counts = np.zeros((len(anchors), len(code)))
    for k in range(PLANES):
        plane = np.packbits(level >> k & 1, axis=1).view(np.uint64)
        for word in range(code.shape[1]):
            counts += np.bitwise_count(plane[:, word, None] & code[None, :, word]) * float(1 << k)
    ones = np.bitwise_count(code).sum(axis=1)
    on_signs = (2 * (low * ones + step * counts) - rounded.sum(axis=1, keepdims=True)) / np.sqrt(turned.shape[1])
    length = np.sqrt((turned**2).sum(axis=1, keepdims=True))
    beside = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(on_signs) - off, 0) ** 2, 0))
    slack = along * off + beside * across + 1e-9 * (1 + length * np.hypot(along, across))
    return on_signs * along - slack, on_signs * along + slack


def exact_products(anchor: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer products; in double precision where that is exact."""
    if len(vectors) and np.abs(vectors).max() * np.abs(anchor).sum() < EXACT:
        return (vectors @ anchor).astype(np.int64)
    return vectors.astype(np.int64) @ anchor.astype(np.int64)


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, smaller ids first among equals."""
    return np.lexsort((ids, -score))[:k]


def _may_be_best(low: np.ndarray, high: np.ndarray, sure: np.ndarray, k: int) -> np.ndarray:
    """Rows whose upper bound reaches the ``k``-th best lower bound among the ``sure`` ones."""
    floor = np.partition(low[sure], -k)[-k] if sure.sum() >= k else -np.inf
    return high >= floor


class Tile:
    """The rows and anchors of one task."""

    def __init__(self, rows: pa.Table, anchors: pa.Table):
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = self._matrix(rows["v"], len(self.ids)).astype(np.float64)
        self.code = self._matrix(rows["code"], len(self.ids)).view(np.uint64)
        self.along, self.across = rows["along"].to_numpy(), rows["across"].to_numpy()
        self.anchors, self.anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        self.anchor_vectors = self._matrix(anchors["v"], len(self.anchors)).astype(np.float64)

    @staticmethod
    def _matrix(lists: pa.ChunkedArray, n: int) -> np.ndarray:
        return np.ascontiguousarray(lists.combine_chunks().flatten().to_numpy().reshape(n, -1))

    def bounds(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(anchor, lower, upper)`` for each anchor in turn."""
        for first in range(0, len(self.anchors), STRIP):
            low, high = product_bounds(self.anchor_vectors[first : first + STRIP], self.code, self.along, self.across)
            for i in range(len(low)):
                yield first + i, low[i], high[i]

    def positives(self, k: int) -> Iterator[tuple[int, int, int]]:
        """``(anchor, row, score)`` of the best ``k`` rows with each anchor's label."""
        for i, low, high in self.bounds():
            same = (self.labels == self.anchor_labels[i]) & (self.ids != self.anchors[i])
            open_ = np.flatnonzero(same & _may_be_best(low, high, same, k))
            score = exact_products(self.anchor_vectors[i], self.vectors[open_])
            for j in _best(score, self.ids[open_], k):
                yield self.anchors[i], self.ids[open_[j]], score[j]

    def negatives(self, found: list[list[dict]], k: int, share: tuple[int, int]) -> Iterator[tuple[int, int, int, int, int]]:
        """``(anchor, positive, its score, row, score)``: the best ``k`` rows of other labels within each positive's range."""
        num, den = share
        for i, low, high in self.bounds():
            other = self.labels != self.anchor_labels[i]
            open_ = np.zeros(len(other), bool)
            for top in {p["score"] for p in found[i]}:
                least = num * top / den
                fits = other & (high >= least) & (low <= top)
                open_ |= fits & _may_be_best(low, high, fits & (low >= least) & (high <= top), k)
            open_ = np.flatnonzero(open_)
            score = exact_products(self.anchor_vectors[i], self.vectors[open_])
            for p in found[i]:
                fits = np.flatnonzero((score <= p["score"]) & (den * score >= num * p["score"]))
                for j in fits[_best(score[fits], self.ids[open_[fits]], k)]:
                    yield self.anchors[i], p["id"], p["score"], self.ids[open_[j]], score[j]


def _table(rows: Iterator[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table([pa.array(np.array(c, np.int64)) for c in columns], names)


def _coded(rows: DataFrame) -> DataFrame:
    """``rows`` of ``(id, label, v)`` with their sign codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("v").value_lengths().to_numpy()
            # Vectors of one length are coded together.
            for d in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == d)))
                code, along, across = sign_codes(part.column("v").flatten().to_numpy().reshape(part.num_rows, d).astype(np.float64))
                ends = np.arange(part.num_rows + 1, dtype=np.int32) * code.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(code.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(along), pa.array(across)], ["id", "label", "v", "code", "along", "across"])

    return rows.mapInArrow(run, "id long, label long, v array<long>, code array<long>, along double, across double")


def _first(rows: DataFrame, keys: list[str], score: str, row: str, k: int, name: str) -> DataFrame:
    """The ``k`` highest scores per key, numbered from 1."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), F.asc(row)))
    return rows.withColumn(name, rank).where(F.col(name) <= k)


def mine_hard_negatives(
    rows: DataFrame, anchor_step: int = 100, positives: int = 5, negatives: int = 5, least_share: tuple[int, int] = (80, 100), scale: int = 256
) -> DataFrame:
    """Hard negatives of every anchor: ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``rows`` have ``vec_id``, ``embedding`` and ``label``.  Anchors are the rows
    whose id is divisible by ``anchor_step``.  Parts become ``floor(scale * x)``, and a
    score is the integer product with the anchor.  An anchor's positives are the
    best rows of its label; for each, the best rows of other labels follow that
    score between ``least_share`` of it and all of it.  Smaller ids win ties.

    Rows with a null id, label or vector, an empty vector, or a null or
    non-finite part take no part.  Of rows that repeat an id, that of the smallest
    label and vector counts.  Vectors of different length are not compared.
    Products must fit into 64 bits.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.size("v") > 0
    finite &= F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), v.alias("v"))
    good = good.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & finite)
    whole = F.transform("v", lambda x: F.floor(x * scale).cast("long"))
    single = good.select("id", F.struct("label", whole.alias("v")).alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    coded = materialize(_coded(single.select("id", "row.label", "row.v"))).withColumn("d", F.size("v"))
    anchor = F.col("id") % anchor_step == 0
    tiles = coded.groupBy(F.col("d").alias("of")).agg(
        F.ceil(F.count(F.lit(1)) / ROW_TILE).alias("row_tiles"), F.ceil((F.count_if(anchor) + 1) / ANCHOR_TILE).alias("anchor_tiles")
    )
    tiled = coded.join(tiles, F.col("d") == F.col("of"))

    def dealt(table: DataFrame, own: str, others: str) -> DataFrame:
        """Each row once for every tile of the other side."""
        mine = F.pmod(F.xxhash64("id"), own).alias(own[:-1])
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)).alias(others[:-1])
        # New names, even if equal, tell the two sides of a join apart.
        kept = [F.col(c).alias(c) for c in table.columns if c not in tiles.columns]
        return table.select(*kept, mine, every).groupBy("d", "row_tile", "anchor_tile")

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["anchor_id", "positive_id", "positive_score"]
        return _table(Tile(left, right).positives(positives) if len(left) and len(right) else iter(()), names)

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        empty = not len(left) or not len(right)
        return _table(iter(()) if empty else Tile(left, right).negatives(right["found"].to_pylist(), negatives, least_share), names)

    types = "anchor_id long, positive_id long, positive_score long"
    near = dealt(tiled, "row_tiles", "anchor_tiles").cogroup(dealt(tiled.where(anchor), "anchor_tiles", "row_tiles")).applyInArrow(find_positives, types)
    best = _first(near, ["anchor_id"], "positive_score", "positive_id", positives, "place").groupBy("anchor_id")
    best = materialize(best.agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("found")))
    ready = tiled.join(best, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    types += ", negative_id long, negative_score long"
    hard = dealt(tiled, "row_tiles", "anchor_tiles").cogroup(dealt(ready, "anchor_tiles", "row_tiles")).applyInArrow(find_negatives, types)
    ranked = _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives, "rank")
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
