"""Near-duplicate embeddings by quantised tile products with rigorous error bounds.

Vectors are scaled to length 1 and rounded to signed bytes.  Tiles of them are
multiplied whole; the rounding error of each vector is known, so every product
comes with a bound on its own error.  Only pairs that the bound leaves open are
computed again in double precision.  Equal vectors are compared once, and a
task returns counts and groups, never the pairs of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.tables import read_table
from starling.operators.graph import connected_components
from starling.session import materialize

#: Vectors in a tile, and rows of a tile that are multiplied at a time.
TILE, STRIP = 8192, 256
#: Dimensions whose byte products add up exactly in single precision.
EXACT_DIMENSIONS = (1 << 24) // 127**2


class Tile:
    """Unit vectors with their byte codes, scales and rounding errors."""

    def __init__(self, vectors: np.ndarray):
        peak = np.abs(vectors).max(axis=1, keepdims=True)
        scaled = vectors / peak
        self.unit = scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))
        self.scale = np.abs(self.unit).max(axis=1) / 127
        self.codes = np.rint(self.unit / self.scale[:, None]).astype(np.int8)
        self.error = np.sqrt(((self.unit - self.codes * self.scale[:, None]) ** 2).sum(axis=1)) + 1e-12
        self.wide = self.codes.astype(np.float32)

    def products(self, rows: slice, other: Tile) -> np.ndarray:
        """Exact integer products of byte codes."""
        parts = [slice(k, k + EXACT_DIMENSIONS) for k in range(0, self.wide.shape[1], EXACT_DIMENSIONS)]
        out = self.wide[rows, parts[0]] @ other.wide[:, parts[0]].T
        for p in parts[1:]:
            out = out + (self.wide[rows, p] @ other.wide[:, p].T).astype(np.float64)
        return out


def links_between(a: Tile, b: Tile, threshold: float, same: bool):
    """Yield ``(i, j)`` arrays of all pairs with a cosine of ``threshold`` or more; within one tile ``i < j``."""
    for first in range(0, len(a.codes), STRIP):
        rows = slice(first, first + STRIP)
        product = a.products(rows, b)
        # The least product that may do, whatever the column.
        floor = (threshold - a.error[rows] - (1 + a.error[rows]) * b.error.max()) / (a.scale[rows] * b.scale.max())
        if threshold > 0:
            i, j = np.nonzero(product >= floor[:, None])
        else:
            i, j = np.indices(product.shape).reshape(2, -1)
        near = product[i, j] * a.scale[i + first] * b.scale[j]
        i = i + first
        bound = a.error[i] + (1 + a.error[i]) * b.error[j]
        keep = near + bound >= threshold
        if same:
            keep &= i < j
        i, j, near, bound = i[keep], j[keep], near[keep], bound[keep]
        sure = near - bound >= threshold
        for k in range(0, len(i), 1 << 16):
            part = np.flatnonzero(~sure[k : k + (1 << 16)]) + k
            sure[part] = np.einsum("nd,nd->n", a.unit[i[part]], b.unit[j[part]]) >= threshold
        yield i[sure], j[sure]


def join_groups(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``parent`` (each item's root) after joining the groups of ``i`` and ``j``."""
    while True:
        a, b = parent[i], parent[j]
        if (a == b).all():
            return parent
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def _usable(v: str) -> str:
    finite = f"forall({v}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    return f"{v} IS NOT NULL AND {finite} AND exists({v}, x -> x != 0)"


def similar_vectors(rows: DataFrame, threshold: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(key, n_links, component)`` for every row.

    Two vectors link from a cosine of ``threshold`` on.  ``component`` is the
    smallest key reachable by links.  Null and zero vectors, vectors with null or
    non-finite parts and vectors of different length have no link.  Rows that
    repeat a key count as vectors of their own.
    """
    # Adding zero turns -0.0 into 0.0, which has the same direction but another hash.
    v = F.transform(F.col(vector).cast("array<double>"), lambda x: x + F.lit(0.0))
    all_rows = rows.select(F.col(key).alias("id"), v.alias("v")).withColumn("v", F.when(F.expr(_usable("v")), F.col("v")))
    good = all_rows.where("v IS NOT NULL")
    # Equal vectors form one class; its number is a hash of its place among few.
    classes = materialize(
        good.groupBy("v").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("copies")).withColumn("node", F.xxhash64("v"))
    )
    tiles = classes.groupBy(F.size("v").alias("d")).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    tiled = classes.join(F.broadcast(tiles), F.size("v") == F.col("d")).withColumn("tile", F.pmod("node", "tiles").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("o")
    spread = tiled.select("d", "tile", "node", "copies", "v", other).select(
        F.struct("d", F.least("tile", "o").alias("a"), F.greatest("tile", "o").alias("b")).alias("task"), "tile", "node", "copies", "v"
    )

    def compare(table: pa.Table) -> pa.Table:
        tile, node, copies = (table[c].to_numpy() for c in ("tile", "node", "copies"))
        vectors = table["v"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        sides = [np.flatnonzero(tile == t) for t in np.unique(tile)]
        a, b = sides[0], sides[-1]
        left = Tile(vectors[a])
        right = left if len(sides) == 1 else Tile(vectors[b])
        links, parent = np.zeros(len(tile), np.int64), np.arange(len(tile))
        task = table["task"][0].as_py()
        if len(sides) == 2 or task["a"] == task["b"]:
            for i, j in links_between(left, right, threshold, len(sides) == 1):
                i, j = a[i], b[j]
                links += np.bincount(i, copies[j], len(tile)).astype(np.int64) + np.bincount(j, copies[i], len(tile)).astype(np.int64)
                parent = join_groups(parent, i, j)
        some = np.flatnonzero(links)
        return pa.table({"node": node[some], "n": links[some], "root": node[parent[some]]})

    found = materialize(spread.groupBy("task").applyInArrow(compare, "node long, n long, root long"))
    groups = connected_components(found, "node", "root", "member", "group")
    counts = found.groupBy(F.col("node").alias("counted")).agg(F.sum("n").alias("n"))
    known = classes.join(counts, F.col("node") == F.col("counted"), "left").join(groups, F.col("node") == F.col("member"), "left")
    known = known.select("node", "low", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group", "node").alias("group"))
    least = known.groupBy(F.col("group").alias("g")).agg(F.min("low").alias("least"))
    known = materialize(known.join(least, F.col("group") == F.col("g")).select("node", "n_links", "least"))
    keyed = all_rows.select("id", F.when(F.col("v").isNotNull(), F.xxhash64("v")).alias("own"))
    return keyed.join(known, keyed["own"] == known["node"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("least", "id").alias("component")
    )


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates among all embeddings: ``vec_id``, ``n_links``, ``component_id`` and ``kept`` (one per group)."""
    found = similar_vectors(read_table(spark, base_dir, "embeddings"))
    return found.select(
        "vec_id", "n_links", F.col("component").alias("component_id"), F.col("vec_id").eqNullSafe(F.col("component")).alias("kept")
    )
