"""Nearest neighbours in the plane, exact, by equi-joins on grid cells.

Each position looks at its own grid cell and the eight around it.  It is done
when enough neighbours are closer than one cell side, since nothing outside the
nine cells can be closer.  The others go on in a grid of larger cells.  The first
grid is fine enough that no cell is crowded, and a position that goes on has few
others around it, so the number of pairs stays in proportion to the positions.

Places at one position are one position with its first few ids, as no more of
them can be among the nearest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.session import materialize

#: Most positions in a cell of the first grid, and the growth of the cell side between grids.
CROWDED, GROWTH = 64, 4


def _cell(value: str, side: float):
    return F.floor(F.col(value) / side).cast("long")


def _first_side(positions: DataFrame, span: float) -> float:
    """A cell side at which no cell is crowded."""
    side = span
    while side > span * 1e-12:
        most = positions.groupBy(_cell("x", side), _cell("y", side)).count().agg(F.max("count")).first()[0]
        if most <= CROWDED:
            break
        side /= GROWTH
    return side


def nearest_neighbours(places: DataFrame, key: str, x: str, y: str, k: int = 10) -> DataFrame:
    """``(key, rank, neighbour, distance)``: the ``k`` nearest other places of each, however far away.

    Equal distances go by key, smaller first.  Places without two finite
    coordinates are left out.  Keys must be distinct.
    """
    finite = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}) AND abs({c}) < double('infinity')" for c in ("x", "y"))
    rows = places.select(F.col(key).alias("id"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(finite)
    # -0.0 and 0.0 are one place.
    rows = materialize(rows.withColumn("x", F.col("x") + F.lit(0.0)).withColumn("y", F.col("y") + F.lit(0.0)))
    order = F.row_number().over(Window.partitionBy("x", "y").orderBy("id"))
    positions = rows.withColumn("nth", order).where(F.col("nth") <= k + 1).groupBy("x", "y").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    positions = materialize(positions)
    low_x, high_x, low_y, high_y = positions.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    span = 2 * max(high_x - low_x, high_y - low_y, 1e-9) if low_x is not None else 1.0
    side, left, found = _first_side(positions, span) if low_x is not None else span, positions.select("x", "y"), None
    closest = Window.partitionBy("x", "y").orderBy("distance", "id")
    around = F.array(*[F.lit(d).cast("long") for d in (-1, 0, 1)])
    while True:
        cells = positions.select(F.col("x").alias("px"), F.col("y").alias("py"), "ids", _cell("x", side).alias("a"), _cell("y", side).alias("b"))
        asked = left.select("x", "y", F.explode(F.transform(around, lambda d: d + _cell("x", side))).alias("a"))
        asked = asked.select("x", "y", "a", F.explode(F.transform(around, lambda d: d + _cell("y", side))).alias("b"))
        dx, dy = F.col("x") - F.col("px"), F.col("y") - F.col("py")
        pairs = asked.join(cells, ["a", "b"]).select("x", "y", F.sqrt(dx * dx + dy * dy).alias("distance"), F.explode("ids").alias("id"))
        best = pairs.withColumn("nth", F.row_number().over(closest)).where(F.col("nth") <= k + 1)
        lists = materialize(best.groupBy("x", "y").agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("near")))
        # The last grid has all positions in the nine cells around each.
        done = F.lit(side > span) | ((F.size("near") > k) & (F.get("near", F.lit(k))["distance"] < side * (1 - 1e-9)))
        found = lists.where(done) if found is None else found.unionByName(lists.where(done))
        left = lists.where(~done).select("x", "y")
        if side > span or left.isEmpty():
            break
        side *= GROWTH
    listed = rows.join(found, ["x", "y"]).select("id", F.posexplode(F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)).alias("rank", "n"))
    return listed.select(F.col("id").alias(key), (F.col("rank") + 1).alias("rank"), F.col("n.id").alias("neighbour"), F.col("n.distance").alias("distance"))
