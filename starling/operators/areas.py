"""Areas where places lie close together, exact, by equi-joins on grid cells.

A place is a core if it has enough places within reach.  Cores within reach of
each other, directly or through a chain of cores, form an area.  Cells are so
small that all places in one are within reach of each other.  So a cell with
enough places has only cores, and the cores of a cell share an area.  Only places in
thin cells count those around them, and only cells are linked, so a crowded town
costs no more than its number of places.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.graph import connected_components
from starling.session import materialize

#: Cells that can hold a place within reach lie at most two away in each direction.
OFFSETS = range(-2, 3)


def _distance(x: Column, y: Column, p: Column, q: Column) -> Column:
    return F.sqrt((x - p) * (x - p) + (y - q) * (y - q))


def _around(rows: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """Each row once per cell around its own, named ``(na, nb)``."""
    steps = F.array(*[F.struct(F.lit(i).cast("long").alias("i"), F.lit(j).cast("long").alias("j")) for i, j in offsets])
    stepped = rows.select("*", F.explode(steps).alias("step"))
    return stepped.select(*rows.columns, (F.col("a") + F.col("step.i")).alias("na"), (F.col("b") + F.col("step.j")).alias("nb"))


def _within_reach(asked: DataFrame, others: DataFrame, reach: float) -> DataFrame:
    """``(id, distance, other, oa, ob)`` for every other place within reach of an asked one, itself included."""
    near = others.select(F.col("a").alias("na"), F.col("b").alias("nb"), F.col("id").alias("other"), F.col("x").alias("p"), F.col("y").alias("q"))
    met = _around(asked.select("id", "x", "y", "a", "b"), [(i, j) for i in OFFSETS for j in OFFSETS]).join(near, ["na", "nb"])
    distance = _distance(F.col("x"), F.col("y"), F.col("p"), F.col("q"))
    return met.select("id", distance.alias("distance"), "other", F.col("na").alias("oa"), F.col("nb").alias("ob")).where(F.col("distance") <= reach)


def _cell_areas(cores: DataFrame, reach: float) -> DataFrame:
    """``(a, b, area)`` for every cell with cores; an area is named by its smallest core.

    Two cells are linked at once if their outermost cores are within reach.
    Other pairs of cells compare their cores only if they are not yet in one area,
    and only the cores that are within reach of the other cell's bounds.
    """
    point = F.struct("x", "y")
    ways = [F.col("x"), F.col("y"), F.col("x") + F.col("y"), F.col("x") - F.col("y")]
    outer = F.array(*[pick(point, way) for way in ways for pick in (F.min_by, F.max_by)])
    bounds = F.struct(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    cells = materialize(cores.groupBy("a", "b").agg(F.min("id").alias("head"), F.array_distinct(outer).alias("outer"), bounds.alias("box")))
    later = [(i, j) for i in OFFSETS for j in OFFSETS if (i, j) > (0, 0)]
    others = cells.select(F.col("a").alias("na"), F.col("b").alias("nb"), F.col("head").alias("head2"), F.col("outer").alias("outer2"), F.col("box").alias("box2"))

    def beyond(low: Column, high: Column, low2: Column, high2: Column) -> Column:
        return F.greatest(low2 - high, low - high2, F.lit(0.0))

    def gap(one: Column, two: Column) -> Column:
        """How far apart two boxes are."""
        dx = beyond(one["x0"], one["x1"], two["x0"], two["x1"])
        dy = beyond(one["y0"], one["y1"], two["y0"], two["y1"])
        return F.sqrt(dx * dx + dy * dy)

    # The margin keeps rounding from parting what is just within reach.
    close = reach * (1 + 1e-9)
    linked = F.exists("outer", lambda m: F.exists("outer2", lambda n: _distance(m["x"], m["y"], n["x"], n["y"]) <= reach))
    pairs = _around(cells, later).join(others, ["na", "nb"]).where(gap(F.col("box"), F.col("box2")) <= close)
    pairs = materialize(pairs.select("a", "b", "na", "nb", "head", "head2", "box", "box2", linked.alias("linked")))
    alone = cells.select("head", F.col("head").alias("head2"))
    first = materialize(connected_components(pairs.where("linked").select("head", "head2").union(alone), "head", "head2", "head", "part"))

    second = first.select(F.col("head").alias("head2"), F.col("part").alias("part2"))
    apart = pairs.where(~F.col("linked")).join(first, "head").join(second, "head2").where(F.col("part") != F.col("part2"))
    spot = F.struct(F.col("x").alias("x0"), F.col("x").alias("x1"), F.col("y").alias("y0"), F.col("y").alias("y1"))
    one = apart.join(cores.select("a", "b", "x", "y"), ["a", "b"]).where(gap(spot, F.col("box2")) <= close)
    two = cores.select(F.col("a").alias("na"), F.col("b").alias("nb"), F.col("x").alias("p"), F.col("y").alias("q"))
    met = one.join(two, ["na", "nb"]).where(_distance(F.col("x"), F.col("y"), F.col("p"), F.col("q")) <= reach)
    parts = first.select("part", F.col("part").alias("part2")).distinct()
    whole = connected_components(met.select("part", "part2").distinct().union(parts), "part", "part2", "part", "area")
    return cells.select("a", "b", "head").join(first, "head").join(whole, "part").select("a", "b", "area")


def dense_areas(places: DataFrame, key: str, x: str, y: str, reach: float, least: int) -> DataFrame:
    """``(key, x, y, is_core, area_id)``: the area of each place, named by its smallest core.

    A core has at least ``least`` places within ``reach``, itself included.  A
    place that is no core joins the area of the nearest core within reach,
    of equally near ones that of the smallest key; without one its area is null.  Keys must be
    distinct and coordinates finite.
    """
    side = reach / math.sqrt(2) * (1 - 1e-9)
    cell = [F.floor(F.col(c) / side).cast("long").alias(n) for c, n in ((x, "a"), (y, "b"))]
    rows = materialize(places.select(F.col(key).alias("id"), F.col(x).alias("x"), F.col(y).alias("y"), *cell))
    crowded = rows.groupBy("a", "b").count().where(F.col("count") >= least).select("a", "b")
    thin = materialize(rows.join(crowded, ["a", "b"], "left_anti"))
    busy = _within_reach(thin, rows, reach).groupBy("id").count().where(F.col("count") >= least).select("id")
    cores = rows.join(crowded, ["a", "b"], "left_semi").unionByName(thin.join(busy, "id", "left_semi"))
    cores = materialize(cores.select("id", "x", "y", "a", "b"))
    areas = materialize(_cell_areas(cores, reach))
    edge = thin.join(cores.select("id"), "id", "left_anti")
    nearest = _within_reach(edge, cores, reach).groupBy("id").agg(F.min(F.struct("distance", "other", "oa", "ob")).alias("core"))
    joined = nearest.select("id", F.col("core.oa").alias("a"), F.col("core.ob").alias("b")).join(areas, ["a", "b"]).select("id", "area")
    inside = cores.join(areas, ["a", "b"]).select("id", "x", "y", F.lit(True).alias("is_core"), "area")
    outside = edge.join(joined, "id", "left").select("id", "x", "y", F.lit(False).alias("is_core"), "area")
    return inside.unionByName(outside).toDF(key, x, y, "is_core", "area_id")
