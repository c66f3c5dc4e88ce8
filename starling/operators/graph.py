"""Graph operators on edge DataFrames: vertices, sub-graphs and connected components.

Connected components use the alternating *large-star* / *small-star* rounds
of Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC
2014).  Each round is a handful of joins and grouped minimums; the number of
rounds grows with the logarithm of the component size, so a long chain does
not need as many rounds as it has links (plain min-label propagation would).
Each round's edge set is checkpointed to shared storage, which keeps the
lineage short and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.session import materialize


def edge_vertices(edges: DataFrame, src: str = "src", dst: str = "dst", name: str = "vertex") -> DataFrame:
    """Distinct non-null ids appearing at either end of an edge."""
    return (
        edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias(name))
        .where(F.col(name).isNotNull())
        .distinct()
    )


def induced_edges(edges: DataFrame, vertices: DataFrame, key: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """Edges whose two ends are both in ``vertices[key]``."""
    v1 = vertices.select(F.col(key).alias("_v1"))
    v2 = vertices.select(F.col(key).alias("_v2"))
    return (
        edges.join(v1, edges[src] == v1["_v1"], "left_semi")
        .join(v2, edges[dst] == v2["_v2"], "left_semi")
        .select(*edges.columns)
    )


def outgoing_edges(edges: DataFrame, vertices: DataFrame, key: str, src: str = "src") -> DataFrame:
    """Edges whose source is in ``vertices[key]``; the target is not checked."""
    v = vertices.select(F.col(key).alias("_v"))
    return edges.join(v, edges[src] == v["_v"], "left_semi").select(*edges.columns)


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of x to the minimum of x's closed neighbourhood."""
    both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )
    mins = both.groupBy("x").agg(F.min("y").alias("_m")).select(
        F.col("x").alias("_x"), F.least(F.col("x"), F.col("_m")).alias("m")
    )
    return (
        both.join(mins, both["x"] == mins["_x"])
        .where(F.col("y") > F.col("x"))
        .select(F.col("y").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Connect x and its smaller neighbours to the smallest of them (edges are (larger, smaller))."""
    mins = e.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("_x"), "m")
    leaves = (
        e.join(mins, e["u"] == mins["_x"])
        .where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
    )
    centres = mins.select(F.col("_x").alias("u"), F.col("m").alias("v"))
    return leaves.unionByName(centres).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every vertex has at most one edge and it points at a root (a vertex without one).

    Edges always point from the larger id to the smaller, so each star's
    root is then the smallest id of its component.
    """
    if e.groupBy("u").count().where(F.col("count") > 1).limit(1).count() > 0:
        return False
    starts = e.select(F.col("u").alias("_s")).distinct()
    return e.join(starts, e["v"] == starts["_s"], "left_semi").limit(1).count() == 0


def connected_components(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    vertex: str = "vertex",
    component: str = "component",
) -> DataFrame:
    """``(vertex, component)`` for every id on an edge, direction ignored.

    The component label is the smallest id of the component in the ids' own
    ordering (binary order for strings).  A vertex whose only edge is a self
    loop is its own component.  Rounds go on until the labels are stable.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    vertices = edge_vertices(ends, "a", "b", vertex)
    current = materialize(
        ends.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    while not _is_star_forest(current):
        # One checkpoint per round: the round's two steps share one short lineage.
        current = materialize(_small_star(_large_star(current)))
    labels = current.select(F.col("u").alias("_leaf"), F.col("v").alias("_root"))
    return vertices.join(labels, vertices[vertex] == labels["_leaf"], "left").select(
        F.col(vertex), F.coalesce(F.col("_root"), F.col(vertex)).alias(component)
    )


def edge_common_values(
    edges: DataFrame,
    values: DataFrame,
    vertex: str = "user_id",
    item: str = "item",
    value: str = "value",
    src: str = "src",
    dst: str = "dst",
    checkpointed: bool = False,
) -> DataFrame:
    """Every item scored at both ends of an edge: ``(src, dst, item, src_value, dst_value)``.

    ``values`` holds one ``(vertex, item, value)`` row per vertex and item.
    Each edge is expanded through the end with fewer items only, then looked
    up at the other end on the composite ``(vertex, item)`` key, so the work is
    the sum over edges of the smaller item count.  Joining the two value lists
    on ``item`` instead would emit every pair of scorers of a popular item.
    ``values`` is read three times, so it is checkpointed once first unless
    the caller says it already is.
    """
    values = values.select(vertex, item, value)
    if not checkpointed:
        values = materialize(values)
    counts = values.groupBy(vertex).agg(F.count(F.lit(1)).alias("_n"))
    s_counts = counts.select(F.col(vertex).alias("_sv"), F.col("_n").alias("_ns"))
    d_counts = counts.select(F.col(vertex).alias("_dv"), F.col("_n").alias("_nd"))
    sized = (
        edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d"))
        .join(s_counts, F.col("_s") == F.col("_sv"))
        .join(d_counts, F.col("_d") == F.col("_dv"))
    )
    probe_is_src = F.col("_ns") <= F.col("_nd")
    routed = sized.select(
        "_s",
        "_d",
        probe_is_src.alias("_probe_src"),
        F.when(probe_is_src, F.col("_s")).otherwise(F.col("_d")).alias("_probe"),
        F.when(probe_is_src, F.col("_d")).otherwise(F.col("_s")).alias("_other"),
    )
    probe_vals = values.select(F.col(vertex).alias("_pv"), F.col(item).alias("_i"), F.col(value).alias("_x"))
    other_vals = values.select(F.col(vertex).alias("_ov"), F.col(item).alias("_j"), F.col(value).alias("_y"))
    expanded = routed.join(probe_vals, F.col("_probe") == F.col("_pv"))
    matched = expanded.join(
        other_vals, (F.col("_other") == F.col("_ov")) & (F.col("_i") == F.col("_j"))
    )
    return matched.select(
        F.col("_s").alias(src),
        F.col("_d").alias(dst),
        F.col("_i").alias(item),
        F.when(F.col("_probe_src"), F.col("_x")).otherwise(F.col("_y")).alias("src_value"),
        F.when(F.col("_probe_src"), F.col("_y")).otherwise(F.col("_x")).alias("dst_value"),
    )


def edge_value_agreement(
    edges: DataFrame,
    values: DataFrame,
    vertex: str = "user_id",
    item: str = "item",
    value: str = "value",
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Per edge, how closely its two ends score the items both of them scored.

    Returns ``(src, dst, n_common, mean_abs_diff, mean_diff)`` for every edge
    with at least one common item, ``mean_diff`` being ``src`` minus ``dst``
    (see :func:`edge_common_values` for the join strategy).  Pass distinct
    edges: a repeated edge counts each common item once per copy.
    """
    common = edge_common_values(edges, values, vertex, item, value, src, dst)
    diff = F.col("src_value") - F.col("dst_value")
    return common.groupBy(src, dst).agg(
        F.count(F.lit(1)).alias("n_common"),
        F.avg(F.abs(diff)).alias("mean_abs_diff"),
        F.avg(diff).alias("mean_diff"),
    )
