"""PageRank on a DataFrame of links, iterated until a proven error bound holds.

Ranks with a uniform share for users who follow nobody are proportional to the
solution of ``y = 1 + damping * P y`` without that share, so only sums over
links are needed, and one division at the end.

``y`` is a sum over walks of growing length.  The walks of the next ``STEPS``
lengths add a gain to each user; if no user's gain is more than ``t < 1`` times its
last one, all gains to come add less than ``t / (1 - t)`` times the last.  The rest
is also bounded by what all users together can still gain.  Rounds go on until
one of the two bounds is small next to every rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.graph import edge_vertices
from starling.session import materialize

#: Walk lengths added between two checkpoints.
STEPS = 5


def _followed(gain: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    """``(user, gain)`` that users pass on to those they follow."""
    shares = gain.join(links, gain["user"] == links["src"]).select("dst", (F.col("gain") * F.col("weight")).alias("part"))
    return shares.groupBy(F.col("dst").alias("user")).agg((F.sum("part") * damping).alias("gain"))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85, accuracy: float = 0.0005) -> DataFrame:
    """``(user, rank, n_followers)`` for every id on an edge; ranks sum to 1.

    Each rank is within twice ``accuracy`` of the exact one, relatively.  Repeated
    edges count once; an edge to oneself makes a user appear but is no link.
    """
    ends = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    users = edge_vertices(ends, "src", "dst", "user")
    distinct = ends.where("src != dst").distinct()
    degree = distinct.groupBy(F.col("src").alias("follower")).agg((1 / F.count(F.lit(1))).alias("weight"))
    links = distinct.join(degree, F.col("src") == F.col("follower")).select("src", "dst", "weight")
    followers = distinct.groupBy(F.col("dst").alias("_u")).agg(F.count(F.lit(1)).alias("n_followers"))
    links = materialize(links)
    start = users.join(followers, F.col("user") == F.col("_u"), "left").select("user", F.coalesce("n_followers", F.lit(0)).alias("n_followers"))
    state = materialize(start.select("*", F.lit(1.0).alias("rank"), F.lit(1.0).alias("gain")))
    first, rest = True, float("inf")
    while rest > accuracy:
        gains = gain = state.select("user", "gain")
        for step in range(1, STEPS if first else STEPS + 1):
            gain = _followed(gain, links, damping)
            # The first gain sums up walks of the first lengths; later ones move it on as a whole.
            gains = gains.unionByName(gain) if first else gain
        new = gains.groupBy(F.col("user").alias("_u")).agg(F.sum("gain").alias("_gain"))
        added = F.coalesce("_gain", F.lit(0.0))
        rank = added if first else F.col("rank") + added
        joined = state.join(new, F.col("user") == F.col("_u"), "left")
        state = materialize(joined.select("user", "n_followers", rank.alias("rank"), added.alias("gain"), F.col("gain").alias("before")))
        if not first:
            growth = F.max(F.when(F.col("gain") > 0, F.col("gain") / F.col("before")))
            seen = state.agg(growth.alias("t"), F.max(F.col("gain") / F.col("rank")).alias("most"), F.sum("gain").alias("total")).first()
            shrink = damping**STEPS
            rest = (seen["total"] or 0.0) * shrink / (1 - shrink)
            if (seen["t"] or 0.0) < 1:
                rest = min(rest, (seen["most"] or 0.0) * (seen["t"] or 0.0) / (1 - (seen["t"] or 0.0)))
        elif state.isEmpty():
            break
        first = False
    total = state.agg(F.sum("rank")).first()[0] or 1.0
    return state.select("user", (F.col("rank") / total).alias("rank"), "n_followers")
