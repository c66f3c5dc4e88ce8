"""Cleaning steps shared by the review, check-in and friend-graph jobs.

Raw review records arrive more than once: exact redeliveries and later
edited versions share a ``review_id``.  The current version of a review is
its row with the latest ``received_at``.  A *rating row* is a current review
with both ids present and stars within 1 to 5.

``latest_per_key`` is a window ``row_number() = 1``; Spark turns that into a
partial per-key limit before the shuffle, so redeliveries are dropped map-side.
Callers name the columns they need so the scan reads only those (the long
``text`` column is never shuffled unless asked for).  Ties on the ordering
column are broken by the kept columns themselves, so a recomputed task after
an executor loss picks the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def latest_per_key(
    df: DataFrame, key: str, order_col: str, cols: Sequence[str] | None = None, earliest: bool = False
) -> DataFrame:
    """One row per ``key``: the row with the latest (or earliest) ``order_col``.

    Returns ``cols`` (default: all columns).  Rows tied on ``order_col`` are
    ordered by the kept columns so the choice is deterministic.
    """
    cols = list(cols) if cols is not None else df.columns
    keep = list(dict.fromkeys([key, order_col, *cols]))
    narrowed = df.select(*keep)
    types = dict((f.name, f.dataType) for f in narrowed.schema.fields)
    primary = F.col(order_col).asc() if earliest else F.col(order_col).desc()
    tie_breaks = [
        F.col(c).asc_nulls_first() for c in keep if c not in (key, order_col) and _orderable(types[c])
    ]
    w = Window.partitionBy(key).orderBy(primary, *tie_breaks)
    return (
        narrowed.withColumn("_version", F.row_number().over(w))
        .where(F.col("_version") == 1)
        .select(*cols)
    )


def current_reviews(reviews: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Each review's latest delivered version (exact repeats count once)."""
    cols = list(cols) if cols is not None else reviews.columns
    return latest_per_key(reviews, "review_id", "received_at", cols)


def is_valid_rating(
    user: str = "user_id", item: str = "business_id", stars: str = "stars"
) -> Column:
    """Both ids present and stars within [1, 5] (NULL and NaN fail)."""
    return (
        F.col(user).isNotNull()
        & F.col(item).isNotNull()
        & F.col(stars).isNotNull()
        & ~F.isnan(F.col(stars))
        & F.col(stars).between(1.0, 5.0)
    )


def rating_rows(reviews: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Current reviews that are valid ratings.

    Columns: review_id, user_id, business_id, stars, then ``extra`` in order.
    """
    cols = list(dict.fromkeys(["review_id", "user_id", "business_id", "stars", *extra]))
    return current_reviews(reviews, cols).where(is_valid_rating())


def checkin_rows(checkins: DataFrame) -> DataFrame:
    """Check-ins with a spot, rows identical in every column counted once."""
    return checkins.where(F.col("location_id").isNotNull()).distinct()


def friend_edges(members: DataFrame, user: str = "user_id", friends: str = "friends") -> DataFrame:
    """Directed ``(src, dst)`` edges, one per non-null friend-list entry.

    Not mirrored and not de-duplicated: an id listed twice gives two edges and
    a member listing itself gives a self edge.  Null or empty lists give none.
    """
    return (
        members.select(F.col(user).alias("src"), F.explode(F.col(friends)).alias("dst"))
        .where(F.col("dst").isNotNull())
        .select("src", "dst")
    )


def trust_edges(members: DataFrame) -> DataFrame:
    """Friend edges with weight 1: ``(src, dst, trust)``."""
    return friend_edges(members).select("src", "dst", F.lit(1).alias("trust"))
