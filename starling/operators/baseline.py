"""The mean baseline predictor: ``(user mean + item mean + global mean) / 3``.

This is the average of three means, not the additive bias model.  Means come
from training rows; a missing user or item mean falls back to the global
mean.  The global mean is a scalar subquery, so plans stay lazy and the
per-key means are joined like any dimension (AQE broadcasts them when small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_means(train: DataFrame, key: str, rating: str, name: str) -> DataFrame:
    return train.groupBy(F.col(key).alias(f"{name}_key")).agg(F.avg(rating).alias(name))


def attach_baseline(
    rows: DataFrame,
    train: DataFrame,
    user: str = "user_id",
    item: str = "business_id",
    rating: str = "stars",
    name: str = "baseline",
    known_users: bool = False,
) -> DataFrame:
    """Append ``name`` = (user mean + item mean + g) / 3 over ``train``; missing means use g.

    ``known_users`` leaves out rows of users without training rows.
    """
    g = train.select(F.avg(rating)).scalar()
    um = key_means(train, user, rating, "_um")
    im = key_means(train, item, rating, "_im")
    of_user = rows.join(um, rows[user] == um["_um_key"], "inner" if known_users else "left")
    joined = of_user.join(im, rows[item] == im["_im_key"], "left")
    baseline = (F.coalesce(F.col("_um"), g) + F.coalesce(F.col("_im"), g) + g) / F.lit(3.0)
    return joined.select(*[rows[c] for c in rows.columns], baseline.alias(name))


def baseline_predict(
    train: DataFrame,
    test: DataFrame,
    user: str = "user_id",
    item: str = "business_id",
    rating: str = "stars",
) -> DataFrame:
    """Test rows of users seen in training, with ``prediction`` (not clamped)."""
    return attach_baseline(test, train, user, item, rating, "prediction", known_users=True)


def baseline_residuals(
    train: DataFrame,
    keep: Column,
    user: str = "user_id",
    item: str = "business_id",
    rating: str = "stars",
) -> DataFrame:
    """Training rows passing ``keep`` with ``baseline`` and ``residual = rating - baseline``."""
    with_base = attach_baseline(train.where(keep), train, user, item, rating, "baseline")
    return with_base.withColumn("residual", F.col(rating) - F.col("baseline"))
