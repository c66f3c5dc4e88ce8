"""Seeded, partitioning-independent sampling and splitting.

Every draw is a pure function of ``(seed, key)``: the first 32 bits of
``md5('<seed>:<key>')`` scaled to [0, 1).  The same seed therefore selects
the same rows however the data is partitioned or retried, rows sharing a key
are kept or dropped together, and the value can be recomputed in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def uniform_draw(key: Column | str, seed: int) -> Column:
    """Pseudo-random value in [0, 1) determined by ``seed`` and ``key``."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_32)


def sample_fraction(df: DataFrame, fraction: float, key: str, seed: int = 42) -> DataFrame:
    """Keep each key independently with probability ``fraction`` (1 keeps all, 0 none)."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if fraction >= 1.0:
        return df
    return df.where(uniform_draw(key, seed) < F.lit(fraction))


def sample_n(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by seeded draw.

    Planned as a per-partition top-n followed by one merge of ``n`` rows per
    partition, so ``n`` (not the data) bounds the single-task work.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    draw = uniform_draw(key, seed)
    return df.orderBy(draw, F.col(key)).limit(n)


def split_weights(weights: Sequence[float]) -> list[float]:
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    return [w / total for w in weights]


def assign_split(
    df: DataFrame,
    weights: Sequence[float],
    key: str,
    seed: int = 42,
    names: Sequence[str] = ("train", "test"),
    part_col: str = "part",
) -> DataFrame:
    """Append ``part_col``: the name of the weighted, disjoint, complete split of each key."""
    if len(names) != len(weights):
        raise ValueError("one name per weight")
    shares = split_weights(weights)
    draw = uniform_draw(key, seed)
    bound = 0.0
    expr = None
    for name, share in zip(names[:-1], shares[:-1]):
        bound += share
        cond = draw < F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    last = F.lit(names[-1])
    return df.withColumn(part_col, last if expr is None else expr.otherwise(last))


def train_test_split(
    df: DataFrame, weights: Sequence[float], key: str, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """``(train, test)`` by weights such as ``(0.8, 0.2)``; disjoint and complete."""
    tagged = assign_split(df, weights, key, seed, ("train", "test"), "_part")
    train = tagged.where(F.col("_part") == "train").drop("_part")
    test = tagged.where(F.col("_part") == "test").drop("_part")
    return train, test
