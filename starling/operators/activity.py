"""Activity counts and activity filters over user-item rows.

Counts are map-side combined (partial aggregation), so one user or place
holding a third of all rows costs one partial count per task, not a hot
shuffle partition.  Filters join the small per-key count table back to the
rows; AQE broadcasts it when it fits and otherwise splits skewed partitions
of the sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPS = {
    ">": lambda c, n: c > n,
    "<": lambda c, n: c < n,
    "=": lambda c, n: c == n,
}


def compare(col: Column, op: str, n) -> Column:
    """``col op n`` for op in ``>``, ``<`` (strict) or ``=``; anything else is an error."""
    if op not in _OPS:
        raise ValueError(f"unknown comparison {op!r}; expected one of {sorted(_OPS)}")
    return _OPS[op](col, n)


def filter_compare(df: DataFrame, col: str, op: str, n) -> DataFrame:
    """Rows whose ``col`` satisfies ``col op n``."""
    return df.where(compare(F.col(col), op, n))


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= col <= hi``."""
    return df.where(F.col(col).between(lo, hi))


def count_by_key(df: DataFrame, keys: str | Sequence[str], name: str = "n_rows") -> DataFrame:
    """Rows per key (or per key tuple)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def having_count(
    df: DataFrame, keys: str | Sequence[str], op: str, n: int, name: str = "n_rows"
) -> DataFrame:
    """Keys (or key tuples) whose row count satisfies ``count op n``."""
    return count_by_key(df, keys, name).where(compare(F.col(name), op, n))


def keep_active(df: DataFrame, key: str, n: int, count_name: str = "n_rows") -> DataFrame:
    """Rows whose ``key`` has strictly more than ``n`` rows, with that count appended."""
    counts = having_count(df, key, ">", n, count_name).withColumnRenamed(key, "_k")
    return df.join(counts, df[key] == counts["_k"], "inner").select(
        *[df[c] for c in df.columns], counts[count_name]
    )


def keep_active_both(
    df: DataFrame, user: str, item: str, n_user: int, n_item: int
) -> DataFrame:
    """Rows whose user has more than ``n_user`` rows and item more than ``n_item``.

    Both counts come from the unfiltered input in one pass; this is not a
    k-core, so survivors may end up below a threshold.
    """
    users = having_count(df, user, ">", n_user).select(F.col(user).alias("_u"))
    items = having_count(df, item, ">", n_item).select(F.col(item).alias("_i"))
    return (
        df.join(users, df[user] == users["_u"], "left_semi")
        .join(items, df[item] == items["_i"], "left_semi")
        .select(*df.columns)
    )


def keep_active_either(
    df: DataFrame, user: str, item: str, n_user: int, n_item: int
) -> DataFrame:
    """Distinct rows whose user has more than ``n_user`` rows or item more than ``n_item``."""
    users = having_count(df, user, ">", n_user).select(F.col(user).alias("_u"), F.lit(True).alias("_ua"))
    items = having_count(df, item, ">", n_item).select(F.col(item).alias("_i"), F.lit(True).alias("_ia"))
    joined = df.join(users, df[user] == users["_u"], "left").join(items, df[item] == items["_i"], "left")
    return (
        joined.where(F.col("_ua").isNotNull() | F.col("_ia").isNotNull())
        .select(*[df[c] for c in df.columns])
        .distinct()
    )


def keep_repeat_pairs(df: DataFrame, user: str, item: str, n: int) -> DataFrame:
    """Rows whose ``(user, item)`` pair occurs more than ``n`` times."""
    pairs = having_count(df, [user, item], ">", n).select(
        F.col(user).alias("_u"), F.col(item).alias("_i")
    )
    cond = (df[user] == pairs["_u"]) & (df[item] == pairs["_i"])
    return df.join(pairs, cond, "left_semi").select(*df.columns)


def keep_known(df: DataFrame, col: str, known: DataFrame, known_col: str) -> DataFrame:
    """Rows whose ``col`` equals some ``known_col`` value; never multiplies rows."""
    k = known.select(F.col(known_col).alias("_known"))
    return df.join(k, df[col] == k["_known"], "left_semi").select(*df.columns)
