"""Size and density of a sparse user-item matrix.

Density is ``100 * pairs / (users * items)``: the percentage of filled cells.
The exact form counts distinct values in one aggregate; the approximate form
uses HyperLogLog++ sketches, which merge map-side and keep a fixed few
kilobytes per group whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def density_pct(n_pairs: Column, n_users: Column, n_items: Column) -> Column:
    """``100 * pairs / (users * items)``; NULL when there are no users or items."""
    return F.try_divide(
        F.lit(100.0) * n_pairs.cast("double"), n_users.cast("double") * n_items.cast("double")
    )


def matrix_density(df: DataFrame, user: str, item: str, extra: list[Column] | None = None) -> DataFrame:
    """One row: ``n_users, n_items, n_pairs, density_pct`` over the non-null ids."""
    pair = F.when(F.col(user).isNotNull() & F.col(item).isNotNull(), F.struct(user, item))
    figures = df.agg(
        F.count_distinct(F.col(user)).alias("n_users"),
        F.count_distinct(F.col(item)).alias("n_items"),
        F.count_distinct(pair).alias("n_pairs"),
        *(extra or []),
    )
    cols = ["n_users", "n_items", "n_pairs"]
    rest = [c for c in figures.columns if c not in cols]
    return figures.select(
        *cols,
        density_pct(F.col("n_pairs"), F.col("n_users"), F.col("n_items")).alias("density_pct"),
        *rest,
    )


def approx_matrix_density(df: DataFrame, user: str, item: str, rsd: float = 0.01) -> DataFrame:
    """Sketch-based ``n_users, n_items, n_pairs, density_pct`` (relative std. error ``rsd``)."""
    figures = df.agg(
        F.approx_count_distinct(user, rsd).alias("n_users"),
        F.approx_count_distinct(item, rsd).alias("n_items"),
        F.approx_count_distinct(F.xxhash64(user, item), rsd).alias("n_pairs"),
    )
    return figures.select(
        "n_users",
        "n_items",
        "n_pairs",
        density_pct(F.col("n_pairs"), F.col("n_users"), F.col("n_items")).alias("density_pct"),
    )
