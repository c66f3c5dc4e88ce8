"""Dense id dictionaries: fit, encode and decode.

A dictionary numbers the distinct keys of a column from 0, most frequent
first, ties by key ascending.  Spark's ``StringIndexer`` collects every key on
the driver and a global ``row_number`` runs in one task, so neither survives
a billion-key dictionary.  :func:`ordered_index` numbers rows of any ordering
in parallel instead:

1. range-partition and sort by the ordering (``orderBy``),
2. tag rows with their partition and position and checkpoint the result, so
   the sampled range boundaries are fixed once,
3. sum the per-partition row counts into offsets -- a table with one row per
   partition, the only data broadcast -- and add them to the positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.session import materialize


def ordered_index(df: DataFrame, order_by: Sequence[Column], name: str, kind: str = "int") -> DataFrame:
    """Append ``name``: the 0-based position of each row in ``order_by`` order.

    The ordering must be total (no ties) for positions to be reproducible.
    ``kind`` is the position's type; rows that may exceed two billion need ``long``.
    """
    tagged = materialize(
        df.orderBy(*order_by).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row_id"),
        )
    )
    sizes = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    position = F.col("_offset") + F.col("_row_id") - F.col("_first")
    return tagged.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns], position.cast(kind).alias(name)
    )


def fit_id_dictionary(
    df: DataFrame,
    key: str,
    idx_name: str = "idx",
    count_name: str = "n_rows",
    weight: str | None = None,
) -> DataFrame:
    """Dictionary ``(key, idx_name, count_name)`` over the distinct non-null keys.

    Keys are numbered from 0 by descending row count (or by the sum of
    ``weight``), ties by key ascending in the key's own type.
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(measure.alias(count_name))
    indexed = ordered_index(counts, [F.col(count_name).desc(), F.col(key).asc()], idx_name)
    return indexed.select(key, idx_name, count_name)


def fit_sorted_dictionary(df: DataFrame, key: str, idx_name: str = "idx") -> DataFrame:
    """Dictionary numbering the distinct keys by ascending key (order-preserving ids)."""
    distinct = df.select(key).where(F.col(key).isNotNull()).distinct()
    return ordered_index(distinct, [F.col(key).asc()], idx_name).select(key, idx_name)


def encode(
    df: DataFrame, dictionary: DataFrame, col: str, idx_name: str, dict_key: str | None = None
) -> DataFrame:
    """Replace nothing, append ``idx_name``: inner join on the dictionary key.

    Rows whose key is missing from the dictionary drop out.  The dictionary is
    joined by size: AQE broadcasts it when small and otherwise runs a
    sort-merge join with skewed partitions split.
    """
    dict_key = dict_key or col
    d = dictionary.select(F.col(dict_key).alias("_key"), F.col(idx_name).alias("_idx"))
    return df.join(d, df[col] == d["_key"], "inner").select(
        *[df[c] for c in df.columns], F.col("_idx").alias(idx_name)
    )


def encode_edges(
    edges: DataFrame,
    dictionary: DataFrame,
    key: str,
    idx_name: str,
    src: str = "src",
    dst: str = "dst",
    on_unknown: str = "drop",
) -> DataFrame:
    """Encode both endpoints of an edge list with one dictionary.

    ``on_unknown='drop'`` removes edges with an end missing from the
    dictionary; ``'error'`` raises if any exists.
    """
    if on_unknown not in ("drop", "error"):
        raise ValueError("on_unknown must be 'drop' or 'error'")
    d_src = dictionary.select(F.col(key).alias("_s_key"), F.col(idx_name).alias("src_idx"))
    d_dst = dictionary.select(F.col(key).alias("_d_key"), F.col(idx_name).alias("dst_idx"))
    how = "inner" if on_unknown == "drop" else "left"
    joined = edges.join(d_src, edges[src] == d_src["_s_key"], how).join(
        d_dst, edges[dst] == d_dst["_d_key"], how
    )
    rest = [c for c in edges.columns if c not in (src, dst)]
    if on_unknown == "error":
        missing = joined.where(F.col("src_idx").isNull() | F.col("dst_idx").isNull()).limit(1).count()
        if missing:
            raise ValueError("edge list names an id missing from the dictionary")
    return joined.select("src_idx", "dst_idx", *[edges[c] for c in rest])


def decode(df: DataFrame, dictionary: DataFrame, idx_col: str, key: str, idx_name: str) -> DataFrame:
    """Append the original ``key`` for the dense id in ``idx_col`` (inverse of :func:`encode`)."""
    d = dictionary.select(F.col(idx_name).alias("_idx"), F.col(key).alias(f"{key}_decoded"))
    return df.join(d, df[idx_col] == d["_idx"], "left").select(
        *[df[c] for c in df.columns], F.col(f"{key}_decoded").alias(key)
    )
