"""Each row beside the one that follows it in a sequence, whoever it belongs to.

A window per user would put all rows of a very active user into one task.
Here all rows are numbered in order over all tasks, and a row meets the one
with the next number, so no pair is lost where one task ends and another begins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.ids import ordered_index
from starling.session import materialize


def next_rows(df: DataFrame, owner: str, order: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with ``next``, a struct of the same owner's following row in ``order``; last rows are left out."""
    columns = [F.asc(c) for c in (owner, *order)]
    placed = materialize(ordered_index(df, columns, "_place", "long"))
    later = placed.select((F.col("_place") - 1).alias("_before"), F.struct(*df.columns).alias("next"))
    joined = placed.join(later, F.col("_place") == F.col("_before"))
    return joined.where(F.col(owner) == F.col(f"next.{owner}")).select(*df.columns, "next")
