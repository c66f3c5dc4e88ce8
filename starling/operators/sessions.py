"""Gap-based sessions over (user, time) rows, computed without a per-user task.

A per-user window (``lag`` over ``partitionBy(user)``) sends all of one
user's rows to one task; a user holding a third of all rows would then be
one task's work.  Here rows are range-partitioned by (user, time) instead, so
a hot user spans many partitions:

1. sort by (user, time) and checkpoint, tagging partition and position;
2. take each row's predecessor inside its partition, and for a partition's
   first row the last row of the nearest earlier non-empty partition (a
   table of one row per partition);
3. flag session starts, number sessions by a running count of flags
   (per-partition counts plus offsets), and aggregate per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.session import materialize


def sessionize(
    df: DataFrame,
    user: str,
    ts: str,
    gap_seconds: int,
    item: str | None = None,
) -> DataFrame:
    """``(user, session_start, session_end, n_checkins[, n_spots])`` per session.

    Consecutive rows of a user (by time) belong to one session while each is
    at most ``gap_seconds`` after the previous; ``n_spots`` counts distinct
    non-null ``item`` values.
    """
    cols = [user, ts] + ([item] if item else [])
    order = [F.col(user).asc(), F.col(ts).asc()] + ([F.col(item).asc_nulls_first()] if item else [])
    tagged = materialize(
        df.select(*cols).orderBy(*order).select(
            "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row_id")
        )
    )
    in_part = Window.partitionBy("_part").orderBy("_row_id")
    tails = tagged.groupBy("_part").agg(
        F.max_by(F.struct(F.col(user).alias("u"), F.col(ts).alias("t")), F.col("_row_id")).alias("_tail")
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    boundary = tails.select("_part", F.last("_tail", ignorenulls=True).over(earlier).alias("_before"))
    with_prev = tagged.join(F.broadcast(boundary), "_part").select(
        "*",
        F.lag(user).over(in_part).alias("_lag_u"),
        F.lag(ts).over(in_part).alias("_lag_t"),
        F.row_number().over(in_part).alias("_pos"),
    )
    prev_u = F.when(F.col("_pos") == 1, F.col("_before.u")).otherwise(F.col("_lag_u"))
    prev_t = F.when(F.col("_pos") == 1, F.col("_before.t")).otherwise(F.col("_lag_t"))
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(prev_t)
    starts = (prev_u.isNull() | (prev_u != F.col(user)) | (gap > F.lit(gap_seconds * 1_000_000))).cast("long")
    flagged = with_prev.select(*cols, "_part", "_row_id", starts.alias("_start"))
    part_starts = flagged.groupBy("_part").agg(F.sum("_start").alias("_n"))
    offsets = part_starts.select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    running = Window.partitionBy("_part").orderBy("_row_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = flagged.join(F.broadcast(offsets), "_part").select(
        *cols, (F.col("_offset") + F.sum("_start").over(running)).alias("_session")
    )
    aggs = [
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_end"),
        F.count(F.lit(1)).alias("n_checkins"),
    ]
    if item:
        aggs.append(F.count_distinct(item).alias("n_spots"))
    return numbered.groupBy(user, "_session").agg(*aggs).drop("_session")
