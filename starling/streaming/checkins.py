"""Streaming jobs over check-in arrivals (table order, not time order).

* ``checkin_hourly_counts_stream``: check-ins and distinct users per spot and
  UTC hour.  Identical rows are dropped by streaming de-duplication (state
  kept without a watermark, since every row counts however late).  Distinct
  users are exact: the stream keeps a count per (spot, hour, user), and the
  hour figures are summed from that table, so no set of users is ever held
  in one state value.
* ``checkin_sessions_stream``: per-user sessions split by gaps of more than
  30 minutes.  Each micro-batch lands its new rows in a bronze table
  bucketed by user; the sessions of the users it touched are then recomputed
  from bronze with the distributed sessionizer and supersede their earlier
  ones, so late rows that bridge or extend sessions are handled exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.operators.sessions import sessionize
from starling.plans.common import job_dir
from starling.session import path_exists
from starling.sources.tables import SCHEMAS, table_path
from starling.streaming.common import (
    query_dirs,
    read_upsert_log,
    run_to_completion,
    stream_parquet,
    upsert_log_writer,
    write_batch_partition,
)

CHECKIN_COLUMNS = ["user_id", "checkin_time", "latitude", "longitude", "location_id"]


def distinct_checkins(arrivals: DataFrame) -> DataFrame:
    """Stream of check-ins with identical rows passed once (state kept without a watermark)."""
    return arrivals.select(*CHECKIN_COLUMNS).dropDuplicates(CHECKIN_COLUMNS)


def checkin_arrivals(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Check-in records streaming in from ``source`` (a folder of Parquet files or one file)."""
    return stream_parquet(spark, source, SCHEMAS["checkins"], max_files_per_trigger)


# --------------------------------------------------------------------------
USER_HOUR_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


def run_hourly_counts(arrivals: DataFrame, root: str) -> DataFrame:
    """Check-ins and distinct users per (spot, hour); per-user counts kept as an upsert log."""
    spark = arrivals.sparkSession
    sink, checkpoint = query_dirs(root)
    rows = distinct_checkins(
        arrivals.where(F.col("checkin_time").isNotNull() & F.col("location_id").isNotNull())
    )
    per_user = rows.groupBy(
        "location_id", F.window("checkin_time", "1 hour").getField("start").alias("window_start"), "user_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    query = (
        per_user.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_log_writer(sink))
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    current = read_upsert_log(spark, sink, ["location_id", "window_start", "user_id"], USER_HOUR_SCHEMA)
    return current.groupBy("location_id", "window_start").agg(
        F.sum("n").cast("long").alias("n_checkins"), F.count(F.lit(1)).alias("n_users")
    )


CHECKIN_HOURLY_COUNTS_STREAM_SQL = """
WITH c AS (SELECT DISTINCT * FROM checkins WHERE checkin_time IS NOT NULL AND location_id IS NOT NULL)
SELECT location_id, date_trunc('hour', checkin_time) AS window_start,
       count(*) AS n_checkins, count(DISTINCT user_id) AS n_users
FROM c GROUP BY ALL
"""


def checkin_hourly_counts_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check-ins and distinct users per spot and one-hour event-time window, late rows included."""
    root = job_dir(spark, "checkin_hourly_counts_stream", out_dir, base_dir)
    return run_hourly_counts(checkin_arrivals(spark, table_path(base_dir, "checkins")), root)


# --------------------------------------------------------------------------
SESSION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("n_checkins", T.LongType()),
        T.StructField("n_spots", T.LongType()),
    ]
)


SESSION_LOG_SCHEMA = T.StructType([*SESSION_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
BRONZE_SCHEMA = T.StructType(
    [
        *[f for f in SCHEMAS["checkins"].fields if f.name in CHECKIN_COLUMNS],
        T.StructField("bucket", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _user_bucket(num_buckets: int):
    return F.pmod(F.xxhash64("user_id"), F.lit(num_buckets)).cast("int")


def session_batch_writer(bronze: str, sessions: str, gap_seconds: int, num_buckets: int):
    """``foreachBatch`` step: land new rows in bronze, then rebuild the sessions of their users only."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = batch.select(*CHECKIN_COLUMNS, _user_bucket(num_buckets).alias("bucket"))
        write_batch_partition(landed, bronze, batch_id, ["bucket"])
        if not path_exists(spark, bronze):
            return
        rows = spark.read.schema(BRONZE_SCHEMA).parquet(bronze)
        users = rows.where(F.col("batch_id") == batch_id).select("bucket", "user_id").distinct()
        touched = [r.bucket for r in users.select("bucket").distinct().collect()]
        history = rows.where(F.col("bucket").isin(touched)).join(users, ["bucket", "user_id"], "left_semi")
        write_batch_partition(sessionize(history, "user_id", "checkin_time", gap_seconds, "location_id"), sessions, batch_id)

    return write


def run_sessions(arrivals: DataFrame, root: str, gap_minutes: int = 30, num_buckets: int = 16) -> DataFrame:
    """Sessions per user from the check-in stream; the session table lives under ``root``.

    Every batch appends all sessions of the users it brought rows of.  A user's
    sessions are those of the latest such batch.
    """
    spark = arrivals.sparkSession
    sink, checkpoint = query_dirs(root)
    bronze = sink + "-bronze"
    rows = distinct_checkins(arrivals.where(F.col("checkin_time").isNotNull()))
    query = (
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(session_batch_writer(bronze, sink, gap_minutes * 60, num_buckets))
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    if not path_exists(spark, sink):
        return spark.createDataFrame([], SESSION_SCHEMA)
    log = spark.read.schema(SESSION_LOG_SCHEMA).parquet(sink)
    latest = log.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, ["user_id", "batch_id"], "left_semi").select(*SESSION_SCHEMA.fieldNames())


CHECKIN_SESSIONS_STREAM_SQL = """
WITH c AS (SELECT DISTINCT * FROM checkins WHERE checkin_time IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(checkin_time) OVER w IS NULL
                   OR checkin_time - lag(checkin_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM c WINDOW w AS (PARTITION BY user_id ORDER BY checkin_time)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY checkin_time ROWS UNBOUNDED PRECEDING) AS sess FROM f)
SELECT user_id, min(checkin_time) AS session_start, max(checkin_time) AS session_end,
       count(*) AS n_checkins, count(DISTINCT location_id) AS n_spots
FROM n GROUP BY user_id, sess
"""


def checkin_sessions_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-user check-in sessions split by gaps over 30 minutes, late rows included."""
    root = job_dir(spark, "checkin_sessions_stream", out_dir, base_dir)
    return run_sessions(checkin_arrivals(spark, table_path(base_dir, "checkins")), root)
