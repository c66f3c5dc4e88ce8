"""Streaming jobs over review arrivals (read in ``received_at`` order).

* ``review_stream_dedup`` passes each review_id once: the first arrival wins,
  later redeliveries and edits are dropped however late they come.  The
  table of passed records, written once per batch, is also the memory of seen
  ids, so a restart neither repeats nor loses rows and no task holds them all.
* ``business_running_ratings_stream`` keeps a running count and mean per
  business: a second stream follows the table of first arrivals.
* ``late_review_monitor_stream`` counts records per arrival day, and those
  arriving more than 30 days after their visit date.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions import time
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

ARRIVAL_COLUMNS = ["review_id", "user_id", "business_id", "stars", "text", "date", "received_at"]
ARRIVAL_SCHEMA = T.StructType([f for f in SCHEMAS["reviews"].fields if f.name in ARRIVAL_COLUMNS])
PASSED_SCHEMA = T.StructType([*ARRIVAL_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


def review_arrivals(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Review records streaming in from ``source`` (a folder of Parquet files or one file)."""
    return stream_parquet(spark, source, SCHEMAS["reviews"], max_files_per_trigger)


def first_arrivals_writer(sink: str):
    """A ``foreachBatch`` function that appends records of review ids not passed in earlier batches.

    Of a batch's records of one id the earliest passes.  ``row_number() = 1``
    keeps one record per id and task before the shuffle, so a review delivered
    many times costs no more.  The ids already passed are looked up in the table
    itself: its id column is scanned in place, and only ids of this batch go on.
    A batch run again looks at the batches before it and replaces its own rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        others = [F.col(c).asc() for c in ARRIVAL_COLUMNS if c not in ("review_id", "received_at")]
        order = Window.partitionBy("review_id").orderBy("received_at", *others)
        firsts = batch.select(*ARRIVAL_COLUMNS, F.row_number().over(order).alias("_nth")).where("_nth = 1").drop("_nth")
        if path_exists(spark, sink):
            passed = spark.read.schema(PASSED_SCHEMA).parquet(sink).where(F.col("batch_id") < batch_id)
            known = passed.select("review_id").join(batch.select("review_id"), "review_id", "left_semi")
            firsts = firsts.join(known, "review_id", "left_anti")
        write_batch_partition(firsts, sink, batch_id)

    return write


def run_review_dedup(arrivals: DataFrame, root: str) -> DataFrame:
    """Append first arrivals to a Parquet table under ``root``; return that table."""
    spark = arrivals.sparkSession
    sink, checkpoint = query_dirs(root)
    query = (
        arrivals.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(first_arrivals_writer(sink))
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    if not path_exists(spark, sink):
        return spark.createDataFrame([], ARRIVAL_SCHEMA)
    return spark.read.schema(PASSED_SCHEMA).parquet(sink).select(*ARRIVAL_COLUMNS)


REVIEW_STREAM_DEDUP_SQL = """
SELECT review_id, user_id, business_id, stars, text, date, received_at FROM reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at) = 1
"""


def review_stream_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the reviews table and keep each review_id's first arrival."""
    root = job_dir(spark, "review_stream_dedup", out_dir, base_dir)
    return run_review_dedup(review_arrivals(spark, table_path(base_dir, "reviews")), root)


# --------------------------------------------------------------------------
BUSINESS_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("n_ratings", T.LongType()),
        T.StructField("mean_stars", T.DoubleType()),
    ]
)


def run_business_ratings(arrivals: DataFrame, root: str) -> DataFrame:
    """Running rating count and mean per business over first arrivals; upsert log under ``root``."""
    spark = arrivals.sparkSession
    sink, checkpoint = query_dirs(root)
    passed = os.path.join(root, "passed")
    run_review_dedup(arrivals, passed)
    firsts = query_dirs(passed)[0]
    if not path_exists(spark, firsts):
        return spark.createDataFrame([], BUSINESS_RATINGS_SCHEMA)
    counted = stream_parquet(spark, firsts, PASSED_SCHEMA).where(
        F.col("business_id").isNotNull() & F.col("stars").between(1.0, 5.0) & ~F.isnan("stars")
    )
    running = counted.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("stars").alias("mean_stars")
    )
    query = (
        running.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_log_writer(sink))
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return read_upsert_log(spark, sink, ["business_id"], BUSINESS_RATINGS_SCHEMA)


BUSINESS_RUNNING_RATINGS_STREAM_SQL = """
WITH firsts AS (
  SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at) = 1)
SELECT business_id, count(*) AS n_ratings, avg(stars) AS mean_stars FROM firsts
WHERE business_id IS NOT NULL AND stars BETWEEN 1 AND 5 AND NOT isnan(stars)
GROUP BY business_id
"""


def business_running_ratings_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continuously updated rating count and mean per business from the review stream."""
    root = job_dir(spark, "business_running_ratings_stream", out_dir, base_dir)
    return run_business_ratings(review_arrivals(spark, table_path(base_dir, "reviews")), root)


# --------------------------------------------------------------------------
LATE_DAYS_SCHEMA = T.StructType(
    [
        T.StructField("arrival_date", T.DateType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("n_late", T.LongType()),
        T.StructField("n_undated", T.LongType()),
    ]
)


def run_late_monitor(arrivals: DataFrame, root: str, late_days: int = 30) -> DataFrame:
    """Per arrival day: delivered records, late records and undated records; upsert log."""
    spark = arrivals.sparkSession
    sink, checkpoint = query_dirs(root)
    visit = time.parse_date_prefix("date")
    arrival = time.utc_date("received_at")
    per_day = (
        arrivals.select(
            arrival.alias("arrival_date"),
            F.when(visit.isNotNull() & (F.datediff(arrival, visit) > late_days), 1).otherwise(0).alias("late"),
            F.when(visit.isNull(), 1).otherwise(0).alias("undated"),
        )
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.sum("late").cast("long").alias("n_late"),
            F.sum("undated").cast("long").alias("n_undated"),
        )
    )
    query = (
        per_day.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_log_writer(sink))
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return read_upsert_log(spark, sink, ["arrival_date"], LATE_DAYS_SCHEMA)


LATE_REVIEW_MONITOR_STREAM_SQL = """
WITH r AS (
  SELECT CAST(received_at AS DATE) AS arrival_date,
         CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) AS visit
  FROM reviews)
SELECT arrival_date, count(*) AS n_records,
       sum(CASE WHEN visit IS NOT NULL AND date_diff('day', visit, arrival_date) > 30 THEN 1 ELSE 0 END) AS n_late,
       sum(CASE WHEN visit IS NULL THEN 1 ELSE 0 END) AS n_undated
FROM r GROUP BY arrival_date
"""


def late_review_monitor_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per arrival day, delivered review records and those arriving over 30 days late."""
    root = job_dir(spark, "late_review_monitor_stream", out_dir, base_dir)
    return run_late_monitor(review_arrivals(spark, table_path(base_dir, "reviews")), root)
