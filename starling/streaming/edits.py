"""Reviews that were changed soon after posting, reported as the records arrive.

The arrivals are joined with themselves: a version meets those of the same review
that came at most 30 days before.  Watermarks on both sides let Spark forget
versions that are too old to be followed by a quick edit, so the state holds
the last month and not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.plans.common import job_dir
from starling.sources.tables import table_path
from starling.streaming.common import query_dirs, run_to_completion
from starling.streaming.reviews import review_arrivals

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("edited_at", T.TimestampType()),
        T.StructField("previous_at", T.TimestampType()),
        T.StructField("stars_before", T.DoubleType()),
        T.StructField("stars_after", T.DoubleType()),
        T.StructField("text_changed", T.BooleanType()),
    ]
)

QUICK_REVIEW_EDITS_STREAM_SQL = """
WITH versions AS (
  SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id, received_at) = 1),
steps AS (
  SELECT review_id, received_at AS edited_at, lag(received_at) OVER w AS previous_at, lag(stars) OVER w AS stars_before,
         stars AS stars_after, lag(text) OVER w IS DISTINCT FROM text AS text_changed
  FROM versions WINDOW w AS (PARTITION BY review_id ORDER BY received_at))
SELECT * FROM steps WHERE previous_at IS NOT NULL AND edited_at <= previous_at + INTERVAL 720 HOUR
"""


def run_quick_edits(arrivals: DataFrame, root: str, within: str = "720 hours", lateness: str = "7 days") -> DataFrame:
    """Append version pairs to a table under ``root`` and return its quick edits.

    Records may be out of order by ``lateness``.  A version also meets earlier ones
    than its last; only the pair with the latest of them is an edit, which is
    settled when the table is read.
    """
    spark = arrivals.sparkSession
    sink, checkpoint = query_dirs(root)
    # The digest stands for the text, so that the state stays small.
    versions = arrivals.select("review_id", "received_at", "stars", F.sha2("text", 256).alias("digest"))

    def side(name: str) -> DataFrame:
        return versions.select(*[F.col(c).alias(f"{name}_{c}") for c in versions.columns]).withWatermark(f"{name}_received_at", lateness)

    soon = F.col("new_received_at") <= F.col("old_received_at") + F.expr(f"INTERVAL {within}")
    same = (F.col("new_review_id") == F.col("old_review_id")) & (F.col("new_received_at") > F.col("old_received_at")) & soon
    pairs = side("new").join(side("old"), same).select(
        F.col("new_review_id").alias("review_id"), F.col("new_received_at").alias("edited_at"), F.col("old_received_at").alias("previous_at"),
        F.col("old_stars").alias("stars_before"), F.col("new_stars").alias("stars_after"),
        (~F.col("new_digest").eqNullSafe(F.col("old_digest"))).alias("text_changed"),
    )
    query = (
        pairs.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    table = spark.read.schema(PAIR_SCHEMA).parquet(sink)
    rest = F.struct("previous_at", "stars_before", "stars_after", "text_changed")
    return table.groupBy("review_id", "edited_at").agg(F.max(rest).alias("last")).select("review_id", "edited_at", "last.*")


def quick_review_edits_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every review that came in anew within thirty days of its previous version."""
    root = job_dir(spark, "quick_review_edits_stream", out_dir, base_dir)
    return run_quick_edits(review_arrivals(spark, table_path(base_dir, "reviews")), root)
