"""Jobs over time: versions of reviews, what was known before each rating, and moves between spots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.time import parse_date_prefix
from starling.operators import prepare, successions
from starling.plans.common import job_dir
from starling.plans.rating_sql import RATING_ROWS_CTE
from starling.session import materialize
from starling.sources import sinks, tables

REVIEW_HISTORY_SQL = """
WITH versions AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id, received_at ORDER BY user_id, business_id, stars, text, date) = 1)
SELECT review_id, row_number() OVER w AS version, user_id, business_id, stars, text, date,
       votes.funny AS funny, votes.useful AS useful, votes.cool AS cool,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY review_id ORDER BY received_at)
"""


def review_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each review with the time span in which it was current, written as a table.

    ``valid_to`` is the arrival of the next version and null for the latest, so
    ``valid_from <= t AND (valid_to > t OR valid_to IS NULL)`` reads all reviews as of ``t``.
    Of records that arrived at one moment, one is kept.
    """
    votes = [F.col(f"votes.{v}").alias(v) for v in ("funny", "useful", "cool")]
    content = ["user_id", "business_id", "stars", "text", "date", "funny", "useful", "cool"]
    records = tables.reviews(spark, base_dir).select("review_id", "received_at", "user_id", "business_id", "stars", "text", "date", *votes)
    # Dealt by review once, which serves both windows.
    once = F.row_number().over(Window.partitionBy("review_id", "received_at").orderBy(*content))
    versions = records.repartition("review_id").withColumn("_copy", once).where("_copy = 1")
    arrivals = Window.partitionBy("review_id").orderBy("received_at")
    numbered = versions.select(
        "review_id", F.row_number().over(arrivals).alias("version"), *content,
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(arrivals).alias("valid_to"),
    )
    out = job_dir(spark, "review_history", out_dir, base_dir)
    sinks.write_parquet(numbered, out)
    return spark.read.parquet(out)


RATINGS_WITH_PAST_MEANS_SQL = f"""
WITH {RATING_ROWS_CTE},
dated AS (
  SELECT review_id, user_id, business_id, stars, TRY_CAST(substr(date, 1, 10) AS DATE) AS visit_date FROM rating_rows
  WHERE regexp_full_match(substr(date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
SELECT review_id, user_id, business_id, visit_date, stars,
       count(*) OVER b AS business_n, avg(stars) OVER b AS business_mean,
       count(*) OVER u AS user_n, avg(stars) OVER u AS user_mean, avg(stars) OVER a AS overall_mean
FROM dated WHERE visit_date IS NOT NULL
WINDOW b AS (PARTITION BY business_id ORDER BY visit_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
       u AS (PARTITION BY user_id ORDER BY visit_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
       a AS (ORDER BY visit_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


def past_means(rows: DataFrame, key: str | None, name: str, day: str = "visit_date", value: str = "stars") -> DataFrame:
    """``(key, day, name_n, name_mean)``: number and mean of a key's values on earlier days, for each of its days.

    Values are summed per day first, so a key has no more rows than there are
    days, however many values it has.  Without ``key`` all rows count together.
    """
    keys = [F.col(key).alias("_key")] if key else [F.lit(0).alias("_key")]
    daily = rows.groupBy(*keys, F.col(day).alias("_day")).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    n = F.coalesce(F.sum("n").over(before), F.lit(0))
    return daily.select("_key", "_day", n.alias(f"{name}_n"), (F.sum("total").over(before) / F.nullif(n, F.lit(0))).alias(f"{name}_mean"))


def ratings_with_past_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dated rating beside the means of its business, its user and everyone on earlier days.

    Models that train on these columns never see the future: no rating of the
    same day or later changes a row.  Ratings without a readable date are left out.
    """
    rows = prepare.rating_rows(tables.reviews(spark, base_dir), ["date"]).select(
        "review_id", "user_id", "business_id", parse_date_prefix("date").alias("visit_date"), "stars"
    )
    rows = materialize(rows.where("visit_date IS NOT NULL"))
    joined = rows
    for key, name in (("business_id", "business"), ("user_id", "user"), (None, "overall")):
        past = past_means(rows, key, name)
        same = F.col("visit_date") == F.col("_day")
        joined = joined.join(past, same & (F.col(key) == F.col("_key")) if key else same).drop("_key", "_day")
    return joined.drop("overall_n")


SPOT_TRANSITIONS_SQL = """
WITH visits AS (
  SELECT DISTINCT user_id, checkin_time, location_id FROM checkins WHERE checkin_time IS NOT NULL AND location_id IS NOT NULL),
steps AS (
  SELECT user_id, location_id AS from_id, lead(location_id) OVER (PARTITION BY user_id ORDER BY checkin_time, location_id) AS to_id FROM visits),
moves AS (
  SELECT from_id, to_id, count(*) AS n_moves, count(DISTINCT user_id) AS n_users FROM steps
  WHERE to_id IS NOT NULL AND from_id <> to_id GROUP BY ALL)
SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY from_id) AS share FROM moves
"""


def spot_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often people go from one spot straight to another: ``(from_id, to_id, n_moves, n_users, share)``.

    ``share`` is the part of all moves away from ``from_id`` that lead to ``to_id``.
    """
    visits = tables.checkins(spark, base_dir).where("checkin_time IS NOT NULL AND location_id IS NOT NULL")
    visits = visits.select("user_id", "checkin_time", "location_id").distinct()
    steps = successions.next_rows(visits, "user_id", ["checkin_time", "location_id"])
    moves = steps.select("user_id", F.col("location_id").alias("from_id"), F.col("next.location_id").alias("to_id")).where("from_id != to_id")
    by_user = moves.groupBy("from_id", "to_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    counted = materialize(by_user.groupBy("from_id", "to_id").agg(F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_users")))
    leaving = counted.groupBy(F.col("from_id").alias("_from")).agg(F.sum("n_moves").alias("_all"))
    return counted.join(leaving, F.col("from_id") == F.col("_from")).select(*counted.columns, (F.col("n_moves") / F.col("_all")).alias("share"))
