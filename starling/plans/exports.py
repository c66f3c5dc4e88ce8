"""Export jobs: rating tables with dense ids, activity-filtered ratings and
check-ins, and the density figures that go with them.

Each job writes its files (overwriting earlier output) and returns the
written table read back with its schema, so the caller sees exactly what
was stored and nothing is computed twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions import time
from starling.operators import activity, density, ids, prepare, sampling
from starling.plans.common import DEFAULT_RUN_TS, job_dir, reused, run_log_path, sub
from starling.plans.rating_sql import CHECKIN_ROWS_CTE, RATING_ROWS_CTE, dictionary_cte
from starling.sources import sinks, tables

RATING_SCHEMA = T.StructType(
    [
        T.StructField("user_idx", T.IntegerType()),
        T.StructField("item_idx", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
    ]
)


def encode_ratings(rows: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """``(user_idx, item_idx, rating)`` from rows with user_id, business_id, stars."""
    enc = ids.encode(rows, users, "user_id", "user_idx")
    enc = ids.encode(enc, items, "business_id", "item_idx")
    return enc.select("user_idx", "item_idx", F.col("stars").alias("rating"))


# --------------------------------------------------------------------------
# Dense-id rating table, one row per rating row.

REVIEW_RATING_EXPORT_SQL = f"""
WITH {RATING_ROWS_CTE},
{dictionary_cte("user_dict", "rating_rows", "user_id", "user_idx")},
{dictionary_cte("item_dict", "rating_rows", "business_id", "item_idx")}
SELECT u.user_idx, i.item_idx, r.stars AS rating
FROM rating_rows r JOIN user_dict u USING (user_id) JOIN item_dict i USING (business_id)
"""


def review_rating_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rating rows with dense user and business ids, written as headerless CSV.

    Both dictionaries are kept as tables ``(id, idx, n_rows)``; the CSV is
    ordered by user_idx, then item_idx.
    """
    out = job_dir(spark, "review_rating_export", out_dir, base_dir)
    rows = prepare.rating_rows(tables.reviews(spark, base_dir))
    with reused(rows) as rows:
        users = ids.fit_id_dictionary(rows, "user_id", "user_idx")
        items = ids.fit_id_dictionary(rows, "business_id", "item_idx")
        sinks.write_parquet(users, sub(out, "user_dictionary"))
        sinks.write_parquet(items, sub(out, "item_dictionary"))
        encoded = encode_ratings(rows, users, items).orderBy("user_idx", "item_idx")
        sinks.write_csv(encoded, sub(out, "ratings"))
    return sinks.read_csv_back(spark, sub(out, "ratings"), RATING_SCHEMA)


# --------------------------------------------------------------------------
# Mean rating per (user, business) with dense ids fitted before averaging.

RATING_MATRIX_EXPORT_SQL = f"""
WITH {RATING_ROWS_CTE},
{dictionary_cte("user_dict", "rating_rows", "user_id", "user_idx")},
{dictionary_cte("item_dict", "rating_rows", "business_id", "item_idx")}
SELECT u.user_idx, i.item_idx, avg(r.stars) AS rating
FROM rating_rows r JOIN user_dict u USING (user_id) JOIN item_dict i USING (business_id)
GROUP BY u.user_idx, i.item_idx
"""


def mean_rating_matrix(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(matrix, users, items)``: dictionaries fitted on the rows, then pair means.

    Pairs are averaged on their raw ids first (map-side combined) and only
    the averaged pairs are encoded, so the joins see one row per pair.
    """
    users = ids.fit_id_dictionary(rows, "user_id", "user_idx")
    items = ids.fit_id_dictionary(rows, "business_id", "item_idx")
    pairs = rows.groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars"))
    return encode_ratings(pairs, users, items), users, items


def rating_matrix_export(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    fraction: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Mean rating per user and business with dense ids, written as CSV.

    With ``fraction < 1`` whole reviews are sampled (seeded) before fitting.
    Ids rank by rating-row counts, taken before averaging.
    """
    out = job_dir(spark, "rating_matrix_export", out_dir, base_dir)
    rows = sampling.sample_fraction(
        prepare.rating_rows(tables.reviews(spark, base_dir)), fraction, "review_id", seed
    )
    with reused(rows) as rows:
        matrix, _, _ = mean_rating_matrix(rows)
        sinks.write_csv(matrix, sub(out, "ratings"))
    return sinks.read_csv_back(spark, sub(out, "ratings"), RATING_SCHEMA)


# --------------------------------------------------------------------------
# Friend lists as weighted edges.

FRIEND_EDGE_EXPORT_SQL = """
SELECT src, dst, 1 AS trust FROM (
  SELECT user_id AS src, unnest(friends) AS dst FROM members WHERE friends IS NOT NULL)
WHERE dst IS NOT NULL
"""

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("trust", T.IntegerType()),
    ]
)


def friend_edge_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Directed friend edges ``(src, dst, 1)`` as headerless CSV."""
    out = job_dir(spark, "friend_edge_export", out_dir, base_dir)
    edges = prepare.trust_edges(tables.members(spark, base_dir))
    sinks.write_csv(edges, sub(out, "edges"))
    return sinks.read_csv_back(spark, sub(out, "edges"), EDGE_SCHEMA)


# --------------------------------------------------------------------------
# Ratings of active users.

ACTIVE_USER_REVIEWS_EXPORT_SQL = f"""
WITH {RATING_ROWS_CTE},
counts AS (SELECT user_id, count(*) AS n_user_rows FROM rating_rows GROUP BY user_id)
SELECT r.user_id, r.business_id, r.stars, c.n_user_rows
FROM rating_rows r JOIN counts c USING (user_id)
WHERE c.n_user_rows > 10
"""


def active_user_reviews_export(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, n: int = 10
) -> DataFrame:
    """Rating rows of users with more than ``n`` of them, count appended; CSV."""
    out = job_dir(spark, "active_user_reviews_export", out_dir, base_dir)
    rows = prepare.rating_rows(tables.reviews(spark, base_dir)).select(
        "user_id", "business_id", "stars"
    )
    with reused(rows) as rows:
        result = activity.keep_active(rows, "user_id", n, "n_user_rows")
        sinks.write_csv(result, sub(out, "ratings"))
    schema = T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("business_id", T.StringType()),
            T.StructField("stars", T.DoubleType()),
            T.StructField("n_user_rows", T.LongType()),
        ]
    )
    return sinks.read_csv_back(spark, sub(out, "ratings"), schema)


# --------------------------------------------------------------------------
# Review texts of active users at active businesses, for topic modelling.

ACTIVE_BOTH_TEXT_EXPORT_SQL = f"""
WITH {RATING_ROWS_CTE},
u AS (SELECT user_id FROM rating_rows GROUP BY user_id HAVING count(*) > 10),
b AS (SELECT business_id FROM rating_rows GROUP BY business_id HAVING count(*) > 10)
SELECT user_id, business_id, stars, text FROM rating_rows
WHERE user_id IN (SELECT user_id FROM u) AND business_id IN (SELECT business_id FROM b)
"""


def active_both_text_export(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    n_user: int = 10,
    n_item: int = 10,
    run: str = "active_both_text_export",
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    log_path: str | None = None,
) -> DataFrame:
    """Texts of rating rows whose user and business are both active; Parquet.

    The users, businesses, pairs and density of the output go to the run log.
    """
    out = job_dir(spark, "active_both_text_export", out_dir, base_dir)
    rows = prepare.rating_rows(tables.reviews(spark, base_dir), extra=["text"]).select(
        "user_id", "business_id", "stars", "text"
    )
    with reused(rows) as rows:
        kept = activity.keep_active_both(rows, "user_id", "business_id", n_user, n_item)
        sinks.write_parquet(kept, sub(out, "texts"))
    written = spark.read.parquet(sub(out, "texts"))
    sinks.log_figures(
        density.matrix_density(written, "user_id", "business_id"),
        run_log_path(spark, log_path),
        run,
        run_ts,
    )
    return written


# --------------------------------------------------------------------------
# Density of ratings whose user or business is active.

ACTIVE_EITHER_DENSITY_REPORT_SQL = f"""
WITH {RATING_ROWS_CTE},
u AS (SELECT user_id FROM rating_rows GROUP BY user_id HAVING count(*) > 10),
b AS (SELECT business_id FROM rating_rows GROUP BY business_id HAVING count(*) > 10),
kept AS (
  SELECT DISTINCT user_id, business_id, stars FROM rating_rows
  WHERE user_id IN (SELECT user_id FROM u) OR business_id IN (SELECT business_id FROM b))
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_items,
       count(DISTINCT (user_id, business_id)) AS n_pairs,
       100.0 * count(DISTINCT (user_id, business_id))
         / nullif(count(DISTINCT user_id)::DOUBLE * count(DISTINCT business_id), 0) AS density_pct,
       avg(stars) AS mean_rating
FROM kept
"""


def active_either_density_report(
    spark: SparkSession,
    base_dir: str,
    n: int = 10,
    run: str = "active_either_density_report",
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    log_path: str | None = None,
) -> DataFrame:
    """Density and mean rating of the distinct (user, business, stars) triples
    whose user or business has more than ``n`` rating rows; logged as a run."""
    rows = prepare.rating_rows(tables.reviews(spark, base_dir)).select(
        "user_id", "business_id", "stars"
    )
    log = run_log_path(spark, log_path)
    with reused(rows) as rows:
        kept = activity.keep_active_either(rows, "user_id", "business_id", n, n)
        figures = density.matrix_density(
            kept, "user_id", "business_id", extra=[F.avg("stars").alias("mean_rating")]
        )
        sinks.log_figures(figures, log, run, run_ts)
    return _figures_from_log(spark, log, run, ["n_users", "n_items", "n_pairs", "density_pct", "mean_rating"])


def _figures_from_log(spark: SparkSession, log: str, run: str, names: list[str]) -> DataFrame:
    """The logged figures of ``run`` pivoted back into one row (counts as bigint)."""
    logged = sinks.read_run_log(spark, log).where(F.col("run") == run)
    cols = []
    for name in names:
        value = F.max(F.when(F.col("metric") == name, F.col("value")))
        if name.startswith("n_"):
            value = value.cast("long")
        cols.append(value.alias(name))
    return logged.agg(*cols)


# --------------------------------------------------------------------------
# Check-in density and exports.

CHECKIN_DENSITY_REPORT_SQL = """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT location_id) AS n_items,
       count(DISTINCT (user_id, location_id)) AS n_pairs,
       100.0 * count(DISTINCT (user_id, location_id))
         / nullif(count(DISTINCT user_id)::DOUBLE * count(DISTINCT location_id), 0) AS density_pct
FROM checkins WHERE location_id IS NOT NULL
"""


def checkin_density_report(
    spark: SparkSession,
    base_dir: str,
    run: str = "checkin_density_report",
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    log_path: str | None = None,
) -> DataFrame:
    """Distinct users, spots and pairs of all check-ins and the matrix density; logged."""
    rows = tables.checkins(spark, base_dir).where(F.col("location_id").isNotNull())
    figures = density.matrix_density(rows, "user_id", "location_id")
    log = run_log_path(spark, log_path)
    sinks.log_figures(figures, log, run, run_ts)
    return _figures_from_log(spark, log, run, ["n_users", "n_items", "n_pairs", "density_pct"])


CHECKIN_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

ACTIVE_LOCATION_CHECKINS_EXPORT_SQL = f"""
WITH {CHECKIN_ROWS_CTE},
counts AS (SELECT location_id, count(*) AS n_location_rows FROM checkin_rows GROUP BY location_id)
SELECT c.user_id, c.location_id, c.latitude, c.longitude, n.n_location_rows
FROM checkin_rows c JOIN counts n USING (location_id)
WHERE n.n_location_rows > 10
"""


def active_location_checkins_export(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, n: int = 10
) -> DataFrame:
    """Check-ins at spots with more than ``n`` check-ins, with the spot's count; CSV."""
    out = job_dir(spark, "active_location_checkins_export", out_dir, base_dir)
    rows = prepare.checkin_rows(tables.checkins(spark, base_dir))
    with reused(rows) as rows:
        kept = activity.keep_active(rows, "location_id", n, "n_location_rows").select(
            "user_id", "location_id", "latitude", "longitude", "n_location_rows"
        )
        sinks.write_csv(kept, sub(out, "checkins"))
    schema = T.StructType(
        CHECKIN_SCHEMA.fields + [T.StructField("n_location_rows", T.LongType())]
    )
    return sinks.read_csv_back(spark, sub(out, "checkins"), schema)


ACTIVE_CHECKINS_EXPORT_SQL = f"""
WITH {CHECKIN_ROWS_CTE},
u AS (SELECT user_id FROM checkin_rows GROUP BY user_id HAVING count(*) > 10),
l AS (SELECT location_id FROM checkin_rows GROUP BY location_id HAVING count(*) > 10)
SELECT user_id, location_id, latitude, longitude FROM checkin_rows
WHERE user_id IN (SELECT user_id FROM u) AND location_id IN (SELECT location_id FROM l)
"""


def active_checkins_export(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    n_user: int = 10,
    n_item: int = 10,
    run: str = "active_checkins_export",
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    log_path: str | None = None,
) -> DataFrame:
    """Check-ins whose user and spot are both active (one pass); CSV plus logged density."""
    out = job_dir(spark, "active_checkins_export", out_dir, base_dir)
    rows = prepare.checkin_rows(tables.checkins(spark, base_dir))
    with reused(rows) as rows:
        kept = activity.keep_active_both(rows, "user_id", "location_id", n_user, n_item).select(
            "user_id", "location_id", "latitude", "longitude"
        )
        sinks.write_csv(kept, sub(out, "checkins"))
    written = sinks.read_csv_back(spark, sub(out, "checkins"), CHECKIN_SCHEMA)
    sinks.log_figures(
        density.matrix_density(written, "user_id", "location_id"),
        run_log_path(spark, log_path),
        run,
        run_ts,
    )
    return written


ENCODED_CHECKINS_SQL = f"""
WITH {CHECKIN_ROWS_CTE},
{dictionary_cte("user_dict", "checkin_rows", "user_id", "user_idx")},
{dictionary_cte("spot_dict", "checkin_rows", "location_id", "item_idx")}
SELECT u.user_idx, s.item_idx, c.latitude, c.longitude
FROM checkin_rows c JOIN user_dict u USING (user_id) JOIN spot_dict s USING (location_id)
"""


def encoded_checkins(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check-ins with dense user and spot ids (most active first) and coordinates; CSV."""
    out = job_dir(spark, "encoded_checkins", out_dir, base_dir)
    rows = prepare.checkin_rows(tables.checkins(spark, base_dir))
    with reused(rows) as rows:
        users = ids.fit_id_dictionary(rows, "user_id", "user_idx")
        spots = ids.fit_id_dictionary(rows, "location_id", "item_idx")
        enc = ids.encode(rows, users, "user_id", "user_idx")
        enc = ids.encode(enc, spots, "location_id", "item_idx")
        sinks.write_csv(enc.select("user_idx", "item_idx", "latitude", "longitude"), sub(out, "checkins"))
    schema = T.StructType(
        [
            T.StructField("user_idx", T.IntegerType()),
            T.StructField("item_idx", T.IntegerType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
        ]
    )
    return sinks.read_csv_back(spark, sub(out, "checkins"), schema)


# --------------------------------------------------------------------------
# Run log of rating density figures.

RUN_METRICS_LOG_SQL = f"""
WITH {RATING_ROWS_CTE},
f AS (
  SELECT count(DISTINCT user_id)::DOUBLE AS n_users, count(DISTINCT business_id)::DOUBLE AS n_items,
         count(DISTINCT (user_id, business_id))::DOUBLE AS n_pairs
  FROM rating_rows)
SELECT 'run_metrics_log' AS run, TIMESTAMP '2017-08-01 00:00:00' AS run_ts, metric, value FROM (
  SELECT 'n_users' AS metric, n_users AS value FROM f
  UNION ALL SELECT 'n_items', n_items FROM f
  UNION ALL SELECT 'n_pairs', n_pairs FROM f
  UNION ALL SELECT 'density_pct', 100.0 * n_pairs / nullif(n_users * n_items, 0) FROM f)
"""


def run_metrics_log(
    spark: SparkSession,
    base_dir: str,
    run: str = "run_metrics_log",
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    log_path: str | None = None,
) -> DataFrame:
    """Append the rating density figures of ``run`` to the run log; return that run's rows.

    A rerun of the same ``run`` replaces its rows, leaving one row per metric.
    """
    rows = prepare.rating_rows(tables.reviews(spark, base_dir))
    figures = density.matrix_density(rows, "user_id", "business_id")
    log = run_log_path(spark, log_path)
    sinks.log_figures(figures, log, run, run_ts, ["n_users", "n_items", "n_pairs", "density_pct"])
    return sinks.read_run_log(spark, log).where(F.col("run") == run)


# --------------------------------------------------------------------------
# Weekly spot popularity.

SPOT_WEEKLY_CHECKINS_SQL = f"""
WITH {CHECKIN_ROWS_CTE}
SELECT location_id, CAST(date_trunc('week', checkin_time) AS DATE) AS week_start,
       count(*) AS n_checkins, count(DISTINCT user_id) AS n_users
FROM checkin_rows WHERE checkin_time IS NOT NULL
GROUP BY ALL
"""


def spot_weekly_checkins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-ins and distinct users per spot and ISO week (weeks start on Monday, UTC).

    Identical rows count once.  Distinct users are counted from a per
    (spot, week, user) aggregate, so a spot holding a tenth of all rows is
    combined map-side rather than held as one set.
    """
    rows = prepare.checkin_rows(tables.checkins(spark, base_dir)).where(F.col("checkin_time").isNotNull())
    day = time.utc_date("checkin_time")
    week = F.date_sub(day, F.dayofweek(day) - F.lit(2) + F.when(F.dayofweek(day) == 1, F.lit(7)).otherwise(F.lit(0)))
    per_user = rows.groupBy("location_id", week.alias("week_start"), "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("location_id", "week_start").agg(
        F.sum("_n").cast("long").alias("n_checkins"), F.count(F.lit(1)).alias("n_users")
    )


# --------------------------------------------------------------------------
# The mean rating matrix decoded back to the original ids.

RATING_MATRIX_DECODED_SQL = f"""
WITH {RATING_ROWS_CTE}
SELECT user_id, business_id, avg(stars) AS rating FROM rating_rows GROUP BY user_id, business_id
"""


def rating_matrix_decoded(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dense-id rating matrix and its two dictionaries as written, decoded back to
    ``(user_id, business_id, rating)``.

    A consumer of the exported matrix maps model output back to members and
    places this way; the result equals the mean stars per (user, business),
    so a dictionary that loses or duplicates an id shows up as a mismatch.
    """
    out = job_dir(spark, "rating_matrix_decoded", out_dir, base_dir)
    rows = prepare.rating_rows(tables.reviews(spark, base_dir))
    with reused(rows) as rows:
        matrix, users, items = mean_rating_matrix(rows)
        sinks.write_parquet(users, sub(out, "user_dictionary"))
        sinks.write_parquet(items, sub(out, "item_dictionary"))
        sinks.write_csv(matrix, sub(out, "ratings"))
    written = sinks.read_csv_back(spark, sub(out, "ratings"), RATING_SCHEMA)
    users = spark.read.parquet(sub(out, "user_dictionary"))
    items = spark.read.parquet(sub(out, "item_dictionary"))
    decoded = ids.decode(ids.decode(written, users, "user_idx", "user_id", "user_idx"), items, "item_idx", "business_id", "item_idx")
    return decoded.select("user_id", "business_id", "rating")
