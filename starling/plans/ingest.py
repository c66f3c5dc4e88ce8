"""Ingest jobs: validated review table, batch upserts, and the line parsers.

``review_ingest`` reads raw reviews with the declared schema, keeps each
review's latest version, validates it and writes clean and quarantined rows.
``review_upsert`` merges arrivals batch by batch into a review table keyed by
review_id.  Each merge publishes a whole new version of the table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import prepare
from starling.plans.common import job_dir, sub
from starling.plans.rating_sql import CURRENT_REVIEWS_CTE
from starling.session import finished_folders, materialize, remove_folder
from starling.sources import parsing, sinks, tables

DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def valid_date_text(col: str = "date") -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` naming a real calendar moment."""
    c = F.col(col)
    parsed = F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")), F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))
    )
    return c.rlike(DATE_RE) & parsed.isNotNull()


def review_checks() -> list[tuple[Column, str]]:
    stars = F.col("stars")
    return [
        (F.col("user_id").isNull(), "user_id is null"),
        (F.col("business_id").isNull(), "business_id is null"),
        (stars.isNull() | F.isnan(stars), "stars is null"),
        (~stars.between(1.0, 5.0), "stars outside 1 to 5"),
        (F.col("date").isNotNull() & ~valid_date_text("date"), "date is not yyyy-MM-dd[ HH:mm:ss]"),
    ]


REVIEW_INGEST_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}
SELECT review_id, user_id, business_id, stars, text, CAST(substr(date, 1, 10) AS DATE) AS review_date,
       votes.funny AS funny, votes.useful AS useful, votes.cool AS cool, received_at
FROM current_reviews
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
  AND stars BETWEEN 1 AND 5
  AND (date IS NULL OR (regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
       AND coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'), try_strptime(date, '%Y-%m-%d')) IS NOT NULL))
"""


def review_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest valid version of every review as a clean Parquet table.

    Bad latest versions go to ``quarantine`` with the first failed check.
    Overwrites are committed by Spark's output protocol, so a rerun after a
    stop writes the same table.
    """
    out = job_dir(spark, "review_ingest", out_dir, base_dir)
    latest = prepare.current_reviews(tables.reviews(spark, base_dir))
    reason = None
    for failed, text in review_checks():
        reason = F.when(failed, F.lit(text)) if reason is None else reason.when(failed, F.lit(text))
    # Both outputs read the chosen versions, which are worked out once.
    tagged = materialize(latest.withColumn("reason", reason))
    v = F.col("votes")
    clean = tagged.where(F.col("reason").isNull()).select(
        "review_id", "user_id", "business_id", "stars", "text",
        F.to_date(F.substring("date", 1, 10)).alias("review_date"),
        v.getField("funny").alias("funny"), v.getField("useful").alias("useful"), v.getField("cool").alias("cool"),
        "received_at",
    )
    sinks.write_parquet(tagged.where(F.col("reason").isNotNull()), sub(out, "quarantine"))
    sinks.write_parquet(clean, sub(out, "reviews"))
    return spark.read.parquet(sub(out, "reviews"))


# --------------------------------------------------------------------------
UPSERT_COLUMNS = ["review_id", "user_id", "business_id", "stars", "text", "date", "received_at"]

REVIEW_UPSERT_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}
SELECT review_id, user_id, business_id, stars, text, date, received_at FROM current_reviews
"""


def merge_batch(table: DataFrame | None, batch: DataFrame) -> DataFrame | None:
    """``table`` after ``batch``: new reviews go in, later versions replace earlier ones.

    Returns None if the batch holds nothing newer than the table.
    """
    latest = prepare.latest_per_key(batch, "review_id", "received_at", UPSERT_COLUMNS)
    if table is not None:
        held = table.select(F.col("review_id").alias("_held"), F.col("received_at").alias("_since"))
        as_new = F.col("received_at").isNull() | (F.col("_since") >= F.col("received_at"))
        latest = latest.join(held, (F.col("review_id") == F.col("_held")) & as_new, "left_anti")
    changed = materialize(latest)
    if changed.isEmpty():
        return None
    if table is None:
        return changed
    replaced = changed.select(F.col("review_id").alias("_new"))
    return table.join(replaced, F.col("review_id") == F.col("_new"), "left_anti").unionByName(changed)


def upsert_reviews(reviews: DataFrame, target_dir: str, n_batches: int = 4) -> DataFrame:
    """Merge the arrivals that ``target_dir`` lacks, in ``received_at`` order and ``n_batches`` steps.

    Each step writes the merged table as a new version, which counts from the
    moment Spark marks it finished.  Progress is the latest ``received_at`` in
    the newest finished version, so table and progress cannot disagree after a
    stop.  Rows of exactly that time are offered again and change nothing.

    Review ids are spread evenly, so nearly any batch touches the whole table;
    a few large batches cost least.  Versions that this call wrote and
    replaced are removed.  Those of earlier calls stay, as they may be in use.
    """
    spark = reviews.sparkSession
    arrivals = reviews.select(*UPSERT_COLUMNS)
    versions = finished_folders(spark, sub(target_dir, "version-*"))
    table = spark.read.parquet(versions[-1]) if versions else None
    number = int(os.path.basename(versions[-1]).split("-")[1]) + 1 if versions else 0
    at = F.col("received_at")
    # Rows without a time rank below all others and belong to the first batch.
    pending = arrivals
    if table is not None:
        pending = arrivals.where(at.isNull() | (at >= table.agg(F.max("received_at")).scalar()))
    steps = [i / n_batches for i in range(1, n_batches)]
    cuts = (pending.agg(F.percentile_approx("received_at", steps)).first()[0] or []) if steps else []
    cuts = [F.lit(cut) for cut in sorted(set(cuts))]
    written = None
    for low, high in zip([None, *cuts], [*cuts, None]):
        inside = F.lit(True) if high is None else at.isNull() | (at <= high)
        if low is not None:
            inside = inside & (at > low)
        merged = merge_batch(table, pending.where(inside))
        if merged is None:
            continue
        path = sub(target_dir, f"version-{number:09d}-{uuid.uuid4().hex[:8]}")
        merged.write.parquet(path)
        if written is not None:
            remove_folder(spark, written)
        table, written, number = spark.read.parquet(path), path, number + 1
    return arrivals.limit(0) if table is None else table


def review_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None, n_batches: int = 4) -> DataFrame:
    """Merge the review arrivals batch by batch into this source's review table."""
    out = job_dir(spark, "review_upsert", out_dir, base_dir)
    return upsert_reviews(tables.reviews(spark, base_dir), out, n_batches)


# --------------------------------------------------------------------------
STRIP_SQL = "regexp_replace(line, '^[\\t\\n\\x0B\\f\\r ]+|[\\t\\n\\x0B\\f\\r ]+$', '', 'g')"
INTEGER_SQL = "'[+-]?[0-9]+'"
NUMBER_SQL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"

RATING_LINE_PARSE_SQL = f"""
WITH s AS (SELECT line_no, {STRIP_SQL} AS s FROM rating_lines),
k AS (SELECT line_no, string_split(s, '::') AS p FROM s WHERE s <> '' AND NOT starts_with(s, '#'))
SELECT line_no, CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS BIGINT) AS movie_id,
       CAST(p[3] AS DOUBLE) AS rating, make_timestamp(CAST(p[4] AS BIGINT) * 1000000) AS rated_at
FROM k
WHERE len(p) = 4 AND regexp_full_match(p[1], {INTEGER_SQL}) AND regexp_full_match(p[2], {INTEGER_SQL})
  AND regexp_full_match(p[3], {NUMBER_SQL}) AND regexp_full_match(p[4], {INTEGER_SQL})
  AND CAST(p[3] AS DOUBLE) BETWEEN 0.5 AND 5
"""


def rating_line_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ratings from ``user::movie::rating::time`` lines; bad lines quarantined."""
    out = job_dir(spark, "rating_line_parse", out_dir, base_dir)
    good, bad = parsing.parse_rating_lines(tables.rating_lines(spark, base_dir))
    sinks.write_parquet(bad, sub(out, "quarantine"))
    return good


SVM_POINT_PARSE_SQL = f"""
WITH s AS (SELECT point_id, {STRIP_SQL} AS s FROM svm_lines),
p AS (SELECT point_id, s, regexp_split_to_array(s, ' +') AS pieces FROM s),
e AS (
  SELECT point_id, s, pieces[1] AS label,
         list_transform(pieces[2:], lambda x: {{
           'ok': regexp_full_match(x, '[+-]?[0-9]+:[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'),
           'idx': TRY_CAST(split_part(x, ':', 1) AS INTEGER),
           'val': TRY_CAST(split_part(x, ':', 2) AS DOUBLE)}}) AS ents
  FROM p)
SELECT point_id, CAST(label AS DOUBLE) AS label,
       list_transform(range(1, 21), lambda slot: coalesce(list_filter(ents, lambda x: x.idx = slot)[1].val, 0.0)) AS features
FROM e
WHERE s <> '' AND regexp_full_match(label, {NUMBER_SQL})
  AND len(list_filter(ents, lambda x: NOT (x.ok AND x.idx BETWEEN 1 AND 20))) = 0
  AND list_transform(ents, lambda x: x.idx) = list_sort(list_distinct(list_transform(ents, lambda x: x.idx)))
"""


def svm_point_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled points with a 20-slot feature list; bad lines quarantined."""
    out = job_dir(spark, "svm_point_parse", out_dir, base_dir)
    good, bad = parsing.parse_sparse_points(tables.svm_lines(spark, base_dir))
    sinks.write_parquet(bad, sub(out, "quarantine"))
    return good


def parsed_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(point_id, label, features)`` of the good svm lines."""
    return parsing.parse_sparse_points(tables.svm_lines(spark, base_dir))[0]


POINT_VECTOR_SLICES_SQL = f"""
WITH pts AS ({SVM_POINT_PARSE_SQL})
SELECT point_id, label, features[1:5] AS head,
       CAST(len(list_filter(features, lambda x: x <> 0)) AS INTEGER) AS n_nonzero,
       list_max(features) AS max_value
FROM pts
"""


def point_vector_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per point: the first five slots, the count of non-zero slots and the largest slot."""
    pts = parsed_points(spark, base_dir)
    return pts.select(
        "point_id", "label",
        F.slice("features", 1, 5).alias("head"),
        F.size(F.filter("features", lambda x: x != 0)).alias("n_nonzero"),
        F.array_max("features").alias("max_value"),
    )


SVM_POINT_ENTRIES_SQL = f"""
WITH pts AS ({SVM_POINT_PARSE_SQL}),
e AS (SELECT point_id, unnest(range(1, len(features) + 1)) AS idx, unnest(features) AS value FROM pts)
SELECT point_id, CAST(idx AS INTEGER) AS idx, value FROM e WHERE value <> 0
"""


def svm_point_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored entries of every good point in long form: ``(point_id, idx, value)``, idx from 1, zeros left out.

    Long form keeps wide sparse points as narrow rows that join and
    aggregate like any table.
    """
    pts = parsed_points(spark, base_dir)
    entries = pts.select("point_id", F.posexplode("features").alias("pos", "value"))
    return entries.where(F.col("value") != 0).select(
        "point_id", (F.col("pos") + 1).cast("int").alias("idx"), "value"
    )
