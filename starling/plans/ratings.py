"""Analytic queries over rating rows: counts, means, lists, samples and splits.

All of them start from :func:`starling.operators.prepare.rating_rows` and are
single lazy plans; Catalyst prunes the review columns each one does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions import numeric, time
from starling.operators import activity, density, ids, prepare, relational, sampling
from starling.plans.common import job_dir, sub
from starling.plans.rating_sql import CURRENT_REVIEWS_CTE, RATING_ROWS_CTE
from starling.session import materialize
from starling.sources import sinks, tables


def _rating_rows(spark: SparkSession, base_dir: str, extra=()) -> DataFrame:
    return prepare.rating_rows(tables.reviews(spark, base_dir), extra)


# --------------------------------------------------------------------------
USER_ID_DICTIONARY_SQL = f"""
WITH {RATING_ROWS_CTE}
SELECT user_id, CAST(row_number() OVER (ORDER BY n_rows DESC, user_id) - 1 AS INTEGER) AS user_idx, n_rows
FROM (SELECT user_id, count(*) AS n_rows FROM rating_rows GROUP BY user_id)
"""


def user_id_dictionary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dense user numbers from 0, most rating rows first; written as a Parquet table."""
    out = job_dir(spark, "user_id_dictionary", out_dir, base_dir)
    users = ids.fit_id_dictionary(_rating_rows(spark, base_dir), "user_id", "user_idx")
    sinks.write_parquet(users, sub(out, "dictionary"))
    return spark.read.parquet(sub(out, "dictionary")).select("user_id", "user_idx", "n_rows")


# --------------------------------------------------------------------------
REVIEW_PAIR_COUNTS_SQL = f"""
WITH {RATING_ROWS_CTE}
SELECT user_id, business_id, count(*) AS n_rows FROM rating_rows
GROUP BY user_id, business_id HAVING count(*) > 1
"""


def review_pair_counts(spark: SparkSession, base_dir: str, n: int = 1) -> DataFrame:
    """Rating rows per (user, business) pair, pairs with more than ``n`` rows."""
    rows = _rating_rows(spark, base_dir)
    return activity.having_count(rows, ["user_id", "business_id"], ">", n)


REPEAT_REVIEW_PAIRS_SQL = f"""
WITH {RATING_ROWS_CTE},
p AS (SELECT user_id, business_id FROM rating_rows GROUP BY ALL HAVING count(*) > 1)
SELECT r.review_id, r.user_id, r.business_id, r.stars
FROM rating_rows r SEMI JOIN p ON r.user_id = p.user_id AND r.business_id = p.business_id
"""


def repeat_review_pairs(spark: SparkSession, base_dir: str, n: int = 1) -> DataFrame:
    """Rating rows of (user, business) pairs rated more than ``n`` times."""
    rows = _rating_rows(spark, base_dir)
    return activity.keep_repeat_pairs(rows, "user_id", "business_id", n)


USER_REVIEW_COUNT_FILTER_SQL = f"""
WITH {RATING_ROWS_CTE}
SELECT user_id, count(*) AS n_rows FROM rating_rows GROUP BY user_id HAVING count(*) < 3
"""


def user_review_count_filter(spark: SparkSession, base_dir: str, op: str = "<", n: int = 3) -> DataFrame:
    """Users whose rating-row count ``c`` satisfies ``c op n`` (``>``, ``<`` or ``=``)."""
    rows = _rating_rows(spark, base_dir)
    return activity.having_count(rows, "user_id", op, n)


# --------------------------------------------------------------------------
PAIR_MEAN_MEASURES_SQL = f"""
WITH {RATING_ROWS_CTE},
m AS (
  SELECT user_id, business_id, stars,
         epoch_ms(CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE)) AS time_ms,
         coalesce(votes.funny, 0) + coalesce(votes.useful, 0) + coalesce(votes.cool, 0) AS vote_total
  FROM rating_rows)
SELECT user_id, business_id, avg(stars) AS mean_stars, avg(time_ms) AS mean_time_ms,
       avg(vote_total) AS mean_votes, count(*) AS n_rows
FROM m GROUP BY user_id, business_id
"""


def pair_mean_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (user, business): mean stars, mean visit time (ms) and mean vote total."""
    rows = _rating_rows(spark, base_dir, ["date", "votes"])
    return rows.groupBy("user_id", "business_id").agg(
        F.avg("stars").alias("mean_stars"),
        F.avg(time.date_to_epoch_ms("date")).alias("mean_time_ms"),
        F.avg(numeric.vote_total("votes").cast("double")).alias("mean_votes"),
        F.count(F.lit(1)).alias("n_rows"),
    )


BUSINESS_MEAN_STARS_SQL = f"""
WITH {RATING_ROWS_CTE}
SELECT business_id, avg(stars) AS mean_stars, count(*) AS n_rows FROM rating_rows GROUP BY business_id
"""


def business_mean_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean stars and rating rows per business."""
    return _rating_rows(spark, base_dir).groupBy("business_id").agg(
        F.avg("stars").alias("mean_stars"), F.count(F.lit(1)).alias("n_rows")
    )


GLOBAL_REVIEW_STATS_SQL = f"""
WITH {RATING_ROWS_CTE}
SELECT count(*) AS n_rows, sum(stars) AS sum_stars, sum(stars) / nullif(count(*), 0) AS mean_stars
FROM rating_rows
"""


def global_review_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum and mean of all ratings in one partial-then-final aggregate."""
    figures = _rating_rows(spark, base_dir).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("stars").alias("sum_stars")
    )
    return figures.select(
        "n_rows", "sum_stars", F.try_divide(F.col("sum_stars"), F.col("n_rows")).alias("mean_stars")
    )


# --------------------------------------------------------------------------
KNOWN_USER_REVIEWS_SQL = f"""
WITH {RATING_ROWS_CTE}
SELECT review_id, user_id, business_id, stars FROM rating_rows
WHERE user_id IN (SELECT user_id FROM members)
"""


def known_user_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating rows whose user has a member record (semi join; never multiplies rows)."""
    rows = _rating_rows(spark, base_dir)
    return activity.keep_known(rows, "user_id", tables.members(spark, base_dir), "user_id")


REVIEWS_WITH_BUSINESS_STARS_SQL = f"""
WITH {RATING_ROWS_CTE},
g AS (SELECT avg(stars) AS g FROM rating_rows)
SELECT r.review_id, r.business_id, r.stars,
       coalesce(b.stars, (SELECT g FROM g)) AS business_stars,
       b.stars IS NULL AS is_default
FROM rating_rows r LEFT JOIN businesses b ON r.business_id = b.business_id
"""


def with_default(
    rows: DataFrame, dim: DataFrame, key: str, value: str, default, out_name: str, flag: str
) -> DataFrame:
    """Left-join ``dim.value`` on ``key``; a missing match or NULL value takes ``default``."""
    d = dim.select(F.col(key).alias("_k"), F.col(value).alias("_v"))
    joined = rows.join(d, rows[key] == d["_k"], "left")
    return joined.select(
        *[rows[c] for c in rows.columns],
        F.coalesce(F.col("_v"), default).alias(out_name),
        F.col("_v").isNull().alias(flag),
    )


def reviews_with_business_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rating with its business's listed stars, the overall mean rating when missing."""
    rows = _rating_rows(spark, base_dir).select("review_id", "business_id", "stars")
    g = rows.select(F.avg("stars")).scalar()
    return with_default(
        rows, tables.businesses(spark, base_dir), "business_id", "stars", g, "business_stars", "is_default"
    )


# --------------------------------------------------------------------------
USER_REVIEWS_AND_FRIENDS_SQL = f"""
WITH {RATING_ROWS_CTE},
s AS (SELECT user_id, list_sort(list(stars)) AS stars_given FROM rating_rows GROUP BY user_id),
f AS (SELECT user_id, list_sort(coalesce(list_filter(friends, lambda x: x IS NOT NULL), [])) AS friends FROM members)
SELECT coalesce(s.user_id, f.user_id) AS user_id,
       coalesce(s.stars_given, []::DOUBLE[]) AS stars_given,
       coalesce(f.friends, []::VARCHAR[]) AS friends
FROM s FULL OUTER JOIN f ON s.user_id = f.user_id
"""


def sorted_value_list(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per key, all values sorted ascending with repeats, as one list.

    Values are first counted per (key, value) -- combined map-side, so a key
    holding a third of all rows costs one partial count per task -- and only
    the few distinct (value, count) pairs of each key are gathered and
    expanded into the list.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    runs = counted.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))).alias("_runs")
    )
    expanded = F.flatten(F.transform(F.col("_runs"), lambda r: F.array_repeat(r["v"], r["n"].cast("int"))))
    return runs.select(key, expanded.alias(name))


def cogroup_lists(
    left: DataFrame, left_key: str, left_value: str, right: DataFrame, right_key: str, right_list: str,
    key: str, left_name: str, right_name: str,
) -> DataFrame:
    """Per key from either side: the sorted values of ``left`` and the sorted list of ``right``.

    A missing side gives an empty list, never NULL.
    """
    lists = sorted_value_list(left, left_key, left_value, left_name).withColumnRenamed(left_key, "_lk")
    other = right.select(
        F.col(right_key).alias("_rk"),
        F.sort_array(F.filter(F.col(right_list), lambda x: x.isNotNull())).alias(right_name),
    )
    joined = lists.join(other, lists["_lk"] == other["_rk"], "full_outer")
    left_type = lists.schema[left_name].dataType.simpleString()
    right_type = other.schema[right_name].dataType.simpleString()
    return joined.select(
        F.coalesce(F.col("_lk"), F.col("_rk")).alias(key),
        F.coalesce(F.col(left_name), F.array().cast(left_type)).alias(left_name),
        F.coalesce(F.col(right_name), F.array().cast(right_type)).alias(right_name),
    )


def user_reviews_and_friends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user with ratings or a member row: sorted stars given and sorted friend ids."""
    rows = _rating_rows(spark, base_dir)
    return cogroup_lists(
        rows, "user_id", "stars", tables.members(spark, base_dir), "user_id", "friends",
        "user_id", "stars_given", "friends",
    )


BUSINESS_STAR_LISTS_SQL = f"""
WITH {RATING_ROWS_CTE}
SELECT business_id, list_sort(list(stars)) AS stars_list FROM rating_rows GROUP BY business_id
"""


def business_star_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stars each business received, sorted ascending."""
    return sorted_value_list(_rating_rows(spark, base_dir), "business_id", "stars", "stars_list")


RETURNING_BUSINESSES_SQL = f"""
WITH {RATING_ROWS_CTE},
y AS (SELECT business_id, year(try_strptime(substr(date, 1, 10), '%Y-%m-%d')) AS yr FROM rating_rows)
SELECT business_id FROM y GROUP BY business_id
HAVING bool_or(yr = 2015) AND bool_or(yr = 2016)
"""


def returning_businesses(spark: SparkSession, base_dir: str, year_a: int = 2015, year_b: int = 2016) -> DataFrame:
    """Businesses with rating rows in both ``year_a`` and ``year_b`` (one aggregate, no self-join)."""
    rows = _rating_rows(spark, base_dir, ["date"])
    yr = F.year(time.parse_date_prefix("date"))
    return (
        rows.groupBy("business_id")
        .agg(
            F.max(F.coalesce(yr == year_a, F.lit(False))).alias("_a"),
            F.max(F.coalesce(yr == year_b, F.lit(False))).alias("_b"),
        )
        .where(F.col("_a") & F.col("_b"))
        .select("business_id")
    )


# --------------------------------------------------------------------------
def review_sample_n(spark: SparkSession, base_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rating rows, chosen by seeded draw on review_id."""
    rows = _rating_rows(spark, base_dir)
    return sampling.sample_n(rows, n, "review_id", seed)


def review_fraction_sample(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each rating row kept independently with probability ``fraction`` under ``seed``."""
    return sampling.sample_fraction(_rating_rows(spark, base_dir), fraction, "review_id", seed)


def review_train_test_split(
    spark: SparkSession, base_dir: str, weights=(0.8, 0.2), seed: int = 42
) -> DataFrame:
    """``(review_id, part)`` with part 'train' or 'test' by seeded weights."""
    rows = _rating_rows(spark, base_dir).select("review_id")
    return sampling.assign_split(rows, weights, "review_id", seed)


# --------------------------------------------------------------------------
LOWEST_RATED_BUSINESSES_SQL = f"""
WITH {RATING_ROWS_CTE},
m AS (SELECT business_id, avg(stars) AS mean_stars, count(*) AS n_rows FROM rating_rows GROUP BY business_id)
SELECT business_id, mean_stars, n_rows,
       CAST(row_number() OVER (ORDER BY mean_stars, business_id) AS INTEGER) AS rank
FROM m QUALIFY rank <= 10
"""


def top_k(df: DataFrame, order_by, k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with their rank 1..k.

    Planned as a per-partition top-k and one merge of at most ``k`` rows per
    partition; the rank is then numbered over those ``k`` rows only.
    """
    head = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return head.withColumn(rank_name, F.row_number().over(w).cast("int"))


def lowest_rated_businesses(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the lowest mean rating, ties by business_id."""
    means = business_mean_stars(spark, base_dir)
    return top_k(means, [F.col("mean_stars").asc(), F.col("business_id").asc()], k)


# --------------------------------------------------------------------------
REVIEW_VOTE_TOTALS_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}
SELECT review_id, votes.funny AS funny, votes.useful AS useful, votes.cool AS cool,
       CASE WHEN votes IS NULL THEN NULL
            ELSE coalesce(votes.funny, 0) + coalesce(votes.useful, 0) + coalesce(votes.cool, 0) END AS total_votes
FROM current_reviews
"""


def review_vote_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """funny, useful, cool and their sum per current review (all NULL without votes)."""
    cur = prepare.current_reviews(tables.reviews(spark, base_dir), ["review_id", "votes"])
    v = F.col("votes")
    return cur.select(
        "review_id",
        v.getField("funny").alias("funny"),
        v.getField("useful").alias("useful"),
        v.getField("cool").alias("cool"),
        F.when(v.isNotNull(), numeric.vote_total(v)).alias("total_votes"),
    )


REVIEW_TIME_FEATURES_SQL = f"""
WITH {CURRENT_REVIEWS_CTE},
e AS (SELECT review_id,
             epoch_ms(CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE)) AS epoch_ms
      FROM current_reviews)
SELECT review_id, epoch_ms, CAST(floor(epoch_ms / 10000000) AS BIGINT) AS bucket,
       1 / (1 + exp(-20 * (floor(epoch_ms / 10000000) / 100000 - 1.35))) AS sigmoid
FROM e
"""


def review_time_features(
    spark: SparkSession, base_dir: str, midpoint: float = 1.35, slope: float = 20.0
) -> DataFrame:
    """Epoch milliseconds, 10^7 ms bucket and sigmoid of the bucket per current review."""
    cur = prepare.current_reviews(tables.reviews(spark, base_dir), ["review_id", "date"])
    ms = time.date_to_epoch_ms("date")
    bucket = time.time_bucket(ms)
    return cur.select(
        "review_id",
        ms.alias("epoch_ms"),
        bucket.alias("bucket"),
        time.time_sigmoid(bucket, midpoint, slope).alias("sigmoid"),
    )


# --------------------------------------------------------------------------
def approx_matrix_density(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Sketch estimates of distinct users, businesses and pairs, and the density."""
    return density.approx_matrix_density(_rating_rows(spark, base_dir), "user_id", "business_id", rsd)


def approx_business_reach(spark: SparkSession, base_dir: str, log_buckets: int = 12) -> DataFrame:
    """Estimated distinct reviewers per business.

    Sketches are merged map-side and start small, so the many places with few
    reviewers cost little; 2^12 buckets err by about 1.6%.
    """
    return _rating_rows(spark, base_dir).groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_buckets)).alias("approx_users")
    )


APPROX_MATRIX_DENSITY_EXACT_SQL = f"""
WITH {RATING_ROWS_CTE}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_items,
       count(DISTINCT (user_id, business_id)) AS n_pairs
FROM rating_rows
"""

APPROX_BUSINESS_REACH_EXACT_SQL = f"""
WITH {RATING_ROWS_CTE}
SELECT business_id, count(DISTINCT user_id) AS users FROM rating_rows GROUP BY business_id
"""


# --------------------------------------------------------------------------
USER_RATING_DRIFT_SQL = f"""
WITH {RATING_ROWS_CTE},
xy AS (SELECT user_id, stars AS y,
              CAST(date_diff('day', DATE '1970-01-01', CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE)) AS DOUBLE) AS x
       FROM rating_rows),
m AS (SELECT user_id, count(*) AS n_rows, avg(x) AS mx, avg(y) AS my,
             CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) ELSE 0 END AS slope
      FROM xy WHERE x IS NOT NULL GROUP BY user_id)
SELECT user_id, n_rows, slope, my - slope * mx AS intercept FROM m
"""


def user_rating_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: least-squares line of stars over visit date (stars per day), from dated rating rows.

    A user whose ratings share one date gets slope 0 and their mean as intercept.
    """
    rows = _rating_rows(spark, base_dir, ["date"]).select(
        "user_id", F.col("stars"), time.days_since_epoch("date").alias("x")
    )
    x, y = F.col("x").cast("double"), F.col("stars")
    slope = F.when(F.var_pop(x) > 0, F.covar_pop(x, y) / F.var_pop(x)).otherwise(0.0)
    return rows.where(x.isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), slope.alias("slope"), (F.avg(y) - slope * F.avg(x)).alias("intercept")
    )


# --------------------------------------------------------------------------
# Per-key sums, folds and set intersections.

BUSINESS_VOTE_SUMS_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}
SELECT business_id, count(*) AS n_reviews,
       sum(votes.funny) AS funny, sum(votes.useful) AS useful, sum(votes.cool) AS cool
FROM current_reviews WHERE business_id IS NOT NULL
GROUP BY business_id
"""


def business_vote_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per business: current reviews and the sums of their funny, useful and cool votes.

    Missing counters are skipped (a sum is NULL only when every counter is).
    Partial sums are taken before the shuffle, so a business holding a large
    share of the reviews sends one row per input partition, not its reviews.
    """
    cur = prepare.current_reviews(tables.reviews(spark, base_dir), ["review_id", "business_id", "votes"])
    v = F.col("votes")
    return (
        cur.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.sum(v.getField("funny")).alias("funny"),
            F.sum(v.getField("useful")).alias("useful"),
            F.sum(v.getField("cool")).alias("cool"),
        )
    )


BUSINESS_STAR_RANGE_SQL = f"""
WITH {RATING_ROWS_CTE}
SELECT business_id, count(*) AS n_rows, min(stars) AS min_stars, max(stars) AS max_stars,
       max(stars) - min(stars) AS spread
FROM rating_rows GROUP BY business_id
"""


def business_star_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per business: rating rows, lowest and highest stars and their spread, folded in one pass."""
    return (
        _rating_rows(spark, base_dir)
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("stars").alias("min_stars"),
            F.max("stars").alias("max_stars"),
        )
        .withColumn("spread", F.col("max_stars") - F.col("min_stars"))
    )


REVIEWING_MEMBER_IDS_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}
SELECT user_id FROM members
INTERSECT
SELECT user_id FROM current_reviews
"""


def reviewing_member_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of members who wrote at least one current review, each once (set intersection)."""
    members = tables.members(spark, base_dir).select("user_id")
    writers = prepare.current_reviews(tables.reviews(spark, base_dir), ["review_id", "user_id"]).select("user_id")
    return members.intersect(writers)


MID_BAND_REVIEWS_SQL = f"""
WITH {RATING_ROWS_CTE}
SELECT user_id AS "user", business_id AS item, stars AS rating, text
FROM rating_rows WHERE stars BETWEEN 2 AND 4
"""


def mid_band_reviews(spark: SparkSession, base_dir: str, lo: float = 2.0, hi: float = 4.0) -> DataFrame:
    """Current ratings with ``lo <= stars <= hi`` (both ends included) as ``(user, item, rating, text)``, raw ids kept.

    Middling ratings are the ones whose text carries most of the nuance a
    text-to-rating model has to learn.
    """
    rows = activity.filter_between(_rating_rows(spark, base_dir, extra=("text",)), "stars", lo, hi)
    return relational.project_roles(rows, user="user_id", item="business_id", rating="stars", text="text")


# --------------------------------------------------------------------------
MEMBER_TIMELINE_SQL = f"""
WITH {CURRENT_REVIEWS_CTE},
events AS (
  SELECT user_id, CAST(try_strptime(member_since || '-01', '%Y-%m-%d') AS DATE) AS event_date, 'joined' AS event,
         NULL AS review_id, NULL AS business_id, CAST(NULL AS DOUBLE) AS stars
  FROM members WHERE regexp_full_match(member_since, '[0-9]{{4}}-[0-9]{{2}}')
  UNION ALL
  SELECT user_id, CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE), 'review', review_id, business_id, stars
  FROM current_reviews
  WHERE user_id IS NOT NULL AND regexp_full_match(substr(date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY event_date, event, review_id) AS event_no,
       event_date, event, review_id, business_id, stars
FROM events WHERE event_date IS NOT NULL
"""


def _day(text: Column) -> Column:
    """The date that ``text`` names as yyyy-MM-dd, else NULL."""
    day = F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text)
    return F.try_to_timestamp(day, F.lit("yyyy-MM-dd")).cast("date")


def member_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each member's history: the month they joined and their reviews, numbered from 1 by date.

    Joining comes before reviews of the same day; these follow by review_id.
    All events are put in order over all tasks and numbered from each
    member's first one, so a very active member is not sorted in one task.
    """
    joined = tables.members(spark, base_dir).select(
        "user_id", _day(F.concat("member_since", F.lit("-01"))).alias("event_date"), F.lit("joined").alias("event")
    )
    columns = ["review_id", "user_id", "business_id", "stars", "date"]
    reviews = prepare.current_reviews(tables.reviews(spark, base_dir), columns).select(
        "user_id", _day(F.substring("date", 1, 10)).alias("event_date"), F.lit("review").alias("event"),
        "review_id", "business_id", "stars",
    )
    events = joined.unionByName(reviews, allowMissingColumns=True).where("user_id IS NOT NULL AND event_date IS NOT NULL")
    order = [F.col(c).asc() for c in ("user_id", "event_date", "event", "review_id")]
    placed = materialize(ids.ordered_index(events, order, "_place", "long"))
    first = placed.groupBy(F.col("user_id").alias("_user")).agg(F.min("_place").alias("_first"))
    return placed.join(first, F.col("user_id") == F.col("_user")).select(
        "user_id", (F.col("_place") - F.col("_first") + 1).alias("event_no"),
        "event_date", "event", "review_id", "business_id", "stars",
    )
