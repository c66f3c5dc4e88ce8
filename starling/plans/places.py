"""Business-listing queries: top places per state and per-state rating figures.

The state key is the listed state with surrounding spaces removed and
upper-cased, so ``' az'`` and ``'AZ'`` are one state; NULL states are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import areas, density, nearest, prepare
from starling.operators import text as tx
from starling.plans.common import job_dir
from starling.plans.rating_sql import RATING_ROWS_CTE
from starling.plans.ratings import top_k
from starling.sources import sinks, tables


def state_key(col: str = "state") -> Column:
    return F.upper(F.trim(F.col(col)))


def star_order() -> list[Column]:
    """Listed stars descending (NULL last), then business_id ascending."""
    return [F.col("stars").desc_nulls_last(), F.col("business_id").asc()]


TOP_RATED_IN_STATE_SQL = """
SELECT business_id, name, stars,
       CAST(row_number() OVER (ORDER BY stars DESC NULLS LAST, business_id) AS INTEGER) AS rank
FROM businesses WHERE upper(trim(state)) = 'AZ'
QUALIFY rank <= 10
"""


def top_rated_in_state(spark: SparkSession, base_dir: str, state: str = "AZ", k: int = 10) -> DataFrame:
    """The ``k`` best-listed businesses of one state, ranked 1..k."""
    listed = tables.businesses(spark, base_dir).where(state_key() == F.lit(state.strip().upper()))
    return top_k(listed.select("business_id", "name", "stars"), star_order(), k)


STATE_MEAN_STARS_SQL = """
SELECT upper(trim(state)) AS state, count(*) AS n_businesses, avg(stars) AS mean_stars
FROM businesses WHERE state IS NOT NULL GROUP BY 1
"""


def state_mean_stars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed businesses and their mean listed stars per state key."""
    listed = tables.businesses(spark, base_dir).where(F.col("state").isNotNull())
    return listed.groupBy(state_key().alias("state")).agg(
        F.count(F.lit(1)).alias("n_businesses"), F.avg("stars").alias("mean_stars")
    )


STATE_TOP_BUSINESSES_SQL = """
SELECT upper(trim(state)) AS state, business_id, name, stars,
       CAST(row_number() OVER (PARTITION BY upper(trim(state)) ORDER BY stars DESC NULLS LAST, business_id) AS INTEGER) AS rank
FROM businesses WHERE state IS NOT NULL
QUALIFY rank <= 10
"""


def state_top_businesses(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-listed businesses of every state.

    ``row_number() <= k`` lets Spark keep only k rows per state in each task
    before the shuffle, so a state holding most listings costs no more.
    """
    listed = tables.businesses(spark, base_dir).where(F.col("state").isNotNull())
    keyed = listed.select(state_key().alias("state"), "business_id", "name", "stars")
    ranked = tx.rank_within(keyed, "state", star_order())
    return ranked.where(F.col("rank") <= k)


STATE_RATING_DENSITY_SQL = f"""
WITH {RATING_ROWS_CTE}
SELECT upper(trim(b.state)) AS state, count(DISTINCT r.user_id) AS n_users,
       count(DISTINCT r.business_id) AS n_items, count(DISTINCT (r.user_id, r.business_id)) AS n_pairs,
       100.0 * count(DISTINCT (r.user_id, r.business_id))
         / (count(DISTINCT r.user_id)::DOUBLE * count(DISTINCT r.business_id)) AS density_pct,
       avg(r.stars) AS mean_stars
FROM rating_rows r JOIN businesses b ON r.business_id = b.business_id
WHERE b.state IS NOT NULL
GROUP BY 1
"""


def state_rating_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: distinct reviewers, businesses and pairs, density and mean stars."""
    rows = prepare.rating_rows(tables.reviews(spark, base_dir))
    places = tables.businesses(spark, base_dir).where(F.col("state").isNotNull()).select(
        F.col("business_id").alias("_b"), state_key().alias("state")
    )
    joined = rows.join(places, rows["business_id"] == places["_b"])
    figures = joined.groupBy("state").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("business_id").alias("n_items"),
        F.count_distinct("user_id", "business_id").alias("n_pairs"),
        F.avg("stars").alias("mean_stars"),
    )
    return figures.select(
        "state", "n_users", "n_items", "n_pairs",
        density.density_pct(F.col("n_pairs"), F.col("n_users"), F.col("n_items")).alias("density_pct"),
        "mean_stars",
    )


ATTRIBUTES = (
    "name", "city", "state", "latitude", "longitude", "stars", "review_count", "categories", "is_open",
)


def business_attribute_map(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each listing as ``(business_id, attributes)``, a text map ready for a key-value store.

    Every attribute has its key; a missing value stays NULL.  Numbers are
    written so that they read back exactly, ``categories`` as a JSON array.
    """
    listings = tables.businesses(spark, base_dir)
    kinds = dict(listings.dtypes)
    entries = []
    for name in ATTRIBUTES:
        value = F.to_json(name) if kinds[name].startswith("array") else F.col(name).cast("string")
        entries += [F.lit(name), value]
    out = job_dir(spark, "business_attribute_map", out_dir, base_dir)
    sinks.write_parquet(listings.select("business_id", F.create_map(*entries).alias("attributes")), out)
    return spark.read.parquet(out)


NEARBY_BUSINESSES_SQL = """
WITH located AS (
  SELECT business_id, latitude AS lat, longitude AS lon FROM businesses
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
pairs AS (
  SELECT a.business_id, b.business_id AS neighbour_id,
         sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS distance
  FROM located a JOIN located b ON a.business_id <> b.business_id)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY distance, neighbour_id) AS rank, neighbour_id, distance
FROM pairs QUALIFY rank <= 10
"""


def nearby_businesses(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` places closest to each place, in plain degrees: ``(business_id, rank, neighbour_id, distance)``."""
    found = nearest.nearest_neighbours(tables.businesses(spark, base_dir), "business_id", "latitude", "longitude", k)
    return found.withColumnRenamed("neighbour", "neighbour_id")


CATEGORY_STATE_REPORT_SQL = f"""
WITH {RATING_ROWS_CTE},
joined AS (
  SELECT r.business_id, r.stars, upper(trim(b.state)) AS state, list_distinct(b.categories) AS categories
  FROM rating_rows r JOIN businesses b USING (business_id)),
groups AS (
  SELECT business_id, stars, state, NULL AS category FROM joined
  UNION ALL SELECT business_id, stars, state, unnest(categories) FROM joined)
SELECT category, state, count(DISTINCT business_id) AS n_businesses, count(*) AS n_ratings, avg(stars) AS mean_stars
FROM groups WHERE state IS NOT NULL GROUP BY ALL
UNION ALL
SELECT category, NULL, count(DISTINCT business_id), count(*), avg(stars) FROM groups GROUP BY category
"""


def category_state_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per category and state, with subtotals: null stands for all categories or all states.

    Ratings are first summed per business.  Each business then adds its sums
    to every row it belongs to, so the long table is read once and a business with
    several categories still counts once in rows over all of them.
    """
    rows = prepare.rating_rows(tables.reviews(spark, base_dir))
    sums = rows.groupBy(F.col("business_id").alias("_b")).agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
    all_of = F.array(F.lit(None).cast("string"))
    categories = F.filter(F.array_distinct(F.coalesce("categories", F.array())), lambda c: c.isNotNull())
    state = F.when(F.col("state").isNull(), all_of).otherwise(F.concat(all_of, F.array(state_key())))
    places = tables.businesses(spark, base_dir).select("business_id", F.explode(F.concat(all_of, categories)).alias("category"), state.alias("states"))
    belongs = places.select("business_id", "category", F.explode("states").alias("state"))
    return belongs.join(sums, F.col("business_id") == F.col("_b")).groupBy("category", "state").agg(
        F.count(F.lit(1)).alias("n_businesses"), F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_stars")
    )


def spot_positions(checkins: DataFrame) -> DataFrame:
    """``(location_id, latitude, longitude)``: the position most check-ins at a spot give, of equals the smallest."""
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in ("latitude", "longitude")]
    rows = checkins.distinct().where(F.col("location_id").isNotNull() & finite[0] & finite[1])
    counted = rows.groupBy("location_id", "latitude", "longitude").agg((-F.count(F.lit(1))).alias("n"))
    best = counted.groupBy("location_id").agg(F.min(F.struct("n", "latitude", "longitude")).alias("best"))
    return best.select("location_id", "best.latitude", "best.longitude")


def checkin_areas(spark: SparkSession, base_dir: str, reach: float = 0.02, least: int = 5) -> DataFrame:
    """The area of each check-in spot, as regions for location models.

    Spots with at least ``least`` spots within ``reach`` degrees, themselves included, are cores.
    ``area_id`` is the smallest core of the area, null for spots far from any.
    """
    spots = spot_positions(tables.checkins(spark, base_dir))
    return areas.dense_areas(spots, "location_id", "latitude", "longitude", reach, least)
