"""Social-graph jobs: friend and follow components, geographic trust, and
rating exports that carry encoded trust edges.

Friend edges come from member friend lists (one directed edge per non-null
entry, never mirrored or de-duplicated).  A user's *centroid* is the plain
mean position of the businesses behind their rating rows, so repeat visits
weigh more.  Distance-based trust is ``round(20 / (1 + exp(10 d)), 3)`` for
the degree distance ``d`` between two centroids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions import numeric
from starling.operators import activity, graph, ids, influence, prepare
from starling.plans.common import job_dir, reused, sub
from starling.plans.exports import RATING_SCHEMA, encode_ratings
from starling.plans.rating_sql import FRIEND_EDGES_CTE, RATING_ROWS_CTE, dictionary_cte
from starling.session import materialize
from starling.sources import sinks, tables

# --------------------------------------------------------------------------
# Building blocks.


def user_centroids_of(rows: DataFrame, places: DataFrame) -> DataFrame:
    """``(user_id, latitude, longitude, n_rows)`` over rating rows joined to located places."""
    located = places.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("business_id").alias("_b"), "latitude", "longitude"
    )
    joined = rows.join(located, rows["business_id"] == located["_b"], "inner")
    return joined.groupBy("user_id").agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def edge_distances(edges: DataFrame, centroids: DataFrame) -> DataFrame:
    """``(src, dst, distance)`` for edges whose two ends both have a centroid."""
    a = centroids.select(F.col("user_id").alias("_a"), F.col("latitude").alias("_alat"), F.col("longitude").alias("_alon"))
    b = centroids.select(F.col("user_id").alias("_b"), F.col("latitude").alias("_blat"), F.col("longitude").alias("_blon"))
    joined = edges.join(a, edges["src"] == a["_a"]).join(b, edges["dst"] == b["_b"])
    return joined.select(
        "src", "dst", numeric.degree_distance("_alat", "_alon", "_blat", "_blon").alias("distance")
    )


def geo_trust_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(src, dst, trust)``: friend edges weighted by centroid closeness."""
    rows = prepare.rating_rows(tables.reviews(spark, base_dir))
    cents = user_centroids_of(rows, tables.businesses(spark, base_dir))
    edges = prepare.friend_edges(tables.members(spark, base_dir))
    return edge_distances(edges, cents).select(
        "src", "dst", numeric.distance_trust("distance").alias("trust")
    )


CENTROIDS_CTE = """
centroids AS (
  SELECT r.user_id, avg(b.latitude) AS latitude, avg(b.longitude) AS longitude, count(*) AS n_rows
  FROM rating_rows r JOIN businesses b ON r.business_id = b.business_id
  WHERE b.latitude IS NOT NULL AND b.longitude IS NOT NULL
  GROUP BY r.user_id
)"""

DISTANCES_CTE = """
distances AS (
  SELECT e.src, e.dst,
         sqrt(pow(a.latitude - b.latitude, 2) + pow(a.longitude - b.longitude, 2)) AS distance
  FROM friend_edges e JOIN centroids a ON e.src = a.user_id JOIN centroids b ON e.dst = b.user_id
)"""

GEO_CTES = f"{RATING_ROWS_CTE},\n{FRIEND_EDGES_CTE},\n{CENTROIDS_CTE},\n{DISTANCES_CTE}"

# DuckDB's round() on doubles is half away from zero, like Spark's.
TRUST_EXPR = "round(20 / (1 + exp(10 * distance)), 3)"

# --------------------------------------------------------------------------
USER_CENTROIDS_SQL = f"WITH {RATING_ROWS_CTE},\n{CENTROIDS_CTE}\nSELECT * FROM centroids"


def user_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reviewer's mean business position over their rating rows."""
    rows = prepare.rating_rows(tables.reviews(spark, base_dir))
    return user_centroids_of(rows, tables.businesses(spark, base_dir))


FRIEND_DISTANCES_SQL = f"WITH {GEO_CTES}\nSELECT src, dst, distance FROM distances"


def friend_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Degree distance between the rating centroids of each friend edge's ends."""
    rows = prepare.rating_rows(tables.reviews(spark, base_dir))
    cents = user_centroids_of(rows, tables.businesses(spark, base_dir))
    return edge_distances(prepare.friend_edges(tables.members(spark, base_dir)), cents)


STRONG_TRUST_EDGES_SQL = f"""WITH {GEO_CTES}
SELECT src, dst, {TRUST_EXPR} AS trust FROM distances WHERE {TRUST_EXPR} > 5.0"""


def strong_trust_edges(spark: SparkSession, base_dir: str, t: float = 5.0) -> DataFrame:
    """Friend edges whose distance-based trust exceeds ``t``."""
    return geo_trust_edges(spark, base_dir).where(F.col("trust") > F.lit(t))


BINARIZED_GEO_TRUST_SQL = f"""WITH {GEO_CTES}
SELECT src, dst, 1 AS trust FROM distances WHERE {TRUST_EXPR} > 0"""


def binarize_trust(edges: DataFrame, trust: str = "trust") -> DataFrame:
    """Drop edges with trust 0 or less; set the rest to 1."""
    return edges.where(F.col(trust) > 0).withColumn(trust, F.lit(1))


def binarized_geo_trust(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance-trust edges made unweighted: trust above 0 becomes 1, others drop."""
    return binarize_trust(geo_trust_edges(spark, base_dir))


OUTGOING_FRIEND_EDGES_SQL = f"""WITH {RATING_ROWS_CTE},\n{FRIEND_EDGES_CTE}
SELECT src, dst FROM friend_edges WHERE src IN (SELECT user_id FROM rating_rows)"""


def outgoing_friend_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Friend edges whose source user has at least one rating row."""
    rows = prepare.rating_rows(tables.reviews(spark, base_dir))
    edges = prepare.friend_edges(tables.members(spark, base_dir))
    return graph.outgoing_edges(edges, rows, "user_id")


# --------------------------------------------------------------------------
# Components.

FRIEND_GROUP_COMPONENTS_SQL = f"""
WITH RECURSIVE {FRIEND_EDGES_CTE},
undirected AS (SELECT src AS a, dst AS b FROM friend_edges UNION SELECT dst, src FROM friend_edges),
reach(v, r) AS (
  SELECT a, a FROM undirected
  UNION
  SELECT reach.v, undirected.b FROM reach JOIN undirected ON reach.r = undirected.a)
SELECT v AS user_id, min(r) AS component FROM reach GROUP BY v
"""


def friend_group_components(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Friend circles: connected components of the friend graph, direction ignored."""
    out = job_dir(spark, "friend_group_components", out_dir, base_dir)
    edges = prepare.friend_edges(tables.members(spark, base_dir))
    comps = graph.connected_components(edges, vertex="user_id")
    sinks.write_parquet(comps, sub(out, "components"))
    return spark.read.parquet(sub(out, "components"))


FOLLOWER_COMPONENTS_SQL = """
WITH RECURSIVE undirected AS (SELECT src AS a, dst AS b FROM follows UNION SELECT dst, src FROM follows),
reach(v, r) AS (
  SELECT a, a FROM undirected
  UNION
  SELECT reach.v, undirected.b FROM reach JOIN undirected ON reach.r = undirected.a)
SELECT v AS vertex, min(r) AS component FROM reach GROUP BY v
"""


def follower_components(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Connected components of the follow graph, labelled by their smallest user id."""
    out = job_dir(spark, "follower_components", out_dir, base_dir)
    comps = graph.connected_components(tables.follows(spark, base_dir))
    sinks.write_parquet(comps, sub(out, "components"))
    return spark.read.parquet(sub(out, "components"))


FRIEND_CIRCLE_MEMBERS_SQL = f"""
SELECT c.user_id, c.component, m.name
FROM ({FRIEND_GROUP_COMPONENTS_SQL}) c JOIN members m ON c.user_id = m.user_id
"""


def friend_circle_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members on the friend graph with their circle label and display name."""
    members = tables.members(spark, base_dir)
    comps = graph.connected_components(prepare.friend_edges(members), vertex="user_id")
    names = members.select(F.col("user_id").alias("_m"), "name")
    return comps.join(names, comps["user_id"] == names["_m"]).select("user_id", "component", "name")


FOLLOW_PAIR_ENCODE_SQL = """
WITH v AS (
  SELECT vertex, CAST(row_number() OVER (ORDER BY vertex) - 1 AS INTEGER) AS vertex_idx
  FROM (SELECT src AS vertex FROM follows UNION SELECT dst FROM follows))
SELECT s.vertex_idx AS src_idx, d.vertex_idx AS dst_idx
FROM follows f JOIN v s ON f.src = s.vertex JOIN v d ON f.dst = d.vertex
"""


def follow_pair_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow edges renumbered with dense, order-preserving vertex ids."""
    follows = tables.follows(spark, base_dir)
    verts = graph.edge_vertices(follows, "src", "dst", "vertex")
    dictionary = ids.fit_sorted_dictionary(verts, "vertex", "vertex_idx")
    return ids.encode_edges(follows, dictionary, "vertex", "vertex_idx")


# --------------------------------------------------------------------------
# Rating exports with encoded trust edges.

TRUST_SCHEMA = T.StructType(
    [
        T.StructField("src_idx", T.IntegerType()),
        T.StructField("dst_idx", T.IntegerType()),
        T.StructField("trust", T.IntegerType()),
    ]
)

RATING_TRUST_EXPORT_SQL = f"""
WITH {RATING_ROWS_CTE},\n{FRIEND_EDGES_CTE},
{dictionary_cte("user_dict", "rating_rows", "user_id", "user_idx")}
SELECT s.user_idx AS src_idx, d.user_idx AS dst_idx, 1 AS trust
FROM friend_edges e JOIN user_dict s ON e.src = s.user_id JOIN user_dict d ON e.dst = d.user_id
"""


def rating_trust_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean ratings and friend edges encoded with one user dictionary fitted on raw rating rows.

    Writes ``ratings`` (user_idx, item_idx, mean rating) and ``edges``
    (src_idx, dst_idx, 1) as headerless CSV; returns the edges.
    """
    out = job_dir(spark, "rating_trust_export", out_dir, base_dir)
    rows = prepare.rating_rows(tables.reviews(spark, base_dir))
    with reused(rows) as rows:
        users = ids.fit_id_dictionary(rows, "user_id", "user_idx")
        items = ids.fit_id_dictionary(rows, "business_id", "item_idx")
        pairs = rows.groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars"))
        sinks.write_csv(encode_ratings(pairs, users, items), sub(out, "ratings"))
        edges = prepare.trust_edges(tables.members(spark, base_dir))
        sinks.write_csv(ids.encode_edges(edges, users, "user_id", "user_idx"), sub(out, "edges"))
    return sinks.read_csv_back(spark, sub(out, "edges"), TRUST_SCHEMA)


ACTIVE_RATING_TRUST_EXPORT_SQL = f"""
WITH {RATING_ROWS_CTE},\n{FRIEND_EDGES_CTE},
u AS (SELECT user_id FROM rating_rows GROUP BY user_id HAVING count(*) > 20),
b AS (SELECT business_id FROM rating_rows GROUP BY business_id HAVING count(*) > 20),
pairs AS (
  SELECT user_id, business_id, avg(stars) AS stars FROM rating_rows
  WHERE user_id IN (SELECT user_id FROM u) AND business_id IN (SELECT business_id FROM b)
  GROUP BY user_id, business_id),
{dictionary_cte("user_dict", "pairs", "user_id", "user_idx")}
SELECT s.user_idx AS src_idx, d.user_idx AS dst_idx, 1 AS trust
FROM friend_edges e JOIN user_dict s ON e.src = s.user_id JOIN user_dict d ON e.dst = d.user_id
"""


def active_rating_trust_export(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, n: int = 20
) -> DataFrame:
    """Active-only mean ratings and the friend edges among surviving users.

    Rows whose user and business both have more than ``n`` rating rows are
    averaged per pair, then one user dictionary (by pair count) encodes both
    the ratings and the edges.  Returns the encoded edges.
    """
    out = job_dir(spark, "active_rating_trust_export", out_dir, base_dir)
    rows = prepare.rating_rows(tables.reviews(spark, base_dir))
    kept = activity.keep_active_both(rows, "user_id", "business_id", n, n)
    pairs = kept.groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars"))
    with reused(pairs) as pairs:
        users = ids.fit_id_dictionary(pairs, "user_id", "user_idx")
        items = ids.fit_id_dictionary(pairs, "business_id", "item_idx")
        sinks.write_csv(encode_ratings(pairs, users, items), sub(out, "ratings"))
        edges = prepare.trust_edges(tables.members(spark, base_dir))
        sinks.write_csv(ids.encode_edges(edges, users, "user_id", "user_idx"), sub(out, "edges"))
    return sinks.read_csv_back(spark, sub(out, "edges"), TRUST_SCHEMA)


GEO_TRUST_EXPORT_SQL = f"""
WITH {GEO_CTES},
pairs AS (SELECT user_id, business_id, avg(stars) AS stars FROM rating_rows GROUP BY user_id, business_id),
{dictionary_cte("user_dict", "pairs", "user_id", "user_idx")}
SELECT s.user_idx AS src_idx, d.user_idx AS dst_idx, {TRUST_EXPR} AS trust
FROM distances e JOIN user_dict s ON e.src = s.user_id JOIN user_dict d ON e.dst = d.user_id
"""


def geo_trust_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distance-weighted trust edges and mean ratings with users numbered by pair count.

    Writes ``edges`` (src_idx, dst_idx, trust) and ``ratings`` (user_idx,
    item_idx, mean rating) as CSV; returns the edges.
    """
    out = job_dir(spark, "geo_trust_export", out_dir, base_dir)
    rows = prepare.rating_rows(tables.reviews(spark, base_dir))
    with reused(rows) as rows:
        pairs = rows.groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars"))
        users = ids.fit_id_dictionary(pairs, "user_id", "user_idx")
        items = ids.fit_id_dictionary(pairs, "business_id", "item_idx")
        sinks.write_csv(encode_ratings(pairs, users, items), sub(out, "ratings"))
        cents = user_centroids_of(rows, tables.businesses(spark, base_dir))
        edges = edge_distances(prepare.friend_edges(tables.members(spark, base_dir)), cents).select(
            "src", "dst", numeric.distance_trust("distance").alias("trust")
        )
        sinks.write_csv(ids.encode_edges(edges, users, "user_id", "user_idx"), sub(out, "edges"))
    schema = T.StructType(TRUST_SCHEMA.fields[:2] + [T.StructField("trust", T.DoubleType())])
    return sinks.read_csv_back(spark, sub(out, "edges"), schema)


def read_rating_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``(user_idx, item_idx, rating)`` CSV written by these jobs."""
    return sinks.read_csv_back(spark, path, RATING_SCHEMA)


COMPONENT_SIZE_HISTOGRAM_SQL = f"""
WITH comps AS ({FRIEND_GROUP_COMPONENTS_SQL})
SELECT size, count(*) AS n_components FROM (SELECT component, count(*) AS size FROM comps GROUP BY component)
GROUP BY size
"""


def component_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of friend circles of each size (vertices per connected component)."""
    comps = graph.connected_components(prepare.friend_edges(tables.members(spark, base_dir)), vertex="user_id")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("n_components"))


# Member scores (mean current stars per member and business) and distinct
# non-self friend edges, shared by the friend rating jobs below.
FRIEND_SCORES_CTES = f"""{RATING_ROWS_CTE},
{FRIEND_EDGES_CTE},
scores AS (SELECT user_id, business_id, avg(stars) AS stars FROM rating_rows GROUP BY user_id, business_id),
edges AS (SELECT DISTINCT src, dst FROM friend_edges WHERE src <> dst)"""


def member_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, business_id, stars)``: mean of a member's current rating rows per business."""
    return (
        prepare.rating_rows(tables.reviews(spark, base_dir))
        .groupBy("user_id", "business_id")
        .agg(F.avg("stars").alias("stars"))
    )


def distinct_friend_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Friend-list edges once each, self edges left out."""
    edges = prepare.friend_edges(tables.members(spark, base_dir))
    return edges.where(F.col("src") != F.col("dst")).distinct()


FRIEND_RATING_AGREEMENT_SQL = f"""
WITH {FRIEND_SCORES_CTES}
SELECT e.src, e.dst, count(*) AS n_common,
       avg(abs(a.stars - b.stars)) AS mean_abs_diff, avg(a.stars - b.stars) AS mean_diff
FROM edges e
JOIN scores a ON a.user_id = e.src
JOIN scores b ON b.user_id = e.dst AND b.business_id = a.business_id
GROUP BY e.src, e.dst
"""


def friend_rating_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do friends rate alike?  Per friend edge, the star gap on places both rated.

    ``(src, dst, n_common, mean_abs_diff, mean_diff)`` for each distinct
    friend-list edge (self edges left out) whose two members rated at least
    one common business.  A member's score for a business is the mean of their
    current rating rows for it; ``mean_diff`` is ``src`` minus ``dst``.  This is
    the input a trust-aware recommender uses to weigh a friend's ratings.
    """
    return graph.edge_value_agreement(
        distinct_friend_edges(spark, base_dir),
        member_scores(spark, base_dir),
        vertex="user_id",
        item="business_id",
        value="stars",
    )


FRIEND_PREDICTIONS_SELECT = """
SELECT e.src AS user_id, a.business_id, a.stars, count(*) AS n_friends, avg(b.stars) AS friend_mean
FROM edges e
JOIN scores a ON a.user_id = e.src
JOIN scores b ON b.user_id = e.dst AND b.business_id = a.business_id
GROUP BY e.src, a.business_id, a.stars"""

FRIEND_RATING_PREDICTION_SQL = f"WITH {FRIEND_SCORES_CTES}{FRIEND_PREDICTIONS_SELECT}"


def friend_predictions_of(edges: DataFrame, scores: DataFrame, checkpointed: bool = False) -> DataFrame:
    """Per scored (member, business) that a listed friend also scored: own score, friend count, friend mean."""
    common = graph.edge_common_values(
        edges, scores, vertex="user_id", item="business_id", value="stars", checkpointed=checkpointed
    )
    return common.groupBy(
        F.col("src").alias("user_id"), "business_id", F.col("src_value").alias("stars")
    ).agg(F.count(F.lit(1)).alias("n_friends"), F.avg("dst_value").alias("friend_mean"))


def friend_rating_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trust-based rating prediction: a member's score for a place from their friends' scores.

    ``(user_id, business_id, stars, n_friends, friend_mean)`` for every
    member score (see :func:`member_scores`) where at least one member on the
    rater's friend list (distinct entries, self left out) scored the same
    business; ``friend_mean`` is the plain mean of those friends' scores.
    """
    return friend_predictions_of(distinct_friend_edges(spark, base_dir), member_scores(spark, base_dir))


FRIEND_PREDICTION_ERROR_SQL = f"""
WITH {FRIEND_SCORES_CTES},
p AS ({FRIEND_PREDICTIONS_SELECT})
SELECT count(*) AS n_scores, count(p.friend_mean) AS n_covered,
       count(p.friend_mean) / count(*) AS coverage,
       sqrt(avg(pow(p.friend_mean - s.stars, 2))) AS rmse,
       avg(abs(p.friend_mean - s.stars)) AS mae
FROM scores s LEFT JOIN p ON p.user_id = s.user_id AND p.business_id = s.business_id
"""


def friend_prediction_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well friends' mean scores predict a member's own: one row
    ``(n_scores, n_covered, coverage, rmse, mae)``.

    ``coverage`` is the share of member scores with at least one friend score
    for the same business; the errors are over those covered scores.
    """
    scores = materialize(member_scores(spark, base_dir))
    preds = friend_predictions_of(distinct_friend_edges(spark, base_dir), scores, checkpointed=True).select(
        F.col("user_id").alias("_u"), F.col("business_id").alias("_b"), "friend_mean"
    )
    joined = scores.join(
        preds, (scores["user_id"] == preds["_u"]) & (scores["business_id"] == preds["_b"]), "left"
    )
    err = F.col("friend_mean") - F.col("stars")
    return joined.agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.count("friend_mean").alias("n_covered"),
        (F.count("friend_mean") / F.count(F.lit(1))).alias("coverage"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def follower_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Influence of every user in the follow graph: ``(user_id, rank, n_followers)``, ranks summing to 1."""
    return influence.pagerank(tables.follows(spark, base_dir)).withColumnRenamed("user", "user_id")


FRIEND_SUGGESTIONS_SQL = f"""
WITH {FRIEND_EDGES_CTE},
listed AS (SELECT DISTINCT src, dst FROM friend_edges WHERE src <> dst),
paths AS (
  SELECT a.src AS user_id, b.dst AS suggested_id, count(*) AS n_friends
  FROM listed a JOIN listed b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n_friends DESC, suggested_id) AS rank, suggested_id, n_friends
FROM paths p
WHERE EXISTS (SELECT 1 FROM members m WHERE m.user_id = p.suggested_id)
  AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.src = p.user_id AND l.dst = p.suggested_id)
QUALIFY rank <= 10
"""


def friend_suggestions(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Up to ``k`` members that most of a member's friends list, but not the member: ``(user_id, rank, suggested_id, n_friends)``.

    Only members with an account are suggested, so other ids leave the second
    step before it is joined.  Friendship counts in the direction listed.
    """
    members = tables.members(spark, base_dir)
    listed = materialize(prepare.friend_edges(members).where("src != dst").distinct())
    known = members.select(F.col("user_id").alias("_m"))
    onward = listed.join(known, F.col("dst") == F.col("_m"), "left_semi").select(F.col("src").alias("via"), F.col("dst").alias("suggested_id"))
    paths = listed.join(onward, F.col("dst") == F.col("via")).where("src != suggested_id")
    counted = paths.groupBy(F.col("src").alias("user_id"), "suggested_id").agg(F.count(F.lit(1)).alias("n_friends"))
    own = listed.select(F.col("src").alias("_s"), F.col("dst").alias("_d"))
    new = counted.join(own, (F.col("user_id") == F.col("_s")) & (F.col("suggested_id") == F.col("_d")), "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("n_friends"), "suggested_id"))
    return new.withColumn("rank", rank).where(F.col("rank") <= k).select("user_id", "rank", "suggested_id", "n_friends")
