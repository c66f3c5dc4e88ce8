"""Operators on nine made-up ratings of four places, with results worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starling.functions import numeric
from starling.operators import activity, baseline, density, graph, ids, prepare, regression
from starling.plans.social import edge_distances, user_centroids_of
from starling.sources import parsing, sinks

RATINGS = [
    ("ana", "cafe", 4.0), ("ana", "cafe", 2.0), ("ana", "zoo", 5.0),
    ("ben", "cafe", 3.0), ("ben", "pier", 1.0),
    ("cyd", "zoo", 4.0), ("cyd", "zoo", 3.0), ("cyd", "mill", 2.0),
    ("dov", "pier", 5.0),
]


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [(f"r{i}", *r) for i, r in enumerate(RATINGS)]
    return spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double")


@pytest.fixture(scope="module")
def members(spark):
    friends = [("ana", ["ben", "cyd"]), ("ben", ["ana"]), ("cyd", ["dov"]), ("dov", [])]
    return spark.createDataFrame(friends, "user_id string, friends array<string>")


def test_density(ratings):
    r = density.matrix_density(ratings, "user_id", "business_id").first()
    assert (r.n_users, r.n_items, r.n_pairs, r.density_pct) == (4, 4, 7, 43.75)
    r = density.matrix_density(ratings.where("false"), "user_id", "business_id").first()
    assert (r.n_users, r.density_pct) == (0, None)


def test_dictionaries_put_frequent_ids_first(ratings):
    for parts in (1, 5):
        rows = ratings.repartition(parts)
        users = ids.fit_id_dictionary(rows, "user_id", "idx").orderBy("idx").collect()
        items = ids.fit_id_dictionary(rows, "business_id", "idx").orderBy("idx").collect()
        assert [r.user_id for r in users] == ["ana", "cyd", "ben", "dov"]
        assert [r.business_id for r in items] == ["cafe", "zoo", "pier", "mill"]


def test_dictionary_round_trip(ratings):
    d = ids.fit_id_dictionary(ratings, "user_id", "user_idx")
    coded = ids.encode(ratings, d, "user_id", "user_idx").drop("user_id")
    back = ids.decode(coded, d, "user_idx", "user_id", "user_idx")
    assert sorted(r.user_id for r in back.collect()) == [u for u, _, _ in RATINGS]


def test_activity_filters(ratings):
    assert activity.keep_active(ratings, "business_id", 2).count() == 6
    both = activity.keep_active_both(ratings, "user_id", "business_id", 2, 1)
    assert sorted(r.user_id for r in both.collect()) == ["ana"] * 3 + ["cyd"] * 2
    either = activity.keep_active_either(ratings.drop("review_id"), "user_id", "business_id", 2, 2)
    assert either.count() == 7


def test_friend_edges(members):
    edges = prepare.friend_edges(members)
    assert edges.count() == 4
    pair = members.where(F.col("user_id").isin("ana", "ben"))
    assert {(r.src, r.dst) for r in graph.induced_edges(edges, pair, "user_id").collect()} == {("ana", "ben"), ("ben", "ana")}


def test_centroids_and_distances(spark, ratings, members):
    places = [("cafe", 0.0, 10.0), ("zoo", 3.0, 4.0), ("pier", 6.0, 10.0), ("mill", 0.0, 1.0)]
    places = spark.createDataFrame(places, "business_id string, latitude double, longitude double")
    centres = user_centroids_of(ratings, places)
    got = {r.user_id: (r.latitude, r.longitude) for r in centres.collect()}
    assert got == {"ana": (1.0, 8.0), "ben": (3.0, 10.0), "cyd": (2.0, 3.0), "dov": (6.0, 10.0)}
    far = {(r.src, r.dst): r.distance for r in edge_distances(prepare.friend_edges(members), centres).collect()}
    assert math.isclose(far["ana", "ben"], math.sqrt(8)) and math.isclose(far["cyd", "dov"], math.sqrt(65))


def test_baseline_is_the_mean_of_three_means(spark, ratings):
    rows = [("t1", "ana", "cafe", 3.0), ("t2", "ana", "unseen", 3.0)]
    test = spark.createDataFrame(rows, ratings.schema)
    got = {r.review_id: r.prediction for r in baseline.baseline_predict(ratings, test).collect()}
    assert math.isclose(got["t1"], (11 / 3 + 3 + 29 / 9) / 3, abs_tol=1e-6)
    assert math.isclose(got["t2"], (11 / 3 + 29 / 9 + 29 / 9) / 3, abs_tol=1e-6)


def test_components(spark):
    edges = spark.createDataFrame([(5, 9), (9, 5), (8, 9), (2, 3), (3, 12), (7, 7)], "src long, dst long")
    got = {r.vertex: r.component for r in graph.connected_components(edges).collect()}
    assert got == {5: 5, 9: 5, 8: 5, 2: 2, 3: 2, 12: 2, 7: 7}


def test_csv_keeps_spaces_at_the_ends(spark, tmp_out):
    rows = [("a ", " b"), ("c", "d")]
    path = sinks.write_csv(spark.createDataFrame(rows, "x string, y string"), tmp_out)
    assert sorted(tuple(r) for r in spark.read.csv(path).collect()) == rows


def test_far_off_time_is_null(spark):
    lines = spark.createDataFrame([(1, "1::2::3.5::99999999999999999"), (2, "1::2::3.5::0")], "line_no long, line string")
    good, bad = parsing.parse_rating_lines(lines)
    assert {r.line_no: r.rated_at is None for r in good.collect()} == {1: True, 2: False} and bad.count() == 0


def test_fit_without_rows(ratings):
    intercept, slopes, n = regression.fit_least_squares(ratings.where("false"), ["stars"], "stars")
    assert (intercept, n) == (None, 0)
    assert ratings.select(regression.linear_prediction(intercept, slopes, ["stars"]).alias("p")).first().p is None


def test_clamp_guards_nan_and_null(spark):
    df = spark.createDataFrame([(0.5,), (7.0,), (float("nan"),), (None,), (3.0,)], "p double")
    got = [r.c for r in df.select(numeric.clamp("p", 1.0, 5.0).alias("c")).collect()]
    assert got[:2] == [1.0, 5.0] and math.isnan(got[2]) and got[3] is None and got[4] == 3.0
    upper = [r.c for r in df.select(numeric.clamp("p", None, 5.0).alias("c")).collect()]
    assert upper[0] == 0.5
