"""Graph and geographic-trust jobs compared with SQL, plus component laws."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from starling.operators import graph
from starling.plans import social
from tests.compare import assert_same

CASES = [
    ("user_centroids", social.USER_CENTROIDS_SQL),
    ("friend_distances", social.FRIEND_DISTANCES_SQL),
    ("strong_trust_edges", social.STRONG_TRUST_EDGES_SQL),
    ("binarized_geo_trust", social.BINARIZED_GEO_TRUST_SQL),
    ("outgoing_friend_edges", social.OUTGOING_FRIEND_EDGES_SQL),
    ("friend_group_components", social.FRIEND_GROUP_COMPONENTS_SQL),
    ("follower_components", social.FOLLOWER_COMPONENTS_SQL),
    ("friend_circle_members", social.FRIEND_CIRCLE_MEMBERS_SQL),
    ("follow_pair_encode", social.FOLLOW_PAIR_ENCODE_SQL),
    ("rating_trust_export", social.RATING_TRUST_EXPORT_SQL),
    ("active_rating_trust_export", social.ACTIVE_RATING_TRUST_EXPORT_SQL),
    ("geo_trust_export", social.GEO_TRUST_EXPORT_SQL),
    ("friend_rating_agreement", social.FRIEND_RATING_AGREEMENT_SQL),
    ("friend_rating_prediction", social.FRIEND_RATING_PREDICTION_SQL),
    ("friend_prediction_error", social.FRIEND_PREDICTION_ERROR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_social_matches_sql(spark, base_dir, duck, name, sql):
    assert_same(getattr(social, name)(spark, base_dir), duck, sql)


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_components_on_long_chain_and_self_loops(spark):
    chain = [(i, i + 1) for i in range(0, 300)]
    odd = [(1000, 1000), (2000, 1999), (1999, 2000), (1999, 2000), (5, 3000)]
    edges = spark.createDataFrame([Row(src=a, dst=b) for a, b in chain + odd])
    got = {r.vertex: r.component for r in graph.connected_components(edges).collect()}
    assert got == union_find(chain + odd)


def test_components_of_string_ids_use_binary_order(spark):
    edges = spark.createDataFrame([Row(src="b", dst="B"), Row(src="a", dst="é"), Row(src="x", dst="x")])
    got = {r.vertex: r.component for r in graph.connected_components(edges).collect()}
    assert got == {"b": "B", "B": "B", "a": "a", "é": "a", "x": "x"}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=80))
def test_components_match_union_find_on_random_graphs(spark, pairs):
    edges = spark.createDataFrame([Row(src=a, dst=b) for a, b in pairs], "src long, dst long")
    rows = graph.connected_components(edges).collect()
    got = {r.vertex: r.component for r in rows}
    assert len(rows) == len(got)
    assert got == union_find(pairs)


def test_component_size_histogram_matches_sql(spark, base_dir, duck):
    assert_same(social.component_size_histogram(spark, base_dir), duck, social.COMPONENT_SIZE_HISTOGRAM_SQL)


def brute_force_agreement(edges, values):
    scored = {}
    for v, i, x in values:
        scored.setdefault(v, {})[i] = x
    out = {}
    for s, d in edges:
        common = sorted(set(scored.get(s, {})) & set(scored.get(d, {})))
        if common:
            diffs = [scored[s][i] - scored[d][i] for i in common]
            out[(s, d)] = (len(diffs), sum(abs(x) for x in diffs) / len(diffs), sum(diffs) / len(diffs))
    return out


def test_edge_value_agreement_against_brute_force(spark):
    # Edges route through either end: "a" scores many items, "b" few, "c" as many as "a";
    # "z" scores nothing and "e" shares no item with "a".
    values = [("a", i, float(i % 5 + 1)) for i in range(40)]
    values += [("b", 3, 2.0), ("b", 7, 5.0), ("b", 99, 1.0)]
    values += [("c", i, float((i * 3) % 5 + 1)) for i in range(0, 80, 2)]
    values += [("e", 500, 4.0)]
    edges = [("a", "b"), ("b", "a"), ("a", "c"), ("c", "a"), ("a", "z"), ("a", "e"), ("b", "c")]
    got = graph.edge_value_agreement(
        spark.createDataFrame(edges, "src string, dst string"),
        spark.createDataFrame(values, "user_id string, item long, value double"),
    ).collect()
    want = brute_force_agreement(edges, values)
    assert {(r.src, r.dst) for r in got} == set(want)
    for r in got:
        n, mad, md = want[(r.src, r.dst)]
        assert r.n_common == n
        assert r.mean_abs_diff == pytest.approx(mad)
        assert r.mean_diff == pytest.approx(md)


def test_friend_predictions_against_brute_force(spark):
    # Made-up scores: "v" shares one business with "u", "x" two, "w" none; "v" also lists "u".
    scores = [("u", "b1", 4.0), ("u", "b2", 2.0), ("v", "b1", 5.0), ("x", "b1", 1.0), ("x", "b2", 3.0), ("w", "b9", 3.0)]
    edges = [("u", "v"), ("u", "x"), ("u", "w"), ("v", "u")]
    got = social.friend_predictions_of(
        spark.createDataFrame(edges, "src string, dst string"),
        spark.createDataFrame(scores, "user_id string, business_id string, stars double"),
    ).collect()
    own = {(u, b): x for u, b, x in scores}
    want = {}
    for s, d in edges:
        for (u, b), x in own.items():
            if u == s and (d, b) in own:
                want.setdefault((s, b), []).append(own[(d, b)])
    assert {(r.user_id, r.business_id): (r.stars, r.n_friends, r.friend_mean) for r in got} == {
        k: (own[k], len(v), sum(v) / len(v)) for k, v in want.items()
    }


def test_friend_suggestions_match_sql(spark, base_dir, duck):
    found = social.friend_suggestions(spark, base_dir)
    assert not found.isEmpty()
    assert_same(found, duck, social.FRIEND_SUGGESTIONS_SQL)
