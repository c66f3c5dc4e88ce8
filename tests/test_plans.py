"""Physical-plan checks: relational jobs run without Python row functions,
cartesian products or nested-loop joins, and scans read only the columns used."""

from __future__ import annotations

import pytest

from starling.plans import baseline, exports, places, ratings, social, text

JOBS = [
    (exports, "active_user_reviews_export"),
    (ratings, "review_pair_counts"),
    (ratings, "reviews_with_business_stars"),
    (ratings, "user_reviews_and_friends"),
    (ratings, "returning_businesses"),
    (ratings, "pair_mean_measures"),
    (places, "state_rating_density"),
    (places, "state_top_businesses"),
    (social, "friend_distances"),
    (social, "outgoing_friend_edges"),
    (social, "friend_rating_agreement"),
    (social, "friend_rating_prediction"),
    (text, "review_tfidf_ranked_terms"),
    (text, "review_tokens"),
    (baseline, "baseline_predict"),
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[j[1] for j in JOBS])
def test_no_python_rows_or_cross_products(spark, base_dir, module, name):
    plan = _plan(getattr(module, name)(spark, base_dir))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans a {word}"


def test_scans_are_pruned(spark, base_dir):
    plan = _plan(ratings.review_pair_counts(spark, base_dir))
    assert "text" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = _plan(places.state_mean_stars(spark, base_dir))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "categories" not in schema and "name" not in schema
