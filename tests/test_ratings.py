"""Rating-row queries compared with their SQL statements, plus sampling laws."""

from __future__ import annotations

import math

import pytest

from starling.plans import ratings
from tests.compare import assert_same

CASES = [
    ("user_id_dictionary", ratings.USER_ID_DICTIONARY_SQL),
    ("review_pair_counts", ratings.REVIEW_PAIR_COUNTS_SQL),
    ("repeat_review_pairs", ratings.REPEAT_REVIEW_PAIRS_SQL),
    ("user_review_count_filter", ratings.USER_REVIEW_COUNT_FILTER_SQL),
    ("pair_mean_measures", ratings.PAIR_MEAN_MEASURES_SQL),
    ("business_mean_stars", ratings.BUSINESS_MEAN_STARS_SQL),
    ("global_review_stats", ratings.GLOBAL_REVIEW_STATS_SQL),
    ("known_user_reviews", ratings.KNOWN_USER_REVIEWS_SQL),
    ("reviews_with_business_stars", ratings.REVIEWS_WITH_BUSINESS_STARS_SQL),
    ("user_reviews_and_friends", ratings.USER_REVIEWS_AND_FRIENDS_SQL),
    ("business_star_lists", ratings.BUSINESS_STAR_LISTS_SQL),
    ("returning_businesses", ratings.RETURNING_BUSINESSES_SQL),
    ("lowest_rated_businesses", ratings.LOWEST_RATED_BUSINESSES_SQL),
    ("review_vote_totals", ratings.REVIEW_VOTE_TOTALS_SQL),
    ("review_time_features", ratings.REVIEW_TIME_FEATURES_SQL),
    ("business_vote_sums", ratings.BUSINESS_VOTE_SUMS_SQL),
    ("business_star_range", ratings.BUSINESS_STAR_RANGE_SQL),
    ("reviewing_member_ids", ratings.REVIEWING_MEMBER_IDS_SQL),
    ("mid_band_reviews", ratings.MID_BAND_REVIEWS_SQL),
    ("member_timeline", ratings.MEMBER_TIMELINE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, base_dir, duck, name, sql):
    assert_same(getattr(ratings, name)(spark, base_dir), duck, sql)


def _n_rating_rows(spark, base_dir):
    return ratings.global_review_stats(spark, base_dir).first().n_rows


def test_sample_n_is_exact_and_seeded(spark, base_dir):
    a = ratings.review_sample_n(spark, base_dir, 1000, seed=7)
    ids = [r.review_id for r in a.collect()]
    assert len(ids) == min(1000, _n_rating_rows(spark, base_dir)) == len(set(ids))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {r.review_id for r in ratings.review_sample_n(spark, base_dir, 1000, seed=7).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert again == set(ids)


def test_fraction_sample_within_bounds(spark, base_dir):
    n = _n_rating_rows(spark, base_dir)
    k = ratings.review_fraction_sample(spark, base_dir, 0.1, seed=3).count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    assert ratings.review_fraction_sample(spark, base_dir, 1.0).count() == n
    assert ratings.review_fraction_sample(spark, base_dir, 0.0).count() == 0


def test_split_is_disjoint_complete_and_balanced(spark, base_dir):
    n = _n_rating_rows(spark, base_dir)
    parts = ratings.review_train_test_split(spark, base_dir, (0.8, 0.2), seed=5)
    rows = parts.collect()
    assert len(rows) == n == len({r.review_id for r in rows})
    t = sum(r.part == "test" for r in rows)
    assert abs(t - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1


def test_approx_density_within_error(spark, base_dir, duck):
    got = ratings.approx_matrix_density(spark, base_dir).first()
    users, items, pairs = duck.execute(ratings.APPROX_MATRIX_DENSITY_EXACT_SQL).fetchall()[0]
    for est, exact in ((got.n_users, users), (got.n_items, items), (got.n_pairs, pairs)):
        assert abs(est - exact) <= 0.05 * exact
    exact_density = 100.0 * pairs / (users * items)
    assert abs(got.density_pct - exact_density) <= 0.17 * exact_density


def test_approx_reach_within_error(spark, base_dir, duck):
    got = {r.business_id: r.approx_users for r in ratings.approx_business_reach(spark, base_dir).collect()}
    exact = dict(duck.execute(ratings.APPROX_BUSINESS_REACH_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    for b, n in exact.items():
        assert abs(got[b] - n) <= 0.05 * n + 1


@pytest.mark.parametrize("name", ["user_id_dictionary", "business_star_lists", "global_review_stats"])
def test_results_do_not_depend_on_partitioning(spark, base_dir, name):
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(sorted(tuple(r) for r in getattr(ratings, name)(spark, base_dir).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]


def test_user_rating_drift_matches_sql(spark, base_dir, duck):
    assert_same(ratings.user_rating_drift(spark, base_dir), duck, ratings.USER_RATING_DRIFT_SQL, places=6)
