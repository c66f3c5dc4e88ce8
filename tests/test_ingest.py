"""Ingest, upsert and parser jobs compared with SQL, plus restart and odd-line cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Row

from starling.plans import ingest
from starling.sources import parsing, tables
from tests.compare import assert_same

CASES = [
    ("review_ingest", ingest.REVIEW_INGEST_SQL),
    ("review_upsert", ingest.REVIEW_UPSERT_SQL),
    ("rating_line_parse", ingest.RATING_LINE_PARSE_SQL),
    ("svm_point_parse", ingest.SVM_POINT_PARSE_SQL),
    ("point_vector_slices", ingest.POINT_VECTOR_SLICES_SQL),
    ("svm_point_entries", ingest.SVM_POINT_ENTRIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_ingest_matches_sql(spark, base_dir, duck, name, sql):
    assert_same(getattr(ingest, name)(spark, base_dir), duck, sql)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_upsert_is_independent_of_batches_and_restarts(spark, base_dir, tmp_out):
    reviews = tables.reviews(spark, base_dir)
    want = _rows(ingest.upsert_reviews(reviews, tmp_out + "/a", n_batches=1))
    assert _rows(ingest.upsert_reviews(reviews, tmp_out + "/b", n_batches=3)) == want
    before = os.listdir(tmp_out + "/b")
    # Nothing new has arrived, so no new version is written.
    assert _rows(ingest.upsert_reviews(reviews, tmp_out + "/b", n_batches=3)) == want
    assert os.listdir(tmp_out + "/b") == before


def test_upsert_merges_arrivals_after_a_finished_run_and_after_a_stop(spark, tmp_out):
    # Reviews made up for the test: (review_id, stars, minute of arrival).
    def arrivals(*rows):
        made = [(i, "u", "b", s, "t", "2015-01-01", None if m is None else dt.datetime(2015, 1, 1, 0, m)) for i, s, m in rows]
        return spark.createDataFrame(made, "review_id string, user_id string, business_id string, stars double, text string, date string, received_at timestamp")

    def stars(df):
        return {r.review_id: r.stars for r in df.collect()}

    first = [("a", 1.0, 1), ("b", 2.0, 2), ("a", 3.0, 3), ("n", 1.0, None)]
    assert stars(ingest.upsert_reviews(arrivals(*first), tmp_out)) == {"a": 3.0, "b": 2.0, "n": 1.0}
    # A version without its success marker is what a stopped write leaves behind.
    os.makedirs(tmp_out + "/version-000000099-stopped")
    later = [*first, ("c", 4.0, 3), ("b", 5.0, 4), ("n", 2.0, 5)]
    assert stars(ingest.upsert_reviews(arrivals(*later), tmp_out)) == {"a": 3.0, "b": 5.0, "c": 4.0, "n": 2.0}
    assert stars(ingest.upsert_reviews(arrivals(), tmp_out + "/empty")) == {}


def test_upserts_of_two_sources_keep_apart(spark, base_dir):
    small = os.path.join(os.path.dirname(base_dir), "sf0.001")
    for source in (small, base_dir):
        expected = tables.reviews(spark, source).select("review_id").distinct().count()
        assert ingest.review_upsert(spark, source).count() == expected


def test_rating_line_odd_cases(spark):
    # Lines made up for the test: padding, comments, blanks and malformed fields.
    lines = spark.createDataFrame(
        [
            Row(line_no=1, line="  1::2::3.5::978300760 "),
            Row(line_no=2, line="# comment"),
            Row(line_no=3, line="   "),
            Row(line_no=4, line="1::2::N/A::978300760"),
            Row(line_no=5, line="1,2,3,978300760"),
            Row(line_no=6, line="1::2::5.5::978300760"),
            Row(line_no=7, line="1::2::3"),
            Row(line_no=8, line="1 ::2::3::4"),
        ]
    )
    good, bad = parsing.parse_rating_lines(lines)
    assert [(r.line_no, r.user_id, r.movie_id, r.rating) for r in good.collect()] == [(1, 1, 2, 3.5)]
    assert sorted(r.line_no for r in bad.collect()) == [4, 5, 6, 7, 8]


def test_sparse_point_odd_cases(spark):
    # Lines made up for the test.
    lines = spark.createDataFrame(
        [
            Row(point_id=1, line="1 1:0.5 3:2  20:1 "),
            Row(point_id=2, line="0"),
            Row(point_id=3, line="? 1:1"),
            Row(point_id=4, line="1 0:1"),
            Row(point_id=5, line="1 3:1 2:1"),
            Row(point_id=6, line="1 2:x"),
            Row(point_id=7, line=""),
            Row(point_id=8, line="1 21:1"),
        ]
    )
    good, bad = parsing.parse_sparse_points(lines)
    rows = {r.point_id: r for r in good.collect()}
    assert set(rows) == {1, 2}
    assert rows[1].features[0] == 0.5 and rows[1].features[2] == 2.0 and rows[1].features[19] == 1.0
    assert sum(rows[1].features) == 3.5 and rows[2].features == [0.0] * 20
    assert sorted(r.point_id for r in bad.collect()) == [3, 4, 5, 6, 7, 8]
