"""Tables written through each export format and read back equal their source."""

from __future__ import annotations

import os

import pytest

from starling.plans import interchange
from tests.compare import assert_same

CASES = [
    ("rating_rows_json", interchange.RATING_ROWS_SQL),
    ("rating_rows_tsv", interchange.RATING_ROWS_SQL),
    ("rating_rows_text", interchange.RATING_ROWS_SQL),
    ("follow_edge_list", interchange.FOLLOW_EDGE_LIST_SQL),
    ("svm_points_libsvm", interchange.SVM_POINTS_LIBSVM_SQL),
    ("business_summary_on_file", interchange.BUSINESS_RATING_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_round_trip_matches_source(spark, base_dir, duck, tmp_out, name, sql):
    out = os.path.join(tmp_out, name)
    assert_same(getattr(interchange, name)(spark, base_dir, out_dir=out), duck, sql)
    assert os.listdir(out)


def test_summary_on_view_matches_sql(spark, base_dir, duck):
    assert_same(interchange.business_summary_on_view(spark, base_dir), duck, interchange.BUSINESS_RATING_SUMMARY_SQL)


def test_rerun_replaces_output(spark, base_dir, tmp_out):
    out = os.path.join(tmp_out, "twice")
    first = interchange.follow_edge_list(spark, base_dir, out_dir=out).count()
    assert interchange.follow_edge_list(spark, base_dir, out_dir=out).count() == first
