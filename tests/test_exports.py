"""Export jobs compared with their SQL statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from starling.plans import exports
from tests.compare import assert_same

CASES = [
    ("review_rating_export", exports.REVIEW_RATING_EXPORT_SQL),
    ("rating_matrix_export", exports.RATING_MATRIX_EXPORT_SQL),
    ("friend_edge_export", exports.FRIEND_EDGE_EXPORT_SQL),
    ("active_user_reviews_export", exports.ACTIVE_USER_REVIEWS_EXPORT_SQL),
    ("active_both_text_export", exports.ACTIVE_BOTH_TEXT_EXPORT_SQL),
    ("active_either_density_report", exports.ACTIVE_EITHER_DENSITY_REPORT_SQL),
    ("checkin_density_report", exports.CHECKIN_DENSITY_REPORT_SQL),
    ("active_location_checkins_export", exports.ACTIVE_LOCATION_CHECKINS_EXPORT_SQL),
    ("active_checkins_export", exports.ACTIVE_CHECKINS_EXPORT_SQL),
    ("encoded_checkins", exports.ENCODED_CHECKINS_SQL),
    ("run_metrics_log", exports.RUN_METRICS_LOG_SQL),
    ("rating_matrix_decoded", exports.RATING_MATRIX_DECODED_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_export_matches_sql(spark, base_dir, duck, name, sql):
    assert_same(getattr(exports, name)(spark, base_dir), duck, sql)


def test_review_rating_export_is_ordered_and_dense(spark, base_dir, tmp_out):
    out = exports.review_rating_export(spark, base_dir, tmp_out)
    rows = [(r.user_idx, r.item_idx) for r in out.collect()]
    assert rows == sorted(rows)
    users = spark.read.parquet(tmp_out + "/user_dictionary")
    n = users.count()
    assert sorted(r.user_idx for r in users.collect()) == list(range(n))


def test_run_log_rerun_replaces_rows(spark, base_dir, tmp_out):
    log = tmp_out + "/log"
    exports.run_metrics_log(spark, base_dir, run="a", log_path=log)
    exports.run_metrics_log(spark, base_dir, run="b", log_path=log)
    again = exports.run_metrics_log(spark, base_dir, run="a", log_path=log)
    assert again.count() == 4
    assert spark.read.parquet(log).count() == 8


def test_spot_weekly_checkins_matches_sql(spark, base_dir, duck):
    assert_same(exports.spot_weekly_checkins(spark, base_dir), duck, exports.SPOT_WEEKLY_CHECKINS_SQL)
