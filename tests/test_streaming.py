"""Streaming jobs compared with SQL over the whole table, and checked to give the
same result for other batchings and across a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starling.sources import tables
from starling.streaming import checkins as cs
from starling.streaming import edits
from starling.streaming import reviews as rs
from tests.compare import assert_same

CASES = [
    (rs, "review_stream_dedup", rs.REVIEW_STREAM_DEDUP_SQL),
    (rs, "business_running_ratings_stream", rs.BUSINESS_RUNNING_RATINGS_STREAM_SQL),
    (rs, "late_review_monitor_stream", rs.LATE_REVIEW_MONITOR_STREAM_SQL),
    (edits, "quick_review_edits_stream", edits.QUICK_REVIEW_EDITS_STREAM_SQL),
    (cs, "checkin_hourly_counts_stream", cs.CHECKIN_HOURLY_COUNTS_STREAM_SQL),
    (cs, "checkin_sessions_stream", cs.CHECKIN_SESSIONS_STREAM_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_stream_matches_sql(spark, base_dir, duck, tmp_out, module, name, sql):
    assert_same(getattr(module, name)(spark, base_dir, tmp_out), duck, sql)


def _land(df, order_col, folder, n_files):
    """Write ``df`` as ``n_files`` Parquet files in ``order_col`` order, one folder per arrival."""
    ordered = df.withColumn("_slot", F.ntile(n_files).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, n_files + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ordered.where(F.col("_slot") == i).drop("_slot", "_h").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_files(spark, parts, landing):
    os.makedirs(landing, exist_ok=True)
    for p in parts:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + "-" + f))


def test_review_streams_survive_restart_and_rebatching(spark, base_dir, tmp_out):
    reviews = tables.reviews(spark, base_dir)
    parts = _land(reviews, "received_at", os.path.join(tmp_out, "staged"), 4)
    landing = os.path.join(tmp_out, "landing")
    whole_dedup = sorted(tuple(r) for r in rs.review_stream_dedup(spark, base_dir, tmp_out + "/whole").collect())
    whole_biz = sorted(tuple(r) for r in rs.business_running_ratings_stream(spark, base_dir, tmp_out + "/wb").collect())

    _move_files(spark, parts[:2], landing)
    first = rs.run_review_dedup(rs.review_arrivals(spark, landing, 1), tmp_out + "/inc").count()
    rs.run_business_ratings(rs.review_arrivals(spark, landing, 1), tmp_out + "/incb")
    _move_files(spark, parts[2:], landing)
    again = rs.run_review_dedup(rs.review_arrivals(spark, landing, 1), tmp_out + "/inc")
    biz = rs.run_business_ratings(rs.review_arrivals(spark, landing, 1), tmp_out + "/incb")
    assert 0 < first < again.count()
    assert sorted(tuple(r) for r in again.collect()) == whole_dedup
    got_biz = sorted((r[0], r[1], round(r[2], 9)) for r in biz.collect())
    assert got_biz == sorted((r[0], r[1], round(r[2], 9)) for r in whole_biz)


def test_checkin_streams_handle_out_of_order_batches(spark, base_dir, tmp_out):
    checkins = tables.checkins(spark, base_dir)
    # Arrival order deliberately not time order: files split by a row hash, so each
    # user's rows, and rows of one hour, are spread over batches out of time order.
    shuffled = checkins.withColumn("_h", F.xxhash64(*checkins.columns))
    parts = _land(shuffled, "_h", os.path.join(tmp_out, "staged"), 3)
    landing = os.path.join(tmp_out, "landing")
    whole_sessions = sorted(tuple(r) for r in cs.checkin_sessions_stream(spark, base_dir, tmp_out + "/ws").collect())
    whole_hours = sorted(tuple(r) for r in cs.checkin_hourly_counts_stream(spark, base_dir, tmp_out + "/wh").collect())
    _move_files(spark, parts[:1], landing)
    cs.run_sessions(cs.checkin_arrivals(spark, landing, 1), tmp_out + "/s")
    cs.run_hourly_counts(cs.checkin_arrivals(spark, landing, 1), tmp_out + "/h")
    _move_files(spark, parts[1:], landing)
    sessions = cs.run_sessions(cs.checkin_arrivals(spark, landing, 1), tmp_out + "/s")
    hours = cs.run_hourly_counts(cs.checkin_arrivals(spark, landing, 1), tmp_out + "/h")
    assert sorted(tuple(r) for r in sessions.collect()) == whole_sessions
    assert sorted(tuple(r) for r in hours.collect()) == whole_hours


def test_quick_edits_survive_restart_and_forget_old_versions(spark, base_dir, duck, tmp_out):
    parts = _land(tables.reviews(spark, base_dir), "received_at", os.path.join(tmp_out, "staged"), 6)
    landing = os.path.join(tmp_out, "landing")
    for some in (parts[:2], parts[2:3], parts[3:]):
        _move_files(spark, some, landing)
        found = edits.run_quick_edits(edits.review_arrivals(spark, landing, 1), tmp_out + "/edits")
    assert_same(found, duck, edits.QUICK_REVIEW_EDITS_STREAM_SQL)
    # The state keeps the versions of the last weeks only.
    states = spark.read.format("statestore").option("joinSide", "left").load(tmp_out + "/edits/checkpoint")
    assert 0 < states.count() < tables.reviews(spark, base_dir).count() / 3
