"""Versions, past means and moves against SQL, and rows that meet across task borders."""

from __future__ import annotations

from pyspark.sql import functions as F

from starling.operators.successions import next_rows
from starling.plans import history
from tests.compare import assert_same


def test_spot_transitions(spark, base_dir, duck):
    moves = history.spot_transitions(spark, base_dir)
    assert_same(moves, duck, history.SPOT_TRANSITIONS_SQL)
    assert moves.groupBy("from_id").agg(F.sum("share").alias("s")).where("abs(s - 1) > 1e-9").isEmpty()


def test_no_pair_is_lost_where_tasks_meet(spark):
    """One user has most rows, spread over many tasks, among users with one or two."""
    rows = spark.range(5000).select(F.when(F.col("id") % 50 > 0, 7).otherwise(F.col("id")).alias("who"), F.col("id").alias("at"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r["who"], r["at"], r["next"]["at"]) for r in next_rows(rows.repartition(16), "who", ["at"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    own = {}
    for who, at in sorted(tuple(r) for r in rows.collect()):
        own.setdefault(who, []).append(at)
    assert got == {(who, a, b) for who, at in own.items() for a, b in zip(at, at[1:])}


def test_review_history(spark, base_dir, duck, tmp_out):
    found = history.review_history(spark, base_dir, tmp_out)
    assert_same(found, duck, history.REVIEW_HISTORY_SQL)
    overlap = found.alias("a").join(found.alias("b"), "review_id").where("a.version < b.version AND NOT a.valid_to <= b.valid_from")
    assert overlap.isEmpty()
    n = found.count()
    assert found.where("valid_to IS NULL").count() == found.select("review_id").distinct().count()
    # A rerun replaces the table.
    assert history.review_history(spark, base_dir, tmp_out).count() == n


def test_ratings_with_past_means(spark, base_dir, duck):
    assert_same(history.ratings_with_past_means(spark, base_dir), duck, history.RATINGS_WITH_PAST_MEANS_SQL)


def test_past_means_match_a_loop(spark):
    rows = [("a", 1, 4.0), ("a", 1, 2.0), ("a", 3, 5.0), ("b", 2, 1.0), ("a", 4, 3.0), ("b", 2, 2.0)]
    table = spark.createDataFrame(rows, "who string, visit_date int, stars double")
    for key in ("who", None):
        got = {(r[0] if key else None, r[1]): (r[2], r[3]) for r in history.past_means(table, key, "x").collect()}
        want = {}
        for who, day, _ in rows:
            past = [s for w, d, s in rows if d < day and (not key or w == who)]
            want[who if key else None, day] = (len(past), sum(past) / len(past) if past else None)
        assert got == want
