"""Gap sessions checked against a plain Python sessionisation, with the rows of
one user spread over many partitions."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Row

from starling.operators.sessions import sessionize


def brute_force(rows, gap):
    out = {}
    by_user = {}
    for u, t, loc in rows:
        by_user.setdefault(u, []).append((t, loc))
    for u, items in by_user.items():
        items.sort(key=lambda x: x[0])
        start = prev = items[0][0]
        spots, n = set(), 0
        for t, loc in items:
            if (t - prev).total_seconds() > gap:
                out[(u, start)] = (prev, n, len(spots))
                start, spots, n = t, set(), 0
            n += 1
            if loc is not None:
                spots.add(loc)
            prev = t
        out[(u, start)] = (prev, n, len(spots))
    return out


def test_sessions_match_brute_force_with_a_hot_user(spark):
    rng = np.random.default_rng(9)
    base = dt.datetime(2010, 1, 1)
    rows = []
    for i in range(3000):
        # User 1 holds most rows, so its sorted run crosses partition boundaries.
        user = 1 if i < 2000 else int(rng.integers(2, 40))
        minutes = int(rng.integers(0, 60 * 24 * 20))
        loc = None if rng.random() < 0.05 else int(rng.integers(0, 30))
        rows.append((user, base + dt.timedelta(minutes=minutes), loc))
    rows += [(1, base, 3), (1, base + dt.timedelta(minutes=30), 4), (1, base + dt.timedelta(minutes=61), 4)]
    df = spark.createDataFrame([Row(user_id=u, t=t, loc=loc) for u, t, loc in rows], "user_id long, t timestamp, loc long")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {
            (r.user_id, r.session_start): (r.session_end, r.n_checkins, r.n_spots)
            for r in sessionize(df, "user_id", "t", 30 * 60, "loc").collect()
        }
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert got == brute_force(rows, 30 * 60)
