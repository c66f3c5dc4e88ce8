"""Listings: text maps that read back, reports against SQL, and nearest places."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from starling.operators.areas import dense_areas
from starling.operators.nearest import nearest_neighbours
from starling.plans import places
from starling.sources import tables
from tests.compare import assert_same


def test_attribute_map_round_trip(spark, base_dir, tmp_out):
    listings = tables.businesses(spark, base_dir)
    maps = places.business_attribute_map(spark, base_dir, tmp_out)
    kinds = dict(listings.dtypes)

    def value(name):
        text = F.col("attributes")[name]
        return (F.from_json(text, kinds[name]) if kinds[name].startswith("array") else text.cast(kinds[name])).alias(name)

    back = maps.select("business_id", *map(value, places.ATTRIBUTES))
    assert maps.where(F.size("attributes") != len(places.ATTRIBUTES)).isEmpty()
    same = listings.select(*back.columns)
    assert back.exceptAll(same).isEmpty() and same.exceptAll(back).isEmpty()


def test_category_state_report(spark, base_dir, duck):
    report = places.category_state_report(spark, base_dir)
    assert_same(report, duck, places.CATEGORY_STATE_REPORT_SQL)


def test_nearby_businesses(spark, base_dir, duck):
    assert_same(places.nearby_businesses(spark, base_dir), duck, places.NEARBY_BUSINESSES_SQL, places=12)


def test_nearest_neighbours_in_crowds_and_far_away(spark):
    """Many places at one position, a dense town, far single places, and rows without a position."""
    rng = random.Random(3)
    rows = [(f"s{i:03d}", 0.0, -0.0 if i % 2 else 0.0) for i in range(40)]
    rows += [(f"t{i:03d}", 10 + rng.random() / 1000, 20 + rng.random() / 1000) for i in range(400)]
    rows += [(f"g{i:03d}", 10.0 + i % 6, 21.0 + i // 6) for i in range(36)] + [("far", -80.0, 170.0), ("near far", -80.0, 169.0)]
    odd = [("none", None, 1.0), ("nan", math.nan, 1.0), ("inf", 1.0, math.inf)]
    for k, some in ((3, rows), (10, rows), (5, rows[:4]), (5, rows[:1]), (5, [])):
        found = nearest_neighbours(spark.createDataFrame(some + odd, "id string, lat double, lon double"), "id", "lat", "lon", k)
        want = []
        for a, x, y in some:
            order = sorted((math.sqrt((x - p) * (x - p) + (y - q) * (y - q)), b) for b, p, q in some if b != a)
            want += [(a, n, b, d) for n, (d, b) in enumerate(order[:k], 1)]
        assert sorted(map(tuple, found.collect())) == sorted(want)


def areas_by_hand(rows, reach, least):
    """Every place compared with every other: ``{id: (is_core, area)}``."""
    gap = {(a, b): math.sqrt((x - p) * (x - p) + (y - q) * (y - q)) for a, x, y in rows for b, p, q in rows}
    near = {a: [b for b, _, _ in rows if gap[a, b] <= reach] for a, _, _ in rows}
    cores = {a for a in near if len(near[a]) >= least}
    area = {}
    for first in sorted(cores):
        todo = [] if first in area else [first]
        while todo:
            a = todo.pop()
            if a not in area:
                area[a] = first
                todo += [b for b in near[a] if b in cores]
    out = {a: (True, area[a]) for a in cores}
    for a in near.keys() - cores:
        best = min(((gap[a, b], b) for b in near[a] if b in cores), default=None)
        out[a] = (False, best and area[best[1]])
    return out


def test_dense_areas_match_all_pairs(spark):
    """Made-up towns: crowded cells, chains of places just within reach, rings around a centre, and single places."""
    rng = random.Random(11)
    spots = [(1 + rng.random() / 20, 2 + rng.random() / 20) for _ in range(250)]
    spots += [(5 + rng.random() / 3, 5 + rng.random() / 3) for _ in range(250)]
    spots += [(-3 + i * 0.0099, 0.0) for i in range(60)] + [(-5.0, -5.0)] * 7 + [(-5.0, -5.02)] + [(70.0, i) for i in range(5)]
    spots += [(8 + r * math.cos(t), 8 + r * math.sin(t)) for r in (0.001, 0.0209) for t in range(40)]
    rng.shuffle(spots)
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(spots)]
    for some in (rows, rows[:3], []):
        found = dense_areas(spark.createDataFrame(some, "id long, x double, y double"), "id", "x", "y", 0.02, 5)
        assert {r.id: (r.is_core, r.area_id) for r in found.collect()} == areas_by_hand(some, 0.02, 5)


def test_checkin_areas(spark, base_dir, duck):
    found = {r.location_id: r for r in places.checkin_areas(spark, base_dir).collect()}
    spots = duck.sql("""
        WITH c AS (SELECT DISTINCT * FROM checkins WHERE location_id IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)),
        n AS (SELECT location_id, latitude, longitude, count(*) AS n FROM c GROUP BY ALL)
        SELECT location_id, latitude, longitude FROM n
        QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY n DESC, latitude, longitude) = 1""").fetchall()
    assert {(r.location_id, r.latitude, r.longitude) for r in found.values()} == set(spots)
    assert {k: (r.is_core, r.area_id) for k, r in found.items()} == areas_by_hand(spots, 0.02, 5)
