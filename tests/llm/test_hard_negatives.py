"""Hard negatives against a full sort of all products."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starling.llm.hard_negatives import mine_hard_negatives, product_bounds, sign_codes

SCHEMA = "vec_id long, embedding array<double>, label int, id string"


def by_hand(rows: list[tuple]) -> list[tuple]:
    """``rows`` are ``(id, vector, label)``, all usable."""
    whole = [(i, label, np.array([math.floor(256 * x) for x in v])) for i, v, label in rows]
    out = []
    for anchor, label, v in whole:
        if anchor % 100:
            continue
        scored = sorted((-int(v @ w), i, other) for i, other, w in whole if i != anchor and len(w) == len(v))
        for top, positive, _ in [s for s in scored if s[2] == label][:5]:
            close = [s for s in scored if s[2] != label and 80 * -top <= 100 * -s[0] <= 100 * -top]
            out += [(anchor, positive, k, i, -top, -score) for k, (score, i, _) in enumerate(close[:5], 1)]
    return sorted(out)


def found(spark, rows: list[tuple]) -> list[tuple]:
    return sorted(map(tuple, mine_hard_negatives(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()))


@pytest.mark.parametrize("parts", [3, 64, 100])
def test_matches_a_full_sort(spark, parts):
    rng = np.random.default_rng(parts)
    centres = rng.normal(size=(8, parts))
    rows = [(i, (centres[i % 8] + 0.4 * rng.normal(size=parts)).tolist(), int(rng.integers(3))) for i in range(900)]
    assert found(spark, rows) == by_hand(rows)
    assert found(spark, rows)


def test_more_rows_than_a_tile_with_many_equal_vectors(spark):
    rng = np.random.default_rng(5)
    common = rng.normal(size=8).tolist()
    rows = [(i, common if i % 3 else rng.normal(size=8).tolist(), i % 2) for i in range(5000)]
    rows = [r for r in rows if r[0] % 100 or r[0] % 1000 == 0]
    assert found(spark, rows) == by_hand(rows)


def test_odd_rows(spark):
    good = [(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (2, [0.9, 0.0], 2), (3, [0.8, 0.5], 2), (100, [0.0, 0.0], 1), (200, [1.0], 1), (201, [1.0], 2), (202, [2.0], 1)]
    odd = [(None, [1.0, 0.0], 2), (4, None, 2), (5, [1.0, None], 2), (6, [1.0, math.nan], 2), (7, [math.inf, 0.0], 2), (8, [1.0, 0.0], None), (9, [], 2)]
    # A repeated row counts once; of rows that share an id, the smallest label counts.
    repeated = [good[2], (3, [0.9, 0.0], 3)]
    assert found(spark, good + odd + repeated) == by_hand(good)
    assert found(spark, []) == []
    assert found(spark, good[1:4]) == []


def test_products_lie_within_their_bounds():
    rng = np.random.default_rng(1)
    vectors = np.r_[rng.integers(-300, 300, (200, 70)), np.zeros((1, 70), int), np.eye(70, dtype=int) * 1000].astype(float)
    anchors = vectors[::7]
    low, high = product_bounds(anchors, *sign_codes(vectors))
    exact = anchors @ vectors.T
    assert (low <= exact).all() and (exact <= high).all()
    assert np.median(high - low) < np.median(2 * np.linalg.norm(anchors, axis=1)[:, None] * np.linalg.norm(vectors, axis=1))
