"""Factor models with many factors: their vectors solve the same equations as plain ridge regressions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starling.operators import factors
from starling.plans import models


def _ridge(y: np.ndarray, r: np.ndarray, reg: float) -> np.ndarray:
    return np.linalg.solve(y.T @ y + reg * len(r) * np.eye(y.shape[1]), y.T @ r)


def test_solve_with_fewer_and_more_ratings_than_factors():
    rng = np.random.default_rng(1)
    vectors, sizes = rng.standard_normal((40, 8)).astype(np.float32), [1, 3, 3, 8, 25, 0]
    ends = np.r_[0, np.cumsum(sizes)]
    column, value = rng.integers(0, 40, ends[-1]), rng.uniform(1, 5, ends[-1])
    found = factors.solve(vectors, column, value, ends, 0.3)
    for k, n in enumerate(sizes):
        mine = slice(ends[k], ends[k + 1])
        expected = _ridge(vectors[column[mine]].astype(float), value[mine], 0.3) if n else np.zeros(8)
        assert np.allclose(found[k], expected, atol=1e-5)


def test_many_factors_are_fitted_by_ratings(spark):
    # Ratings made up for the test: 60 users, 25 items with gaps in their numbers, one pair rated twice.
    rng = np.random.default_rng(2)
    rows = [(3 * u, 7 * i, float(rng.integers(1, 6))) for u in range(60) for i in range(25) if rng.random() < 0.3] + [(0, 7, 4.0), (0, 7, 2.0)]
    rated = spark.createDataFrame(rows, "u int, i int, r double")
    model = models.fit_als(rated, "u", "i", "r", rank=120, max_iter=6, reg=0.2, blocks=4)
    assert isinstance(model, factors.FactorModel)
    users, items = ({row.id: np.array(row.features) for row in t.collect()} for t in (model.userFactors, model.itemFactors))
    assert set(users) == {u for u, _, _ in rows} and set(items) == {i for _, i, _ in rows}
    for user, vector in users.items():
        mine = [(items[i], r) for u, i, r in rows if u == user]
        assert np.allclose(vector, _ridge(np.array([y for y, _ in mine]), np.array([r for _, r in mine]), 0.2), atol=1e-4)

    asked = spark.createDataFrame([(0, 7), (0, 1), (None, 7)], "u int, i int").selectExpr("*", "'kept' AS _u", "1 AS id")
    scores = {(row.u, row.i): row.prediction for row in model.transform(asked).collect()}
    assert abs(scores[0, 7] - users[0] @ items[7]) < 1e-4
    assert np.isnan(scores[0, 1]) and np.isnan(scores[None, 7])
    model.cold_start = "drop"
    assert model.transform(asked).where(F.isnan("prediction")).count() == 0 and model.transform(asked).count() == 1
