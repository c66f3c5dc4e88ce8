"""Baseline, trend and business-listing queries compared with SQL; elastic net
compared with MLlib's solver."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Row

from starling.operators import regression
from starling.plans import baseline, places
from tests.compare import assert_same

CASES = [
    (baseline, "baseline_predict", baseline.BASELINE_PREDICT_SQL),
    (baseline, "baseline_residuals", baseline.BASELINE_RESIDUALS_SQL),
    (baseline, "baseline_prediction_ratio", baseline.BASELINE_PREDICTION_RATIO_SQL),
    (baseline, "baseline_error_metrics", baseline.BASELINE_ERROR_METRICS_SQL),
    (baseline, "stars_votes_linear_fit", baseline.STARS_VOTES_LINEAR_FIT_SQL),
    (baseline, "residual_votes_trend", baseline.RESIDUAL_VOTES_TREND_SQL),
    (baseline, "baseline_residual_time_trend", baseline.BASELINE_RESIDUAL_TIME_TREND_SQL),
    (places, "top_rated_in_state", places.TOP_RATED_IN_STATE_SQL),
    (places, "state_mean_stars", places.STATE_MEAN_STARS_SQL),
    (places, "state_top_businesses", places.STATE_TOP_BUSINESSES_SQL),
    (places, "state_rating_density", places.STATE_RATING_DENSITY_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, base_dir, duck, module, name, sql):
    assert_same(getattr(module, name)(spark, base_dir), duck, sql, places=5)


def _mllib_fit(spark, rows, features, reg, mix):
    df = spark.createDataFrame(rows)
    vec = VectorAssembler(inputCols=features, outputCol="v").transform(df)
    model = LinearRegression(
        featuresCol="v", labelCol="y", regParam=reg, elasticNetParam=mix, maxIter=1000, tol=1e-12
    ).fit(vec)
    return model.intercept, list(model.coefficients)


def test_elastic_net_matches_mllib_on_planted_signal(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(200):
        a, b, c = rng.normal(size=3)
        rows.append(Row(a=float(a), b=float(b * 3), c=float(c), y=float(1 + 2 * a - 0.5 * b + 0.05 * c + rng.normal(0, 0.3))))
    df = spark.createDataFrame(rows)
    for reg, mix in ((0.3, 0.8), (0.1, 0.5), (0.0, 0.0)):
        intercept, coefs, n = regression.fit_elastic_net(df, ["a", "b", "c"], "y", reg, mix)
        want_i, want_c = _mllib_fit(spark, rows, ["a", "b", "c"], reg, mix)
        assert n == 200
        assert math.isclose(intercept, want_i, abs_tol=1e-4)
        assert np.allclose(coefs, want_c, atol=1e-4)


def test_constant_feature_and_label(spark):
    df = spark.createDataFrame([Row(x=1.0, z=float(i), y=2.0) for i in range(5)])
    intercept, coefs, _ = regression.fit_elastic_net(df, ["x", "z"], "y", 0.3, 0.8)
    assert coefs == [0.0, 0.0] and intercept == 2.0


def test_grouped_fit_matches_global_fit_per_group(spark):
    rng = np.random.default_rng(5)
    rows = [Row(g=g, x=float(x), y=float(g + 2 * x + rng.normal(0, 0.1))) for g in (1, 2) for x in rng.normal(size=50)]
    df = spark.createDataFrame(rows)
    fits = {r.g: r for r in regression.fit_elastic_net_by_group(df, "g", ["x"], "y", 0.3, 0.5).collect()}
    for g in (1, 2):
        intercept, coefs, n = regression.fit_elastic_net(df.where(f"g = {g}"), ["x"], "y", 0.3, 0.5)
        assert fits[g].n_train == n == 50
        assert math.isclose(fits[g].intercept, intercept, abs_tol=1e-9)
        assert math.isclose(fits[g].coefficients[0], coefs[0], abs_tol=1e-9)


def test_stars_votes_elastic_net_matches_mllib(spark, base_dir):
    got = {r.term: r.value for r in baseline.stars_votes_elastic_net(spark, base_dir).collect()}
    rows = baseline._rows(spark, base_dir).selectExpr(
        "stars AS y", "CAST(coalesce(votes.funny, 0) AS DOUBLE) AS funny",
        "CAST(coalesce(votes.useful, 0) AS DOUBLE) AS useful", "CAST(coalesce(votes.cool, 0) AS DOUBLE) AS cool",
    ).collect()
    want_i, want_c = _mllib_fit(spark, rows, ["funny", "useful", "cool"], 0.3, 0.8)
    assert math.isclose(got["intercept"], want_i, abs_tol=1e-4)
    assert np.allclose([got["funny"], got["useful"], got["cool"]], want_c, atol=1e-4)
