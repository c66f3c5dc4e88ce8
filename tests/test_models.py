"""Model jobs checked by invariants: factor and topic properties, planted signal,
and the distributed ROC against MLlib's exact evaluator."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Row
from pyspark.sql import functions as F

from starling.operators import evaluation, regression
from starling.operators.topics import likelihood_bound
from starling.plans import models
from starling.sources import tables


def test_als_rating_eval_reports_finite_errors(spark, base_dir):
    row = models.als_rating_eval(spark, base_dir, rank=20, max_iter=5).first()
    assert row.n_rows > 0 and row.n_train > row.n_rows
    assert math.isclose(row.rmse ** 2, row.mse, rel_tol=1e-9)
    assert 0 <= row.mae <= row.rmse


def test_nonnegative_factors(spark, base_dir, tmp_out):
    f = models.als_vote_factors(spark, base_dir, tmp_out, max_iter=5)
    rows = f.collect()
    assert {r.kind for r in rows} == {"user", "item"}
    assert all(x >= 0 for r in rows for x in r.features)


def test_hybrid_never_loses_rows(spark, base_dir):
    rows = {r.model: r for r in models.baseline_residual_als_eval(spark, base_dir, rank=10, max_iter=5).collect()}
    assert rows["baseline"].n_rows == rows["baseline_plus_residual_als"].n_rows > 0


def test_als_learns_planted_factors(spark):
    # Made-up ratings: two camps of users like opposite halves of the items.
    pairs = spark.range(60 * 40).selectExpr("CAST(id DIV 40 AS INT) AS u", "CAST(id % 40 AS INT) AS i")
    rated = pairs.selectExpr("u", "i", "IF(u % 2 = i % 2, 5.0D, 1.0D) AS r", "pmod(hash(u, i), 5) = 0 AS held_out")
    model = models.fit_als(rated.where("NOT held_out"), "u", "i", "r", rank=4, reg=0.05)
    error = model.transform(rated.where("held_out")).selectExpr("sqrt(avg(pow(r - prediction, 2)))").first()[0]
    # A constant prediction would be off by 2.
    assert error < 0.5


def test_movie_ratings_als(spark, base_dir):
    row = models.movie_rating_als_eval(spark, base_dir).first()
    assert row.n_rows > 0 and row.rmse > 0


def test_topic_terms_and_metrics(spark, base_dir):
    terms = models.lda_topic_terms(spark, base_dir, k=3, max_iter=5, top=4).collect()
    assert len(terms) == 12 and all(t.weight >= 0 for t in terms)
    assert not {t.term for t in terms} & set(StopWordsRemover.loadDefaultStopWords("english"))
    m = models.lda_fit_metrics(spark, base_dir, k=3, max_iter=5).first()
    assert m.log_likelihood < 0 and m.log_perplexity > 0


def test_every_term_counts(spark, base_dir):
    docs = models.review_corpus(spark, base_dir)
    _, vectors = models.fit_topics(docs, 2, 1, buckets=50)
    counted = vectors.select(F.aggregate(vector_to_array("counts"), F.lit(0.0), lambda a, x: a + x).alias("n")).agg(F.sum("n")).first()[0]
    assert counted == models.content_terms(docs).agg(F.sum(F.size("terms"))).first()[0]


def test_topic_mixtures_sum_to_one(spark, base_dir):
    rows = models._topic_rows(spark, base_dir, active_only=True)
    mixed, names = models.topic_features(rows, 3, 5)
    sums = [sum(r) for r in mixed.select(*names).collect()]
    # A text without any vocabulary term has an all-zero mixture; every other sums to 1.
    assert all(math.isclose(s, 1.0, abs_tol=1e-6) or s == 0.0 for s in sums)
    assert sum(s > 0 for s in sums) > 0.9 * len(sums)


def test_topic_rating_model_rows(spark, base_dir):
    out = {r.model: r for r in models.topic_rating_model(spark, base_dir, k=3, max_iter=5).collect()}
    assert set(out) == {"global", "per_user_id", "per_business_id"}
    assert len({r.n_rows for r in out.values()}) == 1


def test_group_regression_learns_planted_signal(spark):
    rng = np.random.default_rng(11)
    rows = []
    for g in range(4):
        for i in range(60):
            x = float(rng.uniform(0, 1))
            rows.append(Row(id=f"{g}-{i}", g=g, x=x, y=float(1.5 + g * 0.5 + 2 * x + rng.normal(0, 0.05))))
    rows.append(Row(id="lonely", g=99, x=0.5, y=3.0))
    df = spark.createDataFrame(rows)
    train = df.where("id NOT LIKE '%-1_'")
    test = df.where("id LIKE '%-1_' OR id = 'lonely'")
    preds = models.group_regression(train, test, "g", ["x"], "y", 10, 0.0, 0.0, 3.0)
    got = preds.collect()
    fitted = [r for r in got if r.own_model]
    assert fitted and all(abs(r.prediction - r.y) < 0.3 for r in fitted)
    assert [r.prediction for r in got if r.g == 99] == [3.0]


def test_roc_auc_matches_exact_evaluator(spark):
    rng = np.random.default_rng(2)
    rows = [Row(label=float(l), score=float(round(s, 1))) for l, s in zip(rng.integers(0, 2, 400), rng.uniform(size=400))]
    rows += [Row(label=1.0, score=0.9), Row(label=0.0, score=0.9)]
    df = spark.createDataFrame(rows)
    auc = evaluation.roc_auc(df).first().auc
    want = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(df)
    assert math.isclose(auc, want, abs_tol=1e-9)
    curve = evaluation.roc_curve(df).collect()
    pts = sorted((r.fpr, r.tpr) for r in curve)
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
    trapezoid = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
    assert math.isclose(trapezoid, want, abs_tol=1e-9)


@pytest.fixture(scope="module")
def planted_points(spark):
    """Made-up points: the label says whether the first two features exceed 1 together, and no other feature matters."""
    rng, folder = np.random.default_rng(6), tempfile.mkdtemp(prefix="points-")
    lines = []
    for i in range(1500):
        x = rng.uniform(0.01, 1, 20)
        lines.append((i, f"{int(x[0] + x[1] > 1)} " + " ".join(f"{j}:{v:.4f}" for j, v in enumerate(x, 1))))
    spark.createDataFrame(lines, tables.SCHEMAS["svm_lines"]).write.parquet(f"{folder}/svm_lines.parquet")
    return folder


def test_logistic_models_find_the_planted_features(spark, planted_points):
    scored = models.point_logistic_classify(spark, planted_points).collect()
    for name in ("reg0.01_iter10", "reg0.1_iter30_t0.55"):
        rows = [r for r in scored if r.model == name]
        assert len(rows) > 300 and 0.4 < np.mean([r.label for r in rows]) < 0.6
        assert np.mean([r.label == r.prediction for r in rows]) > 0.93
    summary = models.logistic_fit_summary(spark, planted_points).collect()
    weights = {r.idx: r.value for r in summary if r.kind == "coefficient"}
    losses = [r.value for r in sorted(summary, key=lambda r: r.idx) if r.kind == "loss"]
    assert len(weights) == 20 and min(weights[0], weights[1]) > 5 * max(abs(weights[j]) for j in range(2, 20))
    assert losses == sorted(losses, reverse=True) and losses[-1] < 0.6 * losses[0]
    assert models.point_roc_curve(spark, planted_points).first().auc > 0.98


def test_trees_find_the_planted_features(spark, planted_points):
    tree, forest = models.point_tree_classify(spark, planted_points).first(), models.point_forest_classify(spark, planted_points).first()
    assert tree.accuracy > 0.85 and math.isclose(tree.accuracy + tree.test_error, 1.0)
    assert forest.accuracy > 0.75 and forest.n_test == tree.n_test
    # The label's own spread is 0.5.
    assert models.point_forest_regress(spark, planted_points).first().rmse < 0.4
    trees = models.describe_point_trees(spark, planted_points).collect()
    assert sum(r.model == "random_forest" for r in trees) == 5
    (single,) = [r for r in trees if r.model == "decision_tree"]
    assert "If (feature 0 " in single.splits or "If (feature 1 " in single.splits


def test_few_valued_features_are_categories(spark, tmp_out):
    """Made-up points whose label is set for the middle one of three values, which no single threshold can tell."""
    rng = np.random.default_rng(8)
    rows = [(i, f"{int(c == 2)} 3:{c} 4:{rng.uniform(0.1, 1):.3f}") for i, c in enumerate(rng.integers(1, 4, 600))]
    spark.createDataFrame(rows, tables.SCHEMAS["svm_lines"]).write.parquet(f"{tmp_out}/svm_lines.parquet")
    assert models.point_tree_classify(spark, tmp_out).first().test_error == 0
    (single,) = models.describe_point_trees(spark, tmp_out).where("model = 'decision_tree'").collect()
    assert single.depth == 1 and "feature 2 in {" in single.splits


@pytest.fixture(scope="module")
def planted_reviews(spark):
    """Made-up reviews: stars follow the product of two tastes per member and place, with votes and dates before and after 2016."""
    rng, folder = np.random.default_rng(9), tempfile.mkdtemp(prefix="reviews-")
    people, places, rows = rng.normal(size=(150, 2)), rng.normal(size=(60, 2)), []
    for u in range(150):
        for n, b in enumerate(rng.permutation(60)[:40]):
            stars = float(np.clip(3 + people[u] @ places[b] + rng.normal() * 0.2, 1, 5))
            rows.append((f"{u}-{b}", f"u{u}", f"b{b}", stars, None, "2016-02-01" if n % 5 == 0 else "2014-02-01", (1, 1, 1), dt.datetime(2017, 1, 1)))
    spark.createDataFrame(rows, tables.SCHEMAS["reviews"]).write.parquet(f"{folder}/reviews.parquet")
    return folder, float(np.std([r[3] for r in rows]))


def test_sweep_tells_good_settings_from_bad(spark, planted_reviews):
    folder, spread = planted_reviews
    rmse = {(r.reg, r["rank"]): r.rmse for r in models.als_regularization_sweep(spark, folder, regs=(0.05, 3.0), iters=(8,), ranks=(4, 6)).collect()}
    assert len(rmse) == 4
    assert max(rmse[0.05, 4], rmse[0.05, 6]) < 0.6 * spread < min(rmse[3.0, 4], rmse[3.0, 6])


def test_residual_factors_improve_the_baseline(spark, base_dir, planted_reviews):
    rmse = {r.model: r.rmse for r in models.baseline_residual_als_eval(spark, planted_reviews[0], rank=6, reg=0.05).collect()}
    assert rmse["baseline_plus_residual_als"] < 0.6 * rmse["baseline"]
    # Where residuals hold no common taste, the factors are hardly believed.
    rmse = {r.model: r.rmse for r in models.baseline_residual_als_eval(spark, base_dir, rank=10).collect()}
    assert rmse["baseline_plus_residual_als"] < 1.02 * rmse["baseline"]


def test_review_topic_mixtures(spark, base_dir):
    rows = models.review_topic_mixtures(spark, base_dir, k=3, max_iter=3).collect()
    assert len(rows) == len({r.review_id for r in rows}) > 0
    assert all(len(r.topics) == 3 for r in rows)
    assert all(abs(sum(r.topics) - 1) < 1e-6 or sum(r.topics) == 0 for r in rows)


def test_stars_are_read_from_words(spark, tmp_out):
    """Made-up reviews in which some words go with good and others with bad ratings; every fourth has lost its stars."""
    rng, rows, lost = np.random.default_rng(3), [], {}
    for i in range(1200):
        good = rng.uniform()
        words = [f"{'nice' if rng.uniform() < good else 'poor'}{rng.integers(20)}" for _ in range(12)] + [f"w{rng.integers(200)}" for _ in range(20)]
        stars = float(np.clip(round(1 + 4 * good), 1, 5))
        if i % 4 == 0:
            lost[f"r{i}"] = stars
            stars = (None, float("nan"), 0.0, 6.0)[i // 4 % 4]
        rows.append((f"r{i}", None, "b", stars, " ".join(words), None, None, dt.datetime(2017, 1, 1)))
    rows += [(f"x{i}", "u", "b", None, text, None, None, dt.datetime(2017, 1, 1)) for i, text in enumerate([None, "", " \n", "new words", "new words"])]
    spark.createDataFrame(rows, tables.SCHEMAS["reviews"]).write.parquet(f"{tmp_out}/reviews.parquet")
    found = {r.review_id: r.predicted_stars for r in models.missing_stars_from_text(spark, tmp_out).collect()}
    assert found.keys() == lost.keys() | {"x3", "x4"} and found["x3"] == found["x4"]
    assert all(1 <= s <= 5 for s in found.values())
    error = np.sqrt(np.mean([(found[r] - s) ** 2 for r, s in lost.items()]))
    assert error < 0.7 * np.std(list(lost.values()))


def test_likelihood_bound_is_that_of_mllib(spark):
    docs = spark.createDataFrame([(["pizza", "oven", "pizza"],), (["hotel", "room"],), (["oven", "room", "bed"],), ([],)], "tokens array<string>")
    model, vectors = models.fit_topics(docs, 2, 5, 64)
    bound, tokens = likelihood_bound(model, vectors)
    assert likelihood_bound(model, vectors) == pytest.approx((bound, tokens))
    assert tokens == 8
    assert bound == pytest.approx(model.logLikelihood(vectors), rel=1e-4)
    assert -bound / tokens == pytest.approx(model.logPerplexity(vectors), rel=1e-4)
