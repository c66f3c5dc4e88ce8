"""Models of toxicity, language and quality: gradients, held-out accuracy and odd rows."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starling.llm import language, quality, toxicity
from starling.llm.tables import read_documents, read_table


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts without letters, without words, and one far longer than a chunk."""
    rows = [(1, None), (2, ""), (3, "12 ?! 34"), (4, "\n\n"), (5, "the of and with that " * 150_000), (None, "x"), (1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS severity")


def test_toxicity_on_held_out_rows(spark, base_dir, odd):
    """Insults differ by language, so the model needs the labels of the larger table."""
    base_dir = base_dir.replace("sf0.01", "sf0.1")
    docs, labels = read_documents(spark, base_dir), read_table(spark, base_dir, "labels").where("toxic IS NOT NULL")
    model = toxicity.train_severity(docs, labels.where("doc_id % 4 != 1"))
    assert (np.diff(model.thresholds) >= 0).all()
    rows = toxicity.severity(docs, model).join(labels.where("doc_id % 4 = 1"), "doc_id").select("severity", "toxic").collect()
    caught = [r[0] >= model.toxic_from for r in rows if r[1]]
    alarms = [r[0] >= model.toxic_from for r in rows if not r[1]]
    assert sum(caught) >= 0.9 * len(caught) > 50 and sum(alarms) <= 0.02 * len(alarms)
    scored = toxicity.severity(odd, model)
    assert scored.columns == ["doc_id", "text", "score", "severity"]
    assert [r["severity"] for r in scored.where("text IS NULL OR text IN ('', '\\n\\n')").collect()] == [0, 0, 0]
    none = toxicity.train_severity(docs, labels.where("false"))
    assert toxicity.severity(odd.where("false"), none).count() == 0
    assert none.toxic_from == np.inf


def test_toxic_limit_parts_toxic_texts_from_others():
    toxic = np.array([0, 0, 0, 1, 1, 0, 1])
    assert toxicity.toxic_limit(np.array([0, 0, 0.2, 0.9, 1.1, 0, 0]), toxic) == pytest.approx(0.55)
    assert toxicity.toxic_limit(np.zeros(7), toxic) == np.inf
    assert toxicity.toxic_limit(np.empty(0), np.empty(0, int)) == np.inf


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_few_labels_leave_clean_documents_alone(spark, base_dir, scale):
    base = base_dir.replace("sf0.01", scale)
    found = toxicity.document_toxicity(spark, base).join(
        read_table(spark, base, "labels").selectExpr("doc_id", "toxic AS toxic_label"), "doc_id"
    ).where("toxic_label IS NOT NULL")
    rows = found.select("toxic", "toxic_label").collect()
    assert sum(r[0] for r in rows if not r[1]) <= 0.02 * len(rows) and sum(r[0] for r in rows if r[1]) >= 0.4 * sum(r[1] for r in rows)


def test_network_gradients_match_differences():
    net, rng = language.ByteNetwork.start(["a", "b", "c"]), np.random.default_rng(0)
    for name in ("inputs", "gates", "blend", "out", "bias"):
        setattr(net, name, getattr(net, name).astype(float))
    runs, labels = rng.integers(90, 100, (9, 4)).astype(np.uint8), np.array([0, 1, 2, 1])
    runs[5:, 2] = language.PAD
    for weights, slope in zip(net.parameters(), net.gradients(runs, labels)[1]):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept, losses = weights[at], []
        for step in (1e-3, -1e-3):
            weights[at] = kept + step
            losses.append(net.gradients(runs, labels)[0])
        weights[at] = kept
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(slope[at], rel=0.02)


def test_network_learns_from_whole_texts(spark, monkeypatch):
    """Made-up texts: one with a long heading, and short ones."""
    monkeypatch.setattr(language, "train_network", lambda texts, langs: list(zip(texts, langs)))
    rows = [(1, "h" * 5000 + "é" * 5000 + "z" * 5000, "fr"), (2, "short", "en"), (3, "", "en"), (4, None, "en"), (5, "x", None)]
    runs = language.train_on(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    long = [run for run, lang in runs if lang == "fr"]
    assert len(long) == language.FIT_RUNS and {len(run) for run in long} == {language.RUN}
    assert [sum(c in run for run in long) >= 6 for c in (b"h", "é".encode(), b"z")] == [True] * 3
    assert {run for run, lang in runs if lang == "en"} == {b"short", b""}


def test_language_on_held_out_rows(spark, base_dir, odd):
    found = language.document_language(spark, base_dir).join(read_documents(spark, base_dir), "doc_id")
    right, n = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.95 and n > 100
    net = language.ByteNetwork.start(["en", "fr"])
    got = language.identify(odd, net).collect()
    assert len(got) == 7 and [r["lang_pred"] for r in got].count("und") == 4
    assert all(0 <= r["score"] <= 1 for r in got)
    unknown = language.identify(odd, language.train_on(odd.withColumn("lang", F.lit(None).cast("string")))).collect()
    assert {(r["lang_pred"], r["score"]) for r in unknown} == {("und", 0.0)}


def test_quality_on_held_out_rows(spark, base_dir, odd):
    found = quality.document_quality(spark, base_dir).join(read_table(spark, base_dir, "labels"), "doc_id")
    rows = found.where("held_out AND quality IS NOT NULL").select("predicted", "quality").collect()
    assert sum(r[0] == r[1] for r in rows) > 0.9 * len(rows)
    model = quality.fit_additive(np.empty((0, len(quality.FEATURES))), np.empty(0))
    assert [r["score"] for r in quality.quality_scores(odd, model).collect()] == [0.5] * 7


def test_severity_training_unpacks_few_features_at_a_time():
    # Features made up for the test: 3,000 texts of 500 features; the toxic ones have some of their own.
    rng = np.random.default_rng(3)
    toxic = (np.arange(3000) % 10 == 0).astype(np.int64)
    rows = [np.unique(np.r_[rng.integers(1000, toxicity.BUCKETS, 500), rng.integers(0, 40, 8) if bad else 50]).astype(np.int32) for bad in toxic]
    lists = pa.chunked_array([pa.array(rows[:1200], pa.list_(pa.int32())), pa.array(rows[1200:], pa.list_(pa.int32()))])
    all_text = np.repeat(np.arange(3000), [len(r) for r in rows])
    all_buckets = np.concatenate(rows).astype(np.int64)

    tracemalloc.start()
    bucket, text = toxicity.useful_features(lists, toxic)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Less than two 4-byte counts per bucket and the numbers of all pairs would take.
    assert peak < 8 * toxicity.BUCKETS + 16 * len(all_buckets)

    grades = toxicity.graded(all_buckets, all_text, toxic)
    assert np.array_equal(toxicity.graded(bucket, text, toxic), grades) and grades.max() == 2
    found, expected = toxicity.fit_severity(bucket, text, grades, 50), toxicity.fit_severity(all_buckets, all_text, grades, 50)
    assert np.array_equal(found.weights, expected.weights) and np.array_equal(found.thresholds, expected.thresholds)
