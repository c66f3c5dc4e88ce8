"""Mixing: targets against a direct water-filling loop, and what the mix takes."""

from __future__ import annotations

import pytest

from starling.llm.mixing import _sized, mix_documents, mix_report, source_targets


def filled(sizes, weights, epochs=1.5, most=2):
    """Share the total by weight; what exceeds a cap goes to the others until none is above."""
    target, left, open_ = {}, epochs * sum(sizes.values()), dict(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        over = [s for s in open_ if unit * weights[s] >= most * sizes[s]]
        if not over:
            return target | {s: unit * weights[s] for s in open_}
        for s in over:
            target[s] = most * open_.pop(s)
            left -= target[s]
    return target


def test_targets(spark):
    sizes = {"a": 5000, "b": 100, "c": 900, "É": 40, None: 2000, "z": 0}
    order = sorted((s for s in sizes if s is not None)) + [None]
    expected = filled(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)})
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(expected)


@pytest.fixture
def docs(spark):
    """Made-up documents of one hot source, a small one and rows without source or text."""
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(i % 90)), "hot", "x") for i in range(300)]
    rows += [(1000 + i, f"small  text\n{i} ", "tiny", "x") for i in range(40)]
    rows += [(2000, None, "tiny", None), (2001, "", None, None), (2002, "a b c", None, None), (None, "n u l l", "hot", None)]
    rows += [(7, "again and again", "hot", "x")] * 3
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string")


def test_report(docs):
    rows = mix_report(docs, block_words=16, shard_slots=50, bucket_rows=40).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    by_target = {}
    for r in rows:
        by_target.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    for (_, target), taken in by_target.items():
        assert abs(sum(taken) - target) <= 16 + 0.02 * target
    again = mix_report(docs, block_words=16, shard_slots=50, bucket_rows=40).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_documents_hold_the_words_taken(docs):
    report, got = {}, {}
    for r in mix_report(docs, block_words=16, shard_slots=50, bucket_rows=40).collect():
        report[r["doc_id"]] = report.get(r["doc_id"], 0) + r["taken"]
    mixed = mix_documents(docs, block_words=16, shard_slots=50, bucket_rows=40)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        got[r["doc_id"]] = got.get(r["doc_id"], 0) + len(r["text"].split())
    assert got == {k: v for k, v in report.items() if v}


def test_rows_under_one_key_are_spread(spark):
    docs = spark.range(2000).selectExpr("CAST(NULL AS long) AS doc_id", "CAST(id AS string) AS text", "'a' AS source")
    assert max(r["count"] for r in _sized(docs, [], "doc_id", 10).groupBy("_bucket").count().collect()) < 300


def test_empty(docs):
    assert mix_report(docs.where("false")).count() == 0
    assert mix_documents(docs.where("text = ''")).count() == 0
