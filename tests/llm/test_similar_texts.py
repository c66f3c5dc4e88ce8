"""Similarity joins against brute force, on small blocks so that groups span several tasks."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from starling.llm import similar_texts, similar_vectors


def brute(rows, n, num, den):
    """``(doc_id, set size, smallest linked id)`` by comparing all pairs."""
    sets = []
    for _, text in rows:
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies at all distances, exact copies, a shared licence line, short and empty texts."""
    rng = random.Random(4)
    word = lambda: "w%d" % rng.randrange(4000)
    licence = " ".join(f"licence{i}" for i in range(12))
    out = [(i, " ".join(word() for _ in range(rng.randrange(1, 90)))) for i in range(60)]
    base = [word() for _ in range(120)]
    for i in range(60):
        copy = list(base)
        for _ in range(i // 8):
            copy[rng.randrange(len(copy))] = word()
        out.append((100 + i, " ".join(copy)))
    out += [(200 + i, licence + " " + " ".join(word() for _ in range(30))) for i in range(25)]
    out += [(300, None), (301, ""), (302, " \t\n"), (303, "Ä b"), (304, "ä b"), (305, "ONE"), (306, "one"), (307, "one  ")]
    return out + [(400, out[3][1]), (401, out[3][1]), (401, "another text under the same id")]


@pytest.mark.parametrize("n,threshold,ratio", [(3, 0.9, (9, 10)), (5, 0.8, (4, 5)), (2, 0.5, (1, 2))])
def test_groups_match_brute_force(spark, rows, monkeypatch, n, threshold, ratio):
    monkeypatch.setattr(similar_texts, "BLOCK", 9)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node").repartition(3)
    got = sorted(tuple(r) for r in similar_texts.similar_groups(docs, n, threshold).collect())
    assert got == brute(rows, n, *ratio)


def test_one_of_each_group_and_empty_table(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = similar_texts.one_of_each_group(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({i for i, _, g in brute(rows, 5, 4, 5) if i == g})
    assert similar_texts.similar_groups(docs.where("false")).count() == 0


def test_null_and_repeated_keys_lose_no_other_text(spark):
    """Made-up texts: unrelated ones under null and repeated keys, and copies that share a key or have none."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(20))
    alone = [(None, text("a")), (None, text("b")), (None, None), (None, None), (1, text("c")), (1, text("d")), (2, ""), (2, "")]
    copies = [(None, text("e"))] * 3 + [(3, text("f"))] * 2 + [(4, text("f")), (None, text("f")), (1, text("g")), (5, text("g") + " more")]
    docs = spark.createDataFrame(alone + copies, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in similar_texts.one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted(alone + [(None, text("e")), (3, text("f")), (1, text("g"))], key=str)


def test_large_tables_move_only_rows_that_may_match(spark, rows, monkeypatch):
    docs = spark.createDataFrame([*rows, (900, "one two three"), (None, "one two three"), (None, None)], "doc_id long, text string")
    few = similar_texts.one_of_each_group(docs).collect()
    monkeypatch.setattr(similar_texts, "BROADCAST_ROWS", 5)
    many = similar_texts.one_of_each_group(docs)
    assert sorted(map(str, many.collect())) == sorted(map(str, few))

    table = spark.range(4000).selectExpr("id AS doc_id", "concat('text ', id % 3000) AS text")
    found = table.where("doc_id % 20 = 0").selectExpr("doc_id AS _id", "xxhash64(text) AS _hash")
    near, far = similar_texts._by_match(table, "doc_id", found)
    ids = {r.doc_id for r in near.collect()}
    assert ids >= set(range(0, 4000, 20)) and len(ids) < 800
    assert ids | {r.doc_id for r in far.collect()} == set(range(4000)) and far.count() == 4000 - len(ids)


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "TILE", 40)
    monkeypatch.setattr(similar_vectors, "STRIP", 7)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(150, 12))
    x[50:100] = x[3] + rng.normal(size=(50, 12)) * np.linspace(0.05, 0.8, 50)[:, None]
    x[100:110] = x[4]
    x[110:115] = -x[4] * 3
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)]
    rows += [(200, None), (201, [0.0] * 12), (202, [float("nan")] * 12), (203, [None] + [1.0] * 11), (204, [1.0, 2.0]), (205, [float("inf")] * 12), (206, [])]
    got = {r[0]: (r[1], r[2]) for r in similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    reach = np.linalg.matrix_power(linked.astype(float), 1) > 0
    for _ in range(8):
        reach = (reach.astype(float) @ reach.astype(float)) > 0
    assert {i: got[i] for i in range(150)} == {i: (int(linked[i].sum()) - 1, int(np.flatnonzero(reach[i])[0])) for i in range(150)}
    assert all(got[i] == (0, i) for i in range(200, 207))
