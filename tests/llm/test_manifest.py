"""Manifest proofs against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm.manifest import audit_documents, missing_nodes, prove_rows, row_digest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[list[str], list[str]]]:
    out = []
    for level in levels[:-1]:
        first = place - place % 3
        out.append((level[first:place], level[place + 1 : first + 3]))
        place //= 3
    return out


def by_hand(rows: list[tuple]) -> list[tuple]:
    """``rows`` are ``(key, group, leaf, claim)``."""
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])) for g in groups}
    trees = {g: tree([r[2] for r in own[g]]) for g in groups}
    top, out = tree([trees[g][-1][0] for g in groups]), []
    for k, g in enumerate(groups):
        for place, (key, _, leaf, claim) in enumerate(own[g]):
            steps = siblings(trees[g], place) + siblings(top, k)
            for before, after in steps:
                claim = h(*before, claim, *after)
            out.append((key, leaf, trees[g][-1][0], top[-1][0], "".join("".join(b + a) for b, a in steps), claim))
    return out


@pytest.mark.parametrize(
    "sizes",
    [{"a": 1}, {"a": 3, None: 1}, {"a": 2500, "é": 4, "z": 1, None: 10}, {f"host{k}": 1 + k % 3 for k in range(40)}],
    ids=["one row", "a null group", "several blocks", "many groups"],
)
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = []
    for group, n in sizes.items():
        # Keys repeat, and the first one is null.
        rows += [(k // 2 or None, group, h(str(group), str(k)), h(str(group), str(k if k % 5 else -k))) for k in range(n)]
    rows += rows[:2]
    found = prove_rows(spark.createDataFrame(rows, "doc_id long, source string, leaf string, claim string"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, by_hand(rows)))


def test_rows_that_are_checked_together_share_their_nodes():
    # Leaves 0 to 2 of 9 derive their own parent, so only its two neighbours are fetched.
    assert [(level, places.tolist()) for level, places in missing_nodes(np.array([2, 0, 1]), 9)] == [(0, []), (1, [1, 2])]
    assert [(level, places.tolist()) for level, places in missing_nodes(np.array([3]), 4)] == [(0, []), (1, [0])]
    assert list(missing_nodes(np.array([0]), 1)) == []


def test_digest_of_a_row_tells_null_from_text(spark):
    rows = spark.createDataFrame([(1, None), (1, "-"), (1, "é"), (None, "")], "n int, text string").select(row_digest(F.col("n"), F.col("text")))
    assert [r[0] for r in rows.collect()] == [h("1:1", "-"), h("1:1", "1:-"), h("1:1", "2:é"), h("-", "0:")]


def test_only_changed_documents_fail(spark):
    rows = [(1, "a", "en", 3, "x\ny", "xy", 0), (2, "a", None, 1, "x", "x", 0), (3, None, "en", None, None, None, 0), (4, "a", "en", 0, "", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, delivered string, leaf int")
    found = {r["doc_id"]: r for r in audit_documents(docs).collect()}
    assert {k: r["verified"] for k, r in found.items()} == {1: False, 2: True, 3: True, 4: False}
    assert found[3]["leaf"] == h("1:3", "-", "2:en", "-", "-")
    assert audit_documents(docs.limit(0)).collect() == []
