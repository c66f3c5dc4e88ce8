"""Decontamination against a brute-force search for every benchmark window."""

from __future__ import annotations

import re

import pytest

from starling.llm.decontamination import LOWER, UPPER, benchmark_hits, clean_documents


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(str.maketrans(UPPER, LOWER)))


def brute(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(item)
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if items_here := windows.get(tuple(w[k : k + n])):
                    hit |= set(range(k, k + n))
                    found |= {str(i) for i in items_here if i is not None}
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


@pytest.fixture
def tables():
    """Made-up items and documents: shared passages, short items, repeats, nulls and case changes."""
    passage = [f"Word{i} É{i % 7}" for i in range(20)]
    long = " ".join(passage)
    items = [(1, long), (2, " ".join(passage[3:11])), (3, "tiny Item"), (4, None), (5, "  ?! "), (6, long), (None, "no id here at all")]
    docs = [
        (1, "start " + long.upper().replace("É", "é") + " end"),
        (2, "start " + long.replace(" ", ",  ") + " end"),
        (3, " ".join(passage[:6])),
        (4, "a TINY item; tiny item item tiny item"),
        (5, None),
        (6, ""),
        (7, "word " * 3000 + " ".join(passage[4:12])),
        (8, "no id here at all"),
        (8, "another text of the same id"),
        (None, "x tiny item"),
        (9, "tiny item"),
        (9, "tiny item"),
    ]
    return docs, items


def test_matches_brute_force(spark, tables):
    docs, items = tables
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS n_words", "2 AS item")
    i = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_hits(d, i).select("doc_id", "n_words", "n_hit", "items").distinct().collect()
    assert sorted([tuple(r) for r in got], key=str) == [x for n, x in enumerate(brute(docs, items)) if x not in brute(docs, items)[:n]]


def test_clean_documents_keep_the_rest(spark, tables):
    docs, items = tables
    d = spark.createDataFrame(docs, "doc_id long, text string")
    i = spark.createDataFrame(items, "item_id long, text string")
    clean = [t for t in docs for b in brute([t], items) if not (b[2] and 20 * b[2] >= b[1])]
    kept = clean_documents(d, i)
    assert kept.columns == d.columns
    assert sorted([tuple(r) for r in kept.collect()], key=str) == sorted(clean, key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert benchmark_hits(none, items).count() == 0
    assert benchmark_hits(one, items).first()["n_hit"] == 0
