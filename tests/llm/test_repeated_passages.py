"""Removal of repeated passages against a byte-by-byte search."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starling.llm import repeated_passages
from starling.llm.repeated_passages import without_repeats


def brute(rows):
    """What remains of ``rows``, taken in the given order."""
    seen, out = set(), []
    for key, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        out.append((key, bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans))
    return sorted(out, key=str)


@pytest.mark.parametrize("crowd", [10_000, 3], ids=["whole", "split"])
def test_matches_brute_force(spark, monkeypatch, crowd):
    """Made-up texts with shared passages, repeats within a text, runs of one letter, and null and repeated keys.

    Passages of more than ``crowd`` rows are split over tasks.
    """
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passage, long = noise(180), noise(900)
    rows = [(i, noise(rng.randrange(300)) + passage[i : i + 90 + 2 * i] + noise(50)) for i in range(40)]
    rows += [(50, long), (51, long), (52, long[200:] + long[:300]), (53, "x" * 450), (54, "x" * 99), (55, "x" * 100)]
    rows += [(60, None), (61, ""), (62, passage + noise(3) + passage), (63, noise(99))]
    rows += [(70, noise(400))] * 3 + [(71, "short")] * 2 + [(72, noise(300)), (72, noise(250) + passage), (60, None)]
    rows += [(None, noise(300)), (None, noise(350) + long[100:400]), (None, None)] + [(None, noise(200))] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs").repartition(4)
    ordered = docs.orderBy(F.asc_nulls_first("doc_id"), F.xxhash64("text")).select("doc_id", "text").collect()
    got = [(r[0], bytes(r[1]), *r[2:]) for r in without_repeats(docs).collect()]
    assert sorted(got, key=str) == brute(ordered)
    assert without_repeats(docs.where("false")).count() == 0
