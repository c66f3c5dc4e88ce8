"""PageRank against a direct solution of the linear system."""

from __future__ import annotations

import numpy as np
import pytest

from starling.operators.influence import pagerank
from starling.plans import social
from starling.sources import tables


def solved(edges: list[tuple[int, int]]) -> dict[int, tuple[float, int]]:
    users = sorted({u for e in edges for u in e})
    at, links = {u: i for i, u in enumerate(users)}, {e for e in edges if e[0] != e[1]}
    n = len(users)
    follows = np.zeros((n, n))
    for a, b in links:
        follows[at[b], at[a]] = 1
    degree = follows.sum(axis=0)
    follows = np.where(degree > 0, follows / np.maximum(degree, 1), 1 / n)
    rank = np.linalg.solve(np.eye(n) - 0.85 * follows, np.full(n, 0.15 / n))
    return {u: (rank[i], sum(b == u for _, b in links)) for u, i in at.items()}


def check(found, edges):
    want, got = solved(edges), {r["user"]: (r["rank"], r["n_followers"]) for r in found.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[u][0] / want[u][0] - 1) < 0.001 and got[u][1] == want[u][1] for u in want)
    assert sum(r for r, _ in got.values()) == pytest.approx(1)


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2), (2, 3), (3, 1), (1, 2), (4, 4), (5, 1)],
        [(i, 0) for i in range(1, 30)] + [(0, i) for i in range(1, 15)],
        [(i, i + 1) for i in range(60)],
        [(1, 1)],
    ],
    ids=["cycle, repeats and self edges", "star whose ranks swing", "long chain", "no link at all"],
)
def test_ranks_match_the_exact_solution(spark, edges):
    check(pagerank(spark.createDataFrame(edges, "src long, dst long")), edges)


def test_follow_graph(spark, base_dir):
    edges = [tuple(r) for r in tables.follows(spark, base_dir).select("src", "dst").collect()]
    check(social.follower_pagerank(spark, base_dir).withColumnRenamed("user_id", "user"), edges)
    assert pagerank(tables.follows(spark, base_dir).limit(0)).collect() == []
