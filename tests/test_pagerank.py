"""PageRank against a dense linear solve of the same made-up graph."""

from __future__ import annotations

import random

import numpy as np

from visitlens.operators import pagerank
from visitlens.operators.pagerank import page_rank


def solved(moves):
    """The exact rank of each page."""
    edges = [m for m in moves if m[0] != m[1]]
    nodes = sorted({u for m in edges for u in m[:2]})
    idx, n = {u: i for i, u in enumerate(nodes)}, len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[v], idx[u]] += w
    out = m.sum(axis=0)
    a = np.eye(n) - 0.85 * m / np.where(out == 0, 1, out) - 0.85 * np.outer(np.ones(n), out == 0) / n
    return dict(zip(nodes, np.linalg.solve(a, np.full(n, 0.15 / n))))


def test_matches_linear_solve(spark):
    # A made-up navigation graph with a self move, a dangling page and a cycle.
    moves = [
        ("/a", "/b", 3), ("/b", "/a", 1), ("/b", "/c", 2), ("/c", "/a", 5),
        ("/a", "/d", 1), ("/c", "/c", 4), ("/e", "/a", 2), ("/b", "/d", 1),
    ]
    df = spark.createDataFrame(moves, "from_url string, to_url string, transitions long")
    got = {r.url: r.rank for r in page_rank(df, tolerance=1e-12).collect()}
    edges = [m for m in moves if m[0] != m[1]]
    nodes = sorted({u for m in edges for u in m[:2]})
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for u, v, w in edges:
        m[idx[v], idx[u]] += w
        out[idx[u]] += w
    p = m / np.where(out == 0, 1, out)
    a = np.eye(n) - 0.85 * p - 0.85 * np.outer(np.ones(n), out == 0) / n
    exact = np.linalg.solve(a, np.full(n, 0.15 / n))
    assert set(got) == set(nodes)
    for u in nodes:
        assert abs(got[u] - exact[idx[u]]) <= 1e-9 * exact[idx[u]]
    assert abs(sum(got.values()) - 1) < 1e-9


def test_many_blocks_need_few_steps(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "BLOCK_PAGES", 10)
    rng = random.Random(4)
    # Made-up moves between 60 pages, some of which lead nowhere.
    moves = [(f"/{rng.randrange(50)}", f"/{rng.randrange(60)}", rng.randint(1, 9)) for _ in range(400)]
    df = spark.createDataFrame(moves, "from_url string, to_url string, transitions long")
    got, exact = {r.url: r.rank for r in page_rank(df, max_iterations=40).collect()}, solved(moves)
    assert set(got) == set(exact)
    assert all(abs(got[u] - exact[u]) <= 1e-9 * exact[u] for u in exact)


def test_no_moves_between_pages(spark):
    df = spark.createDataFrame([("/a", "/a", 3), (None, "/a", 1)], "from_url string, to_url string, transitions long")
    assert page_rank(df).collect() == []
