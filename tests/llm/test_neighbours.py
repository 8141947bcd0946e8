"""Recall against brute force, and exact ranks and scores for what is found."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import riskledger.llm.neighbours as neighbours
from riskledger.llm.neighbours import nearest_neighbours

TABLE = "vec_id long, embedding array<float>, query_id int"


def brute_force(vectors, queries, k):
    ids = sorted(vectors)
    x = np.array([vectors[i] for i in ids], np.float32).astype(float)
    out = {}
    for q in queries:
        s = x @ np.array(vectors[q], np.float32).astype(float)
        order = [i for i in np.lexsort((ids, -s)) if ids[i] != q][:k]
        out[q] = [(ids[i], s[i]) for i in order]
    return out


def test_recall_and_order(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS_PER_PART", 300)
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 200)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    x[100:700] = x[100]  # a vector that a fifth of all rows have
    vectors = {i: v.tolist() for i, v in enumerate(x)}
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], TABLE)
    rows = nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    want = brute_force(vectors, range(0, 3000, 10), 20)
    got: dict[int, list] = {q: [] for q in want}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        got[r["query_id"]].append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    assert all(len(g) == 20 for g in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits / (20 * len(want)) > 0.93
    same = [i for i, _ in got[200] if 100 <= i < 700]  # equal vectors come in the order of their ids
    assert same == list(range(100, 100 + len(same))) and len(same) > 5


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 5.0], None), (3, None, 1), (4, [], 1),
            (5, [0.0, 0.0], 1), (6, [float("nan"), 1.0], 1), (7, [float("inf"), 1.0], 1), (8, [None, 1.0], 1),
            (9, [1.0, 1.0, 1.0], 1), (None, [9.0, 9.0], 1), (10, [-1.0, 0.0], 1)]
    table = spark.createDataFrame(rows, TABLE)
    got = [tuple(r) for r in nearest_neighbours(table, F.col("vec_id") % 2 == 0).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 0.5), (0, 3, 10, -1.0), (2, 1, 0, 0.5), (2, 2, 1, 0.5), (2, 3, 10, -0.5),
                   (10, 1, 2, -0.5), (10, 2, 0, -1.0), (10, 3, 1, -1.0)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
