"""Centroid clustering against a direct calculation on small tables."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from riskledger.llm import centroids as C

EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def plain_clusters(rows, clusters, rounds):
    vectors = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows]
    centers = [v for _, v in sorted(vectors, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centers))

    for _ in range(rounds):
        members = {}
        for _, v in vectors:
            members.setdefault(place(v)[1], []).append(v)
        for k, group in members.items():
            centers[k] = [sum(x) // len(group) for x in zip(*group)]
    return {i: place(v)[::-1] for i, v in vectors}, centers


def odd_and_plain_rows(n, seed=3):
    rng = random.Random(seed)
    good = [(i, [rng.gauss(i % 4 / 8, 0.1) for _ in range(64)]) for i in range(n)]
    good[1] = (1, list(good[0][1]))
    odd = [(1000, None), (1001, []), (1002, [0.1] * 63), (1003, [0.1] * 63 + [None]),
           (1004, [float("nan")] + [0.1] * 63), (1005, [float("-inf")] + [0.1] * 63)]
    return good, odd


def test_planes_hold_the_numbers_and_give_exact_dot_products():
    rng = np.random.default_rng(1)
    for size in (1, 5, 300, C.LARGEST):
        x, y = (rng.integers(-size, size, (n, 64), endpoint=True) for n in (33, 7))
        planes = C.planes_for(-size, size)
        assert (C.unpack(C.pack(x, planes)) == x).all()
        assert (C.dot_products(C.pack(x, planes), C.pack(y, planes)) == y @ x.T).all()
    assert [C.planes_for(*r) for r in ((0, 0), (-1, 0), (0, 1), (-2, 1), (-256, 255))] == [1, 1, 2, 2, 9]


def test_clusters_equal_a_direct_calculation(spark, tmp_path):
    good, odd = odd_and_plain_rows(150)
    spark.createDataFrame([(i, v, 0) for i, v in good + odd], EMBEDDINGS).repartition(5) \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    want, centers = plain_clusters(good, 40, 5)
    rows = C.embedding_clusters(spark, str(tmp_path)).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in rows} == want
    assert len(rows) == len(good)
    for r in rows:
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centers[r["cluster"]])).encode()).hexdigest()
        assert r["cluster_inertia"] == sum(d for k, d in want.values() if k == r["cluster"])
        assert r["inertia"] == sum(d for _, d in want.values())


@pytest.mark.parametrize("rows", [[], [(7, [1e30, -1e30] * 32), (None, [0.0] * 64), (7, [1e30, -1e30] * 32)]])
def test_no_usable_vector_and_huge_components(spark, tmp_path, rows):
    spark.createDataFrame([(i, v, 0) for i, v in rows], EMBEDDINGS).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = C.embedding_clusters(spark, str(tmp_path)).collect()
    assert sorted((r["vec_id"] or 0, r["distance"]) for r in found) == sorted((i or 0, 0) for i, _ in rows)
