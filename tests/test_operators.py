"""Operators: ordered prefix scans against brute force, skew spreading, plan shapes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskledger.operators.ordering import prefix_sums, with_positions
from riskledger.plans import cards, training


def _brute(rows, inclusive, how):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        acc = 0 if how == "sum" else None
        for r in rs:
            if inclusive:
                acc = (acc + r[3]) if how == "sum" else (r[3] if acc is None else max(acc, r[3]))
                out[r[2]] = acc
            else:
                out[r[2]] = acc
                acc = (acc + r[3]) if how == "sum" else (r[3] if acc is None else max(acc, r[3]))
    return out


@pytest.mark.parametrize("how,inclusive,parts", [("sum", False, 3), ("sum", True, 7), ("max", False, 5)])
def test_prefix_matches_brute_force_with_hot_key(spark, how, inclusive, parts):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # one key holds about a third of the rows
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(40)}"
        rows.append((key, rng.randrange(50), i, rng.randrange(-5, 20)))
    df = spark.createDataFrame(rows, "k string, t int, id int, v long").repartition(parts)
    out = prefix_sums(df, ["k"], [F.col("t"), F.col("id")], {"acc": F.col("v")}, inclusive=inclusive,
                      num_partitions=6, how=how)
    got = {r["id"]: r["acc"] for r in out.collect()}
    assert got == _brute(rows, inclusive, how)


def test_hot_key_spreads_over_partitions(spark):
    rows = [("hot", i, i, 1) for i in range(2000)] + [(f"k{i}", i, 10_000 + i, 1) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, t int, id int, v long")
    ranged = df.repartitionByRange(8, "k", "t", "id").withColumn("pid", F.spark_partition_id())
    spans = ranged.where(F.col("k") == "hot").select("pid").distinct().count()
    assert spans >= 4
    out = prefix_sums(df, ["k"], ["t", "id"], {"n": F.col("v")}, num_partitions=8)
    hot = sorted(r["n"] for r in out.where(F.col("k") == "hot").collect())
    assert hot == list(range(2000))


def test_positions_consecutive_and_layout_free(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("x"), F.col("id"))
    a = {r["id"]: r["position"] for r in with_positions(df.repartition(3), ["x", "id"]).collect()}
    b = {r["id"]: r["position"] for r in with_positions(df.repartition(11), ["x", "id"]).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 5001))


def test_pr_curve_window_is_per_range_partition(spark, sf_mid):
    """Windows over the curve points run per range partition; only bounded tables meet in one task."""
    plan = training.pr_curve(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    curve_windows = [line for line in plan.splitlines() if "Window [" in line and "threshold" in line]
    assert curve_windows
    assert all("windowspecdefinition(_rl_pid" in line for line in curve_windows)


def test_tolerance_join_is_an_equi_join(spark, sf_mid):
    plan = cards.tolerance_match(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_attributions_are_shapley_values_and_take_large_trees():
    """Against the definition, over all sets of features; and on a tree as deep as forests of many rows have them."""
    from itertools import combinations
    from math import factorial
    from time import process_time

    import numpy as np

    from riskledger.operators import attribution as AT

    rng = np.random.default_rng(3)

    def grow(depth: int, features: int, rows: int) -> AT.Tree:
        x, nodes = rng.random((rows, features)), []

        def node(at: np.ndarray, left: int) -> int:
            i = len(nodes)
            nodes.append([-1, -1, -1, 0.0, rng.random(), float(len(at))])
            f = int(rng.integers(features))
            goes = x[at, f] <= x[rng.choice(at), f]
            if left and 0 < goes.sum() < len(at):
                nodes[i][2:4] = f, x[at[goes], f].max()
                nodes[i][0], nodes[i][1] = node(at[goes], left - 1), node(at[~goes], left - 1)
            return i

        node(np.arange(rows), depth)
        return AT.Tree(*[np.array(c) for c in zip(*nodes)])

    def expected(tree: AT.Tree, row: np.ndarray, known: tuple, i: int = 0) -> float:
        if tree.left[i] < 0:
            return tree.value[i]
        sides = tree.left[i], tree.right[i]
        if tree.feature[i] in known:
            return expected(tree, row, known, sides[int(row[tree.feature[i]] > tree.threshold[i])])
        return sum(tree.cover[s] / tree.cover[i] * expected(tree, row, known, s) for s in sides)

    tree, x = grow(7, 4, 60), rng.random((5, 4))
    for row, found in zip(x, AT.tree_shap(tree, x, 4)):
        for f in range(4):
            others = [g for g in range(4) if g != f]
            want = sum(factorial(n) * factorial(3 - n) / factorial(4) * (expected(tree, row, (*s, f)) - expected(tree, row, s))
                       for n in range(4) for s in combinations(others, n))
            assert abs(found[f] - want) < 1e-12
    large, x = grow(30, 32, 20_000), rng.random((64, 32))
    start = process_time()
    phi = AT.tree_shap(large, x, 32)
    assert process_time() - start < 20
    assert np.allclose(phi.sum(1), AT.forest_value(large, x) - AT.expected_value(large), atol=1e-12)


def test_rows_are_hashed_once_for_the_isolation_trees(spark):
    from riskledger.operators.iforest import sample_trees

    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = spark.createDataFrame(spark.sparkContext.range(0, 3_000, numSlices=3).map(lambda i: counted((i, i / 2))), "line_no long, x double")
    sampled = sample_trees(rows, "line_no", 5, 100, seed=1, n=3_000)
    assert {r["tree"]: r["count"] for r in sampled.groupBy("tree").count().collect()} == dict.fromkeys(range(5), 100)
    assert read.value == 3_000
