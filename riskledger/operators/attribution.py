"""Exact tree attributions (path-dependent Shapley values) for a Spark random forest.

For one row, a leaf's share in the forest value is a game among the features on
the leaf's path: each multiplies it by 1 or 0 where the row's value is known
(does the row follow the branch) and else by the branch's share of the cover.
A Shapley value averages over all orders of the players, which equals an
integral over t from 0 to 1 in which every other feature is known with
probability t. What is integrated is a polynomial, so Gauss-Legendre points give
the value exactly, as Lundberg, Erion and Lee (2018) define it. The products
belong to nodes and not to pairs of features, so the work grows with rows times
nodes, and each task takes all nodes of one depth and a batch of rows at a time.

Node covers are the weighted training counts held in the forest's node
statistics; the forest value is the mean over trees of the leaf class-1
share, as Spark's probability is. Per row the attributions sum to the
forest score minus its expected score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.session import ship_package


@dataclass
class Tree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray


def forest_trees(spark: SparkSession, saved_forest: str) -> list[Tree]:
    """Node arrays of every tree, read from a saved Spark forest (bounded by the model size)."""
    stats, split = F.col("nodeData.impurityStats"), F.col("nodeData.split")
    nodes = spark.read.parquet(f"{saved_forest}/data").select(
        "treeID", "nodeData.id", F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        split["featureIndex"].alias("feature"), F.get(split["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"),
        F.coalesce(F.get(stats, F.lit(1)), F.lit(0.0)).alias("ones"),
        F.aggregate(stats, F.lit(0.0), lambda total, x: total + x).alias("cover")).toPandas()
    trees = []
    for _, g in nodes.groupby("treeID", sort=True):
        n, at = int(g["id"].max()) + 1, g["id"].to_numpy()
        inner = g["left"].to_numpy() >= 0

        def column(values: np.ndarray, rest: float) -> np.ndarray:
            out = np.full(n, rest)
            out[at] = np.where(inner, values, rest)
            return out

        cover, value = np.zeros(n), np.zeros(n)
        cover[at] = g["cover"]
        value[at] = g["ones"] / g["cover"].where(g["cover"] > 0, 1.0)
        trees.append(Tree(column(g["left"], -1), column(g["right"], -1), column(g["feature"], -1),
                          column(g["threshold"], 0.0), value, cover))
    return trees


#: Numbers that one array of a task holds at most, apart from those of a single row.
BATCH = 1 << 21


def _levels(tree: Tree, n_features: int) -> tuple[list[tuple[np.ndarray, ...]], int]:
    """The nodes below the root by depth, and the most features on any path.

    A level has nodes, their parents, whether they are left children, the split
    feature, the last node above that came from a split by the same feature (0,
    the root, if none) and the share of the cover over all splits by it.
    """
    levels, share, most = [], np.ones(len(tree.left)), 0
    parents, last = np.zeros(1, np.int64), np.zeros((1, n_features), np.int64)
    while True:
        inner = tree.left[parents] >= 0
        parents, last = parents[inner], last[inner]
        if not len(parents):
            return levels, most
        nodes = np.r_[tree.left[parents], tree.right[parents]]
        is_left = np.arange(len(nodes)) < len(parents)
        parents, last = np.r_[parents, parents], np.r_[last, last]
        feature, at = tree.feature[parents], np.arange(len(nodes))
        above = last[at, feature]
        share[nodes] = share[above] * tree.cover[nodes] / tree.cover[parents]
        last[at, feature] = nodes
        most = max(most, int((last > 0).sum(1).max()))
        levels.append((nodes, parents, is_left, feature, above, share[nodes]))
        parents = nodes


def tree_shap(tree: Tree, x: np.ndarray, n_features: int) -> np.ndarray:
    """Attributions (rows x features) of one tree's value for a batch of rows."""
    phi = np.zeros((n_features, len(x)))
    levels, most = _levels(tree, n_features)
    if not levels:
        return phi.T
    # n points are exact up to degree 2n - 1; one feature less than on the path gives the degree
    points, weights = np.polynomial.legendre.leggauss((most + 1) // 2)
    points, weights = (points + 1) / 2, weights / 2
    size = len(tree.left)
    step = max(1, BATCH // (size * len(points)))
    for i in range(0, len(x), step):
        part = x[i:i + step]
        follows = np.ones((size, len(part)))
        factor = np.ones((size, len(part), len(points)))
        below = np.ones_like(factor)
        for nodes, parents, is_left, feature, above, share in levels:
            goes = (part[:, feature] <= tree.threshold[parents]).T == is_left[:, None]
            follows[nodes] = follows[above] * goes
            factor[nodes] = np.maximum(points * follows[nodes][..., None] + (1 - points) * share[:, None, None], 1e-300)
            below[nodes] = below[parents] * factor[nodes] / factor[above]
        leaves = tree.left < 0
        # from here on the sum over the leaves below a node, each with its value
        below *= np.where(leaves, tree.value, 0.0)[:, None, None]
        shares = np.ones(size)
        for nodes, *_, share in levels:
            shares[nodes] = share
        gain = follows - shares[:, None]
        for nodes, parents, _, feature, above, _ in reversed(levels):
            half = len(nodes) // 2
            # a later split by the same feature replaces what the earlier one says of the leaves below
            parts = gain[nodes][..., None] / factor[nodes] - gain[above][..., None] / factor[above]
            np.add.at(phi[:, i:i + step], feature, (below[nodes] * parts) @ weights)
            below[parents[:half]] = below[nodes[:half]] + below[nodes[half:]]
    return phi.T


def expected_value(tree: Tree) -> float:
    leaves = tree.left < 0
    return float((tree.cover[leaves] * tree.value[leaves]).sum() / tree.cover[0])


def forest_value(tree: Tree, x: np.ndarray) -> np.ndarray:
    node = np.zeros(x.shape[0], dtype=np.int64)
    rows = np.arange(x.shape[0])
    while True:
        inner = tree.left[node] >= 0
        if not inner.any():
            return tree.value[node]
        f = np.where(inner, tree.feature[node], 0)
        go_left = x[rows, f] <= tree.threshold[node]
        nxt = np.where(go_left, tree.left[node], tree.right[node])
        node = np.where(inner, nxt, node)


def attributions(df: DataFrame, trees: list[Tree], features: list[str], key: str) -> DataFrame:
    """Per row: key, model value, expected value and one attribution column per feature.

    Runs in ``mapInPandas``: the trees are broadcast, rows stay where they are.
    """
    spark = df.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(trees)
    nf = len(features)
    schema = f"{key} long, value double, expected double, " + ", ".join(f"phi_{i} double" for i in range(nf))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ts = bc.value
        base = float(np.mean([expected_value(t) for t in ts]))
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[features].to_numpy(dtype=float)
            phi = np.zeros((x.shape[0], nf))
            val = np.zeros(x.shape[0])
            for t in ts:
                phi += tree_shap(t, x, nf)
                val += forest_value(t, x)
            phi /= len(ts)
            val /= len(ts)
            out = pd.DataFrame({key: pdf[key].astype("int64").to_numpy(), "value": val,
                                "expected": np.full(x.shape[0], base)})
            for i in range(nf):
                out[f"phi_{i}"] = phi[:, i]
            yield out

    return df.select(key, *features).mapInPandas(run, schema)


def mean_abs_attribution(attr: DataFrame, features: list[str]) -> DataFrame:
    """Mean absolute attribution per feature (one aggregate over all rows)."""
    row = attr.agg(*[F.avg(F.abs(f"phi_{i}")).alias(f) for i, f in enumerate(features)])
    stacked = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"),
                                           F.col(f).alias("mean_abs_attribution"))
                                  for i, f in enumerate(features)]))
    return row.select(stacked.alias("r")).select("r.*")
