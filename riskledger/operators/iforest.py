"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

* Sampling: tree t takes the ``psi = min(256, n)`` rows of smallest
  ``xxhash64(seed, t, key)``. A threshold on the hash keeps ~3 psi
  candidates per tree in one map-side pass; the exact psi smallest are
  then ranked per tree (groups of bounded size). Trees short of psi
  candidates make the threshold widen.
* Growing: ``groupBy(tree).applyInPandas`` grows each tree from its psi
  rows with a per-tree seeded generator; the node table (at most
  100 x 2^(depth+1) rows) is the model.
* Scoring: the node arrays are broadcast and a vectorised pandas UDF walks
  all trees level by level for a batch of rows.
* Decision: score s = 2^(-E[h(x)] / c(psi)); the offset is the
  (1 - contamination) quantile of the training scores, and
  ``anomaly_score = s - offset`` (positive means outlier).
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riskledger.session import ship_package

NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, size long, depth int")
EULER = 0.5772156649015329


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    return out


@dataclass
class IsolationForestModel:
    nodes: pd.DataFrame
    psi: int
    offset: float
    n_features: int

    def arrays(self):
        trees = int(self.nodes["tree"].max()) + 1
        width = int(self.nodes["node"].max()) + 1
        feat = np.full((trees, width), -1, dtype=np.int64)
        thr = np.zeros((trees, width))
        left = np.zeros((trees, width), dtype=np.int64)
        right = np.zeros((trees, width), dtype=np.int64)
        leaf_len = np.zeros((trees, width))
        t = self.nodes["tree"].to_numpy()
        n = self.nodes["node"].to_numpy()
        feat[t, n] = self.nodes["feature"].to_numpy()
        thr[t, n] = self.nodes["threshold"].to_numpy()
        left[t, n] = self.nodes["left"].to_numpy()
        right[t, n] = self.nodes["right"].to_numpy()
        leaf_len[t, n] = self.nodes["depth"].to_numpy() + average_path_length(self.nodes["size"].to_numpy())
        return feat, thr, left, right, leaf_len


def save(model: IsolationForestModel, path: str, spark: SparkSession) -> None:
    meta = {"psi": model.psi, "offset": model.offset, "n_features": model.n_features}
    spark.createDataFrame(model.nodes, NODE_SCHEMA).write.mode("overwrite").parquet(f"{path}/nodes")
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")


def load(path: str, spark: SparkSession) -> IsolationForestModel:
    """The saved model; a missing part is an error."""
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    return IsolationForestModel(spark.read.parquet(f"{path}/nodes").toPandas(), **meta)


def _grow(seed: int, max_depth: int, features: list[str]):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values("key")
        x = pdf[features].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        rows = []

        def build(idx: np.ndarray, depth: int) -> int:
            node = len(rows)
            rows.append(None)
            sub = x[idx]
            if depth >= max_depth or len(idx) <= 1:
                rows[node] = (tree, node, -1, 0.0, -1, -1, len(idx), depth)
                return node
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            for f in rng.permutation(len(features)):
                if hi[f] > lo[f]:
                    split = rng.uniform(lo[f], hi[f])
                    go_left = sub[:, f] < split
                    li = build(idx[go_left], depth + 1)
                    ri = build(idx[~go_left], depth + 1)
                    rows[node] = (tree, node, int(f), float(split), li, ri, len(idx), depth)
                    return node
            rows[node] = (tree, node, -1, 0.0, -1, -1, len(idx), depth)
            return node

        build(np.arange(len(x)), 0)
        return pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "left", "right", "size", "depth"])

    return grow


def sample_trees(df: DataFrame, key: str, n_trees: int, psi: int, seed: int, n: int | None = None) -> DataFrame:
    """Rows (tree, key, features...) with exactly psi rows per tree, chosen by seeded hash."""
    n = df.count() if n is None else n
    frac = min(1.0, 3.0 * psi / max(n, 1) + 64.0 / max(n, 1))
    while True:
        cut = 2 ** 63 - 1 if frac >= 1.0 else int(-(2 ** 63) + frac * 2 ** 64)
        pairs = F.transform(F.sequence(F.lit(0), F.lit(n_trees - 1)),
                            lambda t: F.struct(t.alias("tree"), F.xxhash64(F.lit(seed), t, F.col(key)).alias("h")))
        cand = df.withColumn("_rl_t", F.explode(F.filter(pairs, lambda p: p["h"] <= F.lit(cut)))) \
            .select("*", F.col("_rl_t.tree").alias("tree"), F.col("_rl_t.h").alias("_rl_h")).drop("_rl_t")
        cand = cand.checkpoint(eager=True)  # a few rows a tree, so that all rows are hashed for all trees only once
        short = cand.groupBy("tree").count().where(F.col("count") >= psi).count()
        if frac >= 1.0 or short == n_trees:
            break
        frac = min(1.0, frac * 4)
    w = Window.partitionBy("tree").orderBy("_rl_h", key)
    return cand.withColumn("_rl_r", F.row_number().over(w)).where(F.col("_rl_r") <= psi).drop("_rl_r", "_rl_h")


def fit(train: DataFrame, features: list[str], key: str, n_trees: int = 100, max_samples: int = 256,
        contamination: float = 0.002, seed: int = 42) -> IsolationForestModel:
    ship_package(train.sparkSession)
    n = train.count()
    psi = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    sampled = sample_trees(train.select(key, *features), key, n_trees, psi, seed, n)
    nodes = (sampled.select("tree", F.col(key).alias("key"), *features)
             .groupBy("tree").applyInPandas(_grow(seed, max_depth, features), NODE_SCHEMA)).toPandas()
    model = IsolationForestModel(nodes, psi, 0.0, len(features))
    scored = score(train, model, features, "_rl_s")
    q = scored.agg(F.percentile_approx("_rl_s", 1.0 - contamination, 1_000_000).alias("q")).collect()[0]["q"]
    model.offset = float(q)
    return model


def score(df: DataFrame, model: IsolationForestModel, features: list[str], out_col: str = "if_score") -> DataFrame:
    """Append the normalised isolation score s in (0, 1] (higher is more anomalous)."""
    spark = df.sparkSession
    ship_package(spark)
    feat, thr, left, right, leaf_len = model.arrays()
    bc = spark.sparkContext.broadcast((feat, thr, left, right, leaf_len, float(average_path_length(model.psi))))

    @pandas_udf("double")
    def iso_score(*cols: pd.Series) -> pd.Series:
        f_, t_, l_, r_, ll_, c = bc.value
        x = np.column_stack([col.to_numpy(dtype=float) for col in cols])
        m = x.shape[0]
        total = np.zeros(m)
        rows = np.arange(m)
        for t in range(f_.shape[0]):
            node = np.zeros(m, dtype=np.int64)
            while True:
                fe = f_[t, node]
                inner = fe >= 0
                if not inner.any():
                    break
                val = x[rows, np.where(inner, fe, 0)]
                go_left = val < t_[t, node]
                nxt = np.where(go_left, l_[t, node], r_[t, node])
                node = np.where(inner, nxt, node)
            total += ll_[t, node]
        mean = total / f_.shape[0]
        return pd.Series(np.power(2.0, -mean / c) if c > 0 else np.ones(m))

    return df.withColumn(out_col, iso_score(*[F.col(f) for f in features]))


def anomaly_scores(df: DataFrame, model: IsolationForestModel, features: list[str],
                   out_col: str = "anomaly_score") -> DataFrame:
    """anomaly_score = s - offset; above 0 is an outlier."""
    return score(df, model, features, "_rl_s").withColumn(out_col, F.col("_rl_s") - F.lit(model.offset)).drop("_rl_s")
