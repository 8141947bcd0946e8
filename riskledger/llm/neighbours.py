"""Approximate nearest neighbours by learned partitions.

On a bounded sample of the vectors, the graph of nearest neighbours is cut into
balanced parts with few neighbours apart. A small classifier learns to tell from
a vector alone in which parts its neighbours lie. It files every vector under
its most probable part and sends every query to the few most probable ones,
where the exact inner products decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskledger.llm.common import keep, read_table, ship_package

NEIGHBOURS = 20
SAMPLE_VECTORS = 8192
VECTORS_PER_PART = 4096
MAX_PARTS = 256
BLOCK_VECTORS = 4096
TARGET_RECALL = 0.97


def _graph(x: np.ndarray, k: int) -> np.ndarray:
    """The k nearest neighbours, by inner product, of every row."""
    out = []
    for i in range(0, len(x), 128):  # few rows at a time: each takes three numbers for every vector
        scores = x[i:i + 128] @ x.T
        scores[np.arange(len(scores)), np.arange(i, i + len(scores))] = -np.inf
        out.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def _balanced(votes: np.ndarray, room: int) -> np.ndarray:
    """Every row to the part it wants most that has room left, the most decided rows first."""
    wanted = np.argsort(-votes, axis=1, kind="stable")
    top = np.partition(votes, -2, axis=1)[:, -2:]
    left, parts = np.full(votes.shape[1], room), np.empty(len(votes), int)
    for i in np.argsort(top[:, 0] - top[:, 1], kind="stable"):
        parts[i] = next(p for p in wanted[i] if left[p])
        left[parts[i]] -= 1
    return parts


def partition_graph(x: np.ndarray, near: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Balanced parts of the neighbour graph: rows move to where most of their neighbours are."""
    rng = np.random.default_rng(0)
    room = math.ceil(1.05 * len(x) / count)
    parts = _balanced(x @ x[rng.choice(len(x), count, replace=False)].T, room)
    for _ in range(rounds):
        votes = np.zeros((len(x), count))
        for column in near.T:
            votes[np.arange(len(x)), parts[column]] += 1
            np.add.at(votes, (column, parts), 1)
        centres = np.stack([x[parts == p].mean(0) if (parts == p).any() else np.zeros(x.shape[1])
                            for p in range(count)])
        parts = _balanced(votes + x @ centres.T, room)
    return parts


@dataclass
class Router:
    """Softmax classifier from a vector to the parts where its neighbours are, and the number of parts to search."""

    scale: float
    weights: np.ndarray
    probes: int = 1

    def ranked(self, vectors: pd.Series, count: int) -> np.ndarray:
        x = np.stack(vectors.to_numpy()).astype(float) * self.scale
        scores = np.c_[x, np.ones(len(x))] @ self.weights
        return np.argsort(-scores, axis=1, kind="stable")[:, :count]

    def part(self, vector: Column) -> Column:
        @F.pandas_udf("int")
        def own_part(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for v in batches:
                yield pd.Series(self.ranked(v, 1)[:, 0] if len(v) else [], dtype="int32")

        return own_part(vector)

    def parts(self, vector: Column) -> Column:
        @F.pandas_udf("array<int>")
        def probable_parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for v in batches:
                yield pd.Series(list(self.ranked(v, self.probes).astype("int32")) if len(v) else [], dtype=object)

        return probable_parts(vector)


def fit_router(sample: np.ndarray, count: int, k: int = NEIGHBOURS, target: float = TARGET_RECALL,
               steps: int = 300) -> Router:
    """Cut the sample's neighbour graph into ``count`` parts and learn to route to them.

    ``probes`` becomes the smallest number of parts that hold ``target`` of
    the neighbours in the sample.
    """
    scale = 1 / max(float(np.sqrt((sample ** 2).sum(1).mean())), 1e-300)
    x = sample * scale
    if count < 2 or len(x) <= k + 1:
        return Router(scale, np.zeros((x.shape[1] + 1, 1)))
    near = _graph(x, k)
    parts = partition_graph(x, near, count)
    wanted = np.zeros((len(x), count))
    for column in np.c_[near, np.arange(len(x))].T:
        wanted[np.arange(len(x)), parts[column]] += 1 / (k + 1)
    a, w = np.c_[x, np.ones(len(x))], np.zeros((x.shape[1] + 1, count))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):  # Adam on the cross-entropy
        z = a @ w
        p = np.exp(z - z.max(1, keepdims=True))
        gradient = a.T @ (p / p.sum(1, keepdims=True) - wanted) / len(x)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        w -= 0.1 * first / (1 - 0.9 ** t) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-9)
    order = np.argsort(-(a @ w), axis=1, kind="stable")
    place = np.empty_like(order)
    place[np.arange(len(x))[:, None], order] = np.arange(count)
    filed = order[:, 0]
    found = np.bincount(place[np.arange(len(x))[:, None], filed[near]].ravel(), minlength=count).cumsum() / near.size
    return Router(scale, w, int(np.searchsorted(found, target)) + 1)


def _search(k: int):
    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        """Of one block of vectors, the k that come first for every query and score at least its ``least``."""
        out = []
        if len(queries) and len(vectors):
            x, ids = np.stack(vectors["embedding"].to_numpy()).astype(float), vectors["ids"].to_numpy()
            first = np.array([i[0] for i in ids])
            for at in range(0, len(queries), 512):
                part = queries.iloc[at:at + 512]
                scores = np.stack(part["embedding"].to_numpy()).astype(float) @ x.T
                for q, least, s in zip(part["query"], part["least"], scores):
                    cut = np.partition(s, len(s) - k)[len(s) - k] if len(s) > k else -np.inf
                    best = np.flatnonzero(s >= max(cut, least))
                    for i in best[np.lexsort((first[best], -s[best]))][:k]:
                        out.append((q, ids[i], s[i]))
        return pd.DataFrame(out, columns=["query", "ids", "score"])

    return search


def _blocks(rows: DataFrame) -> Column:
    """Into how many blocks of ``BLOCK_VECTORS`` the rows of column ``part`` go; 0 for a part without any."""
    sizes = {r["part"]: math.ceil(r["count"] / BLOCK_VECTORS) for r in rows.groupBy("part").count().collect()}
    # at most MAX_PARTS entries; -1 is no part, but keeps the map from being empty
    return F.coalesce(F.create_map(*[F.lit(x) for item in {-1: 0, **sizes}.items() for x in item])[F.col("part")], F.lit(0))


def _block(row_id: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(row_id), blocks).cast("int")


def _candidates(queries: DataFrame, parts: Column, filed: DataFrame, blocks: Column, k: int) -> DataFrame:
    """The k best of every block in the given parts: query, ids, score.

    Every block of queries meets every block of vectors of its parts, so that no
    task holds more than one block of each, however many share a part.
    """
    routed = queries.withColumn("part", F.explode(parts)).where(blocks > 0)
    asking = _blocks(routed)
    routed = (routed.withColumn("asking", _block(F.col("query"), asking))
              .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))))
    offered = filed.where(asking > 0).withColumn("asking", F.explode(F.sequence(F.lit(0), asking - 1)))
    keys = ["part", "asking", "block"]
    return (routed.groupBy(*keys).cogroup(offered.groupBy(*keys))
            .applyInPandas(_search(k), "query long, ids array<long>, score double"))


def usable_vectors(table: DataFrame) -> DataFrame:
    """Distinct vec_id and embedding that can be compared.

    Left out are vectors that are null, all zero, or hold a null or non-finite
    number, and those of another length than most.
    """
    value = F.col("embedding")
    fine = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = table.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & fine
                                                     & F.exists(value, lambda x: x != 0))
    sizes = rows.groupBy(F.size(value).alias("size")).count().orderBy(F.desc("count"), "size").head(1)
    return rows.where(F.size(value) == (sizes[0]["size"] if sizes else 0)).distinct()


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest other rows found for every row where ``is_query`` holds: query_id, rank, vec_id, score.

    Nearness is the inner product in double precision, ties go to the smaller
    vec_id. The router is fitted on a hash sample of ``SAMPLE_VECTORS`` vectors at
    most, all others are filed by it. Equal vectors are filed and searched
    once: of each, only the k + 1 smallest ids can be among the k nearest.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = keep(usable_vectors(table), "vectors")
    # -0.0 and 0.0 are equal to a grouping, as they are to an inner product
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (rows.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1)
                .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    distinct = keep(distinct, "distinct-vectors")
    # picked by hash, since a sorted limit would send that many rows of every partition to the driver
    total = distinct.count()
    share = min(1.0, 0.9 * SAMPLE_VECTORS / max(total, 1)) if total > SAMPLE_VECTORS else 1.0
    chosen = F.pmod(F.xxhash64("embedding"), F.lit(1 << 40)) < int(share * (1 << 40))
    sample = distinct.where(chosen).orderBy(F.xxhash64("embedding"), F.col("ids")[0]).select("embedding").toArrow()
    empty = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], empty)
    vectors = sample["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = vectors.astype(float).reshape(sample.num_rows, -1)
    count = min(MAX_PARTS, math.ceil(total / VECTORS_PER_PART))
    router = fit_router(vectors, count, k)
    filed = keep(distinct.withColumn("part", router.part(F.col("embedding"))), "filed-vectors")
    blocks = _blocks(filed)
    filed = filed.withColumn("block", _block(F.col("ids")[0], blocks))
    asked = rows.where(is_query)
    heads = keep(asked.groupBy("embedding").agg(F.min("vec_id").alias("query"))
                 .withColumn("parts", router.parts(F.col("embedding"))), "queries")
    # what the most probable part holds sets the score that candidates from the others must reach
    lowest = F.lit(float("-inf"))
    near = keep(_candidates(heads.withColumn("least", lowest), F.slice("parts", 1, 1), filed, blocks, k + 1), "near")
    least = near.groupBy("query").agg(F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(k)).alias("least"))
    bounded = heads.join(least, "query", "left").withColumn("least", F.coalesce("least", lowest))
    found = near.unionByName(_candidates(bounded, F.slice("parts", 2, router.probes), filed, blocks, k + 1))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    first = (found.select("query", "score", F.explode("ids").alias("vec_id")).withColumn("n", F.row_number().over(best))
             .where(F.col("n") <= k + 1).groupBy("query")
             .agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found")))
    answers = keep(heads.join(first, "query").select("embedding", "found"), "answers")
    return (asked.join(answers, "embedding")
            .select(F.col("vec_id").alias("query_id"),
                    F.posexplode(F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("vec_id")), 1, k)))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector (vec_id divisible by 20)."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
