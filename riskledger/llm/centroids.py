"""Centroid clustering on bit planes of whole-number vectors.

Components are scaled and floored to whole numbers, and a vector of 64 of them
is stored as bit planes: plane p holds bit p of all components in one 64-bit
word, the highest plane being the sign. The dot product of two vectors is then a
weighted sum of the bits that their planes have in common,

    x * y = sum over p, q of weight(p) * weight(q) * popcount(x_p AND y_q),

which is exact, so distances, ties and means come out the same however the rows
are dealt. Every round reads the planes from a written table, and of each task
only its sums for the centroids leave it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.common import keep, read_table, ship_package

WIDTH = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
SEED = 2
#: Whole numbers are held to this size on either side of zero, so that squared distances fit 64 bits.
LARGEST = 1 << 27
ROWS_AT_ONCE = 2048


def planes_for(smallest: int, largest: int) -> int:
    """Planes that hold all whole numbers of a range, the sign included."""
    return max(max(largest, 0).bit_length(), max(-smallest - 1, 0).bit_length()) + 1


def plane_weights(planes: int) -> np.ndarray:
    """What a bit of each plane stands for; the highest plane counts negative."""
    out = np.left_shift(np.int64(1), np.arange(planes, dtype=np.int64))
    out[-1] = -out[-1]
    return out


def pack(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Whole numbers (rows x 64) as words (planes x rows), component 0 in the lowest bit."""
    bits = np.stack([(numbers >> p & 1).astype(np.uint8) for p in range(planes)])
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[..., 0]


def unpack(words: np.ndarray) -> np.ndarray:
    """The whole numbers (rows x 64) of words (planes x rows)."""
    bits = np.unpackbits(np.ascontiguousarray(words)[..., None].view(np.uint8), axis=2, bitorder="little")
    numbers = np.zeros(bits.shape[1:], np.int64)
    for weight, plane in zip(plane_weights(len(words)), bits):
        numbers += weight * plane
    return numbers


def dot_products(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact dot products (others x rows) of vectors given as words (planes x rows, planes x others)."""
    inner = plane_weights(len(others)).astype(float)  # counts up to 64 times these add up exactly in a double
    out = np.zeros((others.shape[1], words.shape[1]), np.int64)
    for weight, plane in zip(plane_weights(len(words)), words):
        for k in range(others.shape[1]):
            out[k] += weight * (inner @ np.bitwise_count(plane & others[:, k, None])).astype(np.int64)
    return out


def nearest(words: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's whole numbers, its nearest centroid (ties: the smaller number) and the squared distance."""
    numbers = unpack(words)
    packed = pack(centroids, planes_for(int(centroids.min()), int(centroids.max())))
    distance = (numbers ** 2).sum(1) + (centroids ** 2).sum(1)[:, None] - 2 * dot_products(words, packed)
    best = distance.argmin(0)
    return numbers, best, distance[best, np.arange(len(numbers))]


def _read_words(rows: pd.Series) -> Iterator[tuple[slice, np.ndarray]]:
    """The stored planes of a batch in blocks that fit the processor's cache."""
    for start in range(0, len(rows), ROWS_AT_ONCE):
        part = rows.iloc[start:start + ROWS_AT_ONCE]
        yield slice(start, start + len(part)), np.frombuffer(b"".join(part), "<u8").reshape(len(part), -1).T


def bit_plane_table(vectors: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """The usable vectors as a written table of ``id`` and ``words`` (planes of 8 bytes each).

    Usable are vectors of exactly 64 components, none null, NaN or infinite;
    component x becomes floor(scale * x), held to +-2^27.
    """
    ship_package(vectors.sparkSession)
    v = F.col(vector_col)
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where((F.size(v) == WIDTH) & ~odd).select(F.col(id_col).alias("id"), v.alias("v"))
    ends = usable.agg(F.min(F.array_min("v")).cast("double"), F.max(F.array_max("v")).cast("double")).first()

    def whole(x):
        return np.clip(np.floor(np.asarray(x, float) * scale), -LARGEST, LARGEST).astype(np.int64)

    planes = 1 if ends[0] is None else planes_for(int(whole(ends[0])), int(whole(ends[1])))

    @F.pandas_udf("binary")
    def words(batch: pd.Series) -> pd.Series:
        if batch.empty:
            return pd.Series([], dtype=object)
        return pd.Series([row.tobytes() for row in pack(whole(np.stack(batch)), planes).T])

    return keep(usable.select("id", words("v").alias("words")), "bit-planes")


def first_centroids(table: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose id comes first in an order drawn by hash; fewer if the table has fewer."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = table.orderBy(drawn, "words").limit(clusters).collect()
    return unpack(np.stack([np.frombuffer(r["words"], "<u8") for r in rows], axis=1)) if rows else np.empty((0, WIDTH))


def _cluster_sums(table: DataFrame, centroids: np.ndarray) -> list:
    """Number and componentwise sum of the vectors nearest to each centroid that has any."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for _, words in _read_words(batch["words"]):
                numbers, best, _ = nearest(words, centroids)
                order = best.argsort(kind="stable")
                found, starts = np.unique(best[order], return_index=True)
                total[found] += np.add.reduceat(numbers[order], starts)
                count += np.bincount(best, minlength=len(centroids))
        some = np.flatnonzero(count)
        yield pd.DataFrame({"cluster": some, "n": count[some], "total": list(total[some])})

    per_task = table.select("words").mapInPandas(sums, "cluster int, n long, total array<long>")
    # one row for each centroid
    return per_task.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(WIDTH)]).alias("total")).collect()


def fit_centroids(table: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> np.ndarray:
    """Centroids after some rounds over a table from ``bit_plane_table``.

    Each round gives every vector to its nearest centroid and moves the
    centroids to the floored mean of their vectors; one without vectors stays.
    """
    centroids = first_centroids(table, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        for r in _cluster_sums(table, centroids):
            centroids[r["cluster"]] = [t // r["n"] for t in r["total"]]
    return centroids


def assign_clusters(table: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The nearest centroid of every vector and the squared distance to it: id, cluster, distance."""
    kind = table.schema["id"].dataType.simpleString()

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, words in _read_words(batch["words"]):
                _, best, distance = nearest(words, centroids)
                yield pd.DataFrame({"id": batch["id"].iloc[rows].array, "cluster": best, "distance": distance})

    return table.mapInPandas(assign, f"id {kind}, cluster int, distance long")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every usable vector of the embeddings table, with its distance and the spread of the clusters.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all; null beyond 64 bits) and
    centroid_sha256, a digest of the centroid's components. Vectors that aren't
    usable give no row, repeated rows one each, an empty table none.
    """
    table = bit_plane_table(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    centroids = fit_centroids(table)
    placed = keep(assign_clusters(table, centroids), "clusters")
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    spread = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    # tables of one row and of one row for each centroid
    facts = (spread.join(F.broadcast(spark.createDataFrame(digests, "cluster int, centroid_sha256 string")), "cluster")
             .crossJoin(F.broadcast(spread.agg(F.try_sum("cluster_inertia").alias("inertia")))))
    return placed.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
