"""Seeded samples without replacement, exact in size, independent of layout.

Every row gets the priority ``xxhash64(seed, key)``; the sample is the n
rows of smallest (priority, key). A histogram of the top 16 priority bits (at
most 65,536 rows) tells in which bucket the n-th row lies: rows of lower buckets
are in the sample, and only the rows of that bucket are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16


def priority(seed: int, key: Column | str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(seed), k)


def seeded_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows, chosen uniformly by the seeded hash of ``key``."""
    if n <= 0:
        return df.limit(0)
    staged = df.withColumn("_rl_prio", priority(seed, key))
    bucket = F.shiftright("_rl_prio", 64 - BUCKET_BITS)
    left = n
    for r in sorted(staged.groupBy(bucket.alias("bucket")).count().collect()):
        if r["count"] >= left:
            edge = staged.where(bucket == r["bucket"]).orderBy("_rl_prio", key).limit(left)
            return staged.where(bucket < r["bucket"]).unionByName(edge).drop("_rl_prio")
        left -= r["count"]
    return df
