"""Exact stratified train/test split without sorting the data.

Each row's priority is ``xxhash64(seed, key)``. Per class the test rows are
the ``k_c`` rows of smallest (priority, key). ``k_c`` comes from the class
counts: the total test size is ``ceil(share * n)`` and each class gets the
floor of its share plus, by largest remainder, at most one more row, so
``|k_c - share * n_c| < 1``.

The cut is found from a histogram of the top 16 priority bits per class
(at most classes x 65536 rows, a bounded table): rows below the cut bucket
are test, rows above are train, and only the rows of the cut bucket are
ranked, to find the last test row that all others are compared with. No global sort, no per-class window over the whole class.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def class_test_counts(counts: dict[int, int], share: float) -> dict[int, int]:
    """Largest-remainder allocation of ceil(share * n) test rows over the classes."""
    n = sum(counts.values())
    total = math.ceil(share * n - 1e-9)
    base = {c: math.floor(share * k + 1e-9) for c, k in counts.items()}
    rest = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(share * counts[c] - base[c]), c))
    for c in order[:rest]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Append ``split`` = 'train' / 'test'; exact sizes, reproducible on any layout."""
    prio = F.xxhash64(F.lit(seed), F.col(key))
    bucket = F.shiftrightunsigned(prio, 64 - BUCKET_BITS)
    # ``key`` is unique, so (priority, key) orders the rows of a class without ties
    staged = df.withColumn("_rl_prio", prio).withColumn("_rl_bucket", bucket)
    hist = staged.groupBy(label, "_rl_bucket").agg(F.count(F.lit(1)).alias("n")).collect()
    per_class: dict[int, dict[int, int]] = {}
    for r in hist:
        per_class.setdefault(r[label], {})[r["_rl_bucket"]] = r["n"]
    counts = {c: sum(b.values()) for c, b in per_class.items()}
    want = class_test_counts(counts, test_share)
    cuts = {}
    for c, buckets in per_class.items():
        need, before = want[c], 0
        cut, take = -1, 0
        for b in sorted(buckets):
            if need == 0:
                break
            if before + buckets[b] >= need:
                cut, take = b, need - before
                break
            before += buckets[b]
        cuts[c] = (cut, take)
    if not cuts:
        return df.withColumn(split_col, F.lit("train"))
    at_cut = F.lit(False)
    for c, (cut, _) in cuts.items():
        at_cut = at_cut | ((F.col(label) == c) & (F.col("_rl_bucket") == cut))
    w = Window.partitionBy(label).orderBy("_rl_prio", key)
    last = F.lit(False)
    for c, (_, take) in cuts.items():
        last = last | ((F.col(label) == c) & (F.col("_rl_place") == take))
    # the last test row of each class
    ends = staged.where(at_cut).select(label, key, "_rl_prio").withColumn("_rl_place", F.row_number().over(w)).where(last).collect()
    is_test = F.lit(False)
    for r in ends:
        cut, place = cuts[r[label]][0], F.struct(F.col("_rl_prio"), F.col(key))
        end = F.struct(F.lit(r["_rl_prio"]).cast("long").alias("_rl_prio"),
                       F.lit(r[key]).cast(df.schema[key].dataType).alias(key))
        is_test = is_test | ((F.col(label) == r[label])
                             & ((F.col("_rl_bucket") < cut) | ((F.col("_rl_bucket") == cut) & (place <= end))))
    out = staged.withColumn(split_col, F.when(is_test, F.lit("test")).otherwise(F.lit("train")))
    return out.drop("_rl_prio", "_rl_bucket")
