"""Ordered scans without a single-partition window.

A SQL window without PARTITION BY (or one partitioned by a hot key) sends
every row of the group to one task. ``prefix_sums`` instead range-partitions
the rows on (key, order), so a hot key spreads over many tasks, computes
running sums inside each range partition, and adds for every (partition,
key) segment the totals of the same key in earlier partitions. The carry
table has at most one row per (partition, key) segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.session import work_dir

_PID = "_rl_pid"
_MID = "_rl_mid"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_sums(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                measures: dict[str, Column], *, inclusive: bool = False,
                num_partitions: int | None = None, how: str = "sum") -> DataFrame:
    """Append, per measure, its sum (or ``how="max"``: maximum) over the rows
    of the same key that come before the row in ``order`` (``inclusive``
    adds the row itself).

    ``order`` must be a total order within a key (end it with a unique
    column). Keys must be non-null. Sums of no rows are 0; maxima of no
    rows are null. Cast measures to bigint or double first.
    """
    agg = F.sum if how == "sum" else F.max
    empty = (lambda dt: F.lit(0).cast(dt)) if how == "sum" else (lambda dt: F.lit(None).cast(dt))
    spark = df.sparkSession
    names = list(measures)
    staged = df.withColumns({f"_rl_m_{m}": expr for m, expr in measures.items()})
    sort_cols = [F.col(k) for k in keys] + [_col(o) for o in order]
    # The partitioned rows feed both the local scan and the per-segment
    # totals; the two branches prune columns differently, so Spark would
    # compute (and range-sample) the input twice. A reliable checkpoint in
    # the shared checkpoint folder materialises them once, cuts the lineage
    # and holds no executor memory afterwards.
    # Without an explicit count AQE may merge neighbouring range partitions;
    # merged partitions are still contiguous ranges, which is all the scan needs.
    work_dir(spark)
    by_range = (staged.repartitionByRange(num_partitions, *sort_cols) if num_partitions
                else staged.repartitionByRange(*sort_cols))
    ranged = by_range.withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)

    frame_end = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy(_PID, *keys).orderBy(*[_col(o) for o in order])
               .rowsBetween(Window.unboundedPreceding, frame_end))
    dtype = {m: staged.schema[f"_rl_m_{m}"].dataType for m in names}
    local = ranged.withColumns({
        f"_rl_l_{m}": F.coalesce(agg(f"_rl_m_{m}").over(local_w), empty(dtype[m])) for m in names
    })

    segments = ranged.groupBy(_PID, *keys).agg(*[agg(f"_rl_m_{m}").alias(f"_rl_t_{m}") for m in names])
    carry_w = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = segments.select(
        _PID, *keys,
        *[F.coalesce(agg(f"_rl_t_{m}").over(carry_w), empty(dtype[m])).alias(f"_rl_c_{m}") for m in names])
    if not keys:
        # at most one row per range partition: a proven size bound
        carry = F.broadcast(carry)
    joined = local.join(carry, on=[_PID, *keys], how="inner")
    if how == "sum":
        combined = {m: F.col(f"_rl_l_{m}") + F.col(f"_rl_c_{m}") for m in names}
    else:
        combined = {m: F.greatest(f"_rl_l_{m}", f"_rl_c_{m}") for m in names}
    out = joined.withColumns(combined)
    drop = [_PID] + [f"_rl_{p}_{m}" for m in names for p in ("m", "l", "c")]
    return out.drop(*drop)


def with_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                   num_partitions: int | None = None) -> DataFrame:
    """1-based consecutive place of each row in a total order."""
    work_dir(df.sparkSession)
    ranged = (df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order))
    # numbered before the checkpoint, so the rows needn't be sorted or shuffled again
    numbered = ranged.sortWithinPartitions(*order).withColumn(_MID, F.monotonically_increasing_id())
    return _consecutive(numbered.checkpoint(eager=True), name)


def keyed_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                    name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """1-based place of each row within its key."""
    return prefix_sums(df, keys, order, {name: F.lit(1).cast("bigint")}, inclusive=True,
                       num_partitions=num_partitions)


def number_rows(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Consecutive 1-based numbers in the order Spark reads the rows.

    For one file that is file order (its splits are read in offset order);
    when a folder holds several files, Spark packs them by size, so numbers
    follow that read order. Must be applied right after a read, before any
    shuffle: each row's place
    inside its partition comes from ``monotonically_increasing_id`` (the low
    33 bits), and the partitions' row counts (one row per partition, a
    bounded broadcast) give the offsets.
    """
    return _consecutive(df.withColumn(_MID, F.monotonically_increasing_id()), name)


def _consecutive(numbered: DataFrame, name: str) -> DataFrame:
    """Turn the partition-wise numbers in ``_MID`` into consecutive ones from 1."""
    staged = numbered.withColumn(_PID, F.shiftright(_MID, 33).cast("int"))
    counts = staged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rl_n"))
    offsets = counts.select(_PID, (F.sum("_rl_n").over(
        Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("_rl_off"))
    out = staged.join(F.broadcast(offsets), _PID, "inner")
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return out.withColumn(name, F.coalesce(F.col("_rl_off"), F.lit(0)) + local + 1).drop(_MID, _PID, "_rl_off")
