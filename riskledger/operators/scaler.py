"""Feature scaler: mean and population standard deviation per feature.

One aggregate over all rows (64 measures, combined map-side); a feature
with zero deviation gets scale 1. The fitted statistics are 32 numbers, so
applying them is a projection with literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScalerStats:
    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    @property
    def scales(self) -> tuple[float, ...]:
        return tuple(s if s else 1.0 for s in self.stds)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i + 1, f, m, s, sc) for i, (f, m, s, sc) in
                enumerate(zip(self.features, self.means, self.stds, self.scales))]
        return spark.createDataFrame(rows, "position int, feature string, mean double, std double, scale double")

    @staticmethod
    def from_frame(df: DataFrame) -> "ScalerStats":
        rows = sorted(df.collect(), key=lambda r: r["position"])
        return ScalerStats(tuple(r["feature"] for r in rows), tuple(r["mean"] for r in rows),
                           tuple(r["std"] for r in rows))


def fit_scaler(df: DataFrame, features: list[str]) -> ScalerStats:
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = df.agg(*aggs).collect()[0]
    return ScalerStats(tuple(features), tuple(float(row[f"m_{f}"] or 0.0) for f in features),
                       tuple(float(row[f"s_{f}"] or 0.0) for f in features))


def fit_scaler_frame(df: DataFrame, features: list[str]) -> DataFrame:
    """The fitted statistics as rows (position, feature, mean, std, scale), computed lazily."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"),
                 F.col(f"m_{f}").alias("mean"), F.col(f"s_{f}").alias("std"))
        for i, f in enumerate(features)]))
    out = wide.select(stacked.alias("r")).select("r.*")
    return out.withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def apply_scaler(df: DataFrame, stats: ScalerStats, suffix: str = "") -> DataFrame:
    """Replace (or add with ``suffix``) each feature by (x - mean) / scale."""
    cols = {f + suffix: (F.col(f) - F.lit(m)) / F.lit(s)
            for f, m, s in zip(stats.features, stats.means, stats.scales)}
    return df.withColumns(cols)
