"""Random forest fraud model: training, scoring and the persisted bundle.

The bundle is one folder holding the scaler statistics (Parquet), the
Spark ML forest and the ordered feature list; loading fails when any part
is missing. Training runs Spark ML's distributed forest with balanced
class weights as a weight column.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.operators.scaler import ScalerStats, apply_scaler
from riskledger.session import path_exists

NUM_TREES = 100
# Spark's deepest allowed tree; trees on this data stop well before it.
MAX_DEPTH = 30


class BundleError(FileNotFoundError):
    """A model bundle part is missing."""


@dataclass
class ForestBundle:
    scaler: ScalerStats
    forest: RandomForestClassificationModel
    features: list[str]
    threshold: float = 0.5

    def score(self, df: DataFrame, score_col: str = "score") -> DataFrame:
        """Append the class-1 probability of the forest for rows holding the raw features."""
        scaled = apply_scaler(df, self.scaler, suffix="__scaled")
        vec = VectorAssembler(inputCols=[f + "__scaled" for f in self.features], outputCol="_rl_features",
                              handleInvalid="keep").transform(scaled)
        model = self.forest.copy()
        model.setFeaturesCol("_rl_features").setProbabilityCol("_rl_prob") \
            .setRawPredictionCol("_rl_raw").setPredictionCol("_rl_pred")
        out = model.transform(vec)
        out = out.withColumn(score_col, vector_to_array("_rl_prob")[1])
        return out.drop("_rl_features", "_rl_prob", "_rl_raw", "_rl_pred",
                        *[f + "__scaled" for f in self.features])

    def importances(self) -> list[float]:
        return [float(x) for x in self.forest.featureImportances.toArray()]

    def save(self, path: str, spark: SparkSession) -> None:
        self.scaler.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/scaler")
        self.forest.write().overwrite().save(f"{path}/forest")
        meta = {"features": self.features, "threshold": self.threshold, "model_type": "random_forest",
                "n_estimators": self.forest.getNumTrees}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/features")

    @staticmethod
    def load(path: str, spark: SparkSession) -> "ForestBundle":
        for part in ("scaler", "forest", "features"):
            if not path_exists(spark, f"{path}/{part}"):
                raise BundleError(f"model bundle part missing: {path}/{part}")
        scaler = ScalerStats.from_frame(spark.read.parquet(f"{path}/scaler"))
        forest = RandomForestClassificationModel.load(f"{path}/forest")
        meta = json.loads(spark.read.text(f"{path}/features").collect()[0][0])
        return ForestBundle(scaler, forest, list(meta["features"]), float(meta["threshold"]))


def class_weight_column(label: str, weights: dict[int, float]):
    expr = F.lit(None).cast("double")
    for c, w in weights.items():
        expr = F.when(F.col(label) == c, F.lit(w)).otherwise(expr)
    return expr


def train_forest(train_scaled: DataFrame, features: list[str], label: str, weights: dict[int, float],
                 seed: int = 42, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH
                 ) -> RandomForestClassificationModel:
    """Fit the forest on already scaled features with balanced class weights.

    Every row keeps its node in each tree, so that a further level doesn't walk
    the deep trees from the root again.
    """
    data = VectorAssembler(inputCols=features, outputCol="_rl_features").transform(
        train_scaled.withColumn("_rl_weight", class_weight_column(label, weights))
        .withColumn("_rl_label", F.col(label).cast("double")))
    rf = RandomForestClassifier(
        numTrees=num_trees, seed=seed, maxDepth=max_depth, featureSubsetStrategy="sqrt",
        impurity="gini", bootstrap=True, cacheNodeIds=True, featuresCol="_rl_features", labelCol="_rl_label",
        weightCol="_rl_weight")
    return rf.fit(data.select("_rl_features", "_rl_label", "_rl_weight"))


def top_importances(importances: list[float], features: list[str], n: int) -> list[tuple[int, str, float]]:
    """(rank, feature, importance), descending; ties by the higher feature position first."""
    order = sorted(range(len(features)), key=lambda i: (-importances[i], -i))
    return [(r + 1, features[i], importances[i]) for r, i in enumerate(order[:n])]
