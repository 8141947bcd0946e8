"""Scheduled retraining: a newer fraud forest takes over only where it does better on later rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.operators import forest as RF
from riskledger.operators import metrics as M
from riskledger.operators.scaler import apply_scaler, fit_scaler
from riskledger.params import MODEL_FEATURES, SEED
from riskledger.plans.training import class_weights_from
from riskledger.session import new_run_dir, spread, work_dir
from riskledger.sources import card, tables
from riskledger.sources.ledger import Ledger

RESULT = ("model string, training_samples long, test_samples long, test_frauds long, precision double, recall double, "
          "pr_auc double, promoted boolean")


@dataclass
class FraudModel:
    """A forest, or the one class that all training rows had."""

    bundle: RF.ForestBundle | None
    only_class: int | None

    def scored(self, rows: DataFrame) -> DataFrame:
        """Rows with ``score``, the probability of fraud, and the class decision ``predicted``."""
        if self.bundle is None:
            return rows.withColumns({"score": F.lit(float(self.only_class)), "predicted": F.lit(self.only_class)})
        return self.bundle.score(rows, "score").withColumn("predicted", (F.col("score") > self.bundle.threshold).cast("int"))


def fit_fraud_model(rows: DataFrame) -> tuple[FraudModel, int]:
    """A forest of the usual settings, scaled by its own rows, and the number of these. Without rows, nothing is fraud."""
    counts = {r["is_fraud"]: r["count"] for r in rows.groupBy("is_fraud").count().collect()}
    if len(counts) < 2:
        return FraudModel(None, next(iter(counts), 0)), sum(counts.values())
    stats = fit_scaler(rows, MODEL_FEATURES)
    forest = RF.train_forest(apply_scaler(rows, stats), MODEL_FEATURES, "is_fraud", class_weights_from(rows), seed=SEED)
    return FraudModel(RF.ForestBundle(stats, forest, list(MODEL_FEATURES)), None), sum(counts.values())


def promoted_model(spark: SparkSession, out_dir: str) -> FraudModel | None:
    """The model that the latest finished retraining promoted; None before the first."""
    entry = next(reversed(Ledger(spark, out_dir).commits()), None)
    if entry is None:
        return None
    facts = entry["facts"]
    bundle = RF.ForestBundle.load(f"{out_dir}/models/{facts['name']}", spark) if facts["only_class"] is None else None
    return FraudModel(bundle, facts["only_class"])


def scheduled_retraining(spark: SparkSession, data_dir: str, out_dir: str | None = None, new_from: float = 86_400,
                         test_from: float = 129_600) -> DataFrame:
    """Compare the deployed forest with one that also knows newer rows, on rows later than both; promote the better.

    Valid labelled rows before ``new_from`` train the deployed model, those
    before ``test_from`` the candidate, the rest tests them (seconds since the
    file's first row). The candidate needs the greater PR-AUC. The registry in
    ``out_dir`` (default: a fresh folder in the shared working folder) keeps the
    promoted model with scaler and feature list under a name of its own, and a
    ``metadata`` row for it. A model counts from the commit that names it on, so
    one whose save was cut off is never loaded.
    """
    work_dir(spark)
    out = out_dir or new_run_dir(spark, "registry")
    rows = card.model_frame(spread(tables.card_transactions(spark, data_dir), "line_no")).persist()
    test = rows.where(F.col("posting_time") >= test_from)
    models, results = {}, {}
    for name, until in (("deployed", new_from), ("candidate", test_from)):
        models[name], samples = fit_fraud_model(rows.where(F.col("posting_time") < until))
        scored = models[name].scored(test).persist()
        hit, flagged, fraud = F.col("predicted") * F.col("is_fraud"), F.col("predicted"), F.col("is_fraud")
        n, hits, flags, frauds = scored.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(c), F.lit(0)) for c in (hit, flagged, fraud)]).first()
        area = M.pr_auc(M.pr_curve(scored, "is_fraud", "score")).first()[0]
        results[name] = (samples, n, frauds, round(hits / flags, 4) if flags else 0.0, round(hits / frauds, 4) if frauds else 0.0,
                         round(area, 4))
        scored.unpersist()
    rows.unpersist()
    better = "candidate" if results["candidate"][-1] > results["deployed"][-1] else "deployed"
    table = spark.createDataFrame([(name, *found, name == better) for name, found in results.items()], RESULT)
    ledger = Ledger(spark, out)
    number = len(ledger.commits()) + 1
    with ledger.run(f"retraining-{number:04d}") as run:
        name = f"{better}-{number:04d}"
        if models[better].bundle:
            models[better].bundle.save(f"{out}/models/{name}", spark)
        run.append("metadata", table.where("promoted").withColumn("name", F.lit(name)))
        run.facts = {"name": name, "only_class": models[better].only_class}
    return table
