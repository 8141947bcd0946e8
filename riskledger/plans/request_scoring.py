"""Scoring request batches: every table that a batch touches changes at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.params import DEFAULT_APPROVER, DEFAULT_DEPARTMENT, DEFAULT_PARAMS, RiskParams
from riskledger.plans import ingest, risk, scoring
from riskledger.plans.training import TrainingRun, training_run
from riskledger.session import new_run_dir, work_dir
from riskledger.sources import requests, tables
from riskledger.sources.ledger import Ledger, Run

# What a request object gets for a text field that it lacks.
REQUEST_DEFAULTS = {"vendor_id": "V00001", "department": DEFAULT_DEPARTMENT, "approved_by": DEFAULT_APPROVER}

RESULT = ["batch_id", "object_index", "vendor_id", "transaction_amount", "score_raw", "anomaly_score", "is_fraud",
          "risk_level", "alert_level"]
SENDER = ["user_id", "ip_address", "received_at"]


def score_request_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Score the objects of all request batches that weren't scored yet; one row per scored object so far.

    The ledger in ``<out_dir>/ledger`` (default: a fresh folder in the shared
    working folder) holds ``transactions``, ``predictions``, ``alerts``,
    ``vendor_profiles``, ``audit_logs`` (a row a batch), ``quarantine`` (objects and
    bodies that can't be scored, with a reason) and ``results``. One commit
    publishes them all, so after a stop each batch is there in full or not at all,
    and a repeated call scores only what is missing. A batch id that is delivered
    again is the same batch, and the earliest delivery counts. A table without
    batches gives no rows.
    """
    work_dir(spark)
    model = training_run(spark, data_dir)
    ledger = risk.vendor_ledger(spark, data_dir, out_dir or new_run_dir(spark, "requests"))
    batches = _new_batches(tables.read_table(spark, data_dir, "request_batches"), ledger.read("audit_logs"))
    objects = requests.parse_request_bodies(batches, keep=tuple(SENDER), defaults=REQUEST_DEFAULTS)
    # a batch without objects still gets its audit row
    objects = objects.unionByName(batches.where(F.col("payload").rlike(r"^\s*\[\s*\]\s*$")).select("batch_id", *SENDER),
                                  allowMissingColumns=True).checkpoint(eager=True)
    if not objects.isEmpty() or ledger.read("results") is None:
        # a run that was cut off has the same id, so its leftovers are overwritten
        with ledger.run(f"requests-{len(ledger.commits())}") as run:
            _score(run, objects, model, params)
    return ledger.read("results").select(*RESULT)


def _new_batches(batches: DataFrame, audited: DataFrame | None) -> DataFrame:
    """The earliest delivery of every batch that has no audit row yet."""
    if audited is not None:
        batches = batches.join(audited.select(F.col("id").alias("batch_id")), "batch_id", "left_anti")
    return batches.groupBy("batch_id").agg(F.min(F.struct("received_at", "payload", "user_id", "ip_address")).alias("b")) \
        .select("batch_id", "b.*")


def _score(run: Run, objects: DataFrame, model: TrainingRun, params: RiskParams) -> None:
    scorable = F.col("valid") & (F.col("transaction_amount") > -1)
    run.append("quarantine", objects.where(~scorable).select(
        "batch_id", "object_index", F.coalesce("reason", F.lit("amount_le_minus_1")).alias("reason"), "received_at"))
    valid = objects.where(scorable).withColumn("id", F.xxhash64("batch_id", "object_index"))
    run.append("transactions", valid.select(
        "id", "batch_id", "object_index", "vendor_id", "department", "approved_by", "posting_time", "transaction_amount",
        "pca_features", F.col("user_id").alias("submitted_by"), F.col("received_at").alias("created_at")))
    scored = model.bundle.score(valid.withColumns(ingest.feature_columns()), "score_raw") \
        .withColumns(scoring.prediction_columns(params=params)) \
        .withColumn("top_risk_factors", scoring.top_factors_column(scoring.top_factor_names(model), with_influence=True))
    predictions = run.append("predictions", scored.select(
        "id", F.col("id").alias("transaction_id"), "batch_id", "object_index", "vendor_id", "department",
        "transaction_amount", "score_raw", "anomaly_score", "is_fraud", "risk_level", "alert_message", "top_risk_factors",
        "model_version", F.col("received_at").alias("created_at")))
    outcomes = risk.generated_alerts_from(
        risk.with_rule_inputs(predictions.withColumnsRenamed({"id": "prediction_id", "risk_level": "score_level"})),
        run.ledger.read("vendor_profiles"), params)
    results = run.append("results", outcomes.select(
        *RESULT[:-2], F.col("score_level").alias("risk_level"),
        F.when(F.col("raises_alert"), F.col("risk_level")).alias("alert_level"),
        "prediction_id", "rules_triggered", "mitigation_action", "created_at"))
    run.append("alerts", results.where(F.col("alert_level").isNotNull()).select(
        F.col("prediction_id").alias("id"), "prediction_id", F.col("alert_level").alias("risk_level"),
        F.lit("OPEN").alias("status"), "rules_triggered", "mitigation_action", "created_at",
        F.lit(None).cast("timestamp").alias("updated_at")))
    risk.fold_vendor_stats(run, risk.vendor_stats(
        results.withColumn("alert_at", F.when(F.col("alert_level").isNotNull(), F.col("created_at")))), params)
    run.append("audit_logs", _audit(objects, results))


def _audit(objects: DataFrame, results: DataFrame) -> DataFrame:
    """One row per batch: how many objects were scored, how many of them flagged, and the rate as text."""
    rows = objects.select("batch_id", *SENDER).unionByName(results.select("batch_id", "is_fraud"), allowMissingColumns=True)
    per = rows.groupBy("batch_id").agg(
        *[F.max(c).alias(c) for c in SENDER], F.count("is_fraud").alias("total"), F.count_if("is_fraud").alias("flagged"))
    rate = F.when(F.col("total") == 0, F.lit("0.0%")).otherwise(
        F.format_string("%.1f%%", F.lit(100.0) * F.col("flagged") / F.col("total")))
    return per.select(
        F.col("batch_id").alias("id"), "user_id", F.lit("BATCH_PREDICT").alias("action"),
        F.lit("/v1/predict/batch").alias("resource"),
        F.to_json(F.struct("total", "flagged", rate.alias("flag_rate"))).alias("details"), "ip_address",
        F.col("received_at").alias("created_at"))
