"""Listings, lookups, detail views, samples and the audited export.

Ordered listings number their rows with the range-partitioned position
operator, so no listing funnels the table through one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.operators import sampling
from riskledger.operators.ordering import with_positions
from riskledger.params import DEFAULT_APPROVER, DEFAULT_DEPARTMENT, DEFAULT_VENDOR, SEED
from riskledger.session import new_run_dir
from riskledger.sources import sinks, tables


def audit_log_listing(spark: SparkSession, data_dir: str, action: str | None = None) -> DataFrame:
    """Audit trail newest first (created_at, then id, descending)."""
    logs = tables.audit_logs(spark, data_dir)
    if action is not None:
        logs = logs.where(F.col("action") == action)
    ranked = with_positions(logs, [F.col("created_at").desc(), F.col("id").desc()])
    return ranked.select("position", "id", "user_id", "action", "resource", "details", "ip_address", "created_at")


AUDIT_LOG_LISTING_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id DESC) AS position,
       id, user_id, action, resource, details, ip_address, created_at
FROM audit_logs
"""


def alert_listing(spark: SparkSession, data_dir: str, status: str | None = None,
                  risk_level: str | None = None) -> DataFrame:
    """Alerts filtered by optional status and level (arguments upper-cased), newest first."""
    a = tables.alerts(spark, data_dir)
    if status is not None:
        a = a.where(F.col("status") == status.upper())
    if risk_level is not None:
        a = a.where(F.col("risk_level") == risk_level.upper())
    ranked = with_positions(a, [F.col("created_at").desc(), F.col("id").desc()])
    return ranked.select("position", "id", "prediction_id", "risk_level", "status", "rules_triggered",
                         "mitigation_action", "created_at", "updated_at")


ALERT_LISTING_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id DESC) AS position, id, prediction_id, risk_level,
       status, rules_triggered, mitigation_action, created_at, updated_at
FROM alerts
"""


def vendor_listing(spark: SparkSession, data_dir: str, is_blacklisted: bool | None = None,
                   is_watchlist: bool | None = None) -> DataFrame:
    """Vendor profiles filtered by optional blacklist/watchlist flags, numbered in vendor id order."""
    v = tables.vendor_profiles(spark, data_dir)
    if is_blacklisted is not None:
        v = v.where(F.col("is_blacklisted") == F.lit(is_blacklisted))
    if is_watchlist is not None:
        v = v.where(F.col("is_watchlist") == F.lit(is_watchlist))
    ranked = with_positions(v, [F.col("vendor_id").asc(), F.col("id").asc()])
    return ranked.select("position", "id", "vendor_id", "name", "reputation_score", "is_blacklisted",
                         "is_watchlist", "historical_alerts_count", "total_transactions_count",
                         "historical_fraud_rate")


VENDOR_LISTING_SQL = """
SELECT row_number() OVER (ORDER BY vendor_id, id) AS position, id, vendor_id, name, reputation_score,
       is_blacklisted, is_watchlist, historical_alerts_count, total_transactions_count, historical_fraud_rate
FROM vendor_profiles
"""


def vendor_lookup(spark: SparkSession, data_dir: str, key: str = "v00001") -> DataFrame:
    """Profiles whose lower-cased id equals the lower-cased key (spaces significant)."""
    v = tables.vendor_profiles(spark, data_dir)
    return (v.where(F.lower("vendor_id") == key.lower())
            .select("id", "vendor_id", "name", "reputation_score", "is_blacklisted", "is_watchlist",
                    "historical_alerts_count"))


VENDOR_LOOKUP_SQL = """
SELECT id, vendor_id, name, reputation_score, is_blacklisted, is_watchlist, historical_alerts_count
FROM vendor_profiles WHERE lower(vendor_id) = 'v00001'
"""


def _keys(rows: DataFrame, name: str) -> list[int]:
    return [r[0] for r in rows.select(name).distinct().collect() if r[0] is not None]


def alert_by_id(spark: SparkSession, data_dir: str, alert_id: int = 1) -> DataFrame:
    """One alert with its prediction and transaction, whose columns are null where they are missing."""
    a = tables.alerts(spark, data_dir).where(F.col("id") == F.lit(alert_id))
    p = tables.predictions(spark, data_dir).select(
        F.col("id").alias("p_id"), "transaction_id", "anomaly_score", "is_fraud",
        F.col("risk_level").alias("prediction_risk_level"), "alert_message", "model_version")
    # one alert leads to a few keys, which the scans of the large tables take as filters
    found = a.join(p.where(F.col("p_id").isin(_keys(a, "prediction_id"))), a.prediction_id == p.p_id, "left").drop("p_id")
    tx = (tables.read_table(spark, data_dir, "erp_transactions")
          .where(F.col("id").isin(_keys(found, "transaction_id")))
          .select(F.col("id").alias("tx_id"), "vendor_id", "department", "approved_by", "transaction_amount"))
    return found.join(tx, found.transaction_id == tx.tx_id, "left").drop("tx_id").distinct().select(
        "id", "prediction_id", "risk_level", "status", "rules_triggered", "mitigation_action", "created_at",
        "updated_at", "transaction_id", "anomaly_score", "is_fraud", "prediction_risk_level", "alert_message",
        "model_version", "vendor_id", "department", "approved_by", "transaction_amount")


ALERT_BY_ID_SQL = """
WITH tx AS (SELECT DISTINCT id, vendor_id, department, approved_by, transaction_amount FROM erp_transactions)
SELECT a.id, a.prediction_id, a.risk_level, a.status, a.rules_triggered, a.mitigation_action, a.created_at, a.updated_at,
       p.transaction_id, p.anomaly_score, p.is_fraud, p.risk_level AS prediction_risk_level, p.alert_message,
       p.model_version, tx.vendor_id, tx.department, tx.approved_by, tx.transaction_amount
FROM alerts a LEFT JOIN predictions p ON p.id = a.prediction_id LEFT JOIN tx ON tx.id = p.transaction_id WHERE a.id = 1
"""


def predictions_by_transaction(spark: SparkSession, data_dir: str, transaction_id: int = 1) -> DataFrame:
    """All stored predictions of one transaction, failed scorings and re-scorings included."""
    return tables.predictions(spark, data_dir).where(F.col("transaction_id") == F.lit(transaction_id))


RANKING_COLUMNS = ("reputation_score", "historical_alerts_count", "total_transactions_count",
                   "historical_fraud_rate", "name", "vendor_id")


def vendor_rankings(spark: SparkSession, data_dir: str, sort_by: str = "reputation_score",
                    order: str = "asc", limit: int = 10, offset: int = 0,
                    start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """One page of vendors ranked by a risk column, with the total count.

    The date window is accepted and ignored: rankings cover all vendors.
    The page is a bounded top-(offset+limit) per partition, merged; the
    total is a one-row aggregate.
    """
    col = sort_by if sort_by in RANKING_COLUMNS else "reputation_score"
    desc = order == "desc"
    key = F.col(col).desc() if desc else F.col(col).asc()
    v = tables.vendor_profiles(spark, data_dir)
    head = v.orderBy(key, F.col("vendor_id").asc()).limit(offset + limit)
    ranked = with_positions(head, [key, F.col("vendor_id").asc()], name="rank")
    page = ranked.where(F.col("rank") > offset)
    total = v.agg(F.count(F.lit(1)).alias("total"))
    out = page.crossJoin(F.broadcast(total))
    return out.select("rank", "id", "vendor_id", "name", "reputation_score", "is_blacklisted", "is_watchlist",
                      "historical_alerts_count", "total_transactions_count", "historical_fraud_rate",
                      "last_transaction_at", "last_alert_at", "total")


VENDOR_RANKINGS_SQL = """
WITH r AS (SELECT row_number() OVER (ORDER BY reputation_score ASC, vendor_id ASC) AS rank, *,
                  count(*) OVER () AS total FROM vendor_profiles)
SELECT rank, id, vendor_id, name, reputation_score, is_blacklisted, is_watchlist, historical_alerts_count,
       total_transactions_count, historical_fraud_rate, last_transaction_at, last_alert_at, total
FROM r WHERE rank > 0 AND rank <= 10
"""


def alert_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert with its prediction and transaction, kept when either is missing."""
    a = tables.alerts(spark, data_dir).select(
        F.col("id").alias("alert_id"), "status", F.col("risk_level").alias("alert_risk_level"), "prediction_id")
    p = tables.predictions(spark, data_dir).select(
        F.col("id").alias("p_id"), "transaction_id", "anomaly_score",
        F.col("risk_level").alias("prediction_risk_level"))
    tx = tables.transactions(spark, data_dir, ["vendor_id", "department", "transaction_amount"]).select(
        F.col("id").alias("tx_id"), "vendor_id", "department", "transaction_amount")
    j = a.join(p, a.prediction_id == p.p_id, "left")
    j = j.join(tx, j.transaction_id == tx.tx_id, "left")
    return j.select("alert_id", "status", "alert_risk_level", "prediction_id", "anomaly_score",
                    "prediction_risk_level", "transaction_id", "vendor_id", "department", "transaction_amount")


ALERT_DETAILS_SQL = """
WITH tx AS (SELECT DISTINCT id, vendor_id, department, transaction_amount FROM erp_transactions)
SELECT a.id AS alert_id, a.status, a.risk_level AS alert_risk_level, a.prediction_id, p.anomaly_score,
       p.risk_level AS prediction_risk_level, p.transaction_id, tx.vendor_id, tx.department, tx.transaction_amount
FROM alerts a LEFT JOIN predictions p ON p.id = a.prediction_id LEFT JOIN tx ON tx.id = p.transaction_id
"""


def _reported(col: str, default: str) -> Column:
    return F.coalesce(F.nullif(F.col(col), F.lit("")), F.lit(default))


def prediction_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring response per prediction, absent ERP fields reported with their defaults."""
    p = tables.predictions(spark, data_dir)
    tx = tables.transactions(spark, data_dir, ["vendor_id", "department", "approved_by", "transaction_amount"]).select(
        F.col("id").alias("tx_id"), "vendor_id", "department", "approved_by", "transaction_amount")
    j = p.join(tx, p.transaction_id == tx.tx_id, "inner")
    return j.select(
        F.col("id").alias("prediction_id"),
        _reported("vendor_id", DEFAULT_VENDOR).alias("vendor_id"),
        _reported("department", DEFAULT_DEPARTMENT).alias("department"),
        _reported("approved_by", DEFAULT_APPROVER).alias("approved_by"),
        "transaction_amount", "anomaly_score", "is_fraud", "risk_level", "alert_message", "top_risk_factors")


PREDICTION_RESPONSE_SQL = """
WITH tx AS (SELECT DISTINCT id, vendor_id, department, approved_by, transaction_amount FROM erp_transactions)
SELECT p.id AS prediction_id, coalesce(nullif(vendor_id, ''), 'UNKNOWN') AS vendor_id,
       coalesce(nullif(department, ''), 'Finance') AS department,
       coalesce(nullif(approved_by, ''), 'mgr_01') AS approved_by,
       transaction_amount, anomaly_score, is_fraud, risk_level, alert_message, top_risk_factors
FROM predictions p JOIN tx ON p.transaction_id = tx.id
"""


def prediction_audit_rows(preds_with_tx: DataFrame) -> DataFrame:
    """Audit rows a scoring run writes, one per prediction, JSON details with explicit nulls."""
    details = F.to_json(
        F.struct("vendor_id", "transaction_amount", "anomaly_score", "is_fraud"),
        {"ignoreNullFields": "false"})
    return preds_with_tx.select(
        "prediction_id", F.col("submitted_by").alias("user_id"), F.lit("PREDICT").alias("action"),
        F.lit("/v1/predict").alias("resource"), details.alias("details"), "created_at")


def audit_events_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The PREDICT audit row a scoring run writes for each prediction with a transaction."""
    p = tables.predictions(spark, data_dir).select(
        F.col("id").alias("prediction_id"), "transaction_id", "anomaly_score", "is_fraud", "created_at")
    tx = tables.transactions(spark, data_dir, ["vendor_id", "transaction_amount", "submitted_by"]).select(
        F.col("id").alias("tx_id"), "vendor_id", "transaction_amount", "submitted_by")
    return prediction_audit_rows(p.join(tx, p.transaction_id == tx.tx_id, "inner"))


def seeded_sample(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = SEED) -> DataFrame:
    """Exactly min(n, rows) predictions without replacement, reproducible from the seed.

    Each row's priority is a 64-bit hash of (seed, id); the n smallest win.
    The hash does not depend on partitioning or cluster size, and every row
    has the same chance.
    """
    p = tables.predictions(spark, data_dir).select("id", "transaction_id", "anomaly_score")
    return sampling.seeded_sample(p, "id", n, seed)


# ---------------------------------------------------------------- export

EXPORT_COLUMNS = ["prediction_id", "transaction_id", "vendor_id", "department", "approved_by",
                  "transaction_amount", "anomaly_score", "is_fraud", "risk_level", "alert_message",
                  "model_version", "created_at"]
EXPORT_SORTS = ("created_at", "transaction_amount", "anomaly_score")


def export_rows(spark: SparkSession, data_dir: str, start: datetime | None = None, end: datetime | None = None,
                sort_by: str = "created_at", order: str = "desc") -> DataFrame:
    """Predictions in the window joined to their transaction, 12 columns, numbered in sort order."""
    p = tables.predictions(spark, data_dir)
    if start is not None:
        p = p.where(F.col("created_at") >= F.lit(start))
    if end is not None:
        p = p.where(F.col("created_at") <= F.lit(end))
    p = p.select(F.col("id").alias("prediction_id"), "transaction_id", "anomaly_score", "is_fraud", "risk_level",
                 "alert_message", "model_version", "created_at")
    tx = tables.transactions(spark, data_dir, ["vendor_id", "department", "approved_by", "transaction_amount"]).select(
        F.col("id").alias("tx_id"), "vendor_id", "department", "approved_by", "transaction_amount")
    j = p.join(tx, p.transaction_id == tx.tx_id, "inner").select(*EXPORT_COLUMNS)
    col = sort_by if sort_by in EXPORT_SORTS else "created_at"
    key = F.col(col).asc_nulls_last() if order == "asc" else F.col(col).desc_nulls_first()
    ranked = with_positions(j, [key, F.col("prediction_id").asc()])
    return ranked.select("position", *EXPORT_COLUMNS)


def analytics_export(spark: SparkSession, data_dir: str, start: datetime | None = None,
                     end: datetime | None = None, sort_by: str = "created_at", order: str = "desc",
                     out_dir: str | None = None, user_id: str | None = None) -> DataFrame:
    """Write the export as CSV (header, fixed column order) and JSON lines, and audit it.

    Returns the exported rows. ``out_dir`` defaults to a fresh folder below
    the shared working folder.
    """
    rows = export_rows(spark, data_dir, start, end, sort_by, order)
    out = out_dir or new_run_dir(spark, "exports")
    rows = rows.checkpoint(eager=True)
    ordered = rows.orderBy("position").select(*EXPORT_COLUMNS)
    sinks.write_csv(ordered, f"{out}/csv")
    sinks.write_json(ordered, f"{out}/json")
    n = rows.count()
    audit = sinks.audit_row(spark, "ANALYTICS_EXPORT", "/v1/analytics/export",
                            {"format": ["csv", "json"], "row_count": n, "sort_by": sort_by, "order": order},
                            user_id=user_id)
    audit.write.mode("append").parquet(f"{out}/audit_logs")
    return rows


ANALYTICS_EXPORT_SQL = """
WITH tx AS (SELECT DISTINCT id, vendor_id, department, approved_by, transaction_amount FROM erp_transactions)
SELECT row_number() OVER (ORDER BY p.created_at DESC NULLS FIRST, p.id ASC) AS position,
       p.id AS prediction_id, p.transaction_id, vendor_id, department, approved_by, transaction_amount,
       anomaly_score, is_fraud, risk_level, alert_message, model_version, p.created_at
FROM predictions p JOIN tx ON p.transaction_id = tx.id
"""
