"""Reporting jobs over the service tables (KPIs, trends, breakdowns, boards).

Every job takes ``(spark, data_dir, ...)`` and returns a lazy DataFrame.
Windows are closed on both ends and filter each table on its own
``created_at`` (pushed into the Parquet scan). Each job scans a table once:
several measures of one table are conditional aggregates of one pass.

The ``*_SQL`` constants state the same results in plain SQL over the tables
registered as views under their own names; the tests compare both.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.functions import bands
from riskledger.operators.ordering import with_positions
from riskledger.operators.windowing import filter_window, in_window, utc_date, window_bounds
from riskledger.sources import tables

WINDOW_SQL = ("created_at BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' "
              "AND TIMESTAMPTZ '2024-03-31 23:59:59.999999+00'")


def _one_row(*frames: DataFrame) -> DataFrame:
    """Merge single-row aggregates with disjoint columns into one row.

    The frames are unioned (missing columns null) and folded with ``max``,
    which ignores the nulls; no join is needed.
    """
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


# ---------------------------------------------------------------- KPIs


def kpi_overview(spark: SparkSession, data_dir: str, start: datetime | None = None,
                 end: datetime | None = None) -> DataFrame:
    """Headline figures of a window; each measure windows its own table."""
    tx = tables.transactions(spark, data_dir, ["vendor_id", "transaction_amount"], *window_bounds(start, end))
    preds = filter_window(tables.predictions(spark, data_dir), "created_at", start, end)
    alerts = filter_window(tables.alerts(spark, data_dir), "created_at", start, end)
    tx_agg = tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("total_amount"),
        F.count_distinct("vendor_id").alias("total_vendors"))
    pred_agg = preds.agg(
        F.count_if(F.col("is_fraud")).alias("flagged_anomalies"),
        F.coalesce(F.avg("anomaly_score"), F.lit(0.0)).alias("average_anomaly_score"))
    alert_agg = alerts.agg(F.count_if(F.col("status") == "OPEN").alias("open_alerts"))
    row = _one_row(tx_agg, pred_agg, alert_agg)
    return row.select(
        "total_transactions", "total_amount", "flagged_anomalies", "open_alerts", "total_vendors",
        "average_anomaly_score",
        F.when(F.col("total_transactions") == 0, F.lit(0.0))
        .otherwise(F.col("flagged_anomalies") / F.col("total_transactions")).alias("anomaly_rate"))


KPI_OVERVIEW_SQL = f"""
WITH tx AS (SELECT DISTINCT id, vendor_id, transaction_amount, created_at FROM erp_transactions
            WHERE {WINDOW_SQL}),
     p AS (SELECT * FROM predictions WHERE {WINDOW_SQL}),
     a AS (SELECT * FROM alerts WHERE {WINDOW_SQL}),
     t1 AS (SELECT count(*) AS total_transactions, coalesce(sum(transaction_amount), 0.0) AS total_amount,
                   count(DISTINCT vendor_id) AS total_vendors FROM tx),
     t2 AS (SELECT count(*) FILTER (WHERE is_fraud) AS flagged_anomalies,
                   coalesce(avg(anomaly_score), 0.0) AS average_anomaly_score FROM p),
     t3 AS (SELECT count(*) FILTER (WHERE status = 'OPEN') AS open_alerts FROM a)
SELECT total_transactions, total_amount, flagged_anomalies, open_alerts, total_vendors,
       average_anomaly_score,
       CASE WHEN total_transactions = 0 THEN 0.0 ELSE flagged_anomalies / total_transactions END AS anomaly_rate
FROM t1, t2, t3
"""


def daily_fraud_trends(spark: SparkSession, data_dir: str, start: datetime | None = None,
                       end: datetime | None = None) -> DataFrame:
    """Per UTC day of prediction time: volume, mean score, flagged count."""
    preds = filter_window(tables.predictions(spark, data_dir), "created_at", start, end)
    return (preds.groupBy(utc_date("created_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("count"),
                 F.coalesce(F.avg("anomaly_score"), F.lit(0.0)).alias("average_anomaly_score"),
                 F.count_if(F.col("is_fraud")).alias("flagged_count"))
            .orderBy("date"))


DAILY_FRAUD_TRENDS_SQL = f"""
SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, count(*) AS count,
       coalesce(avg(anomaly_score), 0.0) AS average_anomaly_score,
       count(*) FILTER (WHERE is_fraud) AS flagged_count
FROM predictions WHERE {WINDOW_SQL}
GROUP BY 1 ORDER BY 1
"""


def risk_distribution(spark: SparkSession, data_dir: str, start: datetime | None = None,
                      end: datetime | None = None) -> DataFrame:
    """Predictions in the window with a transaction, per stored risk level."""
    preds = filter_window(tables.predictions(spark, data_dir), "created_at", start, end)
    tx = tables.transactions(spark, data_dir, ["transaction_amount"])
    joined = preds.join(tx, preds.transaction_id == tx.id, "inner")
    grouped = joined.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("total_amount"))
    return grouped.select(F.coalesce("risk_level", F.lit("UNKNOWN")).alias("risk_level"), "count", "total_amount")


RISK_DISTRIBUTION_SQL = f"""
WITH tx AS (SELECT DISTINCT id, transaction_amount FROM erp_transactions)
SELECT coalesce(risk_level, 'UNKNOWN') AS risk_level, count(*) AS count,
       coalesce(sum(tx.transaction_amount), 0.0) AS total_amount
FROM predictions p JOIN tx ON p.transaction_id = tx.id
WHERE p.{WINDOW_SQL}
GROUP BY p.risk_level
"""


def risk_distribution_all_predictions(spark: SparkSession, data_dir: str, start: datetime | None = None,
                                      end: datetime | None = None) -> DataFrame:
    """Every prediction in the window (missing transaction = amount 0), null level merged with UNKNOWN."""
    preds = filter_window(tables.predictions(spark, data_dir), "created_at", start, end)
    tx = tables.transactions(spark, data_dir, ["transaction_amount"])
    joined = preds.join(tx, preds.transaction_id == tx.id, "left")
    return (joined.groupBy(F.coalesce("risk_level", F.lit("UNKNOWN")).alias("risk_level"))
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum(F.coalesce("transaction_amount", F.lit(0.0))).alias("total_amount")))


RISK_DISTRIBUTION_ALL_PREDICTIONS_SQL = f"""
WITH tx AS (SELECT DISTINCT id, transaction_amount FROM erp_transactions)
SELECT coalesce(risk_level, 'UNKNOWN') AS risk_level, count(*) AS count,
       sum(coalesce(tx.transaction_amount, 0.0)) AS total_amount
FROM predictions p LEFT JOIN tx ON p.transaction_id = tx.id
WHERE p.{WINDOW_SQL}
GROUP BY 1
"""


def _unknown_department(col: str = "department") -> F.Column:
    c = F.col(col)
    return F.when(c.isNull() | (c == ""), F.lit("Unknown")).otherwise(c)


def department_metrics(spark: SparkSession, data_dir: str, start: datetime | None = None,
                       end: datetime | None = None) -> DataFrame:
    """Transactions in the window joined to all their predictions, per stored department.

    The null and the empty department stay separate groups, both shown as 'Unknown'.
    """
    tx = tables.transactions(spark, data_dir, ["department", "transaction_amount"], *window_bounds(start, end))
    preds = tables.predictions(spark, data_dir).select("transaction_id", "anomaly_score", "is_fraud")
    joined = tx.join(preds, tx.id == preds.transaction_id, "inner")
    grouped = joined.groupBy("department").agg(
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.avg("anomaly_score"), F.lit(0.0)).alias("average_anomaly_score"),
        F.count_if(F.col("is_fraud")).alias("flagged_count"))
    return grouped.select(_unknown_department().alias("department"), "count", "total_amount",
                          "average_anomaly_score", "flagged_count")


DEPARTMENT_METRICS_SQL = f"""
WITH tx AS (SELECT DISTINCT id, department, transaction_amount, created_at FROM erp_transactions
            WHERE {WINDOW_SQL})
SELECT CASE WHEN department IS NULL OR department = '' THEN 'Unknown' ELSE department END AS department,
       count(*) AS count, coalesce(sum(transaction_amount), 0.0) AS total_amount,
       coalesce(avg(anomaly_score), 0.0) AS average_anomaly_score,
       count(*) FILTER (WHERE is_fraud) AS flagged_count
FROM tx JOIN predictions p ON p.transaction_id = tx.id
GROUP BY tx.department
"""


def latest_predictions(preds: DataFrame) -> DataFrame:
    """The latest prediction of each transaction (greatest created_at, then id).

    A hash aggregate with ``max_by``; partial aggregation runs map-side so a
    transaction with many re-scorings never gathers them in one place.
    """
    ordering = F.struct("created_at", "id")
    return preds.groupBy("transaction_id").agg(
        F.max_by(F.struct("anomaly_score", "is_fraud", "id", "created_at"), ordering).alias("latest")
    ).select("transaction_id", "latest.*")


def department_metrics_latest(spark: SparkSession, data_dir: str, start: datetime | None = None,
                              end: datetime | None = None) -> DataFrame:
    """Each transaction in the window once, with its latest prediction if any."""
    tx = tables.transactions(spark, data_dir, ["department", "transaction_amount"], *window_bounds(start, end))
    latest = latest_predictions(tables.predictions(spark, data_dir))
    joined = tx.join(latest, tx.id == latest.transaction_id, "left")
    return (joined.groupBy(F.coalesce(F.nullif("department", F.lit("")), F.lit("Unknown")).alias("department"))
            .agg(F.count(F.lit(1)).alias("count"),
                 F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("total_amount"),
                 F.coalesce(F.avg("anomaly_score"), F.lit(0.0)).alias("average_anomaly_score"),
                 F.count_if(F.col("is_fraud")).alias("flagged_count")))


DEPARTMENT_METRICS_LATEST_SQL = f"""
WITH tx AS (SELECT DISTINCT id, department, transaction_amount, created_at FROM erp_transactions
            WHERE {WINDOW_SQL}),
     latest AS (SELECT transaction_id, anomaly_score, is_fraud FROM (
                  SELECT *, row_number() OVER (PARTITION BY transaction_id
                                               ORDER BY created_at DESC, id DESC) AS rn
                  FROM predictions) WHERE rn = 1)
SELECT coalesce(nullif(department, ''), 'Unknown') AS department, count(*) AS count,
       coalesce(sum(transaction_amount), 0.0) AS total_amount,
       coalesce(avg(anomaly_score), 0.0) AS average_anomaly_score,
       count(*) FILTER (WHERE is_fraud) AS flagged_count
FROM tx LEFT JOIN latest ON latest.transaction_id = tx.id
GROUP BY 1
"""


def alert_lifecycle_counts(spark: SparkSession, data_dir: str, start: datetime | None = None,
                           end: datetime | None = None) -> DataFrame:
    """Alerts per stored status among alerts created in the window."""
    alerts = filter_window(tables.alerts(spark, data_dir), "created_at", start, end)
    return alerts.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


ALERT_LIFECYCLE_COUNTS_SQL = f"""
SELECT status, count(*) AS count FROM alerts WHERE {WINDOW_SQL} GROUP BY status
"""


def model_performance_summary(spark: SparkSession, data_dir: str, start: datetime | None = None,
                              end: datetime | None = None, threshold: float = 0.5) -> DataFrame:
    """Count, mean and maximum of stored scores in the window, and how many reach the threshold."""
    preds = filter_window(tables.predictions(spark, data_dir), "created_at", start, end)
    agg = preds.agg(
        F.count(F.lit(1)).alias("total_predictions"),
        F.coalesce(F.avg("anomaly_score"), F.lit(0.0)).alias("average_score"),
        F.coalesce(F.max("anomaly_score"), F.lit(0.0)).alias("max_score"),
        F.count_if(F.col("anomaly_score") >= threshold).alias("high_confidence_anomalies"))
    return agg.withColumn("low_confidence_normal",
                          F.col("total_predictions") - F.col("high_confidence_anomalies"))


MODEL_PERFORMANCE_SUMMARY_SQL = f"""
SELECT count(*) AS total_predictions, coalesce(avg(anomaly_score), 0.0) AS average_score,
       coalesce(max(anomaly_score), 0.0) AS max_score,
       count(*) FILTER (WHERE anomaly_score >= 0.5) AS high_confidence_anomalies,
       count(*) - count(*) FILTER (WHERE anomaly_score >= 0.5) AS low_confidence_normal
FROM predictions WHERE {WINDOW_SQL}
"""


# ---------------------------------------------------------------- table counts


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each application table (transactions counted by distinct id)."""
    parts = [
        tables.transactions(spark, data_dir, ["id"]).select(F.lit("transactions").alias("table_name")),
        tables.predictions(spark, data_dir).select(F.lit("predictions").alias("table_name")),
        tables.alerts(spark, data_dir).select(F.lit("alerts").alias("table_name")),
        tables.vendor_profiles(spark, data_dir).select(F.lit("vendors").alias("table_name")),
        tables.audit_logs(spark, data_dir).select(F.lit("audit_logs").alias("table_name")),
    ]
    counts = [p.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count")) for p in parts]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    # empty tables still report a row
    names = spark.createDataFrame([(n,) for n in ("transactions", "predictions", "alerts", "vendors", "audit_logs")],
                                  "table_name string")
    return (names.join(out, "table_name", "left")
            .select("table_name", F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count")))


TABLE_ROW_COUNTS_SQL = """
SELECT 'transactions' AS table_name, count(DISTINCT id) AS row_count FROM erp_transactions
UNION ALL SELECT 'predictions', count(*) FROM predictions
UNION ALL SELECT 'alerts', count(*) FROM alerts
UNION ALL SELECT 'vendors', count(*) FROM vendor_profiles
UNION ALL SELECT 'audit_logs', count(*) FROM audit_logs
"""


def kpi_reconciliation(spark: SparkSession, data_dir: str, start: datetime | None = None,
                       end: datetime | None = None) -> DataFrame:
    """All-time rows, window rows and the matching KPI, per table, in one scan each."""
    win = in_window("created_at", start, end)
    tx = tables.transactions(spark, data_dir, ["vendor_id", "created_at"])
    tx_row = tx.agg(
        F.count(F.lit(1)).alias("all_time_rows"),
        F.count_if(win).alias("window_rows"),
        F.count_distinct(F.when(win, F.col("vendor_id"))).alias("vendors_kpi"))
    preds = tables.predictions(spark, data_dir).agg(
        F.count(F.lit(1)).alias("all_time_rows"),
        F.count_if(win).alias("window_rows"),
        F.count_if(win & F.col("is_fraud")).alias("kpi_value"))
    alerts = tables.alerts(spark, data_dir).agg(
        F.count(F.lit(1)).alias("all_time_rows"),
        F.count_if(win).alias("window_rows"),
        F.count_if(win & (F.col("status") == "OPEN")).alias("kpi_value"))
    vendors = tables.vendor_profiles(spark, data_dir).agg(F.count(F.lit(1)).alias("all_time_rows"))
    audit = tables.audit_logs(spark, data_dir).agg(
        F.count(F.lit(1)).alias("all_time_rows"), F.count_if(win).alias("window_rows"))
    null_long = F.lit(None).cast("bigint")
    rows = [
        tx_row.select(F.lit("transactions").alias("table_name"), "all_time_rows", "window_rows",
                      F.col("window_rows").alias("kpi_value")),
        preds.select(F.lit("predictions").alias("table_name"), "all_time_rows", "window_rows", "kpi_value"),
        alerts.select(F.lit("alerts").alias("table_name"), "all_time_rows", "window_rows", "kpi_value"),
        _one_row(vendors, tx_row.select("vendors_kpi")).select(
            F.lit("vendors").alias("table_name"), "all_time_rows", null_long.alias("window_rows"),
            F.col("vendors_kpi").alias("kpi_value")),
        audit.select(F.lit("audit_logs").alias("table_name"), "all_time_rows", "window_rows",
                     null_long.alias("kpi_value")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


KPI_RECONCILIATION_SQL = f"""
WITH tx AS (SELECT DISTINCT id, vendor_id, created_at FROM erp_transactions)
SELECT 'transactions' AS table_name, count(*) AS all_time_rows,
       count(*) FILTER (WHERE {WINDOW_SQL}) AS window_rows,
       count(*) FILTER (WHERE {WINDOW_SQL}) AS kpi_value FROM tx
UNION ALL
SELECT 'predictions', count(*), count(*) FILTER (WHERE {WINDOW_SQL}),
       count(*) FILTER (WHERE {WINDOW_SQL} AND is_fraud) FROM predictions
UNION ALL
SELECT 'alerts', count(*), count(*) FILTER (WHERE {WINDOW_SQL}),
       count(*) FILTER (WHERE {WINDOW_SQL} AND status = 'OPEN') FROM alerts
UNION ALL
SELECT 'vendors', (SELECT count(*) FROM vendor_profiles), NULL,
       count(DISTINCT vendor_id) FILTER (WHERE {WINDOW_SQL}) FROM tx
UNION ALL
SELECT 'audit_logs', count(*), count(*) FILTER (WHERE {WINDOW_SQL}), NULL FROM audit_logs
"""


# ---------------------------------------------------------------- boards


def upload_summary(spark: SparkSession, data_dir: str, start: datetime | None = None,
                   end: datetime | None = None) -> DataFrame:
    """Total, flagged, high-risk, mean score and flagged percentage of predictions in the window."""
    preds = filter_window(tables.predictions(spark, data_dir), "created_at", start, end)
    agg = preds.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_fraud")).alias("flagged"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_risk"),
        F.avg("anomaly_score").alias("average_score"))
    return agg.withColumn("flagged_pct", F.when(F.col("total") == 0, F.lit(0.0))
                          .otherwise(F.lit(100.0) * F.col("flagged") / F.col("total")))


UPLOAD_SUMMARY_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE is_fraud) AS flagged,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high_risk, avg(anomaly_score) AS average_score,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE is_fraud) / count(*) END AS flagged_pct
FROM predictions WHERE {WINDOW_SQL}
"""


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions per non-null risk level, numbered largest first."""
    counts = (tables.predictions(spark, data_dir).where(F.col("risk_level").isNotNull())
              .groupBy("risk_level").agg(F.count(F.lit(1)).alias("count")))
    ranked = with_positions(counts, [F.col("count").desc(), F.col("risk_level").asc()])
    return ranked.select("position", "risk_level", "count")


RISK_LEVEL_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, risk_level) AS position, risk_level, count(*) AS count
FROM predictions WHERE risk_level IS NOT NULL GROUP BY risk_level
"""


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert board figures: total, open, investigating, closed, critical, high."""
    a = tables.alerts(spark, data_dir)
    st, lv = F.col("status"), F.col("risk_level")
    return a.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(st == "OPEN").alias("open"),
        F.count_if(st == "INVESTIGATING").alias("investigating"),
        F.count_if(st.isin("RESOLVED", "DISMISSED")).alias("closed"),
        F.count_if(lv == "CRITICAL").alias("critical"),
        F.count_if(lv == "HIGH").alias("high"))


ALERT_SUMMARY_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'OPEN') AS open,
       count(*) FILTER (WHERE status = 'INVESTIGATING') AS investigating,
       count(*) FILTER (WHERE status IN ('RESOLVED', 'DISMISSED')) AS closed,
       count(*) FILTER (WHERE risk_level = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high
FROM alerts
"""


def vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor board figures: total, blacklisted, watchlisted, mean reputation, total alerts."""
    v = tables.vendor_profiles(spark, data_dir)
    return v.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_blacklisted")).alias("blacklisted"),
        F.count_if(F.col("is_watchlist")).alias("watchlisted"),
        F.avg("reputation_score").alias("average_reputation"),
        F.sum("historical_alerts_count").cast("bigint").alias("total_alerts"))


VENDOR_SUMMARY_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE is_blacklisted) AS blacklisted,
       count(*) FILTER (WHERE is_watchlist) AS watchlisted, avg(reputation_score) AS average_reputation,
       CAST(sum(historical_alerts_count) AS BIGINT) AS total_alerts
FROM vendor_profiles
"""


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width bins on [0, 1], the last closed; every bin reported.

    The bin index from ``floor(s * bins)`` is corrected by one where
    rounding puts a score on the wrong side of the edge ``i / bins``.
    """
    s = F.col("anomaly_score")
    preds = tables.predictions(spark, data_dir).where(s.isNotNull() & (s >= 0.0) & (s <= 1.0))
    raw = F.least(F.floor(s * bins).cast("int"), F.lit(bins - 1))
    fixed = (F.when((raw < bins - 1) & (s >= (raw + 1) / F.lit(float(bins))), raw + 1)
             .when(s < raw / F.lit(float(bins)), raw - 1)
             .otherwise(raw))
    counts = preds.groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    # at most `bins` rows on each side
    out = grid.join(F.broadcast(counts), "bin", "left")
    return out.select(
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
        F.coalesce("count", F.lit(0).cast("bigint")).alias("count"))


SCORE_HISTOGRAM_SQL = """
WITH b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(50)),
     s AS (SELECT anomaly_score AS s FROM predictions
           WHERE anomaly_score IS NOT NULL AND anomaly_score >= 0 AND anomaly_score <= 1)
SELECT b.bin, b.bin / 50.0 AS lower, (b.bin + 1) / 50.0 AS upper,
       (SELECT count(*) FROM s WHERE s.s >= b.bin / 50.0
          AND (s.s < (b.bin + 1) / 50.0 OR (b.bin = 49 AND s.s <= 1.0))) AS count
FROM b
"""


def top_flagged_transactions(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Top-n flagged predictions by score with their transaction's time and amount.

    The top n are taken per partition and merged (bounded by n); the
    transaction table is then cut to those ids by a broadcast semi join
    before the dedup, so it is never shuffled whole.
    """
    preds = tables.predictions(spark, data_dir)
    cand = preds.where(F.col("is_fraud") & F.col("anomaly_score").isNotNull())
    top = (cand.orderBy(F.col("anomaly_score").desc(), F.col("id").asc()).limit(n)
           .select(F.col("id").alias("prediction_id"), "transaction_id", "anomaly_score", "risk_level"))
    ranked = with_positions(top, [F.col("anomaly_score").desc(), F.col("prediction_id").asc()], name="rank")
    raw_tx = tables.read_table(spark, data_dir, "erp_transactions").select("id", "posting_time", "transaction_amount")
    wanted = raw_tx.join(F.broadcast(top.select(F.col("transaction_id").alias("id"))), "id", "left_semi")
    tx = wanted.dropDuplicates(["id"])
    out = ranked.join(tx, ranked.transaction_id == tx.id, "left")
    return out.select(F.col("rank").cast("int").alias("rank"), "prediction_id", "posting_time",
                      "transaction_amount", bands.round_score("anomaly_score").alias("anomaly_score"),
                      "risk_level")


TOP_FLAGGED_TRANSACTIONS_SQL = """
WITH tx AS (SELECT DISTINCT id, posting_time, transaction_amount FROM erp_transactions),
     top AS (SELECT id, transaction_id, anomaly_score, risk_level,
                    row_number() OVER (ORDER BY anomaly_score DESC, id ASC) AS rank
             FROM predictions WHERE is_fraud AND anomaly_score IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, top.id AS prediction_id, tx.posting_time, tx.transaction_amount,
       round(top.anomaly_score, 4) AS anomaly_score, top.risk_level
FROM top LEFT JOIN tx ON tx.id = top.transaction_id
WHERE rank <= 50
"""


def first_flagged_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Preview: the first flagged predictions in id order (a bounded top-n)."""
    preds = tables.predictions(spark, data_dir)
    return (preds.where(F.col("is_fraud")).orderBy("id").limit(n)
            .select("id", "transaction_id", "anomaly_score", "risk_level", "created_at"))


FIRST_FLAGGED_ROWS_SQL = """
SELECT id, transaction_id, anomaly_score, risk_level, created_at FROM predictions
WHERE is_fraud ORDER BY id LIMIT 10
"""


def scores_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored score numbered by its place in (created_at, id) order."""
    preds = tables.predictions(spark, data_dir).select("id", "anomaly_score", "created_at")
    ranked = with_positions(preds, [F.col("created_at").asc(), F.col("id").asc()])
    return ranked.select("position", "id", "anomaly_score")


SCORES_BY_POSITION_SQL = """
SELECT row_number() OVER (ORDER BY created_at, id) AS position, id, anomaly_score FROM predictions
"""


# ---------------------------------------------------------------- bands


def risk_level_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band, alert message and fraud flag recomputed from each stored score."""
    p = tables.predictions(spark, data_dir)
    level = bands.risk_level("anomaly_score")
    return p.select("id", level.alias("risk_level"), bands.alert_message(level).alias("alert_message"),
                    bands.is_fraud("anomaly_score").alias("is_fraud"))


RISK_LEVEL_BANDS_SQL = """
SELECT id,
  CASE WHEN anomaly_score >= 0.8 THEN 'HIGH' WHEN anomaly_score >= 0.5 THEN 'MEDIUM'
       WHEN anomaly_score IS NOT NULL THEN 'LOW' END AS risk_level,
  CASE WHEN anomaly_score >= 0.8 THEN '⚠️  High-risk transaction flagged. Immediate review required.'
       WHEN anomaly_score >= 0.5 THEN '🔶 Moderate risk detected. Manual verification recommended.'
       WHEN anomaly_score IS NOT NULL THEN '✅ Transaction appears normal. No action required.' END AS alert_message,
  anomaly_score >= 0.5 AS is_fraud
FROM predictions
"""


def risk_level_legacy_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The old right-closed banding of each stored score."""
    p = tables.predictions(spark, data_dir)
    return p.select("id", bands.legacy_risk_level("anomaly_score").alias("risk_level"))


RISK_LEVEL_LEGACY_BANDS_SQL = """
SELECT id, CASE WHEN anomaly_score > -0.01 AND anomaly_score <= 0.5 THEN 'LOW'
                WHEN anomaly_score > 0.5 AND anomaly_score <= 0.8 THEN 'MEDIUM'
                WHEN anomaly_score > 0.8 AND anomaly_score <= 1.01 THEN 'HIGH' END AS risk_level
FROM predictions
"""


def risk_level_four_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-level diagnostic banding of each stored score."""
    p = tables.predictions(spark, data_dir)
    return p.select("id", bands.four_band_risk_level("anomaly_score").alias("risk_level"))


RISK_LEVEL_FOUR_BANDS_SQL = """
SELECT id, CASE WHEN anomaly_score >= 0.8 THEN 'CRITICAL' WHEN anomaly_score >= 0.5 THEN 'HIGH'
                WHEN anomaly_score >= 0.2 THEN 'MEDIUM' WHEN anomaly_score IS NOT NULL THEN 'LOW' END AS risk_level
FROM predictions
"""


def vendor_reputation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display band of each vendor's reputation."""
    v = tables.vendor_profiles(spark, data_dir)
    return v.select("id", "vendor_id", "reputation_score", bands.reputation_band("reputation_score").alias("band"))


VENDOR_REPUTATION_BANDS_SQL = """
SELECT id, vendor_id, reputation_score,
  CASE WHEN reputation_score >= 80 THEN 'Good' WHEN reputation_score >= 50 THEN 'Fair'
       WHEN reputation_score >= 30 THEN 'Poor' ELSE 'Critical' END AS band
FROM vendor_profiles
"""


# ---------------------------------------------------------------- approximate


def approx_daily_vendor_count(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact transactions, HyperLogLog++ estimate of active vendors.

    The sketch merges map-side, so a day with billions of rows costs one
    small register array per task instead of a distinct shuffle.
    """
    tx = tables.transactions(spark, data_dir, ["vendor_id", "created_at"])
    v = F.col("vendor_id")
    key = F.when(v.isNotNull() & (v != ""), F.lower(v))
    return (tx.groupBy(utc_date("created_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.approx_count_distinct(key, rsd).cast("double").alias("distinct_vendors")))


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per model version: count and approximate 50/90/99th percentiles of the score.

    ``percentile_approx`` keeps a mergeable quantile summary per group
    (rank error at most n/accuracy) and returns stored values.
    """
    p = tables.predictions(spark, data_dir).where(F.col("anomaly_score").isNotNull())
    q = F.percentile_approx("anomaly_score", [0.5, 0.9, 0.99], accuracy)
    return (p.groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("model_version", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def score_parity(spark: SparkSession, data_dir: str, atol: float = 0.001) -> DataFrame:
    """Do re-scorings reproduce the first score? One row of agreement counts."""
    p = tables.predictions(spark, data_dir).where(F.col("anomaly_score").isNotNull())
    order = F.struct("created_at", "id")
    per_tx = (p.groupBy("transaction_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.min_by("anomaly_score", order).alias("first"),
                   F.max_by("anomaly_score", order).alias("latest"))
              .where(F.col("n") >= 2)
              .select(F.abs(F.col("latest") - F.col("first")).alias("d")))
    return per_tx.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.max("d"), F.lit(0.0)).alias("max_abs_diff"),
        F.count_if(F.col("d") <= atol).alias("matching"),
        F.count_if(F.col("d") > atol).alias("mismatching"))


SCORE_PARITY_SQL = """
WITH s AS (SELECT transaction_id,
                  arg_min(anomaly_score, (created_at, id)) AS first,
                  arg_max(anomaly_score, (created_at, id)) AS latest, count(*) AS n
           FROM predictions WHERE anomaly_score IS NOT NULL GROUP BY transaction_id),
     d AS (SELECT abs(latest - first) AS d FROM s WHERE n >= 2)
SELECT count(*) AS transactions, coalesce(max(d), 0.0) AS max_abs_diff,
       count(*) FILTER (WHERE d <= 0.001) AS matching, count(*) FILTER (WHERE d > 0.001) AS mismatching
FROM d
"""


# ---------------------------------------------------------------- score drift

DRIFT_EDGES = [0.0, 0.05, *[i / 10 for i in range(1, 10)]]
DRIFT_FLOOR = 0.0001


def score_drift_by_day(spark: SparkSession, data_dir: str, start: str = "2024-01-01 00:00:00",
                       end: str = "2024-01-28 23:59:59.999999") -> DataFrame:
    """Population stability index of each day's scores against a reference period.

    A score belongs to the last bin whose lower edge it reaches. Shares under
    ``DRIFT_FLOOR`` count as that, so empty bins have a finite weight. Both
    shares come from one aggregate of a row for each day.
    """
    score = F.col("anomaly_score")
    bins = range(len(DRIFT_EDGES))
    number = sum((score >= edge).cast("int") for edge in DRIFT_EDGES[1:])
    used = tables.predictions(spark, data_dir).where(score.between(0, 1)).select(
        utc_date("created_at").alias("date"), number.alias("bin"),
        F.col("created_at").between(F.to_timestamp(F.lit(f"{start}+00:00")), F.to_timestamp(F.lit(f"{end}+00:00")))
        .alias("reference"))
    days = used.groupBy("date").agg(
        F.count("*").alias("scored"), *[F.count_if(F.col("bin") == b).alias(f"n{b}") for b in bins],
        *[F.count_if((F.col("bin") == b) & F.col("reference")).alias(f"r{b}") for b in bins])
    reference = days.agg(*[F.sum(f"r{b}").alias(f"q{b}") for b in bins])  # one row
    total = sum(F.col(f"q{b}") for b in bins)

    def part(b: int) -> Column:
        p = F.greatest(F.col(f"n{b}") / F.col("scored"), F.lit(DRIFT_FLOOR))
        q = F.greatest(F.try_divide(F.col(f"q{b}"), total), F.lit(DRIFT_FLOOR))
        return (p - q) * F.ln(p / q)

    return days.crossJoin(F.broadcast(reference)).select(
        "date", "scored", F.when(total > 0, sum(part(b) for b in bins)).alias("psi"))


SCORE_DRIFT_BY_DAY_SQL = """
WITH s AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, least(CASE WHEN anomaly_score < 0.05 THEN 0
             WHEN anomaly_score < 0.1 THEN 1 WHEN anomaly_score < 0.2 THEN 2 WHEN anomaly_score < 0.3 THEN 3
             WHEN anomaly_score < 0.4 THEN 4 WHEN anomaly_score < 0.5 THEN 5 WHEN anomaly_score < 0.6 THEN 6
             WHEN anomaly_score < 0.7 THEN 7 WHEN anomaly_score < 0.8 THEN 8 WHEN anomaly_score < 0.9 THEN 9 ELSE 10 END, 10) AS b,
             created_at BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-01-28 23:59:59.999999+00' AS ref
           FROM predictions WHERE anomaly_score BETWEEN 0 AND 1),
q AS (SELECT i.b, greatest(count(s.b) / (SELECT count(*) FROM s WHERE ref), 0.0001) AS q
      FROM range(11) i(b) LEFT JOIN s ON s.b = i.b AND ref GROUP BY i.b),
d AS (SELECT date, count(*) AS scored FROM s GROUP BY date),
p AS (SELECT d.date, d.scored, q.q, greatest((SELECT count(*) FROM s WHERE s.date = d.date AND s.b = q.b) / d.scored, 0.0001) AS p
      FROM d, q)
SELECT date, scored, sum((p - q) * ln(p / q)) AS psi FROM p GROUP BY date, scored
"""
