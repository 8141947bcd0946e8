"""Rule evaluation, vendor profiles and vendor state jobs.

The rule inputs are the predictions with a score joined to their
transaction (one row per transaction id). Profiles are matched on
``lower(vendor_id)``; see :mod:`riskledger.operators.vendors`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskledger.functions import rules
from riskledger.operators import vendors as V
from riskledger.params import DEFAULT_PARAMS, RiskParams
from riskledger.session import new_run_dir, stored_table, work_dir
from riskledger.sources import tables
from riskledger.sources.ledger import Ledger, Run


def rule_inputs_from(preds: DataFrame, tx: DataFrame) -> DataFrame:
    """Scored predictions joined to their transaction, with the rule inputs.

    ``preds``: id, transaction_id, anomaly_score, is_fraud, top_risk_factors,
    created_at. ``tx``: one row per id with vendor_id, department,
    transaction_amount.
    """
    p = preds.where(F.col("anomaly_score").isNotNull()).select(
        F.col("id").alias("prediction_id"), "transaction_id", "anomaly_score", "is_fraud",
        "top_risk_factors", "created_at")
    t = tx.select(F.col("id").alias("tx_id"), "vendor_id", "department", "transaction_amount")
    return with_rule_inputs(p.join(t, p.transaction_id == t.tx_id, "inner").drop("tx_id"))


def with_rule_inputs(scored: DataFrame) -> DataFrame:
    """Scored predictions that hold their transaction's columns, with what the rules read."""
    return scored.withColumns({
        "s": F.col("anomaly_score"),
        "amount": F.coalesce(F.col("transaction_amount"), F.lit(0.0)),
        "vendor": F.coalesce(F.col("vendor_id"), F.lit("")),
        "vendor_key": V.vendor_key("vendor_id"),
    })


def rule_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions with a non-null score, inner-joined to their transaction."""
    return rule_inputs_from(tables.predictions(spark, data_dir), rule_transactions(spark, data_dir))


def rule_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction columns the rules read, one row per id."""
    return tables.transactions(spark, data_dir, ["vendor_id", "department", "transaction_amount"])


def evaluated_rules(spark: SparkSession, data_dir: str, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Rule inputs with the stored profile and r1..r10."""
    inputs = V.attach_profiles(rule_inputs(spark, data_dir), tables.vendor_profiles(spark, data_dir))
    return rules.add_rule_flags(inputs, params)


def risk_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rule outcomes per scored prediction, with the stored vendor profile."""
    return evaluated_rules(spark, data_dir).select("prediction_id", *rules.RULES)


def risk_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity level, fired rule names and alert decision per scored prediction."""
    out = rules.add_assessment(evaluated_rules(spark, data_dir))
    return out.select("prediction_id", "risk_level", "rules_triggered", "raises_alert")


def risk_mitigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended mitigation text per scored prediction."""
    out = rules.add_assessment(evaluated_rules(spark, data_dir))
    return out.select("prediction_id", "mitigation_action")


RULE_FLAGS_CTE = """
WITH tx AS (SELECT DISTINCT id, vendor_id, department, transaction_amount FROM erp_transactions),
prof AS (SELECT lower(vendor_id) AS k, arg_min(is_blacklisted, id) AS bl, arg_min(is_watchlist, id) AS wl,
                arg_min(reputation_score, id) AS rep, arg_min(historical_alerts_count, id) AS al
         FROM vendor_profiles GROUP BY 1),
base AS (SELECT p.id AS prediction_id, p.anomaly_score AS s, coalesce(tx.transaction_amount, 0.0) AS a,
                tx.department AS d, coalesce(tx.vendor_id, '') AS v, p.top_risk_factors AS f
         FROM predictions p JOIN tx ON p.transaction_id = tx.id WHERE p.anomaly_score IS NOT NULL),
j AS (SELECT base.*, prof.* FROM base LEFT JOIN prof ON v <> '' AND prof.k = lower(v)),
f1 AS (SELECT prediction_id,
  coalesce(s >= 0.8, false) AS r1,
  coalesce(a >= 50000 AND s >= 0.3, false) AS r2,
  coalesce(lower(d) = 'procurement' AND s >= 0.5, false) AS r3,
  coalesce((starts_with(lower(v), 'susp') OR lower(v) = 'unknown') AND s >= 0.4, false) AS r4,
  coalesce(coalesce(list_filter(f, lambda x: x.feature = 'Amount')[1].influence, 0.0) > 0 AND s >= 0.5, false) AS r5,
  coalesce(bl, false) AS r6, coalesce(wl, false) AS r7,
  coalesce(rep < 30, false) AS r8_high, coalesce(rep >= 30 AND rep < 50, false) AS r8_medium,
  coalesce(al >= 3, false) AS r9, s
  FROM j),
flags AS (SELECT prediction_id, r1, r2, r3, r4, r5, r6, r7, r8_high, r8_medium, r9,
  NOT (r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r7 OR r8_high OR r8_medium OR r9) AND s >= 0.5 AS r10
  FROM f1)
"""

RISK_RULE_FLAGS_SQL = RULE_FLAGS_CTE + """
SELECT prediction_id, r1, r2, r3, r4, r5, r6, r7, r8_high, r8_medium, r9, r10 FROM flags
"""

LEVEL_SQL = """CASE WHEN r1 OR r6 THEN 'CRITICAL' WHEN r2 OR r3 OR r7 OR r8_high THEN 'HIGH'
       WHEN r4 OR r5 OR r8_medium OR r9 OR r10 THEN 'MEDIUM' ELSE 'LOW' END"""

NAMES_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN {r} THEN '{rules.RULE_NAMES[r]}' END" for r in rules.RULES) + "], lambda x: x IS NOT NULL)"

ACTIONS_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN {r} THEN '{rules.RULE_ACTIONS[r]}' END" for r in rules.RULES) + "], lambda x: x IS NOT NULL)"

RISK_ASSESSMENT_SQL = RULE_FLAGS_CTE + f"""
SELECT prediction_id, {LEVEL_SQL} AS risk_level, {NAMES_SQL} AS rules_triggered,
       {LEVEL_SQL} IN ('HIGH', 'CRITICAL') AS raises_alert
FROM flags
"""

RISK_MITIGATION_SQL = RULE_FLAGS_CTE + f"""
SELECT prediction_id,
       CASE WHEN len({ACTIONS_SQL}) = 0 THEN '{rules.NO_ACTION}'
            ELSE array_to_string({ACTIONS_SQL}, ' | ') END AS mitigation_action
FROM flags
"""


# ---------------------------------------------------------------- profiles


def transaction_vendor_profile(spark: SparkSession, data_dir: str,
                               params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Each transaction with its vendor's profile, or the profile a new vendor would get."""
    tx = tables.transactions(spark, data_dir, ["vendor_id"]).withColumn(
        "vendor_key", V.vendor_key("vendor_id"))
    joined = V.with_auto_profile(V.attach_profiles(tx, tables.vendor_profiles(spark, data_dir)), params)
    return joined.select(
        "id", "vendor_id", "has_profile",
        F.col("p_reputation").alias("reputation_score"),
        F.col("p_blacklisted").alias("is_blacklisted"),
        F.col("p_watchlist").alias("is_watchlist"),
        F.col("p_alerts").alias("historical_alerts_count"),
        F.col("p_total").alias("total_transactions_count"),
        F.col("p_rate").alias("historical_fraud_rate"))


TRANSACTION_VENDOR_PROFILE_SQL = """
WITH tx AS (SELECT DISTINCT id, vendor_id FROM erp_transactions),
prof AS (SELECT lower(vendor_id) AS k, arg_min(reputation_score, id) AS rep, arg_min(is_blacklisted, id) AS bl,
                arg_min(is_watchlist, id) AS wl, arg_min(historical_alerts_count, id) AS al,
                arg_min(total_transactions_count, id) AS tt, arg_min(historical_fraud_rate, id) AS fr
         FROM vendor_profiles GROUP BY 1)
SELECT tx.id, tx.vendor_id, prof.k IS NOT NULL AS has_profile,
  CASE WHEN prof.k IS NOT NULL THEN rep WHEN coalesce(tx.vendor_id, '') <> '' THEN 90.0 END AS reputation_score,
  CASE WHEN prof.k IS NOT NULL THEN bl WHEN coalesce(tx.vendor_id, '') <> '' THEN false END AS is_blacklisted,
  CASE WHEN prof.k IS NOT NULL THEN wl WHEN coalesce(tx.vendor_id, '') <> '' THEN false END AS is_watchlist,
  CASE WHEN prof.k IS NOT NULL THEN al WHEN coalesce(tx.vendor_id, '') <> '' THEN 0 END AS historical_alerts_count,
  CASE WHEN prof.k IS NOT NULL THEN tt WHEN coalesce(tx.vendor_id, '') <> '' THEN 0 END AS total_transactions_count,
  CASE WHEN prof.k IS NOT NULL THEN fr WHEN coalesce(tx.vendor_id, '') <> '' THEN 0.0 END AS historical_fraud_rate
FROM tx LEFT JOIN prof ON coalesce(tx.vendor_id, '') <> '' AND prof.k = lower(tx.vendor_id)
"""


def new_vendor_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor keys seen on transactions that no profile holds yet."""
    tx = tables.transactions(spark, data_dir, ["vendor_id", "created_at"]).withColumn(
        "vendor_key", V.vendor_key("vendor_id")).where(F.col("vendor_key").isNotNull())
    known = tables.vendor_profiles(spark, data_dir).where(F.col("vendor_id").isNotNull()).select(
        F.lower("vendor_id").alias("vendor_key"))
    fresh = tx.join(known, "vendor_key", "left_anti")
    return fresh.groupBy("vendor_key").agg(
        F.min_by("vendor_id", F.struct("created_at", "id")).alias("vendor_id"),
        F.min("created_at").alias("first_seen_at"),
        F.count(F.lit(1)).alias("transactions"))


NEW_VENDOR_DETECTION_SQL = """
WITH tx AS (SELECT DISTINCT id, vendor_id, created_at FROM erp_transactions
            WHERE vendor_id IS NOT NULL AND vendor_id <> '')
SELECT lower(vendor_id) AS vendor_key, arg_min(vendor_id, (created_at, id)) AS vendor_id,
       min(created_at) AS first_seen_at, count(*) AS transactions
FROM tx WHERE lower(vendor_id) NOT IN (SELECT lower(vendor_id) FROM vendor_profiles WHERE vendor_id IS NOT NULL)
GROUP BY 1
"""


# ---------------------------------------------------------------- running state


def vendor_running_state(spark: SparkSession, data_dir: str, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Vendor counters as each scored transaction saw them, as sequential processing would.

    Alerts are raised only by HIGH or CRITICAL outcomes, which never depend
    on the vendor's alert count, so one ordered scan per vendor gives the
    state exactly; no replay is needed.
    """
    inputs = V.attach_profiles(rule_inputs(spark, data_dir), tables.vendor_profiles(spark, data_dir))
    keyed = inputs.where(F.col("vendor_key").isNotNull()).withColumn("raise", rules.raises_alert(params))
    scanned = V.running_vendor_counts(keyed, {
        "n_before": F.lit(1).cast("bigint"),
        "alerts_before": F.col("raise").cast("bigint"),
        "fraud_before": F.coalesce(F.col("is_fraud"), F.lit(False)).cast("bigint"),
    })
    t0 = F.coalesce(F.col("p_total"), F.lit(0).cast("bigint"))
    a0 = F.coalesce(F.col("p_alerts"), F.lit(0).cast("bigint"))
    r0 = F.coalesce(F.col("p_rate"), F.lit(0.0))
    prior_t = t0 + F.col("n_before")
    return scanned.select(
        "prediction_id", "vendor_key",
        prior_t.alias("prior_transactions"),
        (a0 + F.col("alerts_before")).alias("prior_alerts"),
        F.when(prior_t == 0, r0).otherwise(
            (F.bround(r0 * t0, 0) + F.col("fraud_before")) / prior_t).alias("prior_fraud_rate"))


_RAISE_SQL = """coalesce(s >= 0.8, false) OR coalesce(a >= 50000 AND s >= 0.3, false)
  OR coalesce(lower(d) = 'procurement' AND s >= 0.5, false) OR coalesce(bl, false) OR coalesce(wl, false)
  OR coalesce(rep < 30, false)"""

VENDOR_RUNNING_STATE_SQL = f"""
WITH tx AS (SELECT DISTINCT id, vendor_id, department, transaction_amount FROM erp_transactions),
prof AS (SELECT lower(vendor_id) AS k, arg_min(is_blacklisted, id) AS bl, arg_min(is_watchlist, id) AS wl,
                arg_min(reputation_score, id) AS rep, arg_min(historical_alerts_count, id) AS al,
                arg_min(total_transactions_count, id) AS tt, arg_min(historical_fraud_rate, id) AS fr
         FROM vendor_profiles GROUP BY 1),
base AS (SELECT p.id AS prediction_id, p.created_at, p.is_fraud, p.anomaly_score AS s,
                coalesce(tx.transaction_amount, 0.0) AS a, tx.department AS d, lower(tx.vendor_id) AS vendor_key
         FROM predictions p JOIN tx ON p.transaction_id = tx.id
         WHERE p.anomaly_score IS NOT NULL AND tx.vendor_id IS NOT NULL AND tx.vendor_id <> ''),
j AS (SELECT base.*, prof.*, CAST(({_RAISE_SQL}) AS BIGINT) AS raise
      FROM base LEFT JOIN prof ON prof.k = base.vendor_key),
w AS (SELECT *, coalesce(count(*) OVER pw, 0) AS n_before,
             coalesce(sum(raise) OVER pw, 0) AS a_before,
             coalesce(sum(CAST(coalesce(is_fraud, false) AS BIGINT)) OVER pw, 0) AS f_before
      FROM j WINDOW pw AS (PARTITION BY vendor_key ORDER BY created_at, prediction_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT prediction_id, vendor_key, coalesce(tt, 0) + n_before AS prior_transactions,
       coalesce(al, 0) + a_before AS prior_alerts,
       CASE WHEN coalesce(tt, 0) + n_before = 0 THEN coalesce(fr, 0.0)
            ELSE (round_even(coalesce(fr, 0.0) * coalesce(tt, 0), 0) + f_before) / (coalesce(tt, 0) + n_before)
       END AS prior_fraud_rate
FROM w
"""


def generated_alerts_from(inputs: DataFrame, profiles: DataFrame,
                          params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Rule outcomes with the vendor state each transaction saw, for every scored prediction.

    A first-seen vendor gets the auto-created profile; r9 counts the stored
    alerts plus the alerts this run raised earlier for the same vendor. Whether
    a row raises an alert doesn't depend on r9, so the vendor's first few raising
    rows tell from where on it fires: each task passes on that many rows a vendor
    at most, and no vendor's rows are gathered or put in order.
    """
    staged = V.with_auto_profile(V.attach_profiles(inputs, profiles), params)
    order = Window.partitionBy("vendor_key").orderBy("created_at", "prediction_id")
    place = F.struct("created_at", "prediction_id")
    early = (staged.where(F.col("vendor_key").isNotNull() & rules.raises_alert(params))
             .select("vendor_key", "p_alerts", place.alias("full_from"), F.row_number().over(order).alias("nth"))
             .where(F.col("nth") <= params.vendor_alerts))
    full = early.where(F.col("nth") == params.vendor_alerts - F.col("p_alerts")).select("vendor_key", "full_from")
    many = (F.col("p_alerts") >= params.vendor_alerts) | F.coalesce(place > F.col("full_from"), F.lit(False))
    seen = staged.join(full, "vendor_key", "left")
    flagged = rules.add_rule_flags(seen, params, alerts_col=F.when(many, params.vendor_alerts))
    return rules.add_assessment(flagged)


def generated_alerts(spark: SparkSession, data_dir: str, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Rule outcomes of every scored prediction with the vendor state its transaction saw."""
    return generated_alerts_from(rule_inputs(spark, data_dir), tables.vendor_profiles(spark, data_dir), params)


def alert_generation(spark: SparkSession, data_dir: str, params: RiskParams = DEFAULT_PARAMS,
                     out_dir: str | None = None) -> DataFrame:
    """An OPEN alert for every HIGH or CRITICAL rule outcome.

    Below ``out_dir`` (default: a fresh folder in the shared working folder)
    the alerts are appended to ``alerts/`` and profiles for vendors that have
    none to ``vendor_profiles/``, both in the stored tables' format. What is
    stored there already isn't appended again, so a repeated run adds nothing.
    """
    work_dir(spark)
    out = out_dir or new_run_dir(spark, "alerts")
    raised = generated_alerts(spark, data_dir, params).where(F.col("raises_alert")).select(
        "prediction_id", "risk_level", F.lit("OPEN").alias("status"), "rules_triggered", "mitigation_action",
        "created_at").checkpoint(eager=True)
    _append_new(raised.select(F.xxhash64("prediction_id").alias("id"), *raised.columns,
                              F.lit(None).cast("timestamp").alias("updated_at")), f"{out}/alerts")
    zero = F.lit(0).cast("long")
    fresh = new_vendor_detection(spark, data_dir).select(
        F.xxhash64("vendor_key").alias("id"), "vendor_id", F.col("vendor_id").alias("name"),
        F.lit(params.auto_vendor_reputation).alias("reputation_score"), F.lit(False).alias("is_blacklisted"),
        F.lit(False).alias("is_watchlist"), zero.alias("historical_alerts_count"),
        zero.alias("total_transactions_count"), F.lit(0.0).alias("historical_fraud_rate"),
        F.lit(None).cast("timestamp").alias("last_transaction_at"), F.lit(None).cast("timestamp").alias("last_alert_at"),
        F.col("first_seen_at").alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"))
    _append_new(fresh, f"{out}/vendor_profiles")
    return raised


def _append_new(rows: DataFrame, path: str) -> None:
    """Append the rows whose id the table at ``path`` doesn't hold yet."""
    stored = stored_table(rows.sparkSession, path)
    if stored is not None:
        rows = rows.join(stored.select("id"), "id", "left_anti")
    rows.write.mode("append").parquet(path)


# ---------------------------------------------------------------- state refresh

def vendor_batch_stats(preds_with_tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per vendor key: predictions n, frauds f, alerted predictions a, latest times, first spelling.

    ``preds_with_tx`` holds prediction_id, created_at, is_fraud, vendor_id.
    Aggregates combine map-side, so a hot vendor costs one partial row per task.
    """
    per_pred = (alerts.groupBy("prediction_id")
                .agg(F.max("created_at").alias("alert_at")))
    return vendor_stats(preds_with_tx.join(per_pred, "prediction_id", "left"))


def vendor_stats(predictions: DataFrame) -> DataFrame:
    """``vendor_batch_stats`` of predictions that hold the time of their own alert, ``alert_at``."""
    return (predictions.withColumn("vendor_key", V.vendor_key("vendor_id"))
            .where(F.col("vendor_key").isNotNull())
            .groupBy("vendor_key")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.coalesce(F.col("is_fraud"), F.lit(False))).alias("f"),
                 F.count_if(F.col("alert_at").isNotNull()).alias("a"),
                 F.max("created_at").alias("max_tx_at"),
                 F.max("alert_at").alias("max_alert_at"),
                 F.min(F.struct("created_at", "prediction_id", "vendor_id")).alias("first")))


def add_up_vendor_stats(stats: DataFrame) -> DataFrame:
    """The stats of several batches as one row per vendor key, in whatever order the batches came."""
    return stats.groupBy("vendor_key").agg(
        *[F.sum(c).alias(c) for c in ("n", "f", "a")], F.max("max_tx_at").alias("max_tx_at"),
        F.max("max_alert_at").alias("max_alert_at"), F.min("first").alias("first"))


def merge_vendor_stats(profiles: DataFrame, stats: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Fold per-key batch stats into the profiles (closed form of the one-at-a-time update).

    Profiles sharing a key all receive the update; keys without a profile
    become auto-created vendors.
    """
    prof = profiles.withColumn("vendor_key", F.lower("vendor_id"))
    j = prof.join(stats, "vendor_key", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    old_t = F.col("total_transactions_count")
    hit = n > 0
    updated = j.select(
        "id", "vendor_id", "name", "reputation_score", "is_blacklisted", "is_watchlist",
        F.when(hit, F.col("historical_alerts_count") + F.col("a")).otherwise(F.col("historical_alerts_count"))
        .alias("historical_alerts_count"),
        F.when(hit, old_t + n).otherwise(old_t).alias("total_transactions_count"),
        F.when(hit, (F.bround(F.col("historical_fraud_rate") * old_t, 0) + F.col("f")) / (old_t + n))
        .otherwise(F.col("historical_fraud_rate")).alias("historical_fraud_rate"),
        F.when(hit, F.greatest("last_transaction_at", "max_tx_at")).otherwise(F.col("last_transaction_at"))
        .alias("last_transaction_at"),
        F.when(hit, F.greatest("last_alert_at", "max_alert_at")).otherwise(F.col("last_alert_at"))
        .alias("last_alert_at"),
        "created_at", "updated_at")
    known = prof.select("vendor_key").where(F.col("vendor_key").isNotNull()).distinct()
    fresh = stats.join(known, "vendor_key", "left_anti").select(
        F.xxhash64("vendor_key").alias("id"),
        F.col("first.vendor_id").alias("vendor_id"),
        F.col("first.vendor_id").alias("name"),
        F.lit(params.auto_vendor_reputation).alias("reputation_score"),
        F.lit(False).alias("is_blacklisted"),
        F.lit(False).alias("is_watchlist"),
        F.col("a").alias("historical_alerts_count"),
        F.col("n").alias("total_transactions_count"),
        (F.col("f") / F.col("n")).alias("historical_fraud_rate"),
        F.col("max_tx_at").alias("last_transaction_at"),
        F.col("max_alert_at").alias("last_alert_at"),
        F.col("first.created_at").alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"))
    return updated.unionByName(fresh)


def vendor_ledger(spark: SparkSession, data_dir: str, out: str) -> Ledger:
    """The vendor table kept below ``out``; its first version holds the profiles found there and then."""
    ledger = Ledger(spark, f"{out}/ledger")
    if not ledger.finished("start"):
        with ledger.run("start") as run:
            start = run.replace("starting_profiles", tables.vendor_profiles(spark, data_dir))
            run.replace("vendor_profiles", start)
    return ledger


def publish_vendor_batch(ledger: Ledger, run_id: str, stats: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> None:
    """Fold one batch's stats into the vendor table; a batch that was folded in before adds nothing.

    What all batches add up to is kept per vendor, so a batch costs the same
    however many came before, and the table doesn't depend on their order.
    """
    if not ledger.finished(run_id):
        with ledger.run(run_id) as run:
            fold_vendor_stats(run, stats, params)


def fold_vendor_stats(run: Run, stats: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> None:
    """Fold stats into the vendor table as a part of a run that writes other tables too."""
    before = run.ledger.read("vendor_totals")
    totals = run.replace("vendor_totals", add_up_vendor_stats(stats if before is None else before.unionByName(stats)))
    run.replace("vendor_profiles", merge_vendor_stats(run.ledger.read("starting_profiles"), totals, params))


def vendor_state_refresh(spark: SparkSession, data_dir: str, params: RiskParams = DEFAULT_PARAMS,
                         out_dir: str | None = None, run_id: str = "first") -> DataFrame:
    """Vendor profiles after folding in every prediction and its alerts.

    The vendor table is kept below ``out_dir`` (default: a fresh folder in the
    shared working folder). It starts from the profiles that the first run
    finds; each further ``run_id`` adds its predictions, and a ``run_id`` that
    was applied before adds nothing.
    """
    work_dir(spark)
    ledger = vendor_ledger(spark, data_dir, out_dir or new_run_dir(spark, "vendors"))
    p = tables.predictions(spark, data_dir).select(
        F.col("id").alias("prediction_id"), "transaction_id", "is_fraud", "created_at")
    tx = tables.transactions(spark, data_dir, ["vendor_id"]).select(F.col("id").alias("tx_id"), "vendor_id")
    preds_with_tx = p.join(tx, p.transaction_id == tx.tx_id, "inner").drop("tx_id")
    publish_vendor_batch(ledger, run_id, vendor_batch_stats(preds_with_tx, tables.alerts(spark, data_dir)), params)
    return ledger.read("vendor_profiles").drop("id", "updated_at")


VENDOR_STATE_REFRESH_SQL = """
WITH tx AS (SELECT DISTINCT id, vendor_id FROM erp_transactions),
al AS (SELECT prediction_id, max(created_at) AS alert_at FROM alerts GROUP BY 1),
pp AS (SELECT p.id, p.created_at, p.is_fraud, tx.vendor_id, lower(tx.vendor_id) AS k, al.alert_at
       FROM predictions p JOIN tx ON p.transaction_id = tx.id LEFT JOIN al ON al.prediction_id = p.id
       WHERE tx.vendor_id IS NOT NULL AND tx.vendor_id <> ''),
st AS (SELECT k, count(*) AS n, count(*) FILTER (WHERE coalesce(is_fraud, false)) AS f,
              count(alert_at) AS a, max(created_at) AS mt, max(alert_at) AS ma,
              arg_min(vendor_id, (created_at, id)) AS first_vid, min(created_at) AS first_at
       FROM pp GROUP BY k)
SELECT v.vendor_id, v.name, v.reputation_score, v.is_blacklisted, v.is_watchlist,
  CASE WHEN st.n > 0 THEN v.historical_alerts_count + st.a ELSE v.historical_alerts_count END,
  CASE WHEN st.n > 0 THEN v.total_transactions_count + st.n ELSE v.total_transactions_count END,
  CASE WHEN st.n > 0 THEN (round_even(v.historical_fraud_rate * v.total_transactions_count, 0) + st.f)
                          / (v.total_transactions_count + st.n)
       ELSE v.historical_fraud_rate END,
  CASE WHEN st.n > 0 THEN greatest(v.last_transaction_at, st.mt) ELSE v.last_transaction_at END,
  CASE WHEN st.n > 0 THEN greatest(v.last_alert_at, st.ma) ELSE v.last_alert_at END,
  v.created_at
FROM vendor_profiles v LEFT JOIN st ON st.k = lower(v.vendor_id)
UNION ALL
SELECT first_vid, first_vid, 90.0, false, false, a, n, f / n, mt, ma, first_at
FROM st WHERE k NOT IN (SELECT lower(vendor_id) FROM vendor_profiles WHERE vendor_id IS NOT NULL)
"""


ALERT_GENERATION_SQL = f"""
WITH tx AS (SELECT DISTINCT id, vendor_id, department, transaction_amount FROM erp_transactions),
prof AS (SELECT lower(vendor_id) AS k, arg_min(is_blacklisted, id) AS bl, arg_min(is_watchlist, id) AS wl,
                arg_min(reputation_score, id) AS rep, arg_min(historical_alerts_count, id) AS al
         FROM vendor_profiles GROUP BY 1),
base AS (SELECT p.id AS prediction_id, p.created_at, p.anomaly_score AS s, coalesce(tx.transaction_amount, 0.0) AS a,
                tx.department AS d, coalesce(tx.vendor_id, '') AS v, p.top_risk_factors AS f,
                CASE WHEN coalesce(tx.vendor_id, '') <> '' THEN lower(tx.vendor_id) END AS vk
         FROM predictions p JOIN tx ON p.transaction_id = tx.id WHERE p.anomaly_score IS NOT NULL),
j0 AS (SELECT base.*, prof.k,
         CASE WHEN prof.k IS NOT NULL THEN bl WHEN vk IS NOT NULL THEN false END AS bl,
         CASE WHEN prof.k IS NOT NULL THEN wl WHEN vk IS NOT NULL THEN false END AS wl,
         CASE WHEN prof.k IS NOT NULL THEN rep WHEN vk IS NOT NULL THEN 90.0 END AS rep,
         CASE WHEN prof.k IS NOT NULL THEN al WHEN vk IS NOT NULL THEN 0 END AS al
       FROM base LEFT JOIN prof ON vk IS NOT NULL AND prof.k = vk),
j AS (SELECT *, CAST(({_RAISE_SQL}) AS BIGINT) AS raise FROM j0),
w AS (SELECT *, al + coalesce(sum(raise) OVER (PARTITION BY vk ORDER BY created_at, prediction_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS hist FROM j),
f1 AS (SELECT prediction_id, created_at,
  coalesce(s >= 0.8, false) AS r1,
  coalesce(a >= 50000 AND s >= 0.3, false) AS r2,
  coalesce(lower(d) = 'procurement' AND s >= 0.5, false) AS r3,
  coalesce((starts_with(lower(v), 'susp') OR lower(v) = 'unknown') AND s >= 0.4, false) AS r4,
  coalesce(coalesce(list_filter(f, lambda x: x.feature = 'Amount')[1].influence, 0.0) > 0 AND s >= 0.5, false) AS r5,
  coalesce(bl, false) AS r6, coalesce(wl, false) AS r7,
  coalesce(rep < 30, false) AS r8_high, coalesce(rep >= 30 AND rep < 50, false) AS r8_medium,
  coalesce(hist >= 3, false) AS r9, s FROM w),
flags AS (SELECT *, NOT (r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r7 OR r8_high OR r8_medium OR r9) AND s >= 0.5 AS r10
          FROM f1)
SELECT prediction_id, {LEVEL_SQL} AS risk_level, 'OPEN' AS status, {NAMES_SQL} AS rules_triggered,
       CASE WHEN len({ACTIONS_SQL}) = 0 THEN '{rules.NO_ACTION}'
            ELSE array_to_string({ACTIONS_SQL}, ' | ') END AS mitigation_action,
       created_at
FROM flags WHERE {LEVEL_SQL} IN ('HIGH', 'CRITICAL')
"""
