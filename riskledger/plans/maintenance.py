"""Table maintenance: alert lifecycle, vendor change requests, audit rows.

Both request streams are ordered per key, but neither needs a per-key fold:

* Alert lifecycle. From OPEN the first INVESTIGATING request is accepted,
  then the first RESOLVED or DISMISSED request after it; from
  INVESTIGATING only the latter; RESOLVED, DISMISSED and unknown states
  accept nothing. Every other request is rejected. So each alert's final
  state comes from two conditional minima over its events - plain
  aggregates that combine map-side, whatever the number of events per
  alert.
* Vendor changes. Among well-formed requests only CREATE and DELETE
  change whether a key exists (CREATE makes it exist, DELETE removes it;
  either is rejected when it would change nothing). A request therefore
  sees the key existing exactly when the latest earlier CREATE/DELETE of
  the key was a CREATE (or, with none, when the stored table has it). The
  latest earlier CREATE/DELETE is a running maximum over the key's
  requests, computed by the range-partitioned ordered scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.operators.ordering import prefix_sums
from riskledger.params import DEFAULT_PARAMS
from riskledger.session import new_run_dir, work_dir
from riskledger.sources import tables

STATUSES = ("OPEN", "INVESTIGATING", "RESOLVED", "DISMISSED")
CLOSING = ("RESOLVED", "DISMISSED")


# ---------------------------------------------------------------- alert lifecycle


def lifecycle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-change requests, each event id once, target trimmed and upper-cased."""
    ev = tables.read_table(spark, data_dir, "alert_events").dropDuplicates(["event_id"])
    return ev.withColumn("target_norm", F.upper(F.trim(F.col("target"))))


def applied_lifecycle(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Per alert: start state, accepted INVESTIGATING move (t1), accepted closing move (t2), counts."""
    start = alerts.select(F.col("id").alias("alert_id"), F.upper("status").alias("start"),
                          F.col("updated_at").alias("stored_updated_at"))
    ev = events.join(start, "alert_id", "inner")
    order = F.struct("ts", "event_id")
    first_inv = ev.where((F.col("start") == "OPEN") & (F.col("target_norm") == "INVESTIGATING")) \
        .groupBy("alert_id").agg(F.min(order).alias("t1"))
    with_t1 = ev.join(first_inv, "alert_id", "left")
    after = F.when(F.col("start") == "INVESTIGATING", F.lit(True)).when(
        F.col("t1").isNotNull(), F.struct("ts", "event_id") > F.col("t1")).otherwise(F.lit(False))
    closing = with_t1.where(F.col("target_norm").isin(*CLOSING) & after) \
        .groupBy("alert_id").agg(F.min(F.struct("ts", "event_id", "target_norm")).alias("t2"))
    counts = ev.groupBy("alert_id").agg(F.count(F.lit(1)).alias("events"))
    out = start.join(counts, "alert_id", "left").join(first_inv, "alert_id", "left").join(closing, "alert_id", "left")
    return out


def alert_final_state(applied: DataFrame) -> DataFrame:
    """Final status, last accepted time and accepted/rejected counts from the applied moves."""
    accepted = F.col("t1").isNotNull().cast("bigint") + F.col("t2").isNotNull().cast("bigint")
    status = (F.when(F.col("t2").isNotNull(), F.col("t2.target_norm"))
              .when(F.col("t1").isNotNull(), F.lit("INVESTIGATING"))
              .otherwise(F.col("start")))
    updated = F.coalesce(F.col("t2.ts"), F.col("t1.ts"), F.col("stored_updated_at"))
    return applied.select(
        "alert_id", status.alias("status"), updated.alias("updated_at"), accepted.alias("accepted"),
        (F.coalesce(F.col("events"), F.lit(0).cast("bigint")) - accepted).alias("rejected"))


def alert_lifecycle_apply(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each alert's final state after its status requests; alerts, rejected events and audit rows written.

    Writes below ``out_dir`` (default: a fresh folder in the shared working
    folder): ``alerts/``, the alert table with the new statuses and update
    times, ``rejected_events/`` with a reason (unknown_alert,
    unknown_status, illegal_move) and ``audit_logs/`` with one
    ALERT_STATUS_CHANGE row per accepted event.
    """
    alerts = tables.alerts(spark, data_dir)
    events = lifecycle_events(spark, data_dir)
    applied = applied_lifecycle(alerts, events)
    final = alert_final_state(applied)
    if out_dir is None:
        work_dir(spark)
        out_dir = new_run_dir(spark, "lifecycle")
    alerts.drop("status", "updated_at").join(
        final.select(F.col("alert_id").alias("id"), "status", "updated_at"), "id").select(*alerts.columns) \
        .write.mode("overwrite").parquet(f"{out_dir}/alerts")
    marks = applied.select("alert_id", F.col("t1.event_id").alias("e1"), F.col("t2.event_id").alias("e2"))
    tagged = events.join(marks, "alert_id", "left").join(
        alerts.select(F.col("id").alias("alert_id"), F.lit(True).alias("known")), "alert_id", "left")
    accepted = (F.col("event_id") == F.col("e1")) | (F.col("event_id") == F.col("e2"))
    tagged = tagged.withColumn("accepted", F.coalesce(accepted, F.lit(False)))
    reason = (F.when(F.col("known").isNull(), F.lit("unknown_alert"))
              .when(~F.coalesce(F.col("target_norm").isin(*STATUSES), F.lit(False)), F.lit("unknown_status"))
              .otherwise(F.lit("illegal_move")))
    tagged.where(~F.col("accepted")).select("event_id", "alert_id", "target", "ts", reason.alias("reason")) \
        .write.mode("overwrite").parquet(f"{out_dir}/rejected_events")
    tagged.where(F.col("accepted")).select(
        F.col("event_id").alias("id"), F.col("requested_by").alias("user_id"),
        F.lit("ALERT_STATUS_CHANGE").alias("action"), F.concat(F.lit("/v1/alerts/"), F.col("alert_id")).alias("resource"),
        F.to_json(F.struct("alert_id", F.col("target_norm").alias("new_status"))).alias("details"),
        F.lit(None).cast("string").alias("ip_address"), F.col("ts").alias("created_at")) \
        .write.mode("overwrite").parquet(f"{out_dir}/audit_logs")
    return final


ALERT_LIFECYCLE_APPLY_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) event_id, alert_id, upper(trim(target)) AS t, ts FROM alert_events),
a AS (SELECT id AS alert_id, upper(status) AS start, updated_at FROM alerts),
e AS (SELECT ev.*, a.start FROM ev JOIN a USING (alert_id)),
t1 AS (SELECT alert_id, min((ts, event_id)) AS t1 FROM e WHERE start = 'OPEN' AND t = 'INVESTIGATING'
       GROUP BY alert_id),
t2 AS (SELECT e.alert_id, min((e.ts, e.event_id, e.t)) AS t2 FROM e LEFT JOIN t1 USING (alert_id)
       WHERE e.t IN ('RESOLVED', 'DISMISSED')
         AND (e.start = 'INVESTIGATING' OR (t1.t1 IS NOT NULL AND (e.ts, e.event_id) > t1.t1))
       GROUP BY e.alert_id),
n AS (SELECT alert_id, count(*) AS events FROM e GROUP BY alert_id)
SELECT a.alert_id,
  CASE WHEN t2.t2 IS NOT NULL THEN t2.t2[3] WHEN t1.t1 IS NOT NULL THEN 'INVESTIGATING' ELSE a.start END AS status,
  coalesce(t2.t2[1], t1.t1[1], a.updated_at) AS updated_at,
  CAST(t1.t1 IS NOT NULL AS BIGINT) + CAST(t2.t2 IS NOT NULL AS BIGINT) AS accepted,
  coalesce(n.events, 0) - CAST(t1.t1 IS NOT NULL AS BIGINT) - CAST(t2.t2 IS NOT NULL AS BIGINT) AS rejected
FROM a LEFT JOIN t1 USING (alert_id) LEFT JOIN t2 USING (alert_id) LEFT JOIN n USING (alert_id)
"""


# ---------------------------------------------------------------- vendor changes


def _format_reason(op: Column) -> Column:
    rep = F.col("reputation_score")
    return (F.when(~op.isin("CREATE", "UPDATE", "DELETE") | op.isNull(), F.lit("bad_op"))
            .when(F.col("vendor_id").isNull(), F.lit("missing_vendor_id"))
            .when(rep.isNotNull() & ((rep < 0) | (rep > 100)), F.lit("bad_reputation"))
            .when((op == "CREATE") & F.col("name").isNull(), F.lit("missing_name")))


def validate_vendor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request checked on its own against the stored vendors (first failing reason)."""
    ch = tables.read_table(spark, data_dir, "vendor_changes").withColumn("op_u", F.upper("op"))
    keys = tables.vendor_profiles(spark, data_dir).select(F.lower("vendor_id").alias("key")).distinct() \
        .withColumn("known", F.lit(True))
    j = ch.withColumn("key", F.lower("vendor_id")).join(keys, "key", "left")
    op = F.col("op_u")
    known = F.coalesce(F.col("known"), F.lit(False))
    reason = F.coalesce(
        _format_reason(op),
        F.when((op == "CREATE") & known, F.lit("duplicate_vendor")),
        F.when(op.isin("UPDATE", "DELETE") & ~known, F.lit("unknown_vendor")))
    return j.select("change_id", reason.isNull().alias("valid"), reason.alias("reason"))


VALIDATE_VENDOR_CHANGES_SQL = """
WITH k AS (SELECT DISTINCT lower(vendor_id) AS key FROM vendor_profiles),
c AS (SELECT *, upper(op) AS o, lower(vendor_id) AS key FROM vendor_changes),
r AS (SELECT change_id, CASE
    WHEN o IS NULL OR o NOT IN ('CREATE', 'UPDATE', 'DELETE') THEN 'bad_op'
    WHEN vendor_id IS NULL THEN 'missing_vendor_id'
    WHEN reputation_score IS NOT NULL AND (reputation_score < 0 OR reputation_score > 100) THEN 'bad_reputation'
    WHEN o = 'CREATE' AND name IS NULL THEN 'missing_name'
    WHEN o = 'CREATE' AND c.key IN (SELECT key FROM k) THEN 'duplicate_vendor'
    WHEN o IN ('UPDATE', 'DELETE') AND c.key NOT IN (SELECT key FROM k) THEN 'unknown_vendor' END AS reason
  FROM c)
SELECT change_id, reason IS NULL AS valid, reason FROM r
"""

VENDOR_OUTPUT = ["vendor_id", "name", "reputation_score", "is_blacklisted", "is_watchlist",
                 "historical_alerts_count", "total_transactions_count", "historical_fraud_rate",
                 "created_at", "updated_at"]


def ordered_changes(changes: DataFrame, within: Column | None = None) -> DataFrame:
    """The requests with what their order tells: ``last_cd``, the latest earlier CREATE or DELETE of the key.

    Only requests with an equal ``within`` come before one another. None of this
    needs the vendor table, so one scan serves any number of batches.
    """
    ch = changes.withColumn("op_u", F.upper("op")).withColumn("key", F.lower("vendor_id"))
    ch = ch.withColumn("format_reason", _format_reason(F.col("op_u")))
    well = ch.where(F.col("format_reason").isNull())
    bad = ch.where(F.col("format_reason").isNotNull())
    # running maximum over earlier CREATE/DELETE requests of the key: 2*seq + is_create
    seq = F.unix_micros("requested_at")
    code = F.when(F.col("op_u") == "CREATE", F.lit(1)).when(F.col("op_u") == "DELETE", F.lit(0))
    staged = well.withColumn("_rl_code", F.when(code.isNotNull(),
                                                 F.struct(seq.alias("t"), F.col("change_id").alias("c"),
                                                          code.alias("k"))))
    keys = {"_rl_key": F.col("key")}
    if within is not None:
        keys["_rl_within"] = F.coalesce(within.cast("string"), F.lit(""))
    scanned = prefix_sums(
        staged.withColumns(keys), list(keys), [F.col("requested_at"), F.col("change_id")],
        {"last_cd": F.col("_rl_code")}, how="max").drop(*keys, "_rl_code")
    return scanned.unionByName(bad, allowMissingColumns=True)


def judged_changes(ordered: DataFrame, profiles: DataFrame) -> DataFrame:
    """Requests of ``ordered_changes`` with ``accepted`` and ``reason``, given the vendor table before them."""
    stored = profiles.select(F.lower("vendor_id").alias("key")).distinct().withColumn("stored", F.lit(True))
    exists_before = F.when(F.col("last_cd").isNotNull(), F.col("last_cd.k") == 1).otherwise(
        F.coalesce(F.col("stored"), F.lit(False)))
    op = F.col("op_u")
    reason = (F.when(F.col("format_reason").isNotNull(), F.col("format_reason"))
              .when((op == "CREATE") & exists_before, F.lit("duplicate_vendor"))
              .when(op.isin("UPDATE", "DELETE") & ~exists_before, F.lit("unknown_vendor")))
    return (ordered.join(stored, "key", "left").withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull()).drop("stored", "last_cd", "format_reason"))


def resolved_changes(changes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each request with ``accepted`` and ``reason`` under the sequential rules."""
    return judged_changes(ordered_changes(changes), profiles)


def apply_vendor_changes(profiles: DataFrame, resolved: DataFrame, params=DEFAULT_PARAMS) -> DataFrame:
    """The vendor table, with all its columns, after the accepted requests (closed form per key)."""
    acc = resolved.where(F.col("accepted"))
    order = F.struct("requested_at", "change_id")
    last_cd = acc.where(F.col("op_u").isin("CREATE", "DELETE")).groupBy("key").agg(
        F.max_by(F.struct("op_u", "vendor_id", "name", "reputation_score", "is_blacklisted", "is_watchlist",
                          "requested_at", "change_id"), order).alias("cd"))
    upd = acc.where(F.col("op_u") == "UPDATE").join(last_cd, "key", "left").where(
        F.col("cd").isNull() | (order > F.struct(F.col("cd.requested_at"), F.col("cd.change_id"))))
    latest = upd.groupBy("key").agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f"u_{f}")
          for f in ("name", "reputation_score", "is_blacklisted", "is_watchlist")],
        F.max("requested_at").alias("u_at"))
    prof = profiles.withColumn("key", F.lower("vendor_id"))
    keyed = last_cd.join(latest, "key", "full")
    # stored rows whose key was never created or deleted again: updates apply in place
    kept = prof.join(keyed, "key", "left").where(F.col("cd").isNull()).select(
        "id", "vendor_id", "last_transaction_at", "last_alert_at",
        F.coalesce("u_name", "name").alias("name"),
        F.coalesce("u_reputation_score", "reputation_score").alias("reputation_score"),
        F.coalesce("u_is_blacklisted", "is_blacklisted").alias("is_blacklisted"),
        F.coalesce("u_is_watchlist", "is_watchlist").alias("is_watchlist"),
        "historical_alerts_count", "total_transactions_count", "historical_fraud_rate", "created_at",
        F.coalesce("u_at", "updated_at").alias("updated_at"))
    never = F.lit(None).cast("timestamp")
    created = keyed.where(F.col("cd.op_u") == "CREATE").select(
        F.xxhash64("key").alias("id"), never.alias("last_transaction_at"), never.alias("last_alert_at"),
        F.col("cd.vendor_id").alias("vendor_id"),
        F.coalesce("u_name", "cd.name").alias("name"),
        F.coalesce("u_reputation_score", "cd.reputation_score", F.lit(params.default_vendor_reputation))
        .alias("reputation_score"),
        F.coalesce("u_is_blacklisted", "cd.is_blacklisted", F.lit(False)).alias("is_blacklisted"),
        F.coalesce("u_is_watchlist", "cd.is_watchlist", F.lit(False)).alias("is_watchlist"),
        F.lit(0).cast("bigint").alias("historical_alerts_count"),
        F.lit(0).cast("bigint").alias("total_transactions_count"),
        F.lit(0.0).alias("historical_fraud_rate"),
        F.col("cd.requested_at").alias("created_at"),
        F.col("u_at").alias("updated_at"))
    return kept.unionByName(created).select(*profiles.columns)


def vendor_change_apply(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The vendor table after applying the change requests in order; rejects and audit rows written."""
    profiles = tables.vendor_profiles(spark, data_dir)
    changes = tables.read_table(spark, data_dir, "vendor_changes")
    resolved = resolved_changes(changes, profiles)
    if out_dir is None:
        work_dir(spark)
        out_dir = new_run_dir(spark, "vendor_changes")
    resolved = resolved.checkpoint(eager=True)
    resolved.where(~F.col("accepted")).select("change_id", "op", "vendor_id", "reason", "requested_at") \
        .write.mode("overwrite").parquet(f"{out_dir}/rejected_changes")
    resolved.where(F.col("accepted")).select(
        F.col("change_id").alias("id"), F.col("requested_by").alias("user_id"),
        F.concat(F.lit("VENDOR_"), F.col("op_u")).alias("action"),
        F.concat(F.lit("/v1/vendors/"), F.col("vendor_id")).alias("resource"),
        F.to_json(F.struct("vendor_id", "name", "reputation_score", "is_blacklisted", "is_watchlist")).alias("details"),
        F.lit(None).cast("string").alias("ip_address"), F.col("requested_at").alias("created_at")) \
        .write.mode("overwrite").parquet(f"{out_dir}/audit_logs")
    return apply_vendor_changes(profiles, resolved).select(*VENDOR_OUTPUT)


VENDOR_CHANGE_APPLY_SQL = """
WITH c AS (SELECT *, upper(op) AS o, lower(vendor_id) AS k FROM vendor_changes),
wf AS (SELECT * FROM c WHERE o IN ('CREATE', 'UPDATE', 'DELETE') AND vendor_id IS NOT NULL
         AND (reputation_score IS NULL OR (reputation_score >= 0 AND reputation_score <= 100))
         AND NOT (o = 'CREATE' AND name IS NULL)),
s AS (SELECT DISTINCT lower(vendor_id) AS k FROM vendor_profiles),
w AS (SELECT wf.*, s.k IS NOT NULL AS stored,
             last_value(CASE WHEN o IN ('CREATE', 'DELETE') THEN o END IGNORE NULLS) OVER (
               PARTITION BY wf.k ORDER BY requested_at, change_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_cd
      FROM wf LEFT JOIN s ON s.k = wf.k),
ok AS (SELECT * FROM w WHERE
         (o = 'CREATE' AND NOT coalesce(last_cd = 'CREATE', stored))
         OR (o IN ('UPDATE', 'DELETE') AND coalesce(last_cd = 'CREATE', stored))),
cd AS (SELECT k, arg_max(o, (requested_at, change_id)) AS cd_op,
              arg_max(vendor_id, (requested_at, change_id)) AS cd_vid,
              arg_max(name, (requested_at, change_id)) AS cd_name,
              arg_max(reputation_score, (requested_at, change_id)) AS cd_rep,
              arg_max(is_blacklisted, (requested_at, change_id)) AS cd_bl,
              arg_max(is_watchlist, (requested_at, change_id)) AS cd_wl,
              max((requested_at, change_id)) AS cd_at
       FROM ok WHERE o IN ('CREATE', 'DELETE') GROUP BY k),
up AS (SELECT ok.k,
              arg_max(name, (requested_at, change_id)) FILTER (WHERE name IS NOT NULL) AS u_name,
              arg_max(reputation_score, (requested_at, change_id)) FILTER (WHERE reputation_score IS NOT NULL) AS u_rep,
              arg_max(is_blacklisted, (requested_at, change_id)) FILTER (WHERE is_blacklisted IS NOT NULL) AS u_bl,
              arg_max(is_watchlist, (requested_at, change_id)) FILTER (WHERE is_watchlist IS NOT NULL) AS u_wl,
              max(requested_at) AS u_at
       FROM ok LEFT JOIN cd ON cd.k = ok.k
       WHERE o = 'UPDATE' AND (cd.cd_at IS NULL OR (requested_at, change_id) > cd.cd_at)
       GROUP BY ok.k)
SELECT v.vendor_id, coalesce(u_name, v.name) AS name, coalesce(u_rep, v.reputation_score) AS reputation_score,
       coalesce(u_bl, v.is_blacklisted) AS is_blacklisted, coalesce(u_wl, v.is_watchlist) AS is_watchlist,
       v.historical_alerts_count, v.total_transactions_count, v.historical_fraud_rate, v.created_at,
       coalesce(u_at, v.updated_at) AS updated_at
FROM vendor_profiles v LEFT JOIN cd ON cd.k = lower(v.vendor_id) LEFT JOIN up ON up.k = lower(v.vendor_id)
WHERE cd.k IS NULL
UNION ALL
SELECT cd_vid, coalesce(u_name, cd_name), coalesce(u_rep, cd_rep, 100.0), coalesce(u_bl, cd_bl, false),
       coalesce(u_wl, cd_wl, false), 0, 0, 0.0, cd_at[1], u_at
FROM cd LEFT JOIN up ON up.k = cd.k
WHERE cd_op = 'CREATE'
"""
