"""Watching the system: alert limits, repeated charges, drifting vendors, and tables that fit together."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskledger.functions import rules
from riskledger.operators import vendors as V
from riskledger.operators.ordering import prefix_sums
from riskledger.operators.windowing import utc_date
from riskledger.params import DEFAULT_PARAMS, RiskParams
from riskledger.plans import maintenance, risk
from riskledger.session import new_run_dir, work_dir
from riskledger.sources import tables

LIMITS = tuple(range(50, 101, 5))


def alert_policy_backtest(spark: SparkSession, data_dir: str, limits: tuple[int, ...] = LIMITS,
                          params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Alerts that each score limit of the first rule would raise, and which closed alerts it would keep.

    A prediction that raises an alert at one limit does so at all lower ones. So
    one pass finds its highest limit, and sums over the counts of these give every
    row. An alert whose prediction is missing or has no score is lost at all limits.
    """
    inputs = V.attach_profiles(risk.rule_inputs(spark, data_dir), tables.vendor_profiles(spark, data_dir))
    other_rules = rules.raises_alert(replace(params, critical_score=float("inf")))
    reached = F.array_max(F.array(*[F.when(F.col("s") >= percent / 100, percent) for percent in limits]))
    highest = inputs.select("prediction_id", F.when(other_rules, max(limits)).otherwise(reached).alias("highest"))
    alerts = tables.alerts(spark, data_dir)
    final = maintenance.alert_final_state(
        maintenance.applied_lifecycle(alerts, maintenance.lifecycle_events(spark, data_dir))).select("alert_id", "status")
    closed = (alerts.select(F.col("id").alias("alert_id"), "prediction_id").join(final, "alert_id")
              .where(F.col("status").isin(*maintenance.CLOSING)).join(highest, "prediction_id", "left"))
    # at most one row for each limit and kind, and one without a limit
    counts = (highest.select("highest", F.lit("RAISED").alias("status"))
              .unionByName(closed.select("highest", "status")).groupBy("highest", "status").count())
    each = spark.createDataFrame([(percent,) for percent in limits], "limit_percent int").crossJoin(F.broadcast(counts))

    def total(status: str, kept: bool):
        kept_here = F.coalesce(F.col("highest") >= F.col("limit_percent"), F.lit(False))
        return F.sum(F.when((F.col("status") == status) & (kept_here == kept), F.col("count")).otherwise(0)).cast("long")

    found = each.groupBy("limit_percent").agg(
        total("RAISED", True).alias("alerts_raised"), total("RESOLVED", True).alias("resolved_kept"),
        total("RESOLVED", False).alias("resolved_lost"), total("DISMISSED", True).alias("dismissed_kept"),
        total("DISMISSED", False).alias("dismissed_lost"))
    # without any prediction or alert the limits are still there
    return spark.createDataFrame([(percent,) for percent in limits], "limit_percent int") \
        .join(F.broadcast(found), "limit_percent", "left").fillna(0)


ALERT_POLICY_BACKTEST_SQL = risk.RULE_FLAGS_CTE + """,
ev AS (SELECT DISTINCT ON (event_id) event_id, alert_id, upper(trim(target)) AS t, ts FROM alert_events),
e AS (SELECT ev.*, upper(a.status) AS start FROM ev JOIN alerts a ON a.id = ev.alert_id),
t1 AS (SELECT alert_id, min((ts, event_id)) AS t1 FROM e WHERE start = 'OPEN' AND t = 'INVESTIGATING' GROUP BY 1),
t2 AS (SELECT e.alert_id, min((e.ts, e.event_id, e.t)) AS t2 FROM e LEFT JOIN t1 USING (alert_id)
       WHERE e.t IN ('RESOLVED', 'DISMISSED')
         AND (e.start = 'INVESTIGATING' OR (t1.t1 IS NOT NULL AND (e.ts, e.event_id) > t1.t1)) GROUP BY 1),
final AS (SELECT a.prediction_id, coalesce(t2.t2[3], upper(a.status)) AS status FROM alerts a LEFT JOIN t2 ON t2.alert_id = a.id),
lim AS (SELECT CAST(unnest(range(50, 101, 5)) AS INTEGER) AS l),
up AS (SELECT l, f.prediction_id FROM lim, flags f JOIN predictions p ON p.id = f.prediction_id
       WHERE p.anomaly_score >= l / 100.0::DOUBLE OR f.r2 OR f.r3 OR f.r6 OR f.r7 OR f.r8_high)
SELECT l, (SELECT count(*) FROM up WHERE up.l = lim.l),
  (SELECT count(*) FROM final WHERE status = 'RESOLVED' AND prediction_id IN (SELECT prediction_id FROM up WHERE up.l = lim.l)),
  (SELECT count(*) FROM final WHERE status = 'RESOLVED' AND prediction_id NOT IN (SELECT prediction_id FROM up WHERE up.l = lim.l)),
  (SELECT count(*) FROM final WHERE status = 'DISMISSED' AND prediction_id IN (SELECT prediction_id FROM up WHERE up.l = lim.l)),
  (SELECT count(*) FROM final WHERE status = 'DISMISSED' AND prediction_id NOT IN (SELECT prediction_id FROM up WHERE up.l = lim.l))
FROM lim
"""


def duplicate_billing(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Groups of equal charges by one vendor, each at most ``days`` after the one before.

    Charges of a vendor and amount are scanned in time order, spread over range
    partitions however many there are; a group starts where the gap to the charge
    before is too long. No pairs are formed.
    """
    amount = F.col("transaction_amount")
    tx = tables.transactions(spark, data_dir, ["vendor_id", "transaction_amount", "created_at"]) \
        .withColumn("vendor_key", V.vendor_key("vendor_id")) \
        .where(F.col("vendor_key").isNotNull() & (amount > 0) & ~F.isnan(amount)) \
        .select("id", "vendor_key", "transaction_amount", "created_at")
    keys, order = ["vendor_key", "transaction_amount"], ["created_at", "id"]
    at = F.unix_micros("created_at")
    linked = prefix_sums(tx, keys, order, {"before": at}, how="max")
    starts = F.when(at - F.col("before") <= days * 86_400_000_000, 0).otherwise(1).cast("long")
    chains = prefix_sums(linked.withColumn("starts", starts), keys, order, {"chain": F.col("starts")}, inclusive=True)
    n = F.count(F.lit(1))
    return chains.groupBy(*keys, "chain").agg(
        F.min("id").alias("group_id"), n.alias("transactions"), F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"), F.array_sort(F.collect_list("id")).alias("transaction_ids")) \
        .where("transactions > 1").select(
            "group_id", "vendor_key", "transaction_amount", "transactions",
            (amount * (F.col("transactions") - 1)).alias("excess_amount"), "first_at", "last_at", "transaction_ids")


DUPLICATE_BILLING_SQL = """
WITH tx AS (SELECT DISTINCT id, lower(vendor_id) AS k, transaction_amount AS a, created_at AS t FROM erp_transactions
            WHERE vendor_id <> '' AND transaction_amount > 0 AND transaction_amount < 'inf'::DOUBLE),
g AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 7 DAY, true) AS starts FROM tx WINDOW w AS (PARTITION BY k, a ORDER BY t, id)),
c AS (SELECT *, sum(starts::INT) OVER (PARTITION BY k, a ORDER BY t, id) AS chain FROM g)
SELECT min(id), k, a, count(*), a * (count(*) - 1), min(t), max(t), list(id ORDER BY id)
FROM c GROUP BY k, a, chain HAVING count(*) > 1
"""


def vendor_risk_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged share and mean score of every vendor and week, and their change since the week before.

    Weeks begin on Monday, UTC. Where a vendor has nothing in the calendar week
    before, there is no change to tell; an older week doesn't take its place.
    """
    p = tables.predictions(spark, data_dir).select("transaction_id", "anomaly_score", "is_fraud", "created_at")
    tx = tables.transactions(spark, data_dir, ["vendor_id"]).withColumnRenamed("id", "transaction_id")
    week = F.floor(F.datediff(utc_date("created_at"), F.lit("1970-01-05").cast("date")) / 7).cast("int")
    weekly = (p.join(tx, "transaction_id").withColumn("vendor_key", V.vendor_key("vendor_id"))
              .where(F.col("vendor_key").isNotNull()).groupBy("vendor_key", week.alias("week"))
              .agg(F.count(F.lit(1)).alias("predictions"),
                   (F.count_if("is_fraud") / F.count(F.lit(1))).alias("flagged_share"),
                   F.avg("anomaly_score").alias("mean_score")))
    # a vendor has one row a week here
    last_week = Window.partitionBy("vendor_key").orderBy("week").rangeBetween(-1, -1)
    return weekly.select(
        "vendor_key", F.date_add(F.lit("1970-01-05").cast("date"), F.col("week") * 7).alias("week_start"), "predictions",
        "flagged_share", "mean_score",
        *[F.round(F.col(c) - F.first(c).over(last_week), 12).alias(f"{c}_change") for c in ("flagged_share", "mean_score")])


VENDOR_RISK_DRIFT_SQL = """
WITH w AS (SELECT lower(t.vendor_id) AS k, CAST(date_trunc('week', timezone('UTC', p.created_at)) AS DATE) AS wk, count(*) AS n,
                  count(*) FILTER (WHERE is_fraud) / count(*) AS f, avg(anomaly_score) AS m
           FROM predictions p JOIN (SELECT DISTINCT id, vendor_id FROM erp_transactions) t ON t.id = p.transaction_id
           WHERE t.vendor_id <> '' GROUP BY 1, 2)
SELECT w.k, w.wk, w.n, w.f, w.m, round(w.f - b.f, 12), round(w.m - b.m, 12)
FROM w LEFT JOIN w b ON b.k = w.k AND b.wk = w.wk - 7
"""

CHECKS = ("prediction_without_transaction", "transaction_without_score", "alert_without_prediction",
          "event_without_alert", "missing_alert", "colliding_vendor")


def integrity_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether the stored tables fit together: items looked at and violations of six checks.

    The keys of all tables are laid side by side, each row saying what it knows
    of its key: that it exists, or that something refers to it. What comes
    together for a key then answers all checks at once. The ids of the violating
    items are written to ``violations`` below ``out_dir`` (default: a fresh
    folder in the shared working folder).
    """
    work_dir(spark)

    def facts(rows: DataFrame, space: str, key: str, item: str, check: str, gives: str):
        return rows.select(F.lit(space).alias("space"), F.col(key).cast("string").alias("key"),
                           F.col(item).cast("long").alias("item"), F.lit(check or None).cast("string").alias("check"),
                           F.lit(gives).alias("gives"))

    p, alerts = tables.predictions(spark, data_dir), tables.alerts(spark, data_dir)
    events = tables.read_table(spark, data_dir, "alert_events").select("event_id", "alert_id").distinct()
    raising = risk.risk_assessment(spark, data_dir).where("raises_alert")
    vendors = tables.vendor_profiles(spark, data_dir).withColumn("key", F.lower("vendor_id"))
    sides = [facts(tables.transactions(spark, data_dir, ["id"]), "transaction", "id", "id", "transaction_without_score", "exists"),
             facts(p.where("anomaly_score is null"), "transaction", "transaction_id", "id", "prediction_without_transaction", "refers"),
             facts(p.where("anomaly_score is not null"), "transaction", "transaction_id", "id", "prediction_without_transaction", "scores"),
             facts(p, "prediction", "id", "id", "", "exists"),
             facts(alerts, "prediction", "prediction_id", "id", "alert_without_prediction", "refers"),
             facts(raising, "prediction", "prediction_id", "prediction_id", "missing_alert", "raises"),
             facts(alerts, "alert", "id", "id", "", "exists"),
             facts(events, "alert", "alert_id", "event_id", "event_without_alert", "refers"),
             facts(vendors, "vendor", "key", "id", "colliding_vendor", "exists")]
    rows = sides[0]
    for side in sides[1:]:
        rows = rows.unionByName(side)
    rows = rows.checkpoint(eager=True)
    known = rows.groupBy("space", "key").agg(*[F.count_if(F.col("gives") == g).alias(g) for g in ("exists", "refers", "scores")])
    missing = (F.when(F.col("check") == "transaction_without_score", F.col("scores") == 0)
               .when(F.col("check") == "missing_alert", F.col("refers") == 0)
               .when(F.col("check") == "colliding_vendor", F.col("exists") > 1).otherwise(F.col("exists") == 0))
    judged = rows.where("check is not null").join(known, ["space", "key"]).select("check", "item", missing.alias("violates"))
    out = out_dir or new_run_dir(spark, "integrity")
    judged.where("violates").select("check", "item").write.mode("overwrite").parquet(f"{out}/violations")
    # six rows on either side
    counts = rows.where("check is not null").groupBy("check").agg(F.count(F.lit(1)).alias("checked"))
    bad = spark.read.parquet(f"{out}/violations").groupBy("check").agg(F.count(F.lit(1)).alias("violations"))
    return spark.createDataFrame([(c,) for c in CHECKS], "check string").join(F.broadcast(counts), "check", "left") \
        .join(F.broadcast(bad), "check", "left").fillna(0)


INTEGRITY_REPORT_SQL = f"""
WITH tx AS (SELECT DISTINCT id FROM erp_transactions), ev AS (SELECT DISTINCT event_id, alert_id FROM alert_events),
up AS (SELECT * FROM ({risk.RISK_ASSESSMENT_SQL}) WHERE raises_alert)
SELECT 'prediction_without_transaction', count(*), count(*) FILTER (WHERE transaction_id NOT IN (SELECT id FROM tx)) FROM predictions
UNION ALL SELECT 'transaction_without_score', count(*), count(*) FILTER (WHERE id NOT IN
  (SELECT transaction_id FROM predictions WHERE anomaly_score IS NOT NULL)) FROM tx
UNION ALL SELECT 'alert_without_prediction', count(*), count(*) FILTER (WHERE prediction_id NOT IN (SELECT id FROM predictions)) FROM alerts
UNION ALL SELECT 'event_without_alert', count(*), count(*) FILTER (WHERE alert_id NOT IN (SELECT id FROM alerts)) FROM ev
UNION ALL SELECT 'missing_alert', count(*), count(*) FILTER (WHERE prediction_id NOT IN (SELECT prediction_id FROM alerts)) FROM up
UNION ALL SELECT 'colliding_vendor', count(*), count(*) FILTER (WHERE n > 1)
  FROM (SELECT count(*) OVER (PARTITION BY lower(vendor_id)) AS n FROM vendor_profiles)
"""
