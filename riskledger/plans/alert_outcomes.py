"""How alerts end: the time until they are closed, and which rules mostly raise alerts that get dismissed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.operators.ordering import keyed_positions
from riskledger.operators.windowing import utc_date
from riskledger.plans import maintenance
from riskledger.sources import tables

MICROS_PER_HOUR = 3_600_000_000


def settled_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored alert with the status and the time of change that its requests lead to."""
    alerts = tables.alerts(spark, data_dir)
    final = maintenance.alert_final_state(
        maintenance.applied_lifecycle(alerts, maintenance.lifecycle_events(spark, data_dir)))
    return alerts.drop("status", "updated_at").join(
        final.dropDuplicates(["alert_id"]).select(F.col("alert_id").alias("id"), "status", "updated_at"), "id")


def alert_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risk level and day of creation: alerts, closed ones, and the hours that closing them took.

    The median comes from each alert's place among those of its level and day, so
    no group is gathered in one task.
    """
    closed = F.col("status").isin(*maintenance.CLOSING)
    taken = (F.unix_micros("updated_at") - F.unix_micros("created_at")) / F.lit(MICROS_PER_HOUR)
    rows = settled_alerts(spark, data_dir).withColumn("date", utc_date("created_at")).select(
        "id", "risk_level", "date", F.to_json(F.struct("risk_level", "date")).alias("pair"),
        closed.alias("closed"), F.when(closed, taken).alias("hours"))
    pairs = rows.groupBy("pair").agg(
        F.any_value("risk_level").alias("risk_level"), F.any_value("date").alias("date"),
        F.count(F.lit(1)).alias("alerts"), F.count_if("closed").alias("closed"), F.count("hours").alias("timed"),
        F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours"))
    placed = keyed_positions(rows.where(F.col("hours").isNotNull()).select("pair", "hours", "id"), ["pair"], ["hours", "id"])
    middle = F.abs(2 * F.col("position") - F.col("timed") - 1) <= 1
    medians = placed.join(pairs.select("pair", "timed"), "pair").where(middle).groupBy("pair").agg(
        F.avg("hours").alias("median_hours"))
    return pairs.join(medians, "pair", "left").select(
        "risk_level", "date", "alerts", "closed", "mean_hours", "median_hours", "max_hours")


SETTLED_SQL = f"""
WITH final AS ({maintenance.ALERT_LIFECYCLE_APPLY_SQL}),
settled AS (SELECT a.* EXCLUDE (status, updated_at), f.status, f.updated_at
            FROM alerts a JOIN (SELECT DISTINCT ON (alert_id) * FROM final) f ON f.alert_id = a.id)
"""

ALERT_RESOLUTION_TIMES_SQL = SETTLED_SQL + """,
t AS (SELECT risk_level, CAST(timezone('UTC', created_at) AS DATE) AS date, coalesce(status IN ('RESOLVED', 'DISMISSED'), false) AS c,
             (epoch_us(updated_at) - epoch_us(created_at)) / 3600000000.0 AS h FROM settled)
SELECT risk_level, date, count(*) AS alerts, count(*) FILTER (WHERE c) AS closed, avg(h) FILTER (WHERE c) AS mean_hours,
       median(h) FILTER (WHERE c) AS median_hours, max(h) FILTER (WHERE c) AS max_hours
FROM t GROUP BY 1, 2
"""


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule: the alerts that name it, those that name no other, and how they ended."""
    named = settled_alerts(spark, data_dir).select(
        "status", F.array_distinct(F.filter("rules_triggered", lambda r: r.isNotNull())).alias("rules"))
    per = named.select("status", (F.size("rules") == 1).alias("alone"), F.explode("rules").alias("rule")).groupBy("rule").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if("alone").alias("sole"),
        *[F.count_if(F.col("status") == s).alias(s.lower()) for s in maintenance.CLOSING])
    ended = F.col("resolved") + F.col("dismissed")
    return per.select("rule", "alerts", "sole", "resolved", "dismissed", (F.col("alerts") - ended).alias("pending"),
                      F.try_divide(F.col("dismissed").cast("double"), ended.cast("double")).alias("dismissed_share"))


RULE_EFFECTIVENESS_SQL = SETTLED_SQL + """,
n AS (SELECT status, list_distinct(rules_triggered) AS rules FROM settled),
r AS (SELECT status, len(rules) = 1 AS alone, unnest(rules) AS rule FROM n)
SELECT rule, count(*) AS alerts, count(*) FILTER (WHERE alone) AS sole, count(*) FILTER (WHERE status = 'RESOLVED') AS resolved,
       count(*) FILTER (WHERE status = 'DISMISSED') AS dismissed,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('RESOLVED', 'DISMISSED')) AS pending,
       count(*) FILTER (WHERE status = 'DISMISSED') / nullif(count(*) FILTER (WHERE status IN ('RESOLVED', 'DISMISSED')), 0)
       AS dismissed_share
FROM r GROUP BY rule
"""
