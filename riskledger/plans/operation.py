"""Running the risk system day by day on tables of its own."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.operators.windowing import utc_date
from riskledger.params import DEFAULT_PARAMS, RiskParams
from riskledger.plans import maintenance, risk
from riskledger.session import new_run_dir, work_dir
from riskledger.sources import tables
from riskledger.sources.ledger import RUN_COLUMN, Ledger, Run


def _by_day(rows: DataFrame, at: str, done: list[date], path: str) -> tuple[DataFrame, dict[date, int]]:
    """Rows of days that weren't run yet, in a folder a day so that a run reads only its own; and their number by day."""
    rows.withColumn("day", utc_date(at)).where(~F.col("day").isin(done)).hint("rebalance", "day") \
        .write.partitionBy("day").parquet(path)
    stored = rows.sparkSession.read.schema(f"{_ddl(rows)}, day date").parquet(path)
    return stored, {r["day"]: r["count"] for r in stored.groupBy("day").count().collect()}


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def daily_risk_cycle(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """One run for every UTC day with vendor changes or scored transactions, in order; a summary of each.

    A run applies the day's vendor change requests, raises the day's alerts with
    the vendor table that this gives, and folds predictions and alerts into the
    table, which the next day starts from. The ledger in ``out_dir`` (default: a
    fresh folder in the shared working folder) holds ``vendor_profiles``,
    ``alerts``, ``judged_changes`` (rejected ones with a reason) and
    ``changed_profiles``, the vendor table between changes and alerts.
    All writes of a run appear together: after a stop, call the job again and it
    goes on with the first day that isn't finished. Days that were run are left
    alone, also if rows for them arrive later.
    """
    work_dir(spark)
    ledger = Ledger(spark, out_dir or new_run_dir(spark, "risk-cycle"))
    finished = {c["run"] for c in ledger.commits()}
    if not finished:
        with ledger.run("start") as run:
            run.replace("vendor_profiles", tables.vendor_profiles(spark, data_dir))
    done = [date.fromisoformat(r) for r in finished - {"start"}]
    inputs = new_run_dir(spark, "risk-cycle-input")
    p = tables.predictions(spark, data_dir).withColumnRenamed("id", "prediction_id").select(
        "prediction_id", "transaction_id", "anomaly_score", "is_fraud", "top_risk_factors", "created_at")
    tx = risk.rule_transactions(spark, data_dir).withColumnRenamed("id", "transaction_id")
    scored, days = _by_day(p.join(tx, "transaction_id"), "created_at", done, f"{inputs}/predictions")
    # the order within a day doesn't depend on the vendor table, so it is found for all days at once
    ordered = maintenance.ordered_changes(tables.read_table(spark, data_dir, "vendor_changes"), utc_date("requested_at"))
    changes, change_days = _by_day(ordered, "requested_at", done, f"{inputs}/changes")
    for day in sorted({*days, *change_days}):
        with ledger.run(day.isoformat()) as run:
            run.facts["predictions"] = days.get(day, 0)
            _run_day(run, ledger.read("vendor_profiles"), scored.where(F.col("day") == day).drop("day"),
                     changes.where(F.col("day") == day).drop("day") if day in change_days else None, params)
    return _summary(ledger)


RUNS = ("date date, changes_applied long, changes_rejected long, predictions long, critical_alerts long, "
        "high_alerts long, vendors_created long, vendors long, total_alerts long")


def _run_day(run: Run, vendors: DataFrame, scored: DataFrame, changes: DataFrame | None, params: RiskParams) -> None:
    if changes is not None:
        judged = run.append("judged_changes", maintenance.judged_changes(changes, vendors).select(
            "change_id", "op", "op_u", "key", "vendor_id", "name", "reputation_score", "is_blacklisted", "is_watchlist",
            "requested_by", "requested_at", "accepted", "reason"))
        vendors = run.replace("changed_profiles", maintenance.apply_vendor_changes(vendors, judged, params))
    if run.facts["predictions"]:
        outcomes = risk.generated_alerts_from(
            risk.with_rule_inputs(scored.where(F.col("anomaly_score").isNotNull())), vendors, params)
        alerts = run.append("alerts", outcomes.where("raises_alert").select(
            F.xxhash64("prediction_id").alias("id"), "prediction_id", "risk_level", F.lit("OPEN").alias("status"),
            "rules_triggered", "mitigation_action", "created_at"))
        vendors = risk.merge_vendor_stats(vendors, risk.vendor_batch_stats(scored, alerts), params)
    run.replace("vendor_profiles", vendors)


def _summary(ledger: Ledger) -> DataFrame:
    """What every run did, from the tables that it wrote; one row a day."""
    def counts(table: str, **measures) -> dict[str, dict]:
        rows = ledger.history(table)
        found = [] if rows is None else rows.groupBy(RUN_COLUMN).agg(*[m.alias(k) for k, m in measures.items()]).collect()
        return {r[RUN_COLUMN]: r for r in found}

    rows = F.count(F.lit(1))
    judged = counts("judged_changes", applied=F.count_if("accepted"), rejected=F.count_if(~F.col("accepted")))
    changed = counts("changed_profiles", n=rows)
    alerts = counts("alerts", critical=F.count_if(F.col("risk_level") == "CRITICAL"), high=F.count_if(F.col("risk_level") == "HIGH"))
    after = counts("vendor_profiles", n=rows, alerts=F.sum("historical_alerts_count"))
    out, before = [], 0
    for commit in ledger.commits():
        run = commit["run"]
        n, total = (after[run]["n"], after[run]["alerts"]) if run in after else (0, 0)
        if run != "start":
            made = judged.get(run, {"applied": 0, "rejected": 0})
            raised = alerts.get(run, {"critical": 0, "high": 0})
            if run in changed or "changed_profiles" in commit["tables"]:
                before = changed[run]["n"] if run in changed else 0
            out.append((date.fromisoformat(run), made["applied"], made["rejected"], commit["facts"]["predictions"],
                        raised["critical"], raised["high"], n - before, n, total))
        before = n
    return ledger.spark.createDataFrame(out, RUNS)
