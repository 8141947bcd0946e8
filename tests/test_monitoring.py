"""Monitoring jobs against their SQL and on small tables made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from riskledger.plans import monitoring as M

from .conftest import assert_same_rows, duck

JOBS = [(M.alert_policy_backtest, M.ALERT_POLICY_BACKTEST_SQL), (M.duplicate_billing, M.DUPLICATE_BILLING_SQL),
        (M.vendor_risk_drift, M.VENDOR_RISK_DRIFT_SQL), (M.integrity_report, M.INTEGRITY_REPORT_SQL)]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_equals_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    if job is not M.vendor_risk_drift:
        assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
        return
    # means may differ in their last digit, which rounding would turn into a larger difference
    got, want = (sorted(map(tuple, rows)) for rows in (job(spark, data_dir).collect(), duck(data_dir).execute(sql).fetchall()))
    assert [g[:3] for g in got] == [w[:3] for w in want]
    for g, w in zip(got, want):
        assert g[3:] == pytest.approx(w[3:], abs=1e-11)


def at(days):
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=days)


def test_chains_of_equal_charges(spark, tmp_path):
    rows = [(1, "V1", 5.0, at(0)), (1, "V1", 5.0, at(0)), (2, "v1", 5.0, at(7)), (3, "V1", 5.0, at(14)),
            (4, "V1", 5.0, at(21.001)), (5, "V1", 6.0, at(0)), (6, "V1 ", 5.0, at(1)), (7, "", 5.0, at(0)), (8, "", 5.0, at(0)),
            (9, "W", 0.0, at(0)), (10, "W", 0.0, at(0)), (11, "W", float("nan"), at(0)), (12, "W", float("nan"), at(0))]
    spark.createDataFrame(rows, "id long, vendor_id string, transaction_amount double, created_at timestamp") \
        .write.parquet(f"{tmp_path}/erp_transactions.parquet")
    found, = M.duplicate_billing(spark, str(tmp_path)).collect()
    assert tuple(found)[:5] == (1, "v1", 5.0, 3, 10.0) and found["transaction_ids"] == [1, 2, 3]
    one, two = sorted(M.duplicate_billing(spark, str(tmp_path), days=8).select("transaction_ids").collect()), [[1, 2, 3, 4]]
    assert [r[0] for r in (one, two)[0]] == two


def test_an_older_week_does_not_stand_in(spark, tmp_path):
    # 2024-01-01 is a Monday
    scores = [(1, 0.2, False, 0), (2, 0.4, True, 6.9), (3, 0.9, True, 7), (4, None, None, 21), (5, 0.5, None, 28)]
    spark.createDataFrame([(i, s, f, at(d)) for i, s, f, d in scores],
                          "transaction_id long, anomaly_score double, is_fraud boolean, created_at timestamp") \
        .write.parquet(f"{tmp_path}/predictions.parquet")
    spark.createDataFrame([(i, "Va" if i % 2 else "vA") for i in range(1, 6)], "id long, vendor_id string") \
        .write.parquet(f"{tmp_path}/erp_transactions.parquet")
    rows = [tuple(r) for r in M.vendor_risk_drift(spark, str(tmp_path)).orderBy("week_start").collect()]
    assert [(r[1], r[2], r[3], r[5], r[6]) for r in rows] == [
        (date(2024, 1, 1), 2, 0.5, None, None), (date(2024, 1, 8), 1, 1.0, 0.5, 0.6),
        (date(2024, 1, 22), 1, 0.0, None, None), (date(2024, 1, 29), 1, 0.0, 0.0, None)]
    assert {r[0] for r in rows} == {"va"}
