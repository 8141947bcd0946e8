"""Reporting jobs against their SQL statements on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from riskledger.plans import reports as R

from .conftest import assert_same_rows, duck

CASES = [
    (R.kpi_overview, R.KPI_OVERVIEW_SQL),
    (R.daily_fraud_trends, R.DAILY_FRAUD_TRENDS_SQL),
    (R.risk_distribution, R.RISK_DISTRIBUTION_SQL),
    (R.risk_distribution_all_predictions, R.RISK_DISTRIBUTION_ALL_PREDICTIONS_SQL),
    (R.department_metrics, R.DEPARTMENT_METRICS_SQL),
    (R.department_metrics_latest, R.DEPARTMENT_METRICS_LATEST_SQL),
    (R.alert_lifecycle_counts, R.ALERT_LIFECYCLE_COUNTS_SQL),
    (R.model_performance_summary, R.MODEL_PERFORMANCE_SUMMARY_SQL),
    (R.table_row_counts, R.TABLE_ROW_COUNTS_SQL),
    (R.kpi_reconciliation, R.KPI_RECONCILIATION_SQL),
    (R.upload_summary, R.UPLOAD_SUMMARY_SQL),
    (R.risk_level_counts, R.RISK_LEVEL_COUNTS_SQL),
    (R.alert_summary, R.ALERT_SUMMARY_SQL),
    (R.vendor_summary, R.VENDOR_SUMMARY_SQL),
    (R.score_histogram, R.SCORE_HISTOGRAM_SQL),
    (R.top_flagged_transactions, R.TOP_FLAGGED_TRANSACTIONS_SQL),
    (R.first_flagged_rows, R.FIRST_FLAGGED_ROWS_SQL),
    (R.scores_by_position, R.SCORES_BY_POSITION_SQL),
    (R.score_drift_by_day, R.SCORE_DRIFT_BY_DAY_SQL),
    (R.risk_level_bands, R.RISK_LEVEL_BANDS_SQL),
    (R.risk_level_legacy_bands, R.RISK_LEVEL_LEGACY_BANDS_SQL),
    (R.risk_level_four_bands, R.RISK_LEVEL_FOUR_BANDS_SQL),
    (R.vendor_reputation_bands, R.VENDOR_REPUTATION_BANDS_SQL),
    (R.score_parity, R.SCORE_PARITY_SQL),
]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_approx_daily_vendor_count_close(spark, sf_mid):
    got = {r["date"]: r for r in R.approx_daily_vendor_count(spark, sf_mid).collect()}
    exact = duck(sf_mid).execute("""
        WITH tx AS (SELECT DISTINCT id, vendor_id, created_at FROM erp_transactions)
        SELECT CAST(timezone('UTC', created_at) AS DATE) d, count(*),
               count(DISTINCT CASE WHEN vendor_id <> '' THEN lower(vendor_id) END)
        FROM tx GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for d, n, v in exact:
        assert got[d]["transactions"] == n
        assert abs(got[d]["distinct_vendors"] - v) <= 0.05 * v


def test_approx_score_quantiles_ranks(spark, sf_mid):
    con = duck(sf_mid)
    for r in R.approx_score_quantiles(spark, sf_mid).collect():
        mv = r["model_version"]
        cond = "model_version IS NULL" if mv is None else f"model_version = '{mv}'"
        scores = sorted(x[0] for x in con.execute(
            f"SELECT anomaly_score FROM predictions WHERE anomaly_score IS NOT NULL AND {cond}").fetchall())
        n = len(scores)
        assert r["n"] == n
        import math
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want_rank = math.ceil(q * n)
            v = r[name]
            assert v in scores
            lo = scores.index(v) + 1
            hi = n - scores[::-1].index(v)
            assert lo - 0.01 * n - 1 <= want_rank <= hi + 0.01 * n + 1


def test_histogram_bins_at_edges(spark, tmp_path):
    """Every edge i/50 falls in bin i (1.0 in the last bin); bins compare with the double edges i/50."""
    import random

    import pyarrow as pa
    import pyarrow.parquet as pq

    values = [i / 50 for i in range(51)] + [random.Random(3).random() for _ in range(500)]
    data = tmp_path / "data"
    data.mkdir()
    # a predictions table made up for the test: only ids and scores matter here
    pq.write_table(pa.table({"id": list(range(len(values))), "anomaly_score": values}),
                   data / "predictions.parquet")
    got = {r["bin"]: r["count"] for r in R.score_histogram(spark, str(data)).collect()}
    want = {i: 0 for i in range(50)}
    for v in values:
        want[max(i for i in range(50) if i / 50 <= v)] += 1
    assert got == want
