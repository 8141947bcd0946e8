"""Listings, lookups, detail views, sample and export."""

from __future__ import annotations

import json
import os

import pytest

from riskledger.plans import listings as L

from .conftest import assert_same_rows, duck

CASES = [
    (L.audit_log_listing, L.AUDIT_LOG_LISTING_SQL),
    (L.alert_listing, L.ALERT_LISTING_SQL),
    (L.vendor_listing, L.VENDOR_LISTING_SQL),
    (L.vendor_lookup, L.VENDOR_LOOKUP_SQL),
    (L.vendor_rankings, L.VENDOR_RANKINGS_SQL),
    (L.alert_details, L.ALERT_DETAILS_SQL),
    (L.alert_by_id, L.ALERT_BY_ID_SQL),
    (L.prediction_response, L.PREDICTION_RESPONSE_SQL),
    (L.export_rows, L.ANALYTICS_EXPORT_SQL),
]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_listing_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_listing_filters(spark, sf_mid):
    con = duck(sf_mid)
    got = L.alert_listing(spark, sf_mid, status="open", risk_level="critical").collect()
    want = con.execute("SELECT count(*) FROM alerts WHERE status = 'OPEN' AND risk_level = 'CRITICAL'").fetchall()[0][0]
    assert len(got) == want and [r["position"] for r in got] == sorted(r["position"] for r in got)
    got = L.vendor_listing(spark, sf_mid, is_blacklisted=True).collect()
    want = con.execute("SELECT count(*) FROM vendor_profiles WHERE is_blacklisted").fetchall()[0][0]
    assert len(got) == want
    got = L.audit_log_listing(spark, sf_mid, action="LOGIN").collect()
    assert {r["action"] for r in got} <= {"LOGIN"}
    assert sorted(r["position"] for r in got) == list(range(1, len(got) + 1))


def test_vendor_rankings_pages(spark, sf_mid):
    con = duck(sf_mid)
    for sort_by, order in [("historical_fraud_rate", "desc"), ("name", "asc"), ("bogus", "sideways")]:
        col = sort_by if sort_by in L.RANKING_COLUMNS else "reputation_score"
        direction = "DESC" if order == "desc" else "ASC"
        want = con.execute(f"""SELECT id FROM vendor_profiles ORDER BY {col} {direction}, vendor_id
                               LIMIT 7 OFFSET 5""").fetchall()
        got = L.vendor_rankings(spark, sf_mid, sort_by=sort_by, order=order, limit=7, offset=5).orderBy("rank").collect()
        assert [r["id"] for r in got] == [w[0] for w in want]
        assert [r["rank"] for r in got] == list(range(6, 6 + len(got)))


def test_audit_events_details(spark, sf_mid):
    rows = L.audit_events_build(spark, sf_mid).collect()
    con = duck(sf_mid)
    want = {r[0]: r[1:] for r in con.execute("""
        WITH tx AS (SELECT DISTINCT id, vendor_id, transaction_amount, submitted_by FROM erp_transactions)
        SELECT p.id, tx.vendor_id, tx.transaction_amount, p.anomaly_score, p.is_fraud, tx.submitted_by
        FROM predictions p JOIN tx ON tx.id = p.transaction_id""").fetchall()}
    assert len(rows) == len(want)
    for r in rows:
        d = json.loads(r["details"])
        assert set(d) == {"vendor_id", "transaction_amount", "anomaly_score", "is_fraud"}
        w = want[r["prediction_id"]]
        assert (d["vendor_id"], d["transaction_amount"], d["anomaly_score"], d["is_fraud"]) == w[:4]
        assert r["user_id"] == w[4] and r["action"] == "PREDICT"


def test_seeded_sample_is_stable(spark, sf_mid):
    a = {r["id"] for r in L.seeded_sample(spark, sf_mid, n=500).collect()}
    b = {r["id"] for r in L.seeded_sample(spark, sf_mid, n=500).repartition(3).collect()}
    c = {r["id"] for r in L.seeded_sample(spark, sf_mid, n=500, seed=7).collect()}
    assert len(a) == 500 and a == b and a != c
    total = duck(sf_mid).execute("SELECT count(*) FROM predictions").fetchall()[0][0]
    assert L.seeded_sample(spark, sf_mid, n=10 ** 9).count() == total


def test_export_writes_csv_json_and_audit(spark, sf_small, tmp_path):
    out = str(tmp_path / "export")
    rows = L.analytics_export(spark, sf_small, sort_by="anomaly_score", order="asc", out_dir=out)
    n = rows.count()
    csv = spark.read.option("header", True).csv(f"{out}/csv")
    assert csv.columns == L.EXPORT_COLUMNS and len(csv.columns) == 12
    assert csv.count() == n
    assert spark.read.json(f"{out}/json").count() == n
    audit = spark.read.parquet(f"{out}/audit_logs").collect()
    assert len(audit) == 1 and audit[0]["action"] == "ANALYTICS_EXPORT"
    assert json.loads(audit[0]["details"])["row_count"] == n
    scores = [r["anomaly_score"] for r in rows.orderBy("position").collect()]
    present = [s for s in scores if s is not None]
    assert present == sorted(present) and all(s is None for s in scores[len(present):])
    assert os.path.isdir(out)
