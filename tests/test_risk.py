"""Rule engine and vendor state jobs against their SQL statements and literal cases."""

from __future__ import annotations

import pytest
from riskledger.plans import risk as K

from .conftest import assert_same_rows, duck

CASES = [
    (K.risk_rule_flags, K.RISK_RULE_FLAGS_SQL),
    (K.risk_assessment, K.RISK_ASSESSMENT_SQL),
    (K.risk_mitigation, K.RISK_MITIGATION_SQL),
    (K.transaction_vendor_profile, K.TRANSACTION_VENDOR_PROFILE_SQL),
    (K.new_vendor_detection, K.NEW_VENDOR_DETECTION_SQL),
    (K.vendor_running_state, K.VENDOR_RUNNING_STATE_SQL),
    (K.alert_generation, K.ALERT_GENERATION_SQL),
    (K.vendor_state_refresh, K.VENDOR_STATE_REFRESH_SQL),
]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_risk_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def _case(score=0.0, vendor="Acme", department="Sales", amount=10.0, factors=None, black=None, watch=None,
          reputation=None, alerts=None):
    return vendor, department, amount, score, factors, black, watch, reputation, alerts


def _factor(name, influence):
    return name, 0.1, 1.0, influence


# Each rule just below, at and just above its limits, and with nulls: input, level, number of rules that fire.
# All vendors and amounts are made up for the test.
LIMITS = [
    (_case(None), "LOW", 0),
    (_case(0.4999), "LOW", 0), (_case(0.5), "MEDIUM", 1), (_case(0.7999), "MEDIUM", 1), (_case(0.8), "CRITICAL", 1),
    (_case(0.3, amount=49_999.99), "LOW", 0), (_case(0.3, amount=50_000.0), "HIGH", 1),
    (_case(0.2999, amount=50_000.0), "LOW", 0), (_case(0.3, amount=None), "LOW", 0),
    (_case(0.4999, department="PROCUREMENT"), "LOW", 0), (_case(0.5, department="PROCUREMENT"), "HIGH", 1),
    (_case(0.5, department="procurement "), "MEDIUM", 1), (_case(0.5, department=None), "MEDIUM", 1),
    (_case(0.3999, vendor="suspect"), "LOW", 0), (_case(0.4, vendor="suspect"), "MEDIUM", 1),
    (_case(0.4, vendor="Unknown"), "MEDIUM", 1), (_case(0.4, vendor="unknown1"), "LOW", 0),
    (_case(0.4, vendor=None), "LOW", 0), (_case(0.4, vendor=""), "LOW", 0),
    (_case(0.5, factors=[_factor("V3", 1.0), _factor("Amount", 0.01)]), "MEDIUM", 1),
    (_case(0.4999, factors=[_factor("Amount", 0.01)]), "LOW", 0),
    (_case(0.0, reputation=29.99), "HIGH", 1), (_case(0.0, reputation=30.0), "MEDIUM", 1),
    (_case(0.0, reputation=49.99), "MEDIUM", 1), (_case(0.0, reputation=50.0), "LOW", 0),
    (_case(0.0, alerts=2), "LOW", 0), (_case(0.0, alerts=3), "MEDIUM", 1),
    (_case(0.0, black=True), "CRITICAL", 1), (_case(0.0, watch=True), "HIGH", 1),
    (_case(0.8, amount=50_000.0, watch=True, alerts=3), "CRITICAL", 4),
]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_vendor_refresh_equals_one_at_a_time_updates(spark, request, which):
    """Folding predictions into the profiles one by one gives the closed-form batch merge."""
    import datetime as dt

    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    profiles = con.execute("""SELECT vendor_id, name, reputation_score, is_blacklisted, is_watchlist,
        historical_alerts_count, total_transactions_count, historical_fraud_rate, last_transaction_at,
        last_alert_at, created_at FROM vendor_profiles""").fetchall()
    preds = con.execute("""
        WITH tx AS (SELECT DISTINCT id, vendor_id FROM erp_transactions),
        al AS (SELECT prediction_id, max(created_at) AS at FROM alerts GROUP BY 1)
        SELECT p.id, p.created_at, coalesce(p.is_fraud, false), tx.vendor_id, al.at
        FROM predictions p JOIN tx ON tx.id = p.transaction_id LEFT JOIN al ON al.prediction_id = p.id
        ORDER BY p.created_at, p.id""").fetchall()
    rows = [list(p) for p in profiles]
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0].lower(), []).append(r)
    for pid, at, fraud, vid, alert_at in preds:
        if vid is None or vid == "":
            continue
        key = vid.lower()
        if key not in by_key:
            new = [vid, vid, 90.0, False, False, 0, 0, 0.0, None, None, at]
            rows.append(new)
            by_key[key] = [new]
        for r in by_key[key]:
            total = r[6]
            frauds = round(r[7] * total)
            r[6] = total + 1
            r[7] = (frauds + int(fraud)) / (total + 1)
            r[5] += int(alert_at is not None)
            r[8] = at if r[8] is None else max(r[8], at)
            if alert_at is not None:
                r[9] = alert_at if r[9] is None else max(r[9], alert_at)

    def norm(r):
        out = []
        for x in r:
            if isinstance(x, dt.datetime):
                x = x.astimezone(dt.timezone.utc).replace(tzinfo=None) if x.tzinfo else x
            if isinstance(x, float):
                x = round(x, 9)
            out.append(x)
        return tuple(out)

    got = sorted((norm(tuple(r)) for r in K.vendor_state_refresh(spark, data_dir).collect()), key=repr)
    want = sorted((norm(r) for r in rows), key=repr)
    assert got == want


def test_alert_history_rule_counts_earlier_alerts_of_the_run(spark, sf_mid):
    """r9 fires exactly when stored alerts plus this run's earlier alerts of the vendor reach three."""
    out = K.generated_alerts(spark, sf_mid).select(
        "prediction_id", "vendor_key", "created_at", "p_alerts", "raises_alert", "rules_triggered").collect()
    by_key = {}
    for r in out:
        if r["vendor_key"] is not None:
            by_key.setdefault(r["vendor_key"], []).append(r)
    checked = 0
    for rows in by_key.values():
        rows.sort(key=lambda r: (r["created_at"], r["prediction_id"]))
        raised = 0
        for r in rows:
            fires = "High Vendor Historical Alerts (Medium)" in r["rules_triggered"]
            assert fires == ((r["p_alerts"] or 0) + raised >= 3)
            raised += int(r["raises_alert"])
            checked += 1
    for r in out:
        if r["vendor_key"] is None:
            assert "High Vendor Historical Alerts (Medium)" not in r["rules_triggered"]
    assert checked > 0


def test_alerts_and_new_vendors_are_stored_once(spark, sf_small, tmp_path):
    out = str(tmp_path)
    raised = K.alert_generation(spark, sf_small, out_dir=out)
    n, vendors = raised.count(), K.new_vendor_detection(spark, sf_small).count()
    K.alert_generation(spark, sf_small, out_dir=out)
    stored, profiles = spark.read.parquet(f"{out}/alerts"), spark.read.parquet(f"{out}/vendor_profiles")
    assert (stored.count(), profiles.count()) == (n, vendors) and n > 0
    assert set(stored.columns) == set(spark.read.parquet(f"{sf_small}/alerts.parquet").columns)
    assert set(profiles.columns) == set(spark.read.parquet(f"{sf_small}/vendor_profiles.parquet").columns)
