"""Alert lifecycle and vendor change requests against sequential replays."""

from __future__ import annotations

import pytest

from riskledger.plans import maintenance as MT

from .conftest import assert_same_rows, duck

ALLOWED = {("OPEN", "INVESTIGATING"), ("INVESTIGATING", "RESOLVED"), ("INVESTIGATING", "DISMISSED")}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_lifecycle_matches_sql(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(MT.alert_lifecycle_apply(spark, data_dir, out_dir=str(tmp_path)), duck(data_dir),
                     MT.ALERT_LIFECYCLE_APPLY_SQL)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_lifecycle_equals_sequential_fold(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    alerts = con.execute("SELECT id, status, updated_at FROM alerts").fetchall()
    events = con.execute("SELECT DISTINCT ON (event_id) event_id, alert_id, target, ts FROM alert_events").fetchall()
    by_alert = {}
    for e in sorted(events, key=lambda e: (e[3], e[0])):
        by_alert.setdefault(e[1], []).append(e)
    want = {}
    for aid, status, upd in alerts:
        st, acc, rej = (status or "").upper(), 0, 0
        for e in by_alert.get(aid, []):
            t = (e[2] or "").strip().upper()
            if (st, t) in ALLOWED:
                st, upd, acc = t, e[3], acc + 1
            else:
                rej += 1
        want[aid] = (st, upd, acc, rej)
    got = {r["alert_id"]: r for r in MT.alert_lifecycle_apply(spark, data_dir, out_dir=str(tmp_path)).collect()}
    assert set(got) == set(want)
    for aid, (st, upd, acc, rej) in want.items():
        g = got[aid]
        assert (g["status"], g["accepted"], g["rejected"]) == (st, acc, rej)
        if upd is None:
            assert g["updated_at"] is None
        else:
            assert g["updated_at"].replace(tzinfo=None) == upd.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    stored = spark.read.parquet(f"{tmp_path}/alerts")
    assert stored.columns == spark.read.parquet(f"{data_dir}/alerts.parquet").columns
    assert {r["id"]: (r["status"], r["updated_at"]) for r in stored.collect()} == \
        {aid: (g["status"], g["updated_at"]) for aid, g in got.items()}
    rejected = spark.read.parquet(f"{tmp_path}/rejected_events").count()
    audits = spark.read.parquet(f"{tmp_path}/audit_logs").count()
    known_events = sum(len(v) for k, v in by_alert.items() if k in want)
    unknown_events = sum(len(v) for k, v in by_alert.items() if k not in want)
    assert audits == sum(w[2] for w in want.values())
    assert rejected == known_events - audits + unknown_events


def test_lifecycle_literal_transitions(spark, tmp_path):
    # alerts and status requests below are made up for the test
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    alerts = spark.createDataFrame(
        [(1, "OPEN", None), (2, "OPEN", None), (3, "RESOLVED", None), (4, "open", None), (5, "INVESTIGATING", None)],
        "id long, status string, updated_at timestamp")
    rows = [(10, 1, "RESOLVED"), (11, 1, "investigating "), (12, 1, "DISMISSED"), (13, 1, "OPEN"),
            (20, 2, "BOGUS"), (21, 2, None), (22, 2, ""), (30, 3, "INVESTIGATING"), (40, 4, "INVESTIGATING"),
            (50, 5, "RESOLVED"), (51, 5, "DISMISSED")]
    events = spark.createDataFrame([(e, a, t, t0 + dt.timedelta(minutes=e)) for e, a, t in rows],
                                   "event_id long, alert_id long, target string, ts timestamp") \
        .withColumn("target_norm", __import__("pyspark.sql.functions", fromlist=["x"]).upper(
            __import__("pyspark.sql.functions", fromlist=["x"]).trim("target")))
    got = {r["alert_id"]: (r["status"], r["accepted"], r["rejected"])
           for r in MT.alert_final_state(MT.applied_lifecycle(alerts, events)).collect()}
    assert got == {1: ("DISMISSED", 2, 2), 2: ("OPEN", 0, 3), 3: ("RESOLVED", 0, 1),
                   4: ("INVESTIGATING", 1, 0), 5: ("RESOLVED", 1, 1)}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_validate_vendor_changes_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(MT.validate_vendor_changes(spark, data_dir), duck(data_dir), MT.VALIDATE_VENDOR_CHANGES_SQL)


def _replay_vendor_changes(con):
    vendors = [dict(zip(["vendor_id", "name", "reputation_score", "is_blacklisted", "is_watchlist",
                         "historical_alerts_count", "total_transactions_count", "historical_fraud_rate",
                         "created_at", "updated_at"], r))
               for r in con.execute("""SELECT vendor_id, name, reputation_score, is_blacklisted, is_watchlist,
                   historical_alerts_count, total_transactions_count, historical_fraud_rate, created_at, updated_at
                   FROM vendor_profiles""").fetchall()]
    changes = con.execute("""SELECT change_id, op, vendor_id, name, reputation_score, is_blacklisted, is_watchlist,
                             requested_at FROM vendor_changes ORDER BY requested_at, change_id""").fetchall()
    accepted = set()
    for cid, op, vid, name, rep, bl, wl, at in changes:
        op = (op or "").upper()
        if op not in ("CREATE", "UPDATE", "DELETE") or vid is None:
            continue
        if rep is not None and not (0 <= rep <= 100):
            continue
        key = vid.lower()
        rows = [v for v in vendors if v["vendor_id"].lower() == key]
        if op == "CREATE":
            if rows or name is None:
                continue
            vendors.append({"vendor_id": vid, "name": name, "reputation_score": 100.0 if rep is None else rep,
                            "is_blacklisted": bool(bl) if bl is not None else False,
                            "is_watchlist": bool(wl) if wl is not None else False,
                            "historical_alerts_count": 0, "total_transactions_count": 0,
                            "historical_fraud_rate": 0.0, "created_at": at, "updated_at": None})
        elif op == "UPDATE":
            if not rows:
                continue
            for v in rows:
                for f, val in (("name", name), ("reputation_score", rep), ("is_blacklisted", bl),
                               ("is_watchlist", wl)):
                    if val is not None:
                        v[f] = val
                v["updated_at"] = at
        else:
            if not rows:
                continue
            vendors = [v for v in vendors if v["vendor_id"].lower() != key]
        accepted.add(cid)
    return vendors, accepted


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_vendor_changes_equal_sequential_replay(spark, request, which, tmp_path):
    import datetime as dt

    data_dir = request.getfixturevalue(which)
    want, accepted = _replay_vendor_changes(duck(data_dir))

    def norm(v):
        out = []
        for x in v:
            if isinstance(x, dt.datetime):
                x = x.astimezone(dt.timezone.utc).replace(tzinfo=None) if x.tzinfo else x
            out.append(x)
        return tuple(out)

    got = sorted(norm(tuple(r)) for r in MT.vendor_change_apply(spark, data_dir, out_dir=str(tmp_path)).collect())
    exp = sorted(norm(tuple(v[c] for c in MT.VENDOR_OUTPUT)) for v in want)
    assert got == exp
    audit = {r["id"] for r in spark.read.parquet(f"{tmp_path}/audit_logs").collect()}
    assert audit == accepted


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_vendor_changes_match_sql(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(MT.vendor_change_apply(spark, data_dir, out_dir=str(tmp_path)), duck(data_dir),
                     MT.VENDOR_CHANGE_APPLY_SQL)
