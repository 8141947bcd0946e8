"""Validation, features, landing, request parsing and card jobs."""

from __future__ import annotations

import json

import pytest

from riskledger.plans import cards as C
from riskledger.sources import card

from .conftest import assert_same_rows, duck


def test_feature_boundaries(spark):
    # boundary times and amounts made up for the test
    from pyspark.sql import functions as F

    from riskledger.functions import features as FT

    rows = [(43200.0, 100.0), (5 * 3600.0, 0.0), (6 * 3600.0, -1.0), (22 * 3600.0, -2.0), (23 * 3600.0, None),
            (-1.0, 5.0), (86400.0, 5.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "t double, a double")
    got = df.select(*[c.alias(n) for n, c in FT.engineered("a", "t").items()]).collect()
    assert got[0]["hour_of_day"] == 12 and got[0]["is_night"] == 0
    assert abs(got[0]["log_amount"] - 4.61512051684126) < 1e-12
    assert [g["hour_of_day"] for g in got] == [12, 5, 6, 22, 23, 23, 0, None]
    assert [g["is_night"] for g in got] == [0, 1, 0, 0, 1, 1, 1, None]
    assert got[1]["log_amount"] == 0.0 and got[2]["log_amount"] is None and got[3]["log_amount"] is None
    assert got[4]["log_amount"] is None and got[4]["amount_zscore"] is None
    assert df.where(F.lit(True)).count() == len(rows)


def test_missing_required_columns_fail(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/card_transactions.parquet").drop("Time", "Amount")
    with pytest.raises(card.MissingColumnsError, match="Time, Amount"):
        card.with_validation(df)


def test_card_context_and_map(spark, sf_mid):
    ctx = C.card_erp_context(spark, sf_mid).collect()
    again = {r["line_no"]: r for r in C.card_erp_context(spark, sf_mid).repartition(5).collect()}
    for r in ctx:
        assert r["vendor_id"] == "V" + str(r["line_no"]).zfill(5)
        assert r["department"] in card.CONTEXT_DEPARTMENTS and r["approved_by"] in card.CONTEXT_APPROVERS
        assert again[r["line_no"]] == r
    n = len(ctx)
    for v in card.CONTEXT_DEPARTMENTS:
        assert abs(sum(r["department"] == v for r in ctx) - n / 3) < 0.1 * n
    maps = C.pca_feature_map(spark, sf_mid).collect()
    assert all(sorted(m["pca_features"]) == sorted(f"V{i}" for i in range(1, 29)) for m in maps)


def test_invalid_card_rows_are_quarantined(spark, sf_mid, tmp_path):
    rows = C.validate_card_rows(spark, sf_mid, out_dir=str(tmp_path)).where("not valid")
    stored = spark.read.parquet(f"{tmp_path}/quarantine").select("line_no", "bad_fields")
    assert sorted(map(tuple, stored.collect())) == sorted((r["line_no"], r["bad_fields"]) for r in rows.collect())
