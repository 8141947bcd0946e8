"""Argument parsing, CSV reading, row numbering, text forms and point lookups."""

from __future__ import annotations

import datetime as dt

import pytest

from riskledger.functions.formatting import id_text, iso_text
from riskledger.operators.ordering import number_rows
from riskledger.plans import listings as L
from riskledger.sources import card

UTC = dt.timezone.utc


def test_read_card_csv_numbers_lines_and_keeps_bad_lines(spark, tmp_path):
    header = ",".join(["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount", "Class"])
    good = ",".join(["10"] + ["0.5"] * 28 + ["12.5", "0"])
    # a made-up broken line for the test: text where a number is due
    bad = ",".join(["oops"] + ["0.5"] * 28 + ["1", "1"])
    lines = [header] + [good] * 5 + [bad] + [good] * 3
    path = tmp_path / "cards.csv"
    path.write_text("\n".join(lines) + "\n")
    df = card.read_card_csv(spark, str(path))
    rows = df.orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(1, 10))
    assert rows[5]["_corrupt_record"] is not None and rows[5]["Time"] is None
    valid = card.valid_rows(df).count()
    assert valid == 8


def test_number_rows_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7)
    got = number_rows(df).collect()
    assert sorted(r["row_no"] for r in got) == list(range(1, 1001))
    assert all(r["row_no"] == r["id"] + 1 for r in got)


def test_text_forms(spark):
    df = spark.createDataFrame([(5, dt.datetime(2024, 1, 2, 3, 4, 5, 6, tzinfo=UTC))], "id long, t timestamp")
    r = df.select(id_text("id").alias("i"), iso_text("t").alias("t")).collect()[0]
    assert r["i"] == "5" and r["t"] == "2024-01-02T03:04:05.000006Z"


def test_point_lookups(spark, sf_mid):
    a = L.alert_by_id(spark, sf_mid, 1).collect()
    assert len(a) == 1 and a[0]["id"] == 1
    p = L.predictions_by_transaction(spark, sf_mid, 1).collect()
    assert all(r["transaction_id"] == 1 for r in p)
