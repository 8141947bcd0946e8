"""Scheduled retraining: which model is promoted, and what a stop leaves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskledger.operators import forest as RF
from riskledger.plans.retraining import promoted_model, scheduled_retraining
from riskledger.sources import card
from riskledger.sources.tables import read_table


def test_promotion_and_a_save_that_was_cut_off(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(RF.train_forest, "__defaults__", (42, 5, 8))  # a small forest is enough here
    out, save = str(tmp_path), RF.ForestBundle.save
    monkeypatch.setattr(RF.ForestBundle, "save", lambda self, path, s: (_ for _ in ()).throw(OSError("disk full")))
    with pytest.raises(OSError):
        scheduled_retraining(spark, sf_small, out_dir=out)
    assert promoted_model(spark, out) is None
    monkeypatch.setattr(RF.ForestBundle, "save", save)
    rows = {r["model"]: r for r in scheduled_retraining(spark, sf_small, out_dir=out).collect()}
    valid = card.model_frame(read_table(spark, sf_small, "card_transactions"))
    sizes = valid.agg(F.count_if(F.col("posting_time") < 86400), F.count_if(F.col("posting_time") < 129600),
                      F.count_if(F.col("posting_time") >= 129600)).first()
    assert (rows["deployed"]["training_samples"], rows["candidate"]["training_samples"]) == tuple(sizes)[:2]
    assert {r["test_samples"] for r in rows.values()} == {sizes[2]}
    assert rows["candidate"]["promoted"] == (rows["candidate"]["pr_auc"] > rows["deployed"]["pr_auc"])
    assert sum(r["promoted"] for r in rows.values()) == 1
    model = promoted_model(spark, out)
    assert model.bundle is None or model.bundle.features[:2] == ["V1", "V2"]
    assert model.scored(valid).where("score between 0 and 1").count() == valid.count()


def test_rows_of_one_class(spark, sf_small, tmp_path):
    """Without a fraud before the test rows, both models say that nothing is one, and the deployed model stays."""
    read_table(spark, sf_small, "card_transactions").withColumn(
        "Class", F.when(F.col("Time") < 129600, 0).otherwise(F.col("Class")).cast("int")) \
        .write.parquet(f"{tmp_path}/card_transactions.parquet")
    rows = {r["model"]: r for r in scheduled_retraining(spark, str(tmp_path), out_dir=f"{tmp_path}/out").collect()}
    assert rows["deployed"]["promoted"] and not rows["candidate"]["promoted"]
    assert {(r["precision"], r["recall"]) for r in rows.values()} == {(0.0, 0.0)}
    assert promoted_model(spark, f"{tmp_path}/out").only_class == 0
