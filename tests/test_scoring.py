"""Batch scoring, risk factors, request batch summaries and attributions."""

from __future__ import annotations

import json

import numpy as np
import pytest
from riskledger.operators import attribution as AT
from riskledger.operators.scaler import apply_scaler
from riskledger.plans import training as T

from .conftest import duck


def test_attributions_add_up_to_score(spark, sf_mid):
    run = T.training_run(spark, sf_mid)
    sample = run.test.orderBy("line_no").limit(40)
    trees = AT.forest_trees(spark, f"{run.path}/forest")
    attr = AT.attributions(apply_scaler(sample, run.bundle.scaler), trees, run.bundle.features, "line_no")
    scores = {r["line_no"]: r["score"] for r in run.bundle.score(sample, "score").collect()}
    for r in attr.collect():
        phi = np.array([r[f"phi_{i}"] for i in range(32)])
        assert phi.sum() == pytest.approx(r["value"] - r["expected"], abs=1e-9)
        assert r["value"] == pytest.approx(scores[r["line_no"]], abs=1e-9)


def test_feature_attribution_ranking(spark, sf_mid):
    rows = T.feature_attribution(spark, sf_mid).collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
    vals = [r["mean_abs_attribution"] for r in rows]
    assert vals == sorted(vals, reverse=True) and all(v >= 0 for v in vals)
