"""Model training and evaluation: exact laws and brute-force checks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskledger.operators import forest as RF
from riskledger.operators import metrics as M
from riskledger.operators.split import class_test_counts
from riskledger.plans import training as T

from .conftest import assert_same_rows, duck


def test_split_sizes_and_stability(spark, sf_mid):
    a = {r["line_no"]: r for r in T.stratified_split(spark, sf_mid).collect()}
    b = {r["line_no"]: r["split"] for r in T.stratified_split(spark, sf_mid).repartition(7).collect()}
    assert {k: r["split"] for k, r in a.items()} == b
    n = len(a)
    test = [r for r in a.values() if r["split"] == "test"]
    assert len(test) == math.ceil(0.2 * n)
    for c in (0, 1):
        nc = sum(r["is_fraud"] == c for r in a.values())
        tc = sum(r["is_fraud"] == c for r in test)
        assert abs(tc - 0.2 * nc) < 1


@pytest.mark.parametrize("counts", [{0: 10, 1: 5}, {0: 7, 1: 3}, {0: 1, 1: 1}, {0: 973, 1: 12}, {0: 5, 1: 0}])
def test_largest_remainder_allocation(counts):
    got = class_test_counts(counts, 0.2)
    assert sum(got.values()) == math.ceil(0.2 * sum(counts.values()))
    for c, k in counts.items():
        assert abs(got[c] - 0.2 * k) < 1 or (k == 0 and got[c] == 0)


def test_alignment_report_laws(spark, sf_mid):
    rows = T.split_alignment_report(spark, sf_mid).collect()
    assert len(rows) == 4
    for c in (0, 1):
        part = [r for r in rows if r["class"] == c]
        assert sum(r["rows"] for r in part) == part[0]["source_rows"]


def test_scaler_matches_sql(spark, sf_mid):
    assert_same_rows(T.scaler_fit(spark, sf_mid), duck(sf_mid), T.SCALER_FIT_SQL)


def test_class_weights_law(spark, sf_mid):
    rows = T.class_weights(spark, sf_mid).collect()
    products = {round(r["rows"] * r["weight"], 6) for r in rows}
    assert len(rows) == 2 and len(products) == 1


def test_evaluation_laws(spark, sf_mid):
    conf = T.confusion_matrix(spark, sf_mid).collect()
    split = T.stratified_split(spark, sf_mid).where("split = 'test'").collect()
    assert len(conf) == 4 and sum(r["count"] for r in conf) == len(split)
    report = {r["label"]: r for r in T.classification_report(spark, sf_mid).collect()}
    n = {(r["actual"], r["predicted"]): r["count"] for r in conf}
    tp, fp, fn = n[(1, 1)], n[(0, 1)], n[(1, 0)]
    assert report["1"]["precision"] == pytest.approx(tp / (tp + fp) if tp + fp else 0.0)
    assert report["1"]["recall"] == pytest.approx(tp / (tp + fn) if tp + fn else 0.0)
    assert report["accuracy"]["precision"] == pytest.approx((n[(0, 0)] + tp) / len(split))
    tm = T.threshold_metrics(spark, sf_mid).collect()[0]
    assert tm["caught"] + tm["missed"] == tm["fraud_total"]


def test_pr_curve_and_auc_brute_force(spark, sf_mid):
    run = T.training_run(spark, sf_mid)
    pts = [(r["score"], r["is_fraud"]) for r in run.scored(run.test).collect()]
    P = sum(lbl for _, lbl in pts)
    curve = sorted(T.pr_curve(spark, sf_mid).collect(), key=lambda r: -r["threshold"])
    thresholds = sorted({s for s, _ in pts}, reverse=True)
    assert [r["threshold"] for r in curve] == thresholds
    area, pr, pp = 0.0, 0.0, 1.0
    for r, t in zip(curve, thresholds):
        tp = sum(1 for s, lbl in pts if s >= t and lbl == 1)
        fp = sum(1 for s, lbl in pts if s >= t and lbl == 0)
        assert (r["tp"], r["fp"]) == (tp, fp)
        rec = tp / P if P else 0.0
        prec = tp / (tp + fp)
        area += (rec - pr) * (prec + pp) / 2
        pr, pp = rec, prec
    auc = {r["model_name"]: r["pr_auc"] for r in T.pr_auc(spark, sf_mid).collect()}
    assert auc["random_forest"] == round(area, 4)


def test_pr_auc_small_case(spark):
    """Four made-up scores: trapezoid from (0, 1) gives 0.5833."""
    df = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.7, 1), (0.1, 0)], "score double, label int")
    got = M.pr_auc(M.pr_curve(df, "label", "score")).collect()[0]["pr_auc"]
    # points: (r=.5,p=1), (r=.5,p=.5), (r=1,p=2/3), (r=1,p=.5)
    want = 0.5 * (1 + 1) / 2 + 0 + 0.5 * (2 / 3 + 0.5) / 2
    assert got == pytest.approx(want)


def test_class_stats_median_brute_force(spark, sf_mid):
    run = T.training_run(spark, sf_mid)
    scores = [(r["is_fraud"], r["score"]) for r in run.scored(run.frame).collect()]
    stats = {r["class"]: r for r in T.class_score_stats(spark, sf_mid).collect()}
    import statistics
    for c in (0, 1):
        vals = [s for k, s in scores if k == c]
        assert stats[c]["rows"] == len(vals)
        assert stats[c]["median_score"] == pytest.approx(statistics.median(vals))
    hist = T.class_score_histogram(spark, sf_mid).collect()
    assert len(hist) == 22
    for c in (0, 1):
        assert sum(r["count"] for r in hist if r["class"] == c) == stats[c]["rows"]


def test_isolation_forest_invariants(spark, sf_mid):
    rows = T.isolation_forest_scores(spark, sf_mid).collect()
    test = T.stratified_split(spark, sf_mid).where("split = 'test'").count()
    assert len(rows) == test
    assert all((r["flagged"] == 1) == (r["anomaly_score"] > 0) for r in rows)
    run = T.training_run(spark, sf_mid)
    train_scores = [r["anomaly_score"] for r in run.if_scored(run.train).collect()]
    share = sum(s > 0 for s in train_scores) / len(train_scores)
    assert share <= 0.002 + 2 / len(train_scores)
    nodes = run.iforest.nodes
    assert nodes["tree"].nunique() == 100
    assert (nodes[nodes["node"] == 0]["size"] == run.iforest.psi).all()


def test_importances_and_stats(spark, sf_mid):
    imp = T.feature_importances(spark, sf_mid).collect()
    assert [r["rank"] for r in imp] == list(range(1, 11))
    assert all(a["importance"] >= b["importance"] >= 0 for a, b in zip(imp, imp[1:]))
    st = T.model_stats(spark, sf_mid).collect()[0]
    assert st["n_estimators"] == 100 and st["n_features"] == 32 and st["feature_names"][-1] == "amount_zscore"


def test_bundle_load_requires_every_part(spark, sf_mid, tmp_path):
    from riskledger.operators import forest as RF
    run = T.training_run(spark, sf_mid)
    path = str(tmp_path / "bundle")
    run.bundle.save(path, spark)
    loaded = RF.ForestBundle.load(path, spark)
    a = [r["score"] for r in loaded.score(run.test).orderBy("line_no").collect()]
    b = [r["score"] for r in run.bundle.score(run.test).orderBy("line_no").collect()]
    assert a == b
    import shutil
    shutil.rmtree(f"{path}/scaler")
    with pytest.raises(RF.BundleError):
        RF.ForestBundle.load(path, spark)


def test_flagged_report_keeps_own_labels(spark, sf_mid):
    report = T.flagged_report(spark, sf_mid, write=False).collect()
    labels = {r[0]: r[1] for r in duck(sf_mid).execute('SELECT line_no, "Class" FROM card_transactions').fetchall()}
    assert all(r["is_fraud"] == labels[r["line_no"]] for r in report)
    by_truth = {r["class"]: r["flagged_rows"] for r in T.flagged_by_truth(spark, sf_mid).collect()}
    assert sum(by_truth.values()) == sum(r["flagged"] for r in report)


def test_upload_scoring_writes_csv(spark, sf_small, tmp_path):
    out = str(tmp_path / "upload")
    rows = T.score_card_upload(spark, sf_small, out_dir=out).collect()
    csv = spark.read.option("header", True).csv(f"{out}/scored_upload")
    assert csv.columns == ["Time", "Amount", "anomaly_score", "is_fraud", "risk_level"]
    assert csv.count() == len(rows)
    assert all(r["is_fraud"] == (r["anomaly_score"] >= 0.5) for r in rows)


def test_train_run_writes_outputs(spark, sf_small, tmp_path):
    out = str(tmp_path / "train")
    rows = {r["model_name"]: r for r in T.train_fraud_models(spark, sf_small, out_dir=out).collect()}
    assert set(rows) == {"random_forest", "isolation_forest"}
    meta = spark.read.json(f"{out}/metadata").collect()
    assert {m["model_name"] for m in meta} == set(rows)
    assert spark.read.parquet(f"{out}/feature_importances").count() == 10
    import os
    assert os.path.isdir(f"{out}/flagged_transactions")
    preview = spark.read.json(f"{out}/flagged_preview")
    flagged = spark.read.option("header", True).csv(f"{out}/flagged_transactions").count()
    assert preview.count() == min(10, flagged)


def test_allocation_property():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=300, deadline=None)
    @given(st.integers(0, 100_000), st.integers(0, 100_000))
    def check(n0, n1):
        counts = {0: n0, 1: n1}
        got = class_test_counts(counts, 0.2)
        assert sum(got.values()) == math.ceil(0.2 * (n0 + n1) - 1e-9)
        for c, k in counts.items():
            assert 0 <= got[c] <= k
            assert abs(got[c] - 0.2 * k) < 1 + 1e-9

    check()


def test_the_forest_keeps_each_rows_node_and_grows_the_same_trees(spark):
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    rows = spark.range(0, 600, 1, 3).select(
        (F.rand(1) + F.col("id") % 2 / 5).alias("a"), F.rand(2).alias("b"), (F.col("id") % 2).cast("int").alias("y")).persist()
    forest = RF.train_forest(rows, ["a", "b"], "y", {0: 1.0, 1: 2.0}, num_trees=5, max_depth=12)
    assert forest.getCacheNodeIds()
    plain = RandomForestClassifier(numTrees=5, seed=42, maxDepth=12, featureSubsetStrategy="sqrt", labelCol="label",
                                   weightCol="w", featuresCol="x", cacheNodeIds=False).fit(
        VectorAssembler(inputCols=["a", "b"], outputCol="x").transform(
            rows.select("a", "b", F.col("y").cast("double").alias("label"), (F.col("y") + 1.0).alias("w"))))
    assert [t.toDebugString.split("\n", 1)[1] for t in forest.trees] == [t.toDebugString.split("\n", 1)[1] for t in plain.trees]


def test_rows_of_one_file_are_dealt_to_all_cores(spark, tmp_path):
    """A file with one row group is one task's; training and scoring need every core."""
    rows = spark.range(1, 40_001, 1, 1).select(
        F.col("id").alias("line_no"), F.col("id").cast("double").alias("Time"),
        *[F.rand(i).alias(f"V{i}") for i in range(1, 29)], F.lit(5.0).alias("Amount"), (F.col("id") % 50 == 0).cast("int").alias("Class"))
    rows.write.parquet(f"{tmp_path}/card_transactions.parquet")
    frame = T.prepared_rows(spark, str(tmp_path))
    shares = frame.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("line_no")).collect()
    assert len(shares) == 4 and all(abs(r[1] - 10_000) < 1_000 for r in shares)
    assert sum(r[2] for r in shares) == 40_000 * 40_001 // 2
    frame.unpersist()
