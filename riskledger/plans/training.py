"""Offline training and evaluation of the fraud models, and the model-backed reports.

``training_run`` prepares the valid labelled rows with their 32 features
and the stratified split, fits the scaler on all valid rows, trains the
random forest (balanced weights) and the isolation forest on the training
rows, and persists the forest bundle below the shared working folder. A
bundle saved for the same input and settings is loaded instead of being
trained again, and a run is kept in memory per session.
"""

from __future__ import annotations

import hashlib
import math
import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.functions import bands
from riskledger.operators import attribution as AT
from riskledger.operators import forest as RF
from riskledger.operators import iforest as IF
from riskledger.operators import metrics as M
from riskledger.operators import sampling
from riskledger.operators.scaler import apply_scaler, fit_scaler, fit_scaler_frame
from riskledger.operators.split import stratified_split as split_rows
from riskledger.params import MODEL_FEATURES, SEED
from riskledger.session import new_run_dir, path_exists, spread, work_dir
from riskledger.sources import card, sinks, tables

TEST_SHARE = 0.2
SETTINGS = {"trees": RF.NUM_TREES, "depth": RF.MAX_DEPTH, "seed": SEED, "test_share": TEST_SHARE,
            "iforest_trees": 100, "iforest_samples": 256, "contamination": 0.002, "version": 2}


@dataclass
class TrainingRun:
    frame: DataFrame            # valid rows: line_no, is_fraud, posting_time, transaction_amount, features, split
    bundle: RF.ForestBundle
    path: str

    @cached_property
    def iforest(self) -> IF.IsolationForestModel:
        return IF.load(f"{self.path}/isolation_forest", self.frame.sparkSession)

    @property
    def train(self) -> DataFrame:
        return self.frame.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.frame.where(F.col("split") == "test")

    def scored(self, df: DataFrame) -> DataFrame:
        """Rows with ``score`` (class-1 probability) and ``predicted`` (score > 0.5)."""
        out = self.bundle.score(df, "score")
        return out.withColumn("predicted", (F.col("score") > F.lit(self.bundle.threshold)).cast("int"))

    def scored_test(self) -> DataFrame:
        """Test rows with the forest's score and flag (computed once per run)."""
        if getattr(self, "_scored_test", None) is None:
            self._scored_test = self.scored(self.test).persist()
        return self._scored_test

    def if_scored_test(self) -> DataFrame:
        """Test rows with the isolation forest's anomaly score and flag (computed once per run)."""
        if getattr(self, "_if_scored_test", None) is None:
            self._if_scored_test = self.if_scored(self.test).persist()
        return self._if_scored_test

    def if_scored(self, df: DataFrame) -> DataFrame:
        scaled = apply_scaler(df, self.bundle.scaler)
        out = IF.anomaly_scores(scaled, self.iforest, MODEL_FEATURES, "anomaly_score")
        return out.withColumn("flagged", (F.col("anomaly_score") > 0).cast("int"))


_RUNS: dict[tuple, TrainingRun] = {}
_PREPARED: dict[tuple, DataFrame] = {}


def prepared_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Valid labelled rows with features and the stratified split (kept persisted per session)."""
    key = (spark.sparkContext.applicationId, _fingerprint(spark, data_dir), seed)
    if key not in _PREPARED:
        # kept before the split, which reads the rows twice to find its cut
        rows = card.model_frame(spread(tables.card_transactions(spark, data_dir), "line_no")).persist()
        _PREPARED[key] = split_rows(rows, "is_fraud", "line_no", TEST_SHARE, seed)
    return _PREPARED[key]


def _fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Identifies the labelled rows by the paths, sizes and times of their files, and the training settings."""
    where = spark._jvm.org.apache.hadoop.fs.Path(tables.table_path(data_dir, "card_transactions"))
    storage = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, parts = storage.listFiles(storage.resolvePath(where), True), []
    while files.hasNext():
        f = files.next()
        parts.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    parts = [*sorted(parts), json.dumps(SETTINGS, sort_keys=True)]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def class_weights_from(train: DataFrame) -> dict[int, float]:
    """Balanced class weights n / (2 n_c) from the training rows (two counts)."""
    counts = {r["is_fraud"]: r["count"] for r in train.groupBy("is_fraud").count().collect()}
    n = sum(counts.values())
    return {c: n / (2.0 * k) for c, k in counts.items() if k}


def training_run(spark: SparkSession, data_dir: str, retrain: bool = False) -> TrainingRun:
    """The trained models for these labelled rows: loaded when saved before, else trained and saved."""
    key = (spark.sparkContext.applicationId, _fingerprint(spark, data_dir))
    if not retrain and key in _RUNS:
        return _RUNS[key]
    frame = prepared_rows(spark, data_dir)
    path = f"{work_dir(spark)}/riskledger/models/{key[1]}"
    bundle = None
    # the feature list is written last: without it the save was cut off; a finished bundle that can't be read is an error
    if not retrain and path_exists(spark, f"{path}/features/_SUCCESS"):
        bundle = RF.ForestBundle.load(path, spark)
    if bundle is None:
        stats = fit_scaler(frame, MODEL_FEATURES)
        train = frame.where(F.col("split") == "train")
        weights = class_weights_from(train)
        forest = RF.train_forest(apply_scaler(train, stats), MODEL_FEATURES, "is_fraud", weights, seed=SEED)
        bundle = RF.ForestBundle(stats, forest, list(MODEL_FEATURES))
        iforest = IF.fit(apply_scaler(train, stats), MODEL_FEATURES, "line_no", n_trees=SETTINGS["iforest_trees"],
                         max_samples=SETTINGS["iforest_samples"], contamination=SETTINGS["contamination"], seed=SEED)
        IF.save(iforest, f"{path}/isolation_forest", spark)
        bundle.save(path, spark)
    run = TrainingRun(frame, bundle, path)
    _RUNS[key] = run
    return run


# ---------------------------------------------------------------- split, scaler, weights


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid labelled line with its split (train/test), exact sizes, seeded."""
    return prepared_rows(spark, data_dir).select("line_no", "is_fraud", "split")


def split_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (split, class) next to the class's rows among all valid rows."""
    rows = prepared_rows(spark, data_dir)
    counts = rows.groupBy("split", F.col("is_fraud").alias("class")).agg(F.count(F.lit(1)).alias("rows"))
    source = rows.groupBy(F.col("is_fraud").alias("class")).agg(F.count(F.lit(1)).alias("source_rows"))
    grid = spark.createDataFrame([(s, c) for s in ("train", "test") for c in (0, 1)], "split string, class int")
    # every side holds at most four rows
    out = grid.join(F.broadcast(counts), ["split", "class"], "left").join(F.broadcast(source), "class", "left")
    rows_c = F.coalesce("rows", F.lit(0).cast("bigint"))
    src = F.coalesce("source_rows", F.lit(0).cast("bigint"))
    return out.select("split", "class", rows_c.alias("rows"), src.alias("source_rows"),
                      F.coalesce(F.try_divide(rows_c.cast("double"), src.cast("double")), F.lit(0.0)).alias("share"))


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation and scale of each model feature over all valid rows."""
    rows = card.model_frame(tables.card_transactions(spark, data_dir))
    return fit_scaler_frame(rows, MODEL_FEATURES)


SCALER_FIT_SQL = """
WITH v AS (SELECT "Time" AS t, "Amount" AS a, * FROM card_transactions
           WHERE "Time" IS NOT NULL AND NOT isnan(CAST(CAST("Time" AS VARCHAR) AS DOUBLE))
             AND "Amount" IS NOT NULL AND NOT isnan(CAST(CAST("Amount" AS VARCHAR) AS DOUBLE)) AND "Amount" > -1
             AND "Class" IN (0, 1) AND """ + " AND ".join(
    f"V{i} IS NOT NULL AND NOT isnan(CAST(CAST(V{i} AS VARCHAR) AS DOUBLE))" for i in range(1, 29)) + """),
f AS (SELECT """ + ", ".join([f"V{i}" for i in range(1, 29)]) + """,
        ln(1 + a) AS log_amount,
        floor((((t % 86400) + 86400) % 86400) / 3600) AS hour_of_day,
        CAST(floor((((t % 86400) + 86400) % 86400) / 3600) < 6 OR floor((((t % 86400) + 86400) % 86400) / 3600) > 22
             AS INTEGER) AS is_night,
        (a - 88.35) / 250.12 AS amount_zscore FROM v),
s AS (""" + " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{f}' AS feature, avg({f}) AS mean, stddev_pop({f}) AS std FROM f"
    for i, f in enumerate(MODEL_FEATURES)) + """)
SELECT position, feature, mean, std, CASE WHEN std = 0 THEN 1.0 ELSE std END AS scale FROM s
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows and balanced weight per class."""
    train = prepared_rows(spark, data_dir).where(F.col("split") == "train")
    counts = train.groupBy(F.col("is_fraud").alias("class")).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("n"))
    # one-row total, broadcast
    return counts.crossJoin(F.broadcast(total)).select(
        "class", "rows", (F.col("n") / (2.0 * F.col("rows"))).alias("weight"))


# ---------------------------------------------------------------- evaluation


def _test_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_run(spark, data_dir).scored_test()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the forest on the test rows, all four cells."""
    scored = _test_scored(spark, data_dir)
    return M.confusion(scored, "is_fraud", "predicted")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with averages and accuracy."""
    return M.classification_report(confusion_matrix(spark, data_dir))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rows caught and missed when the forest scores every valid row."""
    run = training_run(spark, data_dir)
    scored = run.scored(run.frame)
    fraud = F.col("is_fraud") == 1
    return scored.agg(F.count_if(fraud).alias("fraud_total"),
                      F.count_if(fraud & (F.col("predicted") == 1)).alias("caught"),
                      F.count_if(fraud & (F.col("predicted") == 0)).alias("missed"))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the forest at every distinct test score."""
    curve = M.pr_curve(_test_scored(spark, data_dir), "is_fraud", "score")
    return curve.select("threshold", "tp", "fp", "precision", "recall")


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid PR-AUC of both models on the test rows, rounded to 4."""
    run = training_run(spark, data_dir)
    rf_auc = M.pr_auc(M.pr_curve(run.scored_test(), "is_fraud", "score"))
    if_auc = M.pr_auc(M.pr_curve(run.if_scored_test(), "is_fraud", "anomaly_score"))
    return (rf_auc.select(F.lit("random_forest").alias("model_name"), F.round("pr_auc", 4).alias("pr_auc"))
            .unionByName(if_auc.select(F.lit("isolation_forest").alias("model_name"),
                                       F.round("pr_auc", 4).alias("pr_auc"))))


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest anomaly score and flag for each test row."""
    run = training_run(spark, data_dir)
    return run.if_scored_test().select("line_no", "is_fraud", "anomaly_score", "flagged")


def feature_importances(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The forest's top features by mean decrease in impurity."""
    run = training_run(spark, data_dir)
    rows = RF.top_importances(run.bundle.importances(), run.bundle.features, n)
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, tree count, feature list and threshold of the deployed forest."""
    run = training_run(spark, data_dir)
    b = run.bundle
    return spark.createDataFrame(
        [("random_forest", int(b.forest.getNumTrees), len(b.features), list(b.features), float(b.threshold))],
        "model_type string, n_estimators int, n_features int, feature_names array<string>, threshold double")


def class_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest scores of all valid rows per class over fixed uneven bins."""
    run = training_run(spark, data_dir)
    return M.class_histogram(run.scored(run.frame), "is_fraud", "score")


def class_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, min, max, mean and exact median of forest scores per class."""
    run = training_run(spark, data_dir)
    # each row is scored once, for the totals and for the places that give the median
    scores = run.scored(run.frame).select("line_no", "is_fraud", "score").checkpoint(eager=True)
    return M.class_score_stats(scores, "is_fraud", "score", "line_no")


def flagged_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Test rows with ERP context, score and flag.

    With ``write`` the flagged rows go to ``<out_dir>/flagged_transactions``
    as CSV with a header and the first ten of them to
    ``<out_dir>/flagged_preview`` (``out_dir`` defaults to a fresh folder
    below the shared working folder).
    """
    run = training_run(spark, data_dir)
    scored = run.scored_test().withColumns(card.erp_context())
    report = scored.select("line_no", "vendor_id", "department", "approved_by", "transaction_amount",
                           "is_fraud", F.col("score").alias("anomaly_score"), F.col("predicted").alias("flagged"))
    if write:
        out = out_dir or new_run_dir(spark, "flagged")
        flagged = report.where(F.col("flagged") == 1).orderBy("line_no")
        sinks.write_csv(flagged, f"{out}/flagged_transactions")
        sinks.write_json(flagged_preview(report), f"{out}/flagged_preview")
    return report


def flagged_preview(report: DataFrame, n: int = 10) -> DataFrame:
    """First n flagged test rows in line order, for review."""
    return (report.where(F.col("flagged") == 1).orderBy("line_no").limit(n)
            .select("vendor_id", "department", "approved_by", "transaction_amount", "anomaly_score", "is_fraud"))


def flagged_by_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged test rows split by their true class."""
    report = flagged_report(spark, data_dir, write=False)
    counts = report.where(F.col("flagged") == 1).groupBy(F.col("is_fraud").alias("class")).agg(
        F.count(F.lit(1)).alias("flagged_rows"))
    classes = spark.createDataFrame([(0,), (1,)], "class int")
    return classes.join(F.broadcast(counts), "class", "left").select(
        "class", F.coalesce("flagged_rows", F.lit(0).cast("bigint")).alias("flagged_rows"))


def score_card_upload(spark: SparkSession, data_dir: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Score every valid uploaded card row; with ``write`` the result is also written as CSV
    (Time, Amount, anomaly_score, is_fraud, risk_level) below ``out_dir``."""
    run = training_run(spark, data_dir)
    rows = card.with_features(card.valid_rows(spread(tables.card_transactions(spark, data_dir), "line_no")))
    scored = run.bundle.score(rows, "anomaly_score")
    out = scored.select("line_no", "posting_time", "transaction_amount", "anomaly_score",
                        bands.is_fraud("anomaly_score").alias("is_fraud"),
                        bands.risk_level("anomaly_score").alias("risk_level"))
    if write:
        out = out.checkpoint(eager=True)  # scored once for the sort, the file and the result
        out_dir = out_dir or new_run_dir(spark, "upload")
        sinks.write_csv(out.orderBy("line_no").select(
            F.col("posting_time").alias("Time"), F.col("transaction_amount").alias("Amount"),
            "anomaly_score", "is_fraud", "risk_level"), f"{out_dir}/scored_upload")
    return out


def feature_attribution(spark: SparkSession, data_dir: str, sample_size: int = 300, seed: int = SEED,
                        top: int = 10) -> DataFrame:
    """Global explanation: mean absolute TreeSHAP attribution over a seeded sample of test rows.

    The sample is spread over the cluster and each task attributes its rows
    against the broadcast trees; only the 32 per-feature means come back.
    """
    run = training_run(spark, data_dir)
    sample = sampling.seeded_sample(run.test, "line_no", sample_size, seed)
    # the work grows with the rows, so they go to all cores, but at most 4,096 to a task
    tasks = max(1, math.ceil(sample_size / 4096),
                min(spark.sparkContext.defaultParallelism, math.ceil(sample_size / 16)))
    scaled = apply_scaler(sample, run.bundle.scaler).repartition(tasks, "line_no")
    trees = AT.forest_trees(spark, f"{run.path}/forest")
    attr = AT.attributions(scaled, trees, run.bundle.features, "line_no")
    means = {r["feature"]: (r["position"], r["mean_abs_attribution"])
             for r in AT.mean_abs_attribution(attr, run.bundle.features).collect()}
    order = sorted(means, key=lambda f: (-(means[f][1] or 0.0), -means[f][0]))[:top]
    return spark.createDataFrame([(i + 1, f, float(means[f][1] or 0.0)) for i, f in enumerate(order)],
                                 "rank int, feature string, mean_abs_attribution double")


# ---------------------------------------------------------------- full run


def _model_rows(run: TrainingRun) -> DataFrame:
    rf = run.scored_test()
    iso = run.if_scored_test()

    def summary(scored: DataFrame, score_col: str, pred_col: str, name: str) -> DataFrame:
        stats = scored.agg(
            F.count_if((F.col(pred_col) == 1) & (F.col("is_fraud") == 1)).alias("tp"),
            F.count_if((F.col(pred_col) == 1) & (F.col("is_fraud") == 0)).alias("fp"),
            F.count_if((F.col(pred_col) == 0) & (F.col("is_fraud") == 1)).alias("fn"))
        auc = M.pr_auc(M.pr_curve(scored, "is_fraud", score_col))
        return stats.crossJoin(auc).select(
            F.lit(name).alias("model_name"),
            F.round(F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")),
                               F.lit(0.0)), 4).alias("precision"),
            F.round(F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")),
                               F.lit(0.0)), 4).alias("recall"),
            F.round("pr_auc", 4).alias("pr_auc"))

    counts = run.frame.agg(F.count_if(F.col("split") == "train").alias("training_samples"),
                           F.count_if(F.col("split") == "test").alias("test_samples"))
    models = summary(rf, "score", "predicted", "random_forest").unionByName(
        summary(iso, "anomaly_score", "flagged", "isolation_forest"))
    # one-row counts, broadcast
    return models.crossJoin(F.broadcast(counts))


def train_fraud_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train both models from scratch, persist them and write the run's reports.

    Writes below ``out_dir`` (default: the model folder): ``quarantine/``
    (invalid rows with their bad fields), ``metadata/`` (one JSON record per
    model), ``flagged_transactions/`` (CSV) and ``feature_importances/``.
    Returns one row per model with test precision, recall, PR-AUC and the
    split sizes.
    """
    run = training_run(spark, data_dir, retrain=True)
    out = out_dir or run.path
    card.quarantined_rows(tables.card_transactions(spark, data_dir)).select("line_no", "bad_fields") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    rows = _model_rows(run).checkpoint(eager=True)
    rows.select("model_name", "precision", "recall", "pr_auc", "training_samples") \
        .write.mode("overwrite").json(f"{out}/metadata")
    flagged_report(spark, data_dir, out_dir=out)
    feature_importances(spark, data_dir, 10).write.mode("overwrite").parquet(f"{out}/feature_importances")
    return rows.select("model_name", "precision", "recall", "pr_auc", "training_samples", "test_samples")
