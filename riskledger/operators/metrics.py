"""Evaluation of scores against labels, as aggregates.

All metrics start from (label, score[, predicted]) rows. Curves that need a
global order (precision-recall) run on the grouped distinct scores through
the range-partitioned prefix sum, never a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.operators.ordering import keyed_positions, prefix_sums


def _div(a: Column, b: Column) -> Column:
    """a / b, 0.0 when b is 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Counts per (actual, predicted) in {0,1}^2, all four present."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = df.groupBy(F.col(actual).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("count"))
    # both sides hold at most four rows
    return grid.join(F.broadcast(counts), ["actual", "predicted"], "left") \
        .select("actual", "predicted", F.coalesce("count", F.lit(0).cast("bigint")).alias("count"))


def classification_report(conf: DataFrame) -> DataFrame:
    """Per-class precision/recall/f1/support plus macro, weighted and accuracy rows."""
    c = conf.agg(*[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("count")).otherwise(0))
                   .alias(f"n{a}{p}") for a in (0, 1) for p in (0, 1)])
    rows = []
    for k in (0, 1):
        o = 1 - k
        tp, fp, fn = F.col(f"n{k}{k}"), F.col(f"n{o}{k}"), F.col(f"n{k}{o}")
        prec = _div(tp, tp + fp)
        rec = _div(tp, tp + fn)
        f1 = _div(2 * prec * rec, prec + rec)
        rows.append(F.struct(F.lit(str(k)).alias("label"), prec.alias("precision"), rec.alias("recall"),
                             f1.alias("f1"), (tp + fn).cast("bigint").alias("support")))
    per = c.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    total = per.agg(F.sum("support").alias("n"))
    correct = c.select((F.col("n00") + F.col("n11")).alias("correct"))
    macro = per.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                    F.sum("support").cast("bigint").alias("support"))
    weighted = per.agg(
        F.lit("weighted avg").alias("label"),
        _div(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("precision"),
        _div(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("recall"),
        _div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("f1"),
        F.sum("support").cast("bigint").alias("support"))
    acc_val = _div(F.col("correct"), F.col("n"))
    accuracy = correct.crossJoin(total).select(
        F.lit("accuracy").alias("label"), acc_val.alias("precision"), acc_val.alias("recall"),
        acc_val.alias("f1"), F.col("n").cast("bigint").alias("support"))
    return per.unionByName(macro).unionByName(weighted).unionByName(accuracy)


def pr_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """tp, fp, precision, recall at every distinct score threshold (score >= t)."""
    grouped = df.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    positives = df.agg(F.count_if(F.col(label) == 1).alias("P"))
    cum = prefix_sums(grouped, [], [F.col("threshold").desc()],
                      {"tp": F.col("pos"), "fp": F.col("neg")}, inclusive=True)
    prev = cum.withColumns({"tp_prev": F.col("tp") - F.col("pos"), "fp_prev": F.col("fp") - F.col("neg")})
    # one-row aggregate, broadcast
    out = prev.crossJoin(F.broadcast(positives))
    return out.select(
        "threshold", "tp", "fp",
        _div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _div(F.col("tp"), F.col("P")).alias("recall"),
        "tp_prev", "fp_prev", "P")


def pr_auc(curve: DataFrame) -> DataFrame:
    """Trapezoid area over the curve points, starting from (recall 0, precision 1)."""
    prev_r = _div(F.col("tp_prev"), F.col("P"))
    prev_p = F.when(F.col("tp_prev") + F.col("fp_prev") == 0, F.lit(1.0)).otherwise(
        _div(F.col("tp_prev"), F.col("tp_prev") + F.col("fp_prev")))
    area = (F.col("recall") - prev_r) * (F.col("precision") + prev_p) / 2
    return curve.agg(F.coalesce(F.sum(area), F.lit(0.0)).alias("pr_auc"))


# Uneven bin edges of the per-class score histogram.
CLASS_BIN_EDGES = [0.0, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]


def class_histogram(df: DataFrame, label: str = "label", score: str = "score",
                    edges: list[float] | None = None) -> DataFrame:
    """Counts per (class 0/1, bin); bins [e_i, e_i+1), the last also holding its upper edge."""
    edges = edges or CLASS_BIN_EDGES
    nb = len(edges) - 1
    s = F.col(score)
    b = F.lit(None).cast("int")
    for i in reversed(range(nb)):
        upper_ok = (s <= edges[i + 1]) if i == nb - 1 else (s < edges[i + 1])
        b = F.when((s >= edges[i]) & upper_ok, F.lit(i)).otherwise(b)
    counts = df.groupBy(F.col(label).cast("int").alias("class"), b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    spark: SparkSession = df.sparkSession
    grid = spark.createDataFrame([(c, i, edges[i], edges[i + 1]) for c in (0, 1) for i in range(nb)],
                                 "class int, bin int, lower double, upper double")
    # grid and counts hold at most 2 x bins rows
    return grid.join(F.broadcast(counts), ["class", "bin"], "left").select(
        "class", "bin", "lower", "upper", F.coalesce("count", F.lit(0).cast("bigint")).alias("count"))


def class_score_stats(df: DataFrame, label: str = "label", score: str = "score", key: str = "key") -> DataFrame:
    """Rows, min, max, mean and exact median of the score per class 0/1.

    The median comes from each row's place in (score, key) order within
    its class, so no class is gathered into one task.
    """
    base = df.select(F.col(label).cast("int").alias("class"), F.col(score).alias("s"), F.col(key).alias("k"))
    stats = base.groupBy("class").agg(F.count(F.lit(1)).alias("rows"), F.min("s").alias("min_score"),
                                      F.max("s").alias("max_score"), F.avg("s").alias("mean_score"))
    placed = keyed_positions(base, ["class"], [F.col("s"), F.col("k")], name="pos")
    with_n = placed.join(F.broadcast(stats.select("class", "rows")), "class")
    lo = F.floor((F.col("rows") + 1) / 2)
    hi = F.ceil((F.col("rows") + 1) / 2)
    mid = with_n.where((F.col("pos") == lo) | (F.col("pos") == hi)).groupBy("class").agg(
        F.avg("s").alias("median_score"))
    classes = df.sparkSession.createDataFrame([(0,), (1,)], "class int")
    out = classes.join(stats, "class", "left").join(mid, "class", "left")
    return out.select("class", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
                      "min_score", "max_score", "mean_score", "median_score")
