"""Jobs over the labelled card-payment file: validation, features, context, matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.functions import features as FT
from riskledger.params import PCA_FEATURES
from riskledger.session import new_run_dir
from riskledger.sources import card, tables


def validate_card_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per line: the failing fields and validity. Fails early when Time or Amount is absent.

    Invalid rows go whole, with their failing fields, to ``quarantine/`` below
    ``out_dir`` (default: a fresh folder in the shared working folder).
    """
    rows = tables.card_transactions(spark, data_dir)
    card.quarantined_rows(rows).drop("valid") \
        .write.mode("overwrite").parquet(f"{out_dir or new_run_dir(spark, 'card_rows')}/quarantine")
    return card.with_validation(rows).select("line_no", "valid", "bad_fields")


VALIDATE_CARD_ROWS_SQL = """
SELECT line_no, len(b) = 0 AS valid, b AS bad_fields FROM (
  SELECT line_no, list_filter([""" + ", ".join(
    ["CASE WHEN \"Time\" IS NULL OR isnan(CAST(CAST(\"Time\" AS VARCHAR) AS DOUBLE)) THEN 'Time' END"]
    + [f"CASE WHEN {v} IS NULL OR isnan(CAST(CAST({v} AS VARCHAR) AS DOUBLE)) THEN '{v}' END" for v in PCA_FEATURES]
    + ["CASE WHEN \"Amount\" IS NULL OR isnan(CAST(CAST(\"Amount\" AS VARCHAR) AS DOUBLE)) OR \"Amount\" <= -1 THEN 'Amount' END",
       "CASE WHEN \"Class\" IS NULL OR \"Class\" NOT IN (0, 1) THEN 'Class' END"]) + """],
    lambda x: x IS NOT NULL) AS b
  FROM card_transactions)
"""


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows renamed to transaction names, with the four engineered features."""
    out = card.with_features(tables.card_transactions(spark, data_dir))
    return out.select("line_no", "posting_time", "transaction_amount", "is_fraud",
                      "log_amount", "hour_of_day", "is_night", "amount_zscore")


CARD_FEATURES_SQL = """
SELECT line_no, "Time" AS posting_time, "Amount" AS transaction_amount, "Class" AS is_fraud,
       CASE WHEN "Amount" > -1 THEN ln(1 + "Amount") END AS log_amount,
       CAST(floor(((("Time" % 86400) + 86400) % 86400) / 3600) AS INTEGER) AS hour_of_day,
       CAST(floor(((("Time" % 86400) + 86400) % 86400) / 3600) < 6
            OR floor(((("Time" % 86400) + 86400) % 86400) / 3600) > 22 AS INTEGER) AS is_night,
       ("Amount" - 88.35) / 250.12 AS amount_zscore
FROM card_transactions
"""


def _amount_stats(df: DataFrame) -> DataFrame:
    a = F.col("Amount")
    ok = df.where(a.isNotNull() & ~F.isnan(a))
    return ok.agg(F.avg(a).alias("_rl_mean"), F.stddev_samp(a).alias("_rl_std"), F.count(F.lit(1)).alias("_rl_n"))


def amount_zscore_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount standardised with the table's own mean and sample deviation."""
    df = tables.card_transactions(spark, data_dir)
    stats = _amount_stats(df)
    a = F.col("Amount")
    # one-row aggregate, broadcast to every row
    j = df.select("line_no", "Amount").crossJoin(F.broadcast(stats))
    ok = a.isNotNull() & ~F.isnan(a) & (F.col("_rl_n") >= 2) & (F.col("_rl_std") != 0)
    return j.select("line_no", F.when(ok, (a - F.col("_rl_mean")) / F.col("_rl_std")).alias("amount_zscore"))


AMOUNT_ZSCORE_BATCH_SQL = """
WITH s AS (SELECT avg("Amount") AS m, stddev_samp("Amount") AS sd, count(*) AS n FROM card_transactions
           WHERE "Amount" IS NOT NULL AND NOT isnan(CAST(CAST("Amount" AS VARCHAR) AS DOUBLE)))
SELECT line_no, CASE WHEN "Amount" IS NOT NULL AND NOT isnan(CAST(CAST("Amount" AS VARCHAR) AS DOUBLE)) AND n >= 2 AND sd <> 0
                     THEN ("Amount" - m) / sd END AS amount_zscore
FROM card_transactions, s
"""


def amount_zscore_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy variant: table mean and sample deviation plus 1e-9."""
    df = tables.card_transactions(spark, data_dir)
    stats = _amount_stats(df)
    a = F.col("Amount")
    j = df.select("line_no", "Amount").crossJoin(F.broadcast(stats))
    ok = a.isNotNull() & ~F.isnan(a) & (F.col("_rl_n") >= 2)
    return j.select("line_no", F.when(ok, (a - F.col("_rl_mean")) / (F.col("_rl_std") + 1e-9)).alias("amount_zscore"))


AMOUNT_ZSCORE_EPS_SQL = """
WITH s AS (SELECT avg("Amount") AS m, stddev_samp("Amount") AS sd, count(*) AS n FROM card_transactions
           WHERE "Amount" IS NOT NULL AND NOT isnan(CAST(CAST("Amount" AS VARCHAR) AS DOUBLE)))
SELECT line_no, CASE WHEN "Amount" IS NOT NULL AND NOT isnan(CAST(CAST("Amount" AS VARCHAR) AS DOUBLE)) AND n >= 2
                     THEN ("Amount" - m) / (sd + 1e-9) END AS amount_zscore
FROM card_transactions, s
"""


def card_erp_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic vendor, department and approver for each labelled row (seeded, layout-independent)."""
    df = tables.card_transactions(spark, data_dir)
    return df.select("line_no", *[c.alias(n) for n, c in card.erp_context().items()])


def pca_feature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28 components of each labelled row packed into one map, values as stored."""
    df = tables.card_transactions(spark, data_dir)
    return df.select("line_no", FT.pca_to_map().alias("pca_features"))


PCA_FEATURE_MAP_SQL = """
SELECT line_no, MAP([""" + ", ".join(f"'{v}'" for v in PCA_FEATURES) + """],
                    [""" + ", ".join(PCA_FEATURES) + """]) AS pca_features
FROM card_transactions
"""


def tolerance_match(spark: SparkSession, data_dir: str, atol: float = 1e-5, rtol: float = 1e-5) -> DataFrame:
    """Pairs of ERP transaction and card line with equal amount and time and all components close.

    An equi-join on (amount, time) with the 28 closeness tests as a residual
    predicate: a hash or sort-merge join, never a nested loop.
    """
    tx = tables.transactions(spark, data_dir, ["transaction_amount", "posting_time", "pca_features"]).select(
        "id", "transaction_amount", "posting_time",
        *[c.alias(f"_a_{v}") for v, c in FT.pca_from_map("pca_features").items()])
    cards = tables.card_transactions(spark, data_dir).select("line_no", "Time", "Amount", "Class", *PCA_FEATURES)
    j = tx.join(cards, (tx.transaction_amount == cards.Amount) & (tx.posting_time == cards.Time), "inner")
    diffs = [F.abs(F.col(f"_a_{v}") - F.col(v)) for v in PCA_FEATURES]
    close = F.lit(True)
    for v, d in zip(PCA_FEATURES, diffs):
        b = F.col(v)
        a = F.col(f"_a_{v}")
        close = close & ~FT.missing(a) & ~FT.missing(b) & (d <= atol + rtol * F.abs(b))
    return j.where(close).select("id", "line_no", F.col("Class").alias("is_fraud"),
                                 F.greatest(*diffs).alias("max_abs_diff"))


TOLERANCE_MATCH_SQL = """
WITH tx AS (SELECT DISTINCT ON (id) * FROM erp_transactions)
SELECT tx.id, c.line_no, c."Class" AS is_fraud, greatest(""" + ", ".join(
    f"abs(tx.pca_features['{v}'] - c.{v})" for v in PCA_FEATURES) + """) AS max_abs_diff
FROM tx JOIN card_transactions c ON tx.transaction_amount = c."Amount" AND tx.posting_time = c."Time"
WHERE """ + " AND ".join(
    f"tx.pca_features['{v}'] IS NOT NULL AND NOT isnan(CAST(CAST(tx.pca_features['{v}'] AS VARCHAR) AS DOUBLE)) AND c.{v} IS NOT NULL "
    f"AND NOT isnan(CAST(CAST(c.{v} AS VARCHAR) AS DOUBLE)) AND abs(tx.pca_features['{v}'] - c.{v}) <= 1e-5 + 1e-5 * abs(c.{v})"
    for v in PCA_FEATURES)
