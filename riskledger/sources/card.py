"""Labelled card-payment rows: validation, renaming, features, context.

The labelled file has ``line_no, Time, V1..V28, Amount, Class``. Repeated
lines are kept as separate rows: each is checked and used under its own
``line_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.functions import features as FT
from riskledger.params import MODEL_FEATURES, PCA_FEATURES, SEED

REQUIRED = ["Time", "Amount"]
CHECKED = ["Time"] + PCA_FEATURES + ["Amount", "Class"]
RENAMES = {"Time": "posting_time", "Amount": "transaction_amount", "Class": "is_fraud"}

# Synthetic ERP context drawn for labelled rows.
CONTEXT_DEPARTMENTS = ["Finance", "HR", "Procurement"]
CONTEXT_APPROVERS = ["mgr_01", "mgr_02", "mgr_03"]


def raw_schema(with_corrupt: bool = True):
    """Explicit schema of the labelled CSV: Time, V1..V28, Amount (doubles), Class (int)."""
    from pyspark.sql import types as T

    fields = [T.StructField("Time", T.DoubleType())]
    fields += [T.StructField(v, T.DoubleType()) for v in PCA_FEATURES]
    fields += [T.StructField("Amount", T.DoubleType()), T.StructField("Class", T.IntegerType())]
    if with_corrupt:
        fields.append(T.StructField("_corrupt_record", T.StringType()))
    return T.StructType(fields)


def read_card_csv(spark, path: str) -> DataFrame:
    """Read a labelled CSV with a header into the card table layout.

    The schema is explicit (no inference pass); lines that do not parse keep
    their text in ``_corrupt_record`` with null fields, so validation
    quarantines them. ``line_no`` numbers the data lines in file order (for a
    single file; see ``number_rows`` for folders of several files).
    """
    from riskledger.operators.ordering import number_rows

    df = (spark.read.schema(raw_schema()).option("header", True).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_corrupt_record").csv(path))
    numbered = number_rows(df, "line_no")
    return numbered.select("line_no", *[f.name for f in raw_schema(False).fields], "_corrupt_record")


class MissingColumnsError(ValueError):
    """The labelled file lacks required columns."""


def require_columns(df: DataFrame) -> None:
    absent = [c for c in REQUIRED if c not in df.columns]
    if absent:
        raise MissingColumnsError(f"missing required columns: {', '.join(absent)}")


def bad_fields() -> Column:
    """Names of failing fields in the order Time, V1..V28, Amount, Class."""
    checks = []
    for name in CHECKED:
        c = F.col(name)
        if name == "Class":
            bad = c.isNull() | ~c.isin(0, 1)
        elif name == "Amount":
            bad = FT.missing(c) | (c <= -1)
        else:
            bad = FT.missing(c)
        checks.append(F.when(F.coalesce(bad, F.lit(True)), F.lit(name)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def valid_predicate() -> Column:
    """True when no field fails (the same checks as ``bad_fields``, as one predicate)."""
    ok = F.lit(True)
    for name in CHECKED:
        c = F.col(name)
        present = c.isNotNull() & ~F.isnan(c) if name != "Class" else c.isNotNull()
        if name == "Class":
            ok = ok & present & c.isin(0, 1)
        elif name == "Amount":
            ok = ok & present & (c > -1)
        else:
            ok = ok & present
    return F.coalesce(ok, F.lit(False))


def with_validation(df: DataFrame) -> DataFrame:
    """Append ``bad_fields`` and ``valid`` after checking the required columns."""
    require_columns(df)
    return df.withColumn("bad_fields", bad_fields()).withColumn("valid", F.size("bad_fields") == 0)


def valid_rows(df: DataFrame) -> DataFrame:
    require_columns(df)
    return df.where(valid_predicate())


def quarantined_rows(df: DataFrame) -> DataFrame:
    return with_validation(df).where(~F.col("valid"))


def with_features(df: DataFrame) -> DataFrame:
    """Rename to the transaction names and append the engineered features (inputs untouched)."""
    out = df.withColumnsRenamed({k: v for k, v in RENAMES.items() if k in df.columns})
    return out.withColumns(FT.engineered("transaction_amount", "posting_time"))


def model_frame(df: DataFrame) -> DataFrame:
    """Valid rows with ``line_no, is_fraud`` and the 32 model features in order."""
    feats = with_features(valid_rows(df))
    return feats.select("line_no", F.col("is_fraud").cast("int").alias("is_fraud"),
                        "posting_time", "transaction_amount", *MODEL_FEATURES)


def _draw(values: list[str], salt: str, seed: int = SEED) -> Column:
    idx = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col("line_no")), F.lit(len(values))).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)


def erp_context(seed: int = SEED) -> dict[str, Column]:
    """Vendor id from the line number (zero-padded, never truncated), seeded department and approver."""
    return {
        "vendor_id": F.format_string("V%05d", F.col("line_no")),
        "department": _draw(CONTEXT_DEPARTMENTS, "department", seed),
        "approved_by": _draw(CONTEXT_APPROVERS, "approved_by", seed),
    }
