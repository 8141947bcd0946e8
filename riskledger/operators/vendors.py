"""Vendor profiles: case-insensitive matching, running state, batch merges.

Vendors are matched on ``vendor_key = lower(vendor_id)`` (spaces kept). The
profile table is small next to the transactions; joins on the key are left
to AQE, which broadcasts the profiles when their runtime size allows and
otherwise splits a hot vendor's partition (skew join).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.operators.ordering import prefix_sums
from riskledger.params import DEFAULT_PARAMS, RiskParams

PROFILE_FIELDS = ["id", "vendor_id", "name", "reputation_score", "is_blacklisted", "is_watchlist",
                  "historical_alerts_count", "total_transactions_count", "historical_fraud_rate",
                  "last_transaction_at", "last_alert_at", "created_at", "updated_at"]


def vendor_key(col: Column | str = "vendor_id") -> Column:
    """Matching key: lower-cased id, spaces significant; null for null or ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull() & (c != ""), F.lower(c))


def profiles_by_key(profiles: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """One profile per vendor key: the lowest id among rows sharing the key."""
    fields = list(fields or [f for f in PROFILE_FIELDS if f in profiles.columns])
    keyed = profiles.where(F.col("vendor_id").isNotNull()).withColumn("vendor_key", F.lower("vendor_id"))
    return (keyed.groupBy("vendor_key")
            .agg(F.min_by(F.struct(*fields), F.col("id")).alias("p"))
            .select("vendor_key", "p.*"))


def profile_columns(profiles: DataFrame) -> DataFrame:
    """Profiles by key, renamed to the rule inputs ``p_*``."""
    return profiles_by_key(profiles).select(
        "vendor_key",
        F.col("is_blacklisted").alias("p_blacklisted"),
        F.col("is_watchlist").alias("p_watchlist"),
        F.col("reputation_score").alias("p_reputation"),
        F.col("historical_alerts_count").alias("p_alerts"),
        F.col("total_transactions_count").alias("p_total"),
        F.col("historical_fraud_rate").alias("p_rate"),
        F.lit(True).alias("has_profile"))


def with_auto_profile(df: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Fill the profile a first-seen vendor gets: reputation 90, no flags, zero counts.

    Rows without a vendor key keep a null profile.
    """
    new = F.col("vendor_key").isNotNull() & ~F.coalesce(F.col("has_profile"), F.lit(False))
    return df.withColumns({
        "p_blacklisted": F.when(new, F.lit(False)).otherwise(F.col("p_blacklisted")),
        "p_watchlist": F.when(new, F.lit(False)).otherwise(F.col("p_watchlist")),
        "p_reputation": F.when(new, F.lit(params.auto_vendor_reputation)).otherwise(F.col("p_reputation")),
        "p_alerts": F.when(new, F.lit(0).cast("bigint")).otherwise(F.col("p_alerts")),
        "p_total": F.when(new, F.lit(0).cast("bigint")).otherwise(F.col("p_total")),
        "p_rate": F.when(new, F.lit(0.0)).otherwise(F.col("p_rate")),
        "has_profile": F.coalesce(F.col("has_profile"), F.lit(False)),
    })


def attach_profiles(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join ``p_*`` profile columns on ``vendor_key`` (which ``df`` must hold)."""
    return df.join(profile_columns(profiles), "vendor_key", "left")


def running_vendor_counts(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Per vendor key, sums of ``measures`` over the vendor's earlier rows.

    Order within a vendor is (created_at, prediction_id). Rows without a key
    bypass the ordered scan and get null sums. The scan is the range
    partitioned prefix sum, so a vendor holding a third of all rows is
    spread over many tasks.
    """
    keyed = df.where(F.col("vendor_key").isNotNull())
    unkeyed = df.where(F.col("vendor_key").isNull())
    scanned = prefix_sums(keyed, ["vendor_key"], [F.col("created_at"), F.col("prediction_id")], measures)
    nulls = {m: F.lit(None).cast(scanned.schema[m].dataType) for m in measures}
    return scanned.unionByName(unkeyed.withColumns(nulls))
