"""Thresholds, constants and defaults shared by the jobs.

Every threshold of the scoring service and the rule engine is a field of
``RiskParams`` so a deployment can tune them without touching the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

UTC = timezone.utc

# Default reporting window: the first quarter of 2024, both ends inclusive.
DEFAULT_START = datetime(2024, 1, 1, 0, 0, 0, tzinfo=UTC)
DEFAULT_END = datetime(2024, 3, 31, 23, 59, 59, 999999, tzinfo=UTC)

# Model features in model order: 28 anonymised components, then 4 engineered.
PCA_FEATURES = [f"V{i}" for i in range(1, 29)]
ENGINEERED_FEATURES = ["log_amount", "hour_of_day", "is_night", "amount_zscore"]
MODEL_FEATURES = PCA_FEATURES + ENGINEERED_FEATURES

# Fixed amount standardisation used by training and serving.
AMOUNT_MEAN = 88.35
AMOUNT_STD = 250.12

MODEL_VERSION = "2.0.0"
SEED = 42


@dataclass(frozen=True)
class RiskParams:
    """Score bands and rule thresholds."""

    fraud_threshold: float = 0.5
    high_risk_threshold: float = 0.8
    medium_risk_threshold: float = 0.5
    critical_score: float = 0.8
    large_amount: float = 50000.0
    large_amount_score: float = 0.3
    procurement_score: float = 0.5
    suspicious_vendor_score: float = 0.4
    amount_factor_score: float = 0.5
    fallback_score: float = 0.5
    reputation_high: float = 30.0
    reputation_medium: float = 50.0
    vendor_alerts: int = 3
    auto_vendor_reputation: float = 90.0
    default_vendor_reputation: float = 100.0


DEFAULT_PARAMS = RiskParams()

# Reporting defaults for ERP fields that are null or empty.
DEFAULT_VENDOR = "UNKNOWN"
DEFAULT_DEPARTMENT = "Finance"
DEFAULT_APPROVER = "mgr_01"
