"""Model features as Column expressions.

The model reads 32 features in a fixed order: the 28 anonymised components
V1..V28, then four engineered from the amount and the posting time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskledger.params import AMOUNT_MEAN, AMOUNT_STD, MODEL_FEATURES, PCA_FEATURES

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def log_amount(amount: Column | str) -> Column:
    """ln(1 + amount); null when the amount is null or at most -1."""
    a = _c(amount)
    return F.when(a > -1, F.log1p(a))


def hour_of_day(posting_time: Column | str) -> Column:
    """Hour of the day from seconds; the modulo is taken non-negative (-1 gives 23)."""
    t = _c(posting_time)
    return F.floor(F.pmod(t, F.lit(float(SECONDS_PER_DAY))) / SECONDS_PER_HOUR).cast("int")


def is_night(hour: Column) -> Column:
    """1 for hours 23 and 0..5, else 0 (hour 22 is not night)."""
    return ((hour < 6) | (hour > 22)).cast("int")


def amount_zscore(amount: Column | str) -> Column:
    """Amount standardised with the fixed training constants."""
    return (_c(amount) - AMOUNT_MEAN) / AMOUNT_STD


def engineered(amount: Column | str, posting_time: Column | str) -> dict[str, Column]:
    """The four engineered features, keyed by name in model order."""
    hour = hour_of_day(posting_time)
    return {
        "log_amount": log_amount(amount),
        "hour_of_day": hour,
        "is_night": is_night(hour),
        "amount_zscore": amount_zscore(amount),
    }


def pca_from_map(map_col: Column | str = "pca_features") -> dict[str, Column]:
    """V1..V28 read from the stored map; a missing key gives null."""
    m = _c(map_col)
    return {v: F.try_element_at(m, F.lit(v)) for v in PCA_FEATURES}


def pca_to_map(prefix: str = "") -> Column:
    """The 28 component columns packed into one map column (values as stored)."""
    pairs = []
    for v in PCA_FEATURES:
        pairs += [F.lit(v), F.col(prefix + v)]
    return F.create_map(*pairs)


def missing(value: Column) -> Column:
    """Null or NaN."""
    return value.isNull() | F.isnan(value)


def feature_vector_bad(features: dict[str, Column]) -> Column:
    """Names of features that are null or NaN, in model order."""
    return F.filter(F.array(*[F.when(missing(features[f]), F.lit(f)) for f in MODEL_FEATURES]),
                    lambda x: x.isNotNull())
