"""Date windows and UTC calendar days."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.params import DEFAULT_END, DEFAULT_START

MICROS_PER_DAY = 86_400_000_000


def utc_date(col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def window_bounds(start: datetime | None, end: datetime | None) -> tuple[datetime, datetime]:
    return (start or DEFAULT_START, end or DEFAULT_END)


def in_window(col: Column | str, start: datetime | None = None, end: datetime | None = None) -> Column:
    """Closed window ``start <= col <= end`` (pushed into the Parquet scan)."""
    s, e = window_bounds(start, end)
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(s), F.lit(e))


def filter_window(df: DataFrame, col: str = "created_at", start: datetime | None = None,
                  end: datetime | None = None) -> DataFrame:
    return df.where(in_window(col, start, end))
