"""Reporting periods given as date text, and the figures of a period next to those of the one before it."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.params import DEFAULT_END
from riskledger.plans import reports

SPAN = timedelta(days=30)
LATEST = DEFAULT_END.replace(second=0, microsecond=0)


def parse_date(text: str | None) -> datetime | None:
    """An ISO 8601 date or date-time, in UTC unless it names an offset; None for null or ''."""
    if not text:
        return None
    try:
        at = datetime.fromisoformat(text)
    except ValueError:
        raise ValueError(f"not an ISO 8601 date: {text!r}") from None
    return at.replace(tzinfo=timezone.utc) if at.tzinfo is None else at.astimezone(timezone.utc)


def period(start_date: str | None = None, end_date: str | None = None, now: datetime = LATEST) -> tuple[datetime, datetime]:
    """First and last instant of the period that the texts name.

    Without an end it reaches to the end of the present minute, without a start
    (or with one after the end) it takes 30 days.
    """
    start, end = parse_date(start_date), parse_date(end_date)
    end = end or now.replace(second=59, microsecond=999_999)
    if start is None:
        start = (end - SPAN).replace(second=0, microsecond=0)
    return (start if start <= end else end - SPAN), end


def period_comparison(spark: SparkSession, data_dir: str, start_date: str | None = None, end_date: str | None = None,
                      now: datetime = LATEST) -> DataFrame:
    """Each headline figure of a period, of the equally long one before it, and the relative change.

    Each period reads only its own part of the tables. Text that is no date is a
    ValueError.
    """
    start, end = period(start_date, end_date, now)
    before = start - timedelta(microseconds=1)

    def figures(name: str, first: datetime, last: datetime) -> DataFrame:
        row = reports.kpi_overview(spark, data_dir, first, last)
        return row.select(*[F.col(c).cast("double").alias(c) for c in row.columns]).unpivot([], row.columns, "measure", name)

    both = figures("current_value", start, end).join(figures("previous_value", before - (end - start), before), "measure")
    return both.select(
        "measure", "current_value", "previous_value",
        F.try_divide(F.col("current_value") - F.col("previous_value"), F.col("previous_value")).alias("change"),
        F.lit(start).alias("period_start"), F.lit(end).alias("period_end"))
