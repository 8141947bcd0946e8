"""Text forms of stored values for API-style outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def iso_text(col: Column | str) -> Column:
    """Timestamp as ISO-8601 text with offset (in the session time zone, UTC by default)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, ISO_FORMAT)


def id_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
