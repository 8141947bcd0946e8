"""Periods from date text, and the comparison of two periods."""

from datetime import datetime, timedelta, timezone

import pytest

from riskledger.plans import periods as P
from riskledger.plans import reports


def at(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.mark.parametrize("texts, want", [
    ((None, ""), (at(2024, 3, 1, 23, 59), at(2024, 3, 31, 23, 59, 59, 999_999))),
    (("2024-02-01", "2024-02-11T06:00:00Z"), (at(2024, 2, 1), at(2024, 2, 11, 6))),
    (("2024-02-01T01:00+02:00", "2024-02-02"), (at(2024, 1, 31, 23), at(2024, 2, 2))),
    ((None, "2024-03-31T10:00:30.5"), (at(2024, 3, 1, 10), at(2024, 3, 31, 10, 0, 30, 500_000))),
    (("2024-03-02", "2024-03-01T00:00:30"), (at(2024, 1, 31, 0, 0, 30), at(2024, 3, 1, 0, 0, 30)))])
def test_period(texts, want):
    assert P.period(*texts) == want


@pytest.mark.parametrize("text", ["yesterday", "2024-13-01", "31.01.2024", " "])
def test_other_text_is_an_error(text):
    with pytest.raises(ValueError, match="not an ISO 8601 date"):
        P.period(text)


def test_comparison_gives_the_figures_of_both_periods(spark, sf_mid):
    rows = {r["measure"]: r for r in P.period_comparison(spark, sf_mid, "2024-02-01", "2024-02-11").collect()}
    start, end = at(2024, 2, 1), at(2024, 2, 11)
    before = start - timedelta(microseconds=1)
    now = reports.kpi_overview(spark, sf_mid, start, end).first().asDict()
    then = reports.kpi_overview(spark, sf_mid, before - (end - start), before).first().asDict()
    assert set(rows) == set(now) and now["total_transactions"] > 0 < then["total_transactions"]
    for name, r in rows.items():
        assert (r["current_value"], r["previous_value"]) == pytest.approx((now[name], then[name]))
        assert r["change"] == (pytest.approx((now[name] - then[name]) / then[name]) if then[name] else None)
