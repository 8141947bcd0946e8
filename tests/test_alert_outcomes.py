"""How alerts end, against the SQL statements, on usual and on odd tables."""

import pytest

from riskledger.plans import alert_outcomes as A

from .conftest import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job, sql", [(A.alert_resolution_times, A.ALERT_RESOLUTION_TIMES_SQL),
                                      (A.rule_effectiveness, A.RULE_EFFECTIVENESS_SQL)], ids=["times", "rules"])
def test_equals_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
