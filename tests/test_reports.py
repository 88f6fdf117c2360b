"""Each report job against its plain-SQL statement, on a scale folder and on the odd tables."""

import pytest

from tests.compare import assert_same_bag
from tripwright.plans import reports as R

REPORTS = sorted(n[: -len("_SQL")].lower() for n in dir(R) if n.endswith("_SQL"))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, name):
    assert_same_bag(getattr(R, name)(spark, sf001), sf001, getattr(R, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    assert_same_bag(getattr(R, name)(spark, odd), odd, getattr(R, name.upper() + "_SQL"))
