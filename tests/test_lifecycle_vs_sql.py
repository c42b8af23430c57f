"""Lifecycle reports equal their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from ledgerlake.plans import jobs
from ledgerlake.plans.lifecycle_sql import LIFECYCLE_SQL
from tests.support import assert_same_rows, duck_connection


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", sorted(LIFECYCLE_SQL))
def test_lifecycle_matches_reference(spark, sf001, duck, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck, LIFECYCLE_SQL[name])


def test_cohort_month_zero_is_the_whole_cohort(spark, sf001):
    rows = jobs.customer_cohort_retention(spark, sf001).where("MonthsSinceFirst = 0").collect()
    assert rows and all(r.ActiveBuyers == r.CohortSize and str(r.RetentionPct) == "100.00" for r in rows)
    buyers = jobs.report_gold(spark, sf001).fact.select("CustomerID").distinct().count()
    assert sum(r.CohortSize for r in rows) == buyers
