"""Every report and dashboard dataset equals its reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from ledgerlake.plans import jobs
from ledgerlake.plans.reports_sql import REPORT_SQL
from tests.support import assert_same_rows, duck_connection


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_reference(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, duck, REPORT_SQL[name])
