"""Silver and gold tables and the load checks equal their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from ledgerlake.operators.checks_sql import CHECK_SQL
from ledgerlake.plans import jobs
from ledgerlake.plans.model_sql import LAYER_SQL
from tests.support import assert_same_rows, duck_connection


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", sorted(LAYER_SQL))
def test_layer_matches_reference(spark, sf001, duck, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck, LAYER_SQL[name])


@pytest.mark.parametrize("name", sorted(CHECK_SQL))
def test_check_matches_reference(spark, sf001, duck, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck, CHECK_SQL[name])
