"""Pattern reports against reference SQL, exact counts and comparisons of all pairs."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from ledgerlake.plans import jobs
from ledgerlake.plans.patterns_sql import PATTERN_SQL
from ledgerlake.plans.warehouse import Warehouse
from tests.support import assert_same_rows, duck_connection


@pytest.mark.parametrize("name", sorted(PATTERN_SQL))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    df = getattr(jobs, name)(spark, folder)
    if name == "frequent_baskets":  # lists compare as text
        df = df.withColumn("Products", df.Products.cast("string"))
        sql = f"SELECT * REPLACE (CAST(Products AS VARCHAR) AS Products) FROM ({PATTERN_SQL[name]})"
        assert_same_rows(df, duck_connection(folder), sql)
        return
    assert_same_rows(df, duck_connection(folder), PATTERN_SQL[name])


def test_returning_buyers_are_within_the_promised_error(spark, sf001):
    fact = jobs.report_gold(spark, sf001).fact.select("CustomerID", "OrderYear", "OrderMonth").distinct().collect()
    buyers = {}
    for r in fact:
        buyers.setdefault(f"{r.OrderYear}-{r.OrderMonth:02d}", set()).add(r.CustomerID)
    got = jobs.returning_buyers_between_periods(spark, sf001).collect()
    assert len(got) == len(buyers) * (len(buyers) - 1) // 2
    for r in got:
        a, b = buyers[r.MonthA], buyers[r.MonthB]
        assert abs(r.BuyersA - len(a)) <= 0.05 * len(a) and abs(r.BuyersB - len(b)) <= 0.05 * len(b)
        assert abs(r.ReturningBuyers - len(a & b)) <= 0.05 * len(a | b)
    assert Warehouse(spark).read("buyer_sketches").count() == len(buyers)


def test_the_cube_adds_up_counts_and_not_sets_of_orders(spark, sf001):
    plan = jobs.sales_cube(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in plan.splitlines() if "Expand [" in line]
    assert len(expanded) == 1 and "OrderID" not in expanded[0] and "CustomerID" not in expanded[0]
