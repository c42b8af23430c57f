"""Reporting chains, manager loops and team rollups against a plain walk of the links."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from ledgerlake.operators import hierarchy as H
from ledgerlake.plans import jobs

LINKS = T.StructType([T.StructField("EmployeeID", T.LongType()),
                      T.StructField("ManagerID", T.LongType())])

# 1 <- 2 <- 3 <- 4 is a plain chain; 5 names a manager who is no employee;
# 7 and 8 manage each other, 9 reports into that loop; 10 manages itself;
# 11 -> 12 -> 13 -> 11 is a longer loop with 14 hanging off it.
EDGES = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7),
         (10, 10), (11, 12), (12, 13), (13, 11), (14, 13), (15, 4)]


def walk(edges):
    """EmployeeID -> (top, depth, in_cycle) by following links one at a time."""
    manager = dict(edges)
    out = {}
    for e in manager:
        seen, cur, depth = {e}, e, 0
        while True:
            m = manager.get(cur)
            if m is None or m not in manager:
                out[e] = (cur, depth, False)
                break
            if m in seen:
                out[e] = (None, None, True)
                break
            seen.add(m)
            cur, depth = m, depth + 1
    return out


def on_loop(edges):
    manager = dict(edges)
    result = set()
    for e in manager:
        cur, steps = manager.get(e), 0
        while cur is not None and steps <= len(manager):
            if cur == e:
                result.add(e)
                break
            cur, steps = manager.get(cur), steps + 1
    return result


def test_reporting_chain_matches_walk(spark):
    df = spark.createDataFrame(EDGES, LINKS)
    got = {r.EmployeeID: (r.TopManagerID, r.Depth, r.InCycle)
           for r in H.reporting_chain(df).collect()}
    assert got == walk(EDGES)


def test_deep_chain_needs_few_rounds(spark):
    edges = [(1, None)] + [(i, i - 1) for i in range(2, 301)]
    got = {r.EmployeeID: (r.TopManagerID, r.Depth, r.InCycle)
           for r in H.reporting_chain(spark.createDataFrame(edges, LINKS)).collect()}
    assert got == walk(edges)
    assert got[300] == (1, 299, False)


def test_manager_cycles_lists_only_loop_members(spark):
    df = spark.createDataFrame(EDGES, LINKS)
    got = {r.EmployeeID for r in H.manager_cycles(df).collect()}
    assert got == on_loop(EDGES) == {7, 8, 10, 11, 12, 13}


def test_team_sales_rollup_matches_walk(spark):
    employees = spark.createDataFrame(EDGES, LINKS)
    sales = [(2, Decimal("10.00")), (3, Decimal("5.50")), (4, Decimal("1.25")),
             (4, Decimal("1.25")), (6, Decimal("7.00")), (7, Decimal("100.00")),
             (15, Decimal("-2.00"))]
    fact = spark.createDataFrame(sales, "SalesPersonID bigint, Sales decimal(12,2)")
    got = {r.EmployeeID: (r.TeamSize, r.OwnSales, r.TeamSales)
           for r in H.team_sales_rollup(employees, fact).collect()}
    chains = walk(EDGES)
    manager = dict(EDGES)
    kept = [e for e, (_t, _d, cyc) in chains.items() if not cyc]
    own = {e: sum((s for p, s in sales if p == e), Decimal("0.00")) for e in kept}
    expected = {}
    for e in kept:
        below = [x for x in kept if x != e and _reaches(manager, x, e)]
        expected[e] = (len(below), own[e], own[e] + sum((own[x] for x in below), Decimal("0")))
    assert got == expected


def _reaches(manager, start, target):
    cur, steps = manager.get(start), 0
    while cur is not None and steps <= len(manager):
        if cur == target:
            return True
        cur, steps = manager.get(cur), steps + 1
    return False


@pytest.fixture(params=["sf0.01", "odd"])
def employee_tables(request, sf001, odd):
    return {"sf0.01": sf001, "odd": odd}[request.param]


def test_reporting_chain_on_the_employee_table(spark, employee_tables):
    sf001 = employee_tables
    gold = jobs.gold_from_feeds(spark, sf001)
    edges = [(r.EmployeeID, r.ManagerID) for r in gold.employees.select("EmployeeID", "ManagerID").collect()]
    got = {r.EmployeeID: (r.TopManagerID, r.Depth, r.InCycle)
           for r in jobs.reporting_chain(spark, sf001).collect()}
    assert got == walk(edges)


def test_manager_cycles_on_the_employee_table(spark, employee_tables):
    sf001 = employee_tables
    silver = jobs.silver_tables(jobs.read_feeds(spark, sf001))["silver_employees"]
    edges = {(r.EmployeeID, r.ManagerID) for r in silver.select("EmployeeID", "ManagerID").collect()
             if r.ManagerID is not None}
    graph: dict[int, set[int]] = {}
    for e, m in edges:
        graph.setdefault(e, set()).add(m)
    expected = set()
    for e in graph:
        stack, seen = list(graph[e]), set()
        while stack:
            x = stack.pop()
            if x == e:
                expected.add(e)
                break
            if x in seen:
                continue
            seen.add(x)
            stack.extend(graph.get(x, ()))
    got = {r.EmployeeID for r in jobs.manager_cycles(spark, sf001).collect()}
    assert got == expected
    if not sf001.endswith("/odd"):
        assert expected, "the employee table holds reporting loops"
