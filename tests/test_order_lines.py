"""Service, backlog, product pairs and versions of order lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import jobs
from ledgerlake.plans import order_lines as O
from ledgerlake.plans.order_lines_sql import ORDER_LINE_SQL
from tests.support import assert_same_rows, duck_connection


@pytest.mark.parametrize("name", sorted(ORDER_LINE_SQL))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_connection(folder), ORDER_LINE_SQL[name])


def _versions(spark, rows):
    """Made-up versions of order lines: (OrderID, status, ArrivedAt, DropFile, LineNo)."""
    values = {"CustomerID": 1, "SalesPersonID": 1, "Quantity": 1, "Sales": 1, "ShipAddress": "a", "BillAddress": "b",
              "OrderDate": dt.date(2025, 7, 1), "CreationTime": dt.datetime(2025, 7, 1)}
    df = spark.createDataFrame(rows, "OrderID long, OrderStatus string, ArrivedAt timestamp, DropFile string, LineNo long")
    return df.select("*", F.lit(5).cast("long").alias("ProductID"), F.lit(None).cast("date").alias("ShipDate"),
                     *[F.lit(v).alias(c) for c, v in values.items()])


def _lines(spark):
    day = lambda d, hour=12: dt.datetime(2025, 7, d, hour)
    fact = _versions(spark, [(1, "Pending", None, None, None), (9, "Shipped", None, None, None)])
    drops = _versions(spark, [
        (1, "shipped", day(2), "a", 2), (1, "Delivered", day(2), "a", 3),  # together: the last one counts for the history
        (1, "Delivered", day(3), "b", 2),                                  # changes nothing
        (1, "Cancelled", day(4), "c", 2), (1, "Pending", day(5), "d", 2),
        (2, "Processing", day(2), "a", 4), (2, "PENDING", day(3), "b", 3)])
    return fact, drops


def test_history_keeps_each_change_with_its_time(spark):
    rows = O.order_line_history(*_lines(spark)).orderBy("OrderID", "Version").collect()
    got = [(r.OrderID, r.Version, r.OrderStatus, r.ValidFrom and r.ValidFrom.day, r.ValidTo and r.ValidTo.day) for r in rows]
    assert got == [(1, 1, "Pending", None, 2), (1, 2, "Delivered", 2, 4), (1, 3, "Cancelled", 4, 5), (1, 4, "Pending", 5, None),
                   (2, 1, "Processing", 2, 3), (2, 2, "PENDING", 3, None), (9, 1, "Shipped", None, None)]


def test_status_changes_count_on_the_day_they_arrive(spark):
    fact, drops = _lines(spark)
    quiet = _versions(spark, [(7, "x", dt.datetime(2025, 7, 9, 12), "e", 1)])
    got = {r.DropDay.day: (r.Forward, r.Backward, r.ToCancelled)
           for r in O.drop_status_changes(fact, drops, drops.unionByName(quiet)).collect()}
    assert got == {2: (2, 0, 0), 3: (0, 0, 0), 4: (0, 0, 1), 5: (0, 1, 0), 9: (0, 0, 0)}


def test_current_versions_are_the_merged_fact(spark, sf001):
    current = jobs.order_line_history(spark, sf001).where("ValidTo IS NULL")
    columns = ["OrderID", "ProductID", *O.VERSION_COLUMNS]
    merged = jobs.drops_merged(spark, sf001).select(columns)
    assert current.count() == merged.count()
    assert current.select(columns).exceptAll(merged).isEmpty()
