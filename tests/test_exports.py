"""Column profiles and the move of closed years, against reference SQL and their own laws."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.plans import exports as E
from ledgerlake.plans import jobs
from ledgerlake.plans.exports_sql import EXPORT_SQL
from ledgerlake.sources.feeds import feed_schema, read_feeds
from tests.support import assert_same_rows, duck_connection, normalized


@pytest.mark.parametrize("name", sorted(EXPORT_SQL))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_connection(folder), EXPORT_SQL[name])


def test_a_second_rollover_changes_nothing(spark, sf0001):
    feeds = read_feeds(spark, sf0001)
    year_end = dt.date(2024, 1, 1)
    current, archive = E.roll_over(feeds.orders, feeds.orders_archive, E.closed_orders(feeds.orders, year_end))
    again = E.roll_over(current, archive, E.closed_orders(current, year_end))
    assert feeds.orders.count() > current.count()
    for once, twice in zip((current, archive), again):
        assert normalized(once.collect()) == normalized(twice.collect())


def test_values_count_exactly_as_given(spark):
    rows = [(1, "a"), (1, " a"), (2, "a\t"), (None, " \t"), (3, ""), (3, None), (3, "é"), (3, "e\u0301"), (4, "a\n")]
    got = {r.ColumnName: tuple(r)[2:] for r in E.profile({"t": spark.createDataFrame(rows, "id long, v string")}).collect()}
    assert got == {"id": (9, 1, 0, 0, 4, 1, 1, "3", 4), "v": (9, 1, 2, 2, 8, 0, 2, "", 1)}


def test_a_table_without_rows_still_has_its_columns(spark):
    empty = spark.createDataFrame([], feed_schema("product_feed"))
    got = [tuple(r) for r in E.profile({"products": empty}).orderBy("ColumnName").collect()]
    assert got == [("products", c, 0, 0, 0, 0, 0, None, None, None, 0) for c in ("Category", "Price", "Product", "ProductID")]
