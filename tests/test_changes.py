"""Monthly changes, past order states and feed comparison against counts made from scratch."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.text import spelling_map
from ledgerlake.plans import jobs
from ledgerlake.plans.changes import changed_rows, monthly_changes, order_states
from ledgerlake.plans.order_lines import order_line_history
from ledgerlake.plans.warehouse import Warehouse, monthly_summary


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def lines(spark, data):
    """Made-up order lines: (OrderID, ProductID, order date, units, arrival day or None, LineNo)."""
    day = lambda d: dt.datetime(2025, 8, d, 12) if d else None
    df = spark.createDataFrame([(o, p, d, q, Decimal(q), day(a), n) for o, p, d, q, a, n in data],
                               "OrderID long, ProductID long, OrderDate date, Quantity int, Sales decimal(12,2), "
                               "ArrivedAt timestamp, LineNo long")
    other = {"CustomerID": 1, "SalesPersonID": 1, "ShipDate": None, "OrderStatus": "x", "ShipAddress": "a", "BillAddress": "b",
             "CreationTime": None, "DropFile": "f"}
    return df.select("*", *[F.lit(v).alias(c) for c, v in other.items()], F.year("OrderDate").alias("OrderYear"),
                     F.month("OrderDate").alias("OrderMonth"))


def test_changes_withdraw_what_they_replace(spark):
    july, june = dt.date(2025, 7, 1), dt.date(2025, 6, 1)
    fact = lines(spark, [(1, 1, july, 5, None, None), (1, 2, july, 1, None, None), (2, 1, july, 3, None, None)])
    drops = lines(spark, [
        (1, 1, july, 7, 2, 1),                              # more units, same order
        (2, 1, june, 3, 2, 2),                              # the order moves to June
        (1, 2, june, 1, 3, 1), (1, 1, june, 7, 4, 1),       # line by line: it leaves July only with the second
        (3, 1, july, 1, 4, 2), (3, 1, july, 2, 4, 3),       # of one day's versions the last counts
        (3, 1, july, 2, 5, 1)])                             # nothing new
    assert rows(monthly_changes(fact, drops)) == sorted([
        (dt.date(2025, 8, 2), 2025, 6, 1, 3, Decimal("3.00")), (dt.date(2025, 8, 2), 2025, 7, -1, -1, Decimal("-1.00")),
        (dt.date(2025, 8, 3), 2025, 6, 1, 1, Decimal("1.00")), (dt.date(2025, 8, 3), 2025, 7, 0, -1, Decimal("-1.00")),
        (dt.date(2025, 8, 4), 2025, 6, 0, 7, Decimal("7.00")), (dt.date(2025, 8, 4), 2025, 7, 0, -5, Decimal("-5.00"))], key=str)


def test_summary_kept_up_to_date_equals_a_recount(spark, sf0001):
    changes = jobs.monthly_summary_deltas(spark, sf0001)
    wh = Warehouse(spark)
    want = rows(monthly_summary(jobs.drops_merged(spark, sf0001)))
    assert rows(wh.read("monthly_summary")) == want
    # The state after one of the days, counted from the drops that had arrived.
    day = sorted(r.DropDay for r in changes.select("DropDay").distinct().collect())[10]
    early = jobs.read_drop_lines(spark, sf0001).where(F.to_date("ArrivedAt") <= day)
    gold = jobs.report_gold(spark, sf0001)
    from ledgerlake.operators.merge import upsert_drops
    from ledgerlake.sources.drops import parse_drop_lines
    state = {r[:2]: r[2:] for r in rows(monthly_summary(upsert_drops(gold, parse_drop_lines(early)[0])[0]))}
    total = defaultdict(lambda: (0, 0, 0), {r[:2]: r[2:] for r in rows(monthly_summary(gold.fact))})
    for r in rows(changes.where(F.col("DropDay") <= day)):
        total[r[1:3]] = tuple(a + b for a, b in zip(total[r[1:3]], r[3:]))
    assert {m: t for m, t in total.items() if t[0]} == state
    version = wh._current("monthly_summary")
    jobs.monthly_summary_deltas(spark, sf0001)
    assert wh._current("monthly_summary") == version


def test_order_states_equal_a_filter_for_each_date(spark, sf0001):
    history = jobs.order_line_history(spark, sf0001)
    held = history.select("OrderID", "OrderStatus", "Quantity", "Sales", "ValidFrom", "ValidTo").collect()
    dates = [dt.date(2025, 6, 1), dt.date(2025, 7, 9), dt.date(2025, 7, 10), dt.date(2025, 8, 20), dt.date(2026, 1, 1)]
    want = {}
    for d in dates:
        night = dt.datetime.combine(d + dt.timedelta(1), dt.time())
        seen = [r for r in held if (r.ValidFrom is None or r.ValidFrom < night) and (r.ValidTo is None or r.ValidTo >= night)]
        for status in {r.OrderStatus.lower() for r in seen}:
            some = [r for r in seen if r.OrderStatus.lower() == status]
            want[d, status] = (len({r.OrderID for r in some}), sum(r.Quantity for r in some), sum(r.Sales for r in some))
    got = {(r[0], r[1].lower()): tuple(r[2:]) for r in order_states(history, dates).collect()}
    assert got == want and len(got) > 10
    last = {r[1]: r[2:] for r in rows(jobs.order_state_on_dates(spark, sf0001)) if r[0] >= dt.date(2025, 9, 30)}
    assert len(last) >= 5


def test_changed_rows_equal_a_comparison_of_sets(spark):
    was = [(1, 1, "a", None), (1, 1, "a", None), (1, 2, "b", "x"), (2, 1, "c", "x"), (3, 1, "d", "y"), (3, 1, "e", "z"), (5, 1, None, "q"), (None, 1, "n", "n")]
    now = [(1, 1, "a", None), (1, 2, "B", "x"), (3, 1, "d", "z"), (3, 1, "e", "y"), (4, 1, "f", ""), (5, 1, "q", None), (None, 1, "n", "m")]
    a, b = (spark.createDataFrame(x, "k long, l long, v string, w string") for x in (was, now))
    assert rows(changed_rows(a, b, ["k", "l"])) == sorted([
        (1, 2, "CHANGED", ["v"]), (2, 1, "REMOVED", []), (3, 1, "CHANGED", []), (4, 1, "ADDED", []),
        (5, 1, "CHANGED", ["v", "w"]), (None, 1, "CHANGED", ["w"])], key=str)
    assert changed_rows(a, a.orderBy("w"), ["k", "l"]).isEmpty()


def test_changed_feed_rows_of_the_tables(spark, sf0001):
    sets = []
    for name in ("order_archive_feed", "order_feed"):
        held = defaultdict(set)
        for r in spark.read.parquet(f"{sf0001}/{name}.parquet").collect():
            held[r.OrderID, r.ProductID].add(tuple(r))
        sets.append(held)
    was, now = sets
    want = {k: "ADDED" if k not in was else "REMOVED" if k not in now else "CHANGED" for k in {*was, *now} if was.get(k) != now.get(k)}
    got = jobs.changed_feed_rows(spark, sf0001).collect()
    assert {(r.OrderID, r.ProductID): r.Change for r in got} == want and len(got) == len(want)
    names = spark.read.parquet(f"{sf0001}/order_feed.parquet").columns
    for r in got:
        k = (r.OrderID, r.ProductID)
        differ = [c for i, c in enumerate(names) if {x[i] for x in was.get(k, ())} != {x[i] for x in now.get(k, ())}]
        assert r.ChangedColumns == (differ if r.Change == "CHANGED" else [])


def test_order_states_read_the_history_once(spark):
    drops = lines(spark, [(1, 1, dt.date(2025, 7, 1), 5, 2, 1), (1, 1, dt.date(2025, 7, 2), 5, 3, 1), (1, 1, dt.date(2025, 7, 2), 6, 4, 1)])
    fact = lines(spark, [(2, 1, dt.date(2025, 7, 1), 3, None, None)])
    history = order_line_history(fact, drops, ["OrderStatus", "Quantity", "Sales"]).cache()
    assert rows(history.select("OrderID", "Version", "Quantity")) == [(1, 1, 5), (1, 2, 6), (2, 1, 3)]  # another date is no new version here
    statuses = spelling_map(history, "OrderStatus").cache()
    states = order_states(history, [dt.date(2025, 8, 1), dt.date(2025, 8, 4)], statuses)
    assert rows(states) == [(dt.date(2025, 8, 1), "x", 1, 3, Decimal("3.00")), (dt.date(2025, 8, 4), "x", 2, 9, Decimal("9.00"))]
    assert states._jdf.queryExecution().withCachedData().collectLeaves().size() == 2
