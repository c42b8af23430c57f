"""Shipment alerts from the stream against a plain count, whatever order the files are read in."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerlake.plans import jobs
from ledgerlake.streaming.drops_stream import read_drop_stream
from ledgerlake.streaming.shipment_alerts import current_alerts, start_shipment_alerts


@pytest.fixture(scope="module")
def expected(spark, sf0001):
    versions = defaultdict(list)
    gold = jobs.report_gold(spark, sf0001)
    for r in jobs._valid_drops(spark, sf0001, gold).collect():
        versions[r.OrderID, r.ProductID].append((r.ArrivedAt, r.DropFile, r.LineNo, r.OrderStatus.lower(), r.CustomerID, r.OrderDate))
    now = max(r.ArrivedAt for r in jobs.read_drop_lines(spark, sf0001).select("ArrivedAt").collect())
    waiting, out = ("processing", "pending"), set()
    for key, rows in versions.items():
        rows.sort()
        due = rows[0][0] + dt.timedelta(7)
        if now > due and all(r[3] in waiting for r in rows if r[0] <= due):
            out.add((*key, *rows[0][4:], rows[0][0], due))
    assert len(out) > 10
    return out


def test_alerts_of_the_whole_table(spark, sf0001, expected):
    assert {tuple(r) for r in jobs.late_shipment_alerts(spark, sf0001).collect()} == expected
    again = jobs.late_shipment_alerts(spark, sf0001).collect()  # nothing new to read
    assert len(again) == len(expected) and {tuple(r) for r in again} == expected


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_restarts_neither_lose_nor_repeat_alerts(spark, sf0001, expected, tmp_path, order):
    table = pq.read_table(f"{sf0001}/order_drops.parquet")
    times = sorted(set(table.column("ArrivedAt").to_pylist()))
    cuts = [times[len(times) * i // 3] for i in range(3)] + [times[-1] + dt.timedelta(1)]
    (tmp_path / "in").mkdir()
    out, gold = str(tmp_path / "out"), jobs.report_gold(spark, sf0001)
    for part in order:
        at = table.column("ArrivedAt")
        chosen = pc.and_(pc.greater_equal(at, cuts[part]), pc.less(at, cuts[part + 1]))
        pq.write_table(table.filter(chosen), tmp_path / "in" / f"{part}.parquet")
        start_shipment_alerts(read_drop_stream(spark, f"{tmp_path}/in/*.parquet"), gold, out).awaitTermination()
    assert {tuple(r) for r in current_alerts(spark, out).collect()} == expected
    written = spark.read.parquet(f"{out}/alerts")
    assert written.count() == written.select("OrderID", "ProductID").distinct().count()
