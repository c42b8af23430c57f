"""Served gold follows its feeds: a changed feed is never answered from the old copy."""

from __future__ import annotations

import pyarrow.parquet as pq

from ledgerlake.plans import jobs
from ledgerlake.sources.feeds import FEED_COLUMNS


def _copy_feeds(src, dst, keep_orders=None):
    dst.mkdir(parents=True, exist_ok=True)
    for name in FEED_COLUMNS:
        table = pq.read_table(f"{src}/{name}.parquet")
        if name == "order_feed" and keep_orders is not None:
            table = table.slice(0, keep_orders)
        pq.write_table(table, str(dst / f"{name}.parquet"))


def test_changed_feed_rebuilds_the_served_copy(spark, sf0001, tmp_path):
    feeds = tmp_path / "feeds"
    _copy_feeds(sf0001, feeds)
    full = jobs.dash_kpis(spark, str(feeds)).first()
    assert jobs.dash_kpis(spark, str(feeds)).first() == full
    # Replace the current order feed with its first 100 rows.
    _copy_feeds(sf0001, feeds, keep_orders=100)
    fewer = jobs.dash_kpis(spark, str(feeds)).first()
    expected = jobs.gold_from_raw(spark, str(feeds)).count()
    assert jobs.report_gold(spark, str(feeds)).fact.count() == expected
    assert fewer.total_orders < full.total_orders


def test_employee_reports_need_only_the_employee_feed(spark, sf0001, tmp_path):
    pq.write_table(pq.read_table(f"{sf0001}/employee_feed.parquet"), str(tmp_path / "employee_feed.parquet"))
    got = sorted(map(tuple, jobs.employee_ages(spark, str(tmp_path)).collect()))
    assert got == sorted(map(tuple, jobs.employee_ages(spark, sf0001).collect())) and got
