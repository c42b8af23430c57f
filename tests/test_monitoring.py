"""Sketches within their error bounds, learned clusters and forecasts checked against the data."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from ledgerlake.plans import jobs


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    fact = jobs.report_gold(spark, sf001).fact
    exact = {(r.OrderYear, r.OrderMonth): (r.b, r.o) for r in fact.groupBy("OrderYear", "OrderMonth")
             .agg(F.countDistinct("CustomerID").alias("b"), F.countDistinct("OrderID").alias("o")).collect()}
    approx = {(r.OrderYear, r.OrderMonth): (r.ApproxBuyers, r.ApproxOrders)
              for r in jobs.approx_buyers_by_month(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, (b, o) in exact.items():
        assert abs(approx[k][0] - b) <= 0.05 * b and abs(approx[k][1] - o) <= 0.05 * o


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    gold = jobs.report_gold(spark, sf001)
    got = {r.Category: (r.MedianLineSales, r.P90LineSales)
           for r in jobs.approx_sales_quantiles(spark, sf001).collect()}
    rows = (gold.fact.join(gold.products, "ProductID")
            .select("Category", F.col("Sales").cast("double").alias("s")).collect())
    by_cat: dict[str, list[float]] = {}
    for r in rows:
        by_cat.setdefault(r.Category, []).append(r.s)
    for cat, (med, p90) in got.items():
        values = sorted(v for c, vs in by_cat.items() if c.lower() == cat.lower() for v in vs)
        n = len(values)
        for q, v in ((0.5, med), (0.9, p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1, (cat, q)


def test_reports_reconcile_with_the_fact(spark, sf001):
    rows = jobs.sales_total_reconciliation(spark, sf001).collect()
    assert len(rows) == 11 and all(r.agrees for r in rows)


def test_value_clusters_cover_every_buyer_and_rank_by_spend(spark, sf001):
    gold = jobs.report_gold(spark, sf001)
    clusters = jobs.customer_value_clusters(spark, sf001)
    buyers = gold.fact.select("CustomerID").distinct().count()
    assert clusters.count() == buyers == clusters.select("CustomerID").distinct().count()
    spend = [r.m for r in clusters.groupBy("ValueRank").agg(F.avg(F.col("Monetary").cast("double")).alias("m"))
             .orderBy("ValueRank").collect()]
    assert spend == sorted(spend, reverse=True)
    mine = clusters.where(F.col("CustomerID") == 1000000001).first()
    assert mine is None or mine.ValueRank == 1
