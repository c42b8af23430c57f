"""Physical plans: partition pruning, top-k, column pruning, and no Python in report plans."""

from __future__ import annotations

import pytest

from ledgerlake.operators.gold import single_version_orders
from ledgerlake.operators.quarantine import order_rejects
from ledgerlake.operators.silver import tagged_order_feeds
from ledgerlake.plans import jobs
from ledgerlake.sources.feeds import read_feeds

REPORTS = ["business_kpis", "sales_by_country", "category_contribution", "salesperson_yoy",
           "segment_revenue", "customer_rank_in_segment", "dash_kpis", "top_products",
           "salesperson_year_matrix", "monthly_sales_trend", "gold_from_raw", "data_quality_summary"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_year_reads_one_partition(spark, sf001):
    plan = _plan(jobs.running_total_for_year(spark, sf001))
    assert "PartitionFilters: [isnotnull(OrderYear" in plan and "(OrderYear" in plan
    assert "= 2024)" in plan


def test_top_products_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(jobs.top_products(spark, sf001))


def test_kpis_read_only_the_columns_they_need(spark, sf001):
    plan = _plan(jobs.dash_kpis(spark, sf001))
    assert "ReadSchema: struct<OrderID:bigint,CustomerID:bigint,Quantity:int,Sales:decimal(12,2)>" in plan


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_report_plans(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, name


@pytest.mark.parametrize("name", ["sales_by_country", "sales_by_product", "category_contribution"])
def test_the_dimension_is_broadcast_never_the_fact(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    sales = "Sales:decimal(12,2)"  # only the fact's scan reads it
    assert plan.count(sales) == 1
    assert sales not in plan[plan.index("BroadcastExchange"):]


def test_sales_by_status_scans_the_fact_once(spark, sf001):
    assert _plan(jobs.sales_by_status(spark, sf001)).count("Sales:decimal(12,2)") == 1


def test_order_lines_are_shuffled_once_to_judge_their_keys(spark, sf001):
    feeds = read_feeds(spark, sf001)
    plan = _plan(single_version_orders(tagged_order_feeds(feeds.orders, feeds.orders_archive)))
    assert plan.count("Exchange") == 1


def test_order_lines_meet_only_the_keys_that_dimensions_lack(spark, sf0001):
    plan = jobs.gold_from_raw(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" not in plan and plan.count("Repartition 4") == 3


def test_rejected_order_lines_are_found_without_shuffling_their_texts(spark, sf0001):
    feeds = read_feeds(spark, sf0001)
    rejects = order_rejects(feeds.orders, feeds.orders_archive, jobs.report_gold(spark, sf0001))
    plan = rejects._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "ShipAddress" in line and ("Aggregate" in line or "Window" in line)]
    assert plan.count("Window [") == 1


def test_purchases_meet_pulls_in_a_fixed_number_of_tasks(spark, sf0001):
    plan = jobs.product_recommendations(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression [bought") == 2
