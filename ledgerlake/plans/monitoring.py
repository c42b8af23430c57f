"""Monitoring jobs: fast approximate counts, quantiles and cross-report checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rounding import money_ratio
from ledgerlake.operators.gold import Gold
from ledgerlake.operators.windows import group_total
from ledgerlake.plans import reports as R

# Log2 of the registers of the distinct-count sketches (Apache DataSketches
# HLL): 2^14 registers give a relative standard error of about 0.8%, so an
# estimate off by 5% is a six-sigma event.  Small counts are kept exactly
# (the sketch starts as a list of hashes).
DISTINCT_LG_K = 14
# Rank accuracy of the quantile sketch: errors stay within 1/10000 of n.
QUANTILE_ACCURACY = 10000


def monthly_distinct_sketches(gold: Gold) -> DataFrame:
    """Per month, mergeable HLL sketches of its buyers and orders.

    Each task builds one small sketch per month, so the shuffle moves
    sketches instead of (month, id) pairs.  Stored sketches can later be
    merged (``hll_union_agg``) into quarters or years without rereading
    the fact.
    """
    return gold.fact.groupBy("OrderYear", "OrderMonth").agg(
        F.hll_sketch_agg("CustomerID", DISTINCT_LG_K).alias("BuyerSketch"),
        F.hll_sketch_agg("OrderID", DISTINCT_LG_K).alias("OrderSketch"))


def approx_buyers_by_month(gold: Gold) -> DataFrame:
    """Approximate distinct buyers and orders per month, from the monthly sketches."""
    return (monthly_distinct_sketches(gold)
            .select("OrderYear", "OrderMonth",
                    F.hll_sketch_estimate("BuyerSketch").cast("double").alias("ApproxBuyers"),
                    F.hll_sketch_estimate("OrderSketch").cast("double").alias("ApproxOrders"))
            .orderBy("OrderYear", "OrderMonth"))


def approx_sales_quantiles(gold: Gold) -> DataFrame:
    """Approximate median and 90th percentile of line sales per category."""
    f = R.fact_with_products(gold)
    q = F.percentile_approx(F.col("Sales"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (f.groupBy("Category").agg(q.alias("_q"))
            .select("Category", F.col("_q")[0].cast("double").alias("MedianLineSales"),
                    F.col("_q")[1].cast("double").alias("P90LineSales"))
            .orderBy("Category"))


def sales_by_segment_and_country(gold: Gold) -> DataFrame:
    """Sales per (value segment, country) and each country's share of its segment."""
    f = R.fact_with_customers(gold)
    g = f.groupBy("CustomerValueSegment", "Country").agg(
        R.distinct_count("CustomerID").alias("Buyers"),
        R.distinct_count("OrderID").alias("Orders"),
        R.total_sales().alias("TotalSales"))
    share = money_ratio(F.col("TotalSales"), group_total("TotalSales", ["CustomerValueSegment"]),
                        den_scale=2, multiplier=100)
    return (g.withColumn("ShareOfSegmentPct", share)
            .orderBy(R.segment_position("CustomerValueSegment"), F.desc("TotalSales"), "Country"))


# Reports whose total-sales column must add up to the fact's total.
RECONCILED_REPORTS = {
    "business_kpis": (R.business_kpis, "TotalSales"),
    "sales_by_status": (R.sales_by_status, "TotalSales"),
    "sales_by_source": (R.sales_by_source, "TotalSales"),
    "category_performance": (R.category_performance, "TotalSales"),
    "sales_by_country": (R.sales_by_country, "TotalSales"),
    "sales_by_salesperson": (R.sales_by_salesperson, "TotalSales"),
    "sales_by_product": (R.sales_by_product, "TotalSales"),
    "monthly_sales_trend": (R.monthly_sales_trend, "TotalSales"),
    "yearly_sales_trend": (R.yearly_sales_trend, "TotalSales"),
    "category_contribution": (R.category_contribution, "CategorySales"),
    "segment_revenue": (R.segment_revenue, "TotalSales"),
}


def sales_total_reconciliation(gold: Gold) -> DataFrame:
    """One row per report: its sales total, the fact's total and whether they agree."""
    totals = [build(gold).agg(F.sum(col).cast("decimal(22,2)").alias("report_total"))
              .select(F.lit(name).alias("report"), "report_total")
              for name, (build, col) in RECONCILED_REPORTS.items()]
    fact_total = gold.fact.agg(F.sum("Sales").cast("decimal(22,2)").alias("fact_total"),
                               F.lit(1).alias("_k"))
    # The fact total is one row: broadcasting it and joining on a constant is exact and cheap.
    reports = reduce(lambda a, b: a.unionByName(b), totals).withColumn("_k", F.lit(1))
    joined = reports.join(F.broadcast(fact_total), "_k", "left")
    return joined.select("report", "report_total", "fact_total",
                         F.coalesce(F.col("report_total") == F.col("fact_total"),
                                    F.col("report_total").isNull() & F.col("fact_total").isNull())
                         .alias("agrees"))
