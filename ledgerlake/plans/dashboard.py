"""Datasets behind the sales dashboard.

Each is a thin projection of a report aggregate, so a page is one small
Spark job over the published tables.  Ratios round half away from zero,
the same as the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rounding import mean_rounded, money_ratio
from ledgerlake.functions.text import year_month
from ledgerlake.operators.gold import Gold
from ledgerlake.operators.windows import group_total, moving_mean, previous_in_group, running_total
from ledgerlake.plans import reports as R

DEFAULT_PIVOT_YEARS = tuple(range(2019, 2026))
DEFAULT_TOP_K = 10
DEFAULT_YEAR = 2024


def dash_kpis(gold: Gold) -> DataFrame:
    """Headline figures from the fact alone."""
    return gold.fact.agg(
        R.total_sales().alias("total_sales"),
        R.total_units().alias("total_quantity"),
        R.distinct_count("OrderID").alias("total_orders"),
        R.distinct_count("CustomerID").alias("unique_customers"))


def _monthly(gold: Gold) -> DataFrame:
    """Monthly sales and distinct orders, labelled YYYY-MM."""
    return gold.fact.groupBy("OrderYear", "OrderMonth").agg(
        R.total_sales().alias("total_sales"),
        R.distinct_count("OrderID").alias("order_count"))


def dash_monthly_sales(gold: Gold) -> DataFrame:
    """Monthly sales and order counts, in month order."""
    m = _monthly(gold)
    return (m.orderBy("OrderYear", "OrderMonth")
            .select(year_month("OrderYear", "OrderMonth").alias("year_month"),
                    "total_sales", "order_count"))


def dash_moving_average(gold: Gold, months: int = 3) -> DataFrame:
    """Monthly sales with a moving mean over ``months`` rows."""
    m = _monthly(gold)
    return (m.select("OrderYear", "OrderMonth",
                     year_month("OrderYear", "OrderMonth").alias("year_month"),
                     "total_sales", "order_count",
                     moving_mean("total_sales", ["OrderYear", "OrderMonth"], months)
                     .alias("moving_avg_3m"))
            .orderBy("OrderYear", "OrderMonth")
            .drop("OrderYear", "OrderMonth"))


def dash_category_sales(gold: Gold) -> DataFrame:
    """Sales and units per category, largest first."""
    f = R.fact_with_products(gold)
    return (f.groupBy("Category").agg(R.total_sales().alias("category_sales"),
                                      R.total_units().alias("category_quantity"))
            .orderBy(F.desc("category_sales"), "Category"))


def dash_category_share(gold: Gold) -> DataFrame:
    """Category sales with each category's percentage of all sales."""
    c = dash_category_sales(gold)
    share = money_ratio(F.col("category_sales"), group_total("category_sales"), den_scale=2,
                        out_scale=1, multiplier=100, out_type="decimal(22,1)")
    return c.withColumn("pct", share).orderBy(F.desc("category_sales"), "Category")


def dash_country_sales(gold: Gold) -> DataFrame:
    """Sales and orders per customer country, largest first."""
    f = R.fact_with_customers(gold)
    return (f.groupBy("Country").agg(R.total_sales().alias("total_sales"),
                                     R.distinct_count("OrderID").alias("order_count"))
            .orderBy(F.desc("total_sales"), "Country"))


def dash_segments(gold: Gold) -> DataFrame:
    """Customers and mean score per segment, High, Medium, Low."""
    c = gold.customers
    return (c.groupBy(F.col("CustomerValueSegment").alias("segment")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        F.sum("Score").alias("_s"), F.count("Score").alias("_n"))
        .select("segment", "customer_count",
                mean_rounded(F.col("_s"), F.col("_n"), total_scale=0, out_scale=1,
                             out_type="decimal(10,1)").alias("avg_score"))
        .orderBy(R.segment_position("segment")))


def dash_salesperson_yoy(gold: Gold, dept: str = "Sales") -> DataFrame:
    """Yearly sales per rep with the previous active year's sales."""
    y = R.rep_yearly_sales(gold, dept)
    return (y.select("SalesPersonID", F.col("SalesPersonName").alias("sales_person"), "OrderYear",
                     F.col("YearlySales").alias("yearly_sales"),
                     previous_in_group("YearlySales", ["SalesPersonID"], ["OrderYear"])
                     .alias("previous_year_sales"))
            .orderBy("sales_person", "OrderYear", "SalesPersonID"))


def dash_yoy_change(gold: Gold, dept: str = "Sales") -> DataFrame:
    """As dash_salesperson_yoy, plus the change in percent when the previous year is positive."""
    y = dash_salesperson_yoy(gold, dept)
    cur, prev = F.col("yearly_sales"), F.col("previous_year_sales")
    pct = F.when(prev > 0, money_ratio(cur - prev, prev, den_scale=2, out_scale=1, multiplier=100,
                                       out_type="decimal(22,1)"))
    return y.withColumn("yoy_change_pct", pct.cast("decimal(22,1)"))


def dash_running_total(gold: Gold, fact: DataFrame | None = None) -> DataFrame:
    """Monthly sales with a running total per year."""
    f = gold.fact if fact is None else fact
    m = f.groupBy("OrderYear", "OrderMonth").agg(R.total_sales().alias("monthly_sales"))
    return (m.select("OrderYear", "OrderMonth",
                     year_month("OrderYear", "OrderMonth").alias("year_month"), "monthly_sales",
                     running_total("monthly_sales", ["OrderYear"], ["OrderMonth"])
                     .cast(R.MONEY_SUM).alias("running_total"))
            .orderBy("OrderYear", "OrderMonth")
            .drop("OrderYear", "OrderMonth"))


def running_total_for_year(gold: Gold, year: int = DEFAULT_YEAR) -> DataFrame:
    """The running total of one year; the year filter prunes fact partitions."""
    return dash_running_total(gold, gold.fact.where(F.col("OrderYear") == F.lit(year)))


def dash_salary(gold: Gold) -> DataFrame:
    """Headcount and mean salary per department, highest first."""
    e = R.employees_by_department(gold)
    return (e.groupBy("Department").agg(
        F.count(F.lit(1)).cast("bigint").alias("headcount"),
        F.sum("Salary").alias("_s"), F.count("Salary").alias("_n"))
        .select("Department", "headcount",
                money_ratio(F.col("_s"), F.col("_n")).alias("avg_salary"))
        .orderBy(F.desc("avg_salary"), "Department"))


def top_products(gold: Gold, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k best-selling (Product, Category) names; ties broken by name."""
    f = R.fact_with_products(gold)
    per_name = f.groupBy("Product", "Category").agg(R.total_units().alias("units_sold"),
                                                    R.total_sales().alias("total_sales"))
    return per_name.orderBy(F.desc("total_sales"), "Product", "Category").limit(k)


def order_years(gold: Gold) -> DataFrame:
    """The distinct order years, ascending."""
    return gold.fact.select("OrderYear").distinct().orderBy("OrderYear")


def salesperson_year_matrix(gold: Gold, years=DEFAULT_PIVOT_YEARS, dept: str = "Sales") -> DataFrame:
    """One row per rep name, one sales column per listed year (0.00 where none)."""
    y = dash_salesperson_yoy(gold, dept)
    year_list = [int(v) for v in years]
    wide = (y.groupBy("sales_person").pivot("OrderYear", year_list)
            .agg(F.sum("yearly_sales").cast(R.MONEY_SUM)))
    cols = [F.coalesce(F.col(str(v)), F.lit(0).cast(R.MONEY_SUM)).cast(R.MONEY_SUM).alias(str(v))
            for v in year_list]
    return wide.select("sales_person", *cols).orderBy("sales_person")
