"""Exploration and analytical reports over the star schema.

Every report takes the published tables (a :class:`Gold`) and returns a
lazy DataFrame.  Aggregations run as partial + final hash aggregates;
distinct order counts are exact.  Windows only ever see aggregated rows.
Name keys (category, country, department, status) are grouped ignoring
case and accents by mapping their few spellings to one name first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rounding import mean_rounded, money_ratio, round_ratio
from ledgerlake.functions.text import INSENSITIVE, by_group_name, canonicalize, year_month
from ledgerlake.operators.gold import DEFAULT_AS_OF, Gold, value_segment
from ledgerlake.operators.windows import (
    group_total,
    moving_mean,
    next_in_group,
    previous_in_group,
    rank_by_count_above,
    running_total,
)

MONEY_SUM = "decimal(22,2)"
SEGMENT_ORDER = ["High", "Medium", "Low"]


def total_sales(col: str = "Sales") -> F.Column:
    """Sum of line sales as decimal(22,2)."""
    return F.sum(col).cast(MONEY_SUM)


def total_units(col: str = "Quantity") -> F.Column:
    """Sum of quantities as bigint."""
    return F.sum(col).cast("bigint")


def distinct_count(col: str) -> F.Column:
    """Exact number of distinct non-null values."""
    return F.count_distinct(col).cast("bigint")


def segment_position(col: str) -> F.Column:
    """Position of a segment in High, Medium, Low order (0 if unlisted)."""
    return F.array_position(F.array(*[F.lit(s) for s in SEGMENT_ORDER]), F.col(col))


def products_by_name(gold: Gold) -> DataFrame:
    """Products with Category and Product names grouped ignoring case and accents."""
    return by_group_name(by_group_name(gold.products, "Category"), "Product")


def customers_by_country(gold: Gold) -> DataFrame:
    """Customers with countries named by their case- and accent-insensitive group."""
    return by_group_name(gold.customers, "Country")


def employees_by_department(gold: Gold) -> DataFrame:
    """Employees with departments named by their case- and accent-insensitive group."""
    return by_group_name(gold.employees, "Department")


def fact_with_products(gold: Gold, names: bool = True) -> DataFrame:
    """Fact lines joined to their product, names grouped when ``names``."""
    p = products_by_name(gold) if names else gold.products
    return gold.fact.join(p.select("ProductID", "Product", "Category", "Price"), "ProductID")


def monthly(fact: DataFrame) -> DataFrame:
    """Orders, units and sales per (OrderYear, OrderMonth) with fact rows."""
    return fact.groupBy("OrderYear", "OrderMonth").agg(
        distinct_count("OrderID").alias("OrderCount"),
        total_units().alias("TotalQuantity"),
        total_sales().alias("TotalSales"))


# ----------------------------------------------------------- exploration

def order_date_range(gold: Gold) -> DataFrame:
    """One row: first and last order date and the days between them."""
    f = gold.fact
    return f.agg(F.min("OrderDate").alias("MinOrderDate"),
                 F.max("OrderDate").alias("MaxOrderDate")).select(
        F.lit("Order Date Range").alias("Metric"), "MinOrderDate", "MaxOrderDate",
        F.datediff("MaxOrderDate", "MinOrderDate").cast("int").alias("TotalDaysSpan"))


def shipping_lag(gold: Gold) -> DataFrame:
    """Days from order to shipment per fact row; negative when shipped early."""
    return gold.fact.select("OrderID", "ProductID", "OrderDate", "ShipDate",
                            F.datediff("ShipDate", "OrderDate").cast("int").alias("DaysToShip"))


def employee_ages(gold: Gold, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every employee's age at ``as_of`` in whole years, days and fractional years."""
    days = F.datediff(F.lit(as_of).cast("date"), F.col("BirthDate"))
    return (gold.employees.select(
        "EmployeeID", "FullName", "Department", "BirthDate", "Age",
        days.cast("int").alias("DaysSinceBirth"))
        .withColumn("AgeInYears", round_ratio(F.col("DaysSinceBirth"), F.lit(36525), num_scale=0,
                                              den_scale=0, out_scale=1,
                                              out_type="decimal(10,1)", multiplier=100))
        .orderBy(F.desc("Age"), "EmployeeID"))


def age_by_department(gold: Gold) -> DataFrame:
    """Headcount, mean, youngest and oldest age per department."""
    e = employees_by_department(gold)
    return (e.groupBy("Department").agg(
        F.count(F.lit(1)).cast("bigint").alias("EmployeeCount"),
        F.sum("Age").alias("_age_sum"), F.count("Age").alias("_age_n"),
        F.min("Age").alias("MinAge"), F.max("Age").alias("MaxAge"))
        .select("Department", "EmployeeCount",
                mean_rounded(F.col("_age_sum"), F.col("_age_n"), total_scale=0, out_scale=1,
                             out_type="decimal(10,1)").alias("AvgAge"),
                "MinAge", "MaxAge")
        .orderBy(F.desc("AvgAge"), "Department"))


def orders_by_year(gold: Gold) -> DataFrame:
    """Distinct orders and first and last order date per year."""
    return (gold.fact.groupBy("OrderYear").agg(
        distinct_count("OrderID").alias("TotalOrders"),
        F.min("OrderDate").alias("FirstOrderInYear"),
        F.max("OrderDate").alias("LastOrderInYear"))
        .orderBy("OrderYear"))


def business_kpis(gold: Gold) -> DataFrame:
    """Headline figures; the average price is weighted by order line."""
    f = fact_with_products(gold, names=False)
    return f.agg(
        total_sales().alias("TotalSales"),
        total_units().alias("TotalQuantitySold"),
        distinct_count("OrderID").alias("TotalOrders"),
        distinct_count("CustomerID").alias("UniqueCustomers"),
        F.sum("Price").alias("_price_sum"), F.count("Price").alias("_price_n"),
    ).select("TotalSales", "TotalQuantitySold", "TotalOrders", "UniqueCustomers",
             mean_rounded(F.col("_price_sum"), F.col("_price_n"), total_scale=2, out_scale=2,
                          out_type=MONEY_SUM).alias("AvgProductPrice"))


def sales_by_status(gold: Gold) -> DataFrame:
    """Orders, units, sales and mean line sales per order status."""
    f = canonicalize(gold.fact, "OrderStatus", gold.order_statuses)
    return (f.groupBy("OrderStatus").agg(
        distinct_count("OrderID").alias("OrderCount"),
        total_units().alias("TotalQuantity"),
        total_sales().alias("TotalSales"),
        F.count("Sales").alias("_n"))
        .select("OrderStatus", "OrderCount", "TotalQuantity", "TotalSales",
                money_ratio(F.col("TotalSales"), F.col("_n")).alias("AvgOrderLineSales"))
        .orderBy(F.desc("TotalSales"), "OrderStatus"))


def sales_by_source(gold: Gold) -> DataFrame:
    """Orders, sales and units per source feed."""
    return gold.fact.groupBy("SourceSystem").agg(
        distinct_count("OrderID").alias("OrderCount"),
        total_sales().alias("TotalSales"),
        total_units().alias("TotalQuantity"))


def category_performance(gold: Gold) -> DataFrame:
    """Products sold, units, sales and line-weighted mean price per category."""
    f = fact_with_products(gold)
    return (f.groupBy("Category").agg(
        distinct_count("ProductID").alias("ProductCount"),
        total_units().alias("UnitsSold"),
        total_sales().alias("TotalSales"),
        F.sum("Price").alias("_price_sum"), F.count("Price").alias("_price_n"))
        .select("Category", "ProductCount", "UnitsSold", "TotalSales",
                mean_rounded(F.col("_price_sum"), F.col("_price_n"), total_scale=2, out_scale=2,
                             out_type=MONEY_SUM).alias("AvgCategoryPrice"))
        .orderBy(F.desc("TotalSales"), "Category"))


def fact_with_customers(gold: Gold, names: bool = True) -> DataFrame:
    """Fact lines joined to their customer's country and segment."""
    c = customers_by_country(gold) if names else gold.customers
    return gold.fact.join(c.select("CustomerID", "Country", "CustomerValueSegment"), "CustomerID")


def sales_by_country(gold: Gold) -> DataFrame:
    """Buyers, orders, sales and sales per order per country."""
    f = fact_with_customers(gold)
    return (f.groupBy("Country").agg(
        distinct_count("CustomerID").alias("CustomerCount"),
        distinct_count("OrderID").alias("OrderCount"),
        total_sales().alias("TotalSales"))
        .withColumn("AvgSalesPerOrder", money_ratio(F.col("TotalSales"), F.col("OrderCount")))
        .orderBy(F.desc("TotalSales"), "Country"))


def salary_by_department(gold: Gold) -> DataFrame:
    """Headcount, mean, lowest, highest and total salary per department."""
    e = employees_by_department(gold)
    return (e.groupBy("Department").agg(
        F.count(F.lit(1)).cast("bigint").alias("Headcount"),
        F.sum("Salary").alias("_salary_sum"), F.count("Salary").alias("_salary_n"),
        F.min("Salary").alias("MinSalary"), F.max("Salary").alias("MaxSalary"))
        .select("Department", "Headcount",
                money_ratio(F.col("_salary_sum"), F.col("_salary_n")).alias("AvgSalary"),
                "MinSalary", "MaxSalary",
                F.col("_salary_sum").cast(MONEY_SUM).alias("TotalPayroll"))
        .orderBy(F.desc("AvgSalary"), "Department"))


def sales_by_salesperson(gold: Gold) -> DataFrame:
    """Per selling employee in every department; names and departments as stored."""
    per_rep = gold.fact.groupBy("SalesPersonID").agg(
        distinct_count("OrderID").alias("OrdersHandled"),
        total_units().alias("UnitsSold"),
        total_sales().alias("TotalSales"))
    e = gold.employees.select(F.col("EmployeeID").alias("SalesPersonID"), "FullName", "Department")
    return (per_rep.join(e, "SalesPersonID")
            .select(F.col("SalesPersonID").alias("EmployeeID"), "FullName", "Department",
                    "OrdersHandled", "UnitsSold", "TotalSales")
            .orderBy(F.desc("TotalSales"), "EmployeeID"))


def _score_spread(df: DataFrame, segment_col: str) -> DataFrame:
    """Customers and mean, lowest and highest score per segment column."""
    return (df.groupBy(segment_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("CustomerCount"),
        F.sum("Score").alias("_score_sum"), F.count("Score").alias("_score_n"),
        F.min("Score").alias("MinScore"), F.max("Score").alias("MaxScore"))
        .select(segment_col, "CustomerCount",
                mean_rounded(F.col("_score_sum"), F.col("_score_n"), total_scale=0, out_scale=1,
                             out_type="decimal(10,1)").alias("AvgScore"),
                "MinScore", "MaxScore")
        .orderBy(segment_position(segment_col)))


def segment_distribution(gold: Gold) -> DataFrame:
    """Score spread per stored value segment, High, Medium, Low."""
    return _score_spread(gold.customers, "CustomerValueSegment")


def sales_by_product(gold: Gold) -> DataFrame:
    """Units and sales per product name within each category."""
    f = fact_with_products(gold)
    return (f.groupBy("Category", "Product").agg(
        total_units().alias("TotalQuantity"), total_sales().alias("TotalSales"))
        .orderBy("Category", F.desc("TotalSales"), "Product"))


# ------------------------------------------------------------- analytics

def monthly_sales_trend(gold: Gold) -> DataFrame:
    """Orders, units and sales per month, with its YYYY-MM label."""
    return (monthly(gold.fact)
            .select("OrderYear", "OrderMonth", year_month("OrderYear", "OrderMonth").alias("YearMonth"),
                    "OrderCount", "TotalQuantity", "TotalSales")
            .orderBy("OrderYear", "OrderMonth"))


def yearly_sales_trend(gold: Gold) -> DataFrame:
    """Orders, units, sales and sales per order per year."""
    return (gold.fact.groupBy("OrderYear").agg(
        distinct_count("OrderID").alias("OrderCount"),
        total_units().alias("TotalQuantity"),
        total_sales().alias("TotalSales"))
        .withColumn("AvgSalesPerOrder", money_ratio(F.col("TotalSales"), F.col("OrderCount")))
        .orderBy("OrderYear"))


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Sales per (year, month) that had fact lines."""
    return fact.groupBy("OrderYear", "OrderMonth").agg(total_sales().alias("MonthlySales"))


def running_total_by_year(gold: Gold) -> DataFrame:
    """Monthly sales with a running total restarting each year."""
    m = monthly_sales(gold.fact)
    return (m.select("OrderYear", "OrderMonth",
                     year_month("OrderYear", "OrderMonth").alias("YearMonth"), "MonthlySales",
                     running_total("MonthlySales", ["OrderYear"], ["OrderMonth"])
                     .cast(MONEY_SUM).alias("RunningTotalSalesByYear"))
            .orderBy("OrderYear", "OrderMonth"))


def moving_average_sales(gold: Gold, months: int = 3) -> DataFrame:
    """Monthly sales with the mean over this and the previous ``months - 1`` rows."""
    m = monthly_sales(gold.fact)
    return (m.select("OrderYear", "OrderMonth",
                     year_month("OrderYear", "OrderMonth").alias("YearMonth"), "MonthlySales",
                     moving_mean("MonthlySales", ["OrderYear", "OrderMonth"], months)
                     .alias("MovingAvg3MonthSales"))
            .orderBy("OrderYear", "OrderMonth"))


def department_members(gold: Gold, dept: str) -> DataFrame:
    """Employees whose trimmed department equals ``dept`` ignoring case and accents."""
    e = gold.employees
    return e.where(F.collate(F.trim(F.col("Department")), INSENSITIVE)
                   == F.collate(F.lit(dept), INSENSITIVE))


def rep_yearly_sales(gold: Gold, dept: str = "Sales") -> DataFrame:
    """(SalesPersonID, SalesPersonName, OrderYear, YearlySales) for one department."""
    reps = department_members(gold, dept).select(
        F.col("EmployeeID").alias("SalesPersonID"), F.col("FullName").alias("SalesPersonName"))
    yearly = gold.fact.groupBy("SalesPersonID", "OrderYear").agg(
        total_sales().alias("YearlySales"))
    return yearly.join(reps, "SalesPersonID")


def salesperson_yoy(gold: Gold, dept: str = "Sales") -> DataFrame:
    """Each rep's yearly sales against their previous active year."""
    y = rep_yearly_sales(gold, dept)
    by_rep = (["SalesPersonID"], ["OrderYear"])
    y = (y.withColumn("PreviousYear", previous_in_group("OrderYear", *by_rep))
         .withColumn("PreviousYearSales", previous_in_group("YearlySales", *by_rep)))
    cur, prev = F.col("YearlySales"), F.col("PreviousYearSales")
    change = (cur - F.coalesce(prev, F.lit(0))).cast(MONEY_SUM)
    pct = F.when(prev.isNotNull() & (prev != 0),
                 money_ratio(cur - prev, prev, den_scale=2, multiplier=100))
    return (y.select("SalesPersonID", "SalesPersonName",
                     F.col("OrderYear").alias("CurrentYear"),
                     cur.alias("CurrentYearSales"), "PreviousYear", "PreviousYearSales",
                     change.alias("SalesChange"), pct.cast(MONEY_SUM).alias("YoYChangePct"))
            .orderBy("SalesPersonName", "CurrentYear", "SalesPersonID"))


def salesperson_next_year(gold: Gold, dept: str = "Sales") -> DataFrame:
    """Each rep's yearly sales beside the next year in which they sold."""
    y = rep_yearly_sales(gold, dept)
    return (y.select("SalesPersonID", "SalesPersonName", "OrderYear", "YearlySales",
                     next_in_group("YearlySales", ["SalesPersonID"], ["OrderYear"])
                     .alias("NextYearSales"))
            .orderBy("SalesPersonName", "OrderYear", "SalesPersonID"))


def category_totals(gold: Gold) -> DataFrame:
    """Sales, units and distinct orders per category."""
    f = fact_with_products(gold)
    return f.groupBy("Category").agg(
        total_sales().alias("CategorySales"),
        total_units().alias("CategoryQuantity"),
        distinct_count("OrderID").alias("CategoryOrders"))


def category_contribution(gold: Gold) -> DataFrame:
    """Each category's share of all sales (the total is a window over categories)."""
    c = category_totals(gold)
    grand = group_total("CategorySales").cast(MONEY_SUM)
    c = c.withColumn("GrandTotalSales", grand)
    pct = money_ratio(F.col("CategorySales"), F.col("GrandTotalSales"), den_scale=2,
                      multiplier=100)
    return (c.select("Category", "CategorySales", "CategoryQuantity", "CategoryOrders",
                     "GrandTotalSales", pct.alias("SalesContributionPct"),
                     pct.alias("SalesContributionPct_Window"))
            .orderBy(F.desc("SalesContributionPct"), "Category"))


def product_share_of_category(gold: Gold) -> DataFrame:
    """Each product name's sales and share of its category's sales."""
    f = fact_with_products(gold)
    p = f.groupBy("Category", "Product").agg(total_sales().alias("ProductSales"))
    p = p.withColumn("CategoryTotalSales", group_total("ProductSales", ["Category"]).cast(MONEY_SUM))
    return (p.withColumn("PctOfCategorySales",
                         money_ratio(F.col("ProductSales"), F.col("CategoryTotalSales"),
                                     den_scale=2, multiplier=100))
            .orderBy("Category", F.desc("PctOfCategorySales"), "Product"))


def segment_overview(gold: Gold) -> DataFrame:
    """Score spread per value segment recomputed from the score."""
    c = gold.customers.withColumn("ValueSegment", value_segment("Score"))
    return _score_spread(c, "ValueSegment")


def segment_revenue(gold: Gold) -> DataFrame:
    """Per segment, counting customers who never ordered.

    The fact is joined to the customer segment first (an inner join that
    adaptive execution can broadcast or split by hot customer), and
    customers per segment are counted on the dimension alone.  That is the
    same result as a customer-preserving outer join, without an outer join
    whose skewed side cannot be split.
    """
    c = gold.customers
    people = c.groupBy("CustomerValueSegment").agg(
        F.count(F.lit(1)).cast("bigint").alias("CustomerCount"))
    bought = (gold.fact.join(c.select("CustomerID", "CustomerValueSegment"), "CustomerID")
              .groupBy("CustomerValueSegment").agg(
                  distinct_count("OrderID").alias("TotalOrders"),
                  total_sales().alias("TotalSales")))
    out = people.join(bought, "CustomerValueSegment", "left").select(
        "CustomerValueSegment", "CustomerCount",
        F.coalesce("TotalOrders", F.lit(0)).cast("bigint").alias("TotalOrders"),
        F.coalesce("TotalSales", F.lit(0)).cast(MONEY_SUM).alias("TotalSales"))
    return (out.withColumn("AvgSalesPerCustomer",
                           money_ratio(F.col("TotalSales"), F.col("CustomerCount")))
            .orderBy(segment_position("CustomerValueSegment")))


def customer_rank_in_segment(gold: Gold) -> DataFrame:
    """Rank customers by score within their segment; ties share a rank."""
    c = gold.customers.select("CustomerValueSegment", "CustomerID", "FullName", "Country", "Score")
    ranked = rank_by_count_above(c, "CustomerValueSegment", "Score", "RankWithinSegment")
    return ranked.select("CustomerValueSegment", "RankWithinSegment", "CustomerID", "FullName",
                         "Country", "Score")


def monthly_sales_summary(gold: Gold) -> DataFrame:
    """The published monthly summary (no row order)."""
    return monthly(gold.fact).select("OrderYear", "OrderMonth",
                                     F.col("OrderCount").alias("TotalOrders"),
                                     "TotalQuantity", "TotalSales")
