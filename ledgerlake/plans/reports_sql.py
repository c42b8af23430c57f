"""Reference SQL of the reports and dashboard datasets, for DuckDB.

Each constant is a complete statement over the raw feeds (registered as
views under their own names), built on the model in
:mod:`ledgerlake.plans.model_sql`.  The tests compare every Spark report
with its statement here.
"""

from __future__ import annotations

from ledgerlake.plans.model_sql import fold, int_mean, money_ratio, with_model


def _names(cte: str, col: str, source: str) -> str:
    """CTE mapping each spelling of ``col`` to its group's smallest spelling."""
    return (f", {cte} AS (SELECT {col} AS spelling, min({col}) OVER (PARTITION BY {fold(col)}) "
            f"AS name FROM (SELECT DISTINCT {col} FROM {source} WHERE {col} IS NOT NULL))")


_PRODUCT_NAMES = (_names("cat_names", "Category", "dim_products")
                  + _names("prod_names", "Product", "dim_products")
                  + """, named_products AS (
  SELECT p.ProductID, pn.name AS Product, cn.name AS Category, p.Price
  FROM dim_products p JOIN cat_names cn ON p.Category = cn.spelling
  JOIN prod_names pn ON p.Product = pn.spelling),
fp AS (SELECT f.*, np.Product, np.Category, np.Price FROM fact_orders f
       JOIN named_products np USING (ProductID))""")

COUNTRY_NAMES = (_names("country_names", "Country", "dim_customers")
                  + """, fc AS (SELECT f.*, cn.name AS Country, c.CustomerValueSegment
       FROM fact_orders f JOIN dim_customers c USING (CustomerID)
       JOIN country_names cn ON c.Country = cn.spelling)""")

_DEPARTMENT_NAMES = (_names("dept_names", "Department", "dim_employees")
                     + """, named_employees AS (
  SELECT e.* EXCLUDE (Department), dn.name AS Department FROM dim_employees e
  JOIN dept_names dn ON e.Department = dn.spelling)""")

_REPS = """, reps AS (SELECT EmployeeID, FullName FROM dim_employees
  WHERE lower(strip_accents(trim(Department, ' '))) = 'sales'),
rep_years AS (
  SELECT f.SalesPersonID, r.FullName, f.OrderYear, CAST(sum(f.Sales) AS DECIMAL(22,2)) AS YearlySales
  FROM fact_orders f JOIN reps r ON f.SalesPersonID = r.EmployeeID
  GROUP BY f.SalesPersonID, r.FullName, f.OrderYear)"""

ORDER_DATE_RANGE_SQL = with_model("""
SELECT 'Order Date Range' AS Metric, min(OrderDate) AS MinOrderDate, max(OrderDate) AS MaxOrderDate,
       CAST(max(OrderDate) - min(OrderDate) AS INTEGER) AS TotalDaysSpan
FROM fact_orders""")

SHIPPING_LAG_SQL = with_model("""
SELECT OrderID, ProductID, OrderDate, ShipDate, CAST(ShipDate - OrderDate AS INTEGER) AS DaysToShip
FROM fact_orders""")

EMPLOYEE_AGES_SQL = with_model(f"""
SELECT EmployeeID, FullName, Department, BirthDate, Age,
       CAST(DATE '2025-01-01' - BirthDate AS INTEGER) AS DaysSinceBirth,
       {int_mean("(DATE '2025-01-01' - BirthDate) * 100", "36525", 1)} AS AgeInYears
FROM dim_employees""")

AGE_BY_DEPARTMENT_SQL = with_model(_DEPARTMENT_NAMES + f"""
SELECT Department, CAST(count(*) AS BIGINT) AS EmployeeCount,
       {int_mean("sum(Age)", "count(Age)", 1)} AS AvgAge, min(Age) AS MinAge, max(Age) AS MaxAge
FROM named_employees GROUP BY Department""")

ORDERS_BY_YEAR_SQL = with_model("""
SELECT OrderYear, CAST(count(DISTINCT OrderID) AS BIGINT) AS TotalOrders,
       min(OrderDate) AS FirstOrderInYear, max(OrderDate) AS LastOrderInYear
FROM fact_orders GROUP BY OrderYear""")

BUSINESS_KPIS_SQL = with_model(f"""
SELECT CAST(sum(f.Sales) AS DECIMAL(22,2)) AS TotalSales,
       CAST(sum(f.Quantity) AS BIGINT) AS TotalQuantitySold,
       CAST(count(DISTINCT f.OrderID) AS BIGINT) AS TotalOrders,
       CAST(count(DISTINCT f.CustomerID) AS BIGINT) AS UniqueCustomers,
       {money_ratio("sum(p.Price)", "count(p.Price)")} AS AvgProductPrice
FROM fact_orders f JOIN dim_products p USING (ProductID)""")

SALES_BY_STATUS_SQL = with_model(_names("status_names", "OrderStatus", "fact_orders") + f"""
SELECT s.name AS OrderStatus, CAST(count(DISTINCT f.OrderID) AS BIGINT) AS OrderCount,
       CAST(sum(f.Quantity) AS BIGINT) AS TotalQuantity,
       CAST(sum(f.Sales) AS DECIMAL(22,2)) AS TotalSales,
       {money_ratio("sum(f.Sales)", "count(f.Sales)")} AS AvgOrderLineSales
FROM fact_orders f JOIN status_names s ON f.OrderStatus = s.spelling GROUP BY s.name""")

SALES_BY_SOURCE_SQL = with_model("""
SELECT SourceSystem, CAST(count(DISTINCT OrderID) AS BIGINT) AS OrderCount,
       CAST(sum(Sales) AS DECIMAL(22,2)) AS TotalSales, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity
FROM fact_orders GROUP BY SourceSystem""")

CATEGORY_PERFORMANCE_SQL = with_model(_PRODUCT_NAMES + f"""
SELECT Category, CAST(count(DISTINCT ProductID) AS BIGINT) AS ProductCount,
       CAST(sum(Quantity) AS BIGINT) AS UnitsSold, CAST(sum(Sales) AS DECIMAL(22,2)) AS TotalSales,
       {money_ratio("sum(Price)", "count(Price)")} AS AvgCategoryPrice
FROM fp GROUP BY Category""")

SALES_BY_COUNTRY_SQL = with_model(COUNTRY_NAMES + f"""
SELECT Country, CAST(count(DISTINCT CustomerID) AS BIGINT) AS CustomerCount,
       CAST(count(DISTINCT OrderID) AS BIGINT) AS OrderCount,
       CAST(sum(Sales) AS DECIMAL(22,2)) AS TotalSales,
       {money_ratio("sum(Sales)", "count(DISTINCT OrderID)")} AS AvgSalesPerOrder
FROM fc GROUP BY Country""")

SALARY_BY_DEPARTMENT_SQL = with_model(_DEPARTMENT_NAMES + f"""
SELECT Department, CAST(count(*) AS BIGINT) AS Headcount,
       {money_ratio("sum(Salary)", "count(Salary)")} AS AvgSalary,
       min(Salary) AS MinSalary, max(Salary) AS MaxSalary,
       CAST(sum(Salary) AS DECIMAL(22,2)) AS TotalPayroll
FROM named_employees GROUP BY Department""")

SALES_BY_SALESPERSON_SQL = with_model("""
SELECT e.EmployeeID, e.FullName, e.Department, CAST(count(DISTINCT f.OrderID) AS BIGINT) AS OrdersHandled,
       CAST(sum(f.Quantity) AS BIGINT) AS UnitsSold, CAST(sum(f.Sales) AS DECIMAL(22,2)) AS TotalSales
FROM fact_orders f JOIN dim_employees e ON f.SalesPersonID = e.EmployeeID
GROUP BY e.EmployeeID, e.FullName, e.Department""")

SEGMENT_DISTRIBUTION_SQL = with_model(f"""
SELECT CustomerValueSegment, CAST(count(*) AS BIGINT) AS CustomerCount,
       {int_mean("sum(Score)", "count(Score)", 1)} AS AvgScore, min(Score) AS MinScore, max(Score) AS MaxScore
FROM dim_customers GROUP BY CustomerValueSegment""")

SALES_BY_PRODUCT_SQL = with_model(_PRODUCT_NAMES + """
SELECT Category, Product, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
       CAST(sum(Sales) AS DECIMAL(22,2)) AS TotalSales
FROM fp GROUP BY Category, Product""")

MONTHLY_SALES_TREND_SQL = with_model("""
SELECT OrderYear, OrderMonth, OrderYear || '-' || lpad(CAST(OrderMonth AS VARCHAR), 2, '0') AS YearMonth,
       CAST(count(DISTINCT OrderID) AS BIGINT) AS OrderCount, CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
       CAST(sum(Sales) AS DECIMAL(22,2)) AS TotalSales
FROM fact_orders GROUP BY OrderYear, OrderMonth""")

YEARLY_SALES_TREND_SQL = with_model(f"""
SELECT OrderYear, CAST(count(DISTINCT OrderID) AS BIGINT) AS OrderCount,
       CAST(sum(Quantity) AS BIGINT) AS TotalQuantity, CAST(sum(Sales) AS DECIMAL(22,2)) AS TotalSales,
       {money_ratio("sum(Sales)", "count(DISTINCT OrderID)")} AS AvgSalesPerOrder
FROM fact_orders GROUP BY OrderYear""")

_MONTHLY = """, m AS (SELECT OrderYear, OrderMonth,
  OrderYear || '-' || lpad(CAST(OrderMonth AS VARCHAR), 2, '0') AS YearMonth,
  CAST(sum(Sales) AS DECIMAL(22,2)) AS MonthlySales, CAST(count(DISTINCT OrderID) AS BIGINT) AS OrderCount
  FROM fact_orders GROUP BY OrderYear, OrderMonth)"""

RUNNING_TOTAL_BY_YEAR_SQL = with_model(_MONTHLY + """
SELECT OrderYear, OrderMonth, YearMonth, MonthlySales,
       CAST(sum(MonthlySales) OVER (PARTITION BY OrderYear ORDER BY OrderMonth
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS RunningTotalSalesByYear
FROM m""")

_MOVING = ("sum(MonthlySales) OVER (ORDER BY OrderYear, OrderMonth ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)",
           "count(MonthlySales) OVER (ORDER BY OrderYear, OrderMonth ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)")

MOVING_AVERAGE_SALES_SQL = with_model(_MONTHLY + f"""
SELECT OrderYear, OrderMonth, YearMonth, MonthlySales,
       {money_ratio(_MOVING[0], _MOVING[1])} AS MovingAvg3MonthSales
FROM m""")

SALESPERSON_YOY_SQL = with_model(_REPS + """, lagged AS (
  SELECT *, lag(OrderYear) OVER w AS PreviousYear, lag(YearlySales) OVER w AS PreviousYearSales
  FROM rep_years WINDOW w AS (PARTITION BY SalesPersonID ORDER BY OrderYear))
SELECT SalesPersonID, FullName AS SalesPersonName, OrderYear AS CurrentYear,
       YearlySales AS CurrentYearSales, PreviousYear, PreviousYearSales,
       CAST(YearlySales - coalesce(PreviousYearSales, 0) AS DECIMAL(22,2)) AS SalesChange,
       CASE WHEN PreviousYearSales IS NULL OR PreviousYearSales = 0 THEN NULL ELSE """
                                 + money_ratio("YearlySales - PreviousYearSales", "PreviousYearSales",
                                               den_scale=2, multiplier=100) + """ END AS YoYChangePct
FROM lagged""")

SALESPERSON_NEXT_YEAR_SQL = with_model(_REPS + """
SELECT SalesPersonID, FullName AS SalesPersonName, OrderYear, YearlySales,
       lead(YearlySales) OVER (PARTITION BY SalesPersonID ORDER BY OrderYear) AS NextYearSales
FROM rep_years""")

CATEGORY_CONTRIBUTION_SQL = with_model(_PRODUCT_NAMES + """, c AS (
  SELECT Category, CAST(sum(Sales) AS DECIMAL(22,2)) AS CategorySales,
         CAST(sum(Quantity) AS BIGINT) AS CategoryQuantity,
         CAST(count(DISTINCT OrderID) AS BIGINT) AS CategoryOrders
  FROM fp GROUP BY Category),
g AS (SELECT CAST(sum(Sales) AS DECIMAL(22,2)) AS GrandTotalSales FROM fact_orders)
SELECT Category, CategorySales, CategoryQuantity, CategoryOrders, GrandTotalSales, """
                                       + money_ratio("CategorySales", "GrandTotalSales", den_scale=2,
                                                     multiplier=100)
                                       + " AS SalesContributionPct, "
                                       + money_ratio("CategorySales", "GrandTotalSales", den_scale=2,
                                                     multiplier=100)
                                       + " AS SalesContributionPct_Window FROM c, g")

PRODUCT_SHARE_OF_CATEGORY_SQL = with_model(_PRODUCT_NAMES + """, p AS (
  SELECT Category, Product, CAST(sum(Sales) AS DECIMAL(22,2)) AS ProductSales FROM fp
  GROUP BY Category, Product),
q AS (SELECT *, CAST(sum(ProductSales) OVER (PARTITION BY Category) AS DECIMAL(22,2)) AS CategoryTotalSales
      FROM p)
SELECT Category, Product, ProductSales, CategoryTotalSales, """
                                           + money_ratio("ProductSales", "CategoryTotalSales",
                                                         den_scale=2, multiplier=100)
                                           + " AS PctOfCategorySales FROM q")

SEGMENT_OVERVIEW_SQL = with_model(f"""
SELECT CASE WHEN Score >= 80 THEN 'High' WHEN Score >= 50 THEN 'Medium' ELSE 'Low' END AS ValueSegment,
       CAST(count(*) AS BIGINT) AS CustomerCount, {int_mean("sum(Score)", "count(Score)", 1)} AS AvgScore,
       min(Score) AS MinScore, max(Score) AS MaxScore
FROM dim_customers GROUP BY 1""")

SEGMENT_REVENUE_SQL = with_model("""
, seg AS (
  SELECT c.CustomerValueSegment, CAST(count(DISTINCT c.CustomerID) AS BIGINT) AS CustomerCount,
         CAST(count(DISTINCT f.OrderID) AS BIGINT) AS TotalOrders,
         CAST(coalesce(sum(f.Sales), 0) AS DECIMAL(22,2)) AS TotalSales
  FROM dim_customers c LEFT JOIN fact_orders f USING (CustomerID) GROUP BY c.CustomerValueSegment)
SELECT *, """ + money_ratio("TotalSales", "CustomerCount") + " AS AvgSalesPerCustomer FROM seg")

CUSTOMER_RANK_IN_SEGMENT_SQL = with_model("""
SELECT CustomerValueSegment,
       CAST(rank() OVER (PARTITION BY CustomerValueSegment ORDER BY Score DESC) AS INTEGER) AS RankWithinSegment,
       CustomerID, FullName, Country, Score
FROM dim_customers""")

MONTHLY_SALES_SUMMARY_SQL = with_model("""
SELECT OrderYear, OrderMonth, CAST(count(DISTINCT OrderID) AS BIGINT) AS TotalOrders,
       CAST(sum(Quantity) AS BIGINT) AS TotalQuantity, CAST(sum(Sales) AS DECIMAL(22,2)) AS TotalSales
FROM fact_orders GROUP BY OrderYear, OrderMonth""")

# ------------------------------------------------------------ dashboard

DASH_KPIS_SQL = with_model("""
SELECT CAST(sum(Sales) AS DECIMAL(22,2)) AS total_sales, CAST(sum(Quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT OrderID) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS unique_customers
FROM fact_orders""")

DASH_MONTHLY_SALES_SQL = with_model(_MONTHLY + """
SELECT YearMonth AS year_month, MonthlySales AS total_sales, OrderCount AS order_count FROM m""")

DASH_MOVING_AVERAGE_SQL = with_model(_MONTHLY + f"""
SELECT YearMonth AS year_month, MonthlySales AS total_sales, OrderCount AS order_count,
       {money_ratio(_MOVING[0], _MOVING[1])} AS moving_avg_3m
FROM m""")

_CATEGORY_SALES = _PRODUCT_NAMES + """, cs AS (
  SELECT Category, CAST(sum(Sales) AS DECIMAL(22,2)) AS category_sales,
         CAST(sum(Quantity) AS BIGINT) AS category_quantity FROM fp GROUP BY Category)"""

DASH_CATEGORY_SALES_SQL = with_model(_CATEGORY_SALES + " SELECT * FROM cs")

DASH_CATEGORY_SHARE_SQL = with_model(_CATEGORY_SALES + """
SELECT Category, category_sales, category_quantity, """
                                     + money_ratio("category_sales", "sum(category_sales) OVER ()",
                                                   den_scale=2, out_scale=1, multiplier=100,
                                                   out_type="DECIMAL(22,1)") + " AS pct FROM cs")

DASH_COUNTRY_SALES_SQL = with_model(COUNTRY_NAMES + """
SELECT Country, CAST(sum(Sales) AS DECIMAL(22,2)) AS total_sales,
       CAST(count(DISTINCT OrderID) AS BIGINT) AS order_count
FROM fc GROUP BY Country""")

DASH_SEGMENTS_SQL = with_model(f"""
SELECT CustomerValueSegment AS segment, CAST(count(*) AS BIGINT) AS customer_count,
       {int_mean("sum(Score)", "count(Score)", 1)} AS avg_score
FROM dim_customers GROUP BY CustomerValueSegment""")

_DASH_YOY = _REPS + """, dy AS (
  SELECT SalesPersonID, FullName AS sales_person, OrderYear, YearlySales AS yearly_sales,
         lag(YearlySales) OVER (PARTITION BY SalesPersonID ORDER BY OrderYear) AS previous_year_sales
  FROM rep_years)"""

DASH_SALESPERSON_YOY_SQL = with_model(_DASH_YOY + " SELECT * FROM dy")

DASH_YOY_CHANGE_SQL = with_model(_DASH_YOY + """
SELECT *, CASE WHEN previous_year_sales > 0 THEN """
                                 + money_ratio("yearly_sales - previous_year_sales",
                                               "previous_year_sales", den_scale=2, out_scale=1,
                                               multiplier=100, out_type="DECIMAL(22,1)")
                                 + " END AS yoy_change_pct FROM dy")

_RUNNING = _MONTHLY + """, rt AS (
  SELECT OrderYear, YearMonth AS year_month, MonthlySales AS monthly_sales,
         CAST(sum(MonthlySales) OVER (PARTITION BY OrderYear ORDER BY OrderMonth
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_total
  FROM m)"""

DASH_RUNNING_TOTAL_SQL = with_model(_RUNNING + " SELECT year_month, monthly_sales, running_total FROM rt")

RUNNING_TOTAL_FOR_YEAR_SQL = with_model(
    _RUNNING + " SELECT year_month, monthly_sales, running_total FROM rt WHERE OrderYear = 2024")

DASH_SALARY_SQL = with_model(_DEPARTMENT_NAMES + f"""
SELECT Department, CAST(count(*) AS BIGINT) AS headcount,
       {money_ratio("sum(Salary)", "count(Salary)")} AS avg_salary
FROM named_employees GROUP BY Department""")

TOP_PRODUCTS_SQL = with_model(_PRODUCT_NAMES + """
SELECT Product, Category, CAST(sum(Quantity) AS BIGINT) AS units_sold,
       CAST(sum(Sales) AS DECIMAL(22,2)) AS total_sales
FROM fp GROUP BY Product, Category
ORDER BY total_sales DESC, Product, Category LIMIT 10""")

ORDER_YEARS_SQL = with_model("SELECT DISTINCT OrderYear FROM fact_orders")

SALESPERSON_YEAR_MATRIX_SQL = with_model(_DASH_YOY + ", " + """names AS (SELECT DISTINCT sales_person FROM dy)
SELECT n.sales_person, """ + ", ".join(
    f"CAST(coalesce((SELECT sum(yearly_sales) FROM dy WHERE dy.sales_person = n.sales_person "
    f"AND OrderYear = {y}), 0) AS DECIMAL(22,2)) AS \"{y}\"" for y in range(2019, 2026)) + " FROM names n")

REPORT_SQL = {
    "order_date_range": ORDER_DATE_RANGE_SQL,
    "shipping_lag": SHIPPING_LAG_SQL,
    "employee_ages": EMPLOYEE_AGES_SQL,
    "age_by_department": AGE_BY_DEPARTMENT_SQL,
    "orders_by_year": ORDERS_BY_YEAR_SQL,
    "business_kpis": BUSINESS_KPIS_SQL,
    "sales_by_status": SALES_BY_STATUS_SQL,
    "sales_by_source": SALES_BY_SOURCE_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL,
    "sales_by_country": SALES_BY_COUNTRY_SQL,
    "salary_by_department": SALARY_BY_DEPARTMENT_SQL,
    "sales_by_salesperson": SALES_BY_SALESPERSON_SQL,
    "segment_distribution": SEGMENT_DISTRIBUTION_SQL,
    "sales_by_product": SALES_BY_PRODUCT_SQL,
    "monthly_sales_trend": MONTHLY_SALES_TREND_SQL,
    "yearly_sales_trend": YEARLY_SALES_TREND_SQL,
    "running_total_by_year": RUNNING_TOTAL_BY_YEAR_SQL,
    "moving_average_sales": MOVING_AVERAGE_SALES_SQL,
    "salesperson_yoy": SALESPERSON_YOY_SQL,
    "salesperson_next_year": SALESPERSON_NEXT_YEAR_SQL,
    "category_contribution": CATEGORY_CONTRIBUTION_SQL,
    "product_share_of_category": PRODUCT_SHARE_OF_CATEGORY_SQL,
    "segment_overview": SEGMENT_OVERVIEW_SQL,
    "segment_revenue": SEGMENT_REVENUE_SQL,
    "customer_rank_in_segment": CUSTOMER_RANK_IN_SEGMENT_SQL,
    "monthly_sales_summary": MONTHLY_SALES_SUMMARY_SQL,
    "dash_kpis": DASH_KPIS_SQL,
    "dash_monthly_sales": DASH_MONTHLY_SALES_SQL,
    "dash_moving_average": DASH_MOVING_AVERAGE_SQL,
    "dash_category_sales": DASH_CATEGORY_SALES_SQL,
    "dash_category_share": DASH_CATEGORY_SHARE_SQL,
    "dash_country_sales": DASH_COUNTRY_SALES_SQL,
    "dash_segments": DASH_SEGMENTS_SQL,
    "dash_salesperson_yoy": DASH_SALESPERSON_YOY_SQL,
    "dash_yoy_change": DASH_YOY_CHANGE_SQL,
    "dash_running_total": DASH_RUNNING_TOTAL_SQL,
    "running_total_for_year": RUNNING_TOTAL_FOR_YEAR_SQL,
    "dash_salary": DASH_SALARY_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "order_years": ORDER_YEARS_SQL,
    "salesperson_year_matrix": SALESPERSON_YEAR_MATRIX_SQL,
}

SALES_BY_SEGMENT_AND_COUNTRY_SQL = with_model(COUNTRY_NAMES + """, g AS (
  SELECT CustomerValueSegment, Country, CAST(count(DISTINCT CustomerID) AS BIGINT) AS Buyers,
         CAST(count(DISTINCT OrderID) AS BIGINT) AS Orders, CAST(sum(Sales) AS DECIMAL(22,2)) AS TotalSales
  FROM fc GROUP BY CustomerValueSegment, Country)
SELECT *, """ + money_ratio("TotalSales", "sum(TotalSales) OVER (PARTITION BY CustomerValueSegment)",
                            den_scale=2, multiplier=100) + " AS ShareOfSegmentPct FROM g")

# On correct reports every total equals the fact's total.
SALES_TOTAL_RECONCILIATION_SQL = with_model("""
, t AS (SELECT CAST(sum(Sales) AS DECIMAL(22,2)) AS fact_total FROM fact_orders)
SELECT r.report, t.fact_total AS report_total, t.fact_total, true AS agrees
FROM (VALUES ('business_kpis'), ('sales_by_status'), ('sales_by_source'), ('category_performance'),
             ('sales_by_country'), ('sales_by_salesperson'), ('sales_by_product'),
             ('monthly_sales_trend'), ('yearly_sales_trend'), ('category_contribution'),
             ('segment_revenue')) r(report), t""")

REPORT_SQL["sales_by_segment_and_country"] = SALES_BY_SEGMENT_AND_COUNTRY_SQL
REPORT_SQL["sales_total_reconciliation"] = SALES_TOTAL_RECONCILIATION_SQL
