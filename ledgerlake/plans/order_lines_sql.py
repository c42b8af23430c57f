"""Reference SQL of the service, backlog and product-pair reports, for DuckDB over the raw tables.

Days of service and of waiting are counted one by one here, where the Spark
jobs work with periods and running sums.
"""

from __future__ import annotations

from ledgerlake.plans.model_sql import _date, fold, half_up, money_ratio, with_model

_STRETCHES = f"""
, stretches AS (
  SELECT EmployeeID, {_date('HireDate')} AS hired, {_date('LeaveDate')} AS gone,
         LeaveDate IS NULL OR trim(LeaveDate, ' ') = '' AS stays
  FROM employment_feed)
, counted AS (SELECT * FROM stretches WHERE hired IS NOT NULL AND (stays OR gone > hired))"""

EMPLOYEE_TENURE_SQL = with_model(f"""{_STRETCHES}
, mine AS (SELECT * FROM counted WHERE hired <= DATE '2025-01-01')
, days AS (SELECT EmployeeID, count(DISTINCT d) AS n FROM (
    SELECT EmployeeID, unnest(range(hired, least(coalesce(gone, DATE '2025-01-01'), DATE '2025-01-01'), INTERVAL 1 DAY)) AS d
    FROM mine) GROUP BY EmployeeID)
, spans AS (SELECT EmployeeID, min(hired) AS FirstHired, bool_or(stays OR gone > DATE '2025-01-01') AS Employed
            FROM mine GROUP BY EmployeeID)
, served AS (SELECT s.*, coalesce(d.n, 0) AS n FROM spans s LEFT JOIN days d USING (EmployeeID))
SELECT e.EmployeeID, e.FullName, e.Department, s.FirstHired, CAST(s.n AS INTEGER) AS ServiceDays,
       CAST(CAST({half_up('s.n * 1000', '36525')} AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) AS ServiceYears,
       coalesce(s.Employed, false) AS Employed
FROM dim_employees e LEFT JOIN served s USING (EmployeeID)""")

SALES_BY_TENURE_SQL = with_model(f"""{_STRETCHES}
, days AS (SELECT EmployeeID, CAST(d AS DATE) AS d, row_number() OVER (PARTITION BY EmployeeID ORDER BY d) AS n FROM (
    SELECT DISTINCT EmployeeID, unnest(range(hired, least(coalesce(gone, DATE '2026-01-01'), DATE '2026-01-01'), INTERVAL 1 DAY)) AS d
    FROM counted))
, firsts AS (SELECT EmployeeID, min(hired) AS hired FROM counted GROUP BY EmployeeID)
, lines AS (
  SELECT f.SalesPersonID, f.OrderID, f.Sales, CASE WHEN h.hired <= f.OrderDate THEN coalesce(d.n, 0) END AS served
  FROM fact_orders f LEFT JOIN firsts h ON h.EmployeeID = f.SalesPersonID
  ASOF LEFT JOIN days d ON d.EmployeeID = f.SalesPersonID AND d.d < f.OrderDate)
, years AS (
  SELECT CAST(served * 100 // 36525 AS INTEGER) AS ServiceYear, count(DISTINCT SalesPersonID) AS SellerCount,
         count(DISTINCT OrderID) AS OrderCount, CAST(sum(Sales) AS DECIMAL(22,2)) AS TotalSales
  FROM lines GROUP BY ALL)
SELECT *, {money_ratio('TotalSales', 'OrderCount')} AS AvgSalesPerOrder FROM years""")

OPEN_ORDER_BACKLOG_SQL = with_model(f"""
, calendar AS (SELECT CAST(unnest(range(min(OrderDate), max(OrderDate) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS Day
               FROM fact_orders)
, waiting AS (SELECT OrderDate, coalesce(ShipDate, DATE '9999-12-31') AS ShipDate, Quantity, Sales FROM fact_orders
              WHERE ShipDate IS NOT NULL OR {fold('OrderStatus')} IN ('processing', 'pending'))
SELECT Day, count(w.OrderDate) AS OpenLines, CAST(coalesce(sum(w.Quantity), 0) AS BIGINT) AS OpenUnits,
       CAST(coalesce(sum(w.Sales), 0) AS DECIMAL(22,2)) AS OpenSales
FROM calendar LEFT JOIN waiting w ON w.OrderDate <= Day AND w.ShipDate > Day GROUP BY Day""")

PRODUCTS_BOUGHT_TOGETHER_SQL = with_model("""
, orders AS (SELECT ProductID, count(DISTINCT OrderID) AS n FROM fact_orders GROUP BY ProductID)
, pairs AS (SELECT a.ProductID AS ProductA, b.ProductID AS ProductB, count(DISTINCT a.OrderID) AS OrdersTogether
            FROM fact_orders a JOIN fact_orders b ON a.OrderID = b.OrderID AND a.ProductID < b.ProductID GROUP BY ALL)
SELECT ProductA, ProductB, OrdersTogether, a.n AS OrdersA, b.n AS OrdersB,
       CAST(OrdersTogether AS DOUBLE) * (SELECT count(DISTINCT OrderID) FROM fact_orders) / (CAST(a.n AS DOUBLE) * b.n) AS Lift
FROM pairs JOIN orders a ON a.ProductID = ProductA JOIN orders b ON b.ProductID = ProductB""")

ORDER_LINE_SQL = {
    "employee_tenure": EMPLOYEE_TENURE_SQL,
    "sales_by_tenure": SALES_BY_TENURE_SQL,
    "open_order_backlog": OPEN_ORDER_BACKLOG_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
}
