"""Reference SQL of the pattern reports, for DuckDB over the raw tables: every pair and every set is compared."""

from __future__ import annotations

from ledgerlake.plans.model_sql import fold, with_model

SALES_CUBE_SQL = with_model(f"""
, countries AS (SELECT {fold('Country')} AS k, min(Country) AS Country FROM dim_customers GROUP BY k)
, categories AS (SELECT {fold('Category')} AS k, min(Category) AS Category FROM dim_products GROUP BY k)
SELECT n.Country, g.Category, f.OrderYear, count(DISTINCT f.CustomerID) AS BuyerCount, count(DISTINCT f.OrderID) AS OrderCount,
       CAST(sum(f.Quantity) AS BIGINT) AS TotalQuantity, CAST(sum(f.Sales) AS DECIMAL(22,2)) AS TotalSales
FROM fact_orders f JOIN dim_customers c USING (CustomerID) JOIN countries n ON n.k = {fold('c.Country')}
JOIN dim_products p USING (ProductID) JOIN categories g ON g.k = {fold('p.Category')}
GROUP BY CUBE (n.Country, g.Category, f.OrderYear)""")

TIME_TO_NEXT_ORDER_SQL = with_model("""
, days AS (SELECT DISTINCT CustomerID, OrderDate AS d FROM fact_orders)
, nexts AS (SELECT *, lead(d) OVER (PARTITION BY CustomerID ORDER BY d) AS e FROM days)
, waits AS (SELECT c.CustomerValueSegment AS s, coalesce(e, (SELECT max(OrderDate) FROM fact_orders)) - d AS n, e IS NOT NULL AS ended
            FROM nexts JOIN dim_customers c USING (CustomerID))
, ends AS (SELECT s, n, count(*) AS reordered FROM waits WHERE ended GROUP BY ALL)
, risks AS (SELECT e.s, e.n, e.reordered, (SELECT count(*) FROM waits w WHERE w.s = e.s AND w.n >= e.n) AS at_risk FROM ends e)
SELECT s AS CustomerValueSegment, CAST(n AS INTEGER) AS Days, at_risk AS AtRisk, reordered AS Reordered,
       product(1 - reordered / at_risk) OVER (PARTITION BY s ORDER BY n) AS StillWaiting FROM risks""")

UNUSUAL_SALES_DAYS_SQL = with_model("""
, calendar AS (SELECT CAST(unnest(range(min(OrderDate), max(OrderDate) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS Day FROM fact_orders)
, sums AS (SELECT OrderDate, sum(Sales) AS s FROM fact_orders GROUP BY OrderDate)
, days AS (SELECT Day, coalesce(s, 0) AS s, concat(year(Day), '-', quarter(Day), '-', dayofweek(Day)) AS k
           FROM calendar LEFT JOIN sums ON OrderDate = Day)
, typical AS (SELECT k, median(CAST(s AS DOUBLE)) AS m FROM days GROUP BY k)
, spreads AS (SELECT k, m, median(abs(CAST(s AS DOUBLE) - m)) AS w FROM days JOIN typical USING (k) GROUP BY k, m)
SELECT Day, CAST(s AS DECIMAL(22,2)) AS DaySales, m AS TypicalSales, w AS Spread, (CAST(s AS DOUBLE) - m) / w AS Deviation
FROM days JOIN spreads USING (k) WHERE w > 0 AND abs(CAST(s AS DOUBLE) - m) > 5 * w""")

FREQUENT_BASKETS_SQL = with_model("""
, lines AS (SELECT DISTINCT OrderID, ProductID FROM fact_orders)
, total AS (SELECT count(DISTINCT OrderID) AS n FROM lines)
, sets AS (
  SELECT OrderID, [ProductID] AS items FROM lines
  UNION ALL
  SELECT s.OrderID, list_append(s.items, l.ProductID) FROM sets s JOIN lines l ON l.OrderID = s.OrderID AND l.ProductID > s.items[-1])
SELECT items AS Products, count(*) AS Orders, count(*) / (SELECT n FROM total) AS OrderShare
FROM sets WHERE len(items) >= 3 GROUP BY items HAVING count(*) * 1000 >= 2 * (SELECT n FROM total)""").replace("WITH", "WITH RECURSIVE", 1)

PRODUCT_RECOMMENDATIONS_SQL = with_model("""
, lines AS (SELECT DISTINCT OrderID, ProductID FROM fact_orders)
, sold AS (SELECT ProductID, count(*) AS n FROM lines GROUP BY ProductID)
, pulls AS (SELECT a.ProductID AS q, b.ProductID AS p, CAST(round(count(*)::DECIMAL(18,0) / any_value(n), 6) AS DECIMAL(22,6)) AS pull
            FROM lines a JOIN lines b ON a.OrderID = b.OrderID AND a.ProductID != b.ProductID JOIN sold ON sold.ProductID = a.ProductID GROUP BY ALL)
, bought AS (SELECT DISTINCT CustomerID, ProductID FROM fact_orders)
, scores AS (SELECT CustomerID, p, sum(pull) AS s FROM bought JOIN pulls ON q = ProductID
             WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.CustomerID = bought.CustomerID AND b.ProductID = p) GROUP BY ALL)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY s DESC, p) AS r FROM scores)
SELECT CustomerID, CAST(r AS INTEGER) AS Rank, p AS ProductID, Product, CAST(s AS DECIMAL(22,6)) AS Score
FROM ranked JOIN dim_products ON ProductID = p WHERE r <= 5""")

PATTERN_SQL = {
    "product_recommendations": PRODUCT_RECOMMENDATIONS_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "time_to_next_order": TIME_TO_NEXT_ORDER_SQL,
    "unusual_sales_days": UNUSUAL_SALES_DAYS_SQL,
    "frequent_baskets": FREQUENT_BASKETS_SQL,
}
