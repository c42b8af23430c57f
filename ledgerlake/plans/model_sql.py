"""Reference SQL of the warehouse model, for DuckDB.

A second, independent statement of the silver and gold rules, used by
the tests to check the Spark jobs.  It expects the raw feeds registered
as views under their own names (``customer_feed`` ...).  ``with_model``
prefixes a report's SELECT with the model's common table expressions,
which define ``silver_customers`` ... ``fact_orders``.
"""

from __future__ import annotations

# Typing rules as DuckDB expressions over a trimmed text ``t``.
_INT = "CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"
_MONEY = ("CASE WHEN regexp_full_match({t}, '-?[0-9]{{1,10}}(\\.[0-9]+)?') "
          "THEN TRY_CAST({t} AS DECIMAL(12,2)) END")
_DATE = ("CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
         "THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END")
_DATETIME = ("CASE WHEN regexp_full_match({t}, "
             "'[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
             "THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END")


def _t(col: str) -> str:
    return f"trim({col}, ' ')"


def _int(col: str) -> str:
    return _INT.format(t=_t(col))


def _money(col: str) -> str:
    return _MONEY.format(t=_t(col))


def _date(col: str) -> str:
    return _DATE.format(t=_t(col))


def _datetime(col: str) -> str:
    return _DATETIME.format(t=_t(col))


def _unit(scale: int) -> str:
    return "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"


def half_up(n: str, d: str) -> str:
    """Whole-number n / d rounded half away from zero; NULL when d is 0."""
    return (f"(CASE WHEN ({d}) = 0 THEN NULL ELSE "
            f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)")


def money_ratio(num: str, den: str, *, den_scale: int = 0, out_scale: int = 2,
                multiplier: int = 1, out_type: str = "DECIMAL(22,2)") -> str:
    """num (money) / den * multiplier rounded half up, as exact integer arithmetic."""
    n = f"CAST(({num}) * 100 AS HUGEINT) * {multiplier * 10 ** (out_scale + den_scale - 2)}" \
        if out_scale + den_scale >= 2 else f"CAST(({num}) * 100 AS HUGEINT) * {multiplier}"
    d = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    if out_scale + den_scale < 2:
        d = f"{d} * {10 ** (2 - out_scale - den_scale)}"
    return f"CAST(CAST({half_up(n, d)} AS DECIMAL(38,0)) * {_unit(out_scale)} AS {out_type})"


def int_mean(total: str, count: str, out_scale: int = 1, out_type: str = "DECIMAL(10,1)") -> str:
    n = f"CAST({total} AS HUGEINT) * {10 ** out_scale}"
    d = f"CAST({count} AS HUGEINT)"
    return f"CAST(CAST({half_up(n, d)} AS DECIMAL(38,0)) * {_unit(out_scale)} AS {out_type})"


def fold(col: str) -> str:
    """Case- and accent-insensitive comparison key."""
    return f"lower(strip_accents({col}))"


MODEL_CTES = f"""
WITH
silver_customers AS (
  SELECT CAST(CustomerID AS BIGINT) AS CustomerID,
         {_t('FirstName')} AS FirstName, {_t('LastName')} AS LastName, {_t('Country')} AS Country,
         CASE WHEN Score IS NULL OR {_t('Score')} = '' THEN 0 ELSE {_int('Score')} END AS Score
  FROM customer_feed),
silver_employees AS (
  SELECT CAST(EmployeeID AS BIGINT) AS EmployeeID,
         {_t('FirstName')} AS FirstName, {_t('LastName')} AS LastName,
         {_t('Department')} AS Department, {_date('BirthDate')} AS BirthDate,
         upper({_t('Gender')}) AS Gender, {_money('Salary')} AS Salary,
         CASE WHEN ManagerID = 0 THEN NULL ELSE CAST(ManagerID AS BIGINT) END AS ManagerID
  FROM employee_feed),
silver_products AS (
  SELECT CAST(ProductID AS BIGINT) AS ProductID, {_t('Product')} AS Product,
         {_t('Category')} AS Category, {_money('Price')} AS Price
  FROM product_feed),
raw_orders AS (
  SELECT *, 'ORDERS' AS SourceSystem FROM order_feed
  UNION ALL
  SELECT *, 'ARCHIVE' AS SourceSystem FROM order_archive_feed),
typed_orders AS (
  SELECT OrderID AS r_OrderID, ProductID AS r_ProductID, CustomerID AS r_CustomerID,
         SalesPersonID AS r_SalesPersonID, OrderDate AS r_OrderDate, ShipDate AS r_ShipDate,
         OrderStatus AS r_OrderStatus, ShipAddress AS r_ShipAddress, BillAddress AS r_BillAddress,
         Quantity AS r_Quantity, Sales AS r_Sales, CreationTime AS r_CreationTime,
         CAST(OrderID AS BIGINT) AS OrderID, CAST(ProductID AS BIGINT) AS ProductID,
         CAST(CustomerID AS BIGINT) AS CustomerID, CAST(SalesPersonID AS BIGINT) AS SalesPersonID,
         {_date('OrderDate')} AS OrderDate, {_date('ShipDate')} AS ShipDate,
         {_t('OrderStatus')} AS OrderStatus, {_t('ShipAddress')} AS ShipAddress,
         {_t('BillAddress')} AS BillAddress, {_int('Quantity')} AS Quantity,
         {_money('Sales')} AS Sales, {_datetime('CreationTime')} AS CreationTime,
         SourceSystem,
         (ShipDate IS NOT NULL AND {_t('ShipDate')} <> '') AS ship_given
  FROM raw_orders),
silver_orders AS (
  SELECT OrderID, ProductID, CustomerID, SalesPersonID, OrderDate, ShipDate, OrderStatus,
         ShipAddress, BillAddress, Quantity, Sales, CreationTime, SourceSystem
  FROM typed_orders),
dim_customers AS (
  SELECT CustomerID, FirstName, LastName, FirstName || ' ' || LastName AS FullName, Country, Score,
         CASE WHEN Score >= 80 THEN 'High' WHEN Score >= 50 THEN 'Medium' ELSE 'Low' END
           AS CustomerValueSegment
  FROM (SELECT DISTINCT CustomerID, FirstName, LastName, Country, Score FROM silver_customers)
  WHERE FirstName IS NOT NULL AND LastName IS NOT NULL AND Country IS NOT NULL
    AND Score IS NOT NULL AND length(FirstName) <= 100 AND length(LastName) <= 100
    AND length(Country) <= 100
    AND CustomerID IN (SELECT CustomerID FROM (SELECT DISTINCT CustomerID, FirstName, LastName,
                         Country, Score FROM silver_customers) GROUP BY CustomerID
                       HAVING count(*) = 1)),
dim_employees AS (
  SELECT EmployeeID, FirstName, LastName, FirstName || ' ' || LastName AS FullName, Department,
         BirthDate,
         CAST(floor(((year(DATE '{{as_of}}') * 10000 + month(DATE '{{as_of}}') * 100
                      + day(DATE '{{as_of}}'))
                     - (year(BirthDate) * 10000 + month(BirthDate) * 100 + day(BirthDate)))
                    / 10000) AS INTEGER) AS Age,
         Gender, Salary, ManagerID
  FROM (SELECT DISTINCT EmployeeID, FirstName, LastName, Department, BirthDate, Gender, Salary,
               ManagerID FROM silver_employees)
  WHERE EmployeeID IN (SELECT EmployeeID FROM (SELECT DISTINCT EmployeeID, FirstName, LastName,
                         Department, BirthDate, Gender, Salary, ManagerID FROM silver_employees)
                       GROUP BY EmployeeID HAVING count(*) = 1)
    AND FirstName IS NOT NULL AND LastName IS NOT NULL AND Department IS NOT NULL
    AND BirthDate IS NOT NULL AND Gender IS NOT NULL AND Salary IS NOT NULL
    AND length(Gender) <= 1 AND length(FirstName) <= 100 AND length(LastName) <= 100
    AND length(Department) <= 100),
dim_products AS (
  SELECT ProductID, Product, Category, Price
  FROM (SELECT DISTINCT ProductID, Product, Category, Price FROM silver_products)
  WHERE ProductID IN (SELECT ProductID FROM (SELECT DISTINCT ProductID, Product, Category, Price
                        FROM silver_products) GROUP BY ProductID HAVING count(*) = 1)
    AND Product IS NOT NULL AND Category IS NOT NULL AND Price IS NOT NULL
    AND length(Product) <= 200 AND length(Category) <= 100),
order_versions AS (
  SELECT DISTINCT * FROM typed_orders),
single_orders AS (
  SELECT * FROM order_versions
  QUALIFY count(*) OVER (PARTITION BY r_OrderID, r_ProductID) = 1),
fact_orders AS (
  SELECT OrderID, ProductID, CustomerID, SalesPersonID, OrderDate,
         CAST(year(OrderDate) AS INTEGER) AS OrderYear, CAST(month(OrderDate) AS INTEGER) AS OrderMonth,
         ShipDate, OrderStatus, ShipAddress, BillAddress, Quantity, Sales, CreationTime, SourceSystem
  FROM single_orders
  WHERE OrderID IS NOT NULL AND ProductID IS NOT NULL AND CustomerID IS NOT NULL
    AND OrderDate IS NOT NULL AND SalesPersonID IS NOT NULL AND OrderStatus IS NOT NULL
    AND ShipAddress IS NOT NULL AND BillAddress IS NOT NULL AND Quantity IS NOT NULL
    AND Sales IS NOT NULL AND CreationTime IS NOT NULL
    AND NOT (ship_given AND ShipDate IS NULL) AND Quantity >= 0
    AND length(OrderStatus) <= 50 AND length(ShipAddress) <= 500 AND length(BillAddress) <= 500
    AND CustomerID IN (SELECT CustomerID FROM dim_customers)
    AND ProductID IN (SELECT ProductID FROM dim_products)
    AND SalesPersonID IN (SELECT EmployeeID FROM dim_employees))
"""


def with_model(select_sql: str, as_of: str = "2025-01-01") -> str:
    """A complete DuckDB statement: the model's CTEs, then ``select_sql``.

    ``select_sql`` may add its own CTEs by starting with a comma.
    """
    body = select_sql.strip()
    ctes = MODEL_CTES.replace("{as_of}", as_of)
    if body.startswith(","):
        return ctes + body
    return ctes + "\n" + body


# Each layer table as a complete statement.
SILVER_CUSTOMERS_SQL = with_model("SELECT * FROM silver_customers")
SILVER_EMPLOYEES_SQL = with_model("SELECT * FROM silver_employees")
SILVER_PRODUCTS_SQL = with_model("SELECT * FROM silver_products")
SILVER_ORDERS_SQL = with_model("SELECT * FROM silver_orders")
DIM_CUSTOMERS_SQL = with_model("SELECT * FROM dim_customers")
DIM_EMPLOYEES_SQL = with_model("SELECT * FROM dim_employees")
DIM_PRODUCTS_SQL = with_model("SELECT * FROM dim_products")
FACT_ORDERS_SQL = with_model("SELECT * FROM fact_orders")

LAYER_SQL = {
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_employees": SILVER_EMPLOYEES_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_orders": SILVER_ORDERS_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_employees": DIM_EMPLOYEES_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "fact_orders": FACT_ORDERS_SQL,
    "gold_from_raw": FACT_ORDERS_SQL,
}
