"""Reference SQL of the load checks, for DuckDB (see ``ledgerlake.plans.model_sql``)."""

from __future__ import annotations

from ledgerlake.plans.model_sql import MODEL_CTES, _date, _datetime, _int, _money, _t

_CTES = MODEL_CTES.replace("{as_of}", "2025-01-01")

CHECK_PRIMARY_KEYS_SQL = _CTES + """
SELECT 'silver_customers' AS table_name, CustomerID AS key1, CAST(NULL AS BIGINT) AS key2,
       CAST(count(*) AS BIGINT) AS copies FROM silver_customers GROUP BY CustomerID HAVING count(*) > 1
UNION ALL
SELECT 'silver_employees', EmployeeID, NULL, count(*) FROM silver_employees GROUP BY EmployeeID
HAVING count(*) > 1
UNION ALL
SELECT 'silver_products', ProductID, NULL, count(*) FROM silver_products GROUP BY ProductID
HAVING count(*) > 1
UNION ALL
SELECT 'silver_orders', OrderID, ProductID, count(*) FROM silver_orders GROUP BY OrderID, ProductID
HAVING count(*) > 1"""


def _nulls(table: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {table}"
        for c in cols)


CHECK_NOT_NULL_SQL = _CTES + "\n" + "\nUNION ALL\n".join([
    _nulls("silver_customers", ["CustomerID", "FirstName", "LastName", "Country", "Score"]),
    _nulls("silver_employees", ["EmployeeID", "FirstName", "LastName", "Department", "BirthDate",
                                "Gender", "Salary"]),
    _nulls("silver_products", ["ProductID", "Product", "Category", "Price"]),
    _nulls("silver_orders", ["OrderID", "ProductID", "CustomerID", "SalesPersonID", "OrderDate",
                             "OrderStatus", "ShipAddress", "BillAddress", "Quantity", "Sales",
                             "CreationTime", "SourceSystem"]),
])

CHECK_FOREIGN_KEYS_SQL = _CTES + """
SELECT DISTINCT OrderID, ProductID, 'customer' AS dimension, CustomerID AS missing_id FROM silver_orders
WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT CustomerID FROM silver_customers)
UNION
SELECT DISTINCT OrderID, ProductID, 'product', ProductID FROM silver_orders
WHERE ProductID IS NOT NULL AND ProductID NOT IN (SELECT ProductID FROM silver_products)
UNION
SELECT DISTINCT OrderID, ProductID, 'salesperson', SalesPersonID FROM silver_orders
WHERE SalesPersonID IS NOT NULL AND SalesPersonID NOT IN (SELECT EmployeeID FROM silver_employees)"""

CHECK_MANAGER_EXISTS_SQL = _CTES + """
SELECT DISTINCT EmployeeID, ManagerID FROM silver_employees
WHERE ManagerID IS NOT NULL AND ManagerID NOT IN (SELECT EmployeeID FROM silver_employees)"""


def _len(limit: int):
    return lambda c: f"length({_t(c)}) > {limit}"


_RULES = {
    "customer_feed": {"FirstName": _len(100), "LastName": _len(100), "Country": _len(100),
                      "Score": lambda c: f"({_int(c)}) IS NULL"},
    "employee_feed": {"FirstName": _len(100), "LastName": _len(100), "Department": _len(100),
                      "BirthDate": lambda c: f"({_date(c)}) IS NULL", "Gender": _len(1),
                      "Salary": lambda c: f"({_money(c)}) IS NULL"},
    "product_feed": {"Product": _len(200), "Category": _len(100),
                     "Price": lambda c: f"({_money(c)}) IS NULL"},
    "order_feed": {"OrderDate": lambda c: f"({_date(c)}) IS NULL",
                   "ShipDate": lambda c: f"({_date(c)}) IS NULL",
                   "OrderStatus": _len(50), "ShipAddress": _len(500), "BillAddress": _len(500),
                   "Quantity": lambda c: f"coalesce(({_int(c)}) < 0, true)",
                   "Sales": lambda c: f"({_money(c)}) IS NULL",
                   "CreationTime": lambda c: f"({_datetime(c)}) IS NULL"},
}
_RULES["order_archive_feed"] = _RULES["order_feed"]

CHECK_TYPES_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {_t(c)} <> '' AND {rule(c)}) AS BIGINT) "
    f"AS violations FROM {table}"
    for table, rules in _RULES.items() for c, rule in rules.items()) + "\n) WHERE violations > 0"

DATA_QUALITY_SUMMARY_SQL = (
    _CTES + ", pk AS (" + CHECK_PRIMARY_KEYS_SQL[len(_CTES):] + ")"
    + ", nn AS (" + CHECK_NOT_NULL_SQL[len(_CTES):] + ")"
    + ", fk AS (" + CHECK_FOREIGN_KEYS_SQL[len(_CTES):] + ")"
    + ", me AS (" + CHECK_MANAGER_EXISTS_SQL[len(_CTES):] + ")"
    + ", ty AS (" + CHECK_TYPES_SQL + ")"
    + """
, card(check_name, table_name) AS (VALUES
  ('primary_key', 'silver_customers'), ('primary_key', 'silver_employees'),
  ('primary_key', 'silver_products'), ('primary_key', 'silver_orders'),
  ('not_null', 'silver_customers'), ('not_null', 'silver_employees'),
  ('not_null', 'silver_products'), ('not_null', 'silver_orders'),
  ('foreign_key', 'silver_orders'), ('manager_exists', 'silver_employees'),
  ('types', 'customer_feed'), ('types', 'employee_feed'), ('types', 'product_feed'),
  ('types', 'order_feed'), ('types', 'order_archive_feed')),
counts AS (
  SELECT 'primary_key' AS check_name, table_name, count(*) AS v FROM pk GROUP BY table_name
  UNION ALL SELECT 'not_null', table_name, sum(null_count) FROM nn GROUP BY table_name
  UNION ALL SELECT 'foreign_key', 'silver_orders', count(*) FROM fk
  UNION ALL SELECT 'manager_exists', 'silver_employees', count(*) FROM me
  UNION ALL SELECT 'types', table_name, sum(violations) FROM ty GROUP BY table_name)
SELECT card.check_name AS "check", card.table_name,
       CAST(coalesce(counts.v, 0) AS BIGINT) AS violations
FROM card LEFT JOIN counts USING (check_name, table_name)""")

CHECK_SQL = {
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "check_manager_exists": CHECK_MANAGER_EXISTS_SQL,
    "check_types": CHECK_TYPES_SQL,
    "data_quality_summary": DATA_QUALITY_SUMMARY_SQL,
}
