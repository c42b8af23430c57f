"""Silver layer: typed and trimmed copies of the feeds.

Each function is a single projection (no shuffle): repeated rows are
kept, and a value that breaks its typing rule becomes NULL so the load
checks can count it.  ``loaded_at`` is one timestamp shared by the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import (
    is_blank,
    parse_date,
    parse_datetime,
    parse_int,
    parse_int_lenient,
    parse_money,
    trim_spaces,
)
from ledgerlake.sources.feeds import ORDER_COLUMNS, ORDER_SOURCES, Feeds

SILVER_CUSTOMER_COLUMNS = ["CustomerID", "FirstName", "LastName", "Country", "Score"]
SILVER_EMPLOYEE_COLUMNS = ["EmployeeID", "FirstName", "LastName", "Department", "BirthDate",
                           "Gender", "Salary", "ManagerID"]
SILVER_PRODUCT_COLUMNS = ["ProductID", "Product", "Category", "Price"]
SILVER_ORDER_COLUMNS = ["OrderID", "ProductID", "CustomerID", "SalesPersonID", "OrderDate",
                        "ShipDate", "OrderStatus", "ShipAddress", "BillAddress", "Quantity",
                        "Sales", "CreationTime", "SourceSystem"]


def _stamp(loaded_at) -> Column:
    if loaded_at is None:
        return F.current_timestamp().alias("loaded_at")
    if isinstance(loaded_at, Column):
        return loaded_at.cast("timestamp").alias("loaded_at")
    return F.lit(loaded_at).cast("timestamp").alias("loaded_at")


def customer_columns(lenient_scores: bool = False) -> list[Column]:
    """Typed customer columns from a customer feed.

    With ``lenient_scores`` a junk score becomes 0 and a fractional one is
    truncated, instead of NULL (which the load checks then report).
    """
    score = (parse_int_lenient("Score") if lenient_scores
             else F.when(is_blank("Score"), F.lit(0)).otherwise(parse_int("Score")))
    return [
        F.col("CustomerID").try_cast("bigint").alias("CustomerID"),
        trim_spaces("FirstName").alias("FirstName"),
        trim_spaces("LastName").alias("LastName"),
        trim_spaces("Country").alias("Country"),
        score.alias("Score"),
    ]


def employee_columns() -> list[Column]:
    """Typed employee columns from an HR feed; a manager of 0 means none."""
    manager = F.col("ManagerID").try_cast("bigint")
    return [
        F.col("EmployeeID").try_cast("bigint").alias("EmployeeID"),
        trim_spaces("FirstName").alias("FirstName"),
        trim_spaces("LastName").alias("LastName"),
        trim_spaces("Department").alias("Department"),
        parse_date("BirthDate").alias("BirthDate"),
        F.upper(trim_spaces("Gender")).alias("Gender"),
        parse_money("Salary").alias("Salary"),
        F.when(manager != 0, manager).alias("ManagerID"),
    ]


def product_columns() -> list[Column]:
    """Typed product columns from a product catalogue."""
    return [
        F.col("ProductID").try_cast("bigint").alias("ProductID"),
        trim_spaces("Product").alias("Product"),
        trim_spaces("Category").alias("Category"),
        parse_money("Price").alias("Price"),
    ]


def order_columns(source: Column | str) -> list[Column]:
    """Typed order-line columns; both order feeds are typed alike."""
    tag = F.lit(source) if isinstance(source, str) else source
    return [
        F.col("OrderID").try_cast("bigint").alias("OrderID"),
        F.col("ProductID").try_cast("bigint").alias("ProductID"),
        F.col("CustomerID").try_cast("bigint").alias("CustomerID"),
        F.col("SalesPersonID").try_cast("bigint").alias("SalesPersonID"),
        parse_date("OrderDate").alias("OrderDate"),
        parse_date("ShipDate").alias("ShipDate"),
        trim_spaces("OrderStatus").alias("OrderStatus"),
        trim_spaces("ShipAddress").alias("ShipAddress"),
        trim_spaces("BillAddress").alias("BillAddress"),
        parse_int("Quantity").alias("Quantity"),
        parse_money("Sales").alias("Sales"),
        parse_datetime("CreationTime").alias("CreationTime"),
        tag.alias("SourceSystem"),
    ]


def silver_customers(customer_feed: DataFrame, loaded_at=None,
                     lenient_scores: bool = False) -> DataFrame:
    return customer_feed.select(*customer_columns(lenient_scores), _stamp(loaded_at))


def silver_employees(employee_feed: DataFrame, loaded_at=None) -> DataFrame:
    return employee_feed.select(*employee_columns(), _stamp(loaded_at))


def silver_products(product_feed: DataFrame, loaded_at=None) -> DataFrame:
    return product_feed.select(*product_columns(), _stamp(loaded_at))


def tagged_order_feeds(order_feed: DataFrame, order_archive_feed: DataFrame) -> DataFrame:
    """Raw lines of both order feeds, appended, each tagged with its SourceSystem."""
    current = order_feed.select(*ORDER_COLUMNS, F.lit(ORDER_SOURCES["order_feed"]).alias("SourceSystem"))
    archive = order_archive_feed.select(
        *ORDER_COLUMNS, F.lit(ORDER_SOURCES["order_archive_feed"]).alias("SourceSystem"))
    return current.unionByName(archive)


def silver_orders(order_feed: DataFrame, order_archive_feed: DataFrame, loaded_at=None) -> DataFrame:
    """Both order feeds typed alike and appended, with no deduplication."""
    raw = tagged_order_feeds(order_feed, order_archive_feed)
    return raw.select(*order_columns(F.col("SourceSystem")), _stamp(loaded_at))


def silver_tables(feeds: Feeds, loaded_at=None) -> dict[str, DataFrame]:
    """The four silver tables of a load, by table name."""
    return {
        "silver_customers": silver_customers(feeds.customers, loaded_at),
        "silver_employees": silver_employees(feeds.employees, loaded_at),
        "silver_products": silver_products(feeds.products, loaded_at),
        "silver_orders": silver_orders(feeds.orders, feeds.orders_archive, loaded_at),
    }
