"""Gold layer: the three dimensions and the order-line fact.

Acceptance follows the warehouse's key rules.  A key is published only if
its rows carry a single distinct version; that is decided with one
``groupBy(key)`` holding the smallest and largest version, which Spark
aggregates partially on each task before the shuffle.  A key repeated
across a third of the table still costs one small partial row per task,
and no group is ever collected into memory.

Foreign keys are enforced with semi joins.  Adaptive execution turns them
into broadcast joins when a dimension is small and splits a hot fact key
(one wholesale customer may own a large share of the lines) when not.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import is_blank
from ledgerlake.functions.text import spelling_map
from ledgerlake.operators.silver import (
    SILVER_CUSTOMER_COLUMNS,
    SILVER_EMPLOYEE_COLUMNS,
    SILVER_PRODUCT_COLUMNS,
    _stamp,
    order_columns,
    silver_customers,
    silver_employees,
    silver_products,
    tagged_order_feeds,
)
from ledgerlake.sources.feeds import ORDER_COLUMNS, Feeds

DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Longest text each column may hold (declared column widths).
CUSTOMER_TEXT_LIMITS = {"FirstName": 100, "LastName": 100, "Country": 100}
EMPLOYEE_TEXT_LIMITS = {"FirstName": 100, "LastName": 100, "Department": 100, "Gender": 1}
PRODUCT_TEXT_LIMITS = {"Product": 200, "Category": 100}
ORDER_TEXT_LIMITS = {"OrderStatus": 50, "ShipAddress": 500, "BillAddress": 500}

# Columns a published row must have.
CUSTOMER_REQUIRED = ["FirstName", "LastName", "Country", "Score"]
EMPLOYEE_REQUIRED = ["FirstName", "LastName", "Department", "BirthDate", "Gender", "Salary"]
PRODUCT_REQUIRED = ["Product", "Category", "Price"]
ORDER_REQUIRED = ["OrderID", "ProductID", "CustomerID", "OrderDate", "SalesPersonID",
                  "OrderStatus", "ShipAddress", "BillAddress", "Quantity", "Sales",
                  "CreationTime"]

# Value segments by loyalty score: High from 80, Medium from 50, else Low.
HIGH_SCORE = 80
MEDIUM_SCORE = 50

DIM_CUSTOMER_COLUMNS = ["CustomerID", "FirstName", "LastName", "FullName", "Country", "Score",
                        "CustomerValueSegment", "loaded_at"]
DIM_EMPLOYEE_COLUMNS = ["EmployeeID", "FirstName", "LastName", "FullName", "Department",
                        "BirthDate", "Age", "Gender", "Salary", "ManagerID", "loaded_at"]
DIM_PRODUCT_COLUMNS = ["ProductID", "Product", "Category", "Price", "loaded_at"]
FACT_COLUMNS = ["OrderID", "ProductID", "CustomerID", "SalesPersonID", "OrderDate", "OrderYear",
                "OrderMonth", "ShipDate", "OrderStatus", "ShipAddress", "BillAddress",
                "Quantity", "Sales", "CreationTime", "SourceSystem", "loaded_at"]


@dataclass(frozen=True)
class Gold:
    """A star schema: three dimensions and the order-line fact."""

    customers: DataFrame
    employees: DataFrame
    products: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """The four tables with their declared columns."""
        return {
            "dim_customers": self.customers.select(*DIM_CUSTOMER_COLUMNS),
            "dim_employees": self.employees.select(*DIM_EMPLOYEE_COLUMNS),
            "dim_products": self.products.select(*DIM_PRODUCT_COLUMNS),
            "fact_orders": self.fact.select(*FACT_COLUMNS),
        }

    @property
    def order_statuses(self) -> DataFrame:
        """The spelling map of the fact's order statuses."""
        return spelling_map(self.fact, "OrderStatus")


# ---------------------------------------------------------------- helpers

def row_fingerprints(value_columns: list[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row's values.

    Each column's null flag is hashed beside its value, so rows that
    differ only in where their nulls sit never share a hash.  Two
    versions of one key are told apart unless both hashes collide
    (odds about 2^-128 per pair).
    """
    parts: list[Column] = []
    for c in value_columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts), F.xxhash64(F.lit("second"), *parts)


def key_versions(df: DataFrame, keys: list[str], value_columns: list[str]) -> DataFrame:
    """Per non-null key: ``_single``, true exactly when all its rows carry the same values."""
    h1, h2 = row_fingerprints(value_columns)
    present = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    return (present.groupBy(*keys)
            .agg(F.min(h1).alias("_h1_lo"), F.max(h1).alias("_h1_hi"),
                 F.min(h2).alias("_h2_lo"), F.max(h2).alias("_h2_hi"))
            .select(*keys, ((F.col("_h1_lo") == F.col("_h1_hi"))
                            & (F.col("_h2_lo") == F.col("_h2_hi"))).alias("_single")))


def single_version_rows(df: DataFrame, keys: list[str], value_columns: list[str]) -> DataFrame:
    """The one distinct row of every key that has exactly one.

    Exact repeats collapse first, on each task before the shuffle, so a row
    repeated across a third of the table costs one row per task.  The keys
    with several versions are found from two row hashes per key; they are few
    as a rule, so adaptive execution broadcasts them to the anti-join.
    Rows with a null key are never accepted.
    """
    present = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    several = key_versions(present, keys, value_columns).where(~F.col("_single")).select(*keys)
    return present.select(*keys, *value_columns).distinct().join(several, keys, "left_anti")


def any_null(columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def too_long(limits: dict[str, int]) -> Column:
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | (F.coalesce(F.length(c), F.lit(0)) > n)
    return cond


def row_problem(required: list[str], limits: dict[str, int], extra_bad: Column | None = None) -> Column:
    """'missing_value', 'bad_value' or NULL for one typed row."""
    bad = too_long(limits)
    if extra_bad is not None:
        bad = bad | extra_bad
    return (F.when(any_null(required), F.lit("missing_value"))
            .when(bad, F.lit("bad_value")))


def full_name(first: str = "FirstName", last: str = "LastName") -> Column:
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def value_segment(score: str = "Score") -> Column:
    s = F.col(score)
    return (F.when(s >= HIGH_SCORE, F.lit("High"))
            .when(s >= MEDIUM_SCORE, F.lit("Medium"))
            .otherwise(F.lit("Low")))


def _day_number(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def completed_years(birth: str, as_of) -> Column:
    """Whole years completed from ``birth`` to ``as_of``.

    Born 2000-02-29: 0 on 2001-02-28 and 1 on 2001-03-01.
    """
    ref = F.lit(as_of).cast("date") if not isinstance(as_of, Column) else as_of
    diff = _day_number(ref) - _day_number(F.col(birth))
    return F.floor(diff / F.lit(10000)).cast("int")


# ------------------------------------------------------------- dimensions

def customer_problem() -> Column:
    return row_problem(CUSTOMER_REQUIRED, CUSTOMER_TEXT_LIMITS)


def employee_problem() -> Column:
    return row_problem(EMPLOYEE_REQUIRED, EMPLOYEE_TEXT_LIMITS)


def product_problem() -> Column:
    return row_problem(PRODUCT_REQUIRED, PRODUCT_TEXT_LIMITS)


def dim_customers(silver: DataFrame, loaded_at=None) -> DataFrame:
    """Accepted customers with full name and value segment."""
    values = SILVER_CUSTOMER_COLUMNS[1:]
    rows = single_version_rows(silver, ["CustomerID"], values)
    return (rows.where(customer_problem().isNull())
            .select("CustomerID", "FirstName", "LastName", full_name().alias("FullName"),
                    "Country", "Score", value_segment().alias("CustomerValueSegment"),
                    _stamp(loaded_at)))


def dim_employees(silver: DataFrame, as_of=DEFAULT_AS_OF, loaded_at=None) -> DataFrame:
    """Accepted employees with full name and age in completed years at ``as_of``.

    A manager that names no employee is kept; the checks report it.
    """
    values = SILVER_EMPLOYEE_COLUMNS[1:]
    rows = single_version_rows(silver, ["EmployeeID"], values)
    return (rows.where(employee_problem().isNull())
            .select("EmployeeID", "FirstName", "LastName", full_name().alias("FullName"),
                    "Department", "BirthDate", completed_years("BirthDate", as_of).alias("Age"),
                    "Gender", "Salary", "ManagerID", _stamp(loaded_at)))


def dim_products(silver: DataFrame, loaded_at=None) -> DataFrame:
    """Accepted products; products sharing a name stay separate rows."""
    values = SILVER_PRODUCT_COLUMNS[1:]
    rows = single_version_rows(silver, ["ProductID"], values)
    return (rows.where(product_problem().isNull())
            .select("ProductID", "Product", "Category", "Price", _stamp(loaded_at)))


# ------------------------------------------------------------------- fact

ORDER_KEY = ["OrderID", "ProductID"]
_ORDER_VALUES = [c for c in ORDER_COLUMNS if c not in ORDER_KEY] + ["SourceSystem"]


def typed_order_lines(raw: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Type raw tagged order lines and flag row-level problems in ``_problem``.

    A blank input ShipDate means not shipped; a non-blank one must be a
    real date.  Negative quantities and over-long texts are bad values.
    Columns named in ``keep`` are carried along unchanged.
    """
    typed = raw.select(*order_columns(F.col("SourceSystem")),
                       (~is_blank("ShipDate")).alias("_ship_given"), *keep)
    extra_bad = ((F.col("_ship_given") & F.col("ShipDate").isNull())
                 | (F.col("Quantity") < 0))
    names = [c for c in typed.columns if c != "_ship_given"]
    return typed.select(*names, row_problem(ORDER_REQUIRED, ORDER_TEXT_LIMITS, extra_bad).alias("_problem"))


def single_version_orders(raw: DataFrame) -> DataFrame:
    """Raw order lines whose (OrderID, ProductID) has exactly one distinct row.

    Rows are compared on all twelve input fields and their feed, so a key
    present in both feeds is never accepted, while exact repeats within a
    feed collapse to one.

    Order lines are wide and rarely repeated, so they are shuffled once, by
    ranges of OrderID, and judged where they arrive.  Orders are numbered as they
    come in, so each range covers a short time and few years.
    """
    present = raw.where(" AND ".join(f"`{k}` IS NOT NULL" for k in ORDER_KEY)).select(*ORDER_COLUMNS, "SourceSystem")
    h1, h2 = row_fingerprints(_ORDER_VALUES)
    rows = present.repartitionByRange("OrderID").withColumns({"_h1": h1, "_h2": h2})
    by_version = Window.partitionBy(*ORDER_KEY).orderBy("_h1", "_h2")
    versions = by_version.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (rows.withColumns({"_copy": F.row_number().over(by_version), "_last1": F.max("_h1").over(versions),
                              "_last2": F.max("_h2").over(versions)})
            # The first version in order is the only one if no hash is larger.
            .where("_copy = 1 AND _h1 = _last1 AND _h2 = _last2").select(*ORDER_COLUMNS, "SourceSystem"))


def with_order_period(df: DataFrame) -> DataFrame:
    return df.select("*", F.year("OrderDate").alias("OrderYear"), F.month("OrderDate").alias("OrderMonth"))


def known_dimension_keys(lines: DataFrame, raw: DataFrame, customers: DataFrame, employees: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Lines whose customer, product and seller are all published; none of the three may be null.

    Dimensions grow with the business, but keys that they lack are few as a
    rule.  These are found from the key columns of ``raw`` alone, and their own
    shuffle lets adaptive execution measure and broadcast them, so the wide lines
    stay where they are.
    """
    for column, published in (("ProductID", products.select("ProductID")),
                              ("SalesPersonID", employees.select(F.col("EmployeeID").alias("SalesPersonID"))),
                              ("CustomerID", customers.select("CustomerID"))):
        used = raw.select(F.col(column).try_cast("bigint").alias(column)).distinct()
        lines = lines.join(used.join(published, column, "left_anti").repartition(4), column, "left_anti")
    return lines


def fact_orders(order_feed: DataFrame, order_archive_feed: DataFrame, customers: DataFrame,
                employees: DataFrame, products: DataFrame, loaded_at=None) -> DataFrame:
    """Accepted order lines, one per (OrderID, ProductID), with order year and month.

    Sales is carried over from the feed, never recomputed.
    """
    raw = tagged_order_feeds(order_feed, order_archive_feed)
    lines = typed_order_lines(single_version_orders(raw))
    lines = known_dimension_keys(lines.where(F.col("_problem").isNull()), raw, customers, employees, products)
    period = {"OrderYear": F.year("OrderDate"), "OrderMonth": F.month("OrderDate")}
    return lines.select(*[period[c].alias(c) if c in period else F.col(c)
                          for c in FACT_COLUMNS if c != "loaded_at"], _stamp(loaded_at))


def build_gold(feeds: Feeds, as_of=DEFAULT_AS_OF, loaded_at=None) -> Gold:
    """The star schema computed straight from the feeds, as one lazy plan."""
    customers = dim_customers(silver_customers(feeds.customers, loaded_at), loaded_at)
    employees = dim_employees(silver_employees(feeds.employees, loaded_at), as_of, loaded_at)
    products = dim_products(silver_products(feeds.products, loaded_at), loaded_at)
    fact = fact_orders(feeds.orders, feeds.orders_archive, customers, employees, products,
                       loaded_at)
    return Gold(customers, employees, products, fact)
