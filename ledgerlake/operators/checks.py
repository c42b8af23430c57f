"""Load checks: key, not-null, foreign-key, manager and type violations.

Parquet tables enforce no constraints, so each rule is a distributed
query that returns its violations; an empty result means the rule holds.
A refresh runs them all before it overwrites silver or gold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import (
    DATE_PATTERN,
    INTEGER_PATTERN,
    MONEY_PATTERN,
    is_blank,
    parse_date,
    parse_datetime,
    parse_int,
    parse_money,
    trim_spaces,
)
from ledgerlake.operators.silver import (
    customer_columns,
    employee_columns,
    order_columns,
    product_columns,
    silver_tables,
)
from ledgerlake.sources.feeds import FEED_ID_COLUMNS, ORDER_SOURCES, Feeds

# Primary key of each silver table.
PRIMARY_KEYS = {
    "silver_customers": ["CustomerID"],
    "silver_employees": ["EmployeeID"],
    "silver_products": ["ProductID"],
    "silver_orders": ["OrderID", "ProductID"],
}

# Columns that must hold a value in each silver table.
REQUIRED_COLUMNS = {
    "silver_customers": ["CustomerID", "FirstName", "LastName", "Country", "Score"],
    "silver_employees": ["EmployeeID", "FirstName", "LastName", "Department", "BirthDate",
                         "Gender", "Salary"],
    "silver_products": ["ProductID", "Product", "Category", "Price"],
    "silver_orders": ["OrderID", "ProductID", "CustomerID", "SalesPersonID", "OrderDate",
                      "OrderStatus", "ShipAddress", "BillAddress", "Quantity", "Sales",
                      "CreationTime", "SourceSystem"],
}

# The checks of the scorecard and the tables each one covers.
SCORECARD = (
    [("primary_key", t) for t in PRIMARY_KEYS]
    + [("not_null", t) for t in REQUIRED_COLUMNS]
    + [("foreign_key", "silver_orders"), ("manager_exists", "silver_employees")]
    + [("types", t) for t in ("customer_feed", "employee_feed", "product_feed", "order_feed",
                              "order_archive_feed")]
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(silver: dict[str, DataFrame]) -> DataFrame:
    """Keys held by two or more rows; identical repeats count separately."""
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        counted = silver[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
        key2 = F.col(keys[1]) if len(keys) > 1 else F.lit(None)
        parts.append(counted.where(F.col("copies") > 1).select(
            F.lit(table).alias("table_name"), F.col(keys[0]).cast("bigint").alias("key1"),
            key2.cast("bigint").alias("key2"), F.col("copies").cast("bigint").alias("copies")))
    return _union(parts)


def check_not_null(silver: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every required column, zeros included (one pass per table)."""
    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        counts = silver[table].agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c)
                                     for c in cols])
        parts.append(counts.unpivot([], cols, "column_name", "null_count")
                     .select(F.lit(table).alias("table_name"), "column_name", "null_count"))
    return _union(parts)


def check_foreign_keys(silver: dict[str, DataFrame]) -> DataFrame:
    """Order lines naming a customer, product or seller absent from silver; reads the lines once."""
    lines = silver["silver_orders"].select("OrderID", "ProductID", "CustomerID", "SalesPersonID")
    references = [("customer", "CustomerID", silver["silver_customers"], "CustomerID"),
                  ("product", "ProductID", silver["silver_products"], "ProductID"),
                  ("salesperson", "SalesPersonID", silver["silver_employees"], "EmployeeID")]
    missing = []
    for dimension, column, table, key in references:
        known = table.select(F.col(key).alias(f"_{dimension}")).distinct()
        lines = lines.join(known, lines[column] == known[f"_{dimension}"], "left")
        missing.append(F.when(F.col(column).isNotNull() & F.col(f"_{dimension}").isNull(), F.struct(
            F.lit(dimension).alias("dimension"), F.col(column).cast("bigint").alias("missing_id"))))
    return (lines.select("OrderID", "ProductID", F.explode(F.array_compact(F.array(*missing))).alias("m"))
            .select("OrderID", "ProductID", "m.dimension", "m.missing_id").distinct())


def check_manager_exists(silver_employees: DataFrame) -> DataFrame:
    """Employees whose manager is no employee of the table (order does not matter)."""
    e = silver_employees
    return (e.where(F.col("ManagerID").isNotNull())
            .select("EmployeeID", "ManagerID")
            .join(e.select(F.col("EmployeeID").alias("ManagerID")), "ManagerID", "left_anti")
            .select("EmployeeID", "ManagerID")
            .distinct())


def _text_too_long(limit: int):
    return lambda c: F.length(trim_spaces(c)) > limit


def _not_int(non_negative: bool = False):
    def rule(c: Column) -> Column:
        v = parse_int(c)
        bad = v.isNull()
        if non_negative:
            bad = bad | (v < 0)
        return bad
    return rule


def _not_money(c: Column) -> Column:
    return parse_money(c).isNull()


def _not_date(c: Column) -> Column:
    return parse_date(c).isNull()


def _not_datetime(c: Column) -> Column:
    return parse_datetime(c).isNull()


def _not_id(c: Column) -> Column:
    return trim_spaces(c).try_cast("bigint").isNull()


# The rule each raw feed column must satisfy, ids aside.
TYPE_RULES = {
    "customer_feed": {"FirstName": _text_too_long(100), "LastName": _text_too_long(100),
                      "Country": _text_too_long(100), "Score": _not_int()},
    "employee_feed": {"FirstName": _text_too_long(100), "LastName": _text_too_long(100),
                      "Department": _text_too_long(100), "BirthDate": _not_date,
                      "Gender": _text_too_long(1), "Salary": _not_money},
    "product_feed": {"Product": _text_too_long(200), "Category": _text_too_long(100),
                     "Price": _not_money},
    "order_feed": {"OrderDate": _not_date, "ShipDate": _not_date,
                   "OrderStatus": _text_too_long(50), "ShipAddress": _text_too_long(500),
                   "BillAddress": _text_too_long(500), "Quantity": _not_int(non_negative=True),
                   "Sales": _not_money, "CreationTime": _not_datetime},
}
TYPE_RULES["order_archive_feed"] = TYPE_RULES["order_feed"]


def type_rules(feed: str, df: DataFrame) -> dict:
    """The rules of a feed's columns. Ids have one where they arrive as text, as in CSV exports."""
    kinds = dict(df.dtypes)
    return {c: _not_id for c in FEED_ID_COLUMNS[feed] if kinds[c] == "string"} | TYPE_RULES[feed]


def check_types(feeds: Feeds) -> DataFrame:
    """Raw values that fail to parse or exceed their width, per feed column.

    Blank values are not checked here (the not-null check sees them).
    """
    parts = []
    for table, df in feeds.by_name().items():
        rules = type_rules(table, df)
        counts = df.agg(*[
            F.count_if(~is_blank(c) & rule(F.col(c))).cast("bigint").alias(c)
            for c, rule in rules.items()])
        parts.append(counts.unpivot([], list(rules), "column_name", "violations")
                     .select(F.lit(table).alias("table_name"), "column_name", "violations"))
    return _union(parts).where(F.col("violations") > 0)


# Each feed, the silver table it fills, and its typed columns.
_FEED_SILVER = {
    "customer_feed": ("silver_customers", customer_columns),
    "employee_feed": ("silver_employees", employee_columns),
    "product_feed": ("silver_products", product_columns),
    "order_feed": ("silver_orders", lambda: order_columns(ORDER_SOURCES["order_feed"])),
    "order_archive_feed": ("silver_orders", lambda: order_columns(ORDER_SOURCES["order_archive_feed"])),
}


def _column_violations(feeds: Feeds) -> DataFrame:
    """(feed, silver table, nulls, type violations), one scan per feed.

    The required-value and type rules both look at single values, so one
    aggregation over each feed counts the NULLs of its typed (silver)
    columns and the raw values that break their type rule together.
    """
    parts = []
    for feed, df in feeds.by_name().items():
        table, typed = _FEED_SILVER[feed]
        rules = type_rules(feed, df)
        both = df.select(*[F.col(c).alias(f"_raw_{c}") for c in rules], *typed())
        nulls = [F.count_if(F.col(c).isNull()) for c in REQUIRED_COLUMNS[table]]
        bad = [F.count_if(~is_blank(F.col(f"_raw_{c}")) & rule(F.col(f"_raw_{c}")))
               for c, rule in rules.items()]
        parts.append(both.agg(reduce(lambda a, b: a + b, nulls).cast("bigint").alias("nulls"),
                              reduce(lambda a, b: a + b, bad).cast("bigint").alias("bad"))
                     .select(F.lit(feed).alias("feed"), F.lit(table).alias("silver_table"),
                             "nulls", "bad"))
    return _union(parts)


def data_quality_summary(feeds: Feeds, silver: dict[str, DataFrame] | None = None) -> DataFrame:
    """One scorecard row per check and table, zeros included.

    Without ``silver`` the typed tables are derived from ``feeds``, and the
    not-null and type checks share one scan of each feed.
    """
    spark: SparkSession = feeds.customers.sparkSession
    if silver is None:
        silver = silver_tables(feeds)
        columns = _column_violations(feeds)
        not_null = (columns.groupBy(F.col("silver_table").alias("table_name"))
                    .agg(F.sum("nulls").cast("bigint").alias("violations")))
        types = columns.select(F.col("feed").alias("table_name"), F.col("bad").alias("violations"))
    else:
        not_null = (check_not_null(silver).groupBy("table_name")
                    .agg(F.sum("null_count").cast("bigint").alias("violations")))
        types = (check_types(feeds).groupBy("table_name")
                 .agg(F.sum("violations").cast("bigint").alias("violations")))
    counts = _union([
        check_primary_keys(silver).groupBy("table_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
        .select(F.lit("primary_key").alias("check"), "table_name", "violations"),
        not_null.select(F.lit("not_null").alias("check"), "table_name", "violations"),
        check_foreign_keys(silver).agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
        .select(F.lit("foreign_key").alias("check"), F.lit("silver_orders").alias("table_name"),
                "violations"),
        check_manager_exists(silver["silver_employees"])
        .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
        .select(F.lit("manager_exists").alias("check"),
                F.lit("silver_employees").alias("table_name"), "violations"),
        types.select(F.lit("types").alias("check"), "table_name", "violations"),
    ])
    card = spark.createDataFrame(SCORECARD, "check string, table_name string")
    return (card.join(counts, ["check", "table_name"], "left")
            .select("check", "table_name",
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))


__all__ = [
    "DATE_PATTERN",
    "INTEGER_PATTERN",
    "MONEY_PATTERN",
    "check_foreign_keys",
    "check_manager_exists",
    "check_not_null",
    "check_primary_keys",
    "check_types",
    "data_quality_summary",
]
