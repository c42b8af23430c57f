"""Rejected input rows and the first reason each was rejected.

The reasons, in the order they are tested, are: ``duplicate_key`` (the
key has two or more distinct rows, or sits in both order feeds),
``missing_value`` (a required column is NULL after typing), ``bad_value``
(a width or range rule fails), then ``unknown_customer``,
``unknown_product`` and ``unknown_salesperson`` for order lines.  Every
distinct input row is either published by the gold layer or listed here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.gold import (
    ORDER_KEY,
    _ORDER_VALUES,
    Gold,
    any_null,
    customer_problem,
    employee_problem,
    key_versions,
    product_problem,
    row_fingerprints,
    typed_order_lines,
)
from ledgerlake.operators.silver import (
    SILVER_CUSTOMER_COLUMNS,
    SILVER_EMPLOYEE_COLUMNS,
    SILVER_PRODUCT_COLUMNS,
    customer_columns,
    employee_columns,
    product_columns,
    tagged_order_feeds,
)
from ledgerlake.sources.feeds import FEED_COLUMNS, ORDER_SOURCES, Feeds

QUARANTINE_COLUMNS = ["source_table", "key1", "key2", "reason"]

_FEED_OF_SOURCE = {tag: feed for feed, tag in ORDER_SOURCES.items()}


def _dimension_rejects(feed: DataFrame, feed_name: str, typed_columns, key: str,
                       value_columns: list[str], problem) -> DataFrame:
    """Distinct raw rows of a dimension feed that are not published, with a reason."""
    raw = feed.select(*FEED_COLUMNS[feed_name]).distinct()
    typed = raw.select(*typed_columns())
    versions = key_versions(typed, [key], value_columns).select(key, "_single")
    judged = typed.join(versions, key, "left").withColumn(
        "reason", F.when(~F.col("_single"), F.lit("duplicate_key"))
        .when(F.col(key).isNull(), F.lit("missing_value")).otherwise(problem()))
    return judged.where(F.col("reason").isNotNull()).select(
        F.lit(feed_name).alias("source_table"), F.col(key).alias("key1"),
        F.lit(None).cast("bigint").alias("key2"), "reason")


def _lacking(raw: DataFrame, column: str, published: DataFrame) -> DataFrame:
    """The different values of a key column that a dimension lacks, each with a mark.

    They are few as a rule, and their own shuffle lets adaptive execution measure
    and broadcast them.
    """
    used = raw.select(F.col(column).try_cast("bigint").alias(column)).distinct()
    return used.join(published, column, "left_anti").repartition(4).withColumn(f"_no_{column}", F.lit(True))


def order_rejects(order_feed: DataFrame, order_archive_feed: DataFrame, gold: Gold) -> DataFrame:
    """Distinct raw order lines that are not published, with a reason.

    Lines are judged where they are read.  Only their keys, two hashes of their
    values and the verdict are shuffled, once, to find repeats and versions.
    """
    raw = tagged_order_feeds(order_feed, order_archive_feed)
    h1, h2 = row_fingerprints(_ORDER_VALUES)
    raw_key = [F.col(k).alias(f"_{k}") for k in ORDER_KEY]
    lines = typed_order_lines(raw.select("*", *raw_key, h1.alias("_h1"), h2.alias("_h2")), keep=["_OrderID", "_ProductID", "_h1", "_h2"])
    for column, published in (("CustomerID", gold.customers.select("CustomerID")), ("ProductID", gold.products.select("ProductID")),
                              ("SalesPersonID", gold.employees.select(F.col("EmployeeID").alias("SalesPersonID")))):
        lines = lines.join(_lacking(raw, column, published), column, "left")
    reason = F.coalesce("_problem", F.when(F.col("_no_CustomerID"), F.lit("unknown_customer")),
                        F.when(F.col("_no_ProductID"), F.lit("unknown_product")),
                        F.when(F.col("_no_SalesPersonID"), F.lit("unknown_salesperson")))
    by_version = Window.partitionBy("_OrderID", "_ProductID").orderBy("_h1", "_h2")
    versions = by_version.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same = F.lag(F.struct("_h1", "_h2")).over(by_version).eqNullSafe(F.struct("_h1", "_h2"))
    several = (F.min("_h1").over(versions) != F.max("_h1").over(versions)) | (F.min("_h2").over(versions) != F.max("_h2").over(versions))
    judged = (lines.select("SourceSystem", *ORDER_KEY, "_OrderID", "_ProductID", "_h1", "_h2", reason.alias("_reason"))
              .withColumns({"_repeat": same, "_several": several}).where("NOT _repeat"))
    keyless = any_null(["_OrderID", "_ProductID"])
    judged = judged.withColumn("reason", F.when(keyless, F.lit("missing_value")).when(F.col("_several"), F.lit("duplicate_key"))
                               .otherwise(F.col("_reason"))).where("reason IS NOT NULL")
    feed_name = F.create_map(*[x for tag, feed in _FEED_OF_SOURCE.items()
                               for x in (F.lit(tag), F.lit(feed))])
    return judged.select(feed_name[F.col("SourceSystem")].alias("source_table"),
                         F.col("OrderID").alias("key1"), F.col("ProductID").alias("key2"), "reason")


def quarantine(feeds: Feeds, gold: Gold) -> DataFrame:
    """All rejected input rows of a load, one per distinct row, with the first reason."""
    parts = [
        _dimension_rejects(feeds.customers, "customer_feed", customer_columns, "CustomerID",
                           SILVER_CUSTOMER_COLUMNS[1:], customer_problem),
        _dimension_rejects(feeds.employees, "employee_feed", employee_columns, "EmployeeID",
                           SILVER_EMPLOYEE_COLUMNS[1:], employee_problem),
        _dimension_rejects(feeds.products, "product_feed", product_columns, "ProductID",
                           SILVER_PRODUCT_COLUMNS[1:], product_problem),
        order_rejects(feeds.orders, feeds.orders_archive, gold),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).select(*QUARANTINE_COLUMNS)
