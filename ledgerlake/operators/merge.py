"""Merging corrected order lines from the daily drops into the fact.

A drop row is typed like a feed row (SourceSystem ``DROPS``) and is valid
when it passes the fact's rules for a single line: required values,
ranges, widths and published customer, product and seller.  For every
(OrderID, ProductID) the valid version that arrived last (then by file
name, then by line number) wins and replaces the fact's line.

Choosing the winner is a ``max`` over a struct whose first fields are the
ordering keys: Spark aggregates it partially on each task before the
shuffle, so a line corrected thousands of times costs no more memory
than one corrected once, and arrival order does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.gold import (
    FACT_COLUMNS,
    ORDER_KEY,
    Gold,
    typed_order_lines,
    with_order_period,
)
from ledgerlake.operators.silver import _stamp

DROP_SOURCE = "DROPS"
DROP_ORDER = ["ArrivedAt", "DropFile", "LineNo"]
_TYPED_COLUMNS = ["OrderID", "ProductID", "CustomerID", "SalesPersonID", "OrderDate", "ShipDate",
                  "OrderStatus", "ShipAddress", "BillAddress", "Quantity", "Sales", "CreationTime",
                  "SourceSystem"]


def judge_drop_rows(rows: DataFrame, gold: Gold) -> DataFrame:
    """Typed drop rows with ``reason``: NULL when valid, else why they are rejected."""
    tagged = rows.withColumn("SourceSystem", F.lit(DROP_SOURCE))
    typed = typed_order_lines(tagged, keep=DROP_ORDER)
    customers = gold.customers.select("CustomerID", F.lit(True).alias("_c"))
    products = gold.products.select("ProductID", F.lit(True).alias("_p"))
    sellers = gold.employees.select(F.col("EmployeeID").alias("SalesPersonID"), F.lit(True).alias("_s"))
    return (typed.join(customers, "CustomerID", "left")
            .join(products, "ProductID", "left")
            .join(sellers, "SalesPersonID", "left")
            .withColumn("reason", F.coalesce(
                F.col("_problem"),
                F.when(F.col("_c").isNull(), F.lit("unknown_customer")),
                F.when(F.col("_p").isNull(), F.lit("unknown_product")),
                F.when(F.col("_s").isNull(), F.lit("unknown_salesperson"))))
            .select(*DROP_ORDER, *_TYPED_COLUMNS, "reason"))


def latest_versions(valid: DataFrame) -> DataFrame:
    """One row per (OrderID, ProductID): the version that arrived last."""
    values = [c for c in DROP_ORDER + _TYPED_COLUMNS if c not in ORDER_KEY]
    return (valid.groupBy(*ORDER_KEY)
            .agg(F.max(F.struct(*[F.col(c) for c in values])).alias("_v"))
            .select(*ORDER_KEY, *[F.col("_v")[c].alias(c) for c in values]))


def merge_into_fact(fact: DataFrame, winners: DataFrame, loaded_at=None,
                    places: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Fact lines without a drop version, plus the winning drop versions.

    ``places`` names further columns of both to keep, such as where a line came from.
    """
    kept = fact.join(winners.select(*ORDER_KEY), ORDER_KEY, "left_anti")
    fresh = with_order_period(winners).select(*[c for c in FACT_COLUMNS if c != "loaded_at"],
                                              _stamp(loaded_at), *places)
    return kept.select(*FACT_COLUMNS, *places).unionByName(fresh)


def upsert_drops(gold: Gold, drop_rows: DataFrame, loaded_at=None) -> tuple[DataFrame, DataFrame]:
    """(merged fact, rejected drop rows) for parsed drop rows."""
    judged = judge_drop_rows(drop_rows, gold)
    winners = latest_versions(judged.where(F.col("reason").isNull()).drop("reason"))
    rejected = judged.where(F.col("reason").isNotNull())
    return merge_into_fact(gold.fact, winners, loaded_at), rejected
