"""Work on the raw exports themselves: what their columns hold, and moving closed years to the archive."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import parse_date
from ledgerlake.operators.gold import ORDER_KEY
from ledgerlake.sources.feeds import ORDER_COLUMNS

BLANK = " \t"


def value_counts(df: DataFrame, table: str) -> DataFrame:
    """How often each value of each column occurs, as text exactly as given.

    Each column also has one entry for null, if only with 0 rows, so that a
    table without rows still has all its columns.
    """
    field = lambda c: F.struct(F.lit(c).alias("ColumnName"), F.col(c).cast("string").alias("value"))
    counts = (df.select(F.explode(F.array(*[field(c) for c in df.columns])).alias("f"))
              .groupBy("f.ColumnName", "f.value").agg(F.count("*").alias("n")))
    columns = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], "ColumnName string, value string, n long")
    return counts.unionByName(columns).select(F.lit(table).alias("TableName"), "*")


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: nulls, blanks, padding, different values, lengths and the most common value.

    Every table is read once.  Values are counted before they are shuffled,
    and everything else follows from the counts.
    """
    counts = reduce(DataFrame.unionByName, [value_counts(df, name) for name, df in tables.items()])
    value, bare = F.col("value"), F.btrim("value", F.lit(BLANK))
    rows_where = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    common = F.min(F.when(value.isNotNull(), F.struct((-F.col("n")).alias("n"), value.alias("value"))))
    return counts.groupBy("TableName", "ColumnName").agg(
        F.sum("n").alias("TotalRows"), rows_where(value.isNull()).alias("Nulls"), rows_where(bare == "").alias("Blanks"),
        rows_where((bare != "") & (bare != value)).alias("Padded"), F.count("value").alias("DistinctValues"),
        F.min(F.char_length("value")).alias("MinLength"), F.max(F.char_length("value")).alias("MaxLength"), common.alias("_common"),
    ).select("*", F.col("_common.value").alias("MostCommon"), F.coalesce(-F.col("_common.n"), F.lit(0)).alias("MostCommonRows")).drop("_common")


def closed_orders(order_feed: DataFrame, first_open_day: dt.date) -> DataFrame:
    """Ids of the orders whose valid order dates all lie before a day; an order without a valid date stays open."""
    return (order_feed.where("OrderID IS NOT NULL").groupBy("OrderID").agg(F.max(parse_date(F.col("OrderDate"))).alias("last"))
            .where(F.col("last") < F.lit(first_open_day)).select("OrderID"))


def roll_over(order_feed: DataFrame, archive: DataFrame, closed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current feed, archive) after the ``closed`` orders have moved.

    Rows move exactly as they are, repeats included.  An archived copy of an
    order line gives way to the one that moves in.
    """
    moved, stays = (order_feed.join(closed, "OrderID", how).select(*ORDER_COLUMNS) for how in ("left_semi", "left_anti"))
    order, product = ORDER_KEY
    lines = moved.select(F.col(order).alias("_order"), F.col(product).alias("_product"))
    kept = archive.join(lines, (F.col(order) == F.col("_order")) & F.col(product).eqNullSafe(F.col("_product")), "left_anti")
    return stays, kept.select(*ORDER_COLUMNS).unionByName(moved)
