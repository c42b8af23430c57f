"""Order lines over time: the open backlog, versions of a line, and products bought together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import same_text
from ledgerlake.operators.gold import ORDER_KEY, Gold
from ledgerlake.operators.merge import DROP_ORDER
from ledgerlake.plans.lifecycle import utc_date
from ledgerlake.plans.reports import MONEY_SUM

# How far along a status is; Cancelled stands apart.
STAGES = {"Processing": 1, "Pending": 1, "Shipped": 2, "Delivered": 3, "Returned": 4}
CANCELLED = 0
WAITING = ["Processing", "Pending"]

# What a version of an order line consists of.
VERSION_COLUMNS = ["CustomerID", "SalesPersonID", "OrderDate", "ShipDate", "OrderStatus", "ShipAddress",
                   "BillAddress", "Quantity", "Sales", "CreationTime"]


def is_any(column: str, texts: list[str]) -> Column:
    """Whether a column equals one of the texts, ignoring case and accents."""
    return reduce(lambda a, b: a | b, [same_text(column, F.lit(t)) for t in texts])


def open_order_backlog(gold: Gold) -> DataFrame:
    """Lines, units and sales ordered but not shipped at the end of each day.

    A line adds to the backlog on its order date and leaves it on its ship
    date.  The fact is read once and reduced to one row per day; the running
    sums see only those.  A line without a ship date waits as long as its
    status says so, and never counts otherwise.
    """
    waits = F.when(F.col("ShipDate").isNull(), F.coalesce(is_any("OrderStatus", WAITING), F.lit(False))).otherwise(
        F.col("ShipDate") > F.col("OrderDate"))
    event = lambda day, sign, ordered: F.struct(
        day.alias("Day"), F.when(F.col("_waits"), F.lit(sign)).otherwise(F.lit(0)).alias("sign"), F.lit(ordered).alias("ordered"))
    events = (gold.fact.select("OrderDate", "ShipDate", "Quantity", "Sales", waits.alias("_waits"))
              .select("Quantity", "Sales", F.explode(F.array(
                  event(F.col("OrderDate"), 1, True), event(F.col("ShipDate"), -1, False))).alias("e"))
              .where(F.col("e.Day").isNotNull()))
    daily = events.groupBy("e.Day").agg(
        F.sum("e.sign").alias("lines"), F.sum(F.col("e.sign") * F.col("Quantity")).alias("units"),
        F.sum(F.when(F.col("e.sign") > 0, F.col("Sales")).when(F.col("e.sign") < 0, -F.col("Sales"))
              .otherwise(F.lit(0))).alias("sales"),
        F.max("e.ordered").alias("ordered"))
    so_far = Window.orderBy("Day").rowsBetween(Window.unboundedPreceding, 0)
    order_day, whole = F.when(F.col("ordered"), F.col("Day")), Window.partitionBy()
    levels = daily.select(
        "Day", F.sum("lines").over(so_far).cast("bigint").alias("OpenLines"),
        F.sum("units").over(so_far).cast("bigint").alias("OpenUnits"),
        F.sum("sales").over(so_far).cast(MONEY_SUM).alias("OpenSales"),
        F.lead("Day").over(Window.orderBy("Day")).alias("_next"),
        F.min(order_day).over(whole).alias("_first"), F.max(order_day).over(whole).alias("_last"))
    # Days without any event keep the level of the day before.
    until = F.least(F.coalesce(F.date_sub("_next", 1), F.col("_last")), F.col("_last"))
    return (levels.where((F.col("Day") >= F.col("_first")) & (F.col("Day") <= F.col("_last")))
            .select(F.explode(F.sequence(F.col("Day"), until)).alias("Day"), "OpenLines", "OpenUnits", "OpenSales"))


def products_bought_together(gold: Gold) -> DataFrame:
    """Every pair of products that share an order, with their lift over chance.

    The fact has one row per order and product, so a pair's rows are its orders.
    """
    lines = gold.fact.select("OrderID", "ProductID")
    pairs = (lines.withColumnRenamed("ProductID", "ProductA")
             .join(lines.withColumnRenamed("ProductID", "ProductB"), "OrderID").where("ProductA < ProductB")
             .groupBy("ProductA", "ProductB").agg(F.count("*").alias("OrdersTogether")))
    orders = lines.groupBy("ProductID").agg(F.count("*").alias("n"))
    total = lines.agg(F.count_distinct("OrderID").alias("_total"), F.lit(1).alias("_one"))
    return (pairs.join(orders.toDF("ProductA", "OrdersA"), "ProductA").join(orders.toDF("ProductB", "OrdersB"), "ProductB")
            .withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")  # a single row
            .select("ProductA", "ProductB", "OrdersTogether", "OrdersA", "OrdersB",
                    (F.col("OrdersTogether").cast("double") * F.col("_total")
                     / (F.col("OrdersA").cast("double") * F.col("OrdersB"))).alias("Lift")))


def line_versions(fact: DataFrame, drops: DataFrame, columns: list[str] = VERSION_COLUMNS) -> DataFrame:
    """The fact's lines and all valid drop rows; fact lines have no ArrivedAt and come first."""
    first = fact.select(*ORDER_KEY, *columns, *[F.lit(None).cast(drops.schema[c].dataType).alias(c) for c in DROP_ORDER])
    return first.unionByName(drops.select(*ORDER_KEY, *columns, *DROP_ORDER))


def order_line_history(fact: DataFrame, drops: DataFrame, columns: list[str] = VERSION_COLUMNS) -> DataFrame:
    """Every version of each order line with the time from and until which it was valid.

    ``drops`` holds the valid drop rows.  Of rows that arrived together the last
    one counts, and a version that changes nothing is left out.  Lines of the
    fact that no drop touches have one version and are appended as they are.
    With fewer ``columns``, a version is what differs in these, and only they are
    carried along.
    """
    values, keys = F.struct(*columns), drops.select(*ORDER_KEY).distinct()
    replaced, untouched = (fact.join(keys, ORDER_KEY, how) for how in ("left_semi", "left_anti"))
    arrived = line_versions(replaced, drops, columns).groupBy(*ORDER_KEY, "ArrivedAt").agg(
        F.max(F.struct("DropFile", "LineNo", *columns)).alias("_v")).select(*ORDER_KEY, "ArrivedAt", "_v.*")
    by_time = Window.partitionBy(*ORDER_KEY).orderBy(F.col("ArrivedAt").asc_nulls_first())
    changed = (arrived.withColumn("_n", F.row_number().over(by_time)).withColumn("_before", F.lag(values).over(by_time))
               .where((F.col("_n") == 1) | ~values.eqNullSafe(F.col("_before"))))
    versions = changed.select(*ORDER_KEY, F.row_number().over(by_time).alias("Version"), F.col("ArrivedAt").alias("ValidFrom"),
                              F.lead("ArrivedAt").over(by_time).alias("ValidTo"), *columns)
    never = F.lit(None).cast("timestamp")
    return versions.unionByName(untouched.select(*ORDER_KEY, F.lit(1).alias("Version"), never.alias("ValidFrom"),
                                                 never.alias("ValidTo"), *columns))


def drop_status_changes(fact: DataFrame, drops: DataFrame, drop_lines: DataFrame) -> DataFrame:
    """Per arrival day, order lines that moved forward, moved backward or were cancelled.

    ``drops`` holds the valid drop rows and ``drop_lines`` all raw lines, whose
    days all appear.  Of the fact, only lines that the drops change are kept,
    and only their keys and statuses are read.
    """
    stage = F.when(same_text("OrderStatus", F.lit("Cancelled")), F.lit(CANCELLED))
    for status, n in STAGES.items():
        stage = stage.when(same_text("OrderStatus", F.lit(status)), F.lit(n))
    changed = fact.join(drops.select(*ORDER_KEY).distinct(), ORDER_KEY, "left_semi")
    by_time = Window.partitionBy(*ORDER_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in DROP_ORDER])
    now, before = F.col("_stage"), F.col("_before")
    moves = (line_versions(changed, drops).select(*ORDER_KEY, *DROP_ORDER, F.coalesce(stage, F.lit(-1)).alias("_stage"))
             .withColumn("_before", F.lag("_stage").over(by_time)).where("_before IS NOT NULL AND _before != _stage")
             .groupBy(utc_date("ArrivedAt").alias("DropDay")).agg(
                 F.count_if((now > before) & (before > CANCELLED)).alias("Forward"),
                 F.count_if(((now > CANCELLED) & (now < before)) | ((before == CANCELLED) & (now > CANCELLED))).alias("Backward"),
                 F.count_if(now == CANCELLED).alias("ToCancelled")))
    days = drop_lines.select(utc_date("ArrivedAt").alias("DropDay")).distinct()
    return days.join(moves, "DropDay", "left").na.fill(0, ["Forward", "Backward", "ToCancelled"])
