"""What changed: monthly figures after each day's drops, order states on past dates, and two loads of a feed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import canonicalize
from ledgerlake.operators.gold import ORDER_KEY
from ledgerlake.operators.merge import DROP_ORDER
from ledgerlake.plans.lifecycle import utc_date
from ledgerlake.plans.order_lines import line_versions
from ledgerlake.plans.reports import MONEY_SUM

MONTH = ["OrderYear", "OrderMonth"]
# What the monthly figures need of an order line.
MONTHLY_VALUES = ["OrderDate", "Quantity", "Sales"]


def presence_changes(moves: DataFrame, group: list[str], at: str, totals: tuple[str, ...] = ()) -> DataFrame:
    """How the number of distinct orders in a group changes at each time.

    ``moves`` has the group's columns, OrderID, ``at`` and ``lines``: how many
    lines the order gains or loses then.  An order counts from its first line
    to its last, so only times at which it comes or goes add to ``orders``.
    Columns named in ``totals`` are added up on the way, so that ``moves`` is
    computed once.

    Moves are short and compress well, so the number of tasks is fixed: going by
    size alone, Spark would fill the memory of a few.
    """
    tasks = int(moves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    so_far = Window.partitionBy(*group, "OrderID").orderBy(F.col(at).asc_nulls_first())
    held = (moves.repartition(tasks, *group, "OrderID").groupBy(*group, "OrderID", at).agg(F.sum("lines").alias("n"), *[F.sum(c).alias(c) for c in totals])
            .withColumn("held", F.sum("n").over(so_far)))
    change = (F.col("held") > 0).cast("int") - (F.col("held") - F.col("n") > 0).cast("int")
    return held.groupBy(*group, at).agg(F.sum(change).alias("orders"), F.sum("n").alias("lines"), *[F.sum(c).alias(c) for c in totals])


def monthly_changes(fact: DataFrame, drops: DataFrame) -> DataFrame:
    """Per arrival day and month, how the valid drop rows change orders, units and sales.

    A line whose version is replaced is withdrawn from the month it was in and
    added to the month it is in now.  Of the fact, only lines of the keys and
    orders that the drops touch take part.
    """
    replaced = fact.join(drops.select(*ORDER_KEY).distinct(), ORDER_KEY, "left_semi")
    # The state after a day is the version that arrived last by then; lines of the fact come first, without a day.
    states = (line_versions(replaced, drops, MONTHLY_VALUES).groupBy(*ORDER_KEY, utc_date("ArrivedAt").alias("DropDay"))
              .agg(F.max(F.struct(*DROP_ORDER, *MONTHLY_VALUES)).alias("_v")).select(*ORDER_KEY, "DropDay", F.struct(
                  *[F.col("_v")[c].alias(c) for c in MONTHLY_VALUES]).alias("now")))
    by_day = Window.partitionBy(*ORDER_KEY).orderBy(F.col("DropDay").asc_nulls_first())
    sides = states.withColumn("before", F.lag("now").over(by_day)).where("DropDay IS NOT NULL").select(
        "OrderID", "DropDay", F.explode(F.array(F.struct(F.lit(1).alias("lines"), F.col("now").alias("v")),
                                                F.struct(F.lit(-1).alias("lines"), F.col("before").alias("v")))).alias("s"))
    moves = sides.where("s.v IS NOT NULL").select(
        "OrderID", "DropDay", F.year("s.v.OrderDate").alias("OrderYear"), F.month("s.v.OrderDate").alias("OrderMonth"), "s.lines",
        (F.col("s.lines") * F.col("s.v.Quantity")).alias("units"), (F.col("s.lines") * F.col("s.v.Sales")).alias("sales"))
    touched = moves.select("OrderID", *MONTH).distinct()
    at_first = (fact.select("OrderID", *MONTH).join(touched, ["OrderID", *MONTH], "left_semi")
                .select("OrderID", F.lit(None).cast("date").alias("DropDay"), *MONTH, F.lit(1).alias("lines")))
    changes = presence_changes(moves.unionByName(at_first, allowMissingColumns=True), MONTH, "DropDay", ("units", "sales"))
    return (changes.where("DropDay IS NOT NULL AND (orders != 0 OR units != 0 OR sales != 0)")
            .select("DropDay", *MONTH, F.col("orders").cast("bigint").alias("OrdersChange"),
                    F.col("units").cast("bigint").alias("QuantityChange"), F.col("sales").cast(MONEY_SUM).alias("SalesChange")))


def monthly_with_changes(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """A monthly summary with all changes added; months that are left without orders go."""
    figures = {"TotalOrders": "OrdersChange", "TotalQuantity": "QuantityChange", "TotalSales": "SalesChange"}
    both = summary.unionByName(changes.select(*MONTH, *[F.col(c).alias(n) for n, c in figures.items()]))
    return (both.groupBy(*MONTH).agg(*[F.sum(n).cast(summary.schema[n].dataType).alias(n) for n in figures])
            .where("TotalOrders > 0"))


def order_states(history: DataFrame, dates: list[dt.date], statuses: DataFrame | None = None) -> DataFrame:
    """Orders, units and sales per status as they stood at the end of each date (UTC).

    ``history`` has one row for each version of an order line with the time from
    and until which it was valid.  A version enters the figures at the first
    date that sees it and leaves at the first that doesn't, so its cost does not
    grow with the dates between; running sums over the few rows for each date
    and status do the rest.  ``statuses`` is a spelling map of all statuses; by
    default it is made from ``history``, which is then computed twice.
    """
    days = F.array(*[F.lit(d) for d in sorted(set(dates))]).cast("array<date>")
    first_from = lambda day: F.array_min(F.filter(days, lambda d: d >= day))
    enters = F.when(F.col("ValidFrom").isNull(), F.array_min(days)).otherwise(first_from(utc_date("ValidFrom")))
    leaves = F.when(F.col("ValidTo").isNotNull(), first_from(utc_date("ValidTo")))
    rows = canonicalize(history.select("OrderID", "OrderStatus", "Quantity", "Sales", enters.alias("enters"), leaves.alias("leaves"))
                        .where("enters IS NOT NULL AND NOT enters <=> leaves"), "OrderStatus", statuses)
    moves = rows.select("OrderID", "OrderStatus", "Quantity", "Sales", F.explode(F.array(
        F.struct(F.col("enters").alias("StateDate"), F.lit(1).alias("lines")),
        F.struct(F.col("leaves").alias("StateDate"), F.lit(-1).alias("lines")))).alias("m")).select(
            "OrderID", "OrderStatus", "m.*", (F.col("m.lines") * F.col("Quantity")).alias("units"),
            (F.col("m.lines") * F.col("Sales")).alias("sales")).where("StateDate IS NOT NULL")
    by_date = Window.partitionBy("OrderStatus").orderBy("StateDate")
    levels = (presence_changes(moves, ["OrderStatus"], "StateDate", ("units", "sales"))
              .select("OrderStatus", "StateDate", F.lead("StateDate").over(by_date).alias("_next"),
                      *[F.sum(c).over(by_date).alias(c) for c in ("lines", "orders", "units", "sales")]).where("lines > 0"))
    until_next = F.filter(days, lambda d: (d >= F.col("StateDate")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    return levels.select(F.explode(until_next).alias("StateDate"), "OrderStatus", F.col("orders").cast("bigint").alias("OrderCount"),
                         F.col("units").cast("bigint").alias("TotalQuantity"), F.col("sales").cast(MONEY_SUM).alias("TotalSales"))


# ------------------------------------------------------------- two loads of a feed

def _digests(columns: list[str]) -> list[Column]:
    """Two 64-bit digests of a row.  The null marks count too, since a hash passes over nulls."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(38,0)").alias(f"digest{seed}") for seed in (1, 2)]


def _set_sums(rows: DataFrame, by: list[str], names: list[str]) -> DataFrame:
    """Number and digest sums of the rows of each group: equal for equal rows in any order."""
    return rows.groupBy(*by).agg(F.struct(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in names]).alias("_sums"))


def changed_rows(earlier: DataFrame, later: DataFrame, key: list[str], buckets: int = 1024) -> DataFrame:
    """Keys whose set of rows differs between two loads: ADDED, REMOVED or CHANGED, with the changed columns.

    Rows are dealt to buckets by their key, and each bucket is summed up by
    its digests, which needs no shuffle of rows.  Only buckets whose sums differ
    are looked at again, so comparing with yesterday's load costs little more
    than one pass.  Repeated rows of a load count once, nulls are equal, and
    values compare exactly.
    """
    columns = [c for c in earlier.columns if c not in key]
    names, bucket = ["digest1", "digest2"], F.pmod(F.xxhash64(*key), F.lit(buckets)).alias("_bucket")
    loads = [df.select("*", bucket, *_digests(df.columns)) for df in (earlier, later.select(*earlier.columns))]
    sums = [_set_sums(df, ["_bucket"], names) for df in loads]
    same_buckets = sums[0].join(sums[1], ["_bucket", "_sums"]).select("_bucket")
    # At most one short row for each bucket.
    loads = [df.join(F.broadcast(same_buckets), "_bucket", "left_anti") for df in loads]

    sets = [_set_sums(df.select(*key, *names).distinct(), key, names) for df in loads]
    a, b = sets[0].toDF(*[f"_{k}" for k in key], "_was"), sets[1].toDF(*key, "_is")
    both = a.join(b, reduce(lambda x, y: x & y, [a[f"_{k}"].eqNullSafe(b[k]) for k in key]), "full")
    change = F.when(F.col("_was").isNull(), "ADDED").when(F.col("_is").isNull(), "REMOVED").otherwise("CHANGED")
    found = both.where("NOT _was <=> _is").select(
        *[F.when(F.col("_is").isNull(), F.col(f"_{k}")).otherwise(F.col(k)).alias(k) for k in key], change.alias("Change"))

    # Of changed keys only: the values of each column that one load has and the other lacks.
    changed = found.where("Change = 'CHANGED'").select(*[F.col(k).alias(f"_{k}") for k in key])
    value = lambda i, c: F.struct(F.lit(i).alias("i"), F.col(c).isNull().alias("none"), *[
        F.xxhash64(F.lit(seed), c).alias(f"v{seed}") for seed in (1, 2)])
    values = [df.join(changed, reduce(lambda x, y: x & y, [df[k].eqNullSafe(changed[f"_{k}"]) for k in key]), "left_semi")
              .select(*key, F.explode(F.array(*[value(i, c) for i, c in enumerate(columns)])).alias("value"), F.lit(side).alias("side"))
              for side, df in enumerate(loads)]
    one_sided = (values[0].unionByName(values[1]).groupBy(*key, "value").agg(F.min("side").alias("a"), F.max("side").alias("b"))
                 .where("a = b").groupBy(*[F.col(k).alias(f"_{k}") for k in key])
                 .agg(F.array_sort(F.collect_set("value.i")).alias("_at")))
    listed = F.array(*[F.lit(c) for c in columns])
    return (found.join(one_sided, reduce(lambda x, y: x & y, [found[k].eqNullSafe(one_sided[f"_{k}"]) for k in key]), "left")
            .select(*key, "Change", F.coalesce(F.transform("_at", lambda i: F.get(listed, i)), F.array().cast("array<string>"))
                    .alias("ChangedColumns")))
