"""Customer and data-arrival lifecycle reports.

* ``customer_cohort_retention``: buyers grouped by the month of their first
  order, and how many of each cohort order again 0, 1, 2 ... months later.
* ``late_entry_report``: order lines entered into the system long after
  their order date, per source feed and order year.
* ``drop_file_arrival_lag``: for every daily drop file, how many days after
  its file date it arrived, and whether a later-dated file of the same store
  was there first.
* ``repeat_purchase_rate``: buyers per year and country, and how many of
  them ordered more than once that year.
* ``order_status_funnel``: order lines per month by where they stand:
  open, shipped, delivered, cancelled or returned.

Every report aggregates before it windows or joins: per (customer, month)
pairs collapse on each task before the shuffle, so a wholesale customer
behind a tenth of the lines adds at most one row per month and task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.rounding import round_ratio
from ledgerlake.functions.text import same_text
from ledgerlake.operators.gold import Gold
from ledgerlake.plans import reports as R
from ledgerlake.sources.drops import split_lines

# Days after the order date beyond which an entry counts as late.
LATE_AFTER_DAYS = 30
# Drop-file names: incoming/orders_<yyyyMMdd>_<store>.csv
DROP_FILE_PATTERN = r"orders_([0-9]{8})_([^./]+)\.csv$"


def utc_date(ts: str) -> F.Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def _pct(part, whole) -> F.Column:
    return round_ratio(part, whole, num_scale=0, den_scale=0, out_scale=2,
                       out_type="decimal(22,2)", multiplier=100)


def customer_cohort_retention(gold: Gold) -> DataFrame:
    """(CohortYear, CohortMonth, MonthsSinceFirst) -> ActiveBuyers, CohortSize, RetentionPct.

    A buyer's cohort is the month of their first order in the fact; they
    are active in a later month if they have a fact line in it.
    """
    month_index = F.col("OrderYear") * 12 + F.col("OrderMonth") - 1
    active = gold.fact.select("CustomerID", month_index.alias("m")).distinct()
    first = active.groupBy("CustomerID").agg(F.min("m").alias("c"))
    counts = (active.join(first, "CustomerID")
              .groupBy("c", (F.col("m") - F.col("c")).alias("MonthsSinceFirst"))
              .agg(F.count(F.lit(1)).alias("ActiveBuyers")))
    sizes = counts.where(F.col("MonthsSinceFirst") == 0).select("c", F.col("ActiveBuyers").alias("CohortSize"))
    return (counts.join(sizes, "c")
            .select(F.floor(F.col("c") / 12).cast("int").alias("CohortYear"),
                    (F.col("c") % 12 + 1).cast("int").alias("CohortMonth"),
                    F.col("MonthsSinceFirst").cast("int").alias("MonthsSinceFirst"),
                    F.col("ActiveBuyers").cast("bigint").alias("ActiveBuyers"),
                    F.col("CohortSize").cast("bigint").alias("CohortSize"),
                    _pct(F.col("ActiveBuyers"), F.col("CohortSize")).alias("RetentionPct"))
            .orderBy("CohortYear", "CohortMonth", "MonthsSinceFirst"))


def late_entry_report(gold: Gold, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """(SourceSystem, OrderYear) -> Lines, LateLines, LatePct, MaxDelayDays.

    The delay of a line is the number of days from its OrderDate to the
    date of its CreationTime; it is late when the delay exceeds ``days``.
    """
    delay = F.datediff(F.to_date("CreationTime"), F.col("OrderDate"))
    g = (gold.fact.select("SourceSystem", "OrderYear", delay.alias("_d"))
         .groupBy("SourceSystem", "OrderYear")
         .agg(F.count(F.lit(1)).alias("Lines"),
              F.count_if(F.col("_d") > days).alias("LateLines"),
              F.max("_d").alias("MaxDelayDays")))
    return (g.select("SourceSystem", "OrderYear", F.col("Lines").cast("bigint").alias("Lines"),
                     F.col("LateLines").cast("bigint").alias("LateLines"),
                     _pct(F.col("LateLines"), F.col("Lines")).alias("LatePct"),
                     F.col("MaxDelayDays").cast("int").alias("MaxDelayDays"))
            .orderBy("SourceSystem", "OrderYear"))


def drop_file_arrival_lag(drop_lines: DataFrame) -> DataFrame:
    """DropFile -> Store, FileDate, ArrivedAt, LagDays, DataLines, OutOfOrder.

    ``LagDays`` counts days from the file date to the UTC day of arrival.
    ``DataLines`` counts non-blank lines after the header.  A file is out of
    order when it arrived after a later-dated file of the same store.  Files are few (one per store and day), so the window over a
    store's files is small whatever the number of lines.
    """
    data = split_lines(drop_lines).groupBy("DropFile").agg(F.count(F.lit(1)).alias("DataLines"))
    files = (drop_lines.groupBy("DropFile").agg(F.max("ArrivedAt").alias("ArrivedAt"))
             .join(data, "DropFile", "left")
             .select("DropFile",
                     F.regexp_extract("DropFile", DROP_FILE_PATTERN, 2).alias("Store"),
                     F.try_to_date(F.regexp_extract("DropFile", DROP_FILE_PATTERN, 1), "yyyyMMdd")
                     .alias("FileDate"),
                     "ArrivedAt", F.coalesce("DataLines", F.lit(0)).cast("bigint").alias("DataLines")))
    later = (Window.partitionBy("Store").orderBy(F.unix_date("FileDate"))
             .rangeBetween(1, Window.unboundedFollowing))
    return (files.select("DropFile", "Store", "FileDate", "ArrivedAt",
                         F.datediff(utc_date("ArrivedAt"), F.col("FileDate")).cast("int").alias("LagDays"),
                         "DataLines",
                         F.coalesce(F.col("FileDate").isNotNull() & (F.min("ArrivedAt").over(later) < F.col("ArrivedAt")),
                                    F.lit(False))
                         .alias("OutOfOrder"))
            .orderBy("Store", "FileDate", "DropFile"))


# Order statuses counted by the funnel, in the order a line moves through them.
FUNNEL_STATUSES = {
    "OpenLines": ["Processing", "Pending"],
    "ShippedLines": ["Shipped"],
    "DeliveredLines": ["Delivered"],
    "CancelledLines": ["Cancelled"],
    "ReturnedLines": ["Returned"],
}


def repeat_purchase_rate(gold: Gold) -> DataFrame:
    """(OrderYear, Country) -> Buyers, RepeatBuyers, RepeatPct.

    A repeat buyer placed two or more distinct orders in the year.
    Countries are grouped ignoring case and accents, as in the country
    report.  Orders are counted per (year, country, customer) first; the
    distinct count shuffles on (group, OrderID), so a customer behind a
    tenth of all orders is spread over many tasks.
    """
    per = (R.fact_with_customers(gold)
           .groupBy("OrderYear", "Country", "CustomerID")
           .agg(F.countDistinct("OrderID").alias("_orders")))
    g = per.groupBy("OrderYear", "Country").agg(
        F.count(F.lit(1)).alias("Buyers"), F.count_if(F.col("_orders") >= 2).alias("RepeatBuyers"))
    return (g.select("OrderYear", "Country", F.col("Buyers").cast("bigint").alias("Buyers"),
                     F.col("RepeatBuyers").cast("bigint").alias("RepeatBuyers"),
                     _pct(F.col("RepeatBuyers"), F.col("Buyers")).alias("RepeatPct"))
            .orderBy("OrderYear", F.desc("Buyers"), "Country"))


def order_status_funnel(gold: Gold) -> DataFrame:
    """(OrderYear, OrderMonth) -> Lines and the lines in each status group of the funnel.

    Statuses compare ignoring case and accents; lines in any other status
    are counted in ``OtherLines``.
    """
    status = F.col("OrderStatus")
    groups = {name: reduce(lambda a, b: a | b, [same_text(status, F.lit(s)) for s in spellings])
              for name, spellings in FUNNEL_STATUSES.items()}
    known = reduce(lambda a, b: a | b, groups.values())
    return (gold.fact.groupBy("OrderYear", "OrderMonth")
            .agg(F.count(F.lit(1)).cast("bigint").alias("Lines"),
                 *[F.count_if(cond).cast("bigint").alias(name) for name, cond in groups.items()],
                 F.count_if(~known | status.isNull()).cast("bigint").alias("OtherLines"))
            .orderBy("OrderYear", "OrderMonth"))
