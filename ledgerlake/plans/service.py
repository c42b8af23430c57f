"""Length of service of employees, and how sales go with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import is_blank, parse_date
from ledgerlake.functions.rounding import money_ratio, round_ratio
from ledgerlake.operators.gold import DEFAULT_AS_OF, Gold
from ledgerlake.plans import reports as R

STILL_EMPLOYED = "9999-12-31"


def service_periods(employment: DataFrame) -> DataFrame:
    """(EmployeeID, Start, End): the days of service as separate periods, ``End`` not included.

    Overlapping and touching stretches become one period.  A stretch counts if
    its hire date is a real date and its leave date is blank or a real later
    date.  Someone still employed has a period that ends in the year 9999.
    """
    leave = F.when(is_blank("LeaveDate"), F.lit(STILL_EMPLOYED).cast("date")).otherwise(parse_date("LeaveDate"))
    stretches = (employment.select("EmployeeID", parse_date("HireDate").alias("Start"), leave.alias("End"))
                 .where("Start < End").distinct())
    by_start = Window.partitionBy("EmployeeID").orderBy("Start", "End")
    before = F.max("End").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce((F.col("Start") > before).cast("int"), F.lit(1))
    return (stretches.withColumn("_fresh", fresh).withColumn("_period", F.sum("_fresh").over(by_start))
            .groupBy("EmployeeID", "_period").agg(F.min("Start").alias("Start"), F.max("End").alias("End"))
            .drop("_period"))


def employee_tenure(gold: Gold, employment: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every employee's first hire, days and years of service at ``as_of``, breaks left out."""
    day = F.lit(as_of).cast("date")
    served = (service_periods(employment).where(F.col("Start") <= day).groupBy("EmployeeID").agg(
        F.min("Start").alias("FirstHired"),
        F.sum(F.datediff(F.least("End", day), "Start")).cast("int").alias("ServiceDays"),
        F.max(F.col("End") > day).alias("_employed")))
    years = round_ratio(F.col("ServiceDays"), F.lit(36525), num_scale=0, den_scale=0, out_scale=1,
                        out_type="decimal(10,1)", multiplier=100)
    return (gold.employees.select("EmployeeID", "FullName", "Department").join(served, "EmployeeID", "left")
            .select("EmployeeID", "FullName", "Department", "FirstHired", "ServiceDays",
                    years.alias("ServiceYears"), F.coalesce("_employed", F.lit(False)).alias("Employed")))


def sales_by_tenure(gold: Gold, employment: DataFrame) -> DataFrame:
    """Sellers, orders and sales per full year of service that the seller had on the order date.

    Lines of sellers without service by then form a row of their own.  The
    periods of one employee travel as a short array, so each fact line is
    joined once and days are counted in place.
    """
    periods = service_periods(employment).groupBy(F.col("EmployeeID").alias("SalesPersonID")).agg(
        F.collect_list(F.struct("Start", "End")).alias("_periods"))
    day = F.col("OrderDate")
    begun = F.filter("_periods", lambda p: p["Start"] <= day)
    days = F.aggregate(begun, F.lit(0), lambda n, p: n + F.datediff(F.least(p["End"], day), p["Start"]))
    year = F.when(F.size(begun) > 0, F.floor(days * 100 / 36525)).cast("int")
    lines = (gold.fact.select("SalesPersonID", "OrderID", "OrderDate", "Sales")
             .join(periods, "SalesPersonID", "left").withColumn("ServiceYear", year))
    return (lines.groupBy("ServiceYear").agg(
        R.distinct_count("SalesPersonID").alias("SellerCount"),
        R.distinct_count("OrderID").alias("OrderCount"),
        R.total_sales().alias("TotalSales"))
        .withColumn("AvgSalesPerOrder", money_ratio(F.col("TotalSales"), F.col("OrderCount")))
        .orderBy("ServiceYear"))
