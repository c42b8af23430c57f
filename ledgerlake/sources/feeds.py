"""The five raw feeds of the warehouse and how they are read.

Feeds arrive as Parquet exports whose key columns are ``bigint`` and every
other field is text exactly as typed upstream.  Readers declare nothing
beyond the column names: typing is the silver layer's job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.session import checkpoint_root
from ledgerlake.sources.fields import split_fields, unquote

# Column order of each feed, as exported upstream.
CUSTOMER_COLUMNS = ["CustomerID", "FirstName", "LastName", "Country", "Score"]
EMPLOYEE_COLUMNS = ["EmployeeID", "FirstName", "LastName", "Department", "BirthDate",
                    "Gender", "Salary", "ManagerID"]
PRODUCT_COLUMNS = ["ProductID", "Product", "Category", "Price"]
ORDER_COLUMNS = ["OrderID", "ProductID", "CustomerID", "SalesPersonID", "OrderDate",
                 "ShipDate", "OrderStatus", "ShipAddress", "BillAddress", "Quantity",
                 "Sales", "CreationTime"]

FEED_COLUMNS = {
    "customer_feed": CUSTOMER_COLUMNS,
    "employee_feed": EMPLOYEE_COLUMNS,
    "product_feed": PRODUCT_COLUMNS,
    "order_feed": ORDER_COLUMNS,
    "order_archive_feed": ORDER_COLUMNS,
}

EMPLOYMENT_COLUMNS = ["EmployeeID", "HireDate", "LeaveDate"]

# All exports whose columns are profiled: the five feeds and payroll's stretches of employment.
PROFILED_COLUMNS = {**FEED_COLUMNS, "employment_feed": EMPLOYMENT_COLUMNS}

# Key columns that upstream already delivers as integers.
FEED_ID_COLUMNS = {
    "customer_feed": ["CustomerID"],
    "employee_feed": ["EmployeeID", "ManagerID"],
    "product_feed": ["ProductID"],
    "order_feed": ["OrderID", "ProductID", "CustomerID", "SalesPersonID"],
    "order_archive_feed": ["OrderID", "ProductID", "CustomerID", "SalesPersonID"],
}

# Bronze table that lands each feed.
BRONZE_TABLES = {
    "customer_feed": "bronze_customers",
    "employee_feed": "bronze_employees",
    "product_feed": "bronze_products",
    "order_feed": "bronze_orders",
    "order_archive_feed": "bronze_orders_archive",
}

# SourceSystem tag of each order feed in silver.
ORDER_SOURCES = {"order_feed": "ORDERS", "order_archive_feed": "ARCHIVE"}


@dataclass(frozen=True)
class Feeds:
    """The five raw feeds of one load."""

    customers: DataFrame
    employees: DataFrame
    products: DataFrame
    orders: DataFrame
    orders_archive: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "customer_feed": self.customers,
            "employee_feed": self.employees,
            "product_feed": self.products,
            "order_feed": self.orders,
            "order_archive_feed": self.orders_archive,
        }


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """One feed, with its columns in export order.

    The declared schema is passed to the reader, so no footer has to be
    read to infer it, and columns the feed may carry beyond it are pruned.
    """
    return spark.read.schema(feed_schema(name)).parquet(f"{feed_dir.rstrip('/')}/{name}.parquet")


def read_feeds(spark: SparkSession, feed_dir: str) -> Feeds:
    """All five feeds of a load folder."""
    return Feeds(*(read_feed(spark, feed_dir, name) for name in FEED_COLUMNS))


def read_employment(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Hire and leave dates as typed by payroll, one row per stretch of employment."""
    return (spark.read.schema("EmployeeID bigint, HireDate string, LeaveDate string")
            .parquet(f"{feed_dir.rstrip('/')}/employment_feed.parquet"))


def feeds_from_frames(frames: dict[str, DataFrame]) -> Feeds:
    """Feeds from frames already in hand (for example CSV files or test rows)."""
    return Feeds(*(frames[name].select(*FEED_COLUMNS[name]) for name in FEED_COLUMNS))


def feed_schema(name: str) -> T.StructType:
    """Declared schema of a feed: integer keys, everything else text."""
    ids = set(FEED_ID_COLUMNS[name])
    return T.StructType([
        T.StructField(c, T.LongType() if c in ids else T.StringType(), True)
        for c in FEED_COLUMNS[name]
    ])


def as_strings(df: DataFrame, name: str) -> DataFrame:
    """Every column of a feed as text, as written (ids as decimal digits)."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in FEED_COLUMNS[name]])


# File names of the five CSV exports in an export folder.
CSV_FILES = {
    "customer_feed": "Customers.csv",
    "employee_feed": "Employees.csv",
    "product_feed": "Products.csv",
    "order_feed": "Orders.csv",
    "order_archive_feed": "OrdersArchive.csv",
}


def read_csv_feed(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected records) of one CSV export with a header line.

    Fields are comma-separated; ``"`` encloses a field, which may then hold
    commas and line breaks, and ``""`` is a quote.  A blank field stays ``''``
    and an unquoted ``\\N`` is NULL.  A record with fewer or more fields than the
    header names is rejected whole rather than padded.  Every field, ids
    included, stays text as written: the load checks judge it.

    ``path`` may be one file or a folder of files.  Because of the line breaks,
    one task reads each file, so a large export should be a folder.  The parse
    is checkpointed, so that splitting off the rejects reads no file twice.
    """
    columns = FEED_COLUMNS[name]
    # A record of more fields than the one declared is delivered as written, which tells a quoted \N from a plain one.
    records = (spark.read.schema("first string, record string")
               .option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
               .option("maxCharsPerColumn", -1).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "record")
               .csv(path))
    record = F.regexp_replace(F.coalesce("record", "first"), r"\A[\r\n]+|[\r\n]+\z", "")
    checkpoint_root(spark)
    parsed = records.select(record.alias("line")).withColumn("fields", split_fields(F.col("line"))).checkpoint(eager=True)
    complete = F.size("fields") == len(columns)
    rows = parsed.where(complete).select(*[unquote(F.col("fields")[i]).alias(c) for i, c in enumerate(columns)])
    return rows, parsed.where(~complete).select(F.lit(name).alias("feed"), "line")


def read_csv_feeds(spark: SparkSession, folder: str,
                   files: dict[str, str] | None = None) -> tuple[Feeds, DataFrame]:
    """The five feeds from CSV exports in ``folder``, and every rejected line."""
    names = files or CSV_FILES
    frames, rejects = {}, None
    for name in FEED_COLUMNS:
        rows, bad = read_csv_feed(spark, f"{folder.rstrip('/')}/{names[name]}", name)
        frames[name] = rows
        rejects = bad if rejects is None else rejects.unionByName(bad)
    return feeds_from_frames(frames), rejects


def feed_from_rows(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """A feed from literal rows (ids as integers, other fields as text)."""
    return spark.createDataFrame(rows, feed_schema(name))
