"""The stored warehouse: bronze, silver and gold tables under one root.

Tables are Parquet folders under ``root`` and are also declared in the
session catalog (database ``ledgerlake`` by default) so ad hoc SQL can
name them.  Each write makes a new version of its table
(:mod:`ledgerlake.plans.versions`), so results of earlier jobs stay readable
and a write that breaks off changes nothing.  The fact is partitioned by
``OrderYear``, and a year filter reads only that year's folder.

A refresh lands bronze, runs every load check on what was landed, and
only then replaces silver and gold.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import checks as C
from ledgerlake.operators.gold import (
    DEFAULT_AS_OF,
    FACT_COLUMNS,
    ORDER_KEY,
    Gold,
    build_gold,
    fact_orders,
)
from ledgerlake.operators.merge import DROP_ORDER, judge_drop_rows, latest_versions, merge_into_fact
from ledgerlake.operators.quarantine import quarantine
from ledgerlake.operators.silver import silver_tables
from ledgerlake.plans import dashboard as D
from ledgerlake.plans.serving import ServedGold
from ledgerlake.plans.versions import (
    current_version,
    folder_names,
    new_version,
    read_note,
    write_note,
)
from ledgerlake.session import checkpoint_root, warehouse_root
from ledgerlake.sources.drops import DROP_LINE_SCHEMA, parse_drop_lines
from ledgerlake.sources.feeds import (
    BRONZE_TABLES,
    FEED_COLUMNS,
    Feeds,
    as_strings,
    feed_schema,
    feeds_from_frames,
)

SILVER_TABLES = ["silver_customers", "silver_employees", "silver_products", "silver_orders"]
GOLD_TABLES = ["dim_customers", "dim_employees", "dim_products", "fact_orders"]
MONTHLY_VIEW = "vw_monthly_sales_summary"
AUDIT_TABLE = "load_checks"
QUARANTINE_TABLE = "quarantine"

# Every dataset the dashboard reads, by folder name.
DASHBOARD_DATASETS = {
    "kpis": D.dash_kpis,
    "monthly_sales": D.dash_monthly_sales,
    "moving_average": D.dash_moving_average,
    "category_sales": D.dash_category_sales,
    "category_share": D.dash_category_share,
    "country_sales": D.dash_country_sales,
    "segments": D.dash_segments,
    "salesperson_yoy": D.dash_salesperson_yoy,
    "yoy_change": D.dash_yoy_change,
    "running_total": D.dash_running_total,
    "salary": D.dash_salary,
    "top_products": D.top_products,
    "order_years": D.order_years,
    "salesperson_year_matrix": D.salesperson_year_matrix,
}


def _cut(df: DataFrame) -> DataFrame:
    """Materialise in the shared checkpoint folder, cutting the lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


class Warehouse:
    """A warehouse stored under ``root`` and declared in catalog ``database``."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 database: str = "ledgerlake"):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.database = database

    # -------------------------------------------------------------- layout

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def table_name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def _empty_feeds(self) -> Feeds:
        frames = {n: self.spark.createDataFrame([], feed_schema(n)) for n in FEED_COLUMNS}
        return feeds_from_frames(frames)

    def table_schemas(self) -> dict[str, T.StructType]:
        """Schema of all thirteen tables, derived from the jobs that fill them."""
        feeds = self._empty_feeds()
        stamp = dt.datetime(2000, 1, 1)
        schemas = {BRONZE_TABLES[n]: self._bronze(df, n, stamp).schema
                   for n, df in feeds.by_name().items()}
        schemas.update({n: df.schema for n, df in silver_tables(feeds, stamp).items()})
        schemas.update({n: df.schema for n, df in build_gold(feeds, loaded_at=stamp).tables().items()})
        return schemas

    def create(self) -> DataFrame:
        """Create the namespace, its thirteen tables (empty if new) and the monthly view.

        Existing tables and their data are left as they are, so this is
        safe to repeat.  Returns the tables of the namespace.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for table, schema in self.table_schemas().items():
            if current_version(self.spark, self.path(table)) is None:
                self._write(table, self.spark.createDataFrame([], schema))
            else:
                self._declare(table)
        self._declare_view()
        return self.spark.sql(f"SHOW TABLES IN {self.database}")

    def _declare(self, table: str) -> None:
        """Point the catalog's table at the current version.

        The tables are external, so dropping a declaration leaves its files alone.
        """
        folder = current_version(self.spark, self.path(table))
        note = read_note(self.spark, folder)
        schema = T.StructType.fromJson(note["schema"])
        shown = [f for f in schema.fields if table != "fact_orders" or f.name in FACT_COLUMNS]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in shown)
        name = self.table_name(table)
        partition = " PARTITIONED BY (OrderYear)" if table == "fact_orders" else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{partition} LOCATION '{folder}'")
        if table == "fact_orders":
            self.spark.sql(f"MSCK REPAIR TABLE {name}")
            for older, years in note.get("kept", {}).items():
                for year in years:
                    self.spark.sql(f"ALTER TABLE {name} ADD PARTITION (OrderYear={year}) "
                                   f"LOCATION '{older}/OrderYear={year}'")

    def _declare_view(self) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.table_name(MONTHLY_VIEW)} AS "
            f"SELECT OrderYear, OrderMonth, COUNT(DISTINCT OrderID) AS TotalOrders, "
            f"CAST(SUM(Quantity) AS BIGINT) AS TotalQuantity, "
            f"CAST(SUM(Sales) AS DECIMAL(22,2)) AS TotalSales "
            f"FROM {self.table_name('fact_orders')} GROUP BY OrderYear, OrderMonth")

    # ------------------------------------------------------------ writing

    def _write(self, table: str, df: DataFrame, **note) -> None:
        """Write a new version of a table; ``note`` holds facts that later jobs ask for."""
        version = new_version(self.path(table))
        write_note(self.spark, version, {"schema": df.schema.jsonValue(), **note})
        if table == "fact_orders":
            df.write.partitionBy("OrderYear").parquet(version)
        else:
            df.write.parquet(version)
        self._declare(table)

    def replace(self, table: str, df: DataFrame, source: str | None = None) -> DataFrame:
        """Replace one stored table with ``df``; returns the table as stored.

        ``source`` identifies the feeds it was built from.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self._write(table, df, source=source)
        return self.read(table)

    @staticmethod
    def _bronze(feed: DataFrame, name: str, loaded_at) -> DataFrame:
        return as_strings(feed, name).withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))

    def land_bronze(self, feeds: Feeds, loaded_at: dt.datetime | None = None) -> DataFrame:
        """Replace the five bronze tables with the feeds as text plus one load time.

        Returns (table_name, row_count), read back from what was written.
        """
        loaded_at = loaded_at or _now()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for name, df in feeds.by_name().items():
            self._write(BRONZE_TABLES[name], self._bronze(df, name, loaded_at))
        counts = [self.read(BRONZE_TABLES[n]).agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(BRONZE_TABLES[n]).alias("table_name"), "row_count")
                  for n in FEED_COLUMNS]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out

    def land_exports(self, feeds: Feeds, malformed: DataFrame) -> DataFrame:
        """Land exports as bronze and set malformed records aside; returns (table_name, fields) per record."""
        self.land_bronze(feeds)
        self._write("malformed_records", malformed)
        return reduce(DataFrame.unionByName, [
            self.read(BRONZE_TABLES[n]).select(F.lit(BRONZE_TABLES[n]).alias("table_name"), F.array(*columns).alias("fields"))
            for n, columns in FEED_COLUMNS.items()])

    def bronze_feeds(self) -> Feeds:
        """The landed bronze tables, read back as feeds."""
        return feeds_from_frames({n: self.read(BRONZE_TABLES[n]) for n in FEED_COLUMNS})

    def publish_gold(self, gold: Gold | ServedGold, source: str | None = None) -> None:
        """Write the dimensions, then the fact, then the view.

        A fact that is already served from storage is not copied: the new version
        refers to its years, as a merge of drops does to years it leaves alone.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for table in GOLD_TABLES[:-1]:
            self._write(table, gold.tables()[table], source=source)
        fact = gold.tables()["fact_orders"]
        if isinstance(gold, ServedGold):
            folder = gold.fact_folder
            self._write("fact_orders", fact.limit(0), source=source, kept={folder: self._years_in(folder)})
        else:
            self._write("fact_orders", fact, source=source)
        self._declare_view()

    def publish_feeds(self, feeds: Feeds, as_of=DEFAULT_AS_OF, loaded_at: dt.datetime | None = None,
                      source: str | None = None) -> None:
        """Write gold built from ``feeds``; the fact is built from the dimensions as stored."""
        built = build_gold(feeds, as_of, loaded_at)
        for table in GOLD_TABLES[:-1]:
            self._write(table, built.tables()[table], source=source)
        customers, employees, products = (self.read(t) for t in GOLD_TABLES[:-1])
        self._write("fact_orders", fact_orders(feeds.orders, feeds.orders_archive, customers, employees, products,
                                               loaded_at), source=source)
        self._declare_view()

    def gold_notes(self) -> list[dict]:
        """What is noted about the stored gold tables; an empty note for one not stored."""
        versions = [current_version(self.spark, self.path(t)) for t in GOLD_TABLES]
        return [read_note(self.spark, v) if v else {} for v in versions]

    def holds_gold_of(self, source: str) -> bool:
        """Whether all stored gold tables were built from these feeds, drops merged later included."""
        return all(note.get("source") == source for note in self.gold_notes())

    def holds(self, table: str, source: str) -> bool:
        """Whether a table is stored and was built from this state of its sources."""
        version = current_version(self.spark, self.path(table))
        return version is not None and read_note(self.spark, version).get("source") == source

    def holds_drops(self, source: str) -> bool:
        """Whether the stored fact was built from these feeds and drop files were merged into it."""
        note = self.gold_notes()[-1]
        return note.get("source") == source and bool(note.get("loaded_files"))

    def refresh(self, feeds: Feeds, as_of=DEFAULT_AS_OF,
                loaded_at: dt.datetime | None = None, source: str | None = None) -> DataFrame:
        """Full refresh that publishes only when every load check passes.

        Returns the failing scorecard rows (check, table_name, violations);
        when it is empty, silver and gold were replaced, otherwise they keep
        their previous contents.
        """
        loaded_at = loaded_at or _now()
        self.land_bronze(feeds, loaded_at)
        landed = self.bronze_feeds()
        summary = C.data_quality_summary(landed)
        self._write(AUDIT_TABLE, summary.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp")))
        failing = self.read(AUDIT_TABLE).where(F.col("violations") > 0).drop("loaded_at")
        if failing.limit(1).count() == 0:
            for table, df in silver_tables(landed, loaded_at).items():
                self._write(table, df)
            self.publish_feeds(landed, as_of, loaded_at, source)
        return failing

    def refresh_with_quarantine(self, feeds: Feeds, as_of=DEFAULT_AS_OF,
                                loaded_at: dt.datetime | None = None, source: str | None = None) -> DataFrame:
        """Full refresh that publishes accepted rows and sets the rest aside.

        Silver receives the accepted rows only (one per published key);
        the quarantine table lists every rejected distinct input row with
        its first reason.  Returns the quarantine as stored.
        """
        loaded_at = loaded_at or _now()
        self.land_bronze(feeds, loaded_at)
        landed = self.bronze_feeds()
        self.publish_feeds(landed, as_of, loaded_at, source)
        gold = self.gold()  # as stored, so that nothing below computes it again
        rejected = quarantine(landed, gold).withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))
        self._write(QUARANTINE_TABLE, rejected)
        for table, df in accepted_silver(gold, loaded_at).items():
            self._write(table, df)
        return self.read(QUARANTINE_TABLE).drop("loaded_at")

    def apply_drops(self, drop_lines: DataFrame, loaded_at: dt.datetime | None = None,
                    drops: str | None = None) -> DataFrame:
        """Merge the drop files that are new into the stored fact, rewriting only touched years.

        A fact line from a drop file keeps the file, line and arrival of its
        version, so a file that comes late replaces only older versions, and any
        order of files gives the same fact.  The years touched are those of the
        winning versions and of the lines they replace.  The new version of the
        fact holds these years and refers to older versions for all others.

        The table ``loaded_drop_files`` lists the files taken in.  Which of its
        versions counts is noted with the fact, so both change in one step, and a
        run that breaks off can be repeated.  Without new files nothing is written.
        Malformed lines, with their text, and invalid rows go to ``drop_rejects``.
        ``drops`` identifies the drop table.  Returns the rejected rows.
        """
        loaded_at = loaded_at or _now()
        note = read_note(self.spark, current_version(self.spark, self.path("fact_orders")))
        files = drop_lines.select("DropFile").distinct()
        if note.get("loaded_files"):
            files = files.join(self.spark.read.parquet(note["loaded_files"]), "DropFile", "left_anti")
        files = _cut(files)
        if files.isEmpty() and note.get("loaded_files"):
            return self.read("drop_rejects")

        rows, malformed = parse_drop_lines(drop_lines.join(files, "DropFile", "left_semi"))
        judged = _cut(judge_drop_rows(rows, self.gold()))
        arrived = _cut(latest_versions(judged.where(F.col("reason").isNull()).drop("reason")))
        fact, place = self._fact_with_places(), F.struct(*DROP_ORDER)
        before = _cut(fact.select(*ORDER_KEY, "OrderYear", place.alias("_before"))
                      .join(arrived.select(*ORDER_KEY), ORDER_KEY, "left_semi"))
        winners = _cut(arrived.join(before, ORDER_KEY, "left").where(
            F.col("_before.ArrivedAt").isNull() | (place > F.col("_before"))).drop("_before"))
        # A handful of years.
        years = sorted(r[0] for r in winners.select(F.explode(F.array(F.year("OrderDate"), "OrderYear")).alias("y"))
                       .where("y IS NOT NULL").distinct().collect())
        kept = {}
        for folder, stored_years in self._fact_folders():
            if left := [y for y in stored_years if y not in years]:
                kept[folder] = left
        merged = merge_into_fact(fact.where(F.col("OrderYear").isin(years)), winners.drop("OrderYear"), loaded_at, DROP_ORDER)

        rejects = (malformed.select("DropFile", "LineNo", F.lit("malformed_line").alias("reason"), "Line")
                   .unionByName(judged.where(F.col("reason").isNotNull())
                                .select("DropFile", "LineNo", "reason", F.lit(None).cast("string").alias("Line")))
                   .withColumn("loaded_at", F.lit(loaded_at).cast("timestamp")))
        if note.get("loaded_files"):
            files = files.unionByName(self.spark.read.parquet(note["loaded_files"]))
            rejects = rejects.unionByName(self.spark.read.parquet(note["rejects"]))
        self._write("loaded_drop_files", files)
        self._write("drop_rejects", rejects)
        self._write("fact_orders", merged, source=note.get("source"), drops=drops, kept=kept,
                    loaded_files=current_version(self.spark, self.path("loaded_drop_files")),
                    rejects=current_version(self.spark, self.path("drop_rejects")))
        return self.read("drop_rejects")

    # ------------------------------------------------------------ reading

    def _years_in(self, folder: str) -> list[int]:
        return [int(n.split("=")[1]) for n in folder_names(self.spark, folder) if n.startswith("OrderYear=")]

    def _fact_folders(self) -> list[tuple[str, list[int]]]:
        """The folders that make up the current fact, with the years that count in each."""
        folder = current_version(self.spark, self.path("fact_orders"))
        return [(folder, self._years_in(folder)), *read_note(self.spark, folder).get("kept", {}).items()]

    def read(self, table: str) -> DataFrame:
        """The current version of a stored table; the fact keeps its declared column order."""
        if table == "fact_orders":
            return self._fact_with_places().select(*FACT_COLUMNS)
        folder = self._current(table)
        return self.spark.read.schema(T.StructType.fromJson(read_note(self.spark, folder)["schema"])).parquet(folder)

    def _current(self, table: str) -> str:
        folder = current_version(self.spark, self.path(table))
        if folder is None:
            raise ValueError(f"no table {table} is stored under {self.root}")
        return folder

    def _fact_with_places(self) -> DataFrame:
        """The fact with the arrival, file and line of each version that came from a drop file."""
        folder = self._current("fact_orders")
        schema = T.StructType.fromJson(read_note(self.spark, folder)["schema"])
        for field in DROP_LINE_SCHEMA:
            if field.name in DROP_ORDER and field.name not in schema.names:
                schema = schema.add(field)
        reader = self.spark.read.schema(schema)
        parts = [reader.parquet(path).where(F.col("OrderYear").isin(years)) if path != folder else reader.parquet(path)
                 for path, years in self._fact_folders()]
        return reduce(DataFrame.unionByName, parts)

    def gold(self) -> Gold:
        """The published star schema, read from storage."""
        return Gold(*(self.read(t) for t in GOLD_TABLES))

    def sql(self, text: str) -> DataFrame:
        """Run SQL over the stored gold tables, named without a database.

        The names are bound to the current versions while the text is
        analysed, so the result stays the same whatever is published later,
        and the session's current database is left alone.
        """
        for table in GOLD_TABLES:
            self.read(table).createOrReplaceTempView(table)
        try:
            return self.spark.sql(text)
        finally:
            for table in GOLD_TABLES:
                self.spark.catalog.dropTempView(table)

    def dashboard_snapshot(self, out_root: str | None = None) -> DataFrame:
        """Write every dashboard dataset, from the stored gold, to its own folder.

        Each snapshot has a new folder.  It ends with the table ``listing``,
        so a dashboard reads the newest snapshot that has one.  Returns the
        listing: dataset, path and row_count.
        """
        snapshot = new_version((out_root or f"{self.root}/dashboard").rstrip("/"))
        gold = self.gold()
        counts = []
        for name, build in DASHBOARD_DATASETS.items():
            target = f"{snapshot}/{name}"
            build(gold).write.parquet(target)
            counts.append(self.spark.read.parquet(target).agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("dataset"), F.lit(target).alias("path"), "row_count"))
        reduce(DataFrame.unionByName, counts).coalesce(1).write.parquet(f"{snapshot}/listing")
        return self.spark.read.parquet(f"{snapshot}/listing")

    def monthly_view(self) -> DataFrame:
        """The rows of the monthly view, from the current version of the fact."""
        return monthly_summary(self.read("fact_orders"))


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Distinct orders, units and sales per month with fact rows."""
    return (fact.groupBy("OrderYear", "OrderMonth")
            .agg(F.countDistinct("OrderID").alias("TotalOrders"),
                 F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
                 F.sum("Sales").cast("decimal(22,2)").alias("TotalSales")))


def accepted_silver(gold: Gold, loaded_at) -> dict[str, DataFrame]:
    """Silver tables holding only the rows behind the published gold rows."""
    stamp = F.lit(loaded_at).cast("timestamp").alias("loaded_at")
    return {
        "silver_customers": gold.customers.select("CustomerID", "FirstName", "LastName", "Country",
                                                  "Score", stamp),
        "silver_employees": gold.employees.select("EmployeeID", "FirstName", "LastName",
                                                  "Department", "BirthDate", "Gender", "Salary",
                                                  "ManagerID", stamp),
        "silver_products": gold.products.select("ProductID", "Product", "Category", "Price", stamp),
        "silver_orders": gold.fact.select("OrderID", "ProductID", "CustomerID", "SalesPersonID",
                                          "OrderDate", "ShipDate", "OrderStatus", "ShipAddress",
                                          "BillAddress", "Quantity", "Sales", "CreationTime",
                                          "SourceSystem", stamp),
    }

