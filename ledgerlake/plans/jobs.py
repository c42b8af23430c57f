"""Runnable jobs: one function of (spark, feed_dir) per query.

``feed_dir`` is a folder holding the five feeds as Parquet
(``customer_feed.parquet`` ...) and, for the drop jobs,
``order_drops.parquet``.  Report jobs read a star schema that is stored once
for each state of the feeds (:mod:`ledgerlake.plans.serving`).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import spelling_map
from ledgerlake.operators import checks as C
from ledgerlake.operators import hierarchy as H
from ledgerlake.operators.gold import DEFAULT_AS_OF, ORDER_KEY, Gold, build_gold
from ledgerlake.operators.merge import DROP_ORDER, judge_drop_rows, upsert_drops
from ledgerlake.operators.silver import silver_tables
from ledgerlake.plans import analytics as A
from ledgerlake.plans import changes as X
from ledgerlake.plans import dashboard as D
from ledgerlake.plans import exports as E
from ledgerlake.plans import lifecycle as L
from ledgerlake.plans import monitoring as M
from ledgerlake.plans import order_lines as O
from ledgerlake.plans import patterns as T
from ledgerlake.plans import reports as R
from ledgerlake.plans import service as P
from ledgerlake.plans.serving import ServedGold, feeds_fingerprint, same_folder
from ledgerlake.plans.versions import current_version
from ledgerlake.plans.warehouse import Warehouse, _cut, monthly_summary
from ledgerlake.streaming import drops_stream as S
from ledgerlake.streaming.shipment_alerts import current_alerts, start_shipment_alerts
from ledgerlake.sources.drops import DROP_LINE_SCHEMA, parse_drop_lines
from ledgerlake.sources.feeds import FEED_COLUMNS, ORDER_SOURCES, read_csv_feeds, read_employment, read_feed, read_feeds


def gold_from_feeds(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> Gold:
    """The star schema straight from the feeds, storing nothing."""
    return build_gold(read_feeds(spark, feed_dir), as_of)


def report_gold(spark: SparkSession, feed_dir: str, as_of=DEFAULT_AS_OF) -> ServedGold:
    """The star schema reports read: each table stored once per state of its feeds."""
    return ServedGold(spark, feed_dir, as_of)


# ------------------------------------------------------------ layers

def silver_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Replace the stored silver customer table; returns it as stored."""
    return Warehouse(spark).replace(
        "silver_customers", silver_tables(read_feeds(spark, feed_dir))["silver_customers"])


def silver_employees(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Replace the stored silver employee table; returns it as stored."""
    return Warehouse(spark).replace(
        "silver_employees", silver_tables(read_feeds(spark, feed_dir))["silver_employees"])


def silver_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Replace the stored silver product table; returns it as stored."""
    return Warehouse(spark).replace(
        "silver_products", silver_tables(read_feeds(spark, feed_dir))["silver_products"])


def silver_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Replace the stored silver order table; returns it as stored."""
    return Warehouse(spark).replace(
        "silver_orders", silver_tables(read_feeds(spark, feed_dir))["silver_orders"])


def dim_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Replace the stored customer dimension; returns it as stored."""
    return Warehouse(spark).replace(
        "dim_customers", gold_from_feeds(spark, feed_dir).customers, feeds_fingerprint(spark, feed_dir))


def dim_employees(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Replace the stored employee dimension; returns it as stored."""
    return Warehouse(spark).replace(
        "dim_employees", gold_from_feeds(spark, feed_dir).employees, feeds_fingerprint(spark, feed_dir))


def dim_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Replace the stored product dimension; returns it as stored."""
    return Warehouse(spark).replace(
        "dim_products", gold_from_feeds(spark, feed_dir).products, feeds_fingerprint(spark, feed_dir))


def fact_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Replace the stored fact (every OrderYear partition); returns it as stored.

    A stored fact of the same feeds that drop files were merged into is left
    alone, and the fact without them is returned.
    """
    wh, source = Warehouse(spark), feeds_fingerprint(spark, feed_dir)
    if wh.holds_drops(source):
        return report_gold(spark, feed_dir).fact
    return wh.replace("fact_orders", gold_from_feeds(spark, feed_dir).fact, source)


def gold_from_raw(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The fact computed from the feeds in one job, writing no table."""
    return gold_from_feeds(spark, feed_dir).fact


# ------------------------------------------------------------ checks

def check_primary_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Keys held by two or more rows in the silver tables."""
    return C.check_primary_keys(silver_tables(read_feeds(spark, feed_dir)))


def check_not_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    """NULL count of every required silver column, zeros included."""
    return C.check_not_null(silver_tables(read_feeds(spark, feed_dir)))


def check_foreign_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver order lines whose customer, product or seller is not in silver."""
    return C.check_foreign_keys(silver_tables(read_feeds(spark, feed_dir)))


def check_manager_exists(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Employees whose manager is no employee."""
    return C.check_manager_exists(silver_tables(read_feeds(spark, feed_dir))["silver_employees"])


def check_types(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw values that fail to parse or exceed their width or range, per column."""
    return C.check_types(read_feeds(spark, feed_dir))


def data_quality_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One scorecard row per load check and table, zeros included."""
    return C.data_quality_summary(read_feeds(spark, feed_dir))


# ------------------------------------------------------- exploration

def order_date_range(spark: SparkSession, feed_dir: str) -> DataFrame:
    """First and last order date in the fact and the days between them."""
    return R.order_date_range(report_gold(spark, feed_dir))


def shipping_lag(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Days from order to shipment for every fact line."""
    return R.shipping_lag(report_gold(spark, feed_dir))


def employee_ages(spark: SparkSession, feed_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Age of every employee at the reference date, in years and days."""
    return R.employee_ages(report_gold(spark, feed_dir, as_of), as_of)


def age_by_department(spark: SparkSession, feed_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Headcount and age spread per department."""
    return R.age_by_department(report_gold(spark, feed_dir, as_of))


def orders_by_year(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders per year with the first and last order date of the year."""
    return R.orders_by_year(report_gold(spark, feed_dir))


def business_kpis(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Headline sales, units, orders, buyers and line-weighted average price."""
    return R.business_kpis(report_gold(spark, feed_dir))


def sales_by_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders, units and sales per order status."""
    return R.sales_by_status(report_gold(spark, feed_dir))


def sales_by_source(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders, sales and units per source feed (current against archive)."""
    return R.sales_by_source(report_gold(spark, feed_dir))


def category_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Products sold, units, sales and line-weighted price per category."""
    return R.category_performance(report_gold(spark, feed_dir))


def sales_by_country(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Buyers, orders and sales per customer country."""
    return R.sales_by_country(report_gold(spark, feed_dir))


def salary_by_department(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Headcount and salary figures per department."""
    return R.salary_by_department(report_gold(spark, feed_dir))


def sales_by_salesperson(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders, units and sales per selling employee, every department."""
    return R.sales_by_salesperson(report_gold(spark, feed_dir))


def segment_distribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers and score spread per stored value segment."""
    return R.segment_distribution(report_gold(spark, feed_dir))


def sales_by_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Units and sales per product name within each category."""
    return R.sales_by_product(report_gold(spark, feed_dir))


# --------------------------------------------------------- analytics

def monthly_sales_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders, units and sales per calendar month."""
    return R.monthly_sales_trend(report_gold(spark, feed_dir))


def yearly_sales_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders, units, sales and average order value per year."""
    return R.yearly_sales_trend(report_gold(spark, feed_dir))


def running_total_by_year(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly sales with a running total that restarts each year."""
    return R.running_total_by_year(report_gold(spark, feed_dir))


def moving_average_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly sales with the mean of this and the two previous months with sales."""
    return R.moving_average_sales(report_gold(spark, feed_dir))


def salesperson_yoy(spark: SparkSession, feed_dir: str, dept: str = "Sales") -> DataFrame:
    """Each sales rep's yearly sales against their previous active year."""
    return R.salesperson_yoy(report_gold(spark, feed_dir), dept)


def salesperson_next_year(spark: SparkSession, feed_dir: str, dept: str = "Sales") -> DataFrame:
    """Each sales rep's yearly sales beside their next active year's."""
    return R.salesperson_next_year(report_gold(spark, feed_dir), dept)


def category_contribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each category's sales, units, orders and share of all sales."""
    return R.category_contribution(report_gold(spark, feed_dir))


def product_share_of_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each product name's share of its category's sales."""
    return R.product_share_of_category(report_gold(spark, feed_dir))


def segment_overview(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers and score spread per value segment recomputed from the score."""
    return R.segment_overview(report_gold(spark, feed_dir))


def segment_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers, orders and sales per value segment, non-buyers counted."""
    return R.segment_revenue(report_gold(spark, feed_dir))


def customer_rank_in_segment(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every customer ranked by score within their segment; ties share a rank."""
    return R.customer_rank_in_segment(report_gold(spark, feed_dir))


def monthly_sales_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the monthly summary view over the stored fact; returns the summary of the feeds' own orders.

    The view also counts drop files merged into the stored fact.
    """
    stored_gold(spark, feed_dir)
    return monthly_summary(report_gold(spark, feed_dir).fact)


# --------------------------------------------------------- dashboard

def dash_kpis(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dashboard headline figures from the fact alone."""
    return D.dash_kpis(report_gold(spark, feed_dir))


def dash_monthly_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dashboard monthly sales and order counts."""
    return D.dash_monthly_sales(report_gold(spark, feed_dir))


def dash_category_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dashboard sales and units per category."""
    return D.dash_category_sales(report_gold(spark, feed_dir))


def dash_country_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dashboard sales and orders per customer country."""
    return D.dash_country_sales(report_gold(spark, feed_dir))


def dash_segments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dashboard customer count and average score per segment."""
    return D.dash_segments(report_gold(spark, feed_dir))


def dash_salesperson_yoy(spark: SparkSession, feed_dir: str, dept: str = "Sales") -> DataFrame:
    """Dashboard yearly sales per rep with the previous active year's."""
    return D.dash_salesperson_yoy(report_gold(spark, feed_dir), dept)


def dash_running_total(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dashboard monthly sales with a running total per year."""
    return D.dash_running_total(report_gold(spark, feed_dir))


def dash_salary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dashboard headcount and average salary per department."""
    return D.dash_salary(report_gold(spark, feed_dir))


def top_products(spark: SparkSession, feed_dir: str, k: int = D.DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` best-selling product names by sales."""
    return D.top_products(report_gold(spark, feed_dir), k)


def dash_category_share(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dashboard category sales with each category's percentage."""
    return D.dash_category_share(report_gold(spark, feed_dir))


def dash_moving_average(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dashboard monthly sales with a three-month moving average."""
    return D.dash_moving_average(report_gold(spark, feed_dir))


def order_years(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The distinct order years, for the year selector."""
    return D.order_years(report_gold(spark, feed_dir))


def running_total_for_year(spark: SparkSession, feed_dir: str, year: int = D.DEFAULT_YEAR) -> DataFrame:
    """The dashboard running total for one selected ``year``."""
    return D.running_total_for_year(report_gold(spark, feed_dir), year)


def dash_yoy_change(spark: SparkSession, feed_dir: str, dept: str = "Sales") -> DataFrame:
    """Dashboard rep yearly sales with the year-over-year percentage."""
    return D.dash_yoy_change(report_gold(spark, feed_dir), dept)


def salesperson_year_matrix(spark: SparkSession, feed_dir: str, years: tuple[int, ...] = D.DEFAULT_PIVOT_YEARS,
                            dept: str = "Sales") -> DataFrame:
    """One row per rep name, one sales column per year."""
    return D.salesperson_year_matrix(report_gold(spark, feed_dir), years, dept)


# --------------------------------------------------------- warehouse

# Ad hoc question answered over the stored gold tables by ``run_gold_sql``:
# sales, units and orders per customer country and year.
GOLD_SQL_EXAMPLE = """
SELECT c.Country, f.OrderYear, CAST(SUM(f.Sales) AS DECIMAL(22,2)) AS TotalSales,
       CAST(SUM(f.Quantity) AS BIGINT) AS TotalQuantity, COUNT(DISTINCT f.OrderID) AS Orders
FROM fact_orders f JOIN dim_customers c ON f.CustomerID = c.CustomerID
GROUP BY c.Country, f.OrderYear
"""


def land_bronze(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Land the five feeds as bronze text tables; returns rows per table."""
    return Warehouse(spark).land_bronze(read_feeds(spark, feed_dir))


def load_csv_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Land the five CSV exports of a folder as bronze; returns every record's table and fields.

    Malformed records go to the table ``malformed_records`` with their feed and text.
    """
    return Warehouse(spark).land_exports(*read_csv_feeds(spark, export_dir))


def warehouse_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Full refresh that publishes only when all checks pass; returns failing checks."""
    return Warehouse(spark).refresh(read_feeds(spark, feed_dir), source=feeds_fingerprint(spark, feed_dir))


def warehouse_refresh_quarantine(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Full refresh publishing accepted rows; returns the quarantined rows."""
    return Warehouse(spark).refresh_with_quarantine(read_feeds(spark, feed_dir), source=feeds_fingerprint(spark, feed_dir))


def stored_gold(spark: SparkSession, feed_dir: str) -> Warehouse:
    """The warehouse, with gold of this feed folder published if it holds none yet.

    Feeds that changed since are taken in by the next refresh, not by a question.
    """
    wh, source = Warehouse(spark), feeds_fingerprint(spark, feed_dir)
    if not all(same_folder(note.get("source"), source) for note in wh.gold_notes()):
        wh.publish_gold(report_gold(spark, feed_dir), source)
    return wh


def run_gold_sql(spark: SparkSession, feed_dir: str, text: str = GOLD_SQL_EXAMPLE) -> DataFrame:
    """Answer SQL ``text`` over the stored gold tables, merged drops included."""
    return stored_gold(spark, feed_dir).sql(text)


def dashboard_snapshot(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write every dashboard dataset, from the stored gold, to its own folder."""
    return stored_gold(spark, feed_dir).dashboard_snapshot()


# --------------------------------------------------------- hierarchy

def manager_cycles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Employees whose chain of managers loops back to them."""
    return H.manager_cycles(silver_tables(read_feeds(spark, feed_dir))["silver_employees"])


def reporting_chain(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Top of the management chain and the levels to it, per employee."""
    return H.reporting_chain(report_gold(spark, feed_dir).employees)


def team_sales_rollup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales of each manager's whole team, everyone below them included."""
    gold = report_gold(spark, feed_dir)
    return H.team_sales_rollup(gold.employees, gold.fact)


# ------------------------------------------------------------- drops

def read_drop_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The raw drop-file lines of a feed folder."""
    return spark.read.schema(DROP_LINE_SCHEMA).parquet(f"{feed_dir.rstrip('/')}/order_drops.parquet")


def ingest_order_drops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Parse the raw daily order files into bronze order rows of text.

    Malformed lines go to the table ``malformed_drop_lines`` with their file,
    line number and text.
    """
    rows, malformed = parse_drop_lines(read_drop_lines(spark, feed_dir))
    Warehouse(spark).replace("malformed_drop_lines", malformed.select("DropFile", "LineNo", "Line"))
    return rows


def drops_upsert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stored fact with every order line replaced by its latest valid drop version.

    Gold is published from the feeds first, unless the stored tables were
    built from these same feeds and hold no drops other than these.  The merge
    rewrites only the OrderYear partitions that the drops touch; invalid drop
    rows go to the ``drop_rejects`` table.  Returns the stored fact.
    """
    wh = Warehouse(spark)
    source = feeds_fingerprint(spark, feed_dir)
    drops = feeds_fingerprint(spark, feed_dir, extra_tables=("order_drops",))
    if not wh.holds_gold_of(source) or wh.gold_notes()[-1].get("drops") not in (None, drops):
        wh.publish_gold(report_gold(spark, feed_dir), source)
    wh.apply_drops(read_drop_lines(spark, feed_dir), drops=drops)
    return wh.read("fact_orders")


def nightly_drops_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Merge the drop files that are new since the last run; returns the monthly summary of the merged fact.

    The stored fact starts as the feeds' own, and again when the feeds have
    changed.  A run with new files also writes a new dashboard snapshot; one
    without any writes nothing.
    """
    wh, source = Warehouse(spark), feeds_fingerprint(spark, feed_dir)
    if not wh.holds_gold_of(source):
        wh.publish_gold(report_gold(spark, feed_dir), source)
    before = current_version(spark, wh.path("fact_orders"))
    wh.apply_drops(read_drop_lines(spark, feed_dir),
                   drops=feeds_fingerprint(spark, feed_dir, extra_tables=("order_drops",)))
    if current_version(spark, wh.path("fact_orders")) != before:
        wh.dashboard_snapshot()
    return wh.monthly_view()


def drops_merged(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The same merge as ``drops_upsert`` as one lazy plan, storing nothing."""
    rows, _rejects = parse_drop_lines(read_drop_lines(spark, feed_dir))
    merged, _invalid = upsert_drops(report_gold(spark, feed_dir), rows)
    return merged


# ---------------------------------------------------------- streaming

def _stream_root(spark: SparkSession, feed_dir: str, name: str = "") -> str:
    """Where the streams of a feed folder keep their progress and output."""
    return f"{Warehouse(spark).root}/streams/{hashlib.sha256((feed_dir.rstrip('/') + name).encode()).hexdigest()[:24]}"


def _streamed_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Take in the drop files that are new in the folder; returns the current order lines.

    Progress is kept in one place per folder, so the next call goes on where
    this one ended, or where it broke off.
    """
    source = feed_dir.rstrip("/")
    out = _stream_root(spark, feed_dir)
    lines = S.read_drop_stream(spark, f"{source}/order_drops*.parquet")
    for query in S.start_version_queries(lines, report_gold(spark, feed_dir), out):
        query.awaitTermination()
    return S.current_order_lines(spark, out)


def order_drops_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream new drop files in; store and return the latest valid version of each order line."""
    return Warehouse(spark).replace("current_drop_lines", _streamed_lines(spark, feed_dir))


def drop_sales_by_day_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream new drop files in; store and return daily sales over the kept versions."""
    return Warehouse(spark).replace("drop_sales_by_day", S.daily_sales(_streamed_lines(spark, feed_dir)))


def late_shipment_alerts(spark: SparkSession, feed_dir: str, days: int = 7) -> DataFrame:
    """Stream new drop files in; returns the order lines without a shipment ``days`` days after they were opened."""
    out = _stream_root(spark, feed_dir, f"alerts after {days} days")
    lines = S.read_drop_stream(spark, f"{feed_dir.rstrip('/')}/order_drops*.parquet")
    start_shipment_alerts(lines, report_gold(spark, feed_dir), out, days).awaitTermination()
    return current_alerts(spark, out, days)


# ----------------------------------------------------- monitoring and analytics

def approx_buyers_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate distinct buyers and orders per month, from sketches."""
    return M.approx_buyers_by_month(report_gold(spark, feed_dir))


def approx_sales_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line sales per category."""
    return M.approx_sales_quantiles(report_gold(spark, feed_dir))


def sales_by_segment_and_country(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales per value segment and country, with the country's share."""
    return M.sales_by_segment_and_country(report_gold(spark, feed_dir))


def sales_total_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Whether each report's sales total equals the fact's."""
    return M.sales_total_reconciliation(report_gold(spark, feed_dir))


def customer_value_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Buyers grouped into value clusters learned from their purchases."""
    return A.customer_value_clusters(report_gold(spark, feed_dir))


def monthly_sales_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Next months' sales per category from the monthly history."""
    return A.monthly_sales_forecast(report_gold(spark, feed_dir))


# ---------------------------------------------------------- lifecycle

def customer_cohort_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Buyers per first-order month and how many order again each later month."""
    return L.customer_cohort_retention(report_gold(spark, feed_dir))


def late_entry_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order lines entered more than 30 days after their order date, per source and year."""
    return L.late_entry_report(report_gold(spark, feed_dir))


def drop_file_arrival_lag(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Days from each drop file's date to its arrival, and files that overtook later ones."""
    return L.drop_file_arrival_lag(read_drop_lines(spark, feed_dir))


def repeat_purchase_rate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Buyers per year and country, and how many ordered more than once that year."""
    return L.repeat_purchase_rate(report_gold(spark, feed_dir))


def order_status_funnel(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order lines per month by status group: open, shipped, delivered, cancelled, returned."""
    return L.order_status_funnel(report_gold(spark, feed_dir))


# ---------------------------------------------------- service and order lines

def employee_tenure(spark: SparkSession, feed_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """First hire, days and years of service of every employee at ``as_of``, breaks left out."""
    return P.employee_tenure(report_gold(spark, feed_dir), read_employment(spark, feed_dir), as_of)


def sales_by_tenure(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales by the seller's full years of service on the order date."""
    return P.sales_by_tenure(report_gold(spark, feed_dir), read_employment(spark, feed_dir))


def open_order_backlog(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lines, units and sales still waiting to be shipped at the end of each day."""
    return O.open_order_backlog(report_gold(spark, feed_dir))


def products_bought_together(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance."""
    return O.products_bought_together(report_gold(spark, feed_dir))


def _valid_drops(spark: SparkSession, feed_dir: str, gold: ServedGold, columns: list[str] | None = None) -> DataFrame:
    """The drop rows that pass the fact's rules, typed.

    With ``columns``, only these and the keys are kept, and the lines are parsed
    once, however often the result is read.
    """
    judged = judge_drop_rows(parse_drop_lines(read_drop_lines(spark, feed_dir))[0], gold)
    valid = judged.where("reason IS NULL")
    return valid if columns is None else _cut(valid.select(*ORDER_KEY, *DROP_ORDER, *columns))


def order_line_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store and return every version of each order line with the time it was valid."""
    gold = report_gold(spark, feed_dir)
    return Warehouse(spark).replace(
        "order_line_history", O.order_line_history(gold.fact, _valid_drops(spark, feed_dir, gold)))


def drop_status_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order lines per drop day whose status moved forward, backward or to Cancelled."""
    gold = report_gold(spark, feed_dir)
    return O.drop_status_changes(gold.fact, _valid_drops(spark, feed_dir, gold), read_drop_lines(spark, feed_dir))


# ---------------------------------------------------- changes over time

def monthly_summary_deltas(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How each day's drops change the monthly figures; also brings the table ``monthly_summary`` up to date.

    Both tables are written once for each state of the feeds and drops.
    """
    wh, gold = Warehouse(spark), report_gold(spark, feed_dir)
    source = feeds_fingerprint(spark, feed_dir, extra_tables=("order_drops",))
    if not all(wh.holds(t, source) for t in ("monthly_summary_changes", "monthly_summary")):
        changes = wh.replace("monthly_summary_changes",
                             X.monthly_changes(gold.fact, _valid_drops(spark, feed_dir, gold, X.MONTHLY_VALUES)), source)
        wh.replace("monthly_summary", X.monthly_with_changes(monthly_summary(gold.fact), changes), source)
    return wh.read("monthly_summary_changes")


def order_state_on_dates(spark: SparkSession, feed_dir: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Orders, units and sales per status at the end of each date; by default, of each day on which drops arrived."""
    gold, lines = report_gold(spark, feed_dir), read_drop_lines(spark, feed_dir)
    if dates is None:  # one row a day
        dates = [r[0] for r in lines.select(L.utc_date("ArrivedAt")).distinct().collect()]
    values = ["OrderStatus", "Quantity", "Sales"]
    drops = _valid_drops(spark, feed_dir, gold, values)
    statuses = spelling_map(gold.fact.select("OrderStatus").unionByName(drops.select("OrderStatus")), "OrderStatus")
    return X.order_states(O.order_line_history(gold.fact, drops, values), dates, statuses)


def changed_feed_rows(spark: SparkSession, feed_dir: str, earlier: str = "order_archive_feed",
                      later: str = "order_feed") -> DataFrame:
    """Order lines that two loads of an order feed don't share: added, removed or changed, and in which columns."""
    return X.changed_rows(read_feed(spark, feed_dir, earlier), read_feed(spark, feed_dir, later), ["OrderID", "ProductID"])


# ----------------------------------------------------------- raw exports

def profile_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """What each column of the raw exports holds: nulls, blanks, padding, different values, lengths."""
    tables = {name: read_feed(spark, feed_dir, name) for name in FEED_COLUMNS}
    return E.profile(tables | {"employment_feed": read_employment(spark, feed_dir)})


def archive_rollover(spark: SparkSession, feed_dir: str, first_open_day: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Move orders from before ``first_open_day`` to the archive; stores and returns both feeds as they are afterwards.

    The given feeds stay as they are.  The archive is written first: a run that
    breaks off leaves no row out, and repeating it sets both tables right.
    """
    wh, feeds = Warehouse(spark), read_feeds(spark, feed_dir)
    closed = wh.replace("closed_orders", E.closed_orders(feeds.orders, first_open_day))
    current, archive = E.roll_over(feeds.orders, feeds.orders_archive, closed)
    archive, current = wh.replace("archived_order_feed", archive), wh.replace("open_order_feed", current)
    return (current.select(F.lit(ORDER_SOURCES["order_feed"]).alias("Feed"), "*")
            .unionByName(archive.select(F.lit(ORDER_SOURCES["order_archive_feed"]).alias("Feed"), "*")))


# ------------------------------------------------------------- patterns

def sales_cube(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales by country, category and year with all subtotals."""
    return T.sales_cube(report_gold(spark, feed_dir))


def time_to_next_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per value segment, how long customers take to order again."""
    return T.time_to_next_order(report_gold(spark, feed_dir))


def unusual_sales_days(spark: SparkSession, feed_dir: str, factor: float = 5.0) -> DataFrame:
    """Days whose sales stand out from the same weekday of their quarter."""
    return T.unusual_sales_days(report_gold(spark, feed_dir), factor)


def frequent_baskets(spark: SparkSession, feed_dir: str, per_thousand: int = 2) -> DataFrame:
    """Sets of three or more products that many orders contain together."""
    return T.frequent_baskets(report_gold(spark, feed_dir), per_thousand)


def product_recommendations(spark: SparkSession, feed_dir: str, k: int = 5) -> DataFrame:
    """For each customer, the products to offer next."""
    return T.product_recommendations(report_gold(spark, feed_dir), k)


def returning_buyers_between_periods(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated buyers of any two months and of both, from one stored sketch for each month."""
    wh, source = Warehouse(spark), feeds_fingerprint(spark, feed_dir)
    if not wh.holds("buyer_sketches", source):
        wh.replace("buyer_sketches", T.buyer_sketches(report_gold(spark, feed_dir)), source)
    return T.returning_buyers(wh.read("buyer_sketches"))


def similar_customers(spark: SparkSession, feed_dir: str, least: float = 0.6) -> DataFrame:
    """Per customer, others with nearly the same name, to find people entered twice."""
    return T.similar_customers(report_gold(spark, feed_dir), least)
