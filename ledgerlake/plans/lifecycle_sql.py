"""Reference SQL of the lifecycle reports, for DuckDB over the raw tables."""

from __future__ import annotations

from ledgerlake.plans.model_sql import fold, with_model
from ledgerlake.plans.reports_sql import COUNTRY_NAMES


def _pct(part: str, whole: str) -> str:
    """part / whole * 100 rounded half up to 2 places (whole numbers, whole > 0)."""
    return (f"CAST(CAST(((2 * CAST({part} AS HUGEINT) * 10000 + CAST({whole} AS HUGEINT)) "
            f"// (2 * CAST({whole} AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2))")


CUSTOMER_COHORT_RETENTION_SQL = with_model(f"""
, active AS (SELECT DISTINCT CustomerID, OrderYear * 12 + OrderMonth - 1 AS m FROM fact_orders)
, firsts AS (SELECT CustomerID, min(m) AS c FROM active GROUP BY CustomerID)
, counts AS (SELECT f.c, a.m - f.c AS k, count(*) AS n FROM active a JOIN firsts f USING (CustomerID)
             GROUP BY f.c, a.m - f.c)
SELECT CAST(c // 12 AS INTEGER) AS CohortYear, CAST(c % 12 + 1 AS INTEGER) AS CohortMonth,
       CAST(k AS INTEGER) AS MonthsSinceFirst, CAST(n AS BIGINT) AS ActiveBuyers,
       CAST(s.n0 AS BIGINT) AS CohortSize, {_pct('n', 's.n0')} AS RetentionPct
FROM counts JOIN (SELECT c AS c0, n AS n0 FROM counts WHERE k = 0) s ON counts.c = s.c0""")

LATE_ENTRY_REPORT_SQL = with_model(f"""
, d AS (SELECT SourceSystem, OrderYear,
               date_diff('day', OrderDate, CAST(CreationTime AS DATE)) AS delay FROM fact_orders)
SELECT SourceSystem, CAST(OrderYear AS INTEGER) AS OrderYear, CAST(count(*) AS BIGINT) AS Lines,
       CAST(count(*) FILTER (WHERE delay > 30) AS BIGINT) AS LateLines,
       {_pct('count(*) FILTER (WHERE delay > 30)', 'count(*)')} AS LatePct,
       CAST(max(delay) AS INTEGER) AS MaxDelayDays
FROM d GROUP BY SourceSystem, OrderYear""")

DROP_FILE_ARRIVAL_LAG_SQL = """
WITH files AS (
  SELECT DropFile, max(ArrivedAt) AS ArrivedAt,
         count(*) FILTER (WHERE LineNo <> 1 AND regexp_replace(Line, '\\r$', '') <> '') AS DataLines
  FROM order_drops GROUP BY DropFile),
named AS (
  SELECT DropFile, regexp_extract(DropFile, 'orders_([0-9]{8})_([^./]+)\\.csv$', 2) AS Store,
         CAST(strptime(regexp_extract(DropFile, 'orders_([0-9]{8})_([^./]+)\\.csv$', 1), '%Y%m%d') AS DATE)
           AS FileDate,
         ArrivedAt, DataLines FROM files)
SELECT DropFile, Store, FileDate, ArrivedAt,
       CAST(date_diff('day', FileDate, CAST(timezone('UTC', ArrivedAt) AS DATE)) AS INTEGER) AS LagDays,
       CAST(DataLines AS BIGINT) AS DataLines,
       EXISTS (SELECT 1 FROM named l WHERE l.Store = named.Store AND l.FileDate > named.FileDate
                                       AND l.ArrivedAt < named.ArrivedAt) AS OutOfOrder
FROM named"""

REPEAT_PURCHASE_RATE_SQL = with_model(COUNTRY_NAMES + f"""
, per AS (SELECT OrderYear, Country, CustomerID, count(DISTINCT OrderID) AS n FROM fc
          GROUP BY OrderYear, Country, CustomerID)
SELECT CAST(OrderYear AS INTEGER) AS OrderYear, Country, CAST(count(*) AS BIGINT) AS Buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS RepeatBuyers,
       {_pct('count(*) FILTER (WHERE n >= 2)', 'count(*)')} AS RepeatPct
FROM per GROUP BY OrderYear, Country""")


def _status_in(*names: str) -> str:
    return "count(*) FILTER (WHERE " + " OR ".join(
        f"{fold('OrderStatus')} = '{n.lower()}'" for n in names) + ")"


ORDER_STATUS_FUNNEL_SQL = with_model(f"""
SELECT CAST(OrderYear AS INTEGER) AS OrderYear, CAST(OrderMonth AS INTEGER) AS OrderMonth,
       CAST(count(*) AS BIGINT) AS Lines,
       CAST({_status_in('processing', 'pending')} AS BIGINT) AS OpenLines,
       CAST({_status_in('shipped')} AS BIGINT) AS ShippedLines,
       CAST({_status_in('delivered')} AS BIGINT) AS DeliveredLines,
       CAST({_status_in('cancelled')} AS BIGINT) AS CancelledLines,
       CAST({_status_in('returned')} AS BIGINT) AS ReturnedLines,
       CAST(count(*) FILTER (WHERE OrderStatus IS NULL OR {fold('OrderStatus')} NOT IN
            ('processing', 'pending', 'shipped', 'delivered', 'cancelled', 'returned')) AS BIGINT)
         AS OtherLines
FROM fact_orders GROUP BY OrderYear, OrderMonth""")

LIFECYCLE_SQL = {
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "late_entry_report": LATE_ENTRY_REPORT_SQL,
    "drop_file_arrival_lag": DROP_FILE_ARRIVAL_LAG_SQL,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE_SQL,
    "order_status_funnel": ORDER_STATUS_FUNNEL_SQL,
}
