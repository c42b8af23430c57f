"""Reference SQL of the jobs on raw exports, for DuckDB."""

from __future__ import annotations

from ledgerlake.plans.model_sql import _date
from ledgerlake.sources.feeds import PROFILED_COLUMNS

_COLUMN_PROFILE = """
SELECT '{table}' AS TableName, '{column}' AS ColumnName, count(*) AS TotalRows, count(*) - count(v) AS Nulls,
       count(*) FILTER (regexp_full_match(v, '[ \\t]*')) AS Blanks,
       count(*) FILTER (regexp_matches(v, '^[ \\t]|[ \\t]$') AND NOT regexp_full_match(v, '[ \\t]*')) AS Padded,
       count(DISTINCT v) AS DistinctValues, min(length(v)) AS MinLength, max(length(v)) AS MaxLength,
       (SELECT CAST({column} AS VARCHAR) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS MostCommon,
       coalesce((SELECT count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY 1 DESC LIMIT 1), 0) AS MostCommonRows
FROM (SELECT CAST({column} AS VARCHAR) AS v FROM {table})"""

PROFILE_FEEDS_SQL = "\nUNION ALL".join(
    _COLUMN_PROFILE.format(table=table, column=column) for table, columns in PROFILED_COLUMNS.items() for column in columns)

ARCHIVE_ROLLOVER_SQL = f"""
WITH dated AS (SELECT OrderID, {_date('OrderDate')} AS d FROM order_feed)
, closed AS (SELECT DISTINCT OrderID FROM dated WHERE d IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM dated later WHERE later.OrderID = dated.OrderID AND later.d >= DATE '2024-01-01'))
, moved AS (SELECT * FROM order_feed WHERE EXISTS (SELECT 1 FROM closed WHERE closed.OrderID = order_feed.OrderID))
SELECT 'ORDERS' AS Feed, * FROM order_feed WHERE NOT EXISTS (SELECT 1 FROM closed WHERE closed.OrderID = order_feed.OrderID)
UNION ALL BY NAME SELECT 'ARCHIVE' AS Feed, * FROM moved
UNION ALL BY NAME SELECT 'ARCHIVE' AS Feed, * FROM order_archive_feed a WHERE NOT EXISTS (
  SELECT 1 FROM moved m WHERE m.OrderID = a.OrderID AND m.ProductID IS NOT DISTINCT FROM a.ProductID)"""

EXPORT_SQL = {
    "archive_rollover": ARCHIVE_ROLLOVER_SQL,
    "profile_feeds": PROFILE_FEEDS_SQL,
}
