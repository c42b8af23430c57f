"""Alerts for order lines that no shipment was reported for in time, from the stream of drop files.

Of each order line only two facts matter: its first version, and when a version
first said anything else than waiting.  Both are minima, so they can be kept
for each micro-batch and put together in any order.  How far time has come is
the latest arrival of any row.

Each micro-batch writes its minima, then the alerts that fall due with it and
that no earlier batch gave.  All outputs are named by batch and overwritten, so a
batch that is replayed after a stop neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators.gold import ORDER_KEY, Gold
from ledgerlake.operators.merge import DROP_ORDER, judge_drop_rows
from ledgerlake.plans.order_lines import WAITING, is_any
from ledgerlake.sources.drops import parse_drop_lines
from ledgerlake.streaming.batches import BatchTable

ALERT_COLUMNS = [*ORDER_KEY, "CustomerID", "OrderDate", "OpenedAt", "DueAt"]


def _minima(lines: DataFrame, dims: Gold) -> DataFrame:
    """The first version of each order line, and the first arrival of one that doesn't wait."""
    judged = judge_drop_rows(parse_drop_lines(lines)[0], dims).where("reason IS NULL")
    versions = judged.withColumn("waits", F.coalesce(is_any("OrderStatus", WAITING), F.lit(False)))
    return versions.groupBy(*ORDER_KEY).agg(
        F.min(F.struct(*DROP_ORDER, "CustomerID", "OrderDate", "waits")).alias("first"),
        F.min(F.when(~F.col("waits"), F.col("ArrivedAt"))).alias("left_at"))


def _merged_minima(minima: DataFrame) -> DataFrame:
    return minima.groupBy(*ORDER_KEY).agg(F.min("first").alias("first"), F.min("left_at").alias("left_at"))


def _latest(progress: DataFrame) -> DataFrame:
    return progress.agg(F.max("ArrivedAt").alias("ArrivedAt"))


class AlertTables:
    """What the stream stores: minima of each order line, how far time has come, and the alerts given."""

    def __init__(self, spark: SparkSession, out: str):
        self.lines = BatchTable(spark, out, "lines", _merged_minima)
        self.progress = BatchTable(spark, out, "progress", _latest)
        self.alerts = BatchTable(spark, out, "alerts", lambda alerts: alerts)

    def overdue(self, days: int) -> DataFrame:
        """Order lines that are overdue by all that was read so far."""
        due = F.col("first.ArrivedAt") + F.expr(f"INTERVAL {int(days)} DAYS")
        now = self.progress.read().withColumnRenamed("ArrivedAt", "now")
        return (self.lines.read().where("first.waits").join(F.broadcast(now))  # a single row
                .withColumn("DueAt", due).where("now > DueAt AND (left_at IS NULL OR left_at > DueAt)")
                .select(*ORDER_KEY, "first.CustomerID", "first.OrderDate", F.col("first.ArrivedAt").alias("OpenedAt"), "DueAt"))


def start_shipment_alerts(lines: DataFrame, dims: Gold, out: str, days: int = 7, available_now: bool = True) -> StreamingQuery:
    """Start the query that takes in drop lines and writes alerts to ``out``/alerts as they fall due."""
    stored = AlertTables(lines.sparkSession, out)

    def take(batch: DataFrame, batch_id: int) -> None:
        stored.lines.write(_minima(batch, dims), batch_id)
        stored.progress.write(_latest(batch), batch_id)
        due, given = stored.overdue(days), stored.alerts.read(before=batch_id)
        stored.alerts.write(due.join(given.select(*ORDER_KEY), ORDER_KEY, "left_anti") if given else due, batch_id)

    query = lines.writeStream.foreachBatch(take).option("checkpointLocation", f"{out}/_checkpoints")
    return (query.trigger(availableNow=True) if available_now else query).start()


def current_alerts(spark: SparkSession, out: str, days: int = 7) -> DataFrame:
    """The alerts that still hold.

    Files may be read in another order than they arrived in.  An alert that a
    file read later proves wrong, by a shipment in time, is left out.
    """
    stored = AlertTables(spark, out)
    given = stored.alerts.read().select(*ORDER_KEY)
    return stored.overdue(days).join(given, ORDER_KEY, "left_semi").select(*ALERT_COLUMNS)
