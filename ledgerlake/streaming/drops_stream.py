"""Continuous ingestion of order drop files with Structured Streaming.

Drop-line files (DropFile, LineNo, ArrivedAt, Line) land in a folder.  Two
streaming queries read it:

* the **versions** query parses, types and validates each line, keeps the
  latest valid version of every (OrderID, ProductID) in Spark's state store
  (a ``max`` over a struct led by ArrivedAt, DropFile, LineNo, so a file
  that arrives late still loses to newer ones), and writes the versions
  changed by each micro-batch to a table that is merged now and then;
* the **rejects** query appends malformed and invalid lines to ``rejects``.

Daily sales are an aggregate over the current lines, so a replaced version
stops counting as soon as its successor is in.

Every query has its own checkpoint folder, so after a stop (or a lost
executor) a restart resumes from the last committed batch.  Batch outputs
are written by batch id with overwrite, so a batch replayed after a
failure replaces its own output instead of adding to it: nothing is lost
or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.gold import ORDER_KEY, Gold
from ledgerlake.operators.merge import DROP_ORDER, judge_drop_rows
from ledgerlake.sources.drops import DROP_LINE_SCHEMA, parse_drop_lines
from ledgerlake.streaming.batches import BatchTable

CURRENT_COLUMNS = ["OrderID", "ProductID", "CustomerID", "SalesPersonID", "OrderDate", "ShipDate",
                   "OrderStatus", "Quantity", "Sales", "ArrivedAt"]
_VERSION_FIELDS = DROP_ORDER + [c for c in CURRENT_COLUMNS if c not in ORDER_KEY + ["ArrivedAt"]]


def read_drop_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Drop-line files landing under ``source`` (a folder or a glob), as a stream."""
    reader = spark.readStream.schema(DROP_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def judged_stream(lines: DataFrame, dims: Gold) -> tuple[DataFrame, DataFrame]:
    """(judged rows with reason, malformed lines) of a drop-line stream."""
    rows, malformed = parse_drop_lines(lines)
    return judge_drop_rows(rows, dims), malformed


def _rejects(judged: DataFrame, malformed: DataFrame) -> DataFrame:
    return (malformed.select("DropFile", "LineNo", F.lit("malformed_line").alias("reason"), "Line")
            .unionByName(judged.where(F.col("reason").isNotNull())
                         .select("DropFile", "LineNo", "reason", F.lit(None).cast("string").alias("Line"))))


def latest_of_each(versions: DataFrame) -> DataFrame:
    """Per order line, the version that came last."""
    return (versions.groupBy(*ORDER_KEY).agg(F.max(F.struct(*[F.col(c) for c in _VERSION_FIELDS])).alias("_v"))
            .select(*ORDER_KEY, *[F.col("_v")[c].alias(c) for c in _VERSION_FIELDS]))


def version_table(spark: SparkSession, out_root: str) -> BatchTable:
    """The changed versions that each micro-batch wrote."""
    return BatchTable(spark, out_root, "current", latest_of_each)


def start_version_queries(lines: DataFrame, dims: Gold, out_root: str,
                          available_now: bool = True):
    """Start the versions and rejects queries; returns both StreamingQuery handles."""
    judged, malformed = judged_stream(lines, dims)
    latest, table = latest_of_each(judged.where(F.col("reason").isNull())), version_table(lines.sparkSession, out_root)
    versions = latest.writeStream.outputMode("update").foreachBatch(table.write)
    rejects = _rejects(judged, malformed).writeStream.format("parquet").outputMode("append")
    versions = versions.option("checkpointLocation", f"{out_root}/_checkpoints/versions")
    rejects = rejects.option("checkpointLocation", f"{out_root}/_checkpoints/rejects")
    if available_now:
        versions = versions.trigger(availableNow=True)
        rejects = rejects.trigger(availableNow=True)
    return versions.start(), rejects.start(f"{out_root}/rejects")


def current_order_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """The kept version of every order line, from the versions query's output."""
    return version_table(spark, out_root).read().select(*CURRENT_COLUMNS)


def daily_sales(current: DataFrame) -> DataFrame:
    """Lines, units and sales per OrderDate over the current order lines."""
    return current.groupBy("OrderDate").agg(
        F.count(F.lit(1)).alias("Lines"), F.sum("Quantity").cast("bigint").alias("Units"),
        F.sum("Sales").cast("decimal(22,2)").alias("Sales"))
