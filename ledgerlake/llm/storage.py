"""Helpers shared by the document operators: text rules, stored steps, global row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other letter as it was; null counts as empty.

    ``lower`` does the same where a text is pure ASCII, and is several times faster.
    """
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it as read from there.

    Later steps restart from the files when an executor is lost, and Spark
    knows the table's true size, so it broadcasts it only when it is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_numbers(df: DataFrame, order: list[str], name: str = "row") -> DataFrame:
    """Add a gapless 0-based row number in the order of the given columns.

    The rows are range-partitioned and sorted; only one count per partition
    reaches the driver, so no task ever sees more than its own range.
    """
    spark, bits = df.sparkSession, 33
    numbered = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("_id", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_id", bits)
    starts, total = [], 0
    for k, n in sorted(tuple(r) for r in numbered.groupBy(part.alias("k")).count().collect()):
        starts.append((k, total))
        total += n
    # One row per partition: a few MB even for a million partitions.
    offsets = F.broadcast(spark.createDataFrame(starts or [(0, 0)], "_part long, _start long"))
    return (numbered.withColumn("_part", part).join(offsets, "_part")
            .withColumn(name, F.col("_start") + F.col("_id").bitwiseAND((1 << bits) - 1))
            .drop("_id", "_part", "_start"))
