"""Daily order drop files, one row per text line.

Each file is comma-separated text whose first line is a header.  Parsing a
line is a narrow projection that runs in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.feeds import ORDER_COLUMNS
from ledgerlake.sources.fields import split_fields, unquote

# Columns of the drop-line table.
DROP_LINE_SCHEMA = T.StructType([
    T.StructField("DropFile", T.StringType()),
    T.StructField("LineNo", T.LongType()),
    T.StructField("ArrivedAt", T.TimestampType()),
    T.StructField("Line", T.StringType()),
])

DROP_FIELDS = len(ORDER_COLUMNS)


def split_lines(drop_lines: DataFrame) -> DataFrame:
    """Drop-line rows with ``_fields`` (array of texts) and ``_text`` (line without CR).

    Header lines (line 1 of a file) and lines empty after dropping a
    trailing carriage return are removed.
    """
    text = F.regexp_replace(F.col("Line"), "\r\\z", "")
    return (drop_lines.select("DropFile", "LineNo", "ArrivedAt", "Line", text.alias("_text"))
            .where((F.col("LineNo") != 1) & (F.col("_text") != ""))
            .withColumn("_fields", split_fields(F.col("_text"))))


def parse_drop_lines(drop_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): lines with exactly twelve fields become order rows of text.

    ``rows`` has DropFile, LineNo, ArrivedAt and the twelve order fields;
    ``rejects`` has DropFile, LineNo and the raw Line of every line with
    fewer or more fields.
    """
    split = split_lines(drop_lines)
    good = split.where(F.size("_fields") == DROP_FIELDS)
    rows = good.select("DropFile", "LineNo", "ArrivedAt",
                       *[unquote(F.col("_fields")[i]).alias(c) for i, c in enumerate(ORDER_COLUMNS)])
    rejects = split.where(F.size("_fields") != DROP_FIELDS).select(
        "DropFile", "LineNo", "Line", F.size("_fields").alias("FieldCount"))
    return rows, rejects
