"""Window building blocks used by the reports.

All of them run on already-aggregated rows (months, years, categories,
reps), never on raw fact lines, so a window with few or no partitions
stays cheap however large the fact grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.rounding import mean_rounded


def running_total(value: str, partition: list[str], order: list[str]) -> Column:
    """Sum of ``value`` from the partition's first row up to this one."""
    w = (Window.partitionBy(*partition).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum(value).over(w)


def moving_mean(value: str, order: list[str], rows: int = 3, *, scale: int = 2,
                out_scale: int = 2, out_type: str = "decimal(22,2)") -> Column:
    """Mean of this row and up to ``rows - 1`` preceding rows, rounded half up.

    Rows, not calendar periods: a missing month is skipped, and the first
    rows average fewer values.
    """
    w = Window.orderBy(*order).rowsBetween(-(rows - 1), Window.currentRow)
    return mean_rounded(F.sum(value).over(w), F.count(value).over(w), total_scale=scale,
                        out_scale=out_scale, out_type=out_type)


def previous_in_group(value: str, partition: list[str], order: list[str]) -> Column:
    """The preceding row's ``value`` within the group; NULL on the first."""
    return F.lag(value).over(Window.partitionBy(*partition).orderBy(*order))


def next_in_group(value: str, partition: list[str], order: list[str]) -> Column:
    """The following row's ``value`` within the group; NULL on the last."""
    return F.lead(value).over(Window.partitionBy(*partition).orderBy(*order))


def group_total(value: str, partition: list[str] | None = None) -> Column:
    """Total of ``value`` over the group (over all rows when no partition)."""
    return F.sum(value).over(Window.partitionBy(*(partition or [])))


def rank_by_count_above(df: DataFrame, group: str, score: str, rank_name: str) -> DataFrame:
    """Attach ``rank_name`` = 1 + number of rows of the group with a higher score.

    Ties share a rank and leave gaps.  Rather than sorting every row inside
    a handful of huge window partitions, rows are counted per (group, score),
    the small count table is ranked, and the ranks are joined back.
    """
    counts = df.groupBy(group, score).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(group).orderBy(F.desc(score)).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = counts.select(
        group, score,
        (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("int").alias(rank_name))
    return df.join(ranks, [group, score], "left")
