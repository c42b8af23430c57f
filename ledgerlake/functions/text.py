"""Text keys that compare ignoring case and accents.

Reports group names such as categories, countries, departments and
statuses the way the warehouse's case- and accent-insensitive collation
does: ``España``, ``Espana`` and ``ESPAÑA`` are one group, named by the
smallest of its spellings in binary order.

Grouping a large table directly on a collated column makes Spark fall
back from hash to sort aggregation.  Instead, the few distinct spellings
of a column are mapped to their group's name once (a tiny table), the
mapping is joined onto the rows (broadcast by adaptive execution when it
is small, a shuffle join otherwise), and the heavy aggregation then runs
as an ordinary hash aggregate on the plain string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode collation: case-insensitive and accent-insensitive.
INSENSITIVE = "UNICODE_CI_AI"


def same_text(left, right, collation: str = INSENSITIVE) -> Column:
    """Equality of two strings under a collation."""
    lc = F.col(left) if isinstance(left, str) else left
    rc = F.col(right) if isinstance(right, str) else right
    return F.collate(lc, collation) == F.collate(rc, collation)


def spelling_map(vocabulary: DataFrame, column: str,
                 collation: str = INSENSITIVE) -> DataFrame:
    """(spelling, name) for every distinct non-null spelling of ``column``.

    ``name`` is the binary-smallest spelling among those equal under the
    collation.  The result has one row per distinct spelling.
    """
    spellings = (vocabulary.select(F.col(column).alias("_spelling"))
                 .where(F.col("_spelling").isNotNull())
                 .distinct())
    keyed = spellings.withColumn("_group", F.collate("_spelling", collation))
    names = keyed.groupBy("_group").agg(F.min("_spelling").alias("_name"))
    return (keyed.join(names, "_group")
            .select("_spelling", F.collate("_name", "UTF8_BINARY").alias("_name")))


def canonicalize(df: DataFrame, column: str, mapping: DataFrame | None = None,
                 collation: str = INSENSITIVE) -> DataFrame:
    """Replace ``column`` by its group's name; NULL stays NULL.

    ``mapping`` is a spelling map that holds at least every spelling found in
    ``df``; by default it is made from ``df`` itself.
    """
    mapping = mapping if mapping is not None else spelling_map(df, column, collation)
    joined = df.join(mapping, df[column] == mapping["_spelling"], "left")
    return (joined.withColumn(column, F.coalesce(F.col("_name"), F.col(column)))
            .drop("_spelling", "_name"))


def with_group_names(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<column>Group`` for each column: the name of the group of its value."""
    for column in columns:
        df = canonicalize(df.withColumn(f"{column}Group", F.col(column)), f"{column}Group")
    return df


def by_group_name(df: DataFrame, column: str) -> DataFrame:
    """``column`` replaced by its group's name: the one stored beside it, if there is one."""
    name = f"{column}Group"
    return df.withColumn(column, F.col(name)).drop(name) if name in df.columns else canonicalize(df, column)


def year_month(year, month) -> Column:
    """'YYYY-MM' label of a year and month."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.concat(y.cast("string"), F.lit("-"), F.lpad(m.cast("string"), 2, "0"))
