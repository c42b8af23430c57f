"""Splitting one comma-separated record into its fields.

A field enclosed in double quotes may hold commas and line breaks, and a
doubled quote inside it is one quote; an unquoted ``\\N`` is NULL and an empty
field is the empty string.  One regular expression splits a record on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its separating comma: a quoted field (closed right before
# a comma or the end of the record) or any run of non-comma characters.  The
# possessive repeats never backtrack, so a field of any length needs no stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'
NULL_MARK = "\\N"


def split_fields(record: Column) -> Column:
    """The fields of a record as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field text: quotes removed and doubled quotes undone; unquoted \\N is NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return (F.when(field == F.lit(NULL_MARK), F.lit(None).cast("string"))
            .when(quoted, inner)
            .otherwise(field))
