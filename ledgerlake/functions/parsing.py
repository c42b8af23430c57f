"""Typing rules for raw feed values, as JVM column expressions.

Every rule is a built-in Spark expression (regular expressions, ``try_``
casts), so typing runs inside whole-stage code generation with no Python
in the row path.  A value that breaks its rule becomes NULL; the load
checks count such values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of valid values after trimming spaces.  Java regular expressions;
# \z anchors at the true end of the text (``$`` would also accept a final
# line break).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
MONEY_PATTERN = r"^-?[0-9]{1,10}(\.[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"

MONEY_TYPE = "decimal(12,2)"


def _col(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def trim_spaces(value) -> Column:
    """Strip leading and trailing spaces only; tabs and inner spaces stay."""
    return F.trim(_col(value))


def is_blank(value) -> Column:
    """True when the value is NULL or empty after trimming spaces."""
    c = _col(value)
    return c.isNull() | (F.trim(c) == "")


def parse_int(value) -> Column:
    """Whole number with an optional sign, within the int range, else NULL."""
    t = trim_spaces(value)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_int_lenient(value) -> Column:
    """Whole number read leniently: any number is truncated toward zero, junk is 0.

    ``' 49 '`` gives 49, ``79.5`` gives 79, ``1e2`` gives 100, and ``abc``,
    blanks and NULL give 0.  An opt-in alternative to :func:`parse_int`
    for consumers that prefer a default over a rejected value.
    """
    return F.coalesce(trim_spaces(value).try_cast("double").try_cast("int"), F.lit(0))


def parse_money(value) -> Column:
    """Decimal(12,2) rounded half away from zero, else NULL.

    Valid text is an optional minus, one to ten digits and an optional
    fraction; exponents, thousands separators and junk are rejected.
    """
    t = trim_spaces(value)
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast(MONEY_TYPE))


def parse_date(value) -> Column:
    """A real calendar day written yyyy-M-d, else NULL.

    The pattern fixes the layout; the cast then rejects days that do not
    exist (2001-02-30, 1988-4-31).
    """
    t = trim_spaces(value)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def parse_datetime(value) -> Column:
    """A real wall-clock time written yyyy-M-d H:m:s, else NULL.

    Cast to timestamp_ntz, so the result is time-zone free; the cast
    rejects impossible days, hour 24 and second 60.
    """
    t = trim_spaces(value)
    return F.when(t.rlike(DATETIME_PATTERN), t.try_cast("timestamp_ntz"))
