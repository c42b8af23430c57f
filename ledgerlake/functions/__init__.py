"""Column expressions shared by the jobs: typing, rounding and text keys."""

from ledgerlake.functions.parsing import (
    is_blank,
    parse_date,
    parse_datetime,
    parse_int,
    parse_money,
    trim_spaces,
)
from ledgerlake.functions.rounding import half_up_quotient, mean_rounded, money_ratio, round_ratio
from ledgerlake.functions.text import INSENSITIVE, by_group_name, canonicalize, same_text, spelling_map, year_month

__all__ = [
    "INSENSITIVE",
    "by_group_name",
    "canonicalize",
    "half_up_quotient",
    "is_blank",
    "mean_rounded",
    "money_ratio",
    "parse_date",
    "parse_datetime",
    "parse_int",
    "parse_money",
    "round_ratio",
    "same_text",
    "spelling_map",
    "trim_spaces",
    "year_month",
]
