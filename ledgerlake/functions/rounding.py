"""Exact half-away-from-zero rounding of ratios on decimals.

Spark's decimal division keeps only a few fractional digits, so rounding
its result again can round twice (x.xx4999996 -> x.xx5 -> x.x(x+1)).  These
helpers scale both sides to whole numbers and divide once with integer
arithmetic, so every ratio in the reports is rounded exactly once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def half_up_quotient(numerator: Column, denominator: Column) -> Column:
    """round(n / d) half away from zero for whole numbers; NULL when d is 0 or NULL."""
    n = numerator.cast(_WHOLE)
    d = denominator.cast(_WHOLE)
    a = F.abs(n) * 2 + F.abs(d)
    b = F.abs(d) * 2
    q = ((a - a % b) / b).cast(_WHOLE)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d.isNotNull() & (d != 0), signed)


def round_ratio(numerator: Column, denominator: Column, *, num_scale: int,
                den_scale: int, out_scale: int, out_type: str,
                multiplier: int = 1) -> Column:
    """numerator / denominator * multiplier, rounded half up to ``out_scale`` places.

    ``num_scale`` and ``den_scale`` are the decimal places the inputs carry
    (2 for money, 0 for counts).  The result is cast to ``out_type``.
    """
    n = (numerator * F.lit(10 ** num_scale)).cast(_WHOLE)
    d = (denominator * F.lit(10 ** den_scale)).cast(_WHOLE)
    shift = out_scale + den_scale - num_scale
    if shift >= 0:
        n = n * F.lit(multiplier * 10 ** shift)
    else:
        n = n * F.lit(multiplier)
        d = d * F.lit(10 ** (-shift))
    q = half_up_quotient(n, d)
    unit = F.lit(Decimal(1).scaleb(-out_scale)) if out_scale > 0 else F.lit(1)
    return (q * unit).cast(out_type)


def money_ratio(numerator: Column, denominator: Column, *, den_scale: int = 0,
                out_scale: int = 2, multiplier: int = 1,
                out_type: str = "decimal(22,2)") -> Column:
    """Ratio whose numerator is money (2 places)."""
    return round_ratio(numerator, denominator, num_scale=2, den_scale=den_scale,
                       out_scale=out_scale, out_type=out_type, multiplier=multiplier)


def mean_rounded(total: Column, count: Column, *, total_scale: int, out_scale: int,
                 out_type: str) -> Column:
    """A mean from its sum and count, rounded half up once."""
    return round_ratio(total, count, num_scale=total_scale, den_scale=0,
                       out_scale=out_scale, out_type=out_type)
