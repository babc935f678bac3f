"""Exact rounding, half away from zero.

Rounding a double can round twice (``round(1.005, 2)``), and Spark's decimal
division keeps six places and so also rounds twice.  These helpers do the last
division in integer arithmetic on ``decimal(38,0)``, which is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative decimal(38,0) a and positive b."""
    return ((a - a % b) / b).cast(_INT)


def _div_half_up(num: Column, den: Column, scale_pow: int) -> Column:
    """round(num / den * scale_pow) half away from zero, as decimal(38,0)."""
    n = num.cast(_INT)
    d = den.cast(_INT)
    q = _floor_div(F.abs(n) * F.lit(2 * scale_pow) + F.abs(d), F.abs(d) * F.lit(2))
    return F.signum(n) * F.signum(d) * q


def ratio_half_up(num, den, digits: int) -> Column:
    """num / den of two integers rounded to ``digits`` decimals; null if den is 0 or null."""
    num, den = _col(num), _col(den)
    scale = 10 ** digits
    q = _div_half_up(num, den, scale)
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None).cast("double")) \
        .otherwise((q.cast("decimal(38,0)") / F.lit(scale)).cast("double"))


def minutes_half_up(micros_sum, count=None) -> Column:
    """Microseconds (summed) to minutes rounded to 2 decimals, optionally divided by ``count``.

    ``count`` of 0 or null gives null, as does a null sum.
    """
    x = _col(micros_sum).cast(_INT)
    n = F.lit(1) if count is None else _col(count)
    den = n.cast(_INT) * F.lit(600000)
    q = _floor_div(F.abs(x) * F.lit(2) + den, den * F.lit(2))
    val = (F.signum(x) * q / F.lit(100)).cast("double")
    if count is None:
        return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(val)
    return F.when(x.isNull() | n.isNull() | (n == 0), F.lit(None).cast("double")).otherwise(val)


def exact_decimal(c, scale: int = 10) -> Column:
    """A double as the decimal of its shortest text form (so 19.99 is exactly 19.99)."""
    return _col(c).cast(f"decimal(38,{scale})")


def round_half_up(c, digits: int = 2) -> Column:
    """Round a decimal or double half away from zero, via its exact decimal form."""
    c = _col(c)
    return F.round(c.cast("decimal(38,12)"), digits).cast("double")
