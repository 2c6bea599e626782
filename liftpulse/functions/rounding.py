"""Exact half-away-from-zero rounding.

Dashboards and views round decimals half away from zero.  Rounding a binary
double can land on the wrong side of a tie (``1.005`` is stored below it), so
ratios of integers are rounded with integer arithmetic, and other values go
through a wide decimal before ``round`` (which rounds decimals HALF_UP).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def ratio_round(num: Column, den: Column, digits: int) -> Column:
    """Round the non-negative ratio ``num / den`` to ``digits`` places exactly.

    Computes ``(2 * 10^d * num + den) div (2 * den) / 10^d`` in integers; NULL
    when ``den`` is 0 or NULL.
    """
    scale = 10 ** digits
    n = num.cast("long")
    d = den.cast("long")
    whole = _int_div(F.lit(2 * scale) * n + d, F.lit(2) * d)
    return (F.when(d.isNull() | (d == 0), F.lit(None))
            .otherwise(whole.cast("double") / F.lit(float(scale))))


def signed_ratio_round(num: Column, den: Column, digits: int) -> Column:
    """``ratio_round`` for a ratio of any sign (ties round away from zero)."""
    sign = F.when((num < 0) != (den < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    return sign * ratio_round(F.abs(num), F.abs(den), digits)


def round_half_away(value: Column, digits: int) -> Column:
    """Round a double half away from zero, taken at its shortest decimal form."""
    return F.round(value, digits)
