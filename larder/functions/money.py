"""Money rounding and exact means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_money(x: Column, precision: int = 10) -> Column:
    """Round half up to cents; NULL when the value does not fit."""
    return x.try_cast(f"decimal({precision},2)")


def _floor_div(a: Column, b: Column) -> Column:
    """Integer division of non-negative longs by positive longs, exactly."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def mean_half_up(total: Column, n: Column, scale: int = 2, precision: int = 10) -> Column:
    """Exact mean ``total / n`` rounded half up (away from zero) to ``scale`` places.

    ``total`` is a decimal or integer sum with at most ``scale`` places. The
    division runs on integer units, so no intermediate rounding can move a
    value across a half-way point. NULL when ``n`` is 0 or ``total`` is NULL.
    """
    units = (total * F.lit(10**scale)).cast("long")
    n = n.cast("long")
    magnitude = _floor_div(F.lit(2) * F.abs(units) + n, F.lit(2) * n)
    signed = F.when(units < 0, -magnitude).otherwise(magnitude)
    value = F.when(n > 0, signed)
    return (value.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal({precision},{scale})")
