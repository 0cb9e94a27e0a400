"""Rounding and integer arithmetic with explicit semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, decimals: int) -> Column:
    """Round half away from zero on the shortest decimal form of the double."""
    return F.round(x, decimals)


def round_half_even(x: Column, decimals: int = 0) -> Column:
    return F.bround(x, decimals)


def floor_div(a: Column, b) -> Column:
    """Floor division of integers, as a bigint."""
    return F.floor(a / F.lit(b) if not isinstance(b, Column) else a / b).cast("bigint")


def trunc_long(x: Column) -> Column:
    """Truncation toward zero of a double, as a bigint."""
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("bigint")


def clamp(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))
