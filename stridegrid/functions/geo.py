"""Distances on the sphere, as Column expressions and as a plain-Python twin.

The Python twin is used inside the ordered per-player fold, which needs the same
figure as the Column version computes for analytics.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres; null when any coordinate is null."""
    lat1, lon1, lat2, lon2 = (F.col(c) if isinstance(c, str) else c for c in (lat1, lon1, lat2, lon2))
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))


def haversine_py(lat1: float, lon1: float, lat2: float, lon2: float, radius: float = EARTH_RADIUS_M) -> float:
    dphi = math.radians(lat2 - lat1)
    dlam = math.radians(lon2 - lon1)
    a = math.sin(dphi / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(dlam / 2) ** 2
    return 2 * radius * math.asin(math.sqrt(min(a, 1.0)))


def speed_kmh(distance_m: Column, seconds: Column) -> Column:
    """Speed from a distance and an elapsed time, the time floored at one microsecond."""
    return distance_m / F.greatest(F.lit(1e-6), seconds) * F.lit(3.6)


def seconds_between(earlier: Column, later: Column) -> Column:
    """Elapsed seconds between two timestamps, microsecond exact."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
