"""Coordinate normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wrap_longitude(lon: Column | str) -> Column:
    """Longitude modulo 360 into [0, 360): -180 -> 180, -0.25 -> 359.75, 360 -> 0.

    ``pmod`` keeps the result non-negative except for a signed zero, which the
    ``abs`` removes.
    """
    c = F.col(lon) if isinstance(lon, str) else lon
    return F.abs(F.pmod(c.cast("double"), F.lit(360.0)))
