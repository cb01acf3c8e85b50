"""Accumulated quantities to rates, given the time step in seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridforce.catalog import WATER_DENSITY


def _d(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def energy_to_flux(energy: Column | str, dt_seconds: Column | str | float) -> Column:
    """J m-2 accumulated over one step to mean W m-2: ``energy / dt``."""
    dt = F.lit(float(dt_seconds)) if isinstance(dt_seconds, (int, float)) else _d(dt_seconds)
    return F.try_divide(_d(energy), dt)


def depth_to_mass_flux(depth: Column | str, dt_seconds: Column | str | float) -> Column:
    """Metres of water per step to kg m-2 s-1: ``1000 * depth / dt``."""
    dt = F.lit(float(dt_seconds)) if isinstance(dt_seconds, (int, float)) else _d(dt_seconds)
    return F.try_divide(F.lit(WATER_DENSITY) * _d(depth), dt)
