"""Derived near-surface quantities as Column expressions.

Inputs may be float or double columns; every formula computes in double and
returns double, so callers narrow to float exactly once when they store.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Saturation vapour pressure over water (Tetens form, as in the IFS physics
# documentation, CY41R2 eqs. 7.4-7.5): e = A * exp(B * (T - T0) / (T - C)).
_SVP_A = 611.21      # Pa
_SVP_B = 17.502
_SVP_T0 = 273.16     # K
_SVP_C = 32.19       # K
# Ratio of the gas constants of dry air and water vapour.
_EPSILON = 0.621981


def _d(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def specific_humidity(dewpoint: Column | str, pressure: Column | str) -> Column:
    """Specific humidity (kg kg-1) from 2 m dew point (K) and surface pressure (Pa).

    NULL when an input is NULL or the moist-air denominator is not positive;
    a negative result becomes 0. There is no upper cap.
    """
    t = _d(dewpoint)
    p = _d(pressure)
    e = F.lit(_SVP_A) * F.exp(F.try_divide(F.lit(_SVP_B) * (t - F.lit(_SVP_T0)), t - F.lit(_SVP_C)))
    denom = p - F.lit(1.0 - _EPSILON) * e
    q = F.when(denom > 0, F.try_divide(F.lit(_EPSILON) * e, denom))
    return F.when(q < 0, F.lit(0.0)).otherwise(q)


def wind_speed(u: Column | str, v: Column | str) -> Column:
    """Wind speed sqrt(u^2 + v^2) in double; NULL if either component is NULL."""
    return F.hypot(_d(u), _d(v))


def rainfall_from_precip_snow(precip: Column | str, snow: Column | str) -> Column:
    """Liquid rainfall depth: total precipitation minus snowfall where that is
    positive, otherwise 0 - also 0 when an input is NULL, because the
    comparison with a missing value is not true."""
    diff = _d(precip) - _d(snow)
    return F.when(diff > 0, diff).otherwise(F.lit(0.0))


def clip_unit_interval(value: Column | str) -> Column:
    """Clip to [0, 1]; NULL stays NULL (a ``least/greatest`` clip would not)."""
    v = _d(value)
    return F.when(v < 0, F.lit(0.0)).when(v > 1, F.lit(1.0)).otherwise(v)


def floor_at_zero(value: Column | str) -> Column:
    """Negative values become 0; NULL stays NULL."""
    v = _d(value)
    return F.when(v < 0, F.lit(0.0)).otherwise(v)
