"""Column -> Column functions: physics, unit conversion, time codes, coordinates.

All arithmetic widens to double and narrows once at the end, and stays inside
Spark's built-in expressions (no Python UDF), so it runs in whole-stage codegen.
"""

from gridforce.functions.coords import wrap_longitude
from gridforce.functions.physics import (
    clip_unit_interval,
    floor_at_zero,
    rainfall_from_precip_snow,
    specific_humidity,
    wind_speed,
)
from gridforce.functions.timecodes import (
    decode_cf_time,
    encode_hours_since_1871,
    encode_seconds_since_1970,
    is_leap_year,
    steps_in_closed_year,
    year_start,
)
from gridforce.functions.units import depth_to_mass_flux, energy_to_flux

__all__ = [
    "clip_unit_interval", "decode_cf_time", "depth_to_mass_flux", "encode_hours_since_1871",
    "encode_seconds_since_1970", "energy_to_flux", "floor_at_zero", "is_leap_year",
    "rainfall_from_precip_snow", "specific_humidity", "steps_in_closed_year", "wind_speed",
    "wrap_longitude", "year_start",
]
