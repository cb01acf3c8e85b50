"""Final forcing units: accumulations to rates, clipping and flooring.

Applied after regridding. The step ``dt`` is inferred per (year, variable)
from the field's own times and joined in as a tiny broadcast table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridforce import catalog
from gridforce.functions import physics, units
from gridforce.operators.timeaxis import HOURLY, infer_timestep, step_counts, time_gaps

ENERGY = ("SWdown", "LWdown")
DEPTH = ("Precip", "Rainf", "Snowf")
ACCUMULATED = tuple(t.name for t in catalog.TARGETS if t.accumulated)


def field_timesteps(field: DataFrame) -> DataFrame:
    """(year, variable, n_steps, dt) of a field; raises on irregular steps."""
    counts = step_counts(field.select("year", "variable", "time"), key="variable")
    return infer_timestep(time_gaps(counts, key="variable"), key="variable")


def _by_variable(mapping: dict[str, F.Column], default: F.Column) -> F.Column:
    expr = None
    for name, c in mapping.items():
        cond = F.col("variable") == name
        expr = F.when(cond, c) if expr is None else expr.when(cond, c)
    return expr.otherwise(default) if expr is not None else default


def final_units_column() -> F.Column:
    return _by_variable({t.name: F.lit(t.final_units) for t in catalog.TARGETS}, F.lit(None).cast("string"))


def forcing_value(dt: F.Column) -> F.Column:
    """``value`` of a row's ``variable`` in final units, for steps of ``dt`` seconds."""
    v = F.col("value")
    rules = {n: units.energy_to_flux(v, dt) for n in ENERGY}
    rules.update({n: units.depth_to_mass_flux(v, dt) for n in DEPTH})
    rules["CCover"] = physics.clip_unit_interval(v)
    rules["Qair"] = physics.floor_at_zero(v)
    return _by_variable(rules, v.cast("double")).cast("float")


def to_forcing_units(field: DataFrame, steps: DataFrame | None = None) -> DataFrame:
    """Apply the final unit rules by variable; adds ``units`` and ``note``
    (``dt=<seconds>`` for accumulated variables whose step is not an hour)."""
    steps = field_timesteps(field) if steps is None else steps
    j = field.join(F.broadcast(steps.select("year", "variable", "dt")), ["year", "variable"])
    dt = F.col("dt")
    note = F.when(F.col("variable").isin(*ACCUMULATED) & (dt != HOURLY),
                  F.concat(F.lit("dt="), F.round(dt).cast("bigint").cast("string")))
    cols = [c for c in field.columns if c != "value"]
    return j.select(*cols, forcing_value(dt).alias("value"), final_units_column().alias("units"), note.alias("note"))
