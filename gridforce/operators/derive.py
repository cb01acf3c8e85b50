"""Deriving canonical targets from aligned inputs, all in one projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridforce import catalog
from gridforce.functions import physics
from gridforce.operators.align import CELL_KEYS, target_exact, target_present

FIELD_COLUMNS = ("year", "variable", "time", "latitude", "longitude", "value")


def formula(name: str) -> Column:
    """Target ``name`` as an expression over the wide input columns, in double."""
    c = F.col
    formulas = {
        "Tair": lambda: c("t2m").cast("double"),
        "Qair": lambda: physics.specific_humidity("d2m", "sp"),
        "PSurf": lambda: c("sp").cast("double"),
        "Wind": lambda: physics.wind_speed("u10", "v10"),
        "SWdown": lambda: c("ssrd").cast("double"),
        "LWdown": lambda: c("strd").cast("double"),
        "Precip": lambda: c("tp").cast("double"),
        "Rainf": lambda: physics.rainfall_from_precip_snow("tp", "sf"),
        "Snowf": lambda: c("sf").cast("double"),
        "CCover": lambda: physics.clip_unit_interval("tcc"),
    }
    return formulas[catalog.target(name).name]()


def derive_targets(cells: DataFrame, targets: Sequence[str], exact_only: bool = True,
                   keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Long rows (year, variable, time, latitude, longitude, value), after any
    further ``keys``, for each
    target at every cell its inputs hold (exactly once, with ``exact_only``).
    NULL values are kept; the value is narrowed to float once."""
    parts = [
        F.struct(
            F.lit(t).alias("variable"),
            formula(t).cast("float").alias("value"),
            (target_exact(t) if exact_only else target_present(t)).alias("_keep"),
        )
        for t in targets
    ]
    return (cells.select(*keys, F.inline(F.array(*parts)))
            .where("_keep")
            .select(*(k for k in keys if k not in CELL_KEYS), *FIELD_COLUMNS))
