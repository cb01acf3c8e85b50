"""Manifest attributes and output file names for published fields."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridforce import catalog

CANONICAL_DIMS = ["time", "latitude", "longitude"]
FORCING_DIMS = ["time", "lat", "lon"]
CONVENTIONS = "CF-1.6"
NAMING_CONVENTIONS = "ALMA-3, CF-1.6, AMIP"


def run_stamp(now: datetime | None = None) -> str:
    """UTC stamp used in ``history``."""
    now = now or datetime.now(timezone.utc)
    return now.strftime("%Y-%m-%d %H:%M:%S UTC")


def variable_attrs(name: str, stage: str) -> dict[str, str]:
    t = catalog.target(name)
    attrs = {
        "standard_name": t.standard_name,
        "long_name": t.long_name,
        "units": t.canonical_units if stage == "stage1" else t.final_units,
        "alma_name": t.alma_name,
        "amip_name": t.amip_name,
    }
    if stage == "final":
        attrs["source_stage1_units"] = t.canonical_units
    return attrs


def canonical_attrs(name: str, year: int, stamp: str, lat_order: str) -> dict[str, str]:
    """Variable and file attributes of a canonical output."""
    a = {f"{name}.{k}": v for k, v in variable_attrs(name, "stage1").items()}
    a.update({
        "Conventions": CONVENTIONS,
        "stage": "stage1",
        "source": "reanalysis single levels, hourly, from the raw archive",
        "id": canonical_id(name, year),
        "history": f"{stamp}: prepared canonical {name} for {year}",
        "time.units": "seconds since 1970-01-01 00:00:00",
        "time.calendar": "proleptic_gregorian",
        "latitude.units": "degrees_north",
        "longitude.units": "degrees_east",
        "latitude.order": lat_order,
        "_FillValue": repr(catalog.FILL_VALUE),
    })
    return a


def forcing_attrs(name: str, year: int, stamp: str, method: str, grid_step: float,
                  attribution: dict[str, str] | None = None) -> dict[str, str]:
    """Variable, axis and file attributes of a forcing output. Attribution
    (institution, title, creator...) is supplied by the caller."""
    a = {f"{name}.{k}": v for k, v in variable_attrs(name, "final").items()}
    a.update({
        "Conventions": CONVENTIONS,
        "conventions": NAMING_CONVENTIONS,
        "stage": "final",
        "id": forcing_id(name, year),
        "history": f"{stamp}: regridded ({method}) to {grid_step:g} degrees with final units",
        "time.standard_name": "time",
        "time.long_name": "Time",
        "time.axis": "T",
        "time.units": "hours since 1871-01-01 00:00:00",
        "time.calendar": "proleptic_gregorian",
        "lat.standard_name": "latitude",
        "lat.long_name": "Latitude",
        "lat.axis": "Y",
        "lat.units": "degrees_north",
        "lon.standard_name": "longitude",
        "lon.long_name": "Longitude",
        "lon.axis": "X",
        "lon.units": "degrees_east",
        "regrid_method": method,
        "grid_step_degrees": repr(grid_step),
        "grid_shape": f"{int(round(180 / grid_step))}x{int(round(360 / grid_step))}",
        "_FillValue": repr(catalog.FILL_VALUE),
    })
    a.update(attribution or {})
    return a


def attribute_rows(manifest: DataFrame) -> DataFrame:
    """Attributes of written forcing outputs, one row each: year, variable,
    scope (variable, time, lat, lon or file), name and value. Of the file's own
    attributes only the conventions are listed; the others describe the run."""
    x = manifest.select("year", "variable", F.explode("attrs").alias("key", "value"))
    dotted = F.col("key").contains(".")
    prefix = F.substring_index("key", ".", 1)
    scope = F.when(~dotted, "file").when(prefix == F.col("variable"), "variable").otherwise(prefix)
    rows = x.select("year", "variable", scope.alias("scope"), F.substring_index("key", ".", -1).alias("name"), "value",
                    (dotted | F.col("key").isin("Conventions", "conventions")).alias("listed"))
    return rows.where("listed").drop("listed")


def canonical_id(name: str, year: int) -> str:
    return f"ERA5.STAGE1.{name}.{year}"


def forcing_id(name: str, year: int) -> str:
    return f"GSWP3.BC.{name}.1hrMap.{year}"


def resolution_label(step_degrees: float) -> str:
    """Grid spacing in arc-minutes, as used in forcing file names (0.5 -> 30min)."""
    return f"{int(round(step_degrees * 60))}min"


def file_names(pairs: DataFrame, step_degrees: float = 0.5) -> DataFrame:
    """(year, variable) rows with the canonical and forcing file names."""
    res = resolution_label(step_degrees)
    return pairs.select(
        "year", "variable",
        F.format_string("%d/ERA5.%s.%d.ILS.nc", "year", "variable", "year").alias("canonical_file"),
        F.format_string(f"%d/ERA5.{res}.%s.1hrMap.ILS.%d.nc", "year", "variable", "year")
        .alias("forcing_file"))
