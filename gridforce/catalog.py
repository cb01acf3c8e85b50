"""Variable catalog: raw parameters, forcing targets, their inputs and metadata.

These values fix the names, units and CF attributes that forcing files must
carry; they are stated once here and used by every stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Parameter:
    """A raw archive parameter: its long (file) name, short (variable) name and
    the target it selects when requested on its own."""

    long_name: str
    short_name: str
    selects: str


@dataclass(frozen=True)
class Target:
    """A forcing target: inputs, units per stage and CF attributes."""

    name: str
    inputs: tuple[str, ...]
    canonical_units: str
    final_units: str
    standard_name: str
    long_name: str
    alma_name: str
    amip_name: str
    accumulated: bool


# Raw parameters in archive order: long name, short name, target selected alone.
PARAMETERS: tuple[Parameter, ...] = (
    Parameter("2m_temperature", "t2m", "Tair"),
    Parameter("2m_dewpoint_temperature", "d2m", "Qair"),
    Parameter("surface_pressure", "sp", "PSurf"),
    Parameter("10m_u_component_of_wind", "u10", "Wind"),
    Parameter("10m_v_component_of_wind", "v10", "Wind"),
    Parameter("surface_solar_radiation_downwards", "ssrd", "SWdown"),
    Parameter("surface_thermal_radiation_downwards", "strd", "LWdown"),
    Parameter("total_precipitation", "tp", "Precip"),
    Parameter("snowfall", "sf", "Snowf"),
    Parameter("total_cloud_cover", "tcc", "CCover"),
)

# Forcing targets in output order. Precip deliberately carries the rainfall
# CF names, as the forcing convention does.
TARGETS: tuple[Target, ...] = (
    Target("Tair", ("t2m",), "K", "K", "air_temperature",
           "Near surface air temperature", "Tair", "tas", False),
    Target("Qair", ("d2m", "sp"), "kg kg-1", "kg kg-1", "specific_humidity",
           "Near surface specific humidity", "Qair", "huss", False),
    Target("PSurf", ("sp",), "Pa", "Pa", "surface_air_pressure",
           "Surface Pressure", "PSurf", "ps", False),
    Target("Wind", ("u10", "v10"), "m s-1", "m s-1", "wind_speed",
           "Near surface wind speed", "Wind", "sfcWind", False),
    Target("SWdown", ("ssrd",), "J m-2", "W m-2",
           "surface_downwelling_shortwave_flux_in_air",
           "Downward Shortwave Radiation", "SWdown", "rsds", True),
    Target("LWdown", ("strd",), "J m-2", "W m-2",
           "surface_downwelling_longwave_flux_in_air",
           "Downward Longwave Radiation", "LWdown", "rlds", True),
    Target("Precip", ("tp",), "m", "kg m-2 s-1", "rainfall_flux",
           "Rainfall rate", "Rainf", "prra", True),
    Target("Rainf", ("tp", "sf"), "m", "kg m-2 s-1", "rainfall_flux",
           "Rainfall rate", "Rainf", "prra", True),
    Target("Snowf", ("sf",), "m of water equivalent", "kg m-2 s-1",
           "snowfall_flux", "Snowfall rate", "Snowf", "prsn", True),
    Target("CCover", ("tcc",), "-", "-", "cloud_area_fraction",
           "Total cloud fraction", "CCover", "clt", False),
)

TARGET_NAMES: tuple[str, ...] = tuple(t.name for t in TARGETS)
SHORT_NAMES: tuple[str, ...] = tuple(p.short_name for p in PARAMETERS)
LONG_NAMES: tuple[str, ...] = tuple(p.long_name for p in PARAMETERS)

# Regridding methods a request may name; the first is the default.
METHODS: tuple[str, ...] = ("conservative", "bilinear", "block_mean_2x2")
DEFAULT_METHOD = "conservative"

# Canonical latitude orders; the first is the default.
LAT_ORDERS: tuple[str, ...] = ("descending", "ascending")

# Fill value declared on disk for missing values.
FILL_VALUE = 1.0e20

# Density of liquid water, kg m-3.
WATER_DENSITY = 1000.0

_BY_TARGET = {t.name: t for t in TARGETS}
_BY_SHORT = {p.short_name: p for p in PARAMETERS}
_BY_LONG = {p.long_name: p for p in PARAMETERS}


def target(name: str) -> Target:
    """Return the catalog entry for a target, raising on an unknown name."""
    try:
        return _BY_TARGET[name]
    except KeyError:
        raise ValueError(f"unknown target {name!r}; expected one of {TARGET_NAMES}") from None


def parameter(short_name: str) -> Parameter:
    """Return the catalog entry for a raw short name."""
    try:
        return _BY_SHORT[short_name]
    except KeyError:
        raise ValueError(f"unknown parameter {short_name!r}; expected one of {SHORT_NAMES}") from None


def resolve_target_name(*, parameter_name: str | None = None, target_name: str | None = None) -> str:
    """Map exactly one of a raw parameter (long or short name) or a target name
    to the target it selects."""
    if (parameter_name is None) == (target_name is None):
        raise ValueError("give exactly one of parameter_name or target_name")
    if target_name is not None:
        return target(target_name).name
    p = _BY_SHORT.get(parameter_name) or _BY_LONG.get(parameter_name)
    if p is None:
        raise ValueError(f"unknown parameter {parameter_name!r}")
    return p.selects


def check_method(method: str | None) -> str:
    """Return the canonical method name; NULL or empty means the default."""
    m = (method or "").strip() or DEFAULT_METHOD
    if m not in METHODS:
        raise ValueError(f"unknown regrid method {method!r}; expected one of {METHODS}")
    return m


def check_lat_order(lat_order: str | None) -> str:
    o = lat_order or LAT_ORDERS[0]
    if o not in LAT_ORDERS:
        raise ValueError(f"unknown lat_order {lat_order!r}; expected one of {LAT_ORDERS}")
    return o


TARGET_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("variable", T.StringType(), False),
    T.StructField("inputs", T.ArrayType(T.StringType(), False), False),
    T.StructField("canonical_units", T.StringType(), False),
    T.StructField("final_units", T.StringType(), False),
    T.StructField("standard_name", T.StringType(), False),
    T.StructField("long_name", T.StringType(), False),
    T.StructField("alma_name", T.StringType(), False),
    T.StructField("amip_name", T.StringType(), False),
    T.StructField("accumulated", T.BooleanType(), False),
])

PARAMETER_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("parameter", T.StringType(), False),
    T.StructField("short_name", T.StringType(), False),
    T.StructField("selects", T.StringType(), False),
])


def literal_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small constant table built from literals inside the JVM plan (no
    Python-side RDD, so using it in a job starts no Python worker)."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(r, schema.fields)])
               for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _literal(v, dtype: T.DataType):
    if v is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.MapType):
        return F.create_map(*[F.lit(x) for kv in dict(v).items() for x in kv]).cast(dtype)
    if isinstance(dtype, T.ArrayType):
        return F.array(*[_literal(x, dtype.elementType) for x in v]).cast(dtype)
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(v.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(dtype)
    return F.lit(v).cast(dtype)


def targets_frame(spark: SparkSession) -> DataFrame:
    """The ten targets as a small DataFrame, for broadcast joins."""
    rows = [(i + 1, t.name, list(t.inputs), t.canonical_units, t.final_units, t.standard_name,
             t.long_name, t.alma_name, t.amip_name, t.accumulated) for i, t in enumerate(TARGETS)]
    return literal_frame(spark, rows, TARGET_SCHEMA)


def parameters_frame(spark: SparkSession) -> DataFrame:
    """The ten raw parameters as a small DataFrame, for broadcast joins."""
    rows = [(i + 1, p.long_name, p.short_name, p.selects) for i, p in enumerate(PARAMETERS)]
    return literal_frame(spark, rows, PARAMETER_SCHEMA)
