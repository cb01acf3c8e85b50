"""Grid axes: the regular source axes found in data, and the target grid.

An axis is described by its origin, step and size, which Spark finds for every
field at once; coordinates never leave the executors. Index columns, weight
tables and cell tables are generated from these descriptions, and data rows
join weights on integer indices, never on computed floating coordinates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridforce.catalog import check_lat_order

# Degrees by which coordinates may miss even spacing.
TOLERANCE = 1e-6


class GridError(ValueError):
    """Raised for irregular axes or target grids that do not tile the globe."""


@dataclass(frozen=True)
class Axis:
    """A regular ascending axis: ``origin + index * step`` for ``index < size``."""

    origin: float
    step: float
    size: int

    @property
    def last(self) -> float:
        return self.origin + (self.size - 1) * self.step

    def coordinate(self, index: Column) -> Column:
        """Coordinate at an index column."""
        return F.lit(self.origin) + index.cast("double") * F.lit(self.step)

    def index_of(self, coord: Column | str) -> Column:
        """Zero-based ascending index of a coordinate column on this axis."""
        c = F.col(coord) if isinstance(coord, str) else coord
        if self.size == 1:
            return F.lit(0)
        return F.rint((c - F.lit(self.origin)) / F.lit(self.step)).cast("int")

    def frame(self, spark: SparkSession) -> DataFrame:
        """(index, coordinate) rows."""
        return spark.range(self.size).select(
            F.col("id").cast("int").alias("index"),
            (F.lit(self.origin) + F.col("id") * F.lit(self.step)).alias("coordinate"))


def axis_table(field: DataFrame, keys: Sequence[str] = (), lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """The axes of each field that ``keys`` tell apart: (keys..., axis, origin, last, size, gap, even).

    ``gap`` is the smallest difference between coordinates and ``even`` says whether all lie within
    TOLERANCE of equal spacing. The windows see distinct coordinates, not cells.
    """
    held = lambda axis, c: field.select(*keys, F.col(c).alias("c")).distinct().withColumn("axis", F.lit(axis))
    stored = held("latitude", lat).unionByName(held("longitude", lon))
    one_axis = Window.partitionBy(*keys, "axis")
    x = stored.where("c is not null").select(
        *keys, "axis", "c", F.min("c").over(one_axis).alias("origin"), F.max("c").over(one_axis).alias("last"), F.count("c").over(one_axis).alias("size"),
        (F.col("c") - F.lag("c").over(one_axis.orderBy("c"))).alias("gap"))
    steps = F.when(F.col("size") > 1, (F.col("c") - F.col("origin")) / ((F.col("last") - F.col("origin")) / (F.col("size") - 1))).otherwise(0.0)
    off = F.abs(steps - F.round(steps)) * F.coalesce((F.col("last") - F.col("origin")) / F.nullif(F.col("size") - 1, F.lit(0)), F.lit(0.0))
    return x.groupBy(*keys, "axis", "origin", "last", "size").agg(F.min("gap").alias("gap"), (F.max(off) <= TOLERANCE).alias("even"))


def field_axes(field: DataFrame, keys: Sequence[str] = (), lat: str = "latitude", lon: str = "longitude") -> dict[tuple, tuple[Axis, Axis] | GridError]:
    """Latitude and longitude axis of each field that ``keys`` tell apart, or why it has no regular grid.

    Two rows for each field reach the driver."""
    found: dict[tuple, dict[str, Axis | GridError]] = {}
    for r in axis_table(field, keys, lat, lon).collect():
        axis = Axis(r.origin, (r.last - r.origin) / (r.size - 1) if r.size > 1 else 0.0, r.size)
        found.setdefault(tuple(r[k] for k in keys), {})[r.axis] = axis if r.even else GridError(f"{r.axis} axis is not regular")
    pairs = {k: (x["latitude"], x["longitude"]) for k, x in found.items() if len(x) == 2}
    return {k: next((a for a in x if isinstance(a, GridError)), x) for k, x in pairs.items()}


def source_axes(field: DataFrame, lat: str = "latitude", lon: str = "longitude") -> tuple[Axis, Axis]:
    """The latitude and longitude axes of a field; raises if they are irregular."""
    axes = field_axes(field, lat=lat, lon=lon).get((), GridError("the field has no coordinates"))
    if isinstance(axes, GridError):
        raise axes
    return axes


@dataclass(frozen=True)
class TargetGrid:
    """Global cells of ``step`` degrees: latitude centres from -90 + step/2
    ascending, longitude centres from step/2."""

    step: float

    def __post_init__(self):
        for span in (180.0, 360.0):
            n = span / self.step
            if self.step <= 0 or abs(n - round(n)) > 1e-9:
                raise GridError(f"target step {self.step} does not divide {span} degrees")

    @property
    def n_lat(self) -> int:
        return int(round(180.0 / self.step))

    @property
    def n_lon(self) -> int:
        return int(round(360.0 / self.step))

    @property
    def shape(self) -> str:
        return f"{self.n_lat}x{self.n_lon}"

    def lat_centre(self, j: Column | int) -> Column:
        jj = F.lit(j) if isinstance(j, int) else j
        return F.lit(-90.0 + self.step / 2) + jj.cast("double") * F.lit(self.step)

    def lon_centre(self, i: Column | int) -> Column:
        ii = F.lit(i) if isinstance(i, int) else i
        return F.lit(self.step / 2) + ii.cast("double") * F.lit(self.step)

    def lat_axis(self) -> Axis:
        return Axis(-90.0 + self.step / 2, self.step, self.n_lat)

    def lon_axis(self) -> Axis:
        return Axis(self.step / 2, self.step, self.n_lon)

    def cells(self, spark: SparkSession) -> DataFrame:
        """One row per target cell with indices, centres and edges."""
        n_lon = self.n_lon
        h = self.step / 2
        df = spark.range(self.n_lat * n_lon).select(
            (F.col("id") / n_lon).cast("int").alias("lat_index"),
            (F.col("id") % n_lon).cast("int").alias("lon_index"))
        lat = self.lat_centre(F.col("lat_index"))
        lon = self.lon_centre(F.col("lon_index"))
        return df.select("lat_index", "lon_index", lat.alias("lat"), lon.alias("lon"),
                         (lat - h).alias("lat_lower"), (lat + h).alias("lat_upper"),
                         (lon - h).alias("lon_lower"), (lon + h).alias("lon_upper"))


def default_target(*lat_axes: Axis) -> TargetGrid:
    """Twice the source spacing, as 0.25 degrees becomes 0.5; of several axes, the widest whose double tiles the globe."""
    refused = GridError("cannot infer a target step from a single latitude")
    for step in sorted({a.step for a in lat_axes if a.size > 1}, reverse=True):
        try:
            return TargetGrid(2 * step)
        except GridError as e:
            refused = e
    raise refused


def axis_ranks(field: DataFrame, lat_order: str = "descending",
               lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """(axis, coordinate, index): zero-based positions of every latitude (in
    ``lat_order``) and longitude (ascending) of a field's regular grid."""
    order = check_lat_order(lat_order)
    lat_axis, lon_axis = source_axes(field, lat, lon)
    lat_index = lat_axis.index_of("coordinate")
    if order == "descending":
        lat_index = F.lit(lat_axis.size - 1) - lat_index
    lats = field.select(F.col(lat).alias("coordinate")).distinct().select(
        F.lit("latitude").alias("axis"), "coordinate", lat_index.cast("int").alias("index"))
    lons = field.select(F.col(lon).alias("coordinate")).distinct().select(
        F.lit("longitude").alias("axis"), "coordinate",
        lon_axis.index_of("coordinate").cast("int").alias("index"))
    return lats.unionByName(lons)


def cell_area_factor(lower_deg: Column, upper_deg: Column) -> Column:
    """sin(upper) - sin(lower): the latitude factor of a cell's area."""
    return F.sin(F.radians(upper_deg)) - F.sin(F.radians(lower_deg))
