"""Regional fields on grids of their own: the target cells they cover, and regridding by overlap.

An area's nodes need no global axis: each node covers half the area's spacing to every side, and is matched
with the few target cells it overlaps. Rows meet these overlaps in an equality join on area and node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridforce.operators.grid import TargetGrid, cell_area_factor

FIELD_KEYS = ("area_id", "year", "variable", "time")
#: Degrees below which an overlap is rounding noise.
NOISE = 1e-9


def node_overlaps(nodes: DataFrame, grid: TargetGrid) -> DataFrame:
    """Each node with every target cell it overlaps, and the overlap's area.

    ``nodes`` has distinct (area_id, latitude, longitude), longitudes in [0, 360). The spacing is the
    smallest difference between an area's latitudes; an area with one latitude has none and gives no rows.
    Returns area_id, latitude, longitude, lat, lon, overlap.
    """
    step = grid.step
    up = Window.partitionBy("area_id").orderBy("latitude")
    spacing = (nodes.select("area_id", "latitude").distinct()
               .select("area_id", (F.col("latitude") - F.lag("latitude").over(up)).alias("gap"))
               .groupBy("area_id").agg((F.min("gap") / 2).alias("half")).where("half is not null"))
    x = nodes.join(spacing, "area_id").select(
        "area_id", "latitude", "longitude",
        F.greatest(F.lit(-90.0), F.col("latitude") - F.col("half")).alias("south"),
        F.least(F.lit(90.0), F.col("latitude") + F.col("half")).alias("north"),
        (F.col("longitude") - F.col("half")).alias("west"), (F.col("longitude") + F.col("half")).alias("east"))

    def touched(low: F.Column, high: F.Column) -> F.Column:
        return F.explode(F.sequence(F.floor(low / step), F.floor(high / step)))

    x = x.withColumn("j", touched(F.col("south") + 90, F.col("north") + 90)).withColumn("i", touched(F.col("west"), F.col("east")))
    lower, upper = F.greatest("south", F.col("j") * step - 90), F.least("north", (F.col("j") + 1) * step - 90)
    left, right = F.greatest("west", F.col("i") * step), F.least("east", (F.col("i") + 1) * step)
    return x.where((upper - lower > NOISE) & (right - left > NOISE)).select(
        "area_id", "latitude", "longitude", grid.lat_centre(F.col("j")).alias("lat"),
        grid.lon_centre(F.pmod("i", F.lit(grid.n_lon))).alias("lon"),
        (cell_area_factor(lower, upper) * (right - left)).alias("overlap"))


def coverage(overlaps: DataFrame, grid: TargetGrid) -> DataFrame:
    """Per area and overlapped target cell: nodes, covered area, the cell's area and the fraction covered."""
    half = grid.step / 2
    cell = cell_area_factor(F.col("lat") - half, F.col("lat") + half) * grid.step
    return (overlaps.groupBy("area_id", "lat", "lon")
            .agg(F.count(F.lit(1)).alias("nodes"), F.sum("overlap").alias("covered_area"))
            .withColumn("cell_area", cell).withColumn("fraction", F.col("covered_area") / F.col("cell_area")))


def every_cell(field: DataFrame, cells: DataFrame, tasks: int) -> DataFrame:
    """Every time of a field with each target cell of its area.

    The times are few, but not these rows: dealing them out keeps Spark from giving all of them to one task."""
    return field.select(*FIELD_KEYS).distinct().repartition(tasks).join(F.broadcast(cells), "area_id")


def regrid_by_overlap(field: DataFrame, overlaps: DataFrame, tasks: int) -> DataFrame:
    """Mean of the overlapping nodes, weighted by overlap; NULL if one of them is NULL or absent at that time.

    ``field`` has FIELD_KEYS, latitude, longitude and value. Every time of a field gets a row for each
    target cell of its area.
    """
    cells = overlaps.groupBy("area_id", "lat", "lon").agg(F.count(F.lit(1)).alias("nodes"))
    every = every_cell(field, cells, tasks)
    v = F.col("value").cast("double")
    parts = field.join(overlaps, ["area_id", "latitude", "longitude"]).select(
        *FIELD_KEYS, "lat", "lon", F.when(v.isNotNull(), F.col("overlap")).alias("w"), (F.col("overlap") * v).alias("wv"))
    sums = parts.unionByName(every, allowMissingColumns=True).groupBy(*FIELD_KEYS, "lat", "lon").agg(
        F.count("w").alias("n"), F.max("nodes").alias("nodes"), F.sum("w").alias("w"), F.sum("wv").alias("wv"))
    value = F.when(F.col("n") == F.col("nodes"), F.col("wv") / F.col("w")).cast("float")
    return sums.select(*FIELD_KEYS, "lat", "lon", value.alias("value"))
