"""Regridding a field from its regular source grid to a coarser target grid.

Every method is a sparse weighted sum whose weights factor by axis. The two
weight tables are generated from the grid descriptions alone (about three rows
per target coordinate: 1,080 and 2,160 rows for 0.25 to 0.5 degrees), so their
size depends on the grids, never on the data, and they are broadcast. They
hold the weights of several methods and source grids at once. Each field row
joins them on integer indices and the weighted sums are aggregated per (time,
target cell) with partial aggregation before the single exchange.

Missing values: one NULL or absent contributor makes the target value NULL.
Absent rows are detected by comparing the contributor count with the stencil
size known from the weight tables.

A regional field covers few cells of a global target grid. The others have no
value at any time, so they aren't computed: a covered cell stands for the
uncovered ones up to the next covered latitude and longitude, and
`with_empty_cells` lists them at the very end, behind every exchange and file.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridforce.catalog import DEFAULT_METHOD, check_method, literal_frame
from gridforce.operators.grid import Axis, GridError, TargetGrid, cell_area_factor, default_target, source_axes

FORCING_COLUMNS = ("year", "variable", "time", "lat", "lon", "value")

# The block of target cells a row stands for: their spacing, and how many latitudes and longitudes it has,
# the row's own first. All others are empty.
BLOCK_COLUMNS = ("grid_step", "lat_cells", "lon_cells")

BLOCKS = "block_mean_2x2"

_EPS = 1e-9


AXIS_SCHEMA = T.StructType([
    T.StructField("axis", T.IntegerType()),
    T.StructField("origin", T.DoubleType()),
    T.StructField("step", T.DoubleType()),
    T.StructField("size", T.IntegerType()),
])


class SourceGrids:
    """The grids a field's rows lie on: one for all rows, or one for each (year, variable).

    Equal axes are numbered once, so a weight table holds each of them once however many fields use it.
    """

    def __init__(self, grids: tuple[Axis, Axis] | dict[tuple[int, str], tuple[Axis, Axis]]):
        self.grids = grids if isinstance(grids, dict) else {None: grids}
        if len(set(self.grids.values())) == 1:
            # Rows on one common grid needn't be told apart.
            self.grids = {None: next(iter(self.grids.values()))}
        self.lat = list(dict.fromkeys(a for a, _ in self.grids.values()))
        self.lon = list(dict.fromkeys(b for _, b in self.grids.values()))

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add lat_axis and lon_axis, the numbers of a row's axes, and how they are spaced if they differ."""
        if None in self.grids:
            return rows.withColumns({"lat_axis": F.lit(0), "lon_axis": F.lit(0)})
        kind = {"lat": self.lat, "lon": self.lon}
        schema = "year int, variable string, " + ", ".join(f"{k}_axis int, {k}_origin double, {k}_step double" for k in kind)
        own = [(*key, *(x for axis, known in zip(axes, kind.values()) for x in (known.index(axis), axis.origin, axis.step or 1.0)))
               for key, axes in self.grids.items()]
        return rows.join(F.broadcast(literal_frame(rows.sparkSession, own, T.StructType.fromDDL(schema))), ["year", "variable"])

    def placed(self, field: DataFrame) -> DataFrame:
        """Add the numbers of a row's axes and lat_src and lon_src, its indices on them."""
        if None in self.grids:
            lat, lon = self.grids[None]
            return self.numbered(field).withColumns({"lat_src": lat.index_of("latitude"), "lon_src": lon.index_of("longitude")})
        index = lambda k, c: F.rint((F.col(c) - F.col(f"{k}_origin")) / F.col(f"{k}_step")).cast("int")
        return self.numbered(field).withColumns({"lat_src": index("lat", "latitude"), "lon_src": index("lon", "longitude")})


def _axes(spark: SparkSession, axes: Sequence[Axis]) -> DataFrame:
    return literal_frame(spark, [(k, a.origin, a.step, a.size) for k, a in enumerate(axes)], AXIS_SCHEMA)


def _nodes(axes: DataFrame) -> DataFrame:
    """One row for each node of each axis: axis, step, src and its coordinate c."""
    nodes = axes.withColumn("src", F.explode(F.sequence(F.lit(0), F.col("size") - 1)))
    return nodes.select("axis", "step", "src", (F.col("origin") + F.col("src") * F.col("step")).alias("c"))


def _finish(axes: DataFrame, w: DataFrame, tgt: Axis, short: str) -> DataFrame:
    """Add coordinates, stencil sizes and how many target coordinates each stands for: itself and those without weights behind it.

    The first target coordinate is always there, if need be without a weight."""
    centre = tgt.coordinate(F.col("tgt"))
    near = F.round((F.lit(tgt.origin) - F.col("origin")) / F.when(F.col("size") > 1, F.col("step")).otherwise(1.0)).cast("int")
    near = F.greatest(F.lit(0), F.least(F.col("size") - 1, near))
    first = axes.join(w.where("tgt = 0").select("axis").distinct(), "axis", "left_anti").select("axis", near.alias("src"), F.lit(0).alias("tgt"), F.lit(None).cast("double").alias("w"))
    w = w.select("axis", "src", "tgt", "w").unionByName(first)
    following = F.lead("tgt", 1, tgt.size).over(Window.partitionBy("axis").orderBy("tgt"))
    n = w.groupBy("axis", "tgt").agg(F.count(F.lit(1)).alias("n")).withColumn("cells", following - F.col("tgt"))
    return w.join(n, ["axis", "tgt"]).select(
        F.col("axis").alias(f"{short}_axis"), F.col("src").alias(f"{short}_src"), centre.alias(short), F.col("w").alias(f"w_{short}"),
        F.col("n").alias(f"n_{short}"), F.col("cells").cast("int").alias(f"{short}_cells"))


def conservative_lat_weights(axes: DataFrame, grid: TargetGrid) -> DataFrame:
    """Latitude factor of the overlap of each source cell (edges at midpoints,
    clamped to the poles) with each target row: a difference of sines."""
    t, half = grid.step, F.col("step") / 2
    x = _nodes(axes).select("axis", "src", F.greatest(F.col("c") - half, F.lit(-90.0)).alias("lo"), F.least(F.col("c") + half, F.lit(90.0)).alias("hi"))
    row = lambda edge: F.greatest(F.lit(0), F.least(F.lit(grid.n_lat - 1), F.floor((F.col(edge) + 90.0) / t).cast("int")))
    x = x.withColumn("tgt", F.explode(F.sequence(row("lo"), row("hi"))))
    t_lo = F.lit(-90.0) + F.col("tgt").cast("double") * F.lit(t)
    a, b = F.greatest(F.col("lo"), t_lo), F.least(F.col("hi"), t_lo + F.lit(t))
    return _finish(axes, x.where(b - a > _EPS * t).withColumn("w", cell_area_factor(a, b)), grid.lat_axis(), "lat")


def conservative_lon_weights(axes: DataFrame, grid: TargetGrid) -> DataFrame:
    """Degrees of longitude overlap of each source cell with each target
    column, on the circle: cells straddling 0/360 wrap to the far side."""
    t, half = grid.step, F.col("step") / 2
    x = _nodes(axes).select("axis", "src", (F.col("c") - half).alias("lo"), (F.col("c") + half).alias("hi"))
    x = x.withColumn("k", F.explode(F.sequence(F.floor(F.col("lo") / t).cast("int"), F.floor(F.col("hi") / t).cast("int"))))
    k_lo = F.col("k").cast("double") * F.lit(t)
    ov = F.least(F.col("hi"), k_lo + F.lit(t)) - F.greatest(F.col("lo"), k_lo)
    w = x.where(ov > _EPS * t).groupBy("axis", "src", F.pmod(F.col("k"), F.lit(grid.n_lon)).alias("tgt")).agg(F.sum(ov).alias("w"))
    return _finish(axes, w, grid.lon_axis(), "lon")


def interpolation_weights(axes: DataFrame, tgt: Axis, periodic: bool, short: str) -> DataFrame:
    """Linear interpolation weights along one axis.

    For each target coordinate x, the bracketing nodes x0 <= x < x1 (the last
    interval closed) get (x1 - x)/(x1 - x0) and (x - x0)/(x1 - x0). With
    ``periodic``, coordinates past either end pair the last node with the
    first shifted by 360 degrees; otherwise they have no weight. Zero weights
    are dropped.
    """
    every = axes.withColumn("tgt", F.explode(F.sequence(F.lit(0), F.lit(tgt.size - 1))))
    x, n, last = tgt.coordinate(F.col("tgt")), F.col("size"), F.col("origin") + (F.col("size") - 1) * F.col("step")
    p0 = (x - F.col("origin")) / F.col("step")
    p = F.when(F.abs(p0 - F.round(p0)) < _EPS, F.round(p0)).otherwise(p0)
    k = F.least(F.floor(p).cast("int"), n - 2)
    node = lambda src, w: F.struct(src.cast("int").alias("src"), w.alias("w"))
    pair = F.array(node(k, F.lit(1.0) - (p - k)), node(k + 1, p - k))
    gap = F.col("origin") + 360.0 - last
    past = F.when(p > n - 1, x - last).otherwise(x - last + 360.0) / gap
    around = F.array(node(n - 1, F.lit(1.0) - past), node(F.lit(0), past)) if periodic else F.array().cast("array<struct<src:int,w:double>>")
    w = every.select("axis", "tgt", F.inline(F.when((p >= 0) & (p <= n - 1), pair).otherwise(around))).where(F.abs(F.col("w")) > _EPS)
    return _finish(axes, w, tgt, short)


def block_weights(axes: DataFrame, tgt: Axis, short: str) -> DataFrame:
    """Blocks of two ascending nodes, labelled with the target coordinate of the same rank; an odd last node has none."""
    w = _nodes(axes).join(axes.select("axis", "size"), "axis").where(F.col("src") < F.col("size") - F.col("size") % 2)
    return _finish(axes, w.select("axis", "src", F.floor(F.col("src") / 2).cast("int").alias("tgt"), F.lit(1.0).alias("w")), tgt, short)


def check_sources(method: str, axes: tuple[Axis, Axis], grid: TargetGrid) -> None:
    """Raise if a source grid can't be regridded with the method."""
    if min(a.size for a in axes) < 2:
        raise GridError("regridding needs at least two latitudes and two longitudes")
    blocks = tuple(a.size // 2 for a in axes)
    if method == BLOCKS and blocks != (grid.n_lat, grid.n_lon):
        raise GridError(f"2x2 blocks form a {blocks[0]}x{blocks[1]} grid, the target is {grid.shape}")


def weight_tables(spark: SparkSession, methods: Sequence[str], sources: SourceGrids, grid: TargetGrid) -> tuple[DataFrame, DataFrame]:
    """Latitude and longitude weights of all methods and source axes, stacked."""
    lat, lon = _axes(spark, sources.lat), _axes(spark, sources.lon)

    def of(method: str) -> tuple[DataFrame, DataFrame]:
        if method == "conservative":
            return conservative_lat_weights(lat, grid), conservative_lon_weights(lon, grid)
        if method == BLOCKS:
            return block_weights(lat, grid.lat_axis(), "lat"), block_weights(lon, grid.lon_axis(), "lon")
        return (interpolation_weights(lat, grid.lat_axis(), False, "lat"),
                interpolation_weights(lon, grid.lon_axis(), method == "bilinear", "lon"))

    tables = [[w.withColumn("method", F.lit(m)) for w in of(m)] for m in methods]
    lat_w, lon_w = (reduce(DataFrame.unionByName, ws) for ws in zip(*tables, strict=True))
    return lat_w, lon_w


def every_covered_cell(field: DataFrame, sources: SourceGrids, lat_w: DataFrame, lon_w: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys of the field with each target cell that its grid covers: they join the sums as rows
    without a value, so that cells whose sources are all absent aren't lost.

    The keys are few, but not these rows: dealing them out keeps Spark from giving all of them to one task."""
    of = lambda w, k: F.broadcast(w.select("method", f"{k}_axis", k, f"n_{k}", f"{k}_cells").distinct())
    tasks = int(field.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = sources.numbered(field.select(*keys).distinct().repartition(tasks)).join(of(lat_w, "lat"), "lat_axis").join(of(lon_w, "lon"), ["method", "lon_axis"])
    return rows.select(*keys, "method", "lat", "lon", "n_lat", "n_lon", "lat_cells", "lon_cells")


def in_blocks(cells: DataFrame) -> DataFrame:
    """Rows of target cells with BLOCK_COLUMNS; where they have none, each row stands for its own cell alone."""
    alone = {"grid_step": F.lit(None).cast("double"), "lat_cells": F.lit(1), "lon_cells": F.lit(1)}
    return cells.withColumns({c: alone[c] for c in BLOCK_COLUMNS if c not in cells.columns})


def with_empty_cells(cells: DataFrame, empty: dict[str, Column] | None = None) -> DataFrame:
    """List the empty cells of each row's block as rows of their own, and drop BLOCK_COLUMNS.

    ``empty`` gives the columns that differ there, by default a value of NULL."""
    empty = {"value": F.lit(None)} if empty is None else empty
    names = [c for c in cells.columns if c not in BLOCK_COLUMNS]
    step = F.col("grid_step")
    first = {"lat": F.lit(-90.0) + step / 2, "lon": F.lit(0.0) + step / 2}
    numbers = lambda c: F.explode(F.sequence(F.lit(0), F.coalesce(F.col(f"{c}_cells"), F.lit(1)) - 1))
    centre = lambda c: first[c] + (F.col(f"_{c}_index") + F.col(f"_{c}_k")) * step
    # What is the same for a block, or for a line of it, is computed once.
    x = cells.withColumns({f"_{c}_index": F.floor((F.col(c) - first[c]) / step + 0.5) for c in first}).withColumn("_lat_k", numbers("lat"))
    x = x.withColumn("lat", F.when(F.col("_lat_k") == 0, F.col("lat")).otherwise(centre("lat"))).withColumn("_lon_k", numbers("lon"))
    own = (F.col("_lat_k") == 0) & (F.col("_lon_k") == 0)
    moved = {"lon": F.when(F.col("_lon_k") == 0, F.col("lon")).otherwise(centre("lon"))}
    moved |= {c: F.when(own, F.col(c)).otherwise(e) for c, e in empty.items()}
    return x.select(*(moved[c].alias(c) if c in moved else c for c in names))


def field_keys(field: DataFrame) -> list[str]:
    """Columns of a cell field other than its coordinates and value."""
    return [c for c in field.columns if c not in ("latitude", "longitude", "value")]


def regrid_blocks(field: DataFrame, methods: Sequence[str], grid: TargetGrid, sources: SourceGrids) -> DataFrame:
    """Regrid a field (keys..., latitude, longitude, value) with all ``methods`` at once.

    One scan of the field and one exchange of partial sums serve every method and every source grid. A
    value is sum(w * v) / sum(w), NULL unless every contributor is present, not NULL and has a weight;
    block means leave out NULL and absent nodes instead. Returns the field's keys, method, lat, lon, value
    and BLOCK_COLUMNS, for `with_empty_cells`.
    """
    for method in methods:
        for axes in sources.grids.values():
            check_sources(method, axes, grid)
    keys = field_keys(field)
    lat_w, lon_w = weight_tables(field.sparkSession, methods, sources, grid)
    f = sources.placed(field).select(*keys, "lat_axis", "lat_src", "lon_axis", "lon_src", F.col("value").cast("double").alias("v"))
    x = f.join(F.broadcast(lat_w), ["lat_axis", "lat_src"]).join(F.broadcast(lon_w), ["method", "lon_axis", "lon_src"])
    w = F.col("w_lat") * F.col("w_lon")
    x = x.select(*keys, "method", "lat", "lon", "v", "w_lat", "w_lon", F.lit(1).alias("_row"))
    x = x.unionByName(every_covered_cell(field, sources, lat_w, lon_w, keys), allowMissingColumns=True)
    g = x.groupBy(*keys, "method", "lat", "lon").agg(
        F.count("_row").alias("_n"),
        F.count(w * F.col("v")).alias("_used"),
        F.sum(w * F.col("v")).alias("_swv"),
        F.sum(F.when(F.col("v").isNotNull(), w)).alias("_sw"),
        F.max(F.col("n_lat") * F.col("n_lon")).alias("_expected"),
        F.max("lat_cells").alias("lat_cells"),
        F.max("lon_cells").alias("lon_cells"),
    )
    complete = (F.col("_n") == F.col("_expected")) & (F.col("_used") == F.col("_n"))
    value = F.when(((F.col("method") == BLOCKS) | complete) & (F.col("_sw") != 0), F.col("_swv") / F.col("_sw")).cast("float")
    return g.select(*keys, "method", "lat", "lon", value.alias("value"), F.lit(float(grid.step)).alias("grid_step"), "lat_cells", "lon_cells")


def regrid_methods(field: DataFrame, methods: Sequence[str], grid: TargetGrid, sources: SourceGrids) -> DataFrame:
    """`regrid_blocks` with a row for every target cell: the field's keys, method, lat, lon and value."""
    return with_empty_cells(regrid_blocks(field, methods, grid, sources))


def regrid(field: DataFrame, method: str = DEFAULT_METHOD, grid: TargetGrid | None = None,
           axes: tuple[Axis, Axis] | dict[tuple[int, str], tuple[Axis, Axis]] | None = None,
           blocks: bool = False) -> DataFrame:
    """Regrid a cell field (keys..., latitude, longitude, value) to ``grid``.

    ``method`` is one of conservative, bilinear, linear or block_mean_2x2.
    Unknown methods raise; no method silently replaces another. ``axes`` may
    give each (year, variable) of the field a grid of its own.
    Output columns are the field's keys, then lat, lon, value; with ``blocks``
    BLOCK_COLUMNS as well, and cells that no source covers aren't listed yet.
    """
    if method != "linear":
        method = check_method(method)
    sources = SourceGrids(axes or source_axes(field))
    grid = grid or default_target(*sources.lat)
    of = regrid_blocks if blocks else regrid_methods
    return of(field, [method], grid, sources).drop("method")


def node_weights(nodes: DataFrame, lat_axis: Axis, lon_axis: Axis, grid: TargetGrid) -> DataFrame:
    """Conservative weights per (source node, target cell) for the distinct
    nodes of a field: src_lat, src_lon, lat, lon, w_lat, w_lon, weight."""
    spark = nodes.sparkSession
    lat_w, lon_w = weight_tables(spark, ["conservative"], SourceGrids((lat_axis, lon_axis)), grid)
    n = nodes.select(lat_axis.index_of("latitude").alias("lat_src"),
                     lon_axis.index_of("longitude").alias("lon_src"),
                     F.col("latitude").alias("src_lat"), F.col("longitude").alias("src_lon"))
    x = (n.join(F.broadcast(lat_w.where("w_lat is not null").select("lat_src", "lat", "w_lat")), "lat_src")
         .join(F.broadcast(lon_w.where("w_lon is not null").select("lon_src", "lon", "w_lon")), "lon_src"))
    return x.select("src_lat", "src_lon", "lat", "lon", "w_lat", "w_lon",
                    (F.col("w_lat") * F.col("w_lon")).alias("weight"))


def area_weighted_means(field: DataFrame, lat_axis: Axis, lon_axis: Axis, keys: Sequence[str],
                        lat: str, lon: str, clamp: bool = True) -> DataFrame:
    """Per key: sum(v * area) / sum(area) over cells of a regular grid, and
    whether every cell value was present (NULL-free)."""
    h = lat_axis.step / 2
    c = F.col(lat)
    lo = F.greatest(c - F.lit(h), F.lit(-90.0)) if clamp else c - F.lit(h)
    hi = F.least(c + F.lit(h), F.lit(90.0)) if clamp else c + F.lit(h)
    area = cell_area_factor(lo, hi) * F.lit(lon_axis.step)
    v = F.col("value").cast("double")
    return field.groupBy(*keys).agg(
        (F.sum(v * area) / F.sum(F.when(v.isNotNull(), area))).alias("mean"),
        (F.count(F.lit(1)) == F.count(v)).alias("complete"))


def conservation_check(field: DataFrame, grid: TargetGrid | None = None) -> DataFrame:
    """Area-weighted global mean per step before and after conservative
    regridding, for steps with no NULL on either side."""
    lat_axis, lon_axis = source_axes(field)
    grid = grid or default_target(lat_axis)
    keys = field_keys(field)
    out = regrid(field, "conservative", grid, (lat_axis, lon_axis))
    src = area_weighted_means(field, lat_axis, lon_axis, keys, "latitude", "longitude") \
        .withColumnsRenamed({"mean": "source_mean", "complete": "src_ok"})
    tgt = area_weighted_means(out, grid.lat_axis(), grid.lon_axis(), keys, "lat", "lon") \
        .withColumnsRenamed({"mean": "target_mean", "complete": "tgt_ok"})
    j = src.join(tgt, keys).where("src_ok and tgt_ok")
    rel = F.abs(F.col("target_mean") - F.col("source_mean")) / \
        F.greatest(F.abs(F.col("source_mean")), F.lit(1e-30))
    return j.select(*keys, "source_mean", "target_mean", rel.alias("rel_diff"))
