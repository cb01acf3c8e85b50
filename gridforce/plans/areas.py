"""Regional fields to forcing output: both stages for every area, year and target at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridforce import catalog
from gridforce.catalog import literal_frame
from gridforce.functions.coords import wrap_longitude
from gridforce.operators.align import cell_table, target_present
from gridforce.operators.areas import node_overlaps, regrid_by_overlap
from gridforce.operators.boundary import close_year_boundary
from gridforce.operators.derive import derive_targets
from gridforce.operators.grid import TargetGrid
from gridforce.operators.timeaxis import HOURLY, time_axis_gate, time_gaps
from gridforce.operators.units import forcing_value
from gridforce.session import new_folder, stage_table, staged, tasks_for

CELL_KEYS = ("area_id", "year", "time", "latitude", "longitude")
COLUMNS = "area_id long, year int, variable string, time timestamp_ntz, lat double, lon double, value float"
FORCING_GRID = TargetGrid(0.5)
INPUT_SCHEMA = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("short_name", T.StringType()),
])


def area_nodes(values: DataFrame) -> DataFrame:
    """Distinct (area_id, latitude, longitude) of all rows, longitudes in [0, 360)."""
    stored = values.select("area_id", "latitude", "longitude").distinct()
    return stored.withColumn("longitude", wrap_longitude("longitude")).distinct().dropna()


def refusals(cells: DataFrame) -> DataFrame:
    """(area_id, year, variable, reason) of every area, year and target; reason is NULL if it can be built.

    An input must run hourly to the next year's first instant, and two inputs must hold the same cells.
    Years that an area only closes, without a step of their own, are left out.
    """
    names = catalog.SHORT_NAMES
    held = F.explode(F.array_compact(F.array(*(F.when(F.col(f"n_{s}") >= 1, F.lit(s)) for s in names))))
    steps = cells.select("area_id", "year", "time", held.alias("short_name")).distinct()
    series = F.struct("area_id", "short_name").alias("series")
    gate = time_axis_gate(time_gaps(steps.select("year", series, "time", F.lit(1).alias("rows")), "series"), "series")
    gate = gate.select("series.*", "year", F.coalesce("first_failure", F.lit("")).alias("failure"))

    def unmatched(target: str) -> F.Column:
        inputs = catalog.target(target).inputs
        seen = F.greatest(*(F.col(f"n_{s}") for s in inputs)) if len(inputs) > 1 else F.col(f"n_{inputs[0]}")
        return F.count(F.when((seen >= 1) & ~target_present(target), 1))

    pairs = cells.groupBy("area_id", "year").agg(
        F.array(*(F.struct(F.lit(t).alias("variable"), unmatched(t).alias("unmatched")) for t in catalog.TARGET_NAMES)).alias("t"),
        F.max(F.year("time") == F.col("year")).alias("own")).where("own").select("area_id", "year", F.inline("t"))
    inputs = literal_frame(cells.sparkSession, [(t.name, k, s) for t in catalog.TARGETS for k, s in enumerate(t.inputs)],
                           INPUT_SCHEMA)
    failure = F.coalesce("failure", F.lit("too_few_steps"))
    first = F.min(F.when(failure != "", F.struct("position", F.concat_ws(": ", "short_name", failure).alias("text"))))
    return (pairs.join(inputs, "variable").join(gate, ["area_id", "year", "short_name"], "left")
            .groupBy("area_id", "year", "variable").agg(first.alias("first"), F.max("unmatched").alias("unmatched"))
            .select("area_id", "year", "variable",
                    F.coalesce("first.text", F.when(F.col("unmatched") > 0, "inputs not aligned")).alias("reason")))


def build_area_forcing(values: DataFrame, grid: TargetGrid = FORCING_GRID) -> tuple[DataFrame, DataFrame]:
    """Prepare, regrid and convert every target of every area and year, and write them.

    ``values`` has area_id, short_name, time, latitude, longitude and value; repeated rows count once, and
    a cell with two different values counts as missing. Returns the written forcing rows, partitioned by
    area, year and variable, and the refused targets with their reasons.
    """
    spark = values.sparkSession
    rows = values.select("area_id", "short_name", F.col("time").cast("timestamp_ntz").alias("time"), "latitude",
                         wrap_longitude("longitude").alias("longitude"), "value").dropna(subset=["area_id", "time"])
    rows = close_year_boundary(rows.withColumn("file_year", F.year("time")))
    tasks = tasks_for(values)
    with staged(cell_table(rows, catalog.SHORT_NAMES, CELL_KEYS, tasks), "area-cells") as cells:
        checked = stage_table(refusals(cells), "area-checks")
        field = derive_targets(cells, catalog.TARGET_NAMES, keys=CELL_KEYS)
        field = field.join(checked.where("reason is null"), ["area_id", "year", "variable"], "left_semi")
        forcing = regrid_by_overlap(field, node_overlaps(area_nodes(values), grid), tasks)
        # The checks let only hourly fields through.
        forcing = forcing.withColumn("value", forcing_value(F.lit(float(HOURLY))))
        path, order = new_folder(spark, "area-forcing"), ["area_id", "year", "variable", "time"]
        (forcing.repartitionByRange(tasks, *order).sortWithinPartitions(*order, "lat", "lon")
         .write.partitionBy("area_id", "year", "variable").parquet(path))
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    return spark.read.schema(COLUMNS).parquet(path).select(*names), checked.where("reason is not null")
