"""A tiny invented raw archive written as Parquet tables, for pipeline tests.

Grid: latitudes -90, 0, 90 and longitudes 0, 90, 180, 270. Each parameter has
a file for ``year`` (hours since 1900) holding the last ``hours`` hours of
the year, and a file for ``year + 1`` (seconds since 1970) with its first 24
hours, which closes ``year``. Values are made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

LATS = (-90.0, 0.0, 90.0)
LONS = (0.0, 90.0, 180.0, 270.0)
LONG_NAMES = {"t2m": "2m_temperature", "d2m": "2m_dewpoint_temperature", "sp": "surface_pressure",
              "u10": "10m_u_component_of_wind", "v10": "10m_v_component_of_wind",
              "ssrd": "surface_solar_radiation_downwards", "strd": "surface_thermal_radiation_downwards",
              "tp": "total_precipitation", "sf": "snowfall", "tcc": "total_cloud_cover"}


def _hours_since_1900(t: datetime) -> float:
    return (t - datetime(1900, 1, 1)).total_seconds() / 3600.0


def build(spark: SparkSession, params=("t2m",), year: int = 2001, hours: int = 48, with_next: bool = True,
          drop_hours=(), repeat_hour: int | None = None, signed_next: bool = False) -> str:
    """Write raw_values and archive_files into a new folder and return it."""
    folder = tempfile.mkdtemp(prefix="archive-")
    end = _hours_since_1900(datetime(year + 1, 1, 1))
    n = len(LATS) * len(LONS)
    files, parts = [], []
    for k, p in enumerate(params):
        fid = 100 + 2 * k
        files.append((fid, f"/archive/reanalysis/reanalysis-single-levels_{LONG_NAMES[p]}_{year}.nc", 1,
                      datetime(year + 1, 2, 1), p, "time", "latitude", "longitude",
                      "hours since 1900-01-01 00:00:00.0", 0.01, 250.0, -32767, "K"))
        step = F.floor(F.col("id") / n)
        node = F.col("id") % n
        cur = spark.range(hours * n).select(
            F.lit(fid).cast("long").alias("file_id"),
            (F.lit(end - hours) + step).cast("double").alias("time_value"),
            F.element_at(F.array(*[F.lit(x) for x in LATS]), (node / len(LONS)).cast("int") + 1).alias("latitude"),
            F.element_at(F.array(*[F.lit(x) for x in LONS]), (node % len(LONS)).cast("int") + 1).alias("longitude"),
            ((step * 7 + node * 3 + k) % 2000).cast("smallint").alias("packed"),
            step.alias("h"))
        if drop_hours:
            cur = cur.where(~F.col("h").isin(list(drop_hours)))
        if repeat_hour is not None:
            cur = cur.unionByName(cur.where(F.col("h") == repeat_hour)
                                  .withColumn("packed", (F.col("packed") + 1).cast("smallint")))
        parts.append(cur.drop("h"))
        if with_next:
            files.append((fid + 1, f"/archive/reanalysis/reanalysis-single-levels_{LONG_NAMES[p]}_{year + 1}.nc", 1,
                          datetime(year + 1, 2, 1), p, "valid_time", "latitude", "longitude",
                          "seconds since 1970-01-01", 0.01, 250.0, -32767, "K"))
            start = (datetime(year + 1, 1, 1) - datetime(1970, 1, 1)).total_seconds()
            lon = F.element_at(F.array(*[F.lit(x) for x in LONS]), (node % len(LONS)).cast("int") + 1)
            if signed_next:
                lon = F.when(lon >= 180, lon - 360).otherwise(lon)
            parts.append(spark.range(24 * n).select(
                F.lit(fid + 1).cast("long").alias("file_id"),
                (F.lit(start) + step * 3600).cast("double").alias("time_value"),
                F.element_at(F.array(*[F.lit(x) for x in LATS]), (node / len(LONS)).cast("int") + 1).alias("latitude"),
                lon.alias("longitude"),
                ((step * 5 + node + k) % 2000).cast("smallint").alias("packed")))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    values.write.parquet(os.path.join(folder, "raw_values.parquet"))
    spark.createDataFrame(files, "file_id long, path string, size_bytes long, modified_at timestamp_ntz, "
                                 "short_name string, time_name string, lat_name string, lon_name string, "
                                 "time_units string, scale_factor double, add_offset double, "
                                 "fill_value smallint, units string") \
        .write.parquet(os.path.join(folder, "archive_files.parquet"))
    return folder
