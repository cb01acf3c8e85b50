"""Decoding the values table of the raw archive.

``raw_values`` holds packed numbers per archive file. Decoding joins each row
to its file's header (a broadcast of the small catalog), turns the stored time
number into a timestamp, unpacks the value and wraps longitudes into
[0, 360). Rows of files the catalog did not choose are dropped by that join,
so partial downloads and second copies never enter the computation.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridforce.functions.coords import wrap_longitude
from gridforce.functions.timecodes import decode_cf_time
from gridforce.session import tasks_for
from gridforce.sources.archive import DEFAULT_ARCHIVE_ROOT, chosen_files

RAW_VALUES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("time_value", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("packed", T.ShortType()),
])

# Values of one list that a Parquet scan looks up one by one.
PUSHED_IDS = 10

DECODED_COLUMNS = ("short_name", "file_year", "time", "latitude", "longitude", "value")


def file_headers(files: DataFrame, archive_root: str = DEFAULT_ARCHIVE_ROOT,
                 years: Iterable[int] | None = None,
                 short_names: Iterable[str] | None = None) -> DataFrame:
    """Chosen files with what decoding needs, optionally limited to some file
    years and parameters. At most one row per parameter-year."""
    h = chosen_files(files, archive_root).select(
        "file_id", F.col("expected_short_name").alias("short_name"), F.col("year").alias("file_year"),
        "time_units", "scale_factor", "add_offset", "fill_value")
    if years is not None:
        h = h.where(F.col("file_year").isin(sorted(set(years))))
    if short_names is not None:
        h = h.where(F.col("short_name").isin(sorted(set(short_names))))
    return h


def frozen_headers(headers: DataFrame) -> DataFrame:
    """The chosen-file headers evaluated once and turned into a literal table.

    The catalog has one row per parameter-year, so collecting it is bounded
    by the archive's file count; later scans then broadcast a constant
    instead of re-planning the folder listing in every job.
    """
    from gridforce.catalog import literal_frame
    rows = headers.collect()
    return literal_frame(headers.sparkSession, [tuple(r) for r in rows], headers.schema)


def unpack(packed: str, fill: str, scale: str, offset: str) -> F.Column:
    """``packed * scale + offset`` in double, stored as float; NULL where the
    packed value is NULL or equals the fill marker (compared in the stored type)."""
    p = F.col(packed)
    return (F.when(p.isNull() | (p == F.col(fill)), F.lit(None))
            .otherwise(p.cast("double") * F.col(scale) + F.col(offset))
            .cast("float"))


def values_of_files(values: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows of the given files, by literal ids that the Parquet scan can skip row groups with.

    Of a longer list than PUSHED_IDS the scan would only use the range, so long lists are cut.
    The catalog has at most one row per parameter-year, which bounds them."""
    ids = sorted(r.file_id for r in headers.select("file_id").collect())
    lists = [F.col("file_id").isin(ids[k:k + PUSHED_IDS]) for k in range(0, len(ids), PUSHED_IDS)]
    return values.where(reduce(lambda a, b: a | b, lists, F.lit(False)))


def decode_values(values: DataFrame, headers: DataFrame) -> DataFrame:
    """Decoded rows, repeats not yet collapsed: file_id, short_name, file_year,
    time, latitude, longitude, value. Rows whose time cannot be decoded are dropped."""
    j = values_of_files(values, headers).join(F.broadcast(headers), "file_id")
    return (
        j.select(
            "file_id", "short_name", "file_year",
            decode_cf_time(F.col("time_value"), F.col("time_units")).alias("time"),
            F.col("latitude").cast("double").alias("latitude"),
            wrap_longitude("longitude").alias("longitude"),
            unpack("packed", "fill_value", "scale_factor", "add_offset").alias("value"),
        )
        .where(F.col("time").isNotNull())
    )


def decoded_values(values: DataFrame, files: DataFrame, archive_root: str = DEFAULT_ARCHIVE_ROOT,
                   years: Iterable[int] | None = None,
                   short_names: Iterable[str] | None = None) -> DataFrame:
    """Decoded rows with exact repeats collapsed (one shuffle)."""
    h = file_headers(files, archive_root, years, short_names)
    return collapse_repeats(decode_values(values, h), tasks_for(values))


def collapse_repeats(decoded: DataFrame, tasks: int) -> DataFrame:
    """Drop exact repeats of decoded rows, dealt to ``tasks`` tasks.

    The rows of a parameter's time step stay together and in file order: so they compress well in the
    exchange, and later groupings by parameter and time, with or without the cell, need no other.

    A chosen file stands for exactly one (short_name, file_year), so grouping
    on every column keeps the same rows as grouping on the file id and the
    cell. Grouping on every column leaves no value to carry through the
    aggregation buffer, so Spark plans a hash aggregate; a subset key would
    carry the name through ``first`` and fall back to sorting every row twice."""
    return decoded.select("file_id", *DECODED_COLUMNS).repartition(tasks, "short_name", "time").distinct().select(*DECODED_COLUMNS)


def file_times(values: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct (short_name, file_year, time) of the chosen files. Stored time
    numbers are made distinct before decoding, so no cell is shuffled."""
    h = frozen_headers(file_headers(files))
    stored = values_of_files(values, h).select("file_id", "time_value").distinct()
    return (stored.join(F.broadcast(h), "file_id")
            .select("short_name", "file_year", decode_cf_time(F.col("time_value"), F.col("time_units")).alias("time"))
            .where(F.col("time").isNotNull()))


def file_nodes(values: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct (latitude, longitude) of the chosen files, longitudes wrapped."""
    h = file_headers(files).where(decode_cf_time(F.lit(0.0), F.col("time_units")).isNotNull())
    stored = values_of_files(values, h).where(F.col("time_value").isNotNull()).select("latitude", "longitude").distinct()
    return stored.select(F.col("latitude").cast("double").alias("latitude"),
                         wrap_longitude("longitude").alias("longitude")).distinct()


def cf_times(values: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct (file_id, time_value) of files with known time units, decoded."""
    h = files.where(F.col("time_units").isNotNull()).select("file_id", "time_units")
    pairs = values.select("file_id", "time_value").distinct()
    return (pairs.join(F.broadcast(h), "file_id")
            .select("file_id", "time_value",
                    decode_cf_time(F.col("time_value"), F.col("time_units")).alias("time"))
            .where(F.col("time").isNotNull()))


def longitude_conventions(values: DataFrame, files: DataFrame,
                          archive_root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """Per chosen file and stored longitude: its wrapped value, whether the
    file uses signed longitudes, and whether two stored values wrap together."""
    ids = file_headers(files, archive_root).select("file_id")
    lons = (values.join(F.broadcast(ids), "file_id").select("file_id", "longitude").distinct()
            .withColumn("wrapped", wrap_longitude("longitude")))
    # Windows are per file (or per file and wrapped value): at most one grid row each.
    per_file = Window.partitionBy("file_id")
    per_wrap = Window.partitionBy("file_id", "wrapped")
    return lons.select(
        "file_id", "longitude", "wrapped",
        F.max((F.col("longitude") < 0).cast("int")).over(per_file).cast("boolean").alias("signed"),
        (F.count(F.lit(1)).over(per_wrap) > 1).alias("collides"),
    )


def value_profile(decoded: DataFrame) -> DataFrame:
    """Summary of decoded values per parameter and file year."""
    return decoded.groupBy("short_name", "file_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg(F.col("value").cast("double")).alias("mean_value"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
