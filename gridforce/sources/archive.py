"""The raw archive's folder listing: which file holds each parameter-year.

The listing (``archive_files``) names one file per row, with the header fields
of readable data files. Everything here is small - one row per file - so the
results are safe to broadcast into scans of the values table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridforce import catalog
from gridforce.functions.timecodes import KNOWN_TIME_UNITS

DEFAULT_ARCHIVE_ROOT = "/archive/reanalysis"

# Data-file name inside the archive: dataset prefix, parameter, four-digit year.
FILE_NAME_PATTERN = r"^reanalysis-single-levels_([^/]+)_([0-9]{4})\.nc$"


def archive_catalog(files: DataFrame, archive_root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """One row per (parameter, year) with a data file: the file to use.

    A data file sits in the archive root or in a folder named for its year;
    the name must match exactly (case-sensitive, known parameter). When both
    places hold the file, the root copy wins. ``copies`` counts the matches and
    ``file_ids`` lists them.
    """
    root = archive_root.rstrip("/") + "/"
    rest = F.col("path").substr(F.lit(len(root) + 1), F.length("path"))
    in_root = F.col("path").startswith(root)
    folder = F.when(F.instr(rest, "/") > 0, F.substring_index(rest, "/", 1))
    name = F.substring_index(rest, "/", -1)
    # The rest of the path is either "<name>" or "<year>/<name>".
    depth_ok = (F.size(F.split(rest, "/")) == 1) | (F.size(F.split(rest, "/")) == 2)
    cand = (
        files.where(in_root & depth_ok)
        .select(
            "file_id", "path", folder.alias("folder"),
            F.regexp_extract(name, FILE_NAME_PATTERN, 1).alias("parameter"),
            F.regexp_extract(name, FILE_NAME_PATTERN, 2).alias("year_text"),
        )
        .where(F.col("year_text") != "")
        .where(F.col("folder").isNull() | (F.col("folder") == F.col("year_text")))
        .withColumn("priority", F.when(F.col("folder").isNull(), 0).otherwise(1))
    )
    params = F.broadcast(catalog.parameters_frame(files.sparkSession)
                         .select("parameter", "short_name"))
    return (
        cand.join(params, "parameter")
        .groupBy("parameter", F.col("year_text").cast("int").alias("year"), "short_name")
        .agg(
            F.min_by(F.struct("file_id", "path"), F.struct("priority", "file_id")).alias("chosen"),
            F.count(F.lit(1)).cast("int").alias("copies"),
            F.sort_array(F.collect_list("file_id")).alias("file_ids"),
        )
        .select("parameter", "year", "short_name", "chosen.file_id", "chosen.path", "copies", "file_ids")
    )


HEADER_COLUMNS = ("short_name", "time_name", "lat_name", "lon_name", "time_units",
                  "scale_factor", "add_offset", "fill_value", "units")


def chosen_files(files: DataFrame, archive_root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """Catalog rows with the header of each chosen file (one row per file)."""
    cat = archive_catalog(files, archive_root).withColumnRenamed("short_name", "expected_short_name")
    header = files.select("file_id", *HEADER_COLUMNS)
    return cat.join(header, "file_id")


def header_check(files: DataFrame, archive_root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """Per chosen file: are its coordinate names, variable, packing and time
    units usable before any value is read?"""
    h = chosen_files(files, archive_root)
    known_units = None
    for prefix, _, _ in KNOWN_TIME_UNITS:
        c = F.coalesce(F.col("time_units").startswith(prefix), F.lit(False))
        known_units = c if known_units is None else (known_units | c)
    checks = {
        "time_ok": F.coalesce(F.col("time_name").isin("time", "valid_time"), F.lit(False)),
        "lat_ok": F.coalesce(F.col("lat_name").isin("latitude", "lat"), F.lit(False)),
        "lon_ok": F.coalesce(F.col("lon_name").isin("longitude", "lon"), F.lit(False)),
        "variable_ok": F.coalesce(F.col("short_name") == F.col("expected_short_name"), F.lit(False)),
        "packing_ok": F.col("scale_factor").isNotNull() & F.col("add_offset").isNotNull()
        & F.col("fill_value").isNotNull(),
        "units_known": known_units,
    }
    out = h.select("file_id", "path", *[c.alias(n) for n, c in checks.items()])
    usable = None
    for n in checks:
        usable = F.col(n) if usable is None else (usable & F.col(n))
    return out.withColumn("usable", usable)


def unusable_files(files: DataFrame, archive_root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """(short_name, year) whose chosen file fails a header check."""
    bad = header_check(files, archive_root).where(~F.col("usable")).select("file_id")
    return archive_catalog(files, archive_root).join(bad, "file_id").select("short_name", "year")


def mislabelled_files(files: DataFrame, archive_root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """(short_name, year) whose chosen file holds another variable than its name
    says. A header without a variable name contradicts nothing."""
    return (chosen_files(files, archive_root).where(F.col("short_name") != F.col("expected_short_name"))
            .select(F.col("expected_short_name").alias("short_name"), "year"))


def missing_downloads(spark: SparkSession, files: DataFrame, first_year: int, last_year: int,
                      archive_root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """Parameter-years of ``[first_year, last_year]`` with no catalog file,
    newest year first, then in parameter order, with ``rank`` from 1."""
    root = archive_root.rstrip("/")
    wanted = (
        catalog.parameters_frame(spark).select("position", "parameter")
        .withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
    )
    have = archive_catalog(files, archive_root).select("parameter", "year")
    missing = wanted.join(have, ["parameter", "year"], "left_anti")
    # The result is at most ten rows per requested year, so one ordered window
    # over it is cheap.
    order = Window.orderBy(F.col("year").desc(), F.col("position"))
    return (
        missing.withColumn("rank", F.row_number().over(order).cast("int"))
        .select(
            "parameter", "year",
            F.format_string(f"{root}/reanalysis-single-levels_%s_%d.nc",
                            F.col("parameter"), F.col("year")).alias("target_path"),
            "rank",
        )
    )
