"""Job entry points: each takes a session and the folder holding the tables
(``raw_values``, ``archive_files``, ``output_log``, ``backfill_requests``) plus
keyword parameters, and returns a DataFrame. Jobs that publish write into a
new store under the session's workspace and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridforce import catalog
from gridforce.catalog import literal_frame
from gridforce.functions import timecodes
from gridforce.functions.physics import floor_at_zero
from gridforce.operators import metadata, reports
from gridforce.operators.align import (CELL_KEYS, aligned_pair, alignment_summary, check_alignment,
                                       integrity_report)
from gridforce.operators.areas import coverage, node_overlaps
from gridforce.operators.audit import audit, verdict
from gridforce.operators import boundary
from gridforce.operators import derive
from gridforce.operators.grid import TargetGrid, axis_ranks as grid_axis_ranks, default_target, source_axes
from gridforce.operators.regrid import SourceGrids, conservation_check, node_weights, regrid, regrid_methods, with_empty_cells
from gridforce.operators.timeaxis import infer_timestep as infer_step, step_counts
from gridforce.operators.timeaxis import time_axis_gate as axis_gate, time_gaps as gaps_of
from gridforce.operators.units import field_timesteps, to_forcing_units
from gridforce.plans import areas
from gridforce.plans import backfill as bf
from gridforce.plans.convert import convert
from gridforce.plans.prepare import cells_for, inputs_of, prepare, readiness
from gridforce.session import new_folder, read_table, stage_table, tasks_for
from gridforce.sources import archive, raw
from gridforce.sources.slabs import export_slabs, import_slabs
from gridforce.sources.store import Entry, Store, published_outputs as latest_committed
from gridforce.streaming.backfill import start_backfill_stream
from gridforce.streaming.decode import read_decoded, start_decode

DEFAULT_YEAR = 2023


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "raw_values"), read_table(spark, root, "archive_files")


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    values, files = _tables(spark, root)
    return raw.decoded_values(values, files)


def _boundary(spark: SparkSession, root: str) -> DataFrame:
    return boundary.close_year_boundary(_decoded(spark, root))


def _stream_path(root: str, name: str) -> str:
    """A streaming file-source path for table ``name``: the file source lists
    folders or globs, so a one-file table is named by a glob matching only it."""
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def _new_store(spark: SparkSession, root: str, with_history: bool = False) -> Store:
    history = read_table(spark, root, "output_log") if with_history else None
    return Store(spark, new_folder(spark, "store"), history)


def _cells(spark: SparkSession, root: str, year: int, targets: Sequence[str]) -> DataFrame:
    values, files = _tables(spark, root)
    return stage_table(cells_for(values, files, [year], inputs_of(targets)), "cells")


def _fields(spark: SparkSession, root: str, year: int, targets: Sequence[str] | None = None) -> DataFrame:
    """derive_targets rows: two-input targets whose inputs do not align are left out."""
    targets = [catalog.target(t).name for t in (targets or catalog.TARGET_NAMES)]
    cells = _cells(spark, root, year, targets)
    summary = {(r.year, r.variable): r.bad_cells for r in alignment_summary(cells, targets).collect()}
    keep = [t for t in targets
            if len(catalog.target(t).inputs) == 1 or summary.get((year, t), 0) == 0]
    return derive.derive_targets(cells, keep)


def _one_input_field(spark: SparkSession, root: str, year: int, target: str) -> DataFrame:
    """Cells held once by every input of ``target``, with its derived value."""
    cells = _cells(spark, root, year, [target])
    return derive.derive_targets(cells, [target]).select(*CELL_KEYS, "value")


def _grid(field: DataFrame, step: float | None):
    axes = source_axes(field)
    return axes, (TargetGrid(step) if step else default_target(axes[0]))


# Archive and decoding -------------------------------------------------------

def raw_archive_catalog(spark: SparkSession, root: str) -> DataFrame:
    return archive.archive_catalog(read_table(spark, root, "archive_files")).drop("file_ids")


def archive_header_check(spark: SparkSession, root: str) -> DataFrame:
    return archive.header_check(read_table(spark, root, "archive_files"))


def missing_raw_downloads(spark: SparkSession, root: str, first_year: int = 1996,
                          last_year: int = 2025) -> DataFrame:
    return archive.missing_downloads(spark, read_table(spark, root, "archive_files"), first_year, last_year)


def decode_raw_values(spark: SparkSession, root: str) -> DataFrame:
    return _decoded(spark, root)


def decode_cf_time(spark: SparkSession, root: str) -> DataFrame:
    values, files = _tables(spark, root)
    return raw.cf_times(values, files)


def longitude_normalization(spark: SparkSession, root: str) -> DataFrame:
    values, files = _tables(spark, root)
    return raw.longitude_conventions(values, files)


def raw_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return raw.value_profile(_decoded(spark, root))


def streaming_raw_decode(spark: SparkSession, root: str) -> DataFrame:
    """Runs the decode stream over the values table to completion and
    returns the sink's contents."""
    files = read_table(spark, root, "archive_files")
    run = new_folder(spark, "decode-stream")
    q = start_decode(spark, _stream_path(root, "raw_values"), files, f"{run}/sink", f"{run}/checkpoint")
    q.awaitTermination()
    return read_decoded(spark, f"{run}/sink")


# Time axis -------------------------------------------------------------------

def close_year_boundary(spark: SparkSession, root: str) -> DataFrame:
    return _boundary(spark, root)


def multi_year_boundary_split(spark: SparkSession, root: str) -> DataFrame:
    return boundary.boundary_split(_boundary(spark, root))


def time_gaps(spark: SparkSession, root: str) -> DataFrame:
    return gaps_of(step_counts(_boundary(spark, root)))


def infer_timestep(spark: SparkSession, root: str) -> DataFrame:
    # The distinct times tell the step; no cell is needed.
    times = boundary.close_year_boundary(raw.file_times(*_tables(spark, root)))
    return infer_step(gaps_of(step_counts(times)))


def time_axis_gate(spark: SparkSession, root: str) -> DataFrame:
    return axis_gate(gaps_of(step_counts(_boundary(spark, root))))


def cell_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    values, files = _tables(spark, root)
    return integrity_report(_boundary(spark, root), boundary.close_year_boundary(raw.decode_values(values, raw.file_headers(files))))


def _year_times(spark: SparkSession, root: str) -> DataFrame:
    times = raw.file_times(*_tables(spark, root))
    return boundary.close_year_boundary(times).select("year", "time").distinct()


def encode_time_canonical(spark: SparkSession, root: str) -> DataFrame:
    return _year_times(spark, root).select(
        "year", "time", timecodes.encode_seconds_since_1970("time").alias("time_num"))


def encode_time_forcing(spark: SparkSession, root: str) -> DataFrame:
    return _year_times(spark, root).select(
        "year", "time", timecodes.encode_hours_since_1871("time").alias("time_num"))


def leap_year_step_count(spark: SparkSession, root: str) -> DataFrame:
    log_years = read_table(spark, root, "output_log").select("year")
    file_years = raw.file_times(*_tables(spark, root)).select(F.col("file_year").alias("year"))
    years = log_years.unionByName(file_years).distinct()
    return years.select(F.col("year").cast("int"), timecodes.is_leap_year("year").alias("leap"),
                        timecodes.steps_in_closed_year("year").cast("int").alias("steps"))


# Inputs, alignment and derived fields ----------------------------------------

def load_target_inputs(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                       target: str = "Qair") -> DataFrame:
    values, files = _tables(spark, root)
    names = catalog.target(target).inputs
    h = raw.file_headers(files, years=[year, year + 1], short_names=names)
    dec = raw.collapse_repeats(raw.decode_values(values, h), tasks_for(values))
    return boundary.close_year_boundary(dec, [year])


def align_inputs_exact(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                       target: str = "Qair") -> DataFrame:
    t = catalog.target(target).name
    if len(catalog.target(t).inputs) != 2:
        raise ValueError(f"{t} does not have two inputs")
    cells = _cells(spark, root, year, [t])
    check_alignment(cells, t)
    return aligned_pair(cells, t)


def specific_humidity(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return _one_input_field(spark, root, year, "Qair")


def wind_speed(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return _one_input_field(spark, root, year, "Wind")


def rainfall_from_precip_snow(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return _one_input_field(spark, root, year, "Rainf")


def cloud_fraction_clip(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return _one_input_field(spark, root, year, "CCover")


def derive_targets(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return _fields(spark, root, year)


def keep_single_variable(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                         variable: str = "Tair") -> DataFrame:
    return _fields(spark, root, year, [variable]).select(*CELL_KEYS, "value")


def _accumulated(spark: SparkSession, root: str, year: int, names: Sequence[str]) -> DataFrame:
    fld = _fields(spark, root, year, names)
    steps = field_timesteps(fld)
    conv = to_forcing_units(
        fld.withColumnsRenamed({"latitude": "lat", "longitude": "lon"}), steps)
    return conv.select("year", "variable", "time", F.col("lat").alias("latitude"),
                       F.col("lon").alias("longitude"), "value")


def energy_to_flux(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return _accumulated(spark, root, year, ["SWdown", "LWdown"])


def depth_to_mass_flux(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return _accumulated(spark, root, year, ["Precip", "Rainf", "Snowf"])


# Grids and regridding --------------------------------------------------------

def axis_ranks(spark: SparkSession, root: str, lat_order: str = "descending") -> DataFrame:
    return grid_axis_ranks(raw.file_nodes(*_tables(spark, root)), lat_order)


def target_grid_cells(spark: SparkSession, root: str, step: float | None = None) -> DataFrame:
    _, grid = _grid(raw.file_nodes(*_tables(spark, root)), step)
    return grid.cells(spark)


def conservative_weights(spark: SparkSession, root: str, step: float | None = None) -> DataFrame:
    nodes = raw.file_nodes(*_tables(spark, root))
    axes, grid = _grid(nodes, step)
    return node_weights(nodes, axes[0], axes[1], grid)


def _regridded(spark, root, year, variable, method, step):
    fld = _fields(spark, root, year, [variable])
    axes, grid = _grid(fld, step)
    return regrid(fld, method, grid, axes)


def regrid_conservative(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, variable: str = "Tair",
                        step: float | None = None) -> DataFrame:
    return _regridded(spark, root, year, variable, "conservative", step)


def regrid_bilinear(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, variable: str = "Tair",
                    step: float | None = None) -> DataFrame:
    return _regridded(spark, root, year, variable, "bilinear", step)


def regrid_linear(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, variable: str = "Tair",
                  step: float | None = None) -> DataFrame:
    return _regridded(spark, root, year, variable, "linear", step)


def regrid_block_mean(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, variable: str = "Tair",
                      step: float | None = None) -> DataFrame:
    return _regridded(spark, root, year, variable, "block_mean_2x2", step)


def regrid_by_method(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, variable: str = "Tair",
                     method: str | None = None, store: Store | None = None) -> DataFrame:
    """The field regridded with every method that requests name, in one scan, or with ``method`` alone.

    A request that names an unknown method adds no rows; it is recorded as a failed attempt in the store.
    An unknown ``method`` raises."""
    if method is not None:
        methods = [catalog.check_method(method)]
    else:
        methods, rejected = bf.requested_methods(_requests(spark, root))
        (store or _new_store(spark, root)).record_failures(
            "final", [(year, variable, f"request {k}: unknown regrid method {name!r}") for k, name in rejected])
    fld = _fields(spark, root, year, [variable])
    axes, grid = _grid(fld, None)
    out = regrid_methods(fld, methods, grid, SourceGrids(axes)) if methods else \
        regrid(fld, grid=grid, axes=axes).withColumn("method", F.lit("")).limit(0)
    return out.select("year", "variable", "time", "lat", "lon", "value", "method")


def regrid_conservation_check(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                              variable: str = "Tair", step: float | None = None) -> DataFrame:
    fld = _fields(spark, root, year, [variable])
    return conservation_check(fld, TargetGrid(step) if step else None)


def regrid_all_targets(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    fld = _fields(spark, root, year)
    axes, grid = _grid(fld, None)
    return regrid(fld, "conservative", grid, axes)


def humidity_floor(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    out = regrid_conservative(spark, root, year, "Qair")
    return out.withColumn("value", floor_at_zero("value").cast("float"))


def forcing_unit_conversion(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return with_empty_cells(_forcing_blocks(spark, root, year))


def _forcing_blocks(spark: SparkSession, root: str, year: int) -> DataFrame:
    """Rows of `forcing_unit_conversion`, of which each still stands for a block of cells."""
    fld = _fields(spark, root, year)
    axes, grid = _grid(fld, None)
    steps = field_timesteps(fld)
    return to_forcing_units(regrid(fld, "conservative", grid, axes, blocks=True), steps)


def forcing_monthly_means(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Monthly mean of every forcing variable at every target cell."""
    return reports.monthly_means(_forcing_blocks(spark, root, year))


def forcing_value_audit(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Share of missing and physically impossible values per forcing variable."""
    return reports.value_audit(stage_table(_forcing_blocks(spark, root, year), "forcing"))


# Areas ----------------------------------------------------------------------

def regrid_area_weights(spark: SparkSession, root: str) -> DataFrame:
    """How much of each target cell every regional grid covers."""
    nodes = areas.area_nodes(read_table(spark, root, "area_values"))
    return coverage(node_overlaps(nodes, areas.FORCING_GRID), areas.FORCING_GRID)


def area_forcing(spark: SparkSession, root: str) -> DataFrame:
    """Writes the forcing output of all regional fields and returns its rows."""
    return areas.build_area_forcing(read_table(spark, root, "area_values"))[0]


# Slabs ----------------------------------------------------------------------

def dense_slab_export(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, variable: str = "Tair",
                      fill_value: float = catalog.FILL_VALUE) -> DataFrame:
    fld = _fields(spark, root, year, [variable])
    return export_slabs(fld, *source_axes(fld), fill_value)


def slab_import(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, variable: str = "Tair",
                fill_value: float = catalog.FILL_VALUE) -> DataFrame:
    fld = _fields(spark, root, year, [variable])
    lat_axis, lon_axis = source_axes(fld)
    return import_slabs(export_slabs(fld, lat_axis, lon_axis, fill_value), lon_axis, fill_value)


def forcing_slab_export(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Published forcing fields of a year as dense (time, lat) lines over the
    target longitudes, time as hours since 1871, missing cells as the fill."""
    return _forcing_slabs(spark, root, year, catalog.FILL_VALUE)[0]


def forcing_slab_import(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                        fill_value: float = catalog.FILL_VALUE) -> DataFrame:
    """Forcing fields of a year read back from their dense lines, one row per cell."""
    slabs, lon_axis = _forcing_slabs(spark, root, year, fill_value)
    return import_slabs(slabs, lon_axis, fill_value, lat="lat", lon="lon")


def _forcing_slabs(spark, root, year, fill_value):
    store, crep = _converted(spark, root, year)
    grid = TargetGrid(float(crep.written[0]["attrs"]["grid_step_degrees"]) if crep.written else 0.5)
    return export_slabs(store.read("final", crep.published, blocks=True), grid.lat_axis(), grid.lon_axis(), fill_value,
                        lat="lat", lon="lon", time_code=timecodes.encode_hours_since_1871), grid.lon_axis()


# Publishing jobs -------------------------------------------------------------

def _prepared(spark, root, years, targets=catalog.TARGET_NAMES, lat_order="descending", store=None):
    values, files = _tables(spark, root)
    store = store or _new_store(spark, root)
    rep = prepare(spark, values, files, store, years, targets, lat_order=lat_order)
    return store, rep


def prepare_year_target(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, target: str = "Qair",
                        overwrite: bool = False, store: Store | None = None) -> DataFrame:
    """Publishes one canonical target in ``store`` (by default a new one);
    raises when it cannot be prepared, or exists there and isn't to be replaced."""
    name = catalog.resolve_target_name(target_name=target) if target in catalog.TARGET_NAMES \
        else catalog.resolve_target_name(parameter_name=target)
    values, files = _tables(spark, root)
    store = store or _new_store(spark, root)
    rep = prepare(spark, values, files, store, [year], [name], overwrite=overwrite)
    if rep.failures:
        raise RuntimeError(f"prepare {name} {year} failed: {rep.failures[0][2]}")
    return store.read("stage1", rep.published)


def prepare_year(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    store, rep = _prepared(spark, root, [year])
    return store.read("stage1", rep.published)


def prepare_years_range(spark: SparkSession, root: str, first_year: int = 2023,
                        last_year: int = 2024) -> DataFrame:
    store, rep = _prepared(spark, root, list(range(first_year, last_year + 1)))
    return store.read("stage1", rep.published)


def ordered_canonical_files(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                            lat_order: str = "descending") -> DataFrame:
    """Canonical rows of a year-prepare with the file each row was written to,
    in file order (time, then latitude in ``lat_order``, then longitude)."""
    store, rep = _prepared(spark, root, [year], lat_order=lat_order)
    return store.read("stage1", rep.published).withColumn("file", F.input_file_name())


def canonical_scan(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, variable: str = "Tair") -> DataFrame:
    store, _ = _prepared(spark, root, [year], [variable])
    return store.scan("stage1", year, catalog.target(variable).name)


def canonical_metadata(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    store, _ = _prepared(spark, root, [year])
    return (store.manifest().where("stage = 'stage1' and status = 'committed'")
            .select("stage", "year", "variable", "units", "n_rows", "dims", "attrs"))


def _converted(spark, root, year, variables=catalog.TARGET_NAMES, method=catalog.DEFAULT_METHOD,
               stop=True, overwrite=False, store=None):
    """Convert a year's variables, after preparing those that the store lacks."""
    store = store or _new_store(spark, root)
    absent = [v for v in variables if (year, v) not in store.published_keys("stage1")]
    if absent:
        _prepared(spark, root, [year], absent, store=store)
    crep = convert(spark, store, [(year, v) for v in variables], method=method, overwrite=overwrite, stop_at_first_failure=stop)
    return store, crep


def convert_year_variable(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, variable: str = "Tair",
                          method: str = catalog.DEFAULT_METHOD, overwrite: bool = False, store: Store | None = None) -> DataFrame:
    """Publishes one forcing variable-year in ``store`` (by default a new one); raises when it
    cannot be converted, or exists there and isn't to be replaced."""
    name = catalog.target(variable).name
    catalog.check_method(method)
    store, crep = _converted(spark, root, year, [name], method, overwrite=overwrite, store=store)
    if crep.failures:
        raise RuntimeError(f"convert {name} {year} failed: {crep.failures[0][2]}")
    return store.read("final", crep.published)


def convert_year(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                 method: str = catalog.DEFAULT_METHOD, store: Store | None = None) -> DataFrame:
    """Publishes the variables of a year in order, up to the first that fails."""
    store, crep = _converted(spark, root, year, catalog.TARGET_NAMES, method, store=store)
    return store.read("final", crep.published)


def archive_forcing(spark: SparkSession, root: str, step: float | None = None, store: Store | None = None) -> DataFrame:
    """Forcing output of every year and target of the archive, each field on its own grid.

    What cannot be prepared or converted is recorded with its reason as a failed attempt in the store
    and changes nothing for the others. ``step`` is the spacing of the target grid in degrees, by default
    twice the widest source spacing."""
    values, files = _tables(spark, root)
    store = store or _new_store(spark, root)
    years = [r.year for r in archive.archive_catalog(files).select("year").distinct().collect()]
    rep = prepare(spark, values, files, store, years)
    crep = convert(spark, store, rep.published, grid_step=step)
    return store.read("final", crep.published)


def forcing_metadata(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    store, _ = _converted(spark, root, year)
    return (store.manifest().where("stage = 'final' and status = 'committed'")
            .select("stage", "year", "variable", "units", "source_units", "method", "n_rows", "dims", "attrs"))


def forcing_file_attributes(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Attributes stored with each forcing output of a year, one row each."""
    store, _ = _converted(spark, root, year, stop=False)
    return metadata.attribute_rows(store.manifest().where("stage = 'final' and status = 'committed'"))


def preparation_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each archive year and target can be prepared, and the first obstacle."""
    return readiness(*_tables(spark, root))


def prepare_and_convert_year_variable(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                                      variable: str = "Tair", method: str = catalog.DEFAULT_METHOD,
                                      overwrite: bool = False) -> DataFrame:
    """Both stages for one pair, each only when its committed output (in the
    store or the log of earlier runs) is missing, or with ``overwrite``."""
    name = catalog.target(variable).name
    values, files = _tables(spark, root)
    store = _new_store(spark, root, with_history=True)
    has_stage1 = (year, name) in store.published_keys("stage1")
    has_final = (year, name) in store.published_keys("final")
    if overwrite or not has_stage1:
        rep = prepare(spark, values, files, store, [year], [name], overwrite=overwrite)
        if rep.failures:
            raise RuntimeError(f"prepare {name} {year} failed: {rep.failures[0][2]}")
    if overwrite or not has_final:
        crep = convert(spark, store, [(year, name)], method=method, overwrite=overwrite)
        if crep.failures:
            raise RuntimeError(f"convert {name} {year} failed: {crep.failures[0][2]}")
    # Output that only the log of earlier runs knows has no rows here.
    return store.scan("final", year, name)


def guarded_publish(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, variable: str = "Tair",
                    overwrite: bool = False) -> DataFrame:
    """Publish the derived rows of one canonical variable-year into a store
    whose history is the write log; returns the store's partitions."""
    name = catalog.target(variable).name
    store = _new_store(spark, root, with_history=True)
    fld = _fields(spark, root, year, [name])
    t = catalog.target(name)
    store.publish("stage1", fld, [Entry(year, name, metadata.canonical_id(name, year), t.canonical_units,
                                        dims=list(metadata.CANONICAL_DIMS))], overwrite=overwrite)
    return store.partitions()


def audit_canonical(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                    variables: Sequence[str] | None = None) -> DataFrame:
    store, _ = _prepared(spark, root, [year])
    return audit(store, "stage1", year, variables)


def audit_forcing(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                  variables: Sequence[str] | None = None) -> DataFrame:
    store, _ = _converted(spark, root, year)
    return audit(store, "final", year, variables)


def year_verdict(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    store, _ = _converted(spark, root, year)
    issues = audit(store, "stage1", year).unionByName(audit(store, "final", year))
    return verdict(issues, [("stage1", year), ("final", year)])


# Requests and backfill -------------------------------------------------------

def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "backfill_requests")


def backfill_request_validation(spark: SparkSession, root: str) -> DataFrame:
    return bf.validate_requests(_requests(spark, root))


def work_set_expansion(spark: SparkSession, root: str) -> DataFrame:
    return bf.work_set(_requests(spark, root))


def resolve_target(spark: SparkSession, root: str) -> DataFrame:
    return bf.resolve_items(_requests(spark, root))


def published_outputs(spark: SparkSession, root: str) -> DataFrame:
    return latest_committed(read_table(spark, root, "output_log")).select(
        "stage", "year", "variable", "write_id", "units", "n_rows", "method", "written_at", "attempts")


def _log_published(spark, root):
    return latest_committed(read_table(spark, root, "output_log"))


def missing_outputs(spark: SparkSession, root: str) -> DataFrame:
    return bf.missing_counts(_requests(spark, root), _log_published(spark, root))


def stage_resume_plan(spark: SparkSession, root: str) -> DataFrame:
    return bf.resume_plan(_requests(spark, root), _log_published(spark, root))


def output_file_names(spark: SparkSession, root: str, step: float = 0.5) -> DataFrame:
    years = read_table(spark, root, "output_log").select(F.col("year").cast("int")).distinct()
    pairs = years.withColumn("variable", F.explode(F.array(*[F.lit(n) for n in catalog.TARGET_NAMES])))
    return metadata.file_names(pairs, step)


def backfill_missing(spark: SparkSession, root: str) -> DataFrame:
    values, files = _tables(spark, root)
    store = _new_store(spark, root, with_history=True)
    rep = bf.backfill(spark, values, files, _requests(spark, root), store)
    return rep.frame(spark)


def streaming_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Watches the values table and refreshes the years it feeds; returns the
    forcing partitions of the store after the stream has caught up."""
    files = read_table(spark, root, "archive_files")
    store = _new_store(spark, root, with_history=True)
    run = new_folder(spark, "backfill-stream")
    q = start_backfill_stream(spark, _stream_path(root, "raw_values"), files, store, f"{run}/checkpoint")
    q.awaitTermination()
    return store.read("final")


# Upkeep ----------------------------------------------------------------------

def stale_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Whether each published output is older than the files and outputs it was made from."""
    return reports.staleness(_log_published(spark, root), archive.archive_catalog(read_table(spark, root, "archive_files")),
                             read_table(spark, root, "archive_files"))


def archive_copy_comparison(spark: SparkSession, root: str) -> DataFrame:
    """How the two copies of files that are stored twice differ, and whether the second can go."""
    return reports.copy_comparison(*_tables(spark, root))


def area_mean_forcing(spark: SparkSession, root: str) -> DataFrame:
    """One hourly forcing series per area and variable, averaged over the area."""
    values = read_table(spark, root, "area_values")
    weights = coverage(node_overlaps(areas.area_nodes(values), areas.FORCING_GRID), areas.FORCING_GRID)
    return reports.area_means(areas.build_area_forcing(values)[0], weights)


def gap_free_forcing(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Writes a year's forcing fields with their missing values filled from earlier and later steps, and returns them."""
    filled = stage_table(reports.fill_gaps(_forcing_blocks(spark, root, year)), "gap-free")
    return with_empty_cells(filled, {"value": F.lit(None), "filled": F.lit(False)})
