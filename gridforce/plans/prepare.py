"""Stage one: raw archive to canonical fields, for any set of years at once.

One scan of the values table feeds every requested year and target: decode,
close each year with the next year's first instant, align all inputs by cell
in one shuffle, stage that wide table, check time axes and alignment from it
(column-pruned, small results), derive every passing target in one
projection and publish all partitions in one write.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridforce import catalog
from gridforce.catalog import literal_frame
from gridforce.operators import metadata
from gridforce.operators.align import cell_table, target_exact
from gridforce.operators.boundary import close_year_boundary, file_years_for
from gridforce.operators.derive import derive_targets
from gridforce.operators.timeaxis import time_axis_gate, time_gaps
from gridforce.session import staged, tasks_for
from gridforce.sources.archive import DEFAULT_ARCHIVE_ROOT, archive_catalog, mislabelled_files, unusable_files
from gridforce.sources.raw import decode_values, file_headers, frozen_headers
from gridforce.sources.store import Entry, Store, pair_filter


@dataclass
class PrepareReport:
    """What a prepare run published and what failed, per (year, target)."""

    written: list[dict] = field(default_factory=list)
    failures: list[tuple[int, str, str]] = field(default_factory=list)

    @property
    def published(self) -> list[tuple[int, str]]:
        return [(r["year"], r["variable"]) for r in self.written]


def inputs_of(targets: Iterable[str]) -> list[str]:
    """Raw short names the targets need, in archive order."""
    need = {s for t in targets for s in catalog.target(t).inputs}
    return [s for s in catalog.SHORT_NAMES if s in need]


def boundary_rows(values: DataFrame, files: DataFrame, years: Iterable[int], short_names: Sequence[str],
                  archive_root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """Decoded rows of the given inputs assigned to output years, closing
    steps included; only the files of those years and the next are read."""
    years = sorted(set(years))
    headers = frozen_headers(file_headers(files, archive_root, years=file_years_for(years),
                                          short_names=short_names))
    return close_year_boundary(decode_values(values, headers), years)


def cells_for(values: DataFrame, files: DataFrame, years: Iterable[int], short_names: Sequence[str],
              archive_root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """The wide aligned cell table of the inputs for the given years."""
    return cell_table(boundary_rows(values, files, years, short_names, archive_root), short_names, tasks=tasks_for(values))


def _per_step(cells: DataFrame, short_names: Sequence[str], targets: Sequence[str]) -> DataFrame:
    """One row per (year, time): rows per input and seen/bad cells per target,
    from one pass over the count columns of the cell table."""
    aggs = [F.sum(F.col(f"n_{s}").cast("long")).alias(f"rows_{s}") for s in short_names]
    for t in targets:
        inputs = catalog.target(t).inputs
        seen = None
        for s in inputs:
            c = F.col(f"n_{s}") >= 1
            seen = c if seen is None else (seen | c)
        aggs += [F.count(F.when(seen, 1)).alias(f"seen_{t}"),
                 F.count(F.when(seen & ~target_exact(t), 1)).alias(f"bad_{t}")]
    return cells.groupBy("year", "time").agg(*aggs)


def _input_step_counts(steps: DataFrame, short_names: Sequence[str]) -> DataFrame:
    per_input = F.inline(F.array(*[
        F.struct(F.lit(s).alias("short_name"), F.col(f"rows_{s}").alias("rows")) for s in short_names]))
    return steps.select("year", "time", per_input).where("rows > 0")


def checks_from_cells(cells: DataFrame, short_names: Sequence[str], targets: Sequence[str]):
    """Time-axis gate per (year, input) and alignment per (year, target), from
    one staged pass over the cell table; both results are small."""
    # One row per (year, time): small, and read twice below.
    steps = _per_step(cells, short_names, targets).cache()
    gate = {(r.year, r.short_name): r for r in
            time_axis_gate(time_gaps(_input_step_counts(steps, short_names))).collect()}
    align_aggs = [F.sum(f"seen_{t}").alias(f"seen_{t}") for t in targets] + \
        [F.sum(f"bad_{t}").alias(f"bad_{t}") for t in targets]
    align = {}
    for r in steps.groupBy("year").agg(*align_aggs).collect():
        for t in targets:
            align[(r.year, t)] = (int(r[f"seen_{t}"] or 0), int(r[f"bad_{t}"] or 0))
    steps.unpersist()
    return gate, align


def canonical_sort(lat_order: str | dict[tuple[int, str], str]) -> list:
    """Sort columns of canonical files: time, latitude in the chosen order, longitude."""
    if isinstance(lat_order, str):
        lat = F.col("latitude").desc() if catalog.check_lat_order(lat_order) == "descending" \
            else F.col("latitude").asc()
        return ["time", lat, "longitude"]
    desc = [k for k, o in lat_order.items() if catalog.check_lat_order(o) == "descending"]
    key = F.when(pair_filter(desc), -F.col("latitude")).otherwise(F.col("latitude")) if desc \
        else F.col("latitude")
    return ["time", key, "longitude"]


READINESS_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("target", T.StringType()),
    T.StructField("ready", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("short_name", T.StringType()),
])


def readiness(values: DataFrame, files: DataFrame, archive_root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """Whether each archive year and target can be prepared, and if not, the
    first obstacle and the input that has it.

    Obstacles, in order: no_file, no_next_file, unusable_file, the first
    failure of the input's time axis, not_aligned (of both inputs together).
    """
    spark = values.sparkSession
    held = {(r.short_name, r.year) for r in archive_catalog(files, archive_root).select("short_name", "year").collect()}
    unusable = {tuple(r) for r in unusable_files(files, archive_root).collect()}
    years = sorted({y for _, y in held})
    gate, align = {}, {}
    if years:
        with staged(cells_for(values, files, years, catalog.SHORT_NAMES, archive_root), "cells") as cells:
            gate, align = checks_from_cells(cells, catalog.SHORT_NAMES, catalog.TARGET_NAMES)

    def axis_failure(s: str, y: int) -> str | None:
        return gate[y, s].first_failure if (y, s) in gate else "too_few_steps"

    rules = [lambda s, y: "no_file" if (s, y) not in held else None,
             lambda s, y: "no_next_file" if (s, y + 1) not in held else None,
             lambda s, y: "unusable_file" if {(s, y), (s, y + 1)} & unusable else None,
             axis_failure]
    rows = []
    for y in years:
        for t in catalog.TARGETS:
            broken = next(((rule(s, y), s) for rule in rules for s in t.inputs if rule(s, y)), None)
            if broken is None and len(t.inputs) > 1 and align[y, t.name][1]:
                broken = "not_aligned", None
            rows.append((y, t.name, broken is None, *(broken or (None, None))))
    return literal_frame(spark, rows, READINESS_SCHEMA)


def prepare(spark: SparkSession, values: DataFrame, files: DataFrame, store: Store,
            years: Iterable[int], targets: Sequence[str] = catalog.TARGET_NAMES, *,
            overwrite: bool = False, lat_order: str | dict[tuple[int, str], str] = "descending",
            pairs: Iterable[tuple[int, str]] | None = None,
            archive_root: str = DEFAULT_ARCHIVE_ROOT, stamp: str | None = None) -> PrepareReport:
    """Prepare and publish canonical outputs for every (year, target) asked.

    A pair fails - publishing nothing, recorded as a failed attempt - when
    it is already published and ``overwrite`` is off, an input file holds
    another variable than its name says, or its inputs have no rows, are not
    exactly aligned or fail the time-axis gate. The first two are found before
    any value is read. Other pairs go on.
    """
    years = sorted(set(years))
    targets = [catalog.target(t).name for t in targets]
    wanted = sorted(set(pairs)) if pairs is not None else [(y, t) for y in years for t in targets]
    report = PrepareReport()
    if not wanted:
        return report
    published = store.published_keys("stage1")
    mislabelled = {tuple(r) for r in mislabelled_files(files, archive_root).collect()}
    possible = []
    for y, t in wanted:
        bad = [f"{s} {k}" for s in catalog.target(t).inputs for k in (y, y + 1) if (s, k) in mislabelled]
        if (y, t) in published and not overwrite:
            report.failures.append((y, t, "output exists"))
        elif bad:
            report.failures.append((y, t, f"input file holds another variable: {bad[0]}"))
        else:
            possible.append((y, t))
    targets = [t for t in targets if any(p[1] == t for p in possible)]
    if possible:
        short_names = inputs_of(targets)
        with staged(cells_for(values, files, {y for y, _ in possible}, short_names, archive_root), "cells") as cells:
            _publish_passing(cells, short_names, targets, possible, store, report, published, overwrite, lat_order, stamp)
    store.record_failures("stage1", report.failures)
    return report


def _publish_passing(cells: DataFrame, short_names: Sequence[str], targets: Sequence[str], wanted: Sequence[tuple[int, str]],
                     store: Store, report: PrepareReport, published: dict, overwrite: bool,
                     lat_order: str | dict[tuple[int, str], str], stamp: str | None) -> None:
    """Check the wanted pairs on the aligned cells, publish those that pass and add all to the report."""
    gate, align = checks_from_cells(cells, short_names, targets)
    ok = []
    for y, t in wanted:
        seen, bad = align.get((y, t), (0, 0))
        reason = None
        if seen == 0:
            reason = "no input rows"
        elif bad > 0:
            reason = f"inputs not aligned: {bad} cells absent or repeated"
        else:
            for s in catalog.target(t).inputs:
                g = gate.get((y, s))
                if g is not None and not g.passed:
                    reason = f"time axis of {s}: {g.first_failure}"
                    break
        if reason is None:
            ok.append((y, t))
        else:
            report.failures.append((y, t, reason))

    if ok:
        stamp = stamp or metadata.run_stamp()
        order_of = (lambda k: lat_order) if isinstance(lat_order, str) else \
            (lambda k: lat_order.get(k, "descending"))
        entries = [Entry(year=y, variable=t, id=metadata.canonical_id(t, y),
                         units=catalog.target(t).canonical_units, dims=list(metadata.CANONICAL_DIMS),
                         attrs=metadata.canonical_attrs(t, y, stamp, order_of((y, t))))
                   for y, t in ok]
        ok_targets = [t for t in targets if any(p[1] == t for p in ok)]
        data = derive_targets(cells, ok_targets).where(pair_filter(ok))
        report.written = store.publish("stage1", data, entries, overwrite=overwrite,
                                       sort_by=canonical_sort(lat_order), published=published,
                                       steps=max(g.n_steps for g in gate.values()))
