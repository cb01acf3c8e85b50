"""Exact alignment of input fields on (year, time, latitude, longitude).

Arrays align by position; tables must be brought together by key. All inputs
of a year are aligned at once into one wide row per cell, so every target is
derived from a single shuffle. Rows are hash-partitioned on (year, time, band
of latitudes) - neighbouring cells of a time step stay together, which keeps
the written files clustered for the later regridding, and no task has to hold
a whole step of a fine grid - and the per-cell aggregation then runs in the same
stage without another exchange.

Per input ``s`` the wide row carries the value ``s`` and ``n_s``, the number of
distinct rows seen for that cell: 0 (absent), 1, or 2 meaning two or more.
Exact repeats count once; a NULL value is present, not absent.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridforce import catalog

# Degrees of latitude that travel together.
BAND_DEGREES = 30

CELL_KEYS = ("year", "time", "latitude", "longitude")


class AlignmentError(ValueError):
    """Raised when inputs do not hold exactly the same cells once each."""


def cell_table(rows: DataFrame, short_names: Sequence[str], keys: Sequence[str] = CELL_KEYS,
               tasks: int | None = None) -> DataFrame:
    """Wide table of inputs ``short_names`` from boundary rows
    (year, short_name, time, latitude, longitude, value). ``keys`` ends with
    time, latitude and longitude. Each of ``tasks`` tasks returns its cells in
    their order, in which they compress best."""
    # Inputs travel through the shuffle as a small integer code, so the
    # per-input aggregates compare integers, not strings.
    code_of = F.create_map(*[x for k, s in enumerate(short_names) for x in (F.lit(s), F.lit(k))])
    narrow = (rows.where(F.col("short_name").isin(list(short_names)))
              .select(*keys, F.element_at(code_of, F.col("short_name")).cast("tinyint").alias("p"),
                      "value", F.floor(F.col("latitude") / BAND_DEGREES).alias("_band")))
    aggs = []
    for k, s in enumerate(short_names):
        is_s = F.col("p") == k
        v = F.when(is_s, F.col("value"))
        aggs += [
            F.min(v).alias(f"_lo_{s}"),
            F.max(v).alias(f"_hi_{s}"),
            F.max(F.when(is_s & F.col("value").isNull(), 1).otherwise(0)).alias(f"_null_{s}"),
        ]
    dealt = [*keys[:-2], "_band"]
    g = (narrow.repartition(tasks, *dealt) if tasks else narrow.repartition(*dealt)).groupBy(*keys, "_band").agg(*aggs)
    cols = [F.col(k) for k in keys]
    for s in short_names:
        lo, hi, nul = F.col(f"_lo_{s}"), F.col(f"_hi_{s}"), F.col(f"_null_{s}")
        distinct_values = F.when(lo.isNull(), 0).when(lo == hi, 1).otherwise(2)
        n = F.least(distinct_values + nul, F.lit(2))
        cols += [F.when(n == 1, lo).alias(s), n.cast("tinyint").alias(f"n_{s}")]
    return g.select(*cols).sortWithinPartitions(*keys)


def _any(cols: Iterable[F.Column]) -> F.Column:
    out = None
    for c in cols:
        out = c if out is None else (out | c)
    return out


def _all(cols: Iterable[F.Column]) -> F.Column:
    out = None
    for c in cols:
        out = c if out is None else (out & c)
    return out


def target_present(name: str) -> F.Column:
    """The cell exists for target ``name``: every input has a row."""
    return _all(F.col(f"n_{s}") >= 1 for s in catalog.target(name).inputs)


def target_exact(name: str) -> F.Column:
    """Every input of ``name`` holds the cell exactly once."""
    return _all(F.col(f"n_{s}") == 1 for s in catalog.target(name).inputs)


def alignment_summary(cells: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Per (year, variable): cells seen by any input, cells held exactly once
    by every input, and bad cells (absent from an input or repeated)."""
    parts = []
    for t in targets:
        inputs = catalog.target(t).inputs
        seen = _any(F.col(f"n_{s}") >= 1 for s in inputs)
        parts.append(F.struct(
            F.lit(t).alias("variable"),
            seen.alias("seen"),
            target_exact(t).alias("exact"),
        ))
    x = cells.select("year", F.inline(F.array(*parts)))
    return (x.where("seen").groupBy("year", "variable").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(~F.col("exact"), 1)).alias("bad_cells"),
    ))


def check_alignment(cells: DataFrame, target_name: str) -> None:
    """Raise ``AlignmentError`` unless every cell of every year is held exactly
    once by each input of ``target_name`` (an eager, column-pruned action)."""
    bad = (alignment_summary(cells, [target_name]).where("bad_cells > 0")
           .select("year", "bad_cells").collect())
    if bad:
        raise AlignmentError(
            f"inputs of {target_name} are not aligned: "
            + ", ".join(f"{r.year}: {r.bad_cells} cells absent or repeated" for r in bad))


def aligned_pair(cells: DataFrame, target_name: str) -> DataFrame:
    """The two inputs of a two-input target side by side as a_value, b_value."""
    a, b = catalog.target(target_name).inputs
    return cells.where(target_present(target_name)).select(
        *CELL_KEYS, F.col(a).alias("a_value"), F.col(b).alias("b_value"))


def integrity_report(rows: DataFrame, uncollapsed: DataFrame | None = None) -> DataFrame:
    """Absent, repeated and missing cells per (year, short_name) of boundary
    rows whose exact repeats are already collapsed. The node set is every
    (latitude, longitude) any parameter of that year uses; it may be taken from
    the ``uncollapsed`` rows, which saves collapsing all of them twice."""
    per_cell = rows.groupBy("year", "short_name", "time", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"))
    per_step = per_cell.groupBy("year", "short_name", "time").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeated"),
        F.sum("nulls").alias("missing"))
    per_param = per_step.groupBy("year", "short_name").agg(
        F.count(F.lit(1)).alias("steps"),
        *(F.sum(c).alias(c) for c in ("present", "repeated", "missing")))
    nodes = ((rows if uncollapsed is None else uncollapsed).select("year", "latitude", "longitude").distinct()
             .groupBy("year").agg(F.count(F.lit(1)).alias("nodes")))
    return (per_param.join(nodes, "year")
            .select("year", "short_name", "steps", "nodes",
                    (F.col("steps") * F.col("nodes")).alias("expected"), "present", "repeated",
                    (F.col("steps") * F.col("nodes") - F.col("present")).alias("absent"),
                    F.col("missing").cast("bigint").alias("missing")))
