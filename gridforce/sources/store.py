"""Output stores: canonical and forcing tables plus their manifest.

A store is a folder with three Parquet tables:

``canonical/`` and ``forcing/``
    cell rows. Every publish writes to a new folder ``version=<n>``, below it
    partitioned by ``year`` and ``variable`` - one partition per unit of work.
    A forcing row may stand for a block of target cells of which only the
    first can have a value; reading lists them all;
``manifest/``
    an append-only log of write attempts with units, row counts, attributes
    and the version that holds the rows. An output is *published* when its
    latest committed attempt exists; a log of earlier runs (``output_log``)
    can be attached as history.

Publishing is guarded: an existing output is refused unless ``overwrite``.
Written data is never touched again. The manifest row, appended last, is what
makes readers turn to the new version, so a write that stops at any point
leaves the old rows in place. Versions that no manifest row needs any more can
be deleted by the store's owner. One writer per store is assumed.
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridforce.catalog import literal_frame
from gridforce.functions.timecodes import year_start
from gridforce.operators.regrid import in_blocks, with_empty_cells

STAGES = ("stage1", "final")

CANONICAL_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("variable", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("value", T.FloatType()),
])

FORCING_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("variable", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("value", T.FloatType()),
])

# Forcing rows as files hold them: each with the block of cells it stands for.
BLOCK_SCHEMA = T.StructType([
    *FORCING_SCHEMA.fields,
    T.StructField("grid_step", T.DoubleType()),
    T.StructField("lat_cells", T.IntegerType()),
    T.StructField("lon_cells", T.IntegerType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("variable", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("source_units", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("dims", T.ArrayType(T.StringType())),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("version", T.LongType()),
    T.StructField("written_at", T.TimestampNTZType()),
])

# Most stretches of time that one output is written in: a day each.
MOST_STRETCHES = 366


class OutputExists(RuntimeError):
    """Raised when an output is already published and overwrite is off."""


class OutputMissing(RuntimeError):
    """Raised when an output was never published, or has no rows."""


@dataclass
class Entry:
    """A manifest entry to record with a publish."""

    year: int
    variable: str
    id: str | None = None
    units: str | None = None
    source_units: str | None = None
    method: str | None = None
    note: str | None = None
    dims: list[str] = field(default_factory=list)
    attrs: dict[str, str] = field(default_factory=dict)


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _new_write_id() -> int:
    return time.time_ns() // 1000


class Store:
    """A canonical/forcing output store rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, history: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = history

    def path(self, stage: str) -> str:
        if stage not in STAGES:
            raise ValueError(f"unknown stage {stage!r}")
        return f"{self.root}/{'canonical' if stage == 'stage1' else 'forcing'}"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return literal_frame(self.spark, [], schema)
            raise

    def manifest(self) -> DataFrame:
        """Every write attempt recorded in this store."""
        return self._read(self.manifest_path, MANIFEST_SCHEMA)

    def attempts(self) -> DataFrame:
        """Attempts of this store and of the attached history, one schema."""
        m = self.manifest()
        if self.history is None:
            return m
        h = self.history.select(
            F.col("write_id").cast("long"), "stage", F.col("year").cast("int"), "variable", "status",
            F.lit(None).cast("string").alias("id"), "units",
            F.lit(None).cast("string").alias("source_units"), "method",
            F.lit(None).cast("string").alias("note"), F.col("n_rows").cast("long"),
            F.lit(None).cast("array<string>").alias("dims"),
            F.lit(None).cast("map<string,string>").alias("attrs"), F.lit(None).cast("long").alias("version"),
            F.col("written_at").cast("timestamp_ntz"))
        return h.unionByName(m)

    def published(self) -> DataFrame:
        """Latest committed attempt per (stage, year, variable), with the
        number of attempts of that key (failed ones included)."""
        return published_outputs(self.attempts())

    def published_keys(self, stage: str) -> dict[tuple[int, str], datetime]:
        """{(year, variable): written_at} of published outputs of a stage
        (small: one entry per unit of work)."""
        rows = self.published().where(F.col("stage") == stage) \
            .select("year", "variable", "written_at").collect()
        return {(r.year, r.variable): r.written_at for r in rows}

    def read(self, stage: str, pairs: Iterable[tuple[int, str]] | None = None, blocks: bool = False) -> DataFrame:
        """Cell rows of a stage, pruned to the given (year, variable) partitions.

        With ``blocks``, forcing rows come as they are stored, without the
        empty cells that they stand for.

        Only the versions that the manifest names are read: files of a write
        that stopped before its manifest row, or that another has replaced,
        don't count.
        """
        schema = CANONICAL_SCHEMA if stage == "stage1" else BLOCK_SCHEMA
        live = published_outputs(self.manifest()).where((F.col("stage") == stage) & (F.col("n_rows") > 0))
        wanted = None if pairs is None else {(int(y), v) for y, v in pairs}
        of: dict[int, list[tuple[int, str]]] = {}
        for r in live.select("version", "year", "variable").collect():
            if wanted is None or (r.year, r.variable) in wanted:
                of.setdefault(r.version, []).append((r.year, r.variable))
        if not of:
            return literal_frame(self.spark, [], schema if blocks or stage == "stage1" else FORCING_SCHEMA)
        rows = (self.spark.read.schema(T.StructType([*schema.fields, T.StructField("version", T.LongType())]))
                .option("basePath", self.path(stage)).parquet(*(self._version(stage, v) for v in sorted(of))))
        held = reduce(lambda a, b: a | b, ((F.col("version") == v) & pair_filter(own) for v, own in sorted(of.items())))
        rows = rows.where(held).select(*schema.names)
        return rows if blocks or stage == "stage1" else with_empty_cells(rows)

    def _version(self, stage: str, version: int) -> str:
        return f"{self.path(stage)}/version={version}"

    def scan(self, stage: str, year: int, variable: str) -> DataFrame:
        """One published variable-year; raises when it was never published or
        the published output holds no rows."""
        if (year, variable) not in self.published_keys(stage):
            raise OutputMissing(f"{stage} output for {variable} {year} was never published")
        df = self.read(stage, [(year, variable)])
        if df.limit(1).count() == 0:
            raise OutputMissing(f"{stage} output for {variable} {year}: variable missing (no rows)")
        return df

    def publish(self, stage: str, data: DataFrame, entries: list[Entry], overwrite: bool = False,
                sort_by: list | None = None, published: dict | None = None, steps: int = 8785) -> list[dict]:
        """Write the rows of ``entries`` from ``data`` as a new version and record them.

        Refuses (raising ``OutputExists``, writing nothing) when any entry is
        already published and ``overwrite`` is false. Other outputs keep the
        version they have. Row counts are those of the written files.
        ``published`` may pass the current published keys to save a manifest read,
        and ``steps`` how many hourly steps before the end of its year an output
        may begin, so that the rows of a part of a year spread over all tasks.
        """
        keys = [(e.year, e.variable) for e in entries]
        if not keys:
            return []
        known = published if published is not None else self.published_keys(stage)
        existing = set(known) & set(keys)
        if existing and not overwrite:
            raise OutputExists(f"{stage} output exists for {sorted(existing)}; use overwrite")
        base = _new_write_id()
        path = self._version(stage, base)
        data = data if stage == "stage1" else in_blocks(data)
        order = ["year", "variable"] + list(sort_by or ["time"])
        (self._stretches(data.where(pair_filter(keys)), keys, steps).sortWithinPartitions(*order)
         .write.partitionBy("year", "variable").parquet(path))
        written = self._read(path, CANONICAL_SCHEMA if stage == "stage1" else BLOCK_SCHEMA).groupBy("year", "variable")
        # Counting by partition columns reads the files' footers only; of forcing rows, the sizes of their blocks as well.
        cells = F.count(F.lit(1)) if stage == "stage1" else \
            F.sum(F.coalesce(F.col("lat_cells").cast("long") * F.col("lon_cells"), F.lit(1)))
        counts = {(r.year, r.variable): r.cells for r in written.agg(cells.alias("cells")).collect()}
        now = _now()
        rows = [dict(write_id=base + k, stage=stage, year=e.year, variable=e.variable, status="committed", id=e.id, units=e.units,
                     source_units=e.source_units, method=e.method, note=e.note, n_rows=counts.get((e.year, e.variable), 0), dims=e.dims,
                     attrs=e.attrs, version=base, written_at=now)
                for k, e in enumerate(entries)]
        self._append(rows)
        return rows

    def _stretches(self, data: DataFrame, keys: list[tuple[int, str]], steps: int) -> DataFrame:
        """Partition rows so that each task writes one stretch of time of one output.

        The stretches follow from the year, so the rows aren't computed twice to find their ranges.
        """
        years, names = sorted({y for y, _ in keys}), sorted({v for _, v in keys})
        outputs = len(years) * len(names)
        each = min(MOST_STRETCHES, -(-int(self.spark.conf.get("spark.sql.shuffle.partitions")) // outputs))
        left = F.coalesce(F.timestamp_diff("HOUR", F.col("time").cast("timestamp_ntz"), year_start(F.col("year") + 1)), F.lit(0))
        stretch = F.greatest(F.lit(0), F.least(F.lit(each - 1), each - 1 - F.floor(left * each / max(1, steps))))
        output = (F.array_position(F.array(*map(F.lit, years)), F.col("year")) - 1) * len(names) + F.array_position(F.array(*map(F.lit, names)), F.col("variable")) - 1
        return data.repartitionById(outputs * each, (output * each + stretch).cast("int"))

    def record_failures(self, stage: str, failures: list[tuple[int, str, str]]) -> None:
        """Log failed attempts (year, variable, reason); they publish nothing."""
        base, now = _new_write_id(), _now()
        self._append([dict(write_id=base + k, stage=stage, year=y, variable=v, status="failed",
                           id=None, units=None, source_units=None, method=None, note=reason,
                           n_rows=0, dims=None, attrs=None, version=None, written_at=now)
                      for k, (y, v, reason) in enumerate(failures)])

    def _append(self, rows: list[dict]) -> None:
        if rows:
            names = MANIFEST_SCHEMA.names
            (literal_frame(self.spark, [tuple(r[n] for n in names) for r in rows], MANIFEST_SCHEMA)
             .coalesce(1).write.mode("append").parquet(self.manifest_path))

    def partitions(self) -> DataFrame:
        """(stage, year, variable, n_rows) of every published partition."""
        parts = []
        for stage in STAGES:
            parts.append(self.read(stage).groupBy("year", "variable").count()
                         .select(F.lit(stage).alias("stage"), "year", "variable",
                                 F.col("count").alias("n_rows")))
        return parts[0].unionByName(parts[1])


def pair_filter(pairs: Iterable[tuple[int, str]]) -> F.Column:
    """Predicate on (year, variable) that prunes partitions."""
    by_year: dict[int, set[str]] = {}
    for y, v in pairs:
        by_year.setdefault(int(y), set()).add(v)
    cond = F.lit(False)
    for y, vs in sorted(by_year.items()):
        cond = cond | ((F.col("year") == y) & F.col("variable").isin(sorted(vs)))
    return cond


def published_outputs(attempts: DataFrame) -> DataFrame:
    """Latest committed attempt per (stage, year, variable), failed attempts
    ignored, with ``attempts`` counting every attempt of the key."""
    w = Window.partitionBy("stage", "year", "variable")
    committed = F.col("status") == "committed"
    x = attempts.withColumn("attempts", F.count(F.lit(1)).over(w)) \
        .withColumn("_latest", F.max(F.when(committed, F.col("write_id"))).over(w))
    extra = [c for c in ("id", "source_units", "note", "dims", "attrs", "version") if c in attempts.columns]
    return (x.where(committed & (F.col("write_id") == F.col("_latest")))
            .select("stage", "year", "variable", "write_id", "units", "n_rows", "method",
                    F.col("written_at").cast("timestamp_ntz").alias("written_at"), "attempts", *extra))
