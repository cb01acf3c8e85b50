"""Stored outputs and their upkeep on invented archives."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from gridforce.plans import jobs
from gridforce.session import read_table
from gridforce.sources import raw
from gridforce.sources.archive import archive_catalog
from tests import archive

LOG = ("write_id long, stage string, year int, variable string, units string, n_rows long, method string, "
       "written_at timestamp_ntz, status string")


@pytest.fixture(scope="module")
def folder(spark):
    folder = archive.build(spark, ("t2m", "tcc"))
    spark.createDataFrame([(1, "final", 2001, "Tair", "K", 1, None, datetime(2002, 1, 1), "committed")], LOG).write.parquet(f"{folder}/output_log.parquet")
    return folder


def test_canonical_metadata_and_file_names(spark, folder):
    found = {r.variable: r for r in jobs.canonical_metadata(spark, folder, year=2001).collect()}
    assert {v: (r.units, r.n_rows, r.dims) for v, r in found.items()} == {
        v: (units, 49 * 12, ["time", "latitude", "longitude"]) for v, units in (("Tair", "K"), ("CCover", "-"))}
    assert found["Tair"].attrs["Tair.standard_name"] == "air_temperature"
    names = {r.variable: r for r in jobs.output_file_names(spark, folder).collect()}
    assert len(names) == 10 and "30min.Tair" in names["Tair"].forcing_file and names["Tair"].canonical_file.startswith("2001/")


@pytest.mark.parametrize("lat_order", ["descending", "ascending"])
def test_files_hold_one_stretch_of_time_each_in_order(spark, folder, lat_order):
    rows = jobs.ordered_canonical_files(spark, folder, year=2001, lat_order=lat_order).where("variable = 'Tair'").collect()
    files, sign = {}, -1 if lat_order == "descending" else 1
    for r in rows:
        files.setdefault(r.file, []).append((r.time, sign * r.latitude, r.longitude))
    assert len(rows) == 49 * 12 and all(own == sorted(own) for own in files.values())
    spans = sorted((own[0][0], own[-1][0]) for own in files.values())
    assert all(a[1] < b[0] for a, b in zip(spans[:-1], spans[1:]))


def test_stream_and_slabs_give_the_converted_rows(spark, folder):
    rows = lambda df: sorted((r.variable, r.time, r.lat, r.lon, r.value) for r in df.collect())
    converted = rows(jobs.archive_forcing(spark, folder))
    assert converted and rows(jobs.streaming_backfill(spark, folder)) == converted
    # The second variable in order has no input, so the slabs hold the first only.
    assert rows(jobs.forcing_slab_import(spark, folder, year=2001)) == [r for r in converted if r[0] == "Tair"]


def test_scans_look_up_every_file_however_many(spark, folder):
    headers = spark.range(100, 125).select(F.col("id").alias("file_id"))
    plan = raw.values_of_files(read_table(spark, folder, "raw_values"), headers)._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    assert pushed.startswith("PushedFilters: [Or(Or(In(file_id, [100,")
