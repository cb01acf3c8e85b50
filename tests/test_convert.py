"""Stage two on invented archives: several grids in one run, guarded outputs, every requested method."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridforce.operators.regrid import regrid
from gridforce.plans import jobs
from gridforce.session import new_folder, read_table
from gridforce.sources.store import Store
from tests import archive

REQUESTS = "request_id long, method string"


def rows(df):
    return sorted((r.variable, r.time, r.lat, r.lon, r.value if r.value is None else round(r.value, 4)) for r in df.collect())


def with_other_grid(spark, folder, latitude):
    """A copy of the archive in which all files but those of temperature have other latitudes."""
    other = archive.build(spark, ("t2m",))
    copy = new_folder(spark, "archive")
    values = read_table(spark, folder, "raw_values")
    values.withColumn("latitude", F.when(F.col("file_id") >= 102, latitude).otherwise(F.col("latitude"))).write.parquet(f"{copy}/raw_values.parquet")
    read_table(spark, folder, "archive_files").write.parquet(f"{copy}/archive_files.parquet")
    return copy, other


def test_fields_on_several_grids_convert_together_as_alone(spark):
    folder, alone = with_other_grid(spark, archive.build(spark, ("t2m", "sp")), F.col("latitude") / 2)
    store = Store(spark, new_folder(spark, "store"))
    got = jobs.archive_forcing(spark, folder, step=90.0, store=store)
    assert {r.variable for r in got.select("variable").distinct().collect()} == {"Tair", "PSurf"}
    assert rows(got.where("variable = 'Tair'")) == rows(jobs.archive_forcing(spark, alone, step=90.0))
    pressure = store.read("stage1", [(2001, "PSurf")])
    assert rows(got.where("variable = 'PSurf'")) == rows(regrid(pressure, "conservative", jobs.TargetGrid(90.0)))
    # By default, the widest spacing decides.
    assert got.select("lat").distinct().count() == 2 and jobs.archive_forcing(spark, folder).select("lat").distinct().count() == 1
    failed = {(r.year, r.variable): r.note for r in store.manifest().where("status = 'failed'").collect()}
    assert len(failed) == 18 and failed[2001, "Wind"] == "no input rows"


def test_convert_year_publishes_what_comes_before_an_uneven_grid(spark):
    folder, _ = with_other_grid(spark, archive.build(spark, ("t2m", "d2m", "sp")), F.when(F.col("latitude") > 0, 60.0).otherwise(F.col("latitude")))
    store = Store(spark, new_folder(spark, "store"))
    assert {r.variable for r in jobs.convert_year(spark, folder, year=2001, store=store).collect()} == {"Tair"}
    assert [r.note for r in store.manifest().where("stage = 'final' and status = 'failed'").collect()] == ["latitude axis is not regular"]


def test_existing_output_is_refused_unless_overwritten(spark):
    folder, store = archive.build(spark, ("t2m",)), Store(spark, new_folder(spark, "store"))
    first = rows(jobs.convert_year_variable(spark, folder, year=2001, store=store))
    with pytest.raises(RuntimeError, match="output exists"):
        jobs.convert_year_variable(spark, folder, year=2001, store=store)
    with pytest.raises(RuntimeError, match="output exists"):
        jobs.prepare_year_target(spark, folder, year=2001, target="Tair", store=store)
    assert rows(jobs.convert_year_variable(spark, folder, year=2001, overwrite=True, store=store)) == first


def test_every_requested_method_and_an_entry_for_each_rejected_one(spark):
    folder, store = archive.build(spark, ("t2m",)), Store(spark, new_folder(spark, "store"))
    named = [(1, None), (2, " bilinear "), (3, "nearest"), (4, ""), (5, "Conservative"), (6, "bilinear")]
    spark.createDataFrame(named, REQUESTS).write.parquet(f"{folder}/backfill_requests.parquet")
    got = jobs.regrid_by_method(spark, folder, year=2001, store=store)
    assert {r.method for r in got.select("method").distinct().collect()} == {"conservative", "bilinear"}
    for method in ("conservative", "bilinear"):
        assert rows(got.where(F.col("method") == method)) == rows(getattr(jobs, f"regrid_{method}")(spark, folder, year=2001))
    assert sorted(r.note for r in store.manifest().collect()) == ["request 3: unknown regrid method 'nearest'", "request 5: unknown regrid method 'Conservative'"]
    with pytest.raises(ValueError):
        jobs.regrid_by_method(spark, folder, year=2001, method="nearest")


def test_output_known_only_from_the_log_raises(spark):
    folder = archive.build(spark, ("t2m",))
    log = [(k, stage, 2001, "Tair", "K", 5, None, datetime(2020, 1, 1), "committed") for k, stage in enumerate(("stage1", "final"))]
    spark.createDataFrame(log, "write_id long, stage string, year int, variable string, units string, n_rows long, method string, "
                               "written_at timestamp, status string").write.parquet(f"{folder}/output_log.parquet")
    with pytest.raises(RuntimeError, match="no rows"):
        jobs.prepare_and_convert_year_variable(spark, folder, year=2001)
