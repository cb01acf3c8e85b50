"""Monthly means, impossible values, stored attributes and readiness, on invented fields and archives."""

from __future__ import annotations
from gridforce.plans import jobs
from gridforce.session import read_table
from tests import archive
from tests.test_prepare import run

SCHEMA = "year int, variable string, at string, lat double, lon double, value float"


def field(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr("year", "variable", "cast(at as timestamp_ntz) as time", "lat", "lon", "value")


def test_readiness_names_the_first_obstacle(spark):
    folder = archive.build(spark, ("t2m", "d2m", "sp", "tp"))
    got = {(r.year, r.target): (r.ready, r.reason, r.short_name) for r in jobs.preparation_readiness(spark, folder).collect()}
    assert len(got) == 20
    assert got[2001, "Tair"] == got[2001, "Qair"] == (True, None, None)
    assert got[2001, "Rainf"] == (False, "no_file", "sf") and got[2002, "Tair"] == (False, "no_next_file", "t2m")


def test_a_file_with_another_variable_is_refused(spark, monkeypatch):
    folder = archive.build(spark, ("t2m", "sp"))
    files = read_table(spark, folder, "archive_files").selectExpr(
        "* except (short_name)", "case when file_id = 100 then 'sp' else short_name end as short_name")
    monkeypatch.setattr("tests.test_prepare.read_table", lambda s, f, n: files if n == "archive_files" else read_table(s, f, n))
    store, report = run(spark, folder, ["Tair", "PSurf"])
    assert report.failures == [(2001, "Tair", "input file holds another variable: t2m 2001")]
    assert {r.variable for r in store.read("stage1").select("variable").distinct().collect()} == {"PSurf"}


def test_attributes_of_written_forcing(spark):
    folder = archive.build(spark, ("t2m",))
    rows = jobs.forcing_file_attributes(spark, folder, year=2001).collect()
    got = {(r.variable, r.scope, r.name): r.value for r in rows}
    assert len(got) == 21 and got["Tair", "variable", "amip_name"] == "tas" and got["Tair", "time", "axis"] == "T"
    assert got["Tair", "file", "conventions"] == "ALMA-3, CF-1.6, AMIP"
