"""Stage one on invented archives: gates, alignment, publishing rules."""

from __future__ import annotations

import pytest

from gridforce.operators.align import AlignmentError, check_alignment
from gridforce.plans import jobs
from gridforce.plans.prepare import cells_for, prepare
from gridforce.session import new_folder, read_table
from gridforce.sources.store import Entry, OutputExists, OutputMissing, Store
from tests import archive


def run(spark, folder, targets, years=(2001,), store=None, **kw):
    values, files = read_table(spark, folder, "raw_values"), read_table(spark, folder, "archive_files")
    store = store or Store(spark, new_folder(spark, "store"))
    return store, prepare(spark, values, files, store, list(years), targets, **kw)


def test_closed_year_publishes(spark):
    folder = archive.build(spark, ("t2m",), hours=48)
    store, rep = run(spark, folder, ["Tair"])
    assert rep.failures == []
    assert [(r["variable"], r["n_rows"]) for r in rep.written] == [("Tair", 49 * 12)]
    rows = store.read("stage1").collect()
    assert len(rows) == 49 * 12 and all(0 <= r.longitude < 360 for r in rows)
    assert max(r.time for r in rows).isoformat() == "2002-01-01T00:00:00"


def test_missing_next_year_fails_gate(spark):
    folder = archive.build(spark, ("t2m",), with_next=False)
    store, rep = run(spark, folder, ["Tair"])
    assert rep.written == [] and "no_closing_step" in rep.failures[0][2]
    with pytest.raises(OutputMissing):
        store.scan("stage1", 2001, "Tair")


def test_skipped_hour_fails_gate(spark):
    folder = archive.build(spark, ("t2m",), drop_hours=(10,))
    _, rep = run(spark, folder, ["Tair"])
    assert "irregular_step" in rep.failures[0][2]


def test_repeated_hour_fails(spark):
    folder = archive.build(spark, ("t2m",), repeat_hour=5)
    _, rep = run(spark, folder, ["Tair"])
    assert rep.written == [] and rep.failures


def test_signed_longitudes_align(spark):
    folder = archive.build(spark, ("u10", "v10"), signed_next=True)
    _, rep = run(spark, folder, ["Wind"])
    assert rep.failures == [] and rep.written[0]["n_rows"] == 49 * 12


def test_absent_cell_breaks_alignment(spark):
    folder = archive.build(spark, ("d2m", "sp"))
    values, files = read_table(spark, folder, "raw_values"), read_table(spark, folder, "archive_files")
    values = values.where("not (file_id = 102 and latitude = 0 and longitude = 90)")
    cells = cells_for(values, files, [2001], ["d2m", "sp"])
    with pytest.raises(AlignmentError):
        check_alignment(cells, "Qair")


def test_guard_and_partition_overwrite(spark):
    folder = archive.build(spark, ("t2m", "sp"))
    store, rep = run(spark, folder, ["Tair", "PSurf"])
    before = {(r.variable, r.n_rows) for r in store.partitions().collect()}
    psurf = sorted(tuple(r) for r in store.read("stage1", [(2001, "PSurf")]).collect())
    with pytest.raises(OutputExists):
        store.publish("stage1", store.read("stage1", [(2001, "Tair")]).limit(5), [Entry(2001, "Tair")])
    assert {(r.variable, r.n_rows) for r in store.partitions().collect()} == before
    _, rep2 = run(spark, folder, ["Tair"], store=store)
    assert rep2.failures == [(2001, "Tair", "output exists")]
    _, rep3 = run(spark, folder, ["Tair"], store=store, overwrite=True)
    assert rep3.failures == [] and rep3.written[0]["n_rows"] == 49 * 12
    assert sorted(tuple(r) for r in store.read("stage1", [(2001, "PSurf")]).collect()) == psurf
    committed = store.manifest().where("status = 'committed'").count()
    assert committed == 3


def test_prepare_year_target_resolves_short_names(spark):
    folder = archive.build(spark, ("t2m",))
    df = jobs.prepare_year_target(spark, folder, year=2001, target="t2m")
    assert {r.variable for r in df.collect()} == {"Tair"}
