"""Regridding: a case checked by hand, NULL and absent cells, properties."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridforce.operators.grid import GridError, TargetGrid, source_axes
from gridforce.operators.regrid import SourceGrids, conservation_check, every_covered_cell, regrid, weight_tables

SCHEMA = "year int, variable string, time int, latitude double, longitude double, value float"


def hand_field(spark, hole=None, drop=None):
    rows = []
    for j in range(5):
        for i in range(8):
            if drop == (j, i):
                continue
            v = None if hole == (j, i) else float(10 * j + i)
            rows.append((2023, "X", 0, -90.0 + 45 * j, 45.0 * i, v))
    return spark.createDataFrame(rows, SCHEMA)


def values(df):
    return [None if r.value is None else round(r.value, 5) for r in df.orderBy("lat", "lon").collect()]


EXPECTED = {
    "conservative": [14.06563, 16.06563, 18.06563, 18.06563, 27.93437, 29.93437, 31.93437, 31.93437],
    "bilinear": [11.0, 13.0, 15.0, 17.0, 31.0, 33.0, 35.0, 37.0],
    "linear": [11.0, 13.0, 15.0, 17.0, 31.0, 33.0, 35.0, 37.0],
    "block_mean_2x2": [5.5, 7.5, 9.5, 11.5, 25.5, 27.5, 29.5, 31.5],
}


@pytest.mark.parametrize("method", sorted(EXPECTED))
def test_hand_case(spark, method):
    assert values(regrid(hand_field(spark), method, TargetGrid(90.0))) == EXPECTED[method]


def test_null_contributor(spark):
    f = hand_field(spark, hole=(1, 1))
    assert values(regrid(f, "conservative", TargetGrid(90.0)))[0] is None
    assert values(regrid(f, "block_mean_2x2", TargetGrid(90.0)))[0] == pytest.approx(11 / 3, rel=1e-6)


def test_absent_contributor_is_missing(spark):
    f = hand_field(spark, drop=(1, 1))
    out = values(regrid(f, "conservative", TargetGrid(90.0)))
    assert out[0] is None and out[1] is not None


def test_global_mean_kept(spark):
    r = conservation_check(hand_field(spark), TargetGrid(90.0)).first()
    assert r.source_mean == pytest.approx(23.5) and r.target_mean == pytest.approx(23.5)


def test_block_shape_must_match(spark):
    with pytest.raises(GridError):
        regrid(hand_field(spark), "block_mean_2x2", TargetGrid(45.0)).collect()


def test_unknown_method_is_rejected(spark):
    with pytest.raises(ValueError):
        regrid(hand_field(spark), "nearest", TargetGrid(90.0))


def plane_field(spark):
    rows = [(2023, "X", 0, -90.0 + 22.5 * j, 22.5 * i, float(2 * (-90 + 22.5 * j) + 0.5 * 22.5 * i))
            for j in range(9) for i in range(16)]
    return spark.createDataFrame(rows, SCHEMA)


def test_interpolation_reproduces_plane_and_linear_leaves_outside_empty(spark):
    f = plane_field(spark)
    grid = TargetGrid(20.0)
    for method in ("bilinear", "linear"):
        rows = regrid(f, method, grid).collect()
        assert len(rows) == grid.n_lat * grid.n_lon
        for r in rows:
            if r.lon <= 337.5:
                assert r.value == pytest.approx(2 * r.lat + 0.5 * r.lon, abs=1e-3)
            elif method == "linear":
                assert r.value is None
            else:
                assert r.value is not None


@settings(max_examples=5, deadline=None)
@given(st.floats(min_value=-1e4, max_value=1e4, allow_nan=False, width=32))
def test_constant_field_stays_constant(spark, c):
    rows = [(2023, "X", 0, -90.0 + 45 * j, 45.0 * i, float(c)) for j in range(5) for i in range(8)]
    df = spark.createDataFrame(rows, SCHEMA)
    for r in regrid(df, "conservative", TargetGrid(90.0)).collect():
        assert r.value == pytest.approx(c, rel=1e-5, abs=1e-3)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=-500, max_value=500), min_size=40, max_size=40))
def test_conservation_property_and_partitioning(spark, vals):
    rows = [(2023, "X", 0, -90.0 + 45 * j, 45.0 * i, float(vals[8 * j + i])) for j in range(5) for i in range(8)]
    df = spark.createDataFrame(rows, SCHEMA)
    r = conservation_check(df, TargetGrid(90.0)).first()
    assert r.target_mean == pytest.approx(r.source_mean, rel=1e-5, abs=1e-4)
    a = values(regrid(df, "conservative", TargetGrid(90.0)))
    b = values(regrid(df.repartition(7).orderBy("value"), "conservative", TargetGrid(90.0)))
    assert a == b


def test_source_axes_reject_irregular(spark):
    rows = [(2023, "X", 0, lat, 0.0, 1.0) for lat in (-90.0, 0.0, 10.0, 90.0)]
    with pytest.raises(GridError):
        source_axes(spark.createDataFrame(rows, SCHEMA))


@pytest.mark.parametrize("method", ["conservative", "bilinear", "linear", "block_mean_2x2"])
def test_cells_without_any_source_are_empty_rows(spark, method):
    rows = [(t, -90.0 + 45 * j, 45.0 * i, 1.0) for t in (1, 2) for j in range(5) for i in range(8) if t == 1 or j > 2]
    field = spark.createDataFrame(rows, "time int, latitude double, longitude double, value double")
    out = regrid(field, method, TargetGrid(90.0)).collect()
    assert sorted(r.time for r in out) == [1] * 8 + [2] * 8
    assert all(r.value is None for r in out if r.time == 2 and r.lat < 0)


@pytest.mark.parametrize("method", ["conservative", "bilinear", "linear"])
def test_regional_field_computes_covered_cells_only_and_lists_all(spark, method):
    rows = [(t, float(lat), float(lon), lat + 0.5) for t in (1, 2) for lat in range(10, 15) for lon in range(3)]
    field = spark.createDataFrame(rows, "time int, latitude double, longitude double, value double")
    grid = TargetGrid(2.0)
    computed = regrid(field, method, grid, blocks=True).collect()
    out = regrid(field, method, grid).collect()
    assert sum(r.lat_cells * r.lon_cells for r in computed) == len(out) == 2 * 90 * 180
    cells = {(grid_lat, grid_lon) for grid_lat in range(-89, 90, 2) for grid_lon in range(1, 360, 2)}
    assert {(r.lat, r.lon) for r in out if r.time == 1} == {(r.lat, r.lon) for r in out if r.time == 2} == cells
    held = {(r.lat, r.lon) for r in out if r.value is not None}
    lons = {"conservative": {359, 1, 3}, "bilinear": set(range(1, 360, 2)), "linear": {1}}[method]
    assert held == {(lat, lon) for lat in ((9, 11, 13, 15) if method == "conservative" else (11, 13)) for lon in lons}
    if method != "bilinear":
        # Cells beyond the field cost nothing: they aren't rows until the end.
        assert len(computed) <= 2 * (len(lons) + 1) * 5


def test_covered_cells_of_many_steps_are_dealt_to_several_tasks(spark):
    rows = [(t, float(lat), float(lon), 1.0) for t in range(40) for lat in range(3) for lon in range(3)]
    field = spark.createDataFrame(rows, "time int, latitude double, longitude double, value double")
    sources, grid = SourceGrids(source_axes(field)), TargetGrid(2.0)
    cells = every_covered_cell(field, sources, *weight_tables(spark, ["conservative"], sources, grid), ["time"])
    held = [r["count"] for r in cells.groupBy(F.spark_partition_id()).count().collect()]
    assert len(held) > 2 and max(held) < sum(held) / 2
