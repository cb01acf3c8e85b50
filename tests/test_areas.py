"""Forcing output of regional fields, against a plain loop over an invented area across longitude 0."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import radians, sin

import pytest
from pyspark.sql import functions as F

from gridforce.operators.areas import every_cell
from gridforce.plans.areas import build_area_forcing

LATS, LONS = (10.0, 10.25, 10.5), (-0.25, 0.0, 0.25)
END = datetime(2024, 1, 1)
TIMES = [END - timedelta(hours=k) for k in (3, 2, 1, 0)]
NAMES = ("t2m", "d2m", "sp", "u10", "v10", "ssrd", "strd", "tp", "sf", "tcc")


def value(name, time, lat, lon):
    """Made-up numbers: only their differences matter."""
    return NAMES.index(name) * 10.0 + time.hour + 4 * lat + lon


def rows():
    out = [(7, n, t, y, x, value(n, t, y, x)) for n in NAMES for t in TIMES for y in LATS for x in LONS]
    out = [r for r in out if not (r[1] == "sf" and r[2] == TIMES[1]) and not (r[1] == "v10" and r[2] == END)]
    out.remove((7, "t2m", TIMES[0], 10.25, 0.0, value("t2m", TIMES[0], 10.25, 0.0)))
    return out + out[:5] + [(8, "t2m", END, 1.0, 1.0, None)]


def overlap(lat, lon, cell_lat, cell_lon):
    """Area that a node of 0.25 degrees shares with a cell of 0.5 degrees."""
    low, high = max(lat - 0.125, cell_lat - 0.25), min(lat + 0.125, cell_lat + 0.25)
    away = (lon - cell_lon + 180) % 360 - 180
    width = min(away + 0.125, 0.25) - max(away - 0.125, -0.25)
    return (sin(radians(high)) - sin(radians(low))) * width if high > low and width > 0 else 0.0


def test_area_forcing_matches_a_loop(spark):
    values = spark.createDataFrame(rows(), "area_id long, short_name string, time timestamp_ntz, latitude double, longitude double, value float")
    forcing, refused = build_area_forcing(values)
    got = {(r.variable, r.time, r.lat, r.lon): r.value for r in forcing.collect()}
    assert {(r.area_id, r.variable): r.reason for r in refused.where("area_id = 7 and year = 2023").collect()} == {
        (7, "Rainf"): "sf: irregular_step", (7, "Snowf"): "sf: irregular_step", (7, "Wind"): "v10: no_closing_step"}
    assert {k[0] for k in got} == {"Tair", "Qair", "PSurf", "SWdown", "LWdown", "Precip", "CCover"}
    cells = [(y, x) for y in (9.75, 10.25, 10.75) for x in (359.75, 0.25)]
    assert {k[2:] for k in got} == set(cells) and len(got) == 7 * 4 * 6
    for time in TIMES:
        for y, x in cells:
            w = {(a, b): overlap(a, b, y, x) for a in LATS for b in LONS if overlap(a, b, y, x) > 1e-12}
            mean = lambda n: sum(v * value(n, time, *k) for k, v in w.items()) / sum(w.values())
            assert got["SWdown", time, y, x] == pytest.approx(mean("ssrd") / 3600, rel=1e-5)
            if time == TIMES[0] and (10.25, 0.0) in w:
                assert got["Tair", time, y, x] is None
            else:
                assert got["Tair", time, y, x] == pytest.approx(mean("t2m"), rel=1e-5)


def test_cells_of_many_times_are_dealt_to_several_tasks(spark):
    field = spark.range(40).selectExpr("7L as area_id", "2023 as year", "'Tair' as variable", "id as time")
    cells = spark.range(9).selectExpr("7L as area_id", "id + 0.5 as lat", "0.5 as lon")
    held = [r["count"] for r in every_cell(field, cells, 5).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 360 and len(held) > 2 and max(held) < 180
