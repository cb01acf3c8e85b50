"""Scalar formulas: derived quantities, unit rules, time codes, coordinates."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridforce.functions import (clip_unit_interval, decode_cf_time, depth_to_mass_flux, encode_hours_since_1871,
                                 encode_seconds_since_1970, energy_to_flux, floor_at_zero,
                                 rainfall_from_precip_snow, specific_humidity, steps_in_closed_year,
                                 wind_speed, wrap_longitude)
from gridforce.sources.raw import unpack


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_wind_speed_three_four_five(spark):
    assert one(spark, wind_speed("u", "v").cast("float"), "u float, v float", [(3.0, 4.0)]) == [5.0]


def test_wind_speed_null_and_symmetry(spark):
    got = one(spark, wind_speed("u", "v"), "u float, v float", [(None, 4.0), (-3.0, 4.0), (4.0, -3.0)])
    assert got == [None, 5.0, 5.0]


def test_rainfall_floor_and_missing_input(spark):
    got = one(spark, rainfall_from_precip_snow("tp", "sf").cast("float"), "tp float, sf float",
              [(1.0, 0.2), (0.5, 1.0), (None, 0.1), (0.3, None)])
    assert got[0] == pytest.approx(0.8, rel=1e-6)
    assert got[1:] == [0.0, 0.0, 0.0]


@pytest.mark.parametrize("t,p,q", [(290.0, 101325.0, 0.01185395), (273.15, 100000.0, 0.00380764),
                                   (293.15, 100000.0, 0.01465788)])
def test_specific_humidity_values(spark, t, p, q):
    got = one(spark, specific_humidity("t", "p"), "t double, p double", [(t, p)])[0]
    assert got == pytest.approx(q, rel=1e-5)
    assert 0 <= got <= 0.1


def test_specific_humidity_undefined_cases(spark):
    got = one(spark, specific_humidity("t", "p"), "t double, p double",
              [(300.0, 1000.0), (None, 100000.0), (290.0, None)])
    assert got == [None, None, None]


def test_clip_keeps_null(spark):
    got = one(spark, clip_unit_interval("v").cast("float"), "v float", [(-0.1,), (0.5,), (1.2,), (None,)])
    assert got == [0.0, 0.5, 1.0, None]
    twice = one(spark, clip_unit_interval(clip_unit_interval("v")).cast("float"), "v float", [(1.2,), (-3.0,)])
    assert twice == [1.0, 0.0]


def test_floor_at_zero(spark):
    assert one(spark, floor_at_zero("v"), "v double", [(-1e-6,), (0.2,), (None,)]) == [0.0, 0.2, None]


def test_rates(spark):
    assert one(spark, energy_to_flux("v", 3600.0), "v double", [(3600000.0,)]) == [1000.0]
    got = one(spark, depth_to_mass_flux("v", 3600.0).cast("float"), "v double", [(0.0036,)])
    assert got[0] == pytest.approx(0.001, rel=1e-6)
    assert one(spark, energy_to_flux("v", "dt"), "v double, dt double", [(None, 3600.0)]) == [None]


def test_closed_year_steps(spark):
    assert one(spark, steps_in_closed_year("y"), "y int", [(1900,), (2000,), (2001,), (2024,)]) == \
        [8761, 8785, 8761, 8785]


def test_time_codes(spark):
    df = spark.range(1).select(F.lit("2000-01-01 00:00:00").cast("timestamp_ntz").alias("t"))
    r = df.select(encode_seconds_since_1970("t"), encode_hours_since_1871("t")).first()
    assert (r[0], r[1]) == (946684800.0, 1130784.0)


def test_decode_cf_time_known_and_unknown_units(spark):
    rows = [(1086960.0, "hours since 1900-01-01 00:00:00.0"), (1704067200.0, "seconds since 1970-01-01"),
            (5.0, "days since 2000-01-01"), (1.0, None)]
    got = one(spark, decode_cf_time("v", "u"), "v double, u string", rows)
    assert got == [datetime(2024, 1, 1), datetime(2024, 1, 1), None, None]


def test_unpack_with_fill(spark):
    df = spark.createDataFrame([(100, -32767, 0.5, 200.0), (-32767, -32767, 0.5, 200.0), (None, -32767, 0.5, 200.0)],
                               "packed smallint, fill smallint, scale double, offset double")
    assert [r[0] for r in df.select(unpack("packed", "fill", "scale", "offset")).collect()] == [250.0, None, None]


def test_wrap_longitude(spark):
    got = one(spark, wrap_longitude("x"), "x double", [(-180.0,), (-0.25,), (0.0,), (360.0,), (-360.0,)])
    assert got == [180.0, 359.75, 0.0, 0.0, 0.0]
    assert all(str(v) != "-0.0" for v in got)
