"""Requests: validation on invented request rows; a backfill and its rerun."""

from __future__ import annotations

from datetime import datetime

import pytest
from gridforce.sources.store import Entry, Store

REQ = ("request_id long, submitted_at timestamp_ntz, years string, variables string, method string, "
       "overwrite boolean, dry_run boolean, lat_order string")
T0 = datetime(2024, 2, 1)


def test_an_output_without_rows_replaces_the_old_one(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    rows = spark.sql("select 2020 year, 'Tair' variable, timestamp_ntz'2020-01-01' time, 1.0D latitude, 2.0D longitude, 3.0F value")
    entry = Entry(year=2020, variable="Tair", id="x", units="K")
    store.publish("stage1", rows, [entry])
    assert store.read("stage1").count() == 1
    store.publish("stage1", rows.limit(0), [entry], overwrite=True)
    assert store.read("stage1").count() == 0


def test_a_write_that_stops_leaves_the_old_output(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    row = "select 2020 year, 'Tair' variable, timestamp_ntz'2020-01-01' time, {} latitude, 2.0D longitude, 3.0F value"
    entry = Entry(year=2020, variable="Tair", id="x", units="K")
    store.publish("stage1", spark.sql(row.format("1.0D")), [entry])
    with pytest.raises(Exception, match="stopped"):
        store.publish("stage1", spark.sql(row.format("cast(raise_error('stopped') as double)")), [entry], overwrite=True)
    # The rows of a write that ended before its manifest row was written.
    spark.sql(row.format("7.0D")).write.partitionBy("year", "variable").parquet(f"{store.path('stage1')}/version=5")
    assert [r.latitude for r in store.read("stage1").collect()] == [1.0]
    store.publish("stage1", spark.sql(row.format("4.0D")), [entry], overwrite=True)
    assert [r.latitude for r in store.read("stage1").collect()] == [4.0]
