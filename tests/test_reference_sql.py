"""Each job with a reference statement returns the same rows as DuckDB does
over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from gridforce.plans import jobs
from gridforce.plans.sql import reference_sql
from tests.compare import assert_same_rows

TABLES = ("raw_values", "archive_files", "area_values", "output_log", "backfill_requests")
STATEMENTS = reference_sql()


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()], cols


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference(spark, folder_name, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    expected, cols = duck_rows(folder, STATEMENTS[name])
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == cols
    got = [r.asDict() for r in df.collect()]
    assert_same_rows(got, expected, cols)
