"""Physical plans of the hot paths keep the shape they were built for."""

from __future__ import annotations

from gridforce import session
from gridforce.operators.align import integrity_report
from gridforce.operators.boundary import close_year_boundary
from gridforce.operators.grid import TargetGrid, source_axes
from gridforce.operators.regrid import regrid
from gridforce.operators.timeaxis import step_counts
from gridforce.session import read_table
from gridforce.sources import raw


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_collapsing_repeats_is_a_hash_aggregate(spark, small):
    values, files = read_table(spark, small, "raw_values"), read_table(spark, small, "archive_files")
    plan = physical_plan(raw.decoded_values(values, files))
    top = plan.splitlines()[:4]
    # The repeat collapse sits at the top of the plan: a hash aggregate with
    # no buffered values, not a sort-based one over every row.
    assert any("HashAggregate(keys=[" in line and "functions=[]" in line for line in top), "\n".join(top)
    assert not any("SortAggregate" in line for line in top)


def test_regrid_broadcasts_weights_and_shuffles_once(spark):
    rows = [(2023, "X", t, -90.0 + 45 * j, 45.0 * i, float(j + i))
            for t in range(2) for j in range(5) for i in range(8)]
    field = spark.createDataFrame(
        rows, "year int, variable string, time int, latitude double, longitude double, value float")
    out = regrid(field, "conservative", TargetGrid(90.0), source_axes(field))
    plan = physical_plan(out)
    assert plan.count("BroadcastHashJoin") >= 2
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(year" in line]
    # One carries the partial sums of the cells, the other only the distinct keys of the field.
    assert sorted("lat#" in line for line in exchanges) == [False, True], plan


def test_counting_rows_of_a_step_needs_the_exchange_of_the_collapse_only(spark, small):
    rows = close_year_boundary(raw.decoded_values(read_table(spark, small, "raw_values"), read_table(spark, small, "archive_files")))
    exchanges = lambda df: [line for line in physical_plan(df).splitlines() if "Exchange hashpartitioning(" in line and "time#" in line]
    assert len(exchanges(step_counts(rows))) == 1
    assert len(exchanges(integrity_report(rows, rows.limit(0)))) <= 2


def test_number_of_tasks_grows_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    assert session.tasks_for(spark.range(1005)) == 101
    assert session.tasks_for(spark.range(1)) == spark.sparkContext.defaultParallelism
