"""Time-axis checks: gaps between steps, the inferred step and the gate.

These work on one row per (year, key, time) with the number of rows at that
time - never on cells - so the windows below see at most one closed year of
steps per partition key (8,785 rows), whatever the grid size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridforce.functions.timecodes import year_start

HOURLY = 3600


class IrregularTimeStep(ValueError):
    """Raised when a field's steps are not all the same length."""


def step_counts(rows: DataFrame, key: str = "short_name") -> DataFrame:
    """Rows per (year, key, time)."""
    return rows.groupBy("year", key, "time").agg(F.count(F.lit(1)).alias("rows"))


def time_gaps(counts: DataFrame, key: str = "short_name") -> DataFrame:
    """Whole seconds since the previous distinct time of the same (year, key);
    NULL for the first step."""
    w = Window.partitionBy("year", key).orderBy("time")
    return counts.select(
        "year", key, "time", "rows",
        F.timestamp_diff("SECOND", F.lag("time").over(w), F.col("time")).alias("gap_seconds"),
    )


def _step_summary(gaps: DataFrame, key: str) -> DataFrame:
    return gaps.groupBy("year", key).agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.max("time").alias("last_time"),
        F.min("gap_seconds").alias("min_gap"),
        F.max("gap_seconds").alias("max_gap"),
        F.max("rows").alias("max_rows"),
        F.mode("rows", True).alias("usual_rows"),
    )


def timesteps(gaps: DataFrame, key: str = "short_name") -> DataFrame:
    """One row per (year, key): n_steps, dt (3600 for fewer than two steps,
    otherwise the smallest gap) and whether all gaps are equal."""
    return _step_summary(gaps, key).select(
        "year", key, "n_steps",
        F.when(F.col("n_steps") < 2, F.lit(float(HOURLY)))
        .otherwise(F.col("min_gap").cast("double")).alias("dt"),
        F.coalesce(F.col("min_gap") == F.col("max_gap"), F.lit(True)).alias("regular"),
    )


def infer_timestep(gaps: DataFrame, key: str = "short_name", check: bool = True) -> DataFrame:
    """`timesteps` without ``regular``. With ``check``, raises when a key has
    several distinct gaps - an eager action over the small summary."""
    out = timesteps(gaps, key)
    if check:
        irregular = out.where("not regular").select("year", key, "n_steps")
        bad = irregular.limit(20).collect()
        if bad:
            raise IrregularTimeStep(
                f"irregular time steps for {irregular.count()} keys, among them {[tuple(r) for r in bad]}")
    return out.drop("regular")


GATE_RULES = ("too_few_steps", "no_closing_step", "irregular_step", "repeated_step")


def time_axis_gate(gaps: DataFrame, key: str = "short_name") -> DataFrame:
    """Per (year, key): the first failing rule, in order: at least two steps;
    last time is the next 1 January 00:00; every gap is an hour; no time has
    more rows than the usual count. The first time is not checked."""
    s = _step_summary(gaps, key)
    failure = (
        F.when(F.col("n_steps") < 2, F.lit("too_few_steps"))
        .when(F.col("last_time") != year_start(F.col("year") + 1), F.lit("no_closing_step"))
        .when((F.col("min_gap") != HOURLY) | (F.col("max_gap") != HOURLY), F.lit("irregular_step"))
        .when(F.col("max_rows") > F.col("usual_rows"), F.lit("repeated_step"))
    )
    return s.select(
        "year", key, failure.isNull().alias("passed"), failure.alias("first_failure"),
        "last_time", "n_steps",
    )
