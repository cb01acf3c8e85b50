"""Closing each year with the first instant of the next.

A year's canonical field runs from 1 January 00:00 to the next 1 January
00:00 inclusive, so the instant that opens year Y+1 also closes year Y. In one
scan over many years, each such row is emitted under both years; every later
operator groups by ``year`` rather than ``year(time)``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridforce.functions.timecodes import year_start


def file_years_for(years: Iterable[int]) -> list[int]:
    """File years a set of output years reads: each year and the next."""
    ys = set(years)
    return sorted(ys | {y + 1 for y in ys})


def close_year_boundary(decoded: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Assign decoded rows to output years.

    A row belongs to its file year when its time falls inside that year; the
    row at exactly 1 January 00:00 of its file year is also the closing step of
    the year before. Rows outside their file's year (such as a file starting an
    hour early) are dropped. Columns other than the file's own are kept.
    """
    own = F.year("time") == F.col("file_year")
    closing = F.col("time") == year_start("file_year")
    years_of_row = F.when(closing, F.array(F.col("file_year") - 1, F.col("file_year"))) \
        .otherwise(F.array(F.col("file_year")))
    kept = [c for c in decoded.columns if c not in ("file_id", "file_year")]
    out = decoded.where(own).select(F.explode(years_of_row).alias("year"), *kept)
    if years is not None:
        out = out.where(F.col("year").isin(sorted(set(years))))
    return out


def boundary_split(rows: DataFrame) -> DataFrame:
    """Per (year, short_name): own rows, closing rows, first and last time."""
    closing = F.col("time") == year_start(F.col("year") + 1)
    return rows.groupBy("year", "short_name").agg(
        F.count(F.when(~closing, 1)).alias("own_rows"),
        F.count(F.when(closing, 1)).alias("closing_rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
