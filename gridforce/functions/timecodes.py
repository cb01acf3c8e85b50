"""CF numeric time codes, year boundaries and closed-year step counts.

Timestamps are ``timestamp_ntz`` (no time zone) on Spark's proleptic
Gregorian calendar, matching CF's ``proleptic_gregorian``/``standard`` use for
these dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CF time units understood when decoding stored times: unit-string prefix,
# epoch, and microseconds per stored unit.
KNOWN_TIME_UNITS: tuple[tuple[str, str, float], ...] = (
    ("hours since 1900-01-01", "1900-01-01 00:00:00", 3.6e9),
    ("seconds since 1970-01-01", "1970-01-01 00:00:00", 1.0e6),
)

CANONICAL_EPOCH = "1970-01-01 00:00:00"   # canonical files: seconds since
FORCING_EPOCH = "1871-01-01 00:00:00"     # forcing files: hours since


def _ntz(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_cf_time(value: Column | str, units: Column | str) -> Column:
    """Timestamp from a stored number and its CF units string.

    Only the unit strings in ``KNOWN_TIME_UNITS`` are decoded; any other (or
    NULL) units give NULL so callers can drop or report those rows.
    """
    v = _col(value).cast("double")
    u = _col(units)
    expr = None
    for prefix, epoch, micros in KNOWN_TIME_UNITS:
        ts = F.timestamp_add("MICROSECOND", F.rint(v * F.lit(micros)).cast("bigint"), _ntz(epoch))
        cond = u.startswith(prefix)
        expr = F.when(cond, ts) if expr is None else expr.when(cond, ts)
    return expr


def encode_seconds_since_1970(time: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00, as double."""
    return F.timestamp_diff("SECOND", _ntz(CANONICAL_EPOCH), _col(time)).cast("double")


def encode_hours_since_1871(time: Column | str) -> Column:
    """Hours since 1871-01-01 00:00, as double (seconds / 3600)."""
    return F.timestamp_diff("SECOND", _ntz(FORCING_EPOCH), _col(time)).cast("double") / F.lit(3600.0)


def year_start(year: Column | str | int) -> Column:
    """``year``-01-01 00:00 as timestamp_ntz."""
    y = F.lit(year) if isinstance(year, int) else _col(year)
    return F.make_date(y, F.lit(1), F.lit(1)).cast("timestamp_ntz")


def is_leap_year(year: Column | str) -> Column:
    """Gregorian leap-year rule."""
    y = _col(year)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def steps_in_closed_year(year: Column | str) -> Column:
    """Hourly steps of a year closed by the next 1 January 00:00: 8785 or 8761."""
    return F.when(is_leap_year(year), F.lit(8785)).otherwise(F.lit(8761))
