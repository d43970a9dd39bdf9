"""Event-time helpers that never depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.config import utc

WIRE_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
SECONDS_PER_DAY = 86400


def ts_lit(value: datetime | date) -> Column:
    """A TIMESTAMP literal for an instant (naive values are read as UTC)."""
    return F.lit(utc(value))


def unix_day(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(unix_day(ts))


def utc_monday(ts: Column) -> Column:
    """Monday (UTC) starting the ISO week of an instant.  1970-01-01 was a
    Thursday, hence the shift by three days."""
    d = unix_day(ts)
    return F.date_from_unix_date(d - F.pmod(d + 3, F.lit(7)))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def parse_event_time(text: Column) -> Column:
    """Parse wire time ``yyyy-MM-ddTHH:mm:ssZ`` (whole UTC seconds).

    Fractions, numeric offsets, epoch numbers and impossible dates give null.
    The ``X`` pattern letter reads the ``Z`` as UTC whatever the session zone.
    """
    return F.when(text.rlike(WIRE_TIME_RE),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def format_event_time(ts: Column) -> Column:
    """Inverse of :func:`parse_event_time`."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``."""
    return (F.unix_seconds(later) - F.unix_seconds(earlier)).cast("bigint")
