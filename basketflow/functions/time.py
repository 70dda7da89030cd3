"""Time arithmetic that does not depend on the session time zone.

All buckets are computed from epoch microseconds, so an hour or a day is a UTC
hour or day on any cluster setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Epoch-aligned start of the ``seconds``-wide bucket holding ``ts``."""
    width = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_hour(ts: Column | str) -> Column:
    return floor_time(ts, 3600)


def hour_number(ts: Column | str) -> Column:
    """Whole hours from the epoch to ``ts``."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(3600 * MICROS_PER_SECOND)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400 * MICROS_PER_SECOND))
    return F.date_from_unix_date(days.cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional seconds; null when either end is null."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(
        float(MICROS_PER_SECOND)
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional minutes (90 seconds gives 1.5)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(
        float(MICROS_PER_MINUTE)
    )


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of the UTC day, 0-23."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(3600 * MICROS_PER_SECOND))
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_midnight(day: Column | str) -> Column:
    """Timestamp of 00:00 UTC on ``day``."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("bigint") * F.lit(86_400 * MICROS_PER_SECOND))
