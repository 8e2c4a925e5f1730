"""Time helpers on TIMESTAMP_NTZ columns.

All stored times are naive wall-clock times.  ``date_trunc`` turns an NTZ value
into a session-zoned timestamp, so floors are taken with microsecond arithmetic
on NTZ values, which keeps every result independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a naive timestamp, from its
    calendar fields (``timestampdiff`` would cast through the session zone)."""
    t = _col(c)
    seconds = F.date_part(F.lit("SECOND"), t)  # decimal seconds with the fraction
    return (
        F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400_000_000)
        + F.hour(t).cast("long") * F.lit(3_600_000_000)
        + F.minute(t).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def epoch_hours(c: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 of a naive timestamp."""
    t = _col(c)
    return F.unix_date(F.to_date(t)).cast("long") * 24 + F.hour(t)


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in microseconds of wall-clock time."""
    return epoch_micros(later) - epoch_micros(earlier)


def from_epoch_micros(c: Column | str) -> Column:
    """Inverse of ``epoch_micros``."""
    return F.timestamp_add("MICROSECOND", _col(c), _epoch())


HOUR_MICROS = 3_600_000_000
MINUTE_MICROS = 60_000_000


def _floor(c: Column | str, unit_micros: int) -> Column:
    m = epoch_micros(c)
    return from_epoch_micros(m - F.pmod(m, F.lit(unit_micros)))


def floor_hour(c: Column | str) -> Column:
    """Start of the clock hour, still TIMESTAMP_NTZ."""
    return F.timestamp_add("HOUR", epoch_hours(c), _epoch())


def floor_minute(c: Column | str) -> Column:
    """Start of the minute, still TIMESTAMP_NTZ."""
    return _floor(c, MINUTE_MICROS)


def add_hours(c: Column | str, hours: Column | int) -> Column:
    h = F.lit(hours) if isinstance(hours, int) else hours
    return F.timestamp_add("HOUR", h, _col(c))


def day_of(c: Column | str) -> Column:
    """Calendar date of a naive timestamp."""
    return F.to_date(_col(c))


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in minutes, as a fraction."""
    return micros_between(later, earlier) / 60_000_000.0


# A full date and time with a space or a T between.
_FULL_TS = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"


def parse_full_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (space or T) to TIMESTAMP_NTZ; blank, date-only
    or impossible values give null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_FULL_TS), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))
