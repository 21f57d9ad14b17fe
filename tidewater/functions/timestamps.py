"""Time expressions that do not depend on the session time zone.

Calendar days and hours are taken in UTC from epoch microseconds, so a report
gives the same buckets whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Event-time text accepted as an instant: ISO date and time with an optional
# fraction and a Z or +HH:MM / -HH:MM offset, or "yyyy-MM-dd HH:mm:ss" read as UTC.
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})\z"
UTC_WALL_CLOCK = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})\z"
_CANONICAL = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def parse_instant(text: Column) -> Column:
    """TIMESTAMP of an event-time text, or null when it has neither accepted form.

    Fractions are kept to the microsecond. Impossible dates and times give null
    instead of an error, whatever the ANSI setting.
    """
    m = F.regexp_extract
    frac = F.rpad(F.substring(m(text, ISO_INSTANT, 3), 1, 6), 6, "0")
    iso = F.concat(m(text, ISO_INSTANT, 1), F.lit("T"), m(text, ISO_INSTANT, 2), F.lit("."), frac, m(text, ISO_INSTANT, 4))
    wall = F.concat(m(text, UTC_WALL_CLOCK, 1), F.lit("T"), m(text, UTC_WALL_CLOCK, 2), F.lit(".000000Z"))
    canonical = F.when(text.rlike(ISO_INSTANT), iso).when(text.rlike(UTC_WALL_CLOCK), wall)
    return F.try_to_timestamp(canonical, F.lit(_CANONICAL))


def utc_trunc(ts: Column, unit_micros: int) -> Column:
    """``ts`` truncated to a whole number of ``unit_micros`` since the epoch (UTC minutes, hours, days)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as DOUBLE, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
