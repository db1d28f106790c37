"""Date, lookback and local time helpers, independent of the system clock and session time zone."""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

# Sentinel dates for open-ended ranges in effective-dated history tables.
OPEN_START = date(1753, 1, 1)
OPEN_END = date(9999, 12, 31)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def day_literal(day: date) -> str:
    """Format `day` as a SQL date literal."""
    return f"DATE '{day.isoformat()}'"


def timestamp_literal(timestamp: datetime) -> str:
    """Format `timestamp` as a SQL literal. It must be timezone-aware."""
    if timestamp.utcoffset() is None:
        raise ValueError(f"{timestamp} has no time zone")
    return f"TIMESTAMP '{timestamp.isoformat()}'"


def is_effective_on(day: str) -> str:
    """Check whether a row is effective on `day`. Bounds are inclusive; null bounds never match."""
    return f"(start_date <= {day} AND end_date >= {day})"


def lookback_start(end_date: str, months: int) -> str:
    """Return the first day of the lookback window of `months` months ending on `end_date`.

    The window is not aligned to calendar months: three months ending on 30 June start on 31 March.
    """
    return f"date_add(add_months({end_date}, -{months}), 1)"


def in_lookback_window(day: str, end_date: str, months: int) -> str:
    """Check whether `day` is in the lookback window of `months` months ending on `end_date`."""
    return f"({day} >= {lookback_start(end_date, months)} AND {day} <= {end_date})"


def local_time(timestamp: str, time_zone: str = "UTC") -> str:
    """Convert `timestamp` to wall-clock time in `time_zone`."""
    utc = f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"convert_timezone('UTC', '{ZoneInfo(time_zone).key}', {utc})"


def local_date(timestamp: str, time_zone: str = "UTC") -> str:
    """Return the date of `timestamp` in `time_zone`."""
    local_ts = (
        timestamp
        if time_zone == "UTC"
        else f"from_utc_timestamp({timestamp}, '{ZoneInfo(time_zone).key}')"
    )
    return (
        f"date_from_unix_date(INT(floor(unix_seconds({local_ts}) / {SECONDS_PER_DAY})))"
    )


def micros_between(start: str, end: str) -> str:
    """Return the signed number of microseconds from `start` to `end`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return the signed, fractional number of seconds from `start` to `end`."""
    return f"({micros_between(start, end)} / {MICROS_PER_SECOND})"


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to whole microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def end_of_month(day: date) -> date:
    """Return the last day of the month containing `day`."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def month_ends_of(year: int) -> list[date]:
    """Return the twelve month-end dates of `year`."""
    return [end_of_month(date(year, month, 1)) for month in range(1, 13)]
