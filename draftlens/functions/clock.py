"""UTC date and time helpers, independent of the session and system time zones."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    next_day,
    timestamp_millis,
    unix_seconds,
    when,
)

from draftlens.functions.rounding import floor_div

SECONDS_PER_DAY = 86_400

# Epoch milliseconds at the start of year 1 and the end of year 9999.
_CALENDAR_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


def to_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def run_date(run_time: datetime) -> date:
    """Return the UTC date under which a run stores its ingested data."""
    return to_utc(run_time).date()


def lookback_start(run_time: datetime, days: int) -> datetime:
    """Return the earliest match start time in a run's lookback window."""
    return to_utc(run_time) - timedelta(days=days)


def format_utc_timestamp(run_time: datetime) -> str:
    """The run time as reports show it, such as `2026-03-02T06:00:00Z`."""
    return to_utc(run_time).strftime("%Y-%m-%dT%H:%M:%SZ")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds, the unit of `unix_micros`."""
    return duration // timedelta(microseconds=1)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside years 1 to 9999."""
    return when(millis.between(*_CALENDAR_RANGE_MS), timestamp_millis(millis))


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_seconds(moment), SECONDS_PER_DAY).cast("int")
    )


def utc_week(moment: Column | str) -> Column:
    """Return the start date (Monday) of a timestamp's UTC week."""
    return date_sub(next_day(utc_day(moment), "Monday"), 7)
