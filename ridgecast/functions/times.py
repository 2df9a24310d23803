"""Helpers for run times and valid times. All are UTC ``timestamp_ntz``, independent of the session time zone."""

from datetime import date, timedelta

from ridgecast.schema import STEP_HOURS

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_utc(timestamp: str) -> str:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return f"({EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({timestamp}))"


def add_hours(timestamp: str, hours: str | int) -> str:
    """Add a whole number of hours to ``timestamp``."""
    return f"({timestamp} + make_dt_interval(0, int({hours})))"


def run_time(run_date: str = "run_date", run_hour: str = "run_hour") -> str:
    """Build the run timestamp from a partition's date and hour."""
    return add_hours(f"CAST({run_date} AS timestamp_ntz)", run_hour)


def valid_time(init_time: str = "init_time", step: str = "step") -> str:
    """Return the valid time of a forecast step."""
    return add_hours(init_time, f"{step} * {STEP_HOURS}")


def seconds_between(start: str, end: str) -> str:
    """Return the fractional seconds from ``start`` to ``end`` as a double."""
    return f"double(CAST({end} - {start} AS decimal(18, 6)))"


def hours_between(start: str, end: str) -> str:
    """Return the number of whole hours from ``start`` to ``end``."""
    return f"(bigint({end} - {start}) div 3600)"


def lookback_days(as_of: date, days: int) -> list[date]:
    """Return the ``days`` + 1 dates up to and including ``as_of``."""
    return [as_of - timedelta(days=days_ago) for days_ago in range(days, -1, -1)]


def in_lookback(timestamp: str, as_of: date, days: int) -> str:
    """Check whether ``timestamp`` falls on one of the ``days`` + 1 dates up to and including ``as_of``."""
    start = as_of - timedelta(days=days)
    end = as_of + timedelta(days=1)
    return f"({timestamp} >= TIMESTAMP_NTZ '{start}' AND {timestamp} < TIMESTAMP_NTZ '{end}')"
