"""Date parts and elapsed time for timestamps.

Spark's built-in ``hour``, ``year`` and ``to_date`` use the session time zone. These functions take the
time zone as an argument instead, so a job gives the same result in any session and on any machine.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    make_dt_interval,
    pmod,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    year,
)

from claimdesk.domain import NETWORK_TIMEZONE

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def local_date(timestamp: Column | str, timezone: str = NETWORK_TIMEZONE) -> Column:
    """Return the local calendar date."""
    return date_from_unix_date(
        floor(_local_seconds(timestamp, timezone) / SECONDS_PER_DAY).cast("int")
    )


def local_hour(timestamp: Column | str, timezone: str = NETWORK_TIMEZONE) -> Column:
    """Return the local hour of the day, from 0 to 23."""
    return (
        pmod(_local_seconds(timestamp, timezone), SECONDS_PER_DAY) / SECONDS_PER_HOUR
    ).cast("int")


def local_month(timestamp: Column | str, timezone: str = NETWORK_TIMEZONE) -> Column:
    """Return the local date truncated to the first day of the month."""
    return trunc(local_date(timestamp, timezone), "month")


def local_year(timestamp: Column | str, timezone: str = NETWORK_TIMEZONE) -> Column:
    """Return the local calendar year."""
    return year(local_date(timestamp, timezone))


def local_weekday(timestamp: Column | str, timezone: str = NETWORK_TIMEZONE) -> Column:
    """Return the local day of the week, from 0 for Monday to 6 for Sunday."""
    return weekday(local_date(timestamp, timezone))


def local_clock(timestamp: Column | str, timezone: str = NETWORK_TIMEZONE) -> Column:
    """Return the local date and time as a ``timestamp_ntz``, truncated to the second."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + make_dt_interval(
        secs=_local_seconds(timestamp, timezone)
    )


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, SECONDS_PER_HOUR))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark's timestamps."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed time in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, truncating each timestamp to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours. Noon to noon across the start of DST is 23 hours."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def _local_seconds(timestamp: Column | str, timezone: str) -> Column:
    return unix_seconds(from_utc_timestamp(timestamp, timezone))
