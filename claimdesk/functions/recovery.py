"""Column expressions for found-object records with ``date_and_time`` and ``recovery_date`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import count, isnotnull

from claimdesk.functions.clock import SECONDS_PER_HOUR, seconds_between
from claimdesk.functions.numbers import clip_lower


def corrected_recovery_time() -> Column:
    """Return the recovery time, clipped so that it is never earlier than the time the object was recorded."""
    return clip_lower("recovery_date", "date_and_time")


def has_delay() -> Column:
    """Return whether both timestamps are non-null, so the recovery delay can be computed."""
    return isnotnull("date_and_time") & isnotnull("recovery_date")


def delay_seconds() -> Column:
    """Return the recovery delay in whole seconds: 0 if the timestamps are reversed, null if either is missing."""
    return seconds_between("date_and_time", corrected_recovery_time())


def delay_hours() -> Column:
    """Return the recovery delay in fractional hours."""
    return delay_seconds() / SECONDS_PER_HOUR


def recovery_counts() -> list[Column]:
    """Return the count aggregates ``found`` (all records) and ``recovered`` (those with a recovery time)."""
    return [count("*").alias("found"), count("recovery_date").alias("recovered")]
