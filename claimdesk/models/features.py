"""Categorical features of found objects for the recovery models. None depends on the recovery outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    floor,
    lit,
    log1p,
    lower,
    trim,
    when,
)

from claimdesk.domain import READING_KEY
from claimdesk.functions.clock import local_date
from claimdesk.functions.numbers import is_finite
from claimdesk.functions.recovery import delay_hours, recovery_counts
from claimdesk.plans.weather import station_counties
from claimdesk.scratch import materialize

FEATURES = (
    "station_id",
    "station_class",
    "property_type",
    "nature",
    "day_kind",
    "temperature_band",
)

# Records that share this key have identical features, so the models process each group only once.
FEATURE_GROUP_KEY = (
    "station_id",
    "property_nature",
    "property_type",
    "day_kind",
    "temperature_band",
)

_DEGREES_PER_BAND = 10
_SATURDAY = 5


def with_day_features(
    df: DataFrame, stations: DataFrame, readings: DataFrame | None = None
) -> DataFrame:
    """Add ``day_kind`` (weekday or weekend) and the county's ``temperature_band``, which is null without readings."""
    enriched = df.withColumn("reading_date", local_date("date_and_time"))
    temperature_band = lit(None)
    if readings is not None:
        enriched = enriched.join(station_counties(stations), "station_id", "left")
        enriched = enriched.join(
            readings.select(*READING_KEY, "avg_temperature"), list(READING_KEY), "left"
        )
        temperature_band = when(
            is_finite("avg_temperature"),
            floor(col("avg_temperature") / _DEGREES_PER_BAND),
        )
    weekday = F.weekday("reading_date")
    day_kind = when(weekday < _SATURDAY, "weekday").when(
        weekday >= _SATURDAY, "weekend"
    )
    return enriched.select(
        *df.columns,
        day_kind.alias("day_kind"),
        temperature_band.cast("string").alias("temperature_band")
    )


def with_station_and_object_features(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``station_class`` (category and platform count) and the object's trimmed, lowercased ``nature``."""
    station_classes = stations.select(
        "station_id",
        concat_ws("/", "station_category", "platforms").alias("station_class"),
    )
    nature = lower(trim("property_nature"))
    return df.join(station_classes, "station_id", "left").select(
        *df.columns, "station_class", nature.alias("nature")
    )


def aggregate_outcomes(
    objects: DataFrame, stations: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate the output of ``with_day_features`` into model inputs in a single pass.

    Returns one row per ``FEATURE_GROUP_KEY`` and ``group_cols``, with the ``FEATURES``, the ``found`` and
    ``recovered`` counts, the number of non-null wait times (``waits``), and the mean of log(1 + wait hours).
    """
    log_wait = log1p(delay_hours())
    outcomes = objects.groupBy(*FEATURE_GROUP_KEY, *group_cols).agg(
        *recovery_counts(),
        count(log_wait).alias("waits"),
        avg(log_wait).alias("mean_log_wait")
    )
    return materialize(with_station_and_object_features(outcomes, stations))
