"""Clean daily county temperature readings and enrich records with them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, max_by, struct, when

from claimdesk.domain import UNKNOWN_STATION, READING_KEY, TEMPERATURE_COLUMNS
from claimdesk.functions.clock import local_date
from claimdesk.operators.frames import literal_frame, union_all
from claimdesk.operators.quality import (
    Check,
    enforce,
    is_reversed,
    ordered_range,
    repair_range,
)
from claimdesk.plans.stations import is_real_station
from claimdesk.sources.landing import Landing
from claimdesk.sources.register import or_no_station

TEMPERATURE_TABLE = "temperature"
_RANGE_COLUMNS = ("min_temperature", "max_temperature")

# Ordering columns for the revisions of a county and day; the highest values identify the latest revision.
REVISION_ORDER = ("published_on", "revision_id")


def temperature_checks() -> list[Check]:
    """Return the check that no daily minimum exceeds its maximum."""
    return [ordered_range(*_RANGE_COLUMNS)]


def repair_readings(readings: DataFrame) -> DataFrame:
    """Clamp each maximum temperature so that it is not below the corresponding minimum."""
    return repair_range(readings, *_RANGE_COLUMNS)


def apply_reading_revisions(readings: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert revisions into original or already revised readings, returning one repaired row per county and day.

    The latest revision overwrites every value, even with null. Rows keep its version, so revisions can be replayed
    or arrive out of order. ``change`` is relative to the original readings: kept, replaced or inserted.
    """
    if "change" not in readings.columns:
        readings = readings.withColumn("change", lit("kept"))
    value_columns = ("county_name", *TEMPERATURE_COLUMNS, "revision_id", "published_on")
    latest = (
        union_all([readings, revisions])
        .groupBy(*READING_KEY)
        .agg(
            max_by(struct(*value_columns), struct(*REVISION_ORDER)).alias("winner"),
            bool_or(col("change") != "inserted").alias("was_read"),
        )
    )
    change = (
        when(isnull("winner.revision_id"), "kept")
        .when(col("was_read"), "replaced")
        .otherwise("inserted")
    )
    return repair_readings(
        latest.select(*READING_KEY, "winner.*", change.alias("change"))
    )


def station_counties(stations: DataFrame) -> DataFrame:
    """Return each station's county, aliased to ``county_code`` to match the readings' join key."""
    return stations.select(
        "station_id", col("station_county_code").alias("county_code")
    )


def county_day_losses(
    losses: DataFrame, stations: DataFrame, *group_by: str
) -> DataFrame:
    """Count ``losses`` at known stations per county, day and ``group_by``, pre-aggregating before the join."""
    daily_counts = losses.groupBy(
        "station_id", local_date("date_and_time").alias("reading_date"), *group_by
    ).count()
    counts_with_county = daily_counts.join(station_counties(stations), "station_id")
    return counts_with_county.groupBy(*READING_KEY, *group_by).agg(
        F.sum("count").alias("losses")
    )


def with_weather(df: DataFrame, stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the repaired temperatures for each row's county and local date, or nulls if there is no reading.

    Rows without a station are assigned the default station, which has no county. Rows with an unknown code are
    dropped. ``stations`` must have one row per code and ``readings`` one per county and day.

    Neither join is hinted: Spark broadcasts a side only if it is small enough, and otherwise splits the
    default station's skewed shuffle partition at runtime.
    """
    counties = station_counties(stations.filter(is_real_station()))
    counties = counties.unionByName(
        literal_frame(stations.sparkSession, [(UNKNOWN_STATION, None)], counties.schema)
    )
    return (
        df.withColumns(
            {"station_id": or_no_station(), "reading_date": local_date("date_and_time")}
        )
        .join(counties, "station_id")
        .join(
            repair_readings(readings).select(*READING_KEY, *TEMPERATURE_COLUMNS),
            list(READING_KEY),
            "left",
        )
        .select(*df.columns, *TEMPERATURE_COLUMNS)
    )


def repair_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with reversed ranges repaired and flagged, and log the number of repairs."""
    readings = Landing(spark, data_dir)["county_temperatures"]
    enforce(readings, TEMPERATURE_TABLE, temperature_checks())
    return repair_readings(
        readings.withColumn("repaired", is_reversed(*_RANGE_COLUMNS))
    )
