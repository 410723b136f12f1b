"""Build the stations dimension and match records against it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from claimdesk.domain import MISSING_NUMBER, UNKNOWN_STATION
from claimdesk.operators.dimensions import with_default_member
from claimdesk.operators.quality import Check, minimum
from claimdesk.plans.tables import STATIONS
from claimdesk.sinks.warehouse import Warehouse
from claimdesk.sources.landing import Landing
from claimdesk.sources.register import (
    CODE,
    PLATFORMS,
    STATION_ATTRIBUTES,
    or_no_station,
    restored_code,
    station_columns,
)


def build_stations_dimension(records: DataFrame) -> DataFrame:
    """Return one row per nested or typed record, plus the default station. Duplicate codes are kept for validation."""
    columns = station_columns() if "fields" in records.columns else STATION_ATTRIBUTES
    return with_default_member(
        records.select(*columns), UNKNOWN_STATION, MISSING_NUMBER
    )


def select_station_check_columns(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns that the station checks need, with raw platform counts and no default row."""
    platforms = col(PLATFORMS).alias("station_number_of_platforms")
    return records.select(
        *extra_columns, or_no_station(CODE).alias("station_id"), platforms
    )


def station_checks() -> list[Check]:
    """Return checks that every non-default station has a platform, the table is non-empty and codes are unique."""
    platforms = when(is_real_station(), col("station_number_of_platforms"))
    return [minimum(platforms, above=0), *STATIONS.checks()]


def is_real_station() -> Column:
    """Return whether ``station_id`` is neither missing nor the default station."""
    return or_no_station() != UNKNOWN_STATION


def filter_known_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the rows that a fact table keeps: those with a known station, or with none (set to the default)."""
    codes = with_default_member(
        stations.select("station_id"), UNKNOWN_STATION, MISSING_NUMBER
    )
    return (
        df.withColumn("station_id", or_no_station())
        .join(codes, "station_id", "left_semi")
        .select(df.columns)
    )


def filter_unknown_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the rows that a fact table drops: those with a station code that is not in ``stations``."""
    return (
        df.filter(is_real_station())
        .join(stations, "station_id", "left_anti")
        .select(df.columns)
    )


def with_resolved_station_id(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Resolve ``station_id`` by exact match, then by normalized code, falling back to the default station."""
    exact, normalized = (
        stations.select(col("station_id").alias(name))
        for name in ("_exact", "_restored")
    )
    joined = df.join(exact, col("station_id") == col("_exact"), "left")
    joined = joined.join(normalized, restored_code() == col("_restored"), "left")
    return joined.withColumn(
        "station_id", or_no_station(coalesce("_exact", "_restored"))
    ).select(df.columns)


def build_stations_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build, validate and publish the ``stations`` table, and return it.

    Raises ``QualityError`` and leaves any existing table unchanged if a check fails.
    """
    table = STATIONS.within(Warehouse(spark, warehouse_dir))
    table.write(
        build_stations_dimension(Landing(spark, data_dir)["station_records"]),
        checks=station_checks(),
    )
    return table.read()
