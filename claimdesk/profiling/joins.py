"""Audit the fact tables' station and temperature joins for dropped rows, missing matches and fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, isnull, lit, when, year

from claimdesk.domain import READING_KEY, TEMPERATURE_COLUMNS
from claimdesk.functions.clock import local_date
from claimdesk.operators.profile import find_duplicate_keys
from claimdesk.plans.stations import filter_unknown_stations, is_real_station
from claimdesk.plans.weather import county_day_losses, station_counties
from claimdesk.sinks.warehouse import Warehouse, compact_partitions
from claimdesk.sources.landing import Landing
from claimdesk.sources.register import CODE, restored_code, station_codes

UNKNOWN_STATION_TABLE = "unknown_station_records"


def explain_unknown_codes(
    unmatched: DataFrame, register: DataFrame, editions: DataFrame
) -> DataFrame:
    """Summarize unmatched rows per ``source`` and unknown station code, with the two most common causes.

    ``likely_code`` is the known code that matches after trimming spaces and restoring leading zeros.
    ``last_edition`` is the last yearly edition that listed the code, if the station has since closed.
    """
    code_stats = unmatched.groupBy("source", "station_id").agg(
        count("*").alias("n_rows"),
        F.min("date_and_time").alias("first_seen"),
        F.max("date_and_time").alias("last_seen"),
    )
    known_codes = register.select(col(CODE).alias("likely_code")).distinct()
    last_editions = editions.groupBy(col(CODE).alias("station_id")).agg(
        F.max("edition_year").alias("last_edition")
    )
    return (
        code_stats.join(known_codes, restored_code() == col("likely_code"), "left")
        .join(last_editions, "station_id", "left")
        .select(*code_stats.columns, "likely_code", "last_edition")
    )


def unknown_station_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the records that the fact tables drop for an unknown station code, and return a summary."""
    landing = Landing(spark, data_dir)
    register = landing["station_records"]
    quarantine = Warehouse(spark, warehouse_dir).table(UNKNOWN_STATION_TABLE)
    quarantine.write(
        compact_partitions(
            filter_unknown_stations(landing.losses_and_finds(), station_codes(register))
        )
    )
    return explain_unknown_codes(
        quarantine.read(), register, landing["station_editions"]
    )


def coverage_outcomes(
    records: DataFrame, stations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Count records per ``source``, year and outcome: ``covered``, or the first reason for a missing temperature."""
    daily_counts = records.groupBy(
        "source", "station_id", local_date("date_and_time").alias("reading_date")
    ).count()
    match_flag = lit(True)
    counties = station_counties(stations).withColumn("listed", match_flag)
    counties_with_readings = readings.select(
        "county_code", match_flag.alias("measured")
    ).distinct()
    temperatures = readings.select(
        *READING_KEY, "avg_temperature", match_flag.alias("read")
    )
    outcome = (
        when(~is_real_station(), "no_station")
        .when(isnull("listed"), "unknown_station")
        .when(isnull("reading_date"), "no_time")
        .when(isnull("measured"), "no_county")
        .when(isnull("read"), "no_reading")
        .when(isnull("avg_temperature") | isnan("avg_temperature"), "no_value")
        .otherwise("covered")
    )
    return (
        daily_counts.join(counties, "station_id", "left")
        .join(counties_with_readings, "county_code", "left")
        .join(temperatures, list(READING_KEY), "left")
        .groupBy("source", year("reading_date").alias("year"), outcome.alias("outcome"))
        .agg(F.sum("count").alias("n_rows"))
    )


def temperature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the yearly temperature coverage of losses and finds, with the reasons for missing values."""
    landing = Landing(spark, data_dir)
    return coverage_outcomes(
        landing.losses_and_finds(), landing.stations(), landing["county_temperatures"]
    )


def reading_fan_out(
    readings: DataFrame, losses: DataFrame, stations: DataFrame
) -> DataFrame:
    """Find duplicate (county, day) keys in the readings and count the extra loss facts that a join would produce."""
    duplicate_keys = find_duplicate_keys(
        readings.select(*READING_KEY, *TEMPERATURE_COLUMNS), READING_KEY
    )
    return (
        duplicate_keys.withColumnRenamed("n_variants", "n_versions")
        .join(county_day_losses(losses, stations), list(READING_KEY), "left")
        .fillna({"losses": 0})
        .withColumn("surplus_fact_rows", col("losses") * (col("n_rows") - 1))
    )


def check_temperature_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fan-out in the loss facts if revisions were appended to the readings instead of upserted."""
    landing = Landing(spark, data_dir)
    readings = landing["county_temperatures"]
    all_readings = readings.unionByName(
        landing["temperature_revisions"].select(readings.columns)
    )
    return reading_fan_out(all_readings, landing["loss_reports"], landing.stations())
