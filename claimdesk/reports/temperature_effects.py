"""Reports on the relationship between temperature and declared losses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    stddev_pop,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from claimdesk.domain import READING_KEY
from claimdesk.functions.numbers import is_finite, sum_if
from claimdesk.plans.weather import county_day_losses, repair_readings
from claimdesk.sources.landing import Landing

BAND_DEGREES = 5
PLAUSIBLE_DEGREES = (-100, 100)

HOT_DEGREES = 30
SPELL_MIN_DAYS = 3
SPELL_BASELINE_DAYS = 28

MAX_INTERPOLATION_GAP_DAYS = 7


def temperature_bands(
    losses: DataFrame, stations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Count losses per five-degree band and object type, with a rate per county-day to make rare bands comparable."""
    degrees = floor("avg_temperature")
    banded = readings.filter(col("avg_temperature").between(*PLAUSIBLE_DEGREES)).select(
        *READING_KEY,
        (degrees - pmod(degrees, BAND_DEGREES)).cast("int").alias("band_start")
    )
    exposure = banded.groupBy("band_start").agg(count("*").alias("county_days"))
    counts = (
        county_day_losses(losses, stations, "property_type")
        .join(banded, list(READING_KEY))
        .groupBy("band_start", "property_type")
        .agg(F.sum("losses").alias("losses"))
    )
    return counts.join(exposure, "band_start").withColumns(
        {
            "losses_per_county_day": col("losses") / col("county_days"),
            "share_of_band": col("losses")
            / F.sum("losses").over(Window.partitionBy("band_start")),
        }
    )


def county_correlations(
    losses: DataFrame, stations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute the correlation and least-squares slope of daily losses against mean temperature, per county."""
    daily = (
        readings.filter(is_finite("avg_temperature"))
        .join(county_day_losses(losses, stations), list(READING_KEY), "left")
        .fillna({"losses": 0})
    )
    temperature_varies = F.min("avg_temperature") < F.max("avg_temperature")
    losses_vary = F.min("losses") < F.max("losses")
    covariance = covar_pop("avg_temperature", "losses")
    correlation = try_divide(
        covariance, stddev_pop("avg_temperature") * stddev_pop("losses")
    )
    slope = when(
        losses_vary, try_divide(covariance, var_pop("avg_temperature"))
    ).otherwise(0.0)
    return daily.groupBy("county_code").agg(
        count("*").alias("n_days"),
        F.sum("losses").alias("losses"),
        when(temperature_varies & losses_vary, correlation).alias("correlation"),
        when(temperature_varies, slope).alias("losses_per_degree"),
    )


def heat_spells(readings: DataFrame, hot_degrees: float = HOT_DEGREES) -> DataFrame:
    """Find each county's maximal runs of at least three consecutive days that reach ``hot_degrees``."""
    hot_days = repair_readings(readings).filter(
        is_finite("max_temperature") & (col("max_temperature") >= hot_degrees)
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the run.
    run_id = unix_date("reading_date") - row_number().over(
        Window.partitionBy("county_code").orderBy("reading_date")
    )
    spells = (
        hot_days.withColumn("run", run_id)
        .groupBy("county_code", "run")
        .agg(
            F.min("reading_date").alias("first_day"),
            F.max("reading_date").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            F.max("max_temperature").alias("peak_temperature"),
        )
    )
    return spells.filter(col("n_days") >= SPELL_MIN_DAYS).drop("run")


def spell_losses(
    losses: DataFrame, stations: DataFrame, spells: DataFrame
) -> DataFrame:
    """Return the losses during each heat spell and in the preceding 28 days, with the ratio of their daily means."""
    # Explode each spell into dates to turn the range join into an equi-join on county and date.
    date_range = sequence(date_sub("first_day", SPELL_BASELINE_DAYS), "last_day")
    in_spell = col("reading_date") >= col("first_day")
    spell_totals = (
        spells.withColumn("reading_date", explode(date_range))
        .join(county_day_losses(losses, stations), list(READING_KEY), "left")
        .groupBy(*spells.columns)
        .agg(
            sum_if(in_spell, "losses").alias("losses"),
            sum_if(~in_spell, "losses").alias("losses_before"),
        )
    )
    ratio = try_divide(
        col("losses") / col("n_days"), col("losses_before") / SPELL_BASELINE_DAYS
    )
    return spell_totals.withColumn("daily_ratio", ratio)


def interpolate_temperatures(
    readings: DataFrame, longest_gap: int = MAX_INTERPOLATION_GAP_DAYS
) -> DataFrame:
    """Return each county's daily mean temperatures, linearly interpolating gaps of up to ``longest_gap`` days."""
    valid_readings = readings.filter(is_finite("avg_temperature")).select(
        "county_code",
        "reading_date",
        col("avg_temperature").cast("double").alias("degrees"),
    )
    county_window = Window.partitionBy("county_code").orderBy("reading_date")
    intervals = valid_readings.withColumns(
        {
            "days": datediff(lead("reading_date").over(county_window), "reading_date"),
            "rise": lead("degrees").over(county_window) - col("degrees"),
        }
    )
    gap_days = col("days") - 1
    offset = col("step")
    offsets = sequence(
        lit(0), when(gap_days.between(1, longest_gap), gap_days).otherwise(0)
    )
    temperature_delta = when(offset > 0, col("rise") * offset / col("days")).otherwise(
        0.0
    )
    return intervals.withColumn("step", explode(offsets)).select(
        "county_code",
        date_add("reading_date", offset).alias("reading_date"),
        (col("degrees") + temperature_delta).alias("avg_temperature"),
        (offset > 0).alias("estimated"),
    )


def losses_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count losses per temperature band and object type."""
    return temperature_bands(*_read_inputs(Landing(spark, data_dir)))


def temperature_loss_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily losses with mean temperature per county."""
    return county_correlations(*_read_inputs(Landing(spark, data_dir)))


def heat_spell_losses(
    spark: SparkSession, data_dir: str, hot_degrees: float = HOT_DEGREES
) -> DataFrame:
    """Compare losses during each county's heat spells with the preceding four weeks."""
    losses, stations, readings = _read_inputs(Landing(spark, data_dir))
    return spell_losses(losses, stations, heat_spells(readings, hot_degrees))


def fill_temperature_gaps(
    spark: SparkSession, data_dir: str, longest_gap: int = MAX_INTERPOLATION_GAP_DAYS
) -> DataFrame:
    """Interpolate gaps of up to ``longest_gap`` days in each county's daily mean temperature."""
    return interpolate_temperatures(
        Landing(spark, data_dir)["county_temperatures"], longest_gap
    )


def _read_inputs(landing: Landing) -> tuple[DataFrame, DataFrame, DataFrame]:
    return landing["loss_reports"], landing.stations(), landing["county_temperatures"]
