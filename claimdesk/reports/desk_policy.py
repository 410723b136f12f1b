"""Operational reports for the desks: holding periods, disposable inventory and recovery rate outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    least,
    lit,
    product,
    sqrt,
    struct,
    when,
)

from claimdesk.functions.clock import SECONDS_PER_DAY, seconds_between
from claimdesk.functions.numbers import percent, sum_if
from claimdesk.functions.recovery import delay_seconds, recovery_counts
from claimdesk.operators.frames import join_null_safe, global_aggregate
from claimdesk.plans.stations import with_resolved_station_id
from claimdesk.reports.recovery import counts_by_age
from claimdesk.scratch import checkpoint
from claimdesk.sources.landing import Landing

HOLDING_DAYS = (7, 14, 30, 60, 90)
LOW_CLAIM_PROBABILITY = 0.01

# The normal quantile of a two-sided 95 percent confidence interval.
_Z_SCORE = 1.96


def simulate_holding_periods(
    found: DataFrame, periods: Sequence[int] = HOLDING_DAYS
) -> DataFrame:
    """Simulate disposing of unclaimed objects after each holding period, per object type.

    Returns the recoveries within the period, those that would be ``forgone``, and the mean days in storage.
    Objects too recent to have been observed for the longest period are excluded.
    """
    observed_seconds = seconds_between(
        "date_and_time", global_aggregate(found, F.max("date_and_time"))
    )
    eligible_objects = found.filter(observed_seconds >= max(periods) * SECONDS_PER_DAY)
    wait_days = col("wait_days")

    def build_period_metrics(days: int) -> Column:
        return struct(
            lit(days).alias("holding_days"),
            count("*").alias("found"),
            count_if(wait_days <= days).alias("recovered_in_time"),
            count_if(wait_days > days).alias("forgone"),
            avg(least(wait_days, lit(days))).alias("mean_shelf_days"),
        )

    return (
        eligible_objects.withColumn("wait_days", delay_seconds() / SECONDS_PER_DAY)
        .groupBy("property_type")
        .agg(array(*map(build_period_metrics, periods)).alias("outcomes"))
        .select("property_type", inline("outcomes"))
    )


def forecast_inventory_claims(
    found: DataFrame, stations: DataFrame, slim_chance: float = LOW_CLAIM_PROBABILITY
) -> DataFrame:
    """Count the objects still ``held`` and forecast their claims, per known station and object type.

    An object's claim probability is the Kaplan-Meier estimate that one of its type is recovered beyond its current
    age. It counts as ``disposable`` once that is below ``slim_chance``. Objects whose code matches no known
    station are counted under the default station.
    """
    age_key = ["property_type", "age_days"]
    counts = checkpoint(
        with_resolved_station_id(
            counts_by_age(found, "station_id", "property_type"), stations
        )
    )
    life_table = counts.groupBy(*age_key).agg(
        F.sum("found").alias("found"), F.sum("recovered").alias("recovered")
    )

    age_window = Window.partitionBy("property_type").orderBy(desc("age_days"))
    life_table = life_table.withColumn(
        "stays", 1 - col("recovered") / F.sum("found").over(age_window)
    )
    survival_probability = product("stays").over(
        age_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    claim_probabilities = life_table.select(
        *age_key, coalesce(1 - survival_probability, lit(0.0)).alias("chance")
    )

    held = col("found") - col("recovered")
    claim_probability = col("chance")
    return (
        join_null_safe(counts.filter(held > 0), claim_probabilities, age_key)
        .groupBy("station_id", "property_type")
        .agg(
            F.sum(held).alias("held"),
            F.sum(held * claim_probability).alias("expected_claims"),
            sum_if(claim_probability < slim_chance, held).alias("disposable"),
        )
    )


def rate_intervals(found: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each known desk's recovery rate with its Wilson score interval, in percent.

    Ranking by raw rate favours small samples, such as three recoveries out of three. A desk is therefore ``above``
    or ``below`` only if its whole interval lies on that side of the network-wide rate, and otherwise ``unclear``.
    """
    counts = found.groupBy("station_id").agg(*recovery_counts())
    desks = checkpoint(
        stations.select("station_id", "station_name").join(counts, "station_id")
    )
    n, recovered = col("found"), col("recovered")
    centre = recovered + _Z_SCORE**2 / 2
    margin = _Z_SCORE * sqrt(recovered * (1 - recovered / n) + _Z_SCORE**2 / 4)
    rates = {
        "recovery_rate": percent(recovered, n),
        "rate_low": percent(centre - margin, n + _Z_SCORE**2),
        "rate_high": percent(centre + margin, n + _Z_SCORE**2),
        "network_rate": global_aggregate(desks, percent(F.sum(recovered), F.sum(n))),
    }
    network_rate = col("network_rate")
    standing = when(col("rate_low") > network_rate, "above").when(
        col("rate_high") < network_rate, "below"
    )
    return desks.withColumns(rates).withColumn(
        "standing", standing.otherwise("unclear")
    )


def holding_period_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare storage use with forgone recoveries per object type, for holding periods of 7 to 90 days."""
    return simulate_holding_periods(Landing(spark, data_dir)["found_objects"])


def held_object_outlook(
    spark: SparkSession, data_dir: str, slim_chance: float = LOW_CLAIM_PROBABILITY
) -> DataFrame:
    """Estimate how many objects in each desk's inventory will be claimed and how many can be disposed of."""
    landing = Landing(spark, data_dir)
    return forecast_inventory_claims(
        landing["found_objects"], landing.stations(), slim_chance
    )


def recovery_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which desks' recovery rates differ significantly from the network-wide rate."""
    landing = Landing(spark, data_dir)
    return rate_intervals(landing["found_objects"], landing.stations())
