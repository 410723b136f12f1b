"""Mix-adjusted recovery rates: each station's effect, controlling for the object types it receives."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide

from claimdesk.functions.recovery import recovery_counts
from claimdesk.operators.frames import filter_not_null
from claimdesk.scratch import materialize
from claimdesk.sources.landing import Landing

log = logging.getLogger(__name__)

# The fit has converged when every type's expected recoveries are within either tolerance of the observed count.
RELATIVE_TOLERANCE = 0.0009
ABSOLUTE_TOLERANCE = 0.045
MAX_ITERATIONS = 2000


def fit_station_effects(found: DataFrame) -> DataFrame:
    """Fit ``recovered = found * station_factor * type_rate`` to the counts per station and object type.

    Uses iterative proportional fitting. Each iteration updates the station factors to match the recovery
    totals per station, then the type rates to match the totals per type. The factors are normalised to a mean
    of 1 over all objects. The input is scanned once; the iterations run on the aggregated counts.
    """
    group_key = ["station_id", "property_type"]
    counts = materialize(
        filter_not_null(found, *group_key).groupBy(*group_key).agg(*recovery_counts())
    )
    rates = counts.groupBy("property_type").agg(
        (F.sum("recovered") / F.sum("found")).alias("type_rate")
    )
    rates = rates.withColumn("settled_rate", col("type_rate"))

    # Convergence is slow when stations share few types. Momentum on the log rates accelerates it, and is
    # restarted whenever it has moved the rates against the direction of the next update.
    steps_since_restart = 0
    for iteration in range(1, MAX_ITERATIONS + 1):
        type_stats = materialize(_run_iteration(counts, rates))
        residual, scale, slope = type_stats.agg(
            F.max(_scaled_residual()),
            _mean_factor(),
            F.sum(_gradient_along_last_step()),
        ).first()
        if (residual or 0) <= 1:
            log.info("station effects fitted in %d sweep(s)", iteration)
            scale = scale or 1.0
            fitted = _with_station_factor(
                counts, type_stats.select("property_type", "type_rate")
            )
            return fitted.select(
                *counts.columns,
                (col("station_factor") / scale).alias("station_factor"),
                (col("type_rate") * scale).alias("type_rate"),
            )
        steps_since_restart = steps_since_restart + 1 if (slope or 0) > 0 else 1
        rates = _next_rates(
            type_stats, momentum=(steps_since_restart - 1) / (steps_since_restart + 2)
        )
    raise RuntimeError(
        f"The station effects did not settle within {MAX_ITERATIONS} sweeps."
    )


def mix_adjusted_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's effect on recovery, controlling for the mix of objects it receives."""
    return fit_station_effects(Landing(spark, data_dir)["found_objects"])


def _with_station_factor(counts: DataFrame, rates: DataFrame) -> DataFrame:
    by_station = Window.partitionBy("station_id")
    expected = F.sum(col("found") * col("type_rate")).over(by_station)
    factor = coalesce(
        try_divide(F.sum("recovered").over(by_station), expected), lit(1.0)
    )
    return counts.join(rates, "property_type").withColumn("station_factor", factor)


def _run_iteration(counts: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each type's input rates and the ``fitting_rate`` implied by the updated station factors."""
    type_stats = (
        _with_station_factor(counts, rates)
        .groupBy(*rates.columns)
        .agg(
            F.sum("found").alias("found"),
            F.sum("recovered").alias("recovered"),
            F.sum(col("found") * col("station_factor")).alias("exposure"),
        )
    )
    return type_stats.withColumn(
        "fitting_rate", coalesce(try_divide("recovered", "exposure"), lit(0.0))
    )


def _next_rates(type_stats: DataFrame, momentum: float) -> DataFrame:
    step = coalesce(try_divide("fitting_rate", "settled_rate"), lit(1.0))
    extrapolated = col("fitting_rate") * F.pow(step, momentum)
    return type_stats.select(
        "property_type",
        extrapolated.alias("type_rate"),
        col("fitting_rate").alias("settled_rate"),
    )


def _scaled_residual() -> Column:
    tolerance = greatest(col("recovered") * RELATIVE_TOLERANCE, lit(ABSOLUTE_TOLERANCE))
    return F.abs(col("exposure") * col("type_rate") - col("recovered")) / tolerance


def _mean_factor() -> Column:
    return F.sum("exposure") / F.sum("found")


def _gradient_along_last_step() -> Column:
    gradient, step = (
        F.log(try_divide("fitting_rate", column))
        for column in ("type_rate", "settled_rate")
    )
    return col("recovered") * gradient * step
