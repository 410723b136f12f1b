"""Reports on recovery rates and recovery delays for found objects."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    isnotnull,
    percentile_approx,
    posexplode,
    product,
    try_divide,
)

from claimdesk.functions.clock import (
    MICROS_PER_DAY,
    SECONDS_PER_HOUR,
    local_date,
    local_month,
    local_year,
    micros_between,
)
from claimdesk.functions.numbers import floor_divide, percent
from claimdesk.functions.recovery import (
    delay_hours,
    delay_seconds,
    has_delay,
    recovery_counts,
    corrected_recovery_time,
)
from claimdesk.operators.frames import global_aggregate, rollup_levels
from claimdesk.operators.quantiles import exact_percentiles
from claimdesk.scratch import checkpoint
from claimdesk.sources.landing import Landing
from claimdesk.sources.register import or_no_station

PERCENTILES = (50, 90, 99)
COHORT_HORIZONS = {"within_1_day": 1, "within_7_days": 7, "within_30_days": 30}

# The rank error of an approximate quantile is at most 1 / accuracy of the group size.
_QUANTILE_ACCURACY = 2000


def property_recovery(found: DataFrame) -> DataFrame:
    """Compute recovery rate and mean delay per nature, per type and overall by rolling up per-nature totals."""
    hierarchy = ("property_type", "property_nature")
    nature_totals = found.groupBy(*hierarchy).agg(
        *recovery_counts(),
        count(delay_hours()).alias("delays"),
        F.sum(delay_hours()).alias("hours"),
    )
    return rollup_levels(
        nature_totals,
        hierarchy,
        ("all", "type", "nature"),
        F.sum("found").alias("found"),
        F.sum("recovered").alias("recovered"),
        percent(F.sum("recovered"), F.sum("found")).alias("recovery_rate"),
        try_divide(F.sum("hours"), F.sum("delays")).alias("mean_delay_hours"),
    )


def station_delay_percentiles(found: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum recovery delay per station, in hours."""
    delays = found.filter(has_delay()).select(
        or_no_station().alias("station_id"), delay_seconds().alias("seconds")
    )
    stats = exact_percentiles(
        delays,
        ["station_id"],
        "seconds",
        [*PERCENTILES, 100],
        bucket_width=SECONDS_PER_HOUR,
    )
    aliases = {f"p{pct}": f"p{pct}_hours" for pct in PERCENTILES} | {
        "p100": "max_hours"
    }
    hour_cols = [
        (col(column) / SECONDS_PER_HOUR).alias(name) for column, name in aliases.items()
    ]
    return stats.select("station_id", col("n").alias("recovered"), *hour_cols)


def estimated_delay_quantiles(found: DataFrame) -> DataFrame:
    """Approximate the p50, p90 and p99 recovery delay per object type and year, using sketches in a single pass."""
    quantiles = percentile_approx(
        delay_hours(), [pct / 100 for pct in PERCENTILES], _QUANTILE_ACCURACY
    )
    stats = (
        found.filter(has_delay())
        .groupBy("property_type", local_year("date_and_time").alias("year"))
        .agg(count("*").alias("recovered"), quantiles.alias("quantiles"))
    )
    hour_cols = {
        f"p{pct}_hours": get("quantiles", index)
        for index, pct in enumerate(PERCENTILES)
    }
    return stats.withColumns(hour_cols).drop("quantiles")


def monthly_cohorts(found: DataFrame) -> DataFrame:
    """Compute the share of objects recovered within 1, 7 and 30 days, per month and object type.

    A cohort is ``complete`` once the data extends at least 30 days past its latest find.
    """
    delay_micros = micros_between("date_and_time", "recovery_date")
    share_cols = [
        (count_if(delay_micros <= days * MICROS_PER_DAY) / count("*")).alias(name)
        for name, days in COHORT_HORIZONS.items()
    ]
    cohorts = checkpoint(
        found.filter(isnotnull("date_and_time"))
        .groupBy(local_month("date_and_time").alias("month_start"), "property_type")
        .agg(
            count("*").alias("found"),
            *share_cols,
            F.max("date_and_time").alias("latest"),
        )
    )
    follow_up = micros_between("latest", global_aggregate(cohorts, F.max("latest")))
    return cohorts.withColumn(
        "complete", follow_up >= max(COHORT_HORIZONS.values()) * MICROS_PER_DAY
    ).drop("latest")


def counts_by_age(found: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count ``found`` and ``recovered`` objects per group and ``age_days``.

    Age is the number of whole days until recovery or, if unrecovered, until the latest timestamp in the data.
    """
    max_timestamp = global_aggregate(
        found, F.max(greatest("date_and_time", "recovery_date"))
    )
    dated = found.filter(isnotnull("date_and_time"))
    observed = dated.withColumn(
        "until", coalesce(corrected_recovery_time(), max_timestamp)
    )
    age = floor_divide(micros_between("date_and_time", "until"), MICROS_PER_DAY).cast(
        "int"
    )
    return observed.groupBy(*group_cols, age.alias("age_days")).agg(*recovery_counts())


def survival_curves(found: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of objects still unclaimed after each day, per object type.

    Unrecovered objects are right-censored at the end of the data, so recent finds don't
    bias the curve upward.
    """
    counts = counts_by_age(found, "property_type")
    window = Window.partitionBy("property_type")
    events = counts.withColumn(
        "at_risk", F.sum("found").over(window.orderBy(desc("age_days")))
    ).filter("recovered > 0")
    survival = product(1 - col("recovered") / col("at_risk")).over(
        window.orderBy("age_days")
    )
    return events.select(
        "property_type",
        "age_days",
        "at_risk",
        "recovered",
        survival.alias("share_waiting"),
    )


def daily_backlog(found: DataFrame) -> DataFrame:
    """Compute inflow, outflow and end-of-day stock per station, for each day with any activity."""
    events = found.filter(isnotnull("date_and_time")).select(
        or_no_station().alias("station_id"),
        posexplode(array("date_and_time", corrected_recovery_time())).alias(
            "leaving", "instant"
        ),
    )
    daily = (
        events.filter(isnotnull("instant"))
        .groupBy("station_id", local_date("instant").alias("day"))
        .agg(
            count_if(col("leaving") == 0).alias("came_in"),
            count_if(col("leaving") == 1).alias("went_out"),
        )
    )
    cumulative_window = Window.partitionBy("station_id").orderBy("day")
    return daily.withColumn(
        "in_stock", F.sum(col("came_in") - col("went_out")).over(cumulative_window)
    )


def recovery_by_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recovery rate and mean recovery delay per object nature, per type and overall."""
    return property_recovery(Landing(spark, data_dir)["found_objects"])


def recovery_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact recovery delay percentiles per station."""
    return station_delay_percentiles(Landing(spark, data_dir)["found_objects"])


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail recovery delays per object type and year."""
    return estimated_delay_quantiles(Landing(spark, data_dir)["found_objects"])


def recovery_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly cohorts of found objects by time to recovery."""
    return monthly_cohorts(Landing(spark, data_dir)["found_objects"])


def recovery_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an object is still unclaimed after each day, per object type."""
    return survival_curves(Landing(spark, data_dir)["found_objects"])


def unclaimed_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily backlog of unclaimed objects."""
    return daily_backlog(Landing(spark, data_dir)["found_objects"])
