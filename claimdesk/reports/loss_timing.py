"""Time series reports on declared losses.

Every report first aggregates losses per calendar unit. Windows and pivots then run on those counts,
so group size is bounded by the calendar, regardless of how many losses a type or station has.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    product,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
)

from claimdesk.functions.clock import local_date, local_hour, local_month, local_weekday
from claimdesk.functions.numbers import percent
from claimdesk.operators.frames import global_aggregate
from claimdesk.plans.stations import is_real_station
from claimdesk.scratch import checkpoint
from claimdesk.sources.landing import Landing
from claimdesk.sources.register import or_no_station

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
_HOURS_PER_DAY = 24

SPIKE_BASELINE_DAYS = 28
SPIKE_MIN_LOSSES = 5
SPIKE_FACTOR = 3


def weekly_grid(losses: DataFrame) -> DataFrame:
    """Return 24 hourly rows per object type, with a count per weekday and the hour's share of the type's total."""
    hour_of_week = local_weekday("date_and_time") * _HOURS_PER_DAY + local_hour(
        "date_and_time"
    )
    counts = (
        _filter_dated(losses)
        .groupBy("property_type", hour_of_week.alias("slot"))
        .count()
    )
    counts_by_type = counts.groupBy("property_type").agg(
        _counts_by("slot"), F.sum("count").alias("total")
    )
    hours = counts_by_type.withColumn(
        "hour", explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1)))
    )
    weekday_cols = [
        _count_at(col("hour") + day * _HOURS_PER_DAY).alias(name)
        for day, name in enumerate(WEEKDAYS)
    ]
    grid = hours.select("property_type", "hour", *weekday_cols, "total")
    return grid.withColumn("share", sum(map(col, WEEKDAYS)) / col("total")).drop(
        "total"
    )


def monthly_trend(losses: DataFrame) -> DataFrame:
    """Return zero-filled monthly losses per object type, with year-over-year change and a rolling 12-month total."""
    counts = (
        _filter_dated(losses)
        .groupBy("property_type", local_month("date_and_time").alias("month"))
        .count()
    )
    counts = checkpoint(counts)
    month_range = global_aggregate(
        counts, sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH"))
    )
    monthly_losses = (
        counts.groupBy("property_type")
        .agg(_counts_by("month"))
        .withColumn("span", month_range)
        .withColumn("month_start", explode("span"))
        .select(
            "property_type",
            "month_start",
            _count_at(col("month_start")).alias("losses"),
        )
    )
    type_window = Window.partitionBy("property_type").orderBy("month_start")
    prior_year_losses = lag("losses", 12).over(type_window)
    return monthly_losses.withColumns(
        {
            "losses_year_before": prior_year_losses,
            "change_percent": percent(
                col("losses") - prior_year_losses, prior_year_losses
            ),
            "losses_12_months": F.sum("losses").over(type_window.rowsBetween(-11, 0)),
        }
    )


def detect_spike_days(
    losses: DataFrame, min_losses: int = SPIKE_MIN_LOSSES, factor: int = SPIKE_FACTOR
) -> DataFrame:
    """Return station-days with at least ``min_losses`` losses and over ``factor`` times the trailing 28-day mean.

    The first 28 days of the data have no full baseline and are excluded.
    """
    daily = _filter_dated(losses).groupBy(
        or_no_station().alias("station_id"), local_date("date_and_time").alias("day")
    )
    daily = checkpoint(daily.agg(count("*").alias("losses")))
    window = (
        Window.partitionBy("station_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-SPIKE_BASELINE_DAYS, -1)
    )
    scaled_losses = col("losses") * SPIKE_BASELINE_DAYS
    baseline = col("previous_28_days")
    return (
        daily.withColumn(
            "previous_28_days", coalesce(F.sum("losses").over(window), lit(0))
        )
        .filter((col("losses") >= min_losses) & (scaled_losses > baseline * factor))
        .filter(
            datediff("day", global_aggregate(daily, F.min("day")))
            >= SPIKE_BASELINE_DAYS
        )
        .withColumn("times_usual", try_divide(scaled_losses, baseline))
    )


def nowcast(losses: DataFrame) -> DataFrame:
    """Return the losses ``reported`` so far and the expected final total, per day and channel (on board or station).

    Recent days are undercounted because of late-arriving rows. The chain-ladder method corrects for this: for each
    reporting lag, the days at least that old give the fraction of rows known at that lag that had arrived earlier.
    A day's ``share_reported`` is the product of those fractions over all lags greater than its age.
    """
    counts = _filter_dated(losses).groupBy(
        (~is_real_station()).alias("on_board"),
        local_date("date_and_time").alias("day"),
        "export_date",
    )
    counts = checkpoint(counts.count())
    # Stack each count into two rows keyed by ``days``: one at its reporting lag and one at its day's current age.
    stacked = counts.withColumn(
        "today", global_aggregate(counts, F.max("export_date"))
    ).selectExpr(
        "on_board",
        "today",
        "stack(2, datediff(export_date, day), count, 0L, datediff(today, day), 0L, count) AS (days, arrived, reported)",
    )
    lag_totals = stacked.groupBy("on_board", "today", "days").agg(
        *(F.sum(c).alias(c) for c in ("arrived", "reported"))
    )

    channel_window = Window.partitionBy("on_board")
    reported = col("reported")
    cumulative_arrivals = (
        F.sum(col("arrived") - reported).over(channel_window.orderBy("days")) + reported
    )
    longer_lags_window = channel_window.orderBy(desc("days")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        lag_totals.withColumn("came_sooner", 1 - col("arrived") / cumulative_arrivals)
        .withColumn(
            "share_reported",
            coalesce(product("came_sooner").over(longer_lags_window), lit(1.0)),
        )
        .filter(reported > 0)
        .select(
            date_sub("today", col("days")).alias("day"),
            "on_board",
            reported,
            "share_reported",
        )
        .withColumn("expected_losses", try_divide(reported, "share_reported"))
    )


def losses_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count declared losses per object type, weekday and hour."""
    return weekly_grid(Landing(spark, data_dir)["loss_reports"])


def monthly_loss_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each object type's monthly losses year over year."""
    return monthly_trend(Landing(spark, data_dir)["loss_reports"])


def loss_spike_days(
    spark: SparkSession,
    data_dir: str,
    min_losses: int = SPIKE_MIN_LOSSES,
    factor: int = SPIKE_FACTOR,
) -> DataFrame:
    """Detect days on which a station's declared losses spike above its trailing baseline."""
    return detect_spike_days(
        Landing(spark, data_dir)["loss_reports"], min_losses, factor
    )


def nowcast_daily_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's final loss count, adjusting for late-arriving rows in future exports."""
    return nowcast(Landing(spark, data_dir)["loss_reports"])


def _filter_dated(losses: DataFrame) -> DataFrame:
    return losses.filter(isnotnull("date_and_time"))


def _counts_by(key_col: str) -> Column:
    """Collect an object type's counts into a map, with at most one entry per hour of the week or per month."""
    return map_from_entries(collect_list(struct(key_col, "count"))).alias("counts")


def _count_at(key: Column) -> Column:
    return coalesce(try_element_at("counts", key), lit(0))
