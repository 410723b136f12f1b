"""Four-week forecast of daily loss declarations per station."""

from datetime import date, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from claimdesk.functions.clock import local_date
from claimdesk.functions.numbers import floor_divide, sum_if, sum_or_zero
from claimdesk.models.evaluation import Backtest
from claimdesk.operators.frames import filter_not_null
from claimdesk.scratch import checkpoint
from claimdesk.sources.landing import Landing

FORECAST_FROM = date(2020, 11, 1)
HORIZON_DAYS = 28

_WEEKDAYS = range(7)
_WEEKS_PER_YEAR = 52
_HORIZON_WEEKS = HORIZON_DAYS // 7

# Lookback for estimating a station's level, long enough to tolerate two outlier weeks.
_RECENT_WEEKS = 5

# Allowed relative deviation of a week from its station's level on top of random noise, e.g. for holidays.
_LEVEL_TOLERANCE = 0.3

# Prior weight in losses: above this count, a station's own weekday pattern outweighs the network's.
_PATTERN_PRIOR = 300

# Prior weight in weekly losses that shrinks the seasonal factor from earlier years towards no change.
_SEASON_PRIOR = 125


def count_daily_losses(losses: DataFrame) -> DataFrame:
    """Count ``losses`` per station and local ``day``. Days with no losses are omitted."""
    valid_losses = filter_not_null(losses, "date_and_time", "station_id")
    return valid_losses.groupBy(
        "station_id", local_date("date_and_time").alias("day")
    ).agg(count("*").alias("losses"))


def predict_daily_losses(daily_counts: DataFrame, start: date) -> DataFrame:
    """Predict 28 days from ``start`` for every station seen before it, using only earlier days.

    The forecast is the product of the station's current weekly level, the network's seasonal factor for the same
    weeks in earlier years, and the weekday share. That share is estimated from the station's non-outlier weeks in
    the last year, and is shrunk towards the network's share when those weeks have few losses.
    """
    week = floor_divide(datediff(lit(start), "day") - 1, 7).alias("week")
    weekday_counts = array(
        *(sum_if(F.weekday("day") == weekday, "losses") for weekday in _WEEKDAYS)
    )
    history = daily_counts.filter(col("day") < start).groupBy("station_id", week)
    weekly_counts = checkpoint(
        history.agg(F.sum("losses").alias("losses"), weekday_counts.alias("days"))
    )

    is_recent_inlier = (col("week") < _WEEKS_PER_YEAR) & _is_within_tolerance(
        col("losses"), col("level"), _LEVEL_TOLERANCE
    )
    weekday_pattern = array(
        *(sum_if(is_recent_inlier, col("days")[weekday]) for weekday in _WEEKDAYS)
    )
    stations = weekly_counts.join(
        _estimate_weekly_levels(weekly_counts), "station_id"
    ).groupBy("station_id", "level")
    stations = checkpoint(
        stations.agg(
            weekday_pattern.alias("days"),
            sum_if(is_recent_inlier, "losses").alias("losses"),
        )
    )
    network_counts = stations.agg(
        *(sum_or_zero(col("days")[weekday]) for weekday in _WEEKDAYS)
    ).first()
    network_shares = [
        losses / sum(network_counts) if sum(network_counts) else 1 / 7
        for losses in network_counts
    ]

    grid = stations.withColumn(
        "day", explode(sequence(lit(start), lit(start + timedelta(HORIZON_DAYS - 1))))
    )
    station_losses, network_share = (
        get(values, F.weekday("day")) for values in ("days", lit(network_shares))
    )
    weekday_share = (station_losses + _PATTERN_PRIOR * network_share) / (
        col("losses") + _PATTERN_PRIOR
    )
    predicted = col("level") * _seasonal_change(weekly_counts) * weekday_share
    return grid.select("station_id", "day", predicted.alias("predicted_losses"))


def backtest_forecast(losses: DataFrame, start: date = FORECAST_FROM) -> Backtest:
    """Evaluate the forecast from ``start`` against actual counts. The baseline repeats the week before ``start``."""
    daily_counts = checkpoint(count_daily_losses(losses))
    actuals = daily_counts.filter(
        datediff("day", lit(start)).between(-7, HORIZON_DAYS - 1)
    )
    baseline_day = date_add(lit(start), datediff("day", lit(start)) % 7 - 7)
    evaluation = checkpoint(
        predict_daily_losses(daily_counts, start)
        .withColumn("repeated_day", baseline_day)
        .join(
            actuals.toDF("station_id", "day", "actual_losses"),
            ["station_id", "day"],
            "left",
        )
        .join(
            actuals.toDF("station_id", "repeated_day", "baseline"),
            ["station_id", "repeated_day"],
            "left",
        )
        .fillna({"actual_losses": 0, "baseline": 0})
    )
    actual_losses = col("actual_losses")
    errors = evaluation.agg(
        *(
            F.sum((actual_losses - col(name)) ** 2)
            for name in ("predicted_losses", "baseline")
        )
    ).first()
    predictions = evaluation.select(
        "station_id", "day", actual_losses, "predicted_losses"
    )
    return Backtest("station forecast", "the total squared error", predictions, *errors)


def forecast_station_losses(
    spark: SparkSession, data_dir: str, start: date = FORECAST_FROM
) -> DataFrame:
    """Return each station's predicted and actual daily loss counts for the four weeks from ``start``."""
    return backtest_forecast(Landing(spark, data_dir)["loss_reports"], start).reported()


def _is_within_tolerance(
    losses: Column, level: Column, relative_tolerance: float = 0.0
) -> Column:
    """Check whether weekly losses are within three standard deviations of ``level``, plus a relative tolerance."""
    return F.abs(losses - level) <= 3 * sqrt(level + 1) + relative_tolerance * level


def _estimate_weekly_levels(weekly_counts: DataFrame) -> DataFrame:
    """Estimate each station's weekly ``level`` as the mean of the recent weeks that are close to their median.

    This excludes short spikes. If both the last week's total and its median day deviate from the recent median,
    it is treated as a level shift (the station has closed or grown), and that week sets the level.
    """
    recent_counts = array(
        *(sum_if(col("week") == week, "losses") for week in range(_RECENT_WEEKS))
    )
    scaled_daily_median = 7 * sum_if(col("week") == 0, sort_array("days")[3])
    stations = weekly_counts.groupBy("station_id").agg(
        recent_counts.alias("recent"), scaled_daily_median.alias("typical_days")
    )
    median_level = sort_array("recent")[_RECENT_WEEKS // 2]
    latest_level = sort_array(array(median_level, col("recent")[0], "typical_days"))[1]
    with_centre = stations.withColumn(
        "centre",
        when(
            _is_within_tolerance(latest_level, median_level, _LEVEL_TOLERANCE),
            median_level,
        ).otherwise(latest_level),
    )
    inliers = F.filter(
        "recent", lambda losses: _is_within_tolerance(losses, col("centre"))
    )
    mean = try_divide(
        aggregate(inliers, lit(0.0), lambda acc, losses: acc + losses), size(inliers)
    )
    return with_centre.select("station_id", coalesce(mean, "centre").alias("level"))


def _seasonal_change(weekly_counts: DataFrame) -> float:
    """Return the ratio of network median weekly losses in vs. before the forecast period (median over prior years)."""
    losses_by_week = dict(weekly_counts.groupBy("week").sum("losses").collect())
    year_offsets = range(
        _WEEKS_PER_YEAR,
        max(losses_by_week, default=0) - _RECENT_WEEKS + 2,
        _WEEKS_PER_YEAR,
    )

    def estimate_level(first_week: int, num_weeks: int) -> float:
        return median(
            losses_by_week.get(week, 0)
            for week in range(first_week, first_week + num_weeks)
        ) + _SEASON_PRIOR / len(year_offsets)

    ratios = [
        estimate_level(offset - _HORIZON_WEEKS, _HORIZON_WEEKS)
        / estimate_level(offset, _RECENT_WEEKS)
        for offset in year_offsets
    ]
    return median(ratios or [1.0])
