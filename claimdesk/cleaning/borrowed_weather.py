"""Impute temperatures from neighbouring counties, for gaps that are too long to interpolate over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, get, isnotnull

from claimdesk.domain import READING_KEY
from claimdesk.functions.geo import is_valid_position
from claimdesk.functions.numbers import is_finite
from claimdesk.operators.frames import top_per_key
from claimdesk.operators.spatial import nearest_targets
from claimdesk.scratch import materialize
from claimdesk.sources.landing import Landing

NUM_NEIGHBOURS = 3


def compute_county_centroids(stations: DataFrame) -> DataFrame:
    """Return the mean ``position`` of each county's stations."""
    valid_stations = stations.filter(
        is_valid_position("position") & isnotnull("station_county_code")
    )
    centroid = array(avg(get("position", 0)), avg(get("position", 1)))
    return valid_stations.groupBy(col("station_county_code").alias("county_code")).agg(
        centroid.alias("position")
    )


def impute_temperatures(
    stations: DataFrame, readings: DataFrame, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Impute each county's missing daily means from the ``k`` nearest counties that have readings.

    Neighbours with a value on that day are weighted by 1 / (1 + distance in km) and counted in ``lenders``.
    """
    valid_readings = readings.filter(is_finite("avg_temperature")).select(
        *READING_KEY, "avg_temperature"
    )
    centroids = materialize(compute_county_centroids(stations))
    candidates = centroids.join(
        valid_readings, "county_code", "left_semi"
    ).withColumnRenamed("county_code", "lender")

    # Look up k + 1 neighbours because a county with readings also matches itself.
    nearest = nearest_targets(
        centroids, "county_code", candidates, "lender", k + 1
    ).filter("lender != county_code")
    neighbours = top_per_key(nearest, ["county_code"], ["distance_km", "lender"], k)
    weight = 1 / (1 + col("distance_km"))
    weighted_mean = F.sum(weight * col("avg_temperature")) / F.sum(weight)
    return (
        neighbours.join(
            valid_readings.withColumnRenamed("county_code", "lender"), "lender"
        )
        .join(valid_readings, list(READING_KEY), "left_anti")
        .groupBy("county_code", "reading_date")
        .agg(weighted_mean.alias("avg_temperature"), count("*").alias("lenders"))
    )


def borrow_county_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each county's missing daily mean temperatures from its three nearest neighbours."""
    landing = Landing(spark, data_dir)
    return impute_temperatures(landing.stations(), landing["county_temperatures"])
