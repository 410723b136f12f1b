"""Nearest-desk lookup and spatial clustering of stations into search areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from claimdesk.functions.geo import is_valid_position
from claimdesk.functions.numbers import percent, sum_or_zero
from claimdesk.functions.recovery import recovery_counts
from claimdesk.operators.frames import join_null_safe
from claimdesk.operators.spatial import nearest_targets, with_cluster
from claimdesk.scratch import materialize
from claimdesk.sources.landing import Landing

NEAREST_DESKS = 3
NEIGHBOUR_RADIUS_KM = 5.0


def get_nearest_desks(
    stations: DataFrame, found: DataFrame, k: int = NEAREST_DESKS
) -> DataFrame:
    """For each geolocated station, return the ``k`` nearest stations with found objects, which may include itself."""
    geolocated_stations = _located(stations)
    desks = materialize(
        found.groupBy("station_id")
        .agg(*recovery_counts())
        .join(geolocated_stations, "station_id")
    )
    desks = desks.withColumnRenamed("station_id", "active_station_id")
    nearest = nearest_targets(
        geolocated_stations, "station_id", desks, "active_station_id", k
    )
    return nearest.join(desks, "active_station_id").select(
        "station_id",
        "rank",
        "active_station_id",
        "distance_km",
        "found",
        percent("recovered", "found").alias("recovery_rate"),
    )


def assign_search_areas(
    stations: DataFrame, losses: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Assign each station to an area, identified by its lowest station ID, with the area's station and loss counts.

    A station without a valid position forms its own area.
    """
    clusters = with_cluster(_located(stations), radius_km).select(
        "station_id", "cluster"
    )
    area_key = ["cluster", "lone_station"]
    unclustered_station_id = when(isnull("cluster"), col("station_id"))
    members = materialize(
        stations.join(clusters, "station_id", "left")
        .join(losses.groupBy("station_id").count(), "station_id", "left")
        .select(
            "station_id",
            "cluster",
            unclustered_station_id.alias("lone_station"),
            "count",
        )
    )
    areas = members.groupBy(*area_key).agg(
        F.min("station_id").alias("area_id"),
        count("*").alias("area_stations"),
        sum_or_zero("count").alias("area_losses"),
    )
    return join_null_safe(members, areas, area_key).select(
        "station_id", "area_id", "area_stations", "area_losses"
    )


def nearest_active_stations(
    spark: SparkSession, data_dir: str, top: int = NEAREST_DESKS
) -> DataFrame:
    """For each station, return the ``top`` nearest stations that receive found objects, with their recovery rates."""
    landing = Landing(spark, data_dir)
    return get_nearest_desks(landing.stations(), landing["found_objects"], top)


def station_catchment_clusters(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Cluster stations within ``radius_km`` of one another into search areas and count losses per area."""
    landing = Landing(spark, data_dir)
    return assign_search_areas(landing.stations(), landing["loss_reports"], radius_km)


def _located(stations: DataFrame) -> DataFrame:
    return stations.filter(is_valid_position("position")).select(
        "station_id", "position"
    )
