"""Cluster stations into market segments by the type and weekday distribution of their found objects."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from claimdesk.functions.clock import local_weekday
from claimdesk.operators.frames import global_aggregate, filter_not_null
from claimdesk.scratch import checkpoint
from claimdesk.sources.landing import Landing

NUM_SEGMENTS = 4
MIN_OBJECTS = 20

_MAX_ITERATIONS = 1000
_MAX_STARTS = 20


def build_station_profiles(
    found: DataFrame, min_objects: int = MIN_OBJECTS
) -> DataFrame:
    """Build a ``profile`` of type shares followed by weekday shares for each station with at least ``min_objects``."""
    complete = filter_not_null(found, "date_and_time", "station_id", "property_type")
    counts = complete.groupBy(
        "station_id", "property_type", local_weekday("date_and_time").alias("weekday")
    ).count()
    features = array(
        concat(lit("type "), "property_type"), concat(lit("weekday "), "weekday")
    )
    feature_counts = checkpoint(
        counts.withColumn("trait", explode(features))
        .groupBy("station_id", "trait")
        .agg(F.sum("count").alias("n"))
    )
    stations = feature_counts.groupBy("station_id").agg(
        F.sum(when(col("trait").startswith("weekday"), col("n"))).alias("found"),
        map_from_entries(collect_list(struct("trait", "n"))).alias("counts"),
    )

    def feature_share(feature: Column) -> Column:
        return coalesce(try_element_at("counts", feature), lit(0)) / col("found")

    return (
        stations.filter(col("found") >= min_objects)
        .withColumn(
            "traits", global_aggregate(feature_counts, sort_array(collect_set("trait")))
        )
        .select(
            "station_id", "found", transform("traits", feature_share).alias("profile")
        )
    )


def cluster_stations(profiles: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Run k-means on the profiles to convergence and return each station's segment and distance to its centroid.

    A run that leaves a cluster empty is retried with a new seed. With fewer than ``k`` distinct profiles, each
    becomes its own segment.
    """
    profiles = checkpoint(profiles)
    k = profiles.select("profile").distinct().limit(k).count()
    if k < 2:
        return profiles.select(
            "station_id", "found", lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    points = profiles.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(
        k=k, initSteps=k, tol=0.0, maxIter=_MAX_ITERATIONS, predictionCol="segment"
    )
    for seed in range(_MAX_STARTS):
        model = k_means.setSeed(seed).fit(points)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"The segments still moved after {_MAX_ITERATIONS} iterations."
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    else:
        raise RuntimeError(f"None of {_MAX_STARTS} starts filled all {k} segments.")

    centroid = get(
        lit([centroid.tolist() for centroid in model.clusterCenters()]), "segment"
    )
    squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return model.transform(points).select(
        "station_id", "found", "segment", distance.alias("distance")
    )


def segment_stations(
    spark: SparkSession, data_dir: str, n_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster the stations with at least twenty found objects into market segments (four by default)."""
    return cluster_stations(
        build_station_profiles(Landing(spark, data_dir)["found_objects"]), n_segments
    )
