"""Candidate matches between declared losses and found objects, by time and object type as the feeds share no id."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, col, explode, isnotnull, lit

from claimdesk.operators.timeline import nearest_in_window
from claimdesk.sources.landing import Landing

# An object may be handed in a day before its owner declares it lost, or up to three days after.
MATCH_WINDOW_BEFORE = timedelta(hours=24)
MATCH_WINDOW_AFTER = timedelta(hours=72)


def compute_match_candidates(losses: DataFrame, found: DataFrame) -> DataFrame:
    """For each distinct loss, count found objects of the same type in the match window and return the nearest in time.

    A loss with a station matches only at that station. A loss without one (e.g. on board) matches at any station,
    so each found object is exploded to both its own ``station_id`` and a null ``station_id``.
    """
    station_keys = array_distinct(array("station_id", lit(None)))
    candidates = found.filter(isnotnull("property_nature")).select(
        "date_and_time",
        "property_nature",
        col("station_id").alias("label"),
        explode(station_keys).alias("station_id"),
    )
    valid_losses = losses.filter(isnotnull("property_nature"))
    join_keys = ["station_id", "property_nature"]
    return nearest_in_window(
        valid_losses,
        candidates,
        join_keys,
        "date_and_time",
        MATCH_WINDOW_BEFORE,
        MATCH_WINDOW_AFTER,
    ).select(
        "date_and_time",
        *join_keys,
        "candidates",
        col("nearest_at").alias("nearest_found_at"),
        col("nearest_label").alias("nearest_station_id"),
    )


def loss_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each declared loss, count the candidate found objects and return the closest in time."""
    landing = Landing(spark, data_dir)
    return compute_match_candidates(landing["loss_reports"], landing["found_objects"])
