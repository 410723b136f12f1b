"""Score incoming records with the saved recovery models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimdesk.domain import OBJECT_KEY
from claimdesk.maintenance.found_updates import get_latest_updates
from claimdesk.models.features import (
    FEATURE_GROUP_KEY,
    aggregate_outcomes,
    with_station_and_object_features,
    with_day_features,
)
from claimdesk.models.recovery_outlook import (
    CHANCE_MODEL,
    WAIT_MODEL,
    fit_recovery_chance,
    fit_recovery_wait,
    with_recovery_probability,
    with_recovery_wait,
)
from claimdesk.models.store import ModelStore
from claimdesk.operators.frames import join_null_safe
from claimdesk.scratch import materialize
from claimdesk.session import run_concurrently
from claimdesk.sinks.warehouse import Warehouse
from claimdesk.sources.landing import Landing


def fit_models(
    found: DataFrame, stations: DataFrame, readings: DataFrame, warehouse: Warehouse
) -> None:
    """Fit both recovery models on the given found objects and save a new version of each."""
    training = aggregate_outcomes(
        with_day_features(found, stations, readings), stations
    )
    trainers = {CHANCE_MODEL: fit_recovery_chance, WAIT_MODEL: fit_recovery_wait}
    run_concurrently(
        warehouse.spark,
        {name: partial(fit, training, warehouse) for name, fit in trainers.items()},
    )


def with_predictions(
    groups: DataFrame, stations: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Add ``probability`` and ``predicted_hours`` from the latest models. Requires the ``FEATURE_GROUP_KEY`` columns."""
    probability_model, wait_model = (
        ModelStore(warehouse, name).load() for name in (CHANCE_MODEL, WAIT_MODEL)
    )
    features = with_station_and_object_features(groups, stations)
    scored = with_recovery_wait(
        with_recovery_probability(features, probability_model), wait_model
    )
    return scored.select(*groups.columns, "probability", "predicted_hours")


def score_records(
    records: DataFrame, stations: DataFrame, readings: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Apply ``with_predictions`` to found-object records, scoring each distinct feature group only once."""
    features = with_day_features(records, stations, readings)
    scores = materialize(
        with_predictions(
            features.select(*FEATURE_GROUP_KEY).distinct(), stations, warehouse
        )
    )
    scored = join_null_safe(features, scores, FEATURE_GROUP_KEY, "left")
    return scored.select(*records.columns, "probability", "predicted_hours")


def score_found_updates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict the recovery probability and wait for each unrecovered object in the updates, using the saved models.

    Updates are deduplicated to the latest per object. If either model is missing from the warehouse, both are
    first trained on the found-objects snapshot.
    """
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    stations = materialize(landing.stations())
    readings = landing["county_temperatures"]
    if not all(
        ModelStore(warehouse, name).latest_version()
        for name in (CHANCE_MODEL, WAIT_MODEL)
    ):
        fit_models(landing["found_objects"], stations, readings, warehouse)
    unrecovered = get_latest_updates(landing["found_updates"]).filter(
        "recovery_date IS NULL"
    )
    return score_records(
        materialize(unrecovered.select("update_id", *OBJECT_KEY)),
        stations,
        readings,
        warehouse,
    )
