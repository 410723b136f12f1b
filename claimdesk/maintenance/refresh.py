"""Scheduled refresh that applies all published source updates to the star schema."""

from pyspark.sql import DataFrame, SparkSession

from claimdesk.domain import READING_KEY
from claimdesk.maintenance.found_updates import merge_updates
from claimdesk.maintenance.station_editions import (
    ALL_STATIONS_TABLE,
    write_all_editions,
)
from claimdesk.operators.quality import unique_key
from claimdesk.plans.current import CurrentSources
from claimdesk.plans.star import (
    Sources,
    LoadTolerance,
    facts_with_dimensions,
    load_star,
)
from claimdesk.plans.stations import is_real_station
from claimdesk.plans.weather import TEMPERATURE_TABLE, apply_reading_revisions
from claimdesk.session import run_concurrently
from claimdesk.sinks.warehouse import Warehouse
from claimdesk.sources.landing import Landing


def rebuild_sources(landing: Landing, warehouse: Warehouse) -> Sources:
    """Rebuild the merged objects, revised readings and ``all_stations``, and return them as star schema sources.

    The results depend only on the landing tables, not on existing warehouse state.
    """
    readings_table = warehouse.table(TEMPERATURE_TABLE)
    revised = apply_reading_revisions(
        landing["county_temperatures"], landing["temperature_revisions"]
    )
    steps = {
        "objects": lambda: merge_updates(
            warehouse, landing["found_updates"], landing["found_objects"], afresh=True
        ),
        "readings": lambda: readings_table.write(
            revised, checks=[unique_key(*READING_KEY)]
        ),
        "stations": lambda: write_all_editions(
            warehouse.table(ALL_STATIONS_TABLE), landing["station_editions"]
        ),
    }
    objects = run_concurrently(warehouse.spark, steps)["objects"]
    stations = CurrentSources(landing, warehouse).stations().filter(is_real_station())
    return Sources(landing["loss_reports"], objects, readings_table.read(), stations)


def refresh_star_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema with updated objects, revised temperatures and closed stations, and return all facts.

    Facts for a closed station are retained regardless of the platform count in its last edition.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = rebuild_sources(Landing(spark, data_dir), warehouse)
    load_star(
        sources, warehouse, tolerate=LoadTolerance(no_platforms=True)
    ).raise_on_failure()
    return facts_with_dimensions(warehouse)
