"""Daily aggregate table for the morning dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull

from claimdesk.domain import UNKNOWN_STATION
from claimdesk.functions.clock import local_date
from claimdesk.functions.recovery import corrected_recovery_time
from claimdesk.operators.frames import union_all
from claimdesk.operators.quality import enforce, non_empty, unique_key
from claimdesk.plans.current import CurrentSources
from claimdesk.plans.stations import is_real_station
from claimdesk.sinks.versions import VersionStore
from claimdesk.sinks.warehouse import Warehouse
from claimdesk.sources.landing import Landing
from claimdesk.sources.register import or_no_station

DASHBOARD_TABLE = "daily_dashboard"
_EVENTS = ("losses", "found", "recovered")


def aggregate_daily_activity(
    losses: DataFrame, found: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count losses, finds and recoveries per day and known station, using each event's own date."""
    station_id = or_no_station().alias("station_id")
    event_dfs = [
        losses.select(station_id, col("date_and_time").alias("losses")),
        found.select(
            station_id,
            col("date_and_time").alias("found"),
            corrected_recovery_time().alias("recovered"),
        ),
    ]
    events = union_all(
        df.unpivot("station_id", None, "event", "instant") for df in event_dfs
    )
    daily_counts = (
        events.filter(isnotnull("instant"))
        .groupBy(local_date("instant").alias("day"), "station_id")
        .agg(*(count_if(col("event") == event).alias(event) for event in _EVENTS))
    )
    station_names = stations.filter(is_real_station()).select(
        "station_id", "station_name"
    )
    return (
        daily_counts.join(station_names, "station_id", "left")
        .filter(isnotnull("station_name") | (col("station_id") == UNKNOWN_STATION))
        .select(
            "day",
            "station_id",
            or_no_station("station_name").alias("station_name"),
            *_EVENTS
        )
    )


def refresh_daily_dashboard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild, validate, publish and return a new version of ``daily_dashboard``. Older versions stay readable."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    store = VersionStore(warehouse, DASHBOARD_TABLE)
    current = CurrentSources(landing, warehouse)
    base_version = store.latest_number()
    staged = store.write(
        aggregate_daily_activity(
            landing["loss_reports"], current.objects(), current.stations()
        )
    )
    enforce(
        store.read(staged),
        DASHBOARD_TABLE,
        [non_empty(), unique_key("day", "station_id")],
    )
    return store.publish({DASHBOARD_TABLE: staged}, after=base_version)[DASHBOARD_TABLE]
