"""The current view of the sources, shared by all jobs that build, append to or validate a warehouse's fact tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimdesk.domain import OBJECT_KEY
from claimdesk.maintenance.found_updates import MERGED_TABLE, apply_latest_updates
from claimdesk.maintenance.station_editions import ALL_STATIONS_TABLE
from claimdesk.operators.frames import union_all
from claimdesk.plans.weather import TEMPERATURE_TABLE, apply_reading_revisions
from claimdesk.scratch import materialize
from claimdesk.sinks.versions import VersionStore
from claimdesk.sinks.warehouse import Warehouse
from claimdesk.sources.landing import Landing


@dataclass(frozen=True)
class CurrentSources:
    """The landing tables, combined with each type of correction already applied to the warehouse.

    A new warehouse uses the sources as delivered. Once it stores revised readings, closed stations or
    merged objects, all later builds include them too, so a rebuild never reverts them.
    """

    landing: Landing
    warehouse: Warehouse

    def readings(self) -> DataFrame:
        """Return the source readings with any revisions from the ``temperature`` table applied."""
        readings = self.landing["county_temperatures"]
        table = self.warehouse.table(TEMPERATURE_TABLE)
        if not table.exists():
            return readings
        return materialize(
            apply_reading_revisions(
                readings, table.read().filter("revision_id IS NOT NULL")
            )
        )

    def stations(self) -> DataFrame:
        """Return the current station register, plus any stations that exist only in ``all_stations``."""
        current_stations = self.landing.stations()
        table = self.warehouse.table(ALL_STATIONS_TABLE)
        if not table.exists():
            return current_stations
        return materialize(
            union_all(
                [
                    current_stations,
                    table.read().join(current_stations, "station_id", "left_anti"),
                ]
            )
        )

    def objects(self) -> DataFrame:
        """Return the latest found-object snapshot, with all updates applied if the warehouse has a merged table."""
        snapshot = self.landing["found_objects"]
        if not VersionStore(self.warehouse, MERGED_TABLE).latest_number():
            return snapshot
        merged = apply_latest_updates(snapshot, self.landing["found_updates"])
        return materialize(merged.select(*OBJECT_KEY, "recovery_date"))
