"""Names, keys and partitioning of the four star schema tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from claimdesk.operators.quality import (
    Check,
    enforce,
    id_buckets,
    id_checks,
    timestamp_buckets,
    non_empty,
    unique_key,
)
from claimdesk.session import SMALL_FILE_SETTINGS, session_settings
from claimdesk.sinks.warehouse import StagedWrite, Table, Warehouse


@dataclass(frozen=True)
class TableSpec:
    """A table's name, primary key and partition columns."""

    name: str
    key: str
    partition_by: tuple[str, ...] = ()

    def within(self, warehouse: Warehouse) -> Table:
        """Return a handle to this table in the given warehouse."""
        return warehouse.table(self.name, self.partition_by)

    def checks(self) -> list[Check]:
        """Return the standard checks for a star schema table: it is non-empty and its key is unique."""
        return [non_empty(), unique_key(self.key)]

    def enforce(self, df: DataFrame) -> dict:
        """Enforce the standard checks and return the observed metrics by check name."""
        return enforce(df, self.name, self.checks())


class FactSpec(TableSpec):
    """A table with an integer surrogate key."""

    def enforce(
        self, df: DataFrame, *extra_checks: Check, may_be_empty: bool = False
    ) -> dict:
        """Enforce the standard checks and ``extra_checks`` on ``id_buckets``, without shuffling every fact row."""
        with session_settings(df.sparkSession, SMALL_FILE_SETTINGS):
            return enforce(
                id_buckets(df, self.key),
                self.name,
                [*id_checks(may_be_empty), *extra_checks],
            )


class TimeSpec(TableSpec):
    """A table keyed by timestamp."""

    def enforce(self, df: DataFrame, may_be_empty: bool = False) -> dict:
        """Enforce the standard checks without buffering or shuffling one row per timestamp."""
        with session_settings(df.sparkSession, SMALL_FILE_SETTINGS):
            return enforce(
                timestamp_buckets(df, self.key), self.name, id_checks(may_be_empty)
            )


@dataclass(frozen=True)
class PreparedTable:
    """New table data that has been staged and validated but not yet published."""

    table: Table
    staged: StagedWrite
    row_count: int
    notes: Mapping = field(default_factory=dict)

    def publish(self, **metadata) -> None:
        """Commit the staged data, overwriting the table."""
        self.table.commit(self.staged, notes={**self.notes, **metadata})


STATIONS = TableSpec("stations", "station_id")
TIME = TimeSpec("time", "date_and_time", ("year", "month"))
LOSS_FACT = FactSpec(
    "loss_declaration", "declaration_id", ("station_id", "property_type")
)
FOUND_FACT = FactSpec("declared_and_found", "found_id", ("station_id", "property_type"))
STAR_TABLES = (STATIONS, TIME, LOSS_FACT, FOUND_FACT)
