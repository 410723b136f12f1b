"""Full load of the star schema: build two dimensions and two fact tables from four sources."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from claimdesk.domain import READING_KEY
from claimdesk.filesystem import FileSystem
from claimdesk.operators.frames import literal_frame, union_labelled, filter_not_null
from claimdesk.operators.instants import join_on_timestamp
from claimdesk.operators.quality import QualityError, enforce, unique_key
from claimdesk.plans.facts import prepare_found_facts, prepare_loss_facts
from claimdesk.plans.stations import station_checks, build_stations_dimension
from claimdesk.plans.tables import (
    FOUND_FACT,
    LOSS_FACT,
    STAR_TABLES,
    STATIONS,
    TIME,
    PreparedTable,
    TableSpec,
)
from claimdesk.plans.time_dimension import build_time_dimension
from claimdesk.plans.weather import TEMPERATURE_TABLE, temperature_checks
from claimdesk.scratch import materialize, unique_name
from claimdesk.session import try_run_concurrently, run_concurrently
from claimdesk.sinks.warehouse import Warehouse
from claimdesk.sources.feeds import (
    FOUND_FEED,
    LOSS_FEED,
    TEMPERATURE_FEED,
    Extensions,
    source_paths,
)
from claimdesk.sources.files import case_sensitive_headers, read_json
from claimdesk.sources.landing import Landing
from claimdesk.sources.register import RECORD_SCHEMA

log = logging.getLogger(__name__)

WRITTEN = "written"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Sources:
    """The four load inputs, with data model column names. The register holds nested records or typed stations."""

    losses: DataFrame
    found: DataFrame
    readings: DataFrame
    register: DataFrame

    @classmethod
    def from_landing(cls, landing: Landing) -> "Sources":
        """Read the sources from the landing tables."""
        tables = (
            "loss_reports",
            "found_objects",
            "county_temperatures",
            "station_records",
        )
        return cls(*(landing[table] for table in tables))

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        source_dir: str,
        file_names: Mapping[str, str] | None = None,
        allow: Extensions = Extensions(),
    ) -> "Sources":
        """Parse the three CSV feeds and the JSON register. ``file_names`` overrides the default file names.

        Each source is parsed once and materialized as Parquet. Later steps then read only the columns they
        need, and an invalid header in any file fails the load before any table is modified.
        """
        paths = source_paths(source_dir, file_names)
        log.info("reading %s", ", ".join(paths.values()))
        steps = {
            "losses": lambda: materialize(
                LOSS_FEED.read(spark, paths["losses"], allow=allow)
            ),
            "found": lambda: materialize(
                FOUND_FEED.read(spark, paths["found"], allow=allow)
            ),
            "readings": lambda: materialize(
                TEMPERATURE_FEED.read(spark, paths["temperatures"], allow=allow)
            ),
            "register": lambda: materialize(
                read_json(spark, paths["stations"], RECORD_SCHEMA)
            ),
        }
        with case_sensitive_headers(spark):
            return cls(**run_concurrently(spark, steps))


@dataclass(frozen=True)
class LoadTolerance:
    """Options that relax validation to allow empty time and fact tables, or stations without platforms."""

    no_rows: bool = False
    no_platforms: bool = False


@dataclass(frozen=True)
class TableResult:
    """The outcome of loading one table."""

    table_name: str
    status: str
    row_count: int | None = None
    finished_in_run: int | None = None
    error: QualityError | None = None


@dataclass(frozen=True)
class LoadResult:
    """The per-table results of a load, in build order."""

    tables: list[TableResult]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per table."""
        rows = [
            (t.table_name, t.status, t.row_count, t.finished_in_run)
            for t in self.tables
        ]
        return literal_frame(
            spark,
            rows,
            "table_name string, status string, row_count bigint, finished_in_run int",
        )

    def raise_on_failure(self) -> None:
        """Raise the ``QualityError`` of the failed table, if any."""
        for table in self.tables:
            if table.error:
                raise table.error


def load_star(
    sources: Sources,
    warehouse: Warehouse,
    load_id: str | None = None,
    tolerate: LoadTolerance = LoadTolerance(),
) -> LoadResult:
    """Build, validate and publish the four tables in order.

    Once the stations are published, the other three are staged and validated concurrently. The first table
    that fails a check aborts the load; it and all subsequent tables keep their previous contents.

    Every table records the load and the run that published it. To resume an interrupted load, rerun with the
    same ``load_id``: completed tables are not rebuilt.
    """
    load_id = load_id or unique_name()
    run_number = _begin_run(warehouse, load_id)
    log.info("load %s, run %d, into %s", load_id, run_number, warehouse.folder)

    def load_tables(specs: Sequence[TableSpec]) -> Iterator[TableResult]:
        completed = {
            spec: _get_completed_result(spec, warehouse, load_id) for spec in specs
        }
        steps = {
            s.name: partial(_prepare, s, sources, warehouse, tolerate)
            for s in specs
            if not completed[s]
        }
        futures = try_run_concurrently(warehouse.spark, steps)
        for spec in specs:
            if completed[spec]:
                yield completed[spec]
            else:
                prepared = futures[spec.name].result()
                prepared.publish(load_id=load_id, run=run_number)
                yield TableResult(spec.name, WRITTEN, prepared.row_count, run_number)

    results: list[TableResult] = []
    try:
        for result in chain(load_tables(STAR_TABLES[:1]), load_tables(STAR_TABLES[1:])):
            results.append(result)
    except QualityError as error:
        failed, *skipped = STAR_TABLES[len(results) :]
        results += [
            TableResult(failed.name, FAILED, error=error),
            *(TableResult(s.name, SKIPPED) for s in skipped),
        ]
    for result in results:
        log.info("table %s: %s", result.table_name, result.status)
    return LoadResult(results)


def check_readings(readings: DataFrame) -> None:
    """Count reversed ranges and fail on duplicate (county, day) keys, which would fan out the fact join."""
    enforce(
        filter_not_null(readings, *READING_KEY),
        TEMPERATURE_TABLE,
        [*temperature_checks(), unique_key(*READING_KEY)],
    )


def facts_with_dimensions(warehouse: Warehouse) -> DataFrame:
    """Union the stored fact tables, labelled by ``table_name``, and add station name and year from the dimensions."""
    stations = STATIONS.within(warehouse).read()
    time_dim = TIME.within(warehouse).read()
    facts = {
        s.name: s.within(warehouse).read().withColumnRenamed(s.key, "fact_id")
        for s in (FOUND_FACT, LOSS_FACT)
    }
    all_facts = union_labelled(facts, "table_name")
    # Join the stations last to avoid shuffling a station name with every fact row.
    return (
        join_on_timestamp(all_facts, time_dim, TIME.key, "year")
        .join(stations.select(STATIONS.key, "station_name"), STATIONS.key, "left")
        .select(*all_facts.columns, "station_name", "year")
    )


def _get_completed_result(
    spec: TableSpec, warehouse: Warehouse, load_id: str
) -> TableResult | None:
    table = spec.within(warehouse)
    table.finish_pending()
    metadata = table.notes()
    if metadata.get("load_id") != load_id:
        return None
    log.info("table %s was finished in run %d", spec.name, metadata["run"])
    return TableResult(spec.name, WRITTEN, table.read().count(), metadata["run"])


def _prepare(
    spec: TableSpec, sources: Sources, warehouse: Warehouse, tolerate: LoadTolerance
) -> PreparedTable:
    log.info("building table %s", spec.name)
    table = spec.within(warehouse)
    if spec is FOUND_FACT:
        stations = STATIONS.within(warehouse).read()
        return prepare_found_facts(
            table, sources.found, stations, sources.readings, tolerate.no_rows
        )
    if spec is LOSS_FACT:
        check_readings(sources.readings)
        stations = STATIONS.within(warehouse).read()
        return prepare_loss_facts(
            table, sources.losses, stations, sources.readings, tolerate.no_rows
        )
    if spec is TIME:
        staged = table.stage(
            build_time_dimension(sources.losses, sources.found), rebalance=False
        )
        return PreparedTable(
            table,
            staged,
            TIME.enforce(staged.rows, may_be_empty=tolerate.no_rows)["non_empty"],
        )
    staged = table.stage(build_stations_dimension(sources.register))
    checks = spec.checks() if tolerate.no_platforms else station_checks()
    return PreparedTable(table, staged, staged.check(checks)["non_empty"])


def _begin_run(warehouse: Warehouse, load_id: str) -> int:
    """Record the start of a run and return its sequence number within the load."""
    fs = FileSystem(warehouse.spark, warehouse.folder)
    load_dir = f"{warehouse.folder}/_loads/{load_id}"
    run_number = len(fs.names(load_dir)) + 1
    fs.write_json(
        f"{load_dir}/run-{run_number}.json",
        {"application": warehouse.spark.sparkContext.applicationId},
    )
    return run_number
