"""Versioned snapshots of the star schema, for readers that need a consistent view across its tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from claimdesk.operators.frames import union_labelled
from claimdesk.operators.quality import enforce
from claimdesk.plans.facts import found_facts, loss_facts
from claimdesk.plans.star import Sources, check_readings
from claimdesk.plans.stations import station_checks, build_stations_dimension
from claimdesk.plans.tables import FOUND_FACT, LOSS_FACT, STATIONS, TIME, TableSpec
from claimdesk.plans.time_dimension import build_time_dimension
from claimdesk.session import run_concurrently
from claimdesk.sinks.versions import Contents, Version, VersionStore
from claimdesk.sinks.warehouse import Warehouse
from claimdesk.sources.landing import Landing

STAR_STORE = "star"


def publish_star(sources: Sources, store: VersionStore) -> Version:
    """Write and validate all four tables, then publish them atomically as the current version."""
    base_version = store.latest_number()
    tables = {STATIONS.name: store.write(build_stations_dimension(sources.register))}
    stations = store.read(tables[STATIONS.name])
    enforce(stations, STATIONS.name, station_checks())
    check_readings(sources.readings)

    def write_and_validate(spec: TableSpec, df: DataFrame) -> Contents:
        # The time dimension is already partitioned by time range, and therefore clustered by month.
        contents = store.write(df, spec.partition_by, rebalance=spec is not TIME)
        spec.enforce(store.read(contents))
        return contents

    remaining_tables = {
        TIME: build_time_dimension(sources.losses, sources.found),
        LOSS_FACT: loss_facts(sources.losses, stations, sources.readings),
        FOUND_FACT: found_facts(sources.found, stations, sources.readings),
    }
    steps = {
        spec.name: partial(write_and_validate, spec, df)
        for spec, df in remaining_tables.items()
    }
    return store.publish(
        tables | run_concurrently(store.spark, steps), after=base_version
    )


def open_star(warehouse: Warehouse, version_number: int | None = None) -> Version:
    """Open a version of the star schema, by default the current one. Index it by table name to read a table."""
    return VersionStore(warehouse, STAR_STORE).open(version_number)


def star_summary(version: Version) -> DataFrame:
    """Return the ``version``, ``row_count`` and latest timestamp (``last_time``) of each table in a version."""

    def summarize(df: DataFrame) -> DataFrame:
        last_time = (
            F.max(TIME.key)
            if TIME.key in df.columns
            else lit(None).cast("timestamp_ltz")
        )
        version_number = lit(version.number).alias("version")
        return df.agg(
            version_number, count("*").alias("row_count"), last_time.alias("last_time")
        )

    return union_labelled(
        {name: summarize(version[name]) for name in version.tables}, "table_name"
    )


def publish_star_version(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the four star schema tables atomically as the next version and return a per-table summary."""
    store = VersionStore(Warehouse(spark, warehouse_dir), STAR_STORE)
    return star_summary(
        publish_star(Sources.from_landing(Landing(spark, data_dir)), store)
    )
