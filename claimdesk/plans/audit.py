"""Star schema audits: pre-load quality checks and post-load verification of the stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnull, lit, struct

from claimdesk.functions.numbers import sum_if, sum_or_zero
from claimdesk.operators.frames import union_all, union_labelled
from claimdesk.operators.keys import with_unique_id
from claimdesk.operators.quality import (
    build_check_report,
    count_distinct_keys,
    id_buckets,
    id_checks,
    timestamp_buckets,
    log_report,
)
from claimdesk.plans.facts import found_facts, loss_facts, recovery_check
from claimdesk.plans.star import Sources
from claimdesk.plans.stations import (
    filter_known_stations,
    station_checks,
    build_stations_dimension,
)
from claimdesk.plans.tables import (
    FOUND_FACT,
    LOSS_FACT,
    STAR_TABLES,
    STATIONS,
    TIME,
    TableSpec,
)
from claimdesk.plans.time_dimension import build_time_dimension
from claimdesk.plans.weather import TEMPERATURE_TABLE, temperature_checks
from claimdesk.scratch import checkpoint
from claimdesk.session import run_concurrently
from claimdesk.sinks.warehouse import Warehouse
from claimdesk.sources.landing import Landing
from claimdesk.sources.register import listed_stations, station_codes


def star_check_report(sources: Sources) -> DataFrame:
    """Build a report of every check a load would run, without raising on failures or writing tables."""
    codes = station_codes(sources.register)
    losses = filter_known_stations(with_unique_id(sources.losses, LOSS_FACT.key), codes)
    found = filter_known_stations(with_unique_id(sources.found, FOUND_FACT.key), codes)
    time_dim = build_time_dimension(sources.losses, sources.found)
    return union_all(
        [
            build_check_report(
                sources.readings, TEMPERATURE_TABLE, temperature_checks()
            ),
            build_check_report(
                build_stations_dimension(sources.register),
                STATIONS.name,
                station_checks(),
            ),
            build_check_report(
                timestamp_buckets(time_dim, TIME.key), TIME.name, id_checks()
            ),
            build_check_report(
                id_buckets(losses, LOSS_FACT.key), LOSS_FACT.name, id_checks()
            ),
            build_check_report(found, FOUND_FACT.name, [recovery_check()]),
            build_check_report(
                id_buckets(found, FOUND_FACT.key), FOUND_FACT.name, id_checks()
            ),
        ]
    )


def quality_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load's quality checks on the landing tables, log each outcome and return the report."""
    report = checkpoint(
        star_check_report(Sources.from_landing(Landing(spark, data_dir)))
    )
    log_report(report)
    return report


def verify_star(warehouse: Warehouse) -> DataFrame:
    """Read back the four tables, count their rows and partitions, and check referential integrity.

    ``rows_without_station`` must be 0. ``rows_without_time`` includes facts with a null timestamp, since
    null matches no dimension row.
    """
    station_dim = STATIONS.within(warehouse).read()
    time_dim = TIME.within(warehouse).read()
    n_months = count_distinct(struct(*TIME.partition_by))
    summaries = {
        STATIONS.name: station_dim.agg(
            count("*").alias("row_count"), lit(1).cast("bigint").alias("n_partitions")
        ),
        TIME.name: time_dim.agg(
            count("*").alias("row_count"), n_months.alias("n_partitions")
        ),
    }
    for spec in (LOSS_FACT, FOUND_FACT):
        summaries[spec.name] = _summarize_facts(
            spec, spec.within(warehouse).read(), station_dim, time_dim
        )
    return union_labelled(summaries, "table_name")


def count_keys(warehouse: Warehouse) -> DataFrame:
    """Read back the four tables and count the rows and distinct keys of each. Null counts as one key."""
    counts = {
        spec.name: spec.within(warehouse)
        .read()
        .agg(
            count("*").alias("row_count"),
            count_distinct_keys(spec.key).alias("distinct_keys"),
        )
        for spec in STAR_TABLES
    }
    return union_labelled(counts, "table_name")


def verify_stored_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load: write the unvalidated star schema to a scratch warehouse, then read it back and verify it."""
    sources = Sources.from_landing(Landing(spark, data_dir))
    stations = listed_stations(sources.register)
    table_dfs = {
        STATIONS: build_stations_dimension(sources.register),
        TIME: build_time_dimension(sources.losses, sources.found),
        LOSS_FACT: loss_facts(sources.losses, stations, sources.readings),
        FOUND_FACT: found_facts(sources.found, stations, sources.readings),
    }
    warehouse = Warehouse(spark)
    run_concurrently(
        spark,
        {
            spec.name: partial(spec.within(warehouse).write, df)
            for spec, df in table_dfs.items()
        },
    )
    return verify_star(warehouse)


def _summarize_facts(
    spec: TableSpec, facts: DataFrame, station_dim: DataFrame, time_dim: DataFrame
) -> DataFrame:
    """Summarize a fact table in a single scan. Dimension keys are deduplicated to prevent join fan-out."""
    time_keys = time_dim.select(TIME.key, lit(True).alias("has_time")).distinct()
    station_keys = station_dim.select(
        STATIONS.key, lit(True).alias("has_station")
    ).distinct()
    timestamp_counts = facts.groupBy(*spec.partition_by, TIME.key).agg(
        count("*").alias("n")
    )
    partition_counts = (
        timestamp_counts.join(time_keys, TIME.key, "left")
        .groupBy(*spec.partition_by)
        .agg(
            F.sum("n").alias("n"),
            sum_if(isnull("has_time"), "n").alias("n_without_time"),
        )
    )
    return partition_counts.join(station_keys, STATIONS.key, "left").agg(
        sum_or_zero("n").alias("row_count"),
        count("*").alias("n_partitions"),
        sum_if(isnull("has_station"), "n").alias("rows_without_station"),
        sum_or_zero("n_without_time").alias("rows_without_time"),
    )
