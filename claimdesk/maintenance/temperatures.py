"""Apply temperature revisions to the stored readings and backfill them into the loss facts."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, date_sub, desc, lit, struct

from claimdesk.domain import (
    UNKNOWN_STATION,
    OBJECT_KEY,
    READING_KEY,
    TEMPERATURE_COLUMNS,
)
from claimdesk.functions.clock import local_date
from claimdesk.operators.frames import first_per_key
from claimdesk.operators.quality import row_count, unique_key
from claimdesk.plans.current import CurrentSources
from claimdesk.plans.facts import get_or_create_loss_facts, stage_by_time
from claimdesk.plans.weather import (
    REVISION_ORDER,
    TEMPERATURE_TABLE,
    repair_readings,
    apply_reading_revisions,
    station_counties,
)
from claimdesk.scratch import materialize
from claimdesk.sinks.warehouse import WriteMode, Table, Warehouse
from claimdesk.sources.landing import Landing

log = logging.getLogger(__name__)


def merge_revisions(table: Table, revisions: DataFrame, readings: DataFrame) -> None:
    """Apply revisions to the table, initializing it from ``readings`` if it doesn't exist."""
    existing = table.read() if table.exists() else readings
    table.write(
        apply_reading_revisions(existing, revisions), checks=[unique_key(*READING_KEY)]
    )


def backfill_temperatures(
    table: Table, stations: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Update stored loss facts with the latest temperature revision for their county and day.

    Pass the full revision history, since facts don't record which revision they use. Only files containing a
    changed fact are rewritten, and their row count must be preserved. Returns the changed facts, with the previous
    average as ``old_avg_temperature``.
    """
    latest = repair_readings(
        first_per_key(revisions, READING_KEY, [desc(name) for name in REVISION_ORDER])
    )
    table.finish_pending()
    facts = table.read().filter(col("station_id") != UNKNOWN_STATION)
    joined = (
        facts.withColumns(
            {"file": table.file_of_row(), "reading_date": local_date("date_and_time")}
        )
        .join(station_counties(stations), "station_id", "left")
        .join(
            latest.select(*READING_KEY, struct(*TEMPERATURE_COLUMNS).alias("revised")),
            list(READING_KEY),
            "left",
        )
    )
    old_values = struct(*TEMPERATURE_COLUMNS)
    new_values = coalesce("revised", old_values)
    # Struct comparison is null-safe and treats NaN as equal to NaN.
    revised = joined.withColumns(
        {
            "changed": new_values != old_values,
            "old_avg_temperature": col("avg_temperature"),
        }
        | {name: new_values[name] for name in TEMPERATURE_COLUMNS}
    )

    candidates = revised.filter(_revision_time_filter(revisions))
    changed = materialize(
        candidates.filter("changed").select(
            *facts.columns, "old_avg_temperature", "file"
        )
    )
    files = dict(changed.groupBy("file").count().collect())
    log.info(
        "table %s: %d facts in %d files get revised temperatures",
        table.name,
        sum(files.values()),
        len(files),
    )
    if files:
        n_rows = facts.filter(table.in_files(files)).count()
        staged = stage_by_time(
            table,
            revised.filter(col("file").isin(*files)).select(facts.columns),
            n_rows,
        )
        staged.check([row_count(n_rows)])
        table.commit(staged, WriteMode.APPEND, retired=list(files))
    return changed.drop("file")


def upsert_temperatures(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the monthly revisions into the ``temperature`` table (one row per county and day) and return it."""
    landing = Landing(spark, data_dir)
    table = Warehouse(spark, warehouse_dir).table(TEMPERATURE_TABLE)
    merge_revisions(
        table, landing["temperature_revisions"], landing["county_temperatures"]
    )
    return table.read().drop("published_on")


def backfill_fact_temperatures(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill late-arriving or corrected temperatures into ``loss_declaration``, and return the changed facts.

    The table is built first if it doesn't exist. The revisions are also merged into the ``temperature`` table,
    so later appends and rebuilds use the same values.
    """
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = get_or_create_loss_facts(landing, warehouse)
    revisions = landing["temperature_revisions"]
    merge_revisions(
        warehouse.table(TEMPERATURE_TABLE), revisions, landing["county_temperatures"]
    )
    changed = backfill_temperatures(
        table, materialize(CurrentSources(landing, warehouse).stations()), revisions
    )
    return changed.select(*OBJECT_KEY, *TEMPERATURE_COLUMNS, "old_avg_temperature")


def _revision_time_filter(revisions: DataFrame) -> Column:
    """Build a time range predicate so the scan can skip unaffected years. The padding covers any time zone."""
    start, end = revisions.agg(
        date_sub(F.min("reading_date"), 2), date_add(F.max("reading_date"), 3)
    ).first()
    return col("date_and_time").between(
        lit(start).cast("timestamp_ltz"), lit(end).cast("timestamp_ltz")
    )
