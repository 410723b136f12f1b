"""Load the star schema from raw downloads that may overlap or be malformed, and report all excluded data."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from claimdesk.domain import READING_KEY
from claimdesk.ingest.csv_lines import ingest_feed
from claimdesk.ingest.json_files import parse_station_records
from claimdesk.operators.frames import (
    first_per_key,
    union_all,
    union_labelled,
    filter_not_null,
)
from claimdesk.operators.quality import enforce, row_count
from claimdesk.plans.star import (
    Sources,
    LoadTolerance,
    facts_with_dimensions,
    load_star,
)
from claimdesk.plans.stations import filter_unknown_stations, is_real_station
from claimdesk.plans.tables import FOUND_FACT, LOSS_FACT, STATIONS
from claimdesk.scratch import materialize
from claimdesk.session import run_concurrently
from claimdesk.sinks.warehouse import Warehouse, compact_partitions
from claimdesk.sources.feeds import FOUND_FEED, LOSS_FEED, TEMPERATURE_FEED
from claimdesk.sources.landing import Landing

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "downloads_at_unknown_stations"


def parse_downloads(
    export_lines: DataFrame, station_files: DataFrame, warehouse: Warehouse
) -> Sources:
    """Parse downloads into load sources. Rejected files are recorded in ``refused_*_files`` tables with a reason.

    Losses and found objects are not deduplicated. Only the latest record per station and the latest reading
    per county and day are kept.
    """

    def ingest_readings() -> DataFrame:
        df = ingest_feed(export_lines, TEMPERATURE_FEED, warehouse, "line_no")
        latest = first_per_key(
            filter_not_null(df, *READING_KEY),
            READING_KEY,
            [desc("file_id"), desc("line_no")],
        )
        return _reconcile_row_counts("readings", df, latest)

    def ingest_stations() -> DataFrame:
        df = parse_station_records(station_files, warehouse)
        latest_first = map(desc, ("fetched_on", "download_id", "place"))
        latest = first_per_key(
            df.filter(is_real_station()), ["station_id"], list(latest_first)
        )
        return _reconcile_row_counts("station records", df, latest)

    steps = {
        "losses": lambda: materialize(
            ingest_feed(export_lines, LOSS_FEED, warehouse, "line_no")
        ),
        "found": lambda: materialize(
            ingest_feed(export_lines, FOUND_FEED, warehouse, "line_no")
        ),
        "readings": ingest_readings,
        "register": ingest_stations,
    }
    return Sources(**run_concurrently(warehouse.spark, steps))


def quarantine_unknown_stations(sources: Sources, warehouse: Warehouse) -> None:
    """Quarantine losses and found objects with unknown stations, then reconcile row counts against the sources."""
    feeds = {LOSS_FACT.name: sources.losses, FOUND_FACT.name: sources.found}
    quarantine = warehouse.table(QUARANTINE_TABLE)
    stations = STATIONS.within(warehouse).read().select("station_id")
    quarantine.write(
        compact_partitions(
            filter_unknown_stations(union_labelled(feeds, "table_name"), stations)
        )
    )

    def validate_row_count(name: str) -> None:
        stored_df = union_all(
            [
                warehouse.table(name).read(),
                quarantine.read().filter(col("table_name") == name),
            ]
        )
        enforce(
            stored_df, f"{name} and its quarantine", [row_count(feeds[name].count())]
        )

    run_concurrently(
        warehouse.spark, {name: partial(validate_row_count, name) for name in feeds}
    )


def load_raw_downloads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the star schema from the raw downloads in a landing directory, and return all its facts.

    Malformed files and records with unknown stations are quarantined. An empty fact table only logs a warning.
    """
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sources = parse_downloads(
        landing["export_lines"], landing["station_files"], warehouse
    )
    load_star(
        sources, warehouse, tolerate=LoadTolerance(no_rows=True)
    ).raise_on_failure()
    quarantine_unknown_stations(sources, warehouse)
    return facts_with_dimensions(warehouse)


def _reconcile_row_counts(
    label: str, input_df: DataFrame, deduped_df: DataFrame
) -> DataFrame:
    deduped_df = materialize(deduped_df)
    log.info(
        "kept %d of %d %s; the others lack their key or are superseded",
        deduped_df.count(),
        input_df.count(),
        label,
    )
    return deduped_df
