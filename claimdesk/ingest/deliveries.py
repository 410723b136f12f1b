"""Ingest published source files into the landing folder read by downstream jobs."""

import logging
from collections.abc import Mapping
from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index, timestamp_millis

from claimdesk.domain import NETWORK_TIMEZONE
from claimdesk.filesystem import FileSystem
from claimdesk.functions.clock import local_date
from claimdesk.operators.frames import literal_frame, union_all
from claimdesk.operators.keys import with_unique_id
from claimdesk.operators.quality import non_empty, not_null
from claimdesk.scratch import materialize
from claimdesk.sinks.warehouse import WriteMode, Table, Warehouse
from claimdesk.sources.feeds import (
    FEEDS,
    FOUND_FEED,
    LOSS_FEED,
    TEMPERATURE_FEED,
    Extensions,
    source_paths,
)
from claimdesk.sources.files import case_sensitive_headers, read_json, read_lines
from claimdesk.sources.landing import SCHEMAS, Landing, folder_name
from claimdesk.sources.register import RECORD_SCHEMA

log = logging.getLogger(__name__)

PUBLISHED_TABLES = (
    "loss_reports",
    "found_updates",
    "temperature_revisions",
    "station_editions",
)
_ID_COLUMNS = {"found_updates": "update_id", "temperature_revisions": "revision_id"}
_PARTITION_COLUMNS = {"loss_reports": ["export_date"]}


def land_sources(
    landing: Landing,
    input_dir: str,
    export_date: date,
    file_names: Mapping[str, str] | None = None,
    allow: Extensions = Extensions(),
) -> None:
    """Load the four source files into typed landing tables, without filling nulls or cleaning values.

    Found objects, temperatures and the station register are snapshots: each overwrites its table unless the
    snapshot is empty. The loss file is the export for ``export_date`` and is appended idempotently.
    """
    spark = landing.spark
    paths = source_paths(input_dir, file_names)
    with case_sensitive_headers(spark):
        snapshots = {
            "station_records": read_json(spark, paths["stations"], RECORD_SCHEMA),
            "county_temperatures": TEMPERATURE_FEED.read(
                spark, paths[TEMPERATURE_FEED.name], allow=allow
            ),
            "found_objects": FOUND_FEED.read(
                spark, paths[FOUND_FEED.name], fill=False, allow=allow
            ),
        }
        for table_name, df in snapshots.items():
            _get_landing_table(landing, table_name).write(df, checks=[non_empty()])
    append_publication(
        landing, "loss_reports", paths[LOSS_FEED.name], export_date, allow
    )


def append_publication(
    landing: Landing,
    table_name: str,
    path: str,
    published_on: date,
    allow: Extensions = Extensions(),
) -> None:
    """Append a publication to its append-only landing table, skipping it if it was already ingested.

    There is at most one publication per day, or per year for the station register. Updates and revisions are
    assigned IDs at ingestion, starting above the table's current maximum.
    """
    table = _get_landing_table(landing, table_name)
    table.finish_pending()
    previous_notes = table.notes()
    publication_key = str(
        published_on.year if table_name == "station_editions" else published_on
    )
    if publication_key in previous_notes.get("publications", []):
        log.info(
            "table %s: the publication of %s has landed before",
            table_name,
            publication_key,
        )
        return

    df = _read_publication(landing.spark, table_name, path, published_on, allow)
    id_column = _ID_COLUMNS.get(table_name)
    notes = {
        "publications": sorted(
            [*previous_notes.get("publications", []), publication_key]
        )
    }
    if id_column:
        max_id = (
            table.read().agg(F.max(id_column)).first()[0] if table.exists() else None
        )
        df = with_unique_id(df, id_column, first=(max_id or 0) + 1)
    with case_sensitive_headers(landing.spark):
        table.write(df, WriteMode.APPEND, notes=notes)


def land_raw_downloads(landing: Landing, input_dir: str) -> None:
    """Load a folder of raw downloads into landing tables for the audit and quarantine jobs.

    The ``losses``, ``found`` and ``temperatures`` subfolders are written to ``export_lines``, and ``stations`` to
    ``station_files``; each is optional. Files are assigned IDs from oldest to newest and keep their
    ``file_path``. An empty file gets a placeholder row with empty text so that it is still tracked.
    """
    spark = landing.spark
    fs = FileSystem(landing.spark, input_dir)
    available_feeds = {*(feed.name for feed in FEEDS), "stations"}.intersection(
        fs.names(input_dir)
    )
    folders = {name: f"{input_dir}/{name}" for name in available_feeds}
    if not folders:
        raise FileNotFoundError(f"There are no downloads in {input_dir}")

    listing = sorted(
        (*file, name)
        for name, folder in folders.items()
        for file in fs.dated_files(folder)
    )
    file_rows = [(file_id, *file) for file_id, file in enumerate(listing, 1)]
    files_df = materialize(
        spark.createDataFrame(
            file_rows, "file_id long, modified long, file_path string, feed string"
        )
    )

    def with_file_metadata(df: DataFrame, feed_name: str) -> DataFrame:
        file_name = substring_index("file_path", "/", -1)
        feed_files_df = files_df.filter(col("feed") == feed_name).withColumn(
            "name", file_name
        )
        joined_df = (
            df.withColumn("name", file_name)
            .drop("file_path")
            .join(feed_files_df, "name", "left")
        )
        return union_all(
            [
                joined_df,
                feed_files_df.join(
                    df.select(file_name.alias("name")).distinct(), "name", "left_anti"
                ),
            ]
        )

    lines = [
        with_file_metadata(read_lines(spark, folders[feed.name]), feed.name)
        for feed in FEEDS
        if feed.name in folders
    ]
    lines = union_all([literal_frame(spark, [], SCHEMAS["export_lines"]), *lines]).drop(
        "name", "modified"
    )
    _get_landing_table(landing, "export_lines").write(
        lines.fillna({"line_no": 1, "line_text": ""}), checks=[not_null("file_id")]
    )
    station_files_df = literal_frame(spark, [], SCHEMAS["station_files"])
    if "stations" in folders:
        raw_text_df = spark.read.text(folders["stations"], wholetext=True).select(
            "_metadata.file_path", "value"
        )
        station_files_df = with_file_metadata(raw_text_df, "stations").select(
            col("file_id").alias("download_id"),
            local_date(timestamp_millis("modified")).alias("fetched_on"),
            coalesce("value", lit("")).alias("file_text"),
            "file_path",
        )
    _get_landing_table(landing, "station_files").write(
        station_files_df, checks=[not_null("download_id")]
    )


def _read_publication(
    spark: SparkSession,
    table_name: str,
    path: str,
    published_on: date,
    allow: Extensions,
) -> DataFrame:
    """Read a publication and add the publication date column that its landing table expects."""
    match table_name:
        case "loss_reports":
            return LOSS_FEED.read(spark, path, fill=False, allow=allow).withColumn(
                "export_date", lit(published_on)
            )
        case "found_updates":
            midnight = datetime.combine(
                published_on, time(), ZoneInfo(NETWORK_TIMEZONE)
            )
            return FOUND_FEED.read(spark, path, fill=False, allow=allow).withColumn(
                "published_at", lit(midnight)
            )
        case "temperature_revisions":
            return TEMPERATURE_FEED.read(spark, path, allow=allow).withColumn(
                "published_on", lit(published_on)
            )
        case "station_editions":
            return read_json(spark, path, RECORD_SCHEMA).withColumn(
                "edition_year", lit(published_on.year)
            )
    raise ValueError(f"{table_name} is not one of {', '.join(PUBLISHED_TABLES)}")


def _get_landing_table(landing: Landing, table_name: str) -> Table:
    return Warehouse(landing.spark, landing.folder).table(
        folder_name(table_name), _PARTITION_COLUMNS.get(table_name)
    )
