"""The landing zone: one Parquet table per raw feed, typed but otherwise unmodified."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from claimdesk.filesystem import FileSystem
from claimdesk.operators.frames import union_labelled
from claimdesk.sources.register import RECORD_SCHEMA, listed_stations

LOSS_SOURCE = "loss_reports"
FOUND_SOURCE = "found_objects"

_OBJECT_SCHEMA = "station_name string, station_id string, property_nature string, property_type string, recording_type string"
_FOUND_SCHEMA = (
    f"date_and_time timestamp_ltz, recovery_date timestamp_ltz, {_OBJECT_SCHEMA}"
)
_READING_SCHEMA = (
    "reading_date date, county_code string, county_name string, "
    "min_temperature float, max_temperature float, avg_temperature float"
)

SCHEMAS = {
    "loss_reports": f"date_and_time timestamp_ltz, {_OBJECT_SCHEMA}, export_date date",
    "found_objects": _FOUND_SCHEMA,
    "found_updates": f"update_id bigint, published_at timestamp_ltz, {_FOUND_SCHEMA}",
    "county_temperatures": _READING_SCHEMA,
    "temperature_revisions": f"revision_id bigint, published_on date, {_READING_SCHEMA}",
    "station_records": RECORD_SCHEMA,
    "station_editions": f"edition_year int, {RECORD_SCHEMA}",
    "export_lines": "file_id bigint, line_no bigint, feed string, line_text string",
    "station_files": "download_id bigint, fetched_on date, file_text string",
}

# Cap the micro-batch size when processing a backlog, so a restart reprocesses at most one batch of this size.
_BATCH_LIMIT = {"maxBytesPerTrigger": str(256 * 2**30)}


@dataclass(frozen=True)
class Landing:
    """Reads ``<folder>/<table>.parquet``, a file or an optionally partitioned directory, with its declared schema."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{folder_name(table)}"
        )

    def stations(self) -> DataFrame:
        """Return the current station register, with one row per station code."""
        return listed_stations(self["station_records"])

    def losses_and_finds(self) -> DataFrame:
        """Union the loss and found feeds, adding each row's table name as ``source``."""
        return union_labelled(
            {table: self[table] for table in (LOSS_SOURCE, FOUND_SOURCE)}
        )

    def stream(self, table: str, **options: str) -> DataFrame:
        """Read a table as a file stream. ``options`` are passed to Spark's file source."""
        path = f"{self.folder}/{folder_name(table)}"
        if not FileSystem(self.spark, path).is_folder(path):
            # The file source rejects a single file path, but accepts a glob that matches only that file.
            path = f"{self.folder}/{{{folder_name(table)}}}"
        rate_limit = {} if "maxFilesPerTrigger" in options else _BATCH_LIMIT
        return (
            self.spark.readStream.schema(SCHEMAS[table])
            .options(**(rate_limit | options))
            .parquet(path)
        )


def folder_name(table: str) -> str:
    """Return a table's file or directory name in the landing zone."""
    return f"{table}.parquet"


def feed_counts() -> list[Column]:
    """Return the ``losses``, ``found`` and ``recovered`` count aggregates for ``Landing.losses_and_finds``."""
    return [
        count_if(col("source") == LOSS_SOURCE).alias("losses"),
        count_if(col("source") == FOUND_SOURCE).alias("found"),
        count("recovery_date").alias("recovered"),
    ]
