"""Parse station records from JSON downloads of the station register: ``download_id, fetched_on, file_text``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    btrim,
    col,
    flatten,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    split,
    transform,
    when,
)

from claimdesk.functions.json_text import JSON_WHITESPACE, split_json_records
from claimdesk.ingest.refusals import report_rejected_files
from claimdesk.operators.frames import with_computed
from claimdesk.scratch import materialize
from claimdesk.sinks.warehouse import Warehouse, compact_partitions
from claimdesk.sources.landing import Landing
from claimdesk.sources.register import STATION_ATTRIBUTES, station_columns


def with_json_records(files_df: DataFrame, text_column: str = "file_text") -> DataFrame:
    """Replace each file's text with ``records``, an array of JSON strings that is null for malformed files.

    A valid file consists entirely of either a JSON array of objects (compact or pretty-printed) or one object per line.
    """
    trimmed_df = with_computed(
        files_df, {"body": btrim(text_column, lit(JSON_WHITESPACE))}
    )
    body = col("body")
    lines = array_remove(
        transform(split(body, "\n"), lambda line: btrim(line, lit(JSON_WHITESPACE))), ""
    )
    # flatten returns null if any line parses to null, so one malformed line invalidates the file.
    jsonl_records = flatten(
        transform(
            lines, lambda line: when(line.startswith("{"), split_json_records(line))
        )
    )
    records = when(body.startswith("["), split_json_records(body)).when(
        body != "", jsonl_records
    )
    return with_computed(trimmed_df, {"records": records}).drop(text_column, "body")


def parse_station_records(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse each record into typed station columns, with its file metadata and position in the file (``place``).

    Fields are read as strings first, so both quoted and unquoted numbers are supported. For duplicate keys,
    the last value is used. Malformed files are recorded in ``refused_station_files``.
    """
    fields_ddl = ", ".join(f"{field}: string" for field in STATION_ATTRIBUTES.values())
    file_columns = files_df.drop("file_text").columns
    records_df = with_json_records(files_df).select(
        *file_columns,
        isnull("records").alias("unreadable"),
        posexplode_outer("records").alias("place", "record"),
    )
    records_df = with_computed(
        records_df,
        {"fields": from_json("record", f"fields struct<{fields_ddl}>")["fields"]},
    )
    parsed_df = materialize(
        records_df.select(*file_columns, *station_columns(), "unreadable", "place")
    )

    rejected_files_df = parsed_df.filter("unreadable").select(
        "download_id", lit("not_json_records").alias("reason")
    )
    report_rejected_files(
        compact_partitions(rejected_files_df),
        "download_id",
        warehouse.table("refused_station_files"),
    )
    return parsed_df.filter(isnotnull("place")).drop("unreadable")


def ingest_station_json(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the station register downloads, in any of their three JSON layouts, into typed station rows."""
    files_df = Landing(spark, data_dir)["station_files"].select(
        "download_id", "file_text"
    )
    return parse_station_records(files_df, Warehouse(spark, warehouse_dir)).drop(
        "place"
    )
