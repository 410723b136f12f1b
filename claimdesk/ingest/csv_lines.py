"""Parse CSV downloads stored as lines into typed rows, either leniently or by quarantining invalid lines."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, size, when
from pyspark.sql.types import FloatType, StringType

from claimdesk.functions.numbers import sum_if
from claimdesk.ingest.headers import (
    data_lines,
    build_file_inventory,
    switch_on_feed,
    get_rejected_files,
)
from claimdesk.ingest.refusals import report_rejected_files
from claimdesk.operators.frames import union_all, with_computed
from claimdesk.operators.quality import enforce, row_count
from claimdesk.scratch import checkpoint
from claimdesk.session import run_concurrently
from claimdesk.sinks.warehouse import Warehouse, compact_partitions
from claimdesk.sources.feeds import (
    FEEDS,
    FIELD_TEXTS,
    FOUND_FEED,
    LOSS_FEED,
    TEMPERATURE_FEED,
    Feed,
    with_field_texts,
)
from claimdesk.sources.landing import Landing

QUARANTINE_TABLE = "quarantined_lines"


def ingest_feed(
    lines: DataFrame, feed: Feed, warehouse: Warehouse, *extra_columns: str
) -> DataFrame:
    """Parse one feed's downloads into typed rows, passing through ``file_id`` and ``extra_columns``.

    Files with an invalid header are recorded in ``refused_<feed>_files``.
    """
    lines = lines.filter(col("feed") == feed.name)
    rejects_table = warehouse.table(f"refused_{feed.name}_files")
    rejected_files = report_rejected_files(
        get_rejected_files(build_file_inventory(lines)), "file_id", rejects_table
    )
    return feed.typed(
        with_field_texts(data_lines(lines, rejected_files)), "file_id", *extra_columns
    )


def validate_and_quarantine_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write valid data lines to ``accepted_<feed>`` as typed rows, and quarantine the rest with a reason.

    Nothing is published unless the total row count of the staged tables equals the number of data
    lines. Returns the quarantined lines.
    """
    inventory = checkpoint(build_file_inventory(lines))
    expected_count = inventory.agg(sum_if(col("accepted"), "data_lines")).first()[0]
    rejected_files = report_rejected_files(
        get_rejected_files(inventory), "file_id", warehouse.table("refused_files")
    )
    split_lines = with_field_texts(data_lines(lines, rejected_files))

    invalid_lines = with_computed(
        split_lines, {"reason": switch_on_feed(_first_schema_violation)}
    ).filter(isnotnull("reason"))
    outputs = {
        QUARANTINE_TABLE: compact_partitions(
            invalid_lines.select(*lines.columns, "reason")
        )
    }
    for feed in FEEDS:
        valid_lines = split_lines.filter(
            (col("feed") == feed.name) & _first_schema_violation(feed).isNull()
        )
        outputs[f"accepted_{feed.name}"] = feed.typed(valid_lines, "file_id", "line_no")

    write_tasks = {
        name: partial(warehouse.table(name).stage, df) for name, df in outputs.items()
    }
    staged_writes = run_concurrently(warehouse.spark, write_tasks)
    staged_lines = union_all(
        staged.rows.select("file_id") for staged in staged_writes.values()
    )
    enforce(staged_lines, "export_lines", [row_count(expected_count)])
    for name, staged in staged_writes.items():
        warehouse.table(name).commit(staged)
    return warehouse.table(QUARANTINE_TABLE).read()


def ingest_loss_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the downloaded loss files as typed rows, filling missing stations with the default station."""
    return ingest_feed(
        Landing(spark, data_dir)["export_lines"],
        LOSS_FEED,
        Warehouse(spark, warehouse_dir),
    )


def ingest_found_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the downloaded found-object files as typed rows, filling missing stations with the default station."""
    return ingest_feed(
        Landing(spark, data_dir)["export_lines"],
        FOUND_FEED,
        Warehouse(spark, warehouse_dir),
    )


def ingest_temperature_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the downloaded temperature files as typed rows, keeping county codes as strings."""
    return ingest_feed(
        Landing(spark, data_dir)["export_lines"],
        TEMPERATURE_FEED,
        Warehouse(spark, warehouse_dir),
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enforce the declared schemas on all downloaded CSV files, and return the quarantined lines."""
    return validate_and_quarantine_lines(
        Landing(spark, data_dir)["export_lines"], Warehouse(spark, warehouse_dir)
    )


def _first_schema_violation(feed: Feed) -> Column:
    """Return the first rule of the feed's schema that a split line violates, or null if the line is valid."""
    conditions_by_reason: dict[str, list[Column]] = {
        "missing_required": [],
        "bad_time": [],
        "bad_number": [],
    }
    for field, raw_value in zip(feed.fields, FIELD_TEXTS):
        if field.required:
            conditions_by_reason["missing_required"].append(isnull(raw_value))
        if field.data_type != StringType():
            reason = "bad_number" if field.data_type == FloatType() else "bad_time"
            conditions_by_reason[reason].append(
                isnotnull(raw_value) & field.value(raw_value).isNull()
            )

    violation = when(size("_fields") != len(feed.fields), "field_count")
    for reason, conditions in conditions_by_reason.items():
        if conditions:
            violation = violation.when(reduce(or_, conditions), reason)
    return violation
