"""Deterministic, gapless ids for found objects and loss facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, zeroifnull

from claimdesk.domain import OBJECT_KEY, TEMPERATURE_COLUMNS
from claimdesk.functions.numbers import sum_or_zero
from claimdesk.operators.keys import with_row_number
from claimdesk.operators.quality import Check, enforce, id_buckets, id_checks
from claimdesk.plans.current import CurrentSources
from claimdesk.plans.facts import export_dates
from claimdesk.plans.tables import FOUND_FACT, LOSS_FACT
from claimdesk.plans.weather import with_weather
from claimdesk.scratch import materialize
from claimdesk.sinks.warehouse import (
    WriteMode,
    Table,
    Warehouse,
    normalize_partition_values,
)
from claimdesk.sources.landing import Landing

_ID_ORDER = (*OBJECT_KEY, "recovery_date", "station_name", "recording_type")


def assign_found_ids(found: DataFrame) -> DataFrame:
    """Number found objects from 1 in timestamp order, and validate that ``found_id`` is unique.

    All other columns break ties, nulls last, so the ids don't depend on input order or file layout.
    Exact duplicates get consecutive ids.
    """
    numbered = with_row_number(
        found, FOUND_FACT.key, [asc_nulls_last(name) for name in _ID_ORDER]
    )
    enforce(
        id_buckets(numbered, FOUND_FACT.key),
        "found_objects",
        id_checks(may_be_empty=True),
    )
    return numbered


def append_numbered_exports(
    table: Table, losses: DataFrame, stations: DataFrame, readings: DataFrame
) -> None:
    """Append new exports to the loss fact table, continuing a gapless id sequence that starts at 1.

    Facts are numbered by export date, then time, station, nature and type, nulls last. Late-arriving rows therefore
    never change existing ids, and any series of incremental loads matches one full load. A new export older than
    the latest loaded one would break this order and is rejected. A table with another id scheme is overwritten.
    """
    table.finish_pending()
    if "stream_id" in table.notes():
        raise ValueError(
            f"Table {table.name} is fed by a stream, which gives its own ids."
        )
    load_state = (
        table.notes()
        if table.notes().get("gapless")
        else {"export_dates": [], "last_id": 0}
    )
    loaded_dates = load_state["export_dates"]
    last_id = load_state["last_id"]
    new_dates = sorted(set(export_dates(losses)) - set(loaded_dates))
    if loaded_dates:
        if not new_dates:
            return
        if new_dates[0] < loaded_dates[-1]:
            raise ValueError(
                f"The export of {new_dates[0]} comes too late for table {table.name}. Build a new table."
            )
        losses = losses.filter(col("export_date") >= new_dates[0])

    facts = with_weather(losses.select(*OBJECT_KEY, "export_date"), stations, readings)
    facts = materialize(
        normalize_partition_values(facts, table.partition_by).select(
            *OBJECT_KEY, *TEMPERATURE_COLUMNS, "export_date"
        )
    )
    numbered = with_row_number(
        facts,
        LOSS_FACT.key,
        [asc_nulls_last(name) for name in ("export_date", *OBJECT_KEY)],
    )
    staged = table.stage(
        numbered.withColumn(LOSS_FACT.key, col(LOSS_FACT.key) + last_id)
    )
    n_rows = LOSS_FACT.enforce(
        staged.rows, _contiguous_ids_check(last_id), may_be_empty=True
    )["non_empty"]
    metadata = {
        "gapless": True,
        "export_dates": loaded_dates + new_dates,
        "last_id": last_id + n_rows,
    }
    table.commit(
        staged, WriteMode.APPEND if loaded_dates else WriteMode.OVERWRITE, metadata
    )


def number_found_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, gapless ids to found objects in timestamp order."""
    return assign_found_ids(Landing(spark, data_dir)["found_objects"])


def number_loss_exports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load and return ``loss_declaration``, with gapless ids that stay stable across exports."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = LOSS_FACT.within(warehouse)
    sources = CurrentSources(landing, warehouse)
    append_numbered_exports(
        table, landing["loss_reports"], sources.stations(), sources.readings()
    )
    return table.read()


def _contiguous_ids_check(last_id: int) -> Check:
    """Check that ids, assumed unique, are contiguous from ``last_id + 1``.

    Reports the total deviation of the minimum and maximum id from their expected values.
    """
    deviation = F.abs(F.min("lowest") - last_id - 1) + F.abs(
        F.max("highest") - last_id - sum_or_zero("rows")
    )
    return Check("no_gaps", zeroifnull(deviation), lambda observed: observed == 0)
