"""Incremental load of daily loss exports into the loss fact table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimdesk.plans.current import CurrentSources
from claimdesk.plans.facts import append_loss_facts, export_dates
from claimdesk.plans.tables import LOSS_FACT
from claimdesk.sinks.warehouse import Table, Warehouse
from claimdesk.sources.landing import Landing

log = logging.getLogger(__name__)


def load_exports(
    table: Table, losses: DataFrame, stations: DataFrame, readings: DataFrame
) -> list[str]:
    """Append the exports in ``losses`` that have not been loaded yet, and return their dates.

    An export is all rows with the same ``export_date``, including late-arriving rows and duplicates. The dates
    are committed together with the rows, so the load is atomic and idempotent.
    """
    table.finish_pending()
    if "stream_id" in table.notes():
        raise ValueError(
            f"Table {table.name} is fed by a stream, which takes in the same exports."
        )
    if table.notes().get("gapless"):
        raise ValueError(
            f"Table {table.name} has gapless ids, which only number-loss-exports continues."
        )
    loaded_dates = set(table.notes().get("export_dates", []))
    source_dates = set(export_dates(losses))
    new_dates = sorted(source_dates - loaded_dates)
    if not new_dates:
        log.info(
            "table %s: no new export among the %d offered",
            table.name,
            len(source_dates),
        )
        if not table.exists():
            append_loss_facts(table, losses, stations, readings, keep=["export_date"])
        return []

    export_date = col("export_date")
    skipped_dates = [
        day for day in source_dates & loaded_dates if new_dates[0] < day < new_dates[-1]
    ]
    new_losses = losses.filter(
        export_date.between(new_dates[0], new_dates[-1])
        & ~export_date.isin(skipped_dates)
    )
    metadata = {"export_dates": sorted(loaded_dates | source_dates)}
    append_loss_facts(
        table, new_losses, stations, readings, metadata, keep=["export_date"]
    )
    log.info(
        "table %s: appended %d export(s), %s to %s",
        table.name,
        len(new_dates),
        new_dates[0],
        new_dates[-1],
    )
    return new_dates


def append_loss_exports(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    export_date: date | None = None,
) -> DataFrame:
    """Append one daily export, or all missing exports by default, to ``loss_declaration`` and return the table.

    A table loaded from a source file snapshot has no record of which exports it contains. Pass ``export_date``
    for the first append; all earlier exports are then assumed to be loaded.
    """
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = LOSS_FACT.within(warehouse)
    losses = landing["loss_reports"]
    current = CurrentSources(landing, warehouse)
    if export_date is not None:
        losses = losses.filter(col("export_date") == export_date)
    elif table.notes().get("snapshot"):
        loaded_dates = table.notes().get("export_dates")
        if not loaded_dates:
            raise ValueError(
                f"Table {table.name} holds a snapshot. Name the first export date that it lacks."
            )
        losses = losses.filter(col("export_date") >= loaded_dates[0])
    load_exports(table, losses, current.stations(), current.readings())
    return table.read()
