"""Verify that the loss facts still match a full rebuild after appends, backfills and compactions."""

from pyspark.sql import DataFrame, SparkSession

from claimdesk.operators.reconcile import compare_groups
from claimdesk.plans.current import CurrentSources
from claimdesk.plans.facts import get_or_create_loss_facts, loss_facts
from claimdesk.plans.tables import LOSS_FACT
from claimdesk.sinks.warehouse import Warehouse, normalize_partition_values
from claimdesk.sources.landing import Landing


def diff_facts_against_sources(
    stored: DataFrame, losses: DataFrame, stations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compare each partition of the stored facts with facts rebuilt from the current sources, ignoring ids."""
    rebuilt = loss_facts(losses, stations, readings).drop(LOSS_FACT.key)
    return compare_groups(
        normalize_partition_values(rebuilt, LOSS_FACT.partition_by),
        stored,
        LOSS_FACT.partition_by,
    )


def reconcile_loss_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report which ``loss_declaration`` partitions have missing or extra rows, or need a temperature backfill.

    The table is built first if it doesn't exist.
    """
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = get_or_create_loss_facts(landing, warehouse)
    current = CurrentSources(landing, warehouse)
    return diff_facts_against_sources(
        table.read(), landing["loss_reports"], current.stations(), current.readings()
    )
