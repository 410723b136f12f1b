"""Incremental load of new timestamps into the time dimension."""

from pyspark.sql import DataFrame, SparkSession

from claimdesk.operators.frames import filter_new_rows
from claimdesk.operators.quality import enforce, timestamp_buckets, unique_ids
from claimdesk.plans.tables import TIME
from claimdesk.plans.time_dimension import build_time_dimension
from claimdesk.scratch import materialize
from claimdesk.sinks.warehouse import WriteMode, Table, Warehouse
from claimdesk.sources.landing import Landing


def append_new_instants(table: Table, *feeds: DataFrame) -> DataFrame:
    """Append feed timestamps that are missing from the time dimension, and return only the new rows.

    Each timestamp maps to one month partition, so only the months present in the feeds are read and validated.
    """
    incoming = materialize(build_time_dimension(*feeds))
    existing = table.read().filter(table.in_partitions_of(incoming)).select(TIME.key)
    new_rows = materialize(filter_new_rows(incoming, existing, [TIME.key]))
    enforce(
        timestamp_buckets(existing.unionByName(new_rows.select(TIME.key)), TIME.key),
        table.name,
        [unique_ids()],
    )
    table.write(new_rows, WriteMode.APPEND)
    return new_rows


def extend_time_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add new timestamps from found-object updates to ``time``, and return the added rows.

    If the table doesn't exist, it is first built from the loss and found feeds.
    """
    landing = Landing(spark, data_dir)
    table = TIME.within(Warehouse(spark, warehouse_dir))
    if not table.exists():
        table.write(
            build_time_dimension(landing["loss_reports"], landing["found_objects"])
        )
    return append_new_instants(table, landing["found_updates"])
