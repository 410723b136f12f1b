"""The time dimension: one row per distinct timestamp in the feeds."""

from pyspark.sql import DataFrame, SparkSession

from claimdesk.operators.dimensions import stack_columns, with_calendar
from claimdesk.operators.frames import union_all
from claimdesk.operators.instants import distinct_timestamps
from claimdesk.plans.current import CurrentSources
from claimdesk.plans.tables import TIME
from claimdesk.session import task_count
from claimdesk.sinks.warehouse import Warehouse
from claimdesk.sources.landing import Landing

_TIME_COLUMNS = ("date_and_time", "recovery_date")


def build_time_dimension(*feeds: DataFrame, keep_null_member: bool = True) -> DataFrame:
    """Return the distinct record and recovery timestamps in the feeds, with their local calendar attributes.

    Null timestamps yield one all-null row unless ``keep_null_member`` is false. Output is partitioned by time range.
    """
    timestamps = union_all(
        stack_columns(
            feed, [name for name in _TIME_COLUMNS if name in feed.columns], TIME.key
        )
        for feed in feeds
    )
    num_partitions = task_count(
        timestamps.sparkSession, sum(feed.count() for feed in feeds)
    )
    members = distinct_timestamps(
        timestamps if keep_null_member else timestamps.dropna(),
        TIME.key,
        num_partitions,
    )
    return with_calendar(members, TIME.key)


def build_time_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build, validate and publish the ``time`` table from all loss, find and recovery timestamps, and return it."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = TIME.within(warehouse)
    objects = CurrentSources(landing, warehouse).objects()
    staged = table.stage(
        build_time_dimension(landing["loss_reports"], objects), rebalance=False
    )
    TIME.enforce(staged.rows)
    table.commit(staged)
    return table.read()
