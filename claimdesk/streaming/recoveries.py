"""Track the current state of each found object from out-of-order updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from claimdesk.domain import OBJECT_KEY
from claimdesk.functions.recovery import corrected_recovery_time
from claimdesk.sinks.warehouse import Warehouse
from claimdesk.sources.landing import Landing
from claimdesk.streaming.batches import MONTH_PARTITION, start_stream, with_month

STATE_TABLE = "recovery_state"


def start_recovery_state(
    updates: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert one row per object with its latest update, state and update count.

    The latest update is chosen by ``published_at``, with ties going to the highest ``update_id``. An object is
    ``recovered`` if that update has a recovery time, ``withdrawn`` if only earlier ones did, and otherwise ``held``.
    """
    table = warehouse.table(STATE_TABLE, MONTH_PARTITION)
    states = updates.select(
        *OBJECT_KEY,
        "update_id",
        "published_at",
        corrected_recovery_time().alias("recovery_date"),
        when(isnotnull("recovery_date"), "recovered").otherwise("held").alias("state"),
        lit(1).alias("n_updates"),
    )
    return start_stream(
        states,
        warehouse,
        table.name,
        lambda batch: batch.merge(table, batch.rows, _merge_states),
        trigger_interval,
    )


def stream_recovery_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the updates that arrived since the last run to ``recovery_state``, and return the table."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_recovery_state(
        Landing(spark, data_dir).stream("found_updates"), warehouse
    ).awaitTermination()
    return warehouse.table(STATE_TABLE).read().drop(*MONTH_PARTITION)


def _merge_states(states: DataFrame) -> DataFrame:
    objects = states.groupBy(*OBJECT_KEY).agg(
        F.max(struct("published_at", "update_id", "recovery_date")).alias("current"),
        bool_or(col("state") != "held").alias("ever_recovered"),
        F.sum("n_updates").alias("n_updates"),
    )
    state = (
        when(isnotnull("current.recovery_date"), "recovered")
        .when(col("ever_recovered"), "withdrawn")
        .otherwise("held")
    )
    current_columns = [
        "current.update_id",
        "current.published_at",
        "current.recovery_date",
    ]
    return with_month(
        objects.select(*OBJECT_KEY, *current_columns, state.alias("state"), "n_updates")
    )
