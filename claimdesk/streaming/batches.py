"""Exactly-once micro-batch writes to warehouse tables.

Spark's checkpoint records which files make up each batch, and the last batch is replayed on restart. Each
table records its last batch ID in the same commit as the data, so replayed batches are skipped.

Rows arrive up to 400 days late and must never be dropped, so no watermark could bound Spark's state store.
The jobs therefore keep their state in the output table itself, partitioned by event month: a batch reads
and rewrites only the affected partitions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimdesk.functions.clock import local_month
from claimdesk.scratch import materialize
from claimdesk.session import session_settings
from claimdesk.sinks.warehouse import WriteMode, Table, Warehouse

MONTH_PARTITION = ("month",)


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, with methods to write them idempotently."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def notes(self) -> dict:
        """The commit metadata that marks this batch as written to a table."""
        return {"stream_id": self.stream_id, "batch": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch is already committed to the table, finishing any interrupted commit first."""
        if not table.exists():
            return False
        table.finish_pending()
        notes = table.notes()
        if notes.get("stream_id") != self.stream_id:
            raise RuntimeError(
                f"Table {table.name} was filled by a batch job or from another checkpoint. "
                "This stream would read the same rows again and double them."
            )
        return notes["batch"] >= self.number

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to a table unless this batch is already committed to it."""
        if not self.is_in(table):
            table.write(df, WriteMode.APPEND, notes=self.notes)

    def merge(
        self,
        table: Table,
        state_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge this batch's partial state into a table unless the batch is already committed to it.

        ``combine`` reduces state rows to one per key, preserving the schema. If it is associative and
        commutative, the result is independent of arrival order and batch boundaries.
        """
        if self.is_in(table):
            return
        state_df = combine(state_df)
        if table.exists():
            state_df = materialize(state_df)
            state_df = combine(
                state_df.unionByName(
                    table.read().filter(table.in_partitions_of(state_df))
                )
            )
        table.write(state_df, WriteMode.REPLACE_PARTITIONS, notes=self.notes)


def with_month(df: DataFrame, timestamp_col: str = "date_and_time") -> DataFrame:
    """Add the ``month`` partition column used by the streaming tables."""
    return df.withColumn("month", local_month(timestamp_col))


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[MicroBatch], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query that calls ``process_batch`` on each micro-batch.

    The query runs every ``trigger_interval``, such as ``"5 minutes"``. If omitted, it processes all
    available data and stops.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Queries inside foreachBatch are regular batch queries, and rely on adaptive execution to handle skewed keys.
        with session_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
            process_batch(MicroBatch(batch_df, stream_id, batch_id))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.option(
            "checkpointLocation", f"{warehouse.folder}/_streams/{name}"
        )
        .trigger(**trigger)
        .foreachBatch(handle_batch)
        .start()
    )
