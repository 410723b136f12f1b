"""Alert travellers when an object matching their loss report is handed in at the same station."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from claimdesk.domain import LOSS_KEY
from claimdesk.functions.clock import to_micros
from claimdesk.functions.numbers import floor_divide
from claimdesk.matching.candidates import MATCH_WINDOW_AFTER
from claimdesk.operators.frames import union_labelled
from claimdesk.operators.timeline import nearest_in_window
from claimdesk.scratch import materialize
from claimdesk.sinks.warehouse import Table, Warehouse
from claimdesk.sources.landing import Landing
from claimdesk.streaming.batches import (
    MONTH_PARTITION,
    MicroBatch,
    start_stream,
    with_month,
)

ALERT_TABLE = "match_alerts"
EVENT_TABLE = "match_alert_events"
_JOIN_KEY = ["station_id", "property_nature"]


def start_match_alerts(
    losses: DataFrame,
    found_objects: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts one alert per loss with a find of the same station and nature within three days.

    A stream-stream join would emit every matching pair, and its watermark would drop late data. Instead,
    both streams are appended to one event table. Each micro-batch is matched against itself and the stored
    events close to it in time, and each alert retains the earliest find seen so far.
    """
    alert_table = warehouse.table(ALERT_TABLE, MONTH_PARTITION)
    event_table = warehouse.table(EVENT_TABLE, MONTH_PARTITION)
    events = union_labelled(
        {"loss": losses.select(*LOSS_KEY), "find": found_objects.select(*LOSS_KEY)},
        "kind",
    ).dropna()

    def process_batch(batch: MicroBatch) -> None:
        new_events = materialize(batch.rows.distinct())
        candidate_events = (
            new_events.unionByName(_get_nearby_stored_events(event_table, new_events))
            if event_table.exists()
            else new_events
        )
        batch.merge(
            alert_table, _match_first_finds(candidate_events), _earliest_alert_per_loss
        )
        batch.append(event_table, with_month(new_events))

    return start_stream(
        events, warehouse, alert_table.name, process_batch, trigger_interval
    )


def stream_match_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``match_alerts`` with new loss reports and found objects, and return the table."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    start_match_alerts(
        landing.stream("loss_reports"), landing.stream("found_objects"), warehouse
    ).awaitTermination()
    return warehouse.table(ALERT_TABLE).read().drop(*MONTH_PARTITION)


def _get_nearby_stored_events(event_table: Table, new_events: DataFrame) -> DataFrame:
    """Return a superset of the stored events that share a new event's join key and fall within three days of it."""
    window_micros = to_micros(MATCH_WINDOW_AFTER)
    event_micros = unix_micros("date_and_time")
    lookup_times = new_events.select(
        *_JOIN_KEY,
        explode(
            array(
                event_micros - window_micros, event_micros, event_micros + window_micros
            )
        ).alias("at")
    )
    months = with_month(
        lookup_times.select(timestamp_micros("at").alias("date_and_time"))
    )
    time_buckets = lookup_times.select(
        *_JOIN_KEY, floor_divide("at", window_micros).alias("block")
    ).distinct()
    stored_events = (
        event_table.read()
        .filter(event_table.in_partitions_of(months))
        .withColumn("block", floor_divide(event_micros, window_micros))
    )
    return stored_events.join(time_buckets, [*_JOIN_KEY, "block"], "left_semi").select(
        new_events.columns
    )


def _match_first_finds(events: DataFrame) -> DataFrame:
    losses = events.filter("kind = 'loss'")
    finds = events.filter("kind = 'find'")
    nearest_finds = nearest_in_window(
        losses, finds, _JOIN_KEY, "date_and_time", timedelta(0), MATCH_WINDOW_AFTER
    )
    return nearest_finds.filter("candidates > 0").select(
        *LOSS_KEY, col("nearest_at").alias("first_found_at")
    )


def _earliest_alert_per_loss(alerts: DataFrame) -> DataFrame:
    return with_month(
        alerts.groupBy(*LOSS_KEY).agg(F.min("first_found_at").alias("first_found_at"))
    )
