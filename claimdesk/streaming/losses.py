"""Streaming queries over incoming loss report exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from claimdesk.functions.clock import truncate_to_hour, local_date
from claimdesk.operators.frames import filter_new_rows
from claimdesk.plans.current import CurrentSources
from claimdesk.plans.facts import append_loss_facts
from claimdesk.plans.stations import filter_unknown_stations, is_real_station
from claimdesk.plans.tables import LOSS_FACT
from claimdesk.scratch import materialize
from claimdesk.sinks.warehouse import Warehouse, compact_partitions
from claimdesk.sources.feeds import LOSS_FEED
from claimdesk.sources.landing import Landing
from claimdesk.sources.register import or_no_station
from claimdesk.streaming.batches import (
    MONTH_PARTITION,
    MicroBatch,
    start_stream,
    with_month,
)

UNKNOWN_STATION_TABLE = "losses_at_unknown_stations"
DISTINCT_TABLE = "distinct_losses"
HOURLY_TABLE = "hourly_station_losses"
SET_ASIDE_TABLE = "losses_set_aside"
MONITOR_TABLE = "export_quality"

USUAL_LAG_DAYS = 1
ALLOWED_LAG_DAYS = 30


def start_loss_facts(
    losses: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append incoming losses to the loss fact table, and losses at unknown stations to a quarantine table."""
    fact_table = LOSS_FACT.within(warehouse)
    quarantine_table = warehouse.table(UNKNOWN_STATION_TABLE)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(fact_table):
            append_loss_facts(fact_table, batch.rows, stations, readings, batch.notes)
        batch.append(
            quarantine_table,
            compact_partitions(filter_unknown_stations(batch.rows, stations)),
        )

    return start_stream(
        losses, warehouse, fact_table.name, process_batch, trigger_interval
    )


def start_distinct_losses(
    losses: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and append loss declarations, with no limit on how late a duplicate can arrive."""
    table = warehouse.table(DISTINCT_TABLE, MONTH_PARTITION)

    def process_batch(batch: MicroBatch) -> None:
        declarations = with_month(batch.rows.distinct())
        if table.exists():
            declarations = materialize(declarations)
            existing = table.read().filter(table.in_partitions_of(declarations))
            declarations = filter_new_rows(declarations, existing, LOSS_FEED.columns)
        batch.append(table, declarations)

    return start_stream(
        losses.select(LOSS_FEED.columns),
        warehouse,
        table.name,
        process_batch,
        trigger_interval,
    )


def start_hourly_counts(
    losses: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain loss counts per station and UTC hour. Quarantine rows that are undated, future-dated or too late.

    Lateness is measured against each row's export date rather than a watermark, so it is independent of batching.
    """
    counts_table = warehouse.table(HOURLY_TABLE, MONTH_PARTITION)
    quarantine_table = warehouse.table(SET_ASIDE_TABLE)
    has_valid_lag = coalesce(_lag_days().between(0, ALLOWED_LAG_DAYS), lit(False))

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return with_month(
            df.groupBy("station_id", "hour_start").agg(F.sum("losses").alias("losses")),
            "hour_start",
        )

    def process_batch(batch: MicroBatch) -> None:
        increments = batch.rows.filter(has_valid_lag).select(
            or_no_station().alias("station_id"),
            truncate_to_hour("date_and_time").alias("hour_start"),
            lit(1).alias("losses"),
        )
        batch.merge(counts_table, increments, aggregate_counts)
        batch.append(
            quarantine_table, compact_partitions(batch.rows.filter(~has_valid_lag))
        )

    return start_stream(
        losses, warehouse, counts_table.name, process_batch, trigger_interval
    )


def start_export_monitor(
    losses: DataFrame,
    stations: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain row counts per export: total, missing required fields, no station, unknown station and late.

    Each batch is aggregated by export and station ID before the join to the station register. The counts are
    merged into the month partitions of the batch's exports; no other partition is read or written.
    """
    table = warehouse.table(MONITOR_TABLE, MONTH_PARTITION)

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        totals = [
            F.sum(name).alias(name) for name in df.columns if name.startswith("n_")
        ]
        return df.groupBy("export_date", *MONTH_PARTITION).agg(
            *totals, F.max("max_lag_days").alias("max_lag_days")
        )

    def process_batch(batch: MicroBatch) -> None:
        batch.merge(table, _export_counts(batch.rows, stations), aggregate_metrics)

    return start_stream(losses, warehouse, table.name, process_batch, trigger_interval)


def stream_loss_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the exports that arrived since the last run into ``loss_declaration`` and return the table."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sources = CurrentSources(landing, warehouse)
    stations = materialize(sources.stations())
    readings = sources.readings()
    start_loss_facts(
        landing.stream("loss_reports"), stations, readings, warehouse
    ).awaitTermination()
    return LOSS_FACT.within(warehouse).read()


def stream_distinct_losses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new, deduplicated declarations to ``distinct_losses`` and return the table."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_distinct_losses(
        Landing(spark, data_dir).stream("loss_reports"), warehouse
    ).awaitTermination()
    return warehouse.table(DISTINCT_TABLE).read().drop(*MONTH_PARTITION)


def stream_hourly_station_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return ``hourly_station_losses``, accepting rows up to 30 days late."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_hourly_counts(
        Landing(spark, data_dir).stream("loss_reports"), warehouse
    ).awaitTermination()
    return warehouse.table(HOURLY_TABLE).read().drop(*MONTH_PARTITION)


def stream_export_monitor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return ``export_quality``, which holds completeness and lateness metrics for each export."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    start_export_monitor(
        landing.stream("loss_reports"), landing.stations(), warehouse
    ).awaitTermination()
    return warehouse.table(MONITOR_TABLE).read().drop(*MONTH_PARTITION)


def _export_counts(losses: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute data quality metrics per export and station ID."""
    is_incomplete = expr(
        " OR ".join(
            f"{field.name} IS NULL" for field in LOSS_FEED.fields if field.required
        )
    )
    counts = losses.groupBy("export_date", "station_id").agg(
        count("*").alias("n_rows"),
        count_if(is_incomplete).alias("n_missing_required"),
        count_if(_lag_days() > USUAL_LAG_DAYS).alias("n_late"),
        F.max(_lag_days()).alias("max_lag_days"),
    )
    return counts.join(
        stations.select("station_id", lit(True).alias("listed")), "station_id", "left"
    ).select(
        "export_date",
        trunc("export_date", "month").alias("month"),
        "n_rows",
        "n_missing_required",
        when(~is_real_station(), col("n_rows")).otherwise(0).alias("n_no_station"),
        when(is_real_station() & isnull("listed"), col("n_rows"))
        .otherwise(0)
        .alias("n_unknown_station"),
        "n_late",
        "max_lag_days",
    )


def _lag_days() -> Column:
    """Return the calendar days from a declaration to its export date, or null if it is undated."""
    return datediff("export_date", local_date("date_and_time"))
