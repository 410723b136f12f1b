"""The two fact tables: declared losses and found objects."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from claimdesk.domain import OBJECT_KEY, TEMPERATURE_COLUMNS
from claimdesk.functions.recovery import delay_hours, corrected_recovery_time
from claimdesk.operators.keys import MAX_SAFE_ID, with_unique_id
from claimdesk.operators.quality import (
    Check,
    log_observed,
    minimum,
    observe,
    ordered_range,
)
from claimdesk.plans.current import CurrentSources
from claimdesk.plans.tables import FOUND_FACT, LOSS_FACT, PreparedTable
from claimdesk.plans.weather import with_weather
from claimdesk.session import task_count
from claimdesk.sinks.warehouse import (
    WriteMode,
    StagedWrite,
    Table,
    Warehouse,
    normalize_partition_values,
)
from claimdesk.sources.landing import Landing

# Minimum number of rows for a range partition to justify its own task.
_MIN_ROWS = 10_000


def loss_facts(
    losses: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    first_id: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one fact per declaration with a known or null station, adding a surrogate key and daily temperatures.

    ``keep`` lists additional source columns to pass through.
    """
    declarations = with_unique_id(
        losses.select(*OBJECT_KEY, *keep), LOSS_FACT.key, first_id
    )
    return with_weather(declarations, stations, readings).select(
        LOSS_FACT.key, *OBJECT_KEY, *TEMPERATURE_COLUMNS, *keep
    )


def found_facts(
    found: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    repairs: Observation | None = None,
) -> DataFrame:
    """Build one fact per found object, like ``loss_facts``, adding its corrected recovery time and delay in hours.

    ``repairs`` counts the corrected recovery times while the facts are computed, without an extra pass.
    """
    objects = with_unique_id(found.select(*OBJECT_KEY, "recovery_date"), FOUND_FACT.key)
    facts = with_weather(objects, stations, readings)
    if repairs is not None:
        facts = observe(facts, repairs, recovery_check())
    return facts.select(
        FOUND_FACT.key,
        *OBJECT_KEY,
        corrected_recovery_time().alias("recovery_date"),
        delay_hours().alias("delay_before_recovery"),
        *TEMPERATURE_COLUMNS,
    )


def recovery_check() -> Check:
    """Check that no object is recovered before it is recorded."""
    return ordered_range("date_and_time", "recovery_date")


def export_dates(losses: DataFrame) -> list[str]:
    """Return the distinct export dates of the declarations as sorted ISO strings."""
    return sorted(
        day.isoformat() for (day,) in losses.select("export_date").distinct().collect()
    )


def stage_by_time(table: Table, facts: DataFrame, n_rows: int) -> StagedWrite:
    """Stage loss facts with one file per small partition, splitting large partitions into files by time range.

    A backfill then only has to rewrite the files that overlap the affected dates.
    """
    range_cols = [*table.partition_by, "date_and_time", LOSS_FACT.key]
    n_cores = table.spark.sparkContext.defaultParallelism
    # Most partition directories fall in the few ranges covering low-volume stations, and the cost of a small
    # write scales with the number of directories.
    n_tasks = max(
        task_count(table.spark, n_rows), min(n_rows // _MIN_ROWS, 4 * n_cores)
    )
    repartitioned = normalize_partition_values(
        facts, table.partition_by
    ).repartitionByRange(n_tasks, *range_cols)
    return table.stage(repartitioned, rebalance=False)


def prepare_loss_facts(
    table: Table,
    losses: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    may_be_empty: bool = False,
) -> PreparedTable:
    """Stage and validate a full rebuild of the loss fact table.

    To support later appends, the table metadata records the maximum id and either the loaded export dates or,
    if the source has no export dates, a snapshot flag.
    """
    staged = stage_by_time(
        table, loss_facts(losses, stations, readings), losses.count()
    )
    metrics = LOSS_FACT.enforce(
        staged.rows, _id_headroom_check(), may_be_empty=may_be_empty
    )
    source_metadata = (
        {"export_dates": export_dates(losses)}
        if "export_date" in losses.columns
        else {"snapshot": True}
    )
    return PreparedTable(
        table,
        staged,
        metrics["non_empty"],
        {**source_metadata, "last_id": metrics["max"]},
    )


def append_loss_facts(
    table: Table,
    losses: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    metadata: Mapping | None = None,
    keep: Sequence[str] = (),
) -> None:
    """Atomically append declarations to the loss fact table, leaving existing rows unchanged.

    The table metadata tracks the maximum id as a high-water mark. New ids that are unique within the batch and
    above that mark are unique across the table, so validation cost depends only on the batch size.
    """
    last_id = _get_max_id(table)
    staged = stage_by_time(
        table, loss_facts(losses, stations, readings, last_id + 1, keep), losses.count()
    )
    if not staged.rows.isEmpty():
        last_id = LOSS_FACT.enforce(
            staged.rows, minimum("lowest", above=last_id), _id_headroom_check()
        )["max"]
    table.commit(staged, WriteMode.APPEND, {**(metadata or {}), "last_id": last_id})


def prepare_found_facts(
    table: Table,
    found: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    may_be_empty: bool = False,
) -> PreparedTable:
    """Stage and validate a full rebuild of the found-object fact table, and log the number of repaired rows."""
    repairs = Observation()
    staged = table.stage(found_facts(found, stations, readings, repairs))
    metrics = FOUND_FACT.enforce(staged.rows, may_be_empty=may_be_empty)
    if metrics["non_empty"]:
        log_observed(repairs, table.name)
    return PreparedTable(table, staged, metrics["non_empty"])


def get_or_create_loss_facts(landing: Landing, warehouse: Warehouse) -> Table:
    """Return the loss fact table, building it from the landing tables if it doesn't exist."""
    table = LOSS_FACT.within(warehouse)
    losses = landing["loss_reports"]
    if not table.exists():
        sources = CurrentSources(landing, warehouse)
        prepare_loss_facts(
            table, losses, sources.stations(), sources.readings(), may_be_empty=True
        ).publish()
    return table


def build_loss_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build, validate, publish and return the ``loss_declaration`` table."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = LOSS_FACT.within(warehouse)
    sources = CurrentSources(landing, warehouse)
    prepare_loss_facts(
        table, landing["loss_reports"], sources.stations(), sources.readings()
    ).publish()
    return table.read()


def build_found_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build, validate, publish and return the ``declared_and_found`` table."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    table = FOUND_FACT.within(warehouse)
    sources = CurrentSources(landing, warehouse)
    prepare_found_facts(
        table, sources.objects(), sources.stations(), sources.readings()
    ).publish()
    return table.read()


def _id_headroom_check() -> Check:
    """Check that ids stay below ``MAX_SAFE_ID``. Reports the maximum id, or -1 if there is none."""
    return Check(
        "max", coalesce(F.max("highest"), lit(-1)), lambda max_id: max_id < MAX_SAFE_ID
    )


def _get_max_id(table: Table) -> int:
    """Return the maximum stored id, or -1 if there is none. Only tables written by another tool need a scan."""
    last_id = table.notes().get("last_id")
    if last_id is None and table.exists():
        last_id = table.read().groupBy().max(LOSS_FACT.key).first()[0]
    return -1 if last_id is None else last_id
