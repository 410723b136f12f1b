"""Found-object updates: upsert them into the current state, or track them as SCD Type 2 history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from claimdesk.domain import OBJECT_KEY
from claimdesk.functions.clock import local_month
from claimdesk.functions.recovery import delay_hours, corrected_recovery_time
from claimdesk.operators.frames import first_per_key, union_all
from claimdesk.operators.skew import SALT, salted_outer_join
from claimdesk.scratch import materialize
from claimdesk.sinks.versions import VersionStore
from claimdesk.sinks.warehouse import Warehouse, in_partitions_of
from claimdesk.sources.feeds import FOUND_FEED
from claimdesk.sources.landing import Landing

MERGED_TABLE = "found_objects_merged"
HISTORY_TABLE = "recovery_history"
_UPDATE_COLUMNS = ("recovery_date", "version")
_VERSION_TYPE = "struct<published_at: timestamp_ltz, update_id: bigint>"


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per object by ``published_at``, breaking ties by highest ``update_id``."""
    return first_per_key(updates, OBJECT_KEY, [desc("published_at"), desc("update_id")])


def apply_latest_updates(objects: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest updates to a snapshot or to previously merged objects. The result keeps a ``salt`` column.

    An update sets or clears the recovery time of every row matching its natural key, or is inserted if none match.
    ``change`` records the effect of the last update applied to a row. Rows store that update's ``version``,
    so replaying it or an older update is a no-op. Each task processes one contiguous time range.
    """
    version = struct("published_at", "update_id").alias("version")
    latest = materialize(
        get_latest_updates(updates).select(*FOUND_FEED.columns, version)
    )
    if "version" in objects.columns:
        objects = objects.withColumn("recovery_date", col("recovery_as_sent"))
    else:
        objects = objects.withColumns(
            {"version": lit(None).cast(_VERSION_TYPE), "change": lit("unchanged")}
        )
    derived_cols = {
        "recovery_as_sent": col("recovery_date"),
        "recovery_date": corrected_recovery_time(),
        "delay_before_recovery": delay_hours(),
        "month": local_month("date_and_time"),
    }
    return _upsert_objects(
        objects.select(*latest.columns, "change"), latest
    ).withColumns(derived_cols)


def merge_updates(
    warehouse: Warehouse, updates: DataFrame, snapshot: DataFrame, afresh: bool = False
) -> DataFrame:
    """Publish and return the next version of the merged table, which starts from ``snapshot`` if new or ``afresh``.

    An object's month never changes, so unaffected month partitions are reused from the previous version.
    """
    store = VersionStore(warehouse, MERGED_TABLE)
    version = store.latest_number()
    previous = (
        store.open(version).tables[MERGED_TABLE] if version and not afresh else None
    )
    if previous:
        months = updates.select(local_month("date_and_time").alias("month"))
        snapshot = store.read(previous).filter(in_partitions_of(months, ["month"]))
    staged = store.write(
        apply_latest_updates(snapshot, updates).drop(SALT), ["month"], rebalance=False
    )
    return store.publish(
        {MERGED_TABLE: staged.over(previous) if previous else staged}, after=version
    )[MERGED_TABLE]


def compute_recovery_versions(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per object and period with the same (possibly null) recovery time.

    ``change`` records what started the version: the ``snapshot`` (null ``valid_from``), or an update marked ``held``
    (first seen, without a recovery), ``entered``, ``corrected`` or ``withdrawn``. ``valid_to`` is the next version's
    publication time, if any. The snapshot is deduplicated to the latest recovery per key, and updates to the last
    per key and publication, so the window has at most one row per object and publication.
    """
    baseline = snapshot.groupBy(*OBJECT_KEY).agg(
        F.max("recovery_date").alias("recovery_date")
    )
    published = union_all(
        [
            baseline,
            first_per_key(updates, [*OBJECT_KEY, "published_at"], [desc("update_id")]),
        ]
    )
    window = Window.partitionBy(*OBJECT_KEY).orderBy("published_at")
    recovery = col("recovery_date")
    prev_recovery = lag("recovery_date").over(window)
    change_type = (
        when(isnull("published_at"), "snapshot")
        .when(recovery.isNotNull() & prev_recovery.isNull(), "entered")
        .when(recovery.isNull() & prev_recovery.isNotNull(), "withdrawn")
        .when(recovery != prev_recovery, "corrected")
        .when(row_number().over(window) == 1, "held")
    )
    changes = published.withColumn("change", change_type).filter(isnotnull("change"))
    return changes.select(
        *OBJECT_KEY,
        row_number().over(window).alias("version"),
        col("published_at").alias("valid_from"),
        lead("published_at").over(window).alias("valid_to"),
        recovery,
        "change",
    )


def merge_found_updates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Set, correct or clear recovery times, insert new objects, and return the merged table."""
    landing = Landing(spark, data_dir)
    merged = merge_updates(
        Warehouse(spark, warehouse_dir),
        landing["found_updates"],
        landing["found_objects"],
    )
    return merged.select(
        *OBJECT_KEY, "recovery_date", "delay_before_recovery", "change"
    )


def recovery_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish and return ``recovery_history``, which supports point-in-time queries on recoveries."""
    landing = Landing(spark, data_dir)
    table = Warehouse(spark, warehouse_dir).table(HISTORY_TABLE)
    table.write(
        compute_recovery_versions(landing["found_objects"], landing["found_updates"])
    )
    return table.read()


def _upsert_objects(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Update existing rows where the matching update has a newer version, and insert new objects."""
    value_cols = [name for name in updates.columns if name not in OBJECT_KEY]
    joined = salted_outer_join(
        existing,
        updates.select(*OBJECT_KEY, struct(*value_cols).alias("sent")),
        OBJECT_KEY,
    )

    update, is_new = col("sent"), isnull("change")
    should_apply = update.isNotNull() & (
        isnull("version") | (update["version"] > col("version"))
    )
    change_type = (
        when(is_new, "inserted")
        .when(update["recovery_date"].eqNullSafe(col("recovery_date")), "unchanged")
        .otherwise("updated")
    )
    new_values = {
        name: when(should_apply if name in _UPDATE_COLUMNS else is_new, update[name])
        for name in value_cols
    }
    new_values["change"] = when(should_apply, change_type)
    return joined.withColumns(
        {name: value.otherwise(col(name)) for name, value in new_values.items()}
    )
