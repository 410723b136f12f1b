"""One-to-one record linkage between losses and found objects, which the source feeds do not provide.

Within each station and nature, losses are matched greedily in time order: each takes the earliest unmatched
object in its match window. A naive implementation loops over each key sequentially, so a hot key would cause
a straggler task. This module computes the same result in parallel.

Index a key's objects in order. The candidates for a loss are the half-open range ``[expired, arrived)``.
The loop's only state is a pointer to the next unmatched object, which ``n`` identical losses advance to

    min(max(pointer, expired) + n, arrived).

Split time into blocks of one match window each. No object can arrive and expire in the same block, so the
pointer after ``served`` losses of the block has the closed form

    served + min(max(entry, floor), ceiling),

where ``entry`` is the pointer at the start of the block, ``floor`` is the running maximum of ``expired`` minus
the number of preceding losses, and ``ceiling`` is the running minimum of ``arrived - served``. Each block
therefore reduces to three numbers, a short scan over a key's blocks yields every ``entry``, and window
functions do the rest.

The same formula holds from any point within a block, so skewed blocks are split into parts by event count.
Each part starts from the totals and pointer of the preceding parts, which limits a window partition to one part.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from claimdesk.domain import LOSS_KEY
from claimdesk.functions.clock import to_micros
from claimdesk.functions.numbers import floor_divide, clip_lower, sum_or_zero
from claimdesk.matching.candidates import MATCH_WINDOW_AFTER, MATCH_WINDOW_BEFORE
from claimdesk.operators.frames import repeat_rows, union_all, filter_not_null
from claimdesk.scratch import materialize
from claimdesk.session import task_count
from claimdesk.sinks.warehouse import Warehouse
from claimdesk.sources.landing import Landing

LINKED_TABLE = "lost_found_recovered"

EVENTS_PER_PART = 250_000
_EVENTS_PER_TASK = 2 * EVENTS_PER_PART

_MATCH_KEY = ["station_id", "property_nature"]
_BLOCK_KEY = ["block", *_MATCH_KEY]
_PART_KEY = [*_BLOCK_KEY, "part"]
_MATCH_WINDOW_MICROS = to_micros(MATCH_WINDOW_BEFORE + MATCH_WINDOW_AFTER)

# Event kinds, in tie-break order for equal timestamps. This order makes both match window bounds inclusive.
_ARRIVAL, _LOSS, _EXPIRY = 0, 1, 2


def compute_link_counts(
    losses: DataFrame, found: DataFrame, part_events: int = EVENTS_PER_PART
) -> DataFrame:
    """Return losses that have a time, station and nature, with the matched ``found_at`` and ``recovery_date``.

    Identical losses that match identical objects, or no object, are collapsed into rows with a ``copies`` count.
    """
    # Keys are never null, but the explicit filter gives both join sides the same plan, so they reuse one shuffle.
    events = filter_not_null(partition_events(losses, found, part_events), *_PART_KEY)
    running_counts = _with_running_counts(
        events.repartition(
            task_count(events.sparkSession, events.count(), _EVENTS_PER_TASK),
            *_PART_KEY,
        )
    )
    ranges = materialize(
        _assign_object_ranges(
            running_counts.join(_compute_part_offsets(running_counts), _PART_KEY)
        )
    )
    unmatched_count = col("n") - (col("end") - col("start"))
    unmatched_losses = ranges.filter("is_loss").select(
        *LOSS_KEY, unmatched_count.alias("copies")
    )
    links = union_all([_match_ranges(ranges, part_events), unmatched_losses]).filter(
        "copies > 0"
    )
    return links.withColumn("recovery_date", clip_lower("recovery_date", "found_at"))


def partition_events(
    losses: DataFrame, found: DataFrame, part_events: int = EVENTS_PER_PART
) -> DataFrame:
    """Build the event timeline, splitting skewed blocks into one ``part`` per roughly ``part_events`` events.

    Every other block is a single part, so only events in skewed blocks are sorted and rewritten.
    """
    events = materialize(_build_event_timeline(losses, found))
    skewed_blocks = materialize(
        events.groupBy(*_BLOCK_KEY).count().filter(col("count") > part_events)
    )
    num_partitions = max(
        skewed_blocks.agg(sum_or_zero("count")).first()[0] // part_events, 1
    )
    skewed_events = events.join(
        skewed_blocks, _BLOCK_KEY, "left_semi"
    ).repartitionByRange(num_partitions, *_BLOCK_KEY, *_event_sort_order())
    split_events = materialize(skewed_events.withColumn("part", spark_partition_id()))
    return union_all(
        [
            events.join(skewed_blocks, _BLOCK_KEY, "left_anti").withColumn(
                "part", lit(0)
            ),
            split_events,
        ]
    )


def link_losses_to_objects(
    losses: DataFrame, found: DataFrame, part_events: int = EVENTS_PER_PART
) -> DataFrame:
    """Return one row per loss, with the matched object's found and recovery times and an ``outcome``.

    The outcome is ``unlinkable`` (missing time, station or nature), ``not_found``, ``found`` or ``recovered``.
    Ties between objects found at the same time are broken by earliest recovery.
    """
    outcome = (
        when(isnull("found_at"), "not_found")
        .when(isnull("recovery_date"), "found")
        .otherwise("recovered")
    )
    linked = repeat_rows(
        compute_link_counts(losses, found, part_events), "copies"
    ).withColumn("outcome", outcome)
    unlinkable = losses.filter(" OR ".join(f"{name} IS NULL" for name in LOSS_KEY))
    return union_all(
        [linked, unlinkable.select(*LOSS_KEY, lit("unlinkable").alias("outcome"))]
    )


def link_losses_to_found(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish and return ``lost_found_recovered``, which links each loss to at most one found object."""
    landing = Landing(spark, data_dir)
    table = Warehouse(spark, warehouse_dir).table(LINKED_TABLE)
    table.write(
        link_losses_to_objects(landing["loss_reports"], landing["found_objects"])
    )
    return table.read()


def _build_event_timeline(losses: DataFrame, found: DataFrame) -> DataFrame:
    """Combine losses and objects into one timeline split into blocks, with ``n`` identical events per row.

    An object arrives at the earliest loss time it can match and expires at the latest. The two events are one
    match window apart, so the object arrives in one block and carries over to the next, where it expires.
    """
    records = union_all(
        [
            losses.select(*LOSS_KEY, lit(True).alias("is_loss")),
            found.select(*LOSS_KEY, lit(False).alias("is_loss"), "recovery_date"),
        ]
    )
    record_counts = (
        filter_not_null(records, *LOSS_KEY)
        .groupBy(*records.columns)
        .agg(count("*").alias("n"))
    )
    kinds = when(col("is_loss"), lit([_LOSS])).otherwise(lit([_ARRIVAL, _EXPIRY]))
    return (
        record_counts.withColumn("kind", explode(kinds))
        .select(
            *_MATCH_KEY,
            "kind",
            "n",
            "recovery_date",
            (unix_micros("date_and_time") + _shift()).alias("at"),
        )
        .withColumn("block", floor_divide("at", _MATCH_WINDOW_MICROS))
    )


def _shift() -> Column:
    """Return the offset in microseconds from a record's timestamp to its event time."""
    kind = col("kind")
    return (
        when(kind == _ARRIVAL, -to_micros(MATCH_WINDOW_AFTER))
        .when(kind == _EXPIRY, to_micros(MATCH_WINDOW_BEFORE))
        .otherwise(0)
    )


def _count_events(kind: int) -> Column:
    return F.sum(when(col("kind") == kind, col("n")).otherwise(0))


def _event_sort_order() -> list[Column]:
    return [col("at"), col("kind"), asc_nulls_last("recovery_date")]


def _running_window(end_offset: int) -> WindowSpec:
    """Return a window over a part's events in processing order, from the first row to ``end_offset``."""
    return (
        Window.partitionBy(*_PART_KEY)
        .orderBy(*_event_sort_order())
        .rowsBetween(Window.unboundedPreceding, end_offset)
    )


def _with_running_counts(events: DataFrame) -> DataFrame:
    """Add running counts per part and each loss's contribution to ``floor`` and ``ceiling``."""
    kinds = {"arrived": _ARRIVAL, "expired": _EXPIRY, "served": _LOSS}
    running_counts = events.withColumns(
        {
            name: _count_events(kind).over(_running_window(0))
            for name, kind in kinds.items()
        }
    )
    is_loss = col("kind") == _LOSS
    served = col("served")
    return running_counts.withColumns(
        {
            "floor": when(is_loss, col("expired") - (served - col("n"))),
            "ceiling": when(is_loss, col("arrived") - served),
        }
    )


def _compute_pointer(
    served: Column, entry: Column, floor: Column, ceiling: Column
) -> Column:
    return served + least(greatest(entry, floor), ceiling)


def _compute_part_offsets(running_counts: DataFrame) -> DataFrame:
    """Compute each part's starting pointer and the number of its block's objects that arrived and expired before it.

    ``block_entry`` and ``block_exit`` are the pointer at the block's start and end. Blocks with no losses are dropped.
    """
    totals = [
        F.max(name).alias(name) for name in ("arrived", "expired", "served", "floor")
    ]
    parts = running_counts.groupBy(*_PART_KEY).agg(
        *totals, F.min("ceiling").alias("ceiling")
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("part")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carried_in = F.sum("expired").over(full_window)
    arrived, expired, served = (
        zeroifnull(F.sum(name).over(preceding_window))
        for name in ("arrived", "expired", "served")
    )
    rebased_parts = parts.select(
        *_PART_KEY,
        carried_in.alias("carried_in"),
        (carried_in + arrived).alias("arrived_before"),
        expired.alias("expired_before"),
        served.alias("served_before"),
        (col("served") + served).alias("served"),
        (col("floor") + expired - served).alias("floor"),
        (col("ceiling") + carried_in + arrived - served).alias("ceiling"),
    )
    bounds = F.max("floor").over(preceding_window), F.min("ceiling").over(
        preceding_window
    )
    block_entry = zeroifnull("entry")
    loss_count = F.max("served").over(full_window)
    block_exit = _compute_pointer(
        loss_count,
        block_entry,
        F.max("floor").over(full_window),
        F.min("ceiling").over(full_window),
    )
    offsets = rebased_parts.join(_entries(rebased_parts), _BLOCK_KEY, "left").select(
        *_PART_KEY,
        "arrived_before",
        "expired_before",
        _compute_pointer(col("served_before"), block_entry, *bounds).alias("entry"),
        block_entry.alias("block_entry"),
        when(loss_count > 0, block_exit).alias("block_exit"),
    )
    return filter_not_null(offsets, "block_exit")


def _entries(parts: DataFrame) -> DataFrame:
    """Compute each block's ``entry`` pointer: the number of carried-over objects that are already matched.

    This is the only sequential step. Each key's array holds at most one element per four days.
    """
    block_summaries = parts.groupBy(*_BLOCK_KEY).agg(
        F.max("served").alias("served"),
        F.max("floor").alias("floor"),
        F.min("ceiling").alias("ceiling"),
        F.max("carried_in").alias("carried_in"),
    )
    can_match_new_objects = col("served") + col("ceiling") > col("carried_in")
    sorted_blocks = sort_array(
        collect_list(struct("block", "served", "floor", "ceiling", "carried_in"))
    )

    def append_next_entry(entries: Column, block: Column) -> Column:
        last = try_element_at(entries, lit(-1))
        entry = when(last["block"] == block["block"], last["entry"]).otherwise(0)
        new_objects_matched = (
            _compute_pointer(block["served"], entry, block["floor"], block["ceiling"])
            - block["carried_in"]
        )
        next_block = block["block"] + 1
        next_entry = greatest(new_objects_matched, lit(0))
        return concat(
            entries, array(struct(next_block.alias("block"), next_entry.alias("entry")))
        )

    empty_entries = array().cast("array<struct<block: bigint, entry: bigint>>")
    blocks_by_key = (
        block_summaries.filter(can_match_new_objects)
        .groupBy(*_MATCH_KEY)
        .agg(sorted_blocks.alias("blocks"))
    )
    return blocks_by_key.select(
        *_MATCH_KEY, inline(aggregate("blocks", empty_entries, append_next_entry))
    )


def _assign_object_ranges(events: DataFrame) -> DataFrame:
    """Assign each event a range ``[start, end)`` of object indices: a loss's matches, or an object's own indices.

    Objects that the pointer does not pass within a block cannot be matched in that block and are dropped.
    """
    kind = col("kind")
    n = col("n")
    served = col("served")
    entry = col("entry")
    arrived = col("arrived_before")
    expired = col("expired_before")
    floor = expired + F.max("floor").over(_running_window(0))
    match_start = _compute_pointer(
        served - n, entry, floor, arrived + F.min("ceiling").over(_running_window(-1))
    )
    match_end = _compute_pointer(
        served, entry, floor, arrived + F.min("ceiling").over(_running_window(0))
    )
    object_end = when(kind == _ARRIVAL, arrived + col("arrived")).otherwise(
        expired + col("expired")
    )
    ranges = events.select(
        *_BLOCK_KEY,
        n,
        (kind == _LOSS).alias("is_loss"),
        timestamp_micros(col("at") - _shift()).alias("date_and_time"),
        "recovery_date",
        when(kind == _LOSS, match_start).otherwise(object_end - n).alias("start"),
        when(kind == _LOSS, match_end).otherwise(object_end).alias("end"),
        (
            (object_end > col("block_entry")) & (object_end - n < col("block_exit"))
        ).alias("is_passed"),
    )
    return ranges.filter("is_loss OR is_passed").drop("is_passed")


def _match_ranges(ranges: DataFrame, bucket_size: int) -> DataFrame:
    """Intersect loss and object ranges to count the ``copies`` of each matched pair.

    A block's object indices are split into fixed-size buckets. With each bucket sorted by range start,
    an overlap is detected at the row of the range that starts later.
    """
    is_loss = col("is_loss")
    start = col("start")
    end = col("end")
    bucket = col("shelf")
    buckets = explode(
        sequence(floor_divide(start, bucket_size), floor_divide(end - 1, bucket_size))
    )
    clipped_bounds = {
        "start": greatest(start, bucket * bucket_size),
        "end": least(end, (bucket + 1) * bucket_size),
    }
    bucketed_ranges = (
        ranges.filter(end > start)
        .withColumn("shelf", buckets)
        .withColumns(clipped_bounds)
    )

    bucket_window = Window.partitionBy(*_BLOCK_KEY, bucket).orderBy(start, is_loss)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    record = struct("date_and_time", "recovery_date", "end")
    pairs = bucketed_ranges.select(
        *_MATCH_KEY,
        start,
        F.last(when(is_loss, record), ignorenulls=True)
        .over(running_window)
        .alias("loss"),
        F.last(when(~is_loss, record), ignorenulls=True)
        .over(running_window)
        .alias("object"),
    )
    return filter_not_null(pairs, "loss", "object").select(
        "loss.date_and_time",
        *_MATCH_KEY,
        col("object.date_and_time").alias("found_at"),
        "object.recovery_date",
        (least("loss.end", "object.end") - start).alias("copies"),
    )
