"""Time-window joins that avoid materializing the matching pairs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    last,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from claimdesk.functions.clock import to_micros
from claimdesk.functions.numbers import floor_divide
from claimdesk.operators.frames import union_all

# A block spans this many windows, so about one event in four is replicated to an adjacent block.
_WINDOWS_PER_BLOCK = 4


def nearest_in_window(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """For each distinct probe, count the events with the same key in its time window and find the nearest.

    The window extends ``before`` and ``after`` the probe's timestamp, inclusive. Key matching is null-safe; rows
    with a null timestamp are ignored. The result has the key, the timestamp, ``candidates`` and ``nearest_at``;
    ties go to the earlier event. If the events have a ``label`` column, the minimum label at the nearest timestamp
    is returned as ``nearest_label``.

    Probes and events are merged into one timeline with a row per key and timestamp. Each count is then the
    difference of two running totals. The timeline is partitioned into blocks that overlap by one window, so a hot
    key is spread over as many tasks as it has blocks.
    """
    before_us = to_micros(before)
    after_us = to_micros(after)
    label_cols = ["label"] if "label" in events.columns else []
    ts = unix_micros(time_col).alias("at")
    combined = union_all(
        [
            probes.select(ts, *key, lit(True).alias("probe")),
            events.select(ts, *key, lit(True).alias("event"), *label_cols),
        ]
    )
    timeline = (
        combined.filter(isnotnull("at"))
        .groupBy("at", *key)
        .agg(
            bool_or("probe").alias("probe"),
            count("event").alias("events"),
            *(F.min(c).alias(c) for c in label_cols),
        )
    )

    ts, has_events = col("at"), col("events") > 0
    block_length = max(before_us + after_us, 1) * _WINDOWS_PER_BLOCK
    first_block = floor_divide(
        when(has_events, ts - after_us).otherwise(ts), block_length
    )
    last_block = floor_divide(
        when(has_events, ts + before_us).otherwise(ts), block_length
    )
    blocks = timeline.withColumn("block", explode(sequence(first_block, last_block)))

    window = Window.partitionBy("block", *key).orderBy("at")
    count_through_end = F.sum("events").over(
        window.rangeBetween(Window.unboundedPreceding, after_us)
    )
    count_before_start = F.sum("events").over(
        window.rangeBetween(Window.unboundedPreceding, -before_us - 1)
    )
    windowed = blocks.withColumn(
        "event", when(has_events, struct("at", *label_cols))
    ).withColumns(
        {
            "candidates": count_through_end - coalesce(count_before_start, lit(0)),
            "earlier": last("event", ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "later": expr("lead(event) IGNORE NULLS").over(window),
        }
    )

    prev_gap = ts - col("earlier.at")
    next_gap = col("later.at") - ts
    prev_event = when(prev_gap <= before_us, col("earlier"))
    next_event = when(next_gap <= after_us, col("later"))
    nearest = when(next_gap < prev_gap, coalesce(next_event, prev_event)).otherwise(
        coalesce(prev_event, next_event)
    )
    in_primary_block = col("block") == floor_divide(ts, block_length)
    return windowed.filter(col("probe") & in_primary_block).select(
        *key,
        timestamp_micros(ts).alias(time_col),
        "candidates",
        timestamp_micros(nearest["at"]).alias("nearest_at"),
        *(nearest[name].alias("nearest_label") for name in label_cols),
    )
