"""Surrogate keys for records that have no id."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from claimdesk.functions.numbers import bigint_array
from claimdesk.scratch import materialize
from claimdesk.session import task_count

# monotonically_increasing_id() stores the row's position in the lower 33 bits and the partition id in the upper bits.
_POSITION_BITS = 33

# Ids below this limit leave headroom for another load with any realistic number of partitions.
MAX_SAFE_ID = 2**62


def with_unique_id(rows: DataFrame, id_column: str, first: int = 0) -> DataFrame:
    """Add unique, non-consecutive ids from ``first`` upwards, without a shuffle.

    Apply this directly after a file scan, so that a retried task numbers the same rows in the same order.
    That is not guaranteed after a shuffle.
    """
    return rows.withColumn(id_column, monotonically_increasing_id() + first)


def with_row_number(
    rows: DataFrame, id_column: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add consecutive ids starting at 1, in the given sort order.

    A global ``row_number`` would move the whole table into one partition. Instead, rows are range-partitioned
    and numbered within each partition, then offset by the sizes of the preceding partitions. A tie-breaker
    lets a large group of equal rows span multiple partitions. The partitions are materialized because their
    boundaries are sampled and could change on recomputation. Only one row count per partition is collected
    to the driver.
    """
    total_order = [*order_by, "_tie"]
    # Without an explicit count, Spark would coalesce partitions of equal rows because they compress so well.
    n_partitions = task_count(rows.sparkSession, rows.count())
    sorted_rows = (
        with_unique_id(rows, "_tie")
        .repartitionByRange(n_partitions, *total_order)
        .sortWithinPartitions(*total_order)
    )
    position = monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)
    partitioned = materialize(
        sorted_rows.select(
            *rows.columns,
            spark_partition_id().alias("_range"),
            position.alias("_position")
        )
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    offset = get(bigint_array(offsets), "_range")
    return partitioned.select(
        (offset + col("_position")).alias(id_column), *rows.columns
    )
