"""Timestamp sets encoded as bitmaps, with one row per minute and one bit per second.

Nearly all timestamps in a feed are distinct, so grouping by them would buffer and shuffle a row for each. Grouping
by minute reduces the cardinality. The encoding is lossless: timestamps with different fractional seconds get
different minute keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    zeroifnull,
)

from claimdesk.functions.numbers import bit_mask

_SECONDS_PER_MINUTE = 60
_MICROS_PER_SECOND = 1_000_000


def second_of(timestamp: Column | str) -> Column:
    """Return a timestamp's second within its minute, or 0 for null."""
    return zeroifnull(pmod(unix_seconds(timestamp), _SECONDS_PER_MINUTE)).cast("int")


def minute_of(timestamp: Column | str) -> Column:
    """Return a timestamp's minute key: its Unix microseconds minus the whole seconds from ``second_of``."""
    return unix_micros(timestamp) - second_of(timestamp) * _MICROS_PER_SECOND


def build_minute_bitmaps(rows: DataFrame, column: str, *group_by: str) -> DataFrame:
    """Aggregate by ``minute`` and ``group_by`` into a bitmap of the ``seconds`` present and a ``rows`` count."""
    bitmap = bit_or(bit_mask(second_of(column))).alias("seconds")
    return rows.groupBy(minute_of(column).alias("minute"), *group_by).agg(
        bitmap, count("*").alias("rows")
    )


def join_on_timestamp(
    rows: DataFrame, lookup: DataFrame, column: str, *value_columns: str
) -> DataFrame:
    """Left join ``value_columns`` from a lookup with unique timestamps. The lookup is shuffled only as minute bitmaps."""
    condition = (minute_of(column) == col("minute")) & (
        getbit("seconds", second_of(column)) == 1
    )
    return rows.join(
        build_minute_bitmaps(lookup, column, *value_columns), condition, "left"
    ).select(*rows.columns, *value_columns)


def distinct_timestamps(rows: DataFrame, column: str, n_partitions: int) -> DataFrame:
    """Return a column's distinct timestamps, including null, range-partitioned by time into ``n_partitions``."""
    bitmaps = (
        build_minute_bitmaps(rows, column)
        .repartitionByRange(n_partitions, "minute")
        .sortWithinPartitions("minute")
    )
    seconds = bitmaps.withColumn(
        "second", explode(sequence(lit(0), lit(_SECONDS_PER_MINUTE - 1)))
    )
    timestamp = timestamp_micros(col("minute") + col("second") * _MICROS_PER_SECOND)
    return seconds.filter(getbit("seconds", "second") == 1).select(
        timestamp.alias(column)
    )
