"""Builders for dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    dayname,
    dayofmonth,
    explode,
    month,
    weekofyear,
    year,
)
from pyspark.sql.types import DataType, NumericType, StringType

from claimdesk.domain import NETWORK_TIMEZONE
from claimdesk.functions.clock import local_date, local_hour
from claimdesk.operators.frames import literal_frame


def with_default_member(
    dimension: DataFrame, string_default: str, numeric_default: int
) -> DataFrame:
    """Append the default member that unmatched fact rows reference, using the dimension's schema.

    The row has ``string_default`` in string columns, ``numeric_default`` in numeric columns and null elsewhere.
    """

    def get_default(data_type: DataType) -> str | int | None:
        if isinstance(data_type, StringType):
            return string_default
        return numeric_default if isinstance(data_type, NumericType) else None

    default_row = [get_default(field.dataType) for field in dimension.schema]
    return dimension.unionByName(
        literal_frame(dimension.sparkSession, [default_row], dimension.schema)
    )


def stack_columns(rows: DataFrame, columns: list[str], output_column: str) -> DataFrame:
    """Unpivot several columns into one, in a single scan. Nulls are kept."""
    return rows.select(explode(array(*columns)).alias(output_column))


def with_calendar(
    timestamps: DataFrame, column: str, timezone: str = NETWORK_TIMEZONE
) -> DataFrame:
    """Add the local hour, day of month, ISO week, month, calendar year and English weekday."""
    date = col("_date")
    date_parts = {
        "hour": local_hour(column, timezone),
        "day": dayofmonth(date),
        "week": weekofyear(date),
        "month": month(date),
        "year": year(date),
        "weekday": dayname(date),
    }
    return (
        timestamps.withColumn("_date", local_date(column, timezone))
        .withColumns(date_parts)
        .drop("_date")
    )
