"""Checksum-based reconciliation of two large DataFrames, without shuffling their rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from claimdesk.functions.numbers import row_hash, sum_if
from claimdesk.operators.frames import union_labelled


def compare_groups(
    expected: DataFrame, actual: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return ``expected_rows``, ``actual_rows`` and a ``verdict`` per group, comparing the columns of ``expected``.

    The verdict is ``rows_missing``, ``rows_surplus``, ``values_differ`` or ``same``. A group's checksum is
    the sum of its 64-bit row hashes. It is order-independent and, unlike with XOR, duplicates don't cancel out.
    """
    columns = expected.columns
    combined = union_labelled(
        {"expected": expected, "actual": actual.select(columns)}, "_side"
    )
    is_expected = col("_side") == "expected"
    row_checksum = row_hash(*columns).cast("decimal(20, 0)")
    group_stats = combined.groupBy(*by).agg(
        count_if(is_expected).alias("expected_rows"),
        count_if(~is_expected).alias("actual_rows"),
        (sum_if(is_expected, row_checksum) == sum_if(~is_expected, row_checksum)).alias(
            "_same"
        ),
    )
    count_diff = col("actual_rows") - col("expected_rows")
    verdict = (
        when(count_diff < 0, "rows_missing")
        .when(count_diff > 0, "rows_surplus")
        .when(~col("_same"), "values_differ")
        .otherwise("same")
    )
    return group_stats.withColumn("verdict", verdict).drop("_same")
