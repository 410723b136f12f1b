"""Exact percentiles per group, without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, when

from claimdesk.functions.numbers import floor_divide
from claimdesk.operators.frames import join_null_safe
from claimdesk.scratch import materialize


def exact_percentiles(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    bucket_width: int,
) -> DataFrame:
    """Compute an integer column's non-null count, ``n``, and percentiles, ``p<percentile>``, for each key.

    Uses the nearest-rank method: percentile p is the smallest value with at least p% of the values at or below
    it. The first pass builds a histogram to find the bucket containing each percentile. The second pass counts
    the values in only those buckets. Each window partition therefore holds either a key's buckets or one
    bucket's distinct values, never the key's raw rows.
    """
    bucketed = df.filter(isnotnull(value_col)).select(
        *key, value_col, floor_divide(value_col, bucket_width).alias("bucket")
    )
    count, rank = col("count"), col("rank")

    key_window = Window.partitionBy(*key)
    histogram = bucketed.groupBy(*key, "bucket").count()
    histogram = histogram.withColumns(
        {
            "n": F.sum(count).over(key_window),
            "below": F.sum(count).over(key_window.orderBy("bucket")) - count,
        }
    )
    target_rank = floor_divide(col("n") * col("percent") + 99, 100)
    target_buckets = materialize(
        histogram.withColumn("percent", explode(lit(list(percentiles))))
        .withColumn("rank", target_rank - col("below"))
        .filter(rank.between(1, count))
        .select(*key, "bucket", "n", "percent", "rank")
    )

    value_counts = (
        join_null_safe(bucketed, target_buckets, [*key, "bucket"])
        .groupBy(*key, "n", "percent", "rank", value_col)
        .count()
    )
    rank_reached = (
        F.sum(count).over(Window.partitionBy(*key, "percent").orderBy(value_col))
        >= rank
    )
    agg_exprs = [
        F.min(when(col("percent") == p, col(value_col))).alias(f"p{p}")
        for p in percentiles
    ]
    return (
        value_counts.withColumn("reached", rank_reached)
        .filter("reached")
        .groupBy(*key, "n")
        .agg(*agg_exprs)
    )
