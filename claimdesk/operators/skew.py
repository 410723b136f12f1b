"""A skew join that salts hot keys in proportion to their row counts.

Spark's built-in skew handling is based on compressed size, so it misses large groups of identical rows, and it
cannot split a full outer join at all.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from claimdesk.operators.frames import join_null_safe, union_all
from claimdesk.operators.keys import with_unique_id
from claimdesk.scratch import checkpoint
from claimdesk.session import task_count

SALT = "salt"

# Approximate number of sampled rows per task and per salt. Each salt covers a quarter of a task's target rows.
_SAMPLE_PER_TASK = 100
_SAMPLE_PER_SALT = 25


def salted_outer_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Perform a null-safe full outer join with a lookup that has one row per key. Join key columns appear once.

    Each hot key is salted in proportion to its row count, and its lookup row is replicated for every salt.
    Salt counts are estimated from a sample, but the result is exact. The output includes the ``salt`` column,
    which is 0 for all other keys. Both sides are range-partitioned by key and salt, so the result can be written
    in key order without another shuffle.

    ``df`` must come directly from a file scan, so that salting is deterministic across task retries.
    """
    n_rows = df.count()
    n_tasks = task_count(df.sparkSession, n_rows + lookup.count())

    sample = df.select(*key).sample(
        min(1.0, n_tasks * _SAMPLE_PER_TASK / max(n_rows, 1)), seed=0
    )
    hot_keys = (
        sample.groupBy(*key)
        .agg(floor(count("*") / _SAMPLE_PER_SALT).alias("_salts"))
        .filter("_salts > 1")
    )
    # Safe to broadcast: a hot key takes at least half a task's sample, so there are at most about two per task.
    hot_keys = broadcast(checkpoint(hot_keys))

    n_salts = coalesce("_salts", lit(1))
    salted = join_null_safe(with_unique_id(df, "_row"), hot_keys, key, "left")
    salted = salted.select(*df.columns, pmod(xxhash64("_row"), n_salts).alias(SALT))
    lookup_structs = lookup.select(
        *key, struct(*lookup.drop(*key).columns).alias("_lookup")
    )
    replicated = join_null_safe(lookup_structs, hot_keys, key, "left").withColumn(
        SALT, explode(sequence(lit(0), n_salts - 1))
    )

    window = Window.partitionBy(*key, SALT)
    match_cols = {
        "_met": first("_lookup", ignorenulls=True).over(window),
        "_alone": count("*").over(window) == 1,
    }
    joined = (
        union_all([salted, replicated])
        .repartitionByRange(n_tasks, *key, SALT)
        .withColumns(match_cols)
    )
    # A hot key always has rows in df, so unmatched replicas of its lookup row must be dropped.
    result = joined.filter(isnull("_lookup") | (col("_alone") & isnull("_salts")))
    return result.select(*key, SALT, *df.drop(*key).columns, "_met.*")
