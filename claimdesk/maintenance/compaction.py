"""Compaction of the small files that repeated appends leave in a partitioned table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, xxhash64

from claimdesk.functions.numbers import sum_if
from claimdesk.operators.frames import join_null_safe
from claimdesk.operators.quality import row_count
from claimdesk.scratch import materialize
from claimdesk.session import session_settings
from claimdesk.sinks.warehouse import WriteMode, Table
from claimdesk.sources.files import list_data_files

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) per partition, using only the file listing."""
    files = list_data_files(table.spark, table.folder)
    # An empty table has no directories to infer the partition columns from.
    files = files.withColumns(
        {
            c: lit(None).cast("string")
            for c in table.partition_by
            if c not in files.columns
        }
    )
    return files.groupBy(*table.partition_by).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite only the partitions whose average file size is under half the target size.

    File and task counts scale with partition size, so a large partition is never written by a single task.
    Large partitions are split by timestamp, if present, then by a hash of file name and row index, which is
    deterministic across retries and distributes even duplicate rows. Returns the result of
    ``get_partition_file_stats`` from before compaction.
    """
    if not table.partition_by:
        raise ValueError(f"Table {table.name} has no partitions to compact")
    table.finish_pending()
    stats_before = materialize(get_partition_file_stats(table))
    plan = stats_before.withColumn("_files", ceil(col("bytes") / target_bytes)).filter(
        (col("files") > col("_files"))
        & (col("bytes") / col("files") < target_bytes / 2)
    )
    totals = plan.agg(
        count("*"), F.sum("files"), F.sum("bytes"), sum_if(col("_files") > 1, "_files")
    )
    n_partitions, n_old_files, total_bytes, n_split_files = totals.first()
    if not n_partitions:
        log.info("table %s needs no compaction", table.name)
        return stats_before

    df = table.read().filter(table.in_partitions_of(plan))
    hashed = df.withColumn(
        "_place", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    is_large = table.in_partitions_of(plan.filter("_files > 1"))
    n_tasks = max(
        table.spark.sparkContext.defaultParallelism, total_bytes // target_bytes
    )
    repartitioned = hashed.filter(~is_large).repartition(n_tasks, *table.partition_by)
    if n_split_files:
        range_cols = [
            *table.partition_by,
            *{"date_and_time"}.intersection(df.columns),
            "_place",
        ]
        repartitioned = repartitioned.union(
            hashed.filter(is_large).repartitionByRange(n_split_files, *range_cols)
        )
    with session_settings(table.spark, {"spark.sql.files.maxRecordsPerFile": "0"}):
        staged = table.stage(repartitioned.select(df.columns), rebalance=False)

    staged.check([row_count(df.count())])
    table.commit(staged, WriteMode.REPLACE_PARTITIONS)
    log.info(
        "table %s: rewrote the %d files of %d partitions",
        table.name,
        n_old_files,
        n_partitions,
    )
    return stats_before


def compact_facts(table: Table) -> DataFrame:
    """Compact a fact table and return each partition's row count, time range and before/after file counts."""
    partition_cols = table.partition_by
    before = compact(table).select(*partition_cols, col("files").alias("files_before"))
    after = get_partition_file_stats(table).select(
        *partition_cols, col("files").alias("files_after")
    )
    row_stats = (
        table.read()
        .groupBy(*partition_cols)
        .agg(
            count("*").alias("row_count"),
            F.min("date_and_time").alias("first_time"),
            F.max("date_and_time").alias("last_time"),
        )
    )
    return join_null_safe(
        join_null_safe(row_stats, before, partition_cols), after, partition_cols
    )
