"""Plain Parquet tables, updated with a write-audit-publish protocol based on atomic renames.

A table is an ordinary directory that any Parquet reader can open. Each write has three steps:

1. Spark writes the new rows to a staging directory under ``_commits``, which is not visible to readers.
2. Data quality checks run on the staged files. If one fails, the table is left unchanged.
3. A single rename marks the commit as pending, and its files are moved into the table. If the job stops
   during the moves, ``Table.read`` still returns the complete table and the next writer finishes the commit.

Replaced files are archived under ``_commits``; nothing is ever deleted. A table supports one writer at a time
and requires a file system with atomic renames. A read that runs while files are being moved fails on the
missing file and must be retried. If that is not acceptable, use ``claimdesk.sinks.versions``.
"""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from enum import Enum
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, nullif, substring_index
from pyspark.sql.types import StringType, StructType

from claimdesk.filesystem import FileSystem
from claimdesk.operators.quality import Check, enforce
from claimdesk.scratch import scratch_folder, unique_name
from claimdesk.session import SMALL_FILE_SETTINGS, session_settings
from claimdesk.sources.files import read_parquet

_METADATA_FILE = "_table.json"
_PARALLEL_MOVES = 8

# Spark's default INT96 timestamps have no statistics, which prevents data skipping on time filters.
_WRITE_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **SMALL_FILE_SETTINGS,
}

# Per-file overhead dominates a small write to many partitions, so it should still use all cores.
_PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    **_WRITE_SETTINGS,
}

_WRITE_OPTIONS = {
    # The data is mostly timestamps and IDs, which Snappy compresses poorly.
    "compression": "zstd",
    # Rows compress so well that a large file would otherwise be a single row group, readable by only one task.
    "parquet.block.row.count.limit": "1000000",
    # Avoid the checksum files Hadoop writes on local disks. Parquet pages have their own checksums.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class WriteMode(Enum):
    """Whether a write overwrites the whole table, overwrites only the affected partitions, or appends."""

    OVERWRITE = "overwrite"
    REPLACE_PARTITIONS = "replace_partitions"
    APPEND = "append"


@dataclass
class StagedWrite:
    """Data written to a staging directory but not yet committed to a table."""

    spark: SparkSession
    table_name: str
    folder: str
    schema: StructType
    base_version: int

    @cached_property
    def rows(self) -> DataFrame:
        """The rows as read back from the staged files."""
        return read_parquet(self.spark, f"{self.folder}/new", self.schema)

    def check(self, checks: Sequence[Check]) -> dict:
        """Enforce checks on the staged files and return the observed metrics, keyed by check name."""
        if not checks:
            return {}
        with session_settings(self.spark, SMALL_FILE_SETTINGS):
            return enforce(self.rows, self.table_name, checks)


class Table:
    """A Parquet table in a warehouse. If ``partition_by`` is omitted, the existing partitioning is used."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        partition_by: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.folder = f"{root}/{name}"
        self._commits = f"{root}/_commits/{name}"
        self._pending = f"{self._commits}/pending"
        self._files = FileSystem(spark, root)
        if partition_by is None:
            partition_by = self._description().get("partition_by", ())
        self.partition_by = tuple(partition_by)

    def exists(self) -> bool:
        """Return whether anything has been committed to the table."""
        return self._files.exists(self._pending) or self._files.exists(self.folder)

    def notes(self) -> dict:
        """Return the custom metadata committed with the data, such as the last ID or the last batch."""
        return self._description().get("notes", {})

    def read(self) -> DataFrame:
        """Read the committed rows, preserving partition values exactly as they were written."""
        if not self.exists():
            raise FileNotFoundError(
                f"Table {self.name} has not been published in {self.folder}"
            )
        schema_json = self._description().get("schema")
        schema = StructType.fromJson(schema_json) if schema_json else None
        if not self._files.exists(f"{self._pending}/new"):
            return read_parquet(self.spark, self.folder, schema)

        pending_df = read_parquet(self.spark, f"{self._pending}/new", schema)
        commit = self._pending_commit()
        mode = WriteMode(commit["mode"])
        if mode is WriteMode.OVERWRITE or not self._files.exists(self.folder):
            return pending_df
        existing_df = read_parquet(self.spark, self.folder, schema)
        if mode is WriteMode.REPLACE_PARTITIONS:
            existing_df = existing_df.filter(~self.in_partitions_of(pending_df))
        return existing_df.filter(~self.in_files(commit["retired"])).unionByName(
            pending_df
        )

    def in_partitions_of(self, df: DataFrame) -> Column:
        """Return a predicate that prunes a table scan to the partitions present in ``df``."""
        return in_partitions_of(df, self.partition_by)

    def file_of_row(self) -> Column:
        """Return each row's URL-encoded file path, relative to the table directory. Valid on a table scan."""
        return substring_index("_metadata.file_path", "/", -1 - len(self.partition_by))

    def in_files(self, files: Sequence[str]) -> Column:
        """Return a predicate that prunes a table scan to ``files``, given as ``file_of_row`` paths."""
        return self.file_of_row().isin(list(files))

    def write(
        self,
        df: DataFrame,
        mode: WriteMode = WriteMode.OVERWRITE,
        checks: Sequence[Check] = (),
        notes: Mapping | None = None,
    ) -> dict:
        """Stage, validate and commit ``df``. Return the observed metrics, keyed by check name."""
        staged = self.stage(df)
        metrics = staged.check(checks)
        self.commit(staged, mode, notes)
        return metrics

    def stage(self, df: DataFrame, rebalance: bool = True) -> StagedWrite:
        """Write ``df`` to a staging directory using the table's partitioning.

        Rebalancing shuffles by the partition columns to avoid small files, and splits skewed partitions
        across tasks. Disable it if ``df`` is already distributed to match the desired file layout.
        """
        staging_dir = f"{self._commits}/{unique_name()}"
        base_version = self._version()
        schema = write_files(df, f"{staging_dir}/new", self.partition_by, rebalance)
        return StagedWrite(self.spark, self.name, staging_dir, schema, base_version)

    def commit(
        self,
        staged: StagedWrite,
        mode: WriteMode = WriteMode.OVERWRITE,
        notes: Mapping | None = None,
        retired: Sequence[str] = (),
    ) -> None:
        """Commit a staged write to the table. Only a full overwrite drops existing columns and notes.

        An append replaces the ``retired`` files, given as ``file_of_row`` paths.
        To prevent lost updates, the commit fails if another writer has committed since staging began.
        """
        self.finish_pending()
        if self._version() != staged.base_version:
            raise RuntimeError(
                f"Table {self.name} was changed by another writer. Run the job again."
            )
        schema, notes = staged.schema, dict(notes or {})
        if mode is not WriteMode.OVERWRITE and (
            previous_metadata := self._description()
        ):
            if tuple(previous_metadata["partition_by"]) != self.partition_by:
                raise ValueError(
                    f"Table {self.name} is partitioned by {previous_metadata['partition_by']}"
                )
            schema = self._widened(
                StructType.fromJson(previous_metadata["schema"]), schema
            )
            notes = previous_metadata["notes"] | notes

        metadata = {
            "version": staged.base_version + 1,
            "schema": schema.jsonValue(),
            "partition_by": self.partition_by,
            "notes": notes,
        }
        name = staged.folder.rpartition("/")[2]
        commit = {
            "name": name,
            "mode": mode.value,
            "levels": len(self.partition_by),
            "retired": list(retired),
        }
        self._files.write_json(f"{staged.folder}/new/{_METADATA_FILE}", metadata)
        self._files.write_json(f"{staged.folder}/commit.json", commit)
        self._files.move(staged.folder, self._pending)
        self.finish_pending()

    def finish_pending(self) -> None:
        """Finish any pending commit, whether new or interrupted, by moving its files into the table."""
        if not self._files.exists(self._pending):
            return
        commit = self._pending_commit()
        if self._files.exists(f"{self._pending}/new"):
            levels = commit["levels"]
            depths = {
                WriteMode.OVERWRITE: 0,
                WriteMode.REPLACE_PARTITIONS: levels,
                WriteMode.APPEND: levels + 1,
            }
            with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
                list(pool.map(self._retire, map(unquote, commit["retired"])))
                self._move_in("", depths[WriteMode(commit["mode"])], pool.map)
        self._files.move(self._pending, f"{self._commits}/{commit['name']}")

    def _widened(self, existing: StructType, incoming: StructType) -> StructType:
        """Append new columns to the existing schema. Reject type changes, which would make old files unreadable."""
        for field in incoming:
            if (
                field.name in existing.names
                and field.simpleString() != existing[field.name].simpleString()
            ):
                raise ValueError(
                    f"Table {self.name} holds the column {existing[field.name].simpleString()}"
                )
        return StructType(
            [
                *existing,
                *(field for field in incoming if field.name not in existing.names),
            ]
        )

    def _retire(self, relative_path: str) -> None:
        if self._files.exists(f"{self.folder}/{relative_path}"):
            self._files.move(
                f"{self.folder}/{relative_path}", f"{self._pending}/old/{relative_path}"
            )

    def _move_in(self, subpath: str, depth: int, map_fn: Callable = map) -> None:
        """Merge ``depth`` levels of pending directories into the table, replacing existing paths below that."""
        source = f"{self._pending}/new{subpath}"
        target = self.folder + subpath
        archive = f"{self._pending}/old{subpath}"
        if not self._files.exists(target):
            self._files.move(source, target)
        elif depth == 0:
            self._files.move(target, archive)
            self._files.move(source, target)
        else:
            names = self._files.names(source)
            depths = [depth - 1 if _is_partition(name) else 0 for name in names]
            list(map_fn(self._move_in, [f"{subpath}/{name}" for name in names], depths))

    def _version(self) -> int:
        return self._description().get("version", 0)

    def _pending_commit(self) -> dict:
        return {"retired": []} | self._files.read_json(f"{self._pending}/commit.json")

    def _description(self) -> dict:
        for directory in (f"{self._pending}/new", self.folder):
            if self._files.exists(f"{directory}/{_METADATA_FILE}"):
                return self._files.read_json(f"{directory}/{_METADATA_FILE}")
        return {}


class Warehouse:
    """A directory of tables. Defaults to a new directory on the cluster's shared scratch storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else scratch_folder(spark, "warehouse")
        )

    def table(self, name: str, partition_by: Sequence[str] | None = None) -> Table:
        """Return a handle to a table, which need not exist yet."""
        return Table(self.spark, self.folder, name, partition_by)


def write_files(
    df: DataFrame, path: str, partition_by: Sequence[str], rebalance: bool = True
) -> StructType:
    """Write ``df`` to a new Parquet directory and return the written schema. See ``Table.stage`` for details."""
    if rebalance and partition_by:
        df = normalize_partition_values(df, partition_by).hint(
            "rebalance", *partition_by
        )
    with session_settings(
        df.sparkSession,
        _PARTITIONED_WRITE_SETTINGS if partition_by else _WRITE_SETTINGS,
    ):
        df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by).parquet(path)
    return df.schema


def in_partitions_of(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """Return a predicate that prunes a scan to the partitions present in ``df``.

    The predicate lists one hash per partition, which avoids escaping and distinguishes null from any string.
    The list is never larger than the partition listing Spark already holds for the table.
    """
    if not partition_by:
        return lit(True)
    value_exprs = ", ".join(f"nullif(string(`{name}`), '')" for name in partition_by)
    hash_expr = f"md5(to_json(array({value_exprs})))"
    partition_hashes = (
        df.select(*partition_by).distinct().selectExpr(hash_expr).collect()
    )
    hash_literals = ", ".join(f"'{digest}'" for (digest,) in partition_hashes)
    return expr(f"{hash_expr} IN ({hash_literals})") if partition_hashes else lit(False)


def normalize_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Replace empty strings in partition columns with null, since partition paths cannot distinguish the two."""
    string_cols = [
        name
        for name in partition_by
        if isinstance(df.schema[name].dataType, StringType)
    ]
    return df.withColumns({name: nullif(name, lit("")) for name in string_cols})


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance after a selective filter to avoid writing one small file per input task."""
    return df.hint("rebalance")


def _is_partition(name: str) -> bool:
    return "=" in name
