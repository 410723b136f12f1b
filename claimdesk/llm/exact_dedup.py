"""Exact deduplication of a stream of Parquet files.

The RocksDB state store keeps one entry per SHA-256 digest, with no expiry. Each entry holds the ID and locator
(file and row) of the first document with that digest, but not its text. When a digest recurs, both texts are
fetched by locator and compared in full, so a hash collision cannot merge different texts.

Every ingested row is recorded in a ledger. Input files must not be moved, modified or deleted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    current_timestamp,
    isnull,
    lit,
    lower,
    sha2,
    struct,
    unhex,
)

from claimdesk.filesystem import FileSystem, escape_glob
from claimdesk.llm.corpus import prefilter_by_keys, get_table_path, text_or_empty
from claimdesk.operators.frames import literal_frame
from claimdesk.scratch import materialize, scratch_folder, unique_name
from claimdesk.session import session_settings

_INPUT_SCHEMA = "doc_id bigint, text string"
_LEDGER_SCHEMA = "doc_id bigint, digest binary, locator struct<file: string, row: bigint>, other_text string"

_ROCKSDB_CONF_PREFIX = "spark.sql.streaming.stateStore.rocksdb"
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each batch's changes, and share one memory limit across an executor's state stores.
    f"{_ROCKSDB_CONF_PREFIX}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB_CONF_PREFIX}.boundedMemoryUsage": "true",
    # Disable preallocation, which reserves megabytes of local disk even for nearly empty stores.
    f"{_ROCKSDB_CONF_PREFIX}.allowFAllocate": "false",
}

# Cap the micro-batch size so that an interruption loses at most one batch of work on a backlog.
_RATE_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30)}


def sha256_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class DuplicateTracker:
    """Incrementally tracks exact duplicates in the Parquet file or directory ``source``.

    The checkpoint and ledger are kept in ``folder`` on shared storage. Only ``doc_id`` and ``text`` are read, so
    other columns can't cause name collisions.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256_digest

    def catch_up(self, **options: str) -> None:
        """Ingest files added since the last call. ``options`` are passed to Spark's file source."""
        rate_limit = {} if "maxFilesPerTrigger" in options else _RATE_LIMIT_OPTIONS
        input_stream = self._located(
            self.spark.readStream.schema(_INPUT_SCHEMA)
            .options(**rate_limit, **options)
            .parquet(self._glob())
        )
        # Order by batch timestamp first so later batches never replace the first occurrence. Partial aggregation
        # before the shuffle keeps hot digests cheap. The per-file grouping set identifies each batch's input files.
        first_occurrence = F.min(struct("arrived", "locator", "doc_id"))
        state_updates = (
            input_stream.withColumns(
                {"arrived": current_timestamp(), "file": col("locator.file")}
            )
            .groupingSets([["digest"], ["file"]], "digest", "file")
            .agg(first_occurrence.alias("first"), count("*").alias("seen"))
        )
        writer = (
            state_updates.writeStream.outputMode("update")
            .foreachBatch(self._record)
            .trigger(availableNow=True)
        )
        with session_settings(self.spark, _STATE_STORE_CONF):
            query = writer.option("checkpointLocation", f"{self.folder}/state").start()
        query.awaitTermination()

    def groups(self) -> DataFrame:
        """Return one row per ingested row, with ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.

        Null text is treated as empty. Exactly one row per distinct text is marked ``kept``: the one with the highest
        ID (nulls sort lowest), with ties going to the last file and row. The result is empty if nothing was ingested.
        """
        ledger_path = f"{self.folder}/ledger"
        if FileSystem(self.spark, ledger_path).exists(ledger_path):
            ledger = self.spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)
        else:
            ledger = literal_frame(self.spark, [], _LEDGER_SCHEMA)
        row_key = struct("doc_id", "locator")
        ledger = ledger.withColumn("content", struct("digest", "other_text"))
        group_stats = ledger.groupBy("content").agg(
            F.max(row_key).alias("keeper"), count("*").alias("size")
        )
        # Materialize the aggregate so its partitioning doesn't stop Spark from splitting skewed join partitions.
        ledger_with_stats = ledger.join(
            materialize(group_stats.filter("size > 1")), "content", "left"
        )
        canonical_key = coalesce("keeper", row_key)
        return ledger_with_stats.select(
            "doc_id",
            canonical_key["doc_id"].alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (canonical_key == row_key).alias("kept"),
            "digest",
            "locator",
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's ledger partition atomically. Retries leave an existing partition unchanged."""
        state_updates = materialize(batch_df)
        partition_path = f"{self.folder}/ledger/batch={batch_id}"
        fs = FileSystem(self.spark, partition_path)
        files = _collect_distinct_files(state_updates.filter(isnull("digest")), "file")
        if not files or fs.exists(partition_path):
            return
        new_rows = materialize(self._read(files).drop("text"))
        collisions = self._collisions(
            new_rows, state_updates.filter("digest IS NOT NULL AND seen > 1")
        )
        staging_path = f"{self.folder}/staged/{unique_name()}"
        new_rows.join(collisions, "locator", "left").write.parquet(staging_path)
        fs.move(staging_path, partition_path)

    def _collisions(
        self, new_rows: DataFrame, duplicate_digests: DataFrame
    ) -> DataFrame:
        """Return ``locator`` and ``other_text`` for new rows whose text differs from the first with the same digest."""
        first_occurrences = duplicate_digests.select(
            "first.locator", lit(True).alias("is_first")
        )
        candidates = new_rows.join(duplicate_digests, "digest").filter(
            col("locator") != col("first.locator")
        )
        # Keep the new rows on the left so this runs in their session. The stream's session can't split skewed joins.
        locators = materialize(
            candidates.select("locator", lit(False).alias("is_first")).unionByName(
                first_occurrences
            )
        )
        source_rows = self._read(_collect_distinct_files(locators, "locator.file"))
        texts = prefilter_by_keys(
            source_rows, col("locator"), locators.select("locator")
        ).join(locators, "locator")
        # Grouping compares full texts and deduplicates them within each task before the shuffle.
        distinct_texts = texts.groupBy("text").agg(
            bool_or("is_first").alias("is_first")
        )
        colliding_texts = materialize(
            distinct_texts.filter(~col("is_first")).select("text")
        )
        collisions = (
            texts.limit(0)
            if colliding_texts.isEmpty()
            else texts.join(colliding_texts, "text")
        )
        return collisions.select("locator", col("text").alias("other_text"))

    def _read(self, files: Sequence[str]) -> DataFrame:
        paths = [escape_glob(unquote(file)) for file in files]
        return self._located(self.spark.read.schema(_INPUT_SCHEMA).parquet(*paths))

    def _located(self, df: DataFrame) -> DataFrame:
        locator = struct(
            col("_metadata.file_path").alias("file"),
            col("_metadata.row_index").alias("row"),
        )
        text = text_or_empty()
        return df.select(
            "doc_id",
            text.alias("text"),
            self.digest(text).alias("digest"),
            locator.alias("locator"),
        )

    def _glob(self) -> str:
        """Return a glob for ``source``. The streaming file source rejects a file path but accepts a glob matching it."""
        if FileSystem(self.spark, self.source).is_folder(self.source):
            return escape_glob(self.source)
        parent_dir, _, filename = escape_glob(self.source).rpartition("/")
        return f"{parent_dir or '.'}/{{{filename}}}"


def find_exact_copies(
    spark: SparkSession, corpus_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document to keep.

    With a ``state_dir``, later calls are incremental: they read only new files, plus earlier files needed to verify
    duplicate digests.
    """
    tracker = DuplicateTracker(
        spark,
        get_table_path(corpus_dir, "documents"),
        state_dir or scratch_folder(spark, "copies"),
    )
    tracker.catch_up()
    return (
        tracker.groups()
        .withColumn("text_sha256", lower(F.hex("digest")))
        .drop("digest", "locator")
    )


def _collect_distinct_files(df: DataFrame, path_col: str) -> list[str]:
    return [file for (file,) in df.select(path_col).distinct().collect()]
