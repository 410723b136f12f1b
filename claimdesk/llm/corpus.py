"""Utilities for reading corpus tables and joining results back to documents."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

# Broadcasting this many 64-bit keys takes about 100 MB.
MOST_BROADCAST_KEYS = 2_000_000


def get_table_path(corpus_dir: str, table: str) -> str:
    """Return the path of a corpus table, which may be a single Parquet file or a directory."""
    return f"{corpus_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, corpus_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(get_table_path(corpus_dir, table))


def fingerprint_files(spark: SparkSession, corpus_dir: str, *tables: str) -> int:
    """Hash the tables' file metadata to detect added, removed or rewritten files without opening them."""
    paths = [get_table_path(corpus_dir, table) for table in tables]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.agg(
        zeroifnull(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Return a join and sort key that distinguishes documents with null or duplicate IDs. Null IDs sort first."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(text_or_empty()).alias("text_hash")
    )


def make_temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().int}"


def with_row_struct(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct that protects all input columns from name collisions."""
    return documents.select("doc_id", "text", struct("*").alias("row"))


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join results with one row per ``doc`` (a ``document_key``), replacing columns of the same name.

    Results scale with the corpus and are much larger in memory than on disk, so they are never broadcast.
    A shuffle hash join still avoids sorting the document texts.
    """
    join_key = make_temp_column_name()
    results = results.withColumnRenamed("doc", join_key).hint("shuffle_hash")
    return (
        documents.drop(*results.columns)
        .join(results, document_key() == col(join_key), "left")
        .drop(join_key)
    )


def prefilter_by_keys(df: DataFrame, join_key: Column, keys_df: DataFrame) -> DataFrame:
    """Prefilter wide rows at scan time, ahead of a join with the single-column ``keys_df``.

    Uses a broadcast semi join on key hashes, or returns ``df`` unchanged if there are too many keys to broadcast.
    In both cases, the downstream join determines the exact matches.
    """
    if keys_df.count() > MOST_BROADCAST_KEYS:
        return df
    hash_col = make_temp_column_name()
    key_hashes = keys_df.select(xxhash64(*keys_df.columns).alias(hash_col))
    return df.join(
        broadcast(key_hashes), xxhash64(join_key) == col(hash_col), "left_semi"
    )
