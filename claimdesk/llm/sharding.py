"""Shuffle rows deterministically into equal-sized shards using a Feistel permutation of the row numbers.

A row's shuffled position depends only on its row number, the row count and a seed. The permutation is invertible,
so a training job can compute which row is in any slot of any shard without reading an index.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, lit, octet_length, struct

from claimdesk.functions.numbers import as_column, floor_divide
from claimdesk.llm.arrays import mix64, generate_random_keys
from claimdesk.llm.corpus import read_table, make_temp_column_name, text_or_empty
from claimdesk.llm.tasks import ship_library
from claimdesk.operators.keys import with_row_number
from claimdesk.scratch import materialize

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of the integers in ``[0, size)``.

    The Feistel network permutes the integers below the next power of four. It is reapplied to out-of-range results
    (cycle walking; Black and Rogaway, 2002), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, generate_random_keys(self.seed, _ROUNDS))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each position. Slot ``s`` of shard ``k`` is position ``s * shards + k``."""
        return self._walk(positions, generate_random_keys(self.seed, _ROUNDS)[::-1])

    def _walk(self, numbers: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(numbers).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        low_mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & low_mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & low_mask)
            # Swap the halves at the end so that running the rounds in reverse order inverts the network.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_shards(
    df: DataFrame,
    shards: int = 16,
    seed: int = 0,
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, all contiguous from 0. Shard sizes differ by at most one row.

    Rows are numbered by ``order``, which defaults to ``doc_id`` (nulls first), text size and text checksum, so the
    result doesn't depend on input partitioning. Duplicate rows and other ties get consecutive numbers and therefore
    distinct slots. Empty input gives empty output. Existing columns with these three names are overwritten.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    ship_library(df.sparkSession)
    order = order or ["doc_id", *_text_size_and_checksum().values()]
    sort_keys = {f"key_{i}": as_column(column) for i, column in enumerate(order)}
    row_number_col = make_temp_column_name()
    packed_df = df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in sort_keys.items()),
    )
    numbered_df = with_row_number(packed_df, row_number_col, list(sort_keys))
    position = _make_permutation_udf(FeistelPermutation(numbered_df.count(), seed))(
        col(row_number_col) - 1
    )
    shard_columns = {
        "row_number": col(row_number_col) - 1,
        "shard": (position % shards).cast("int"),
        "slot": floor_divide(position, shards),
    }
    return (
        numbered_df.select("row.*", row_number_col)
        .withColumns(shard_columns)
        .drop(row_number_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order yields rows in slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(
    spark: SparkSession, corpus_dir: str, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Build a manifest with each document's size, checksum, shard and slot. Texts are read only once."""
    text_stats = _text_size_and_checksum()
    manifest = materialize(
        read_table(spark, corpus_dir)
        .withColumns(text_stats)
        .select("doc_id", *text_stats)
    )
    return assign_shards(manifest, shards, seed, order=manifest.columns).select(
        *manifest.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _text_size_and_checksum() -> dict[str, Column]:
    """Return columns for the text's size in bytes, including a trailing separator, and its CRC-32."""
    return {
        "size": octet_length(text_or_empty()).cast("long") + 1,
        "text_crc32": crc32(text_or_empty().cast("binary")),
    }


def _make_permutation_udf(
    permutation: FeistelPermutation,
) -> Callable[[Column], Column]:
    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return permute
