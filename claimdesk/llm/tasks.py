"""Helpers for running vectorised code in Spark tasks on chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import claimdesk
from claimdesk.filesystem import FileSystem
from claimdesk.llm.corpus import make_temp_column_name, text_or_empty
from claimdesk.operators.frames import with_computed
from claimdesk.scratch import scratch_folder, unique_name

# Sized so that a chunk's working arrays fit in the CPU cache.
_CHUNK_BYTES = 2**19
_ROW_BYTES = 64

_shipped_contexts = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all executors, including those added later. Runs once per application."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    package_dir = Path(claimdesk.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    path = f"{scratch_folder(spark, 'code')}/claimdesk-{unique_name()}.zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    context.addPyFile(path)
    _shipped_contexts.add(context)


def sanitized_text() -> Column:
    """Return the text to pass to Python, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty())


def iter_chunk_slices(
    texts: pa.Array, piece_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices that divide a batch into chunks of about ``piece_bytes``. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    boundaries = np.flatnonzero(np.diff(end_offsets // piece_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def with_text_results(
    documents: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    *extra_cols: Column,
    piece_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle. ``func(texts, *extra_cols)`` returns one array per column."""
    ship_library(documents.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @arrow_udf(result_type)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch.field(0), piece_bytes):
                yield _to_record_batch(
                    func(*batch[chunk_slice].flatten()), arrow_schema
                ).to_struct_array()
        _release_memory()

    result_col = make_temp_column_name()
    result_df = with_computed(
        documents, {result_col: process_chunks(struct(sanitized_text(), *extra_cols))}
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Map each partition's batches to any number of rows. ``func`` yields one array per column of ``schema``."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (_to_record_batch(result, arrow_schema) for result in func(batches))
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by applying ``iter_chunk_slices`` to their ``text`` column."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    )


def list_array(
    values: pa.Array | np.ndarray, row_idx: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(n_rows + 1)).astype(np.int32), values
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Zip arrays into structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), schema=arrow_schema)


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
