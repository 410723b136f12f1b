"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

CORPUS_SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
_SYLLABLES = "ka lo mi ré tu ñe so vi da ße po lu ne ga ri zo".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return documents covering null, empty, very long and wordless texts, null and duplicate IDs, and duplicate rows."""
    duplicate_text = generate_text(901, 40)
    texts = [
        None,
        "",
        " \n\t",
        "?!",
        "\x00é😀 漢字",
        "x" * 30_000,
        generate_text(902, 150_000),
        duplicate_text,
        duplicate_text,
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (first_id, generate_text(903, 30)),
        (None, generate_text(904, 30)),
        (None, None),
    ]


def table(table_name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_struct_array(
        pa.array(rows, pa.struct(CORPUS_SCHEMAS[table_name]))
    )


def make_corpus_df(
    spark: SparkSession,
    rows: list[tuple],
    table_name: str = "documents",
    clashing: tuple[str, ...] = (),
) -> DataFrame:
    """Build a corpus DataFrame, adding a sentinel column for each name in ``clashing`` to test name collisions."""
    return spark.createDataFrame(table(table_name, rows)).withColumns(
        dict.fromkeys(clashing, lit("mine"))
    )


def corpus(corpus_dir, **tables: list[tuple]) -> str:
    """Write a corpus directory and return its path. Omitted tables are written empty."""
    for table_name in CORPUS_SCHEMAS:
        pq.write_table(
            table(table_name, tables.get(table_name, [])),
            corpus_dir / f"{table_name}.parquet",
        )
    return str(corpus_dir)


def sorted_rows(rows: DataFrame | list) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def sample_rows(corpus_dir: str, table_name: str = "documents") -> list[tuple]:
    columns = pq.read_table(
        f"{corpus_dir}/{table_name}.parquet", columns=CORPUS_SCHEMAS[table_name].names
    ).columns
    return list(zip(*(column.to_pylist() for column in columns)))
