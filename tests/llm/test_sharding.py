"""Check that shards are balanced, contiguous and deterministic, and that every slot maps back to its source row."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimdesk.llm.__main__ import main
from claimdesk.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    shard_documents,
    write_shards,
)
from tests.llm.support import (
    sorted_rows,
    corpus,
    make_corpus_df,
    edge_case_documents,
    generate_text,
)

ROWS = (
    [(doc_id, generate_text(doc_id, 5)) for doc_id in range(150)]
    + [(7, "again")] * 80
    + edge_case_documents()
)


@given(st.integers(0, 3000), st.integers())
@settings(deadline=None)
def test_permutation_is_bijective_and_round_trips_for_any_size(size, seed):
    permutation = FeistelPermutation(size, seed)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(permutation.backward(positions)) == list(indices)


def test_permutation_decorrelates_adjacent_rows_in_large_table():
    positions = FeistelPermutation(10**15).forward(np.arange(16_000))
    assert (
        np.bincount(positions % 16).min() > 880
        and abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.05
    )
    assert not np.array_equal(
        positions, FeistelPermutation(10**15, seed=1).forward(np.arange(16_000))
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_manifest_assigns_each_slot_exactly_once(spark, tmp_path, rows):
    manifest = shard_documents(spark, corpus(tmp_path, documents=rows)).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert sorted_rows([row[:4] for row in manifest]) == sorted_rows(
        [(i, len(b) + 1, zlib.crc32(b), "rows") for i, b in encoded]
    )
    assert sorted((row.slot, row.shard) for row in manifest) == [
        divmod(position, 16) for position in range(len(rows))
    ]


def test_assignment_is_independent_of_row_order_partitioning_and_conflicting_columns(
    spark,
):
    baseline_df = assign_shards(make_corpus_df(spark, ROWS), 5)
    reordered_df = assign_shards(
        make_corpus_df(
            spark, ROWS[::-1], clashing=("shard", "slot", "row", "_tie")
        ).repartition(7),
        5,
    )
    assert sorted_rows(
        reordered_df.filter("row = 'mine' AND _tie = 'mine'").select(
            baseline_df.columns
        )
    ) == sorted_rows(baseline_df)


def test_shard_files_store_rows_in_permutation_order(spark, tmp_path):
    write_shards(
        assign_shards(make_corpus_df(spark, ROWS), 3, seed=4), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        row_numbers = [
            number
            for file in files
            for number in pq.ParquetFile(file).read()["row_number"].to_pylist()
        ]
        assert row_numbers == list(
            FeistelPermutation(len(ROWS), 4).backward(np.arange(shard, len(ROWS), 3))
        )


def test_cli_forwards_job_options(spark, tmp_path):
    corpus_dir = corpus(tmp_path, documents=ROWS[:9])
    output_dir = str(tmp_path / "manifest")
    main(
        [
            "shard-documents",
            "--corpus",
            corpus_dir,
            "--output",
            output_dir,
            "--shards",
            "2",
        ]
    )
    assert sorted_rows(spark.read.parquet(output_dir).groupBy("shard").count()) == [
        (0, 5),
        (1, 4),
    ]
