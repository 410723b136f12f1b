"""Test streaming exact deduplication against brute force, across batches, restarts and hash collisions."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimdesk.filesystem import FileSystem
from claimdesk.llm.exact_dedup import DuplicateTracker, find_exact_copies
from tests.llm.support import (
    sorted_rows,
    corpus,
    edge_case_documents,
    sample_rows,
    table,
)

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def brute_force(rows):
    for text in {text or "" for _, text in rows}:
        ids = sorted(
            (i for i, other_text in rows if (other_text or "") == text),
            key=lambda i: (i is not None, i or 0),
        )
        for rank, doc_id in enumerate(ids, 1):
            yield doc_id, ids[-1], len(ids), rank == len(ids), sha256(
                text.encode()
            ).hexdigest()


def test_groups_match_brute_force_on_sample_and_edge_cases(
    spark, small_sample, tmp_path
):
    rows = (
        sample_rows(small_sample)
        + edge_case_documents()
        + [(1, "Case"), (2, "case"), (3, "case ")]
    )
    assert sorted_rows(
        find_exact_copies(spark, corpus(tmp_path, documents=rows))
    ) == sorted_rows(list(brute_force(rows)))


def test_empty_table_has_no_groups(spark, tmp_path):
    assert find_exact_copies(spark, corpus(tmp_path)).collect() == []


def test_resolves_digest_collisions_across_failure_and_restart(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "in [1] %20"
    source_dir.mkdir()
    tracker = DuplicateTracker(
        spark,
        str(source_dir),
        str(tmp_path / "kept"),
        lambda text: text.substr(1, 1).cast("binary"),
    )
    first_batch = [(5, "ab"), (6, "ac"), (7, "ab"), (8, "b")]
    second_batch = [(1, "ac"), (9, "ab"), (2, "ad"), (3, "b"), (4, "c")]
    pq.write_table(
        table("documents", first_batch).append_column("digest", pa.array(["mine"] * 4)),
        source_dir / "z.parquet",
    )
    tracker.catch_up()

    pq.write_table(table("documents", second_batch), source_dir / "a.parquet")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(FileSystem, "move")
        tracker.catch_up()
    monkeypatch.setattr("claimdesk.llm.corpus.MOST_BROADCAST_KEYS", 0)
    tracker.catch_up()
    assert sorted_rows(tracker.groups().select(RESULT_COLUMNS)) == sorted_rows(
        [row[:4] for row in brute_force(first_batch + second_batch)]
    )

    # The state store still references the first document for each digest, and contains no text.
    state_rows = (
        spark.read.format("statestore")
        .load(f"{tracker.folder}/state")
        .select("value.*")
        .collect()
    )
    assert {
        (first_doc.doc_id, first_doc.locator.row, n_seen)
        for first_doc, n_seen in state_rows
    } >= {(5, 0, 6), (8, 3, 2), (4, 4, 1)}
