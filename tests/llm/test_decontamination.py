"""Test benchmark overlap detection against a brute-force n-gram search."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from claimdesk.llm.decontamination import (
    WindowIndex,
    audit_contamination,
    remove_overlaps,
    find_overlaps,
)
from claimdesk.llm.words import Words
from tests.llm.support import (
    sorted_rows,
    corpus,
    make_corpus_df,
    edge_case_documents,
    generate_text,
    sample_rows,
)

PASSAGE = generate_text(1, 14)
BENCHMARK_ITEMS = [
    (10, PASSAGE),
    (9, PASSAGE),
    (9, "Short ÉTÉ item"),
    (2, None),
    (3, "..."),
    (None, "nameless one"),
    (4, "é😀"),
]
ROWS = [
    (1, f"before {PASSAGE} after"),
    (2, " ".join(PASSAGE.split()[:9])),
    (3, ", ".join(PASSAGE.split()[4:])),
    (4, "ü SHORT ÉtÉ-item! short été item. Nameless one"),
    (5, f"short ÉTÉ item {PASSAGE}"),
    *edge_case_documents(),
]


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split(text)
        for pos in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[pos : pos + 10], set()).add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = split(text)
        spans = [
            (pos, pos + n)
            for n in ngram_sizes
            for pos in range(len(words) - n + 1)
            if words[pos : pos + n] in ngram_index
        ]
        hit_positions = {pos for span in spans for pos in range(*span)}
        item_ids = sorted(
            {
                str(i)
                for start, stop in spans
                for i in ngram_index[words[start:stop]]
                if i is not None
            }
        )
        yield doc_id, len(words), len(hit_positions), len(item_ids), sha256(
            ",".join(item_ids).encode()
        ).hexdigest(), bool(hit_positions)


def test_audit_matches_brute_force(spark, small_sample, tmp_path):
    rows = sample_rows(small_sample) + ROWS
    items = sample_rows(small_sample, "benchmark") + BENCHMARK_ITEMS
    audit = audit_contamination(
        spark, corpus(tmp_path, documents=rows, benchmark=items)
    )
    assert sorted_rows(audit) == sorted_rows(list(brute_force(rows, items)))


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK_ITEMS), (ROWS, [])], ids=["no documents", "no items"]
)
def test_empty_tables(spark, tmp_path, rows, items):
    audit = audit_contamination(
        spark, corpus(tmp_path, documents=rows, benchmark=items)
    )
    assert sorted_rows(audit) == sorted_rows(list(brute_force(rows, items)))


def test_sharded_benchmark_index_matches_single_index(spark):
    documents = make_corpus_df(spark, ROWS, clashing=("n_hit", "hit_spans", "doc"))
    items = make_corpus_df(spark, BENCHMARK_ITEMS, "benchmark")
    expected = find_overlaps(documents, items)
    assert sorted_rows(
        find_overlaps(documents, items, index_bytes=40).select(expected.columns)
    ) == sorted_rows(expected)


def test_removes_contaminated_spans(spark):
    cleaned = remove_overlaps(
        find_overlaps(
            make_corpus_df(spark, [ROWS[0], ROWS[3], (6, None)]),
            make_corpus_df(spark, BENCHMARK_ITEMS, "benchmark"),
        )
    )
    assert sorted_rows(cleaned.select("doc_id", "text")) == [
        (1, "before \n after"),
        (4, "ü \n! short été item. \n"),
        (6, ""),
    ]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", property(lambda words: np.zeros(len(words), np.uint64))
    )
    index = WindowIndex(pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 2)
    is_hit, item_ids = index.search(Words(pa.array(["x y c d"])))
    assert (is_hit.tolist(), item_ids.to_pylist()) == (
        [False, False, True, True],
        [["2"]],
    )
