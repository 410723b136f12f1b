"""Check suffix array construction and line deduplication against brute-force references."""

from collections import Counter
from os.path import commonprefix
from random import Random

import pytest

from claimdesk.llm.line_dedup import dedup_lines, delete_repeated_runs
from claimdesk.llm.suffix_array import SuffixArray
from tests.llm.support import (
    sorted_rows,
    corpus,
    make_corpus_df,
    edge_case_documents,
    generate_text,
    sample_rows,
)


def brute_force(rows, min_chars=100, min_copies=3):
    seen_suffixes = {}
    line_counts = Counter(line for _, text in rows for line in text.split("\n"))
    for doc_id, text in sorted(rows):
        lines, deleted = text.split("\n"), set()
        for i, line in enumerate(lines):
            run = max(
                (
                    commonprefix([lines[i:], suffix])
                    for suffix in seen_suffixes.get(line, [])
                ),
                key=len,
                default=[],
            )
            if len("\n".join(run)) >= min_chars:
                deleted.update(range(i, i + len(run)))
            if run and line.strip() and line_counts[line] >= min_copies:
                deleted.add(i)
            seen_suffixes.setdefault(line, []).append(lines[i:])
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        ), len(lines), len(deleted)


def test_suffix_order_lcp_and_matches_across_small_blocks(spark):
    rng = Random(0)
    sequences = [
        tuple(rng.choices(range(3), [6, 2, 1], k=rng.randint(1, 14))) for _ in range(60)
    ]
    sequences += [(0,) * 16, (0,) * 8, sequences[3], (1, 2) * 6]
    suffixes = {
        100 * n + i: symbols[i:]
        for n, symbols in enumerate(sequences)
        for i in range(len(symbols))
    }
    rows = [(suffix[0], position, len(suffix)) for position, suffix in suffixes.items()]
    suffix_array = SuffixArray.build(
        spark.createDataFrame(rows, "symbol long, position long, remaining int")
    )

    first_positions = {
        suffix: position for position, suffix in reversed(suffixes.items())
    }
    sorted_suffixes = sorted(first_positions)
    lcps = [
        len(commonprefix(pair)) for pair in zip([(), *sorted_suffixes], sorted_suffixes)
    ]
    entries = sorted(suffix_array.common_prefixes().collect())
    assert entries == list(
        zip(
            range(1, len(first_positions) + 1),
            map(first_positions.get, sorted_suffixes),
            lcps,
        )
    )
    longest_matches = {
        position: max(
            (
                len(commonprefix([suffix, suffixes[other]]))
                for other in suffixes
                if other < position
            ),
            default=0,
        )
        for suffix, position in first_positions.items()
    }
    assert (
        dict(suffix_array.earlier_matches(block_entries=40).collect())
        == longest_matches
    )


def test_dedup_lines_matches_brute_force(spark, small_sample, tmp_path):
    rng = Random(1)
    line_pool = ["", "-", *(generate_text(seed, seed) for seed in (3, 6, 9, 30))]
    random_docs = [
        (1000 + n, "\n".join(["top", *rng.choices(line_pool, k=rng.randint(1, 12))]))
        for n in range(80)
    ]
    rows = (
        sample_rows(small_sample)
        + random_docs
        + [(2000, "\n".join(["same line"] * 30))]
    )
    result = dedup_lines(spark, corpus(tmp_path, documents=rows))
    assert sorted_rows(result.drop("deleted_runs")) == sorted_rows(
        list(brute_force(rows))
    )


def test_frequent_short_line_is_kept_only_in_first_document(spark):
    footer = "f" * 50
    rows = [(n, f"top {n}\n\n{footer}\nbottom {n}") for n in range(30)]
    result = (
        delete_repeated_runs(make_corpus_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.text for row in result] == [
        rows[0][1],
        *(f"top {n}\n\nbottom {n}" for n in range(1, 30)),
    ]
    assert [row.deleted_runs for row in result] == [[], *[[(2, 1)]] * 29]


def test_removes_frequent_lines_from_short_runs_and_counts_duplicate_rows_once(spark):
    rows = [(1, "Yes.\nmenu\nhelp")] * 2 + [
        (2, "Yes.\nmenu\nhelp"),
        (3, "menu\nhelp\nown\nmenu"),
    ]
    result = (
        delete_repeated_runs(make_corpus_df(spark, rows)).orderBy("doc_id").collect()
    )
    expected = [(rows[0][1], [])] * 2 + [("Yes.", [(1, 2)]), ("own", [(0, 2), (3, 1)])]
    assert [(row.text, row.deleted_runs) for row in result] == expected


def test_handles_edge_cases_thresholds_and_conflicting_columns(spark):
    at_threshold = "a" * 49 + "\n" + "b" * 50
    below_threshold = "c" * 49 + "\n" + "d" * 49
    rows = [
        (1, f"{at_threshold}\none\n{below_threshold}"),
        (2, f"{below_threshold}\ntwo\n{at_threshold}"),
        (3, generate_text(904, 30)),
    ]
    rows += edge_case_documents()
    result = delete_repeated_runs(
        make_corpus_df(spark, rows, clashing=("deleted_runs", "n_lines", "doc", "line"))
    ).collect()

    # Document 3 duplicates a document with a null ID, and both rows of 9008 duplicate 9007.
    changed_texts = {2: f"{below_threshold}\ntwo", 3: "", 9008: ""}
    assert sorted_rows([(row.doc_id, row.text) for row in result]) == sorted_rows(
        [(i, changed_texts.get(i, text)) for i, text in rows]
    )
    assert [
        (row.n_lines, row.deleted_runs, row.doc) for row in result if row.doc_id == 2
    ] == [(5, [(3, 2)], "mine")]


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 60))] * 2], ids=["empty", "one row twice"]
)
def test_input_is_unchanged_when_nothing_to_delete(spark, rows):
    assert (
        sorted_rows(
            delete_repeated_runs(make_corpus_df(spark, rows)).select("doc_id", "text")
        )
        == rows
    )
