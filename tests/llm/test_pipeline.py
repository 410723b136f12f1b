"""Check that each pipeline stage is applied and that clean documents pass through unchanged."""

import pytest
from pyspark.sql.functions import concat, lit, raise_error

from corpus_pipeline import STAGES, run, run_resumably
from tests.llm.support import (
    sorted_rows,
    corpus,
    make_corpus_df,
    edge_case_documents,
    generate_text,
)

CLEAN_DOCUMENTS = [
    (doc_id, f"{generate_text(doc_id, 40)}.\n{generate_text(1000 + doc_id, 40)}")
    for doc_id in range(90)
]
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "toxicity",
    "n_deleted",
    "rank",
    "n_hit",
    "token_ids",
    "decoded",
)


@pytest.mark.parametrize("resumably", [False, True])
def test_removes_only_toxic_duplicate_and_contaminated_content(
    spark, tmp_path, resumably
):
    # "grumblish" is a fake toxic term used only for testing.
    toxic_docs = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} grumblish {generate_text(1000 + doc_id, 20)}",
        )
        for doc_id in range(100, 121)
    ]
    passage = generate_text(200, 60)
    long_line = generate_text(201, 200)
    benchmark_item = generate_text(202, 15)
    unchanged_docs = [*CLEAN_DOCUMENTS, (200, f"first\n{passage}"), (202, long_line)]
    dirty_docs = [
        (201, f"{passage}\nsecond"),
        (203, f"{long_line} more"),
        (204, CLEAN_DOCUMENTS[0][1]),
        (205, f"see {benchmark_item} there"),
    ]
    labels = [
        (doc_id, 1, int(doc_id >= 100))
        for doc_id, _ in CLEAN_DOCUMENTS + toxic_docs[:-1]
    ]
    corpus_dir = corpus(
        tmp_path,
        documents=unchanged_docs + toxic_docs + dirty_docs,
        labels=labels,
        benchmark=[(1, benchmark_item)],
    )
    result = (
        run_resumably(spark, corpus_dir, str(tmp_path / "work"))
        if resumably
        else run(spark, corpus_dir)
    )
    assert sorted_rows(result.select("doc_id", "decoded")) == sorted_rows(
        [*unchanged_docs, (201, "second")]
    )


def test_resumes_after_failure_and_restarts_when_corpus_changes(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_append_stage(marker):
        def stage(spark, docs, corpus_dir):
            calls.append(marker)
            suffix = raise_error(lit("stopped")) if len(calls) == 2 else lit(marker)
            return docs.withColumn("text", concat("text", suffix.cast("string")))

        return marker, stage

    monkeypatch.setattr("corpus_pipeline.STAGES", list(map(make_append_stage, "abc")))
    corpus_dir = corpus(tmp_path, documents=[(1, "old ")])
    work_dir = str(tmp_path / "work")
    with pytest.raises(Exception, match="stopped"):
        run_resumably(spark, corpus_dir, work_dir)
    assert sorted_rows(run_resumably(spark, corpus_dir, work_dir)) == [
        (1, "old abc")
    ] and calls == list("abbc")

    corpus(tmp_path, documents=[(1, "newer ")])
    assert sorted_rows(run_resumably(spark, corpus_dir, work_dir)) == [
        (1, "newer abc")
    ] and calls == list("abbcabc")


@pytest.mark.parametrize("stage, n_rows", list(zip(dict(STAGES), [13, 11, 9, 13, 13])))
def test_every_stage_handles_edge_cases_and_conflicting_columns(
    spark, tmp_path, stage, n_rows
):
    docs = make_corpus_df(
        spark, edge_case_documents(), clashing=CONFLICTING_COLUMNS
    ).withColumn("n_chars", lit(None).cast("long"))
    result = dict(STAGES)[stage](spark, docs, corpus(tmp_path))
    rows = sorted_rows(result)
    assert len(rows) == n_rows
    assert stage == "bpe" or (
        result.dtypes == docs.dtypes and set(rows) <= set(sorted_rows(docs))
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, corpus(tmp_path)).collect() == []
