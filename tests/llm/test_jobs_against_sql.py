"""Test each corpus job that has a SQL equivalent against its reference query in DuckDB."""

import pytest

from claimdesk.llm.__main__ import JOBS
from claimdesk.statements import STATEMENTS
from tests.llm.support import corpus, edge_case_documents, generate_text
from tests.support.comparison import assert_same_rows, run_named_statement


@pytest.fixture
def odd_corpus(tmp_path):
    items = [
        (1, generate_text(901, 12)),
        (20, generate_text(901, 3).upper()),
        (None, generate_text(903, 10)),
        (3, None),
        (4, "漢字"),
    ]
    return corpus(
        tmp_path,
        documents=[*edge_case_documents(), (1, generate_text(901, 38))],
        benchmark=items,
    )


@pytest.mark.parametrize("data", ["medium_sample", "odd_corpus"])
@pytest.mark.parametrize("job", [job for job in JOBS if job.__name__ in STATEMENTS])
def test_job_matches_reference_sql(request, spark, job, data):
    corpus_dir = request.getfixturevalue(data)
    assert_same_rows(
        job(spark, corpus_dir), run_named_statement(job.__name__, corpus_dir)
    )
