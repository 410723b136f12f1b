"""Tests for rule-based and CRF-based secret detection. All credentials here are fake."""

import string
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from claimdesk.llm.corpus import read_table
from claimdesk.llm.crf import OUTSIDE, TAGS, ChainModel
from claimdesk.llm.secret_examples import generate_synthetic_examples
from claimdesk.llm.secret_scan import find_secrets, fit_tagger, redact, scan_secrets
from tests.llm.support import (
    sorted_rows,
    corpus,
    make_corpus_df,
    edge_case_documents,
    sample_rows,
)

SEQUENCE_LENGTHS = np.array([4, 0, 1, 6])
RULE_CASES = {
    f'é😀 Token = "{"a1" * 20}"': "assign:3:52,hex:12:52",
    "APIKEY':12345678 passwd=1234567": "assign:0:16",
    "token:token:abcdefgh toKen=abcdefgh": "",
    f"AKIA{'Z' * 11} xAKIA{'Z' * 12}": "access:17:33",
    f"{'f' * 31} g{'f' * 32}": "hex:33:65",
}


@pytest.fixture(scope="module")
def tagger(spark, small_sample):
    return fit_tagger(generate_synthetic_examples(read_table(spark, small_sample)))


def random_chains(seed):
    rng = np.random.default_rng(seed)
    return ChainModel(
        rng.normal(0, 3, (2, 5, 3)), rng.normal(0, 1, (3, 3))
    ), rng.integers(5, size=(2, 11))


def brute_force_path_scores(model, features):
    for emissions in np.split(
        model.emissions(features), np.cumsum(SEQUENCE_LENGTHS)[:-1]
    ):
        yield {
            tags: sum(row[tag] for row, tag in zip(emissions, tags))
            + sum(
                model.transitions[transition]
                for transition in pairwise([OUTSIDE, *tags, OUTSIDE])
            )
            for tags in product(TAGS, repeat=len(emissions))
        }


def test_decode_returns_highest_scoring_path():
    for model, features in map(random_chains, range(40)):
        decoded = np.split(
            model.decode(features, SEQUENCE_LENGTHS), np.cumsum(SEQUENCE_LENGTHS)[:-1]
        )
        for tags, path_scores in zip(
            decoded, brute_force_path_scores(model, features), strict=True
        ):
            assert path_scores[tuple(tags)] == pytest.approx(
                max(path_scores.values()), abs=1e-5
            )


def test_gradients_equal_expected_minus_observed_counts():
    model, features = random_chains(0)
    expected_token_grads = []
    expected_transition_grads = np.zeros((3, 3))
    for path_scores in brute_force_path_scores(model, features):
        weights = np.exp(list(path_scores.values()))
        weights = weights / weights.sum() - np.eye(len(path_scores))[0]
        expected_token_grads.extend(
            sum(
                weight * np.eye(3)[list(tags)]
                for tags, weight in zip(path_scores, weights)
            )
        )
        for tags, weight in zip(path_scores, weights):
            np.add.at(
                expected_transition_grads, ([OUTSIDE, *tags], [*tags, OUTSIDE]), weight
            )
    token_grads, transition_grads = model.gradients(
        features, SEQUENCE_LENGTHS[SEQUENCE_LENGTHS > 0], np.full(11, OUTSIDE)
    )
    assert np.allclose(token_grads, expected_token_grads) and np.allclose(
        transition_grads, expected_transition_grads
    )


def test_report_lists_rule_matches_for_every_row(spark, tmp_path):
    rows = [*enumerate(RULE_CASES), *edge_case_documents()]
    report = scan_secrets(spark, corpus(tmp_path, documents=rows)).collect()
    expected_spans = [(doc_id, RULE_CASES.get(text, "")) for doc_id, text in rows]
    expected = [
        (i, *map(s.count, ("assign", "access", "hex")), sha256(s.encode()).hexdigest())
        for i, s in expected_spans
    ]
    assert sorted_rows([row[:5] for row in report]) == sorted_rows(expected)
    rule_spans = [
        (row.doc_id, ",".join(s for s in row.spans.split(",") if "tagged" not in s))
        for row in report
    ]
    assert sorted_rows(rule_spans) == sorted_rows(expected_spans)


def test_tagger_detects_unseen_secrets_not_covered_by_rules(
    spark, tagger, medium_sample
):
    rng, rows, injected_spans = Random(5), [], []
    templates = [
        "{}",
        "Authorization: Bearer {}",
        "the passphrase is {}",
        "https://ann:{}@db.test/x",
        "X-Key: {}",
    ]
    for doc_id, text in sample_rows(medium_sample)[500:800]:
        body = "".join(rng.choices(string.ascii_letters + string.digits, k=34))
        secret = rng.choice(["", "ghp_", "sk-"]) + body
        rows.append(
            (
                doc_id,
                f"{text[:300]} {rng.choice(templates).format(secret)} {text[300:]}",
            )
        )
        injected_spans.append(
            (doc_id, rows[-1][1].index(secret), rows[-1][1].index(secret) + len(secret))
        )
    spans_df = (
        find_secrets(make_corpus_df(spark, rows), tagger)
        .selectExpr("doc_id", "inline(secrets)")
        .filter("kind = 'tagged'")
    )
    detected_spans = set(sorted_rows(spans_df.drop("kind")))
    assert len(detected_spans & set(injected_spans)) > 0.95 * max(
        len(detected_spans), len(injected_spans)
    )


def test_assignment_match_starts_at_keyword_and_secret_covers_only_value(spark, tagger):
    [row] = find_secrets(
        make_corpus_df(
            spark, [(1, "é db_Password : 'abcdefgh'")], clashing=("matches",)
        ),
        tagger,
    ).collect()
    assert [tuple(span) for span in row.matches if span.kind != "tagged"] == [
        ("assign", 5, 25)
    ]
    assert [tuple(span) for span in row.secrets if span.kind != "tagged"] == [
        ("assign", 17, 25)
    ]


def test_redaction_handles_conflicting_column(spark, tagger):
    rows = [(1, f'la token = "{"9c0e" * 10}" de +1 (555) 555-0100'), (2, None)]
    documents_df = make_corpus_df(spark, rows, clashing=("secrets",))
    redacted_df = redact(find_secrets(documents_df, tagger), "#").select(
        "doc_id", "text"
    )
    assert sorted_rows(redacted_df) == [
        (1, 'la token = "#" de +1 (555) 555-0100'),
        (2, ""),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "no text"])
def test_corpus_without_text_has_no_spans(spark, tmp_path, rows):
    assert [
        row.spans
        for row in scan_secrets(spark, corpus(tmp_path, documents=rows)).collect()
    ] == [""] * len(rows)
