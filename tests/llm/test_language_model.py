"""Test n-gram backoff scores against a recursive, count-based reference implementation."""

import math
import re
from collections import Counter
from random import Random

import pytest

from claimdesk.llm.language_model import score_backoff, score_fluency
from tests.llm.support import (
    sorted_rows,
    corpus,
    make_corpus_df,
    edge_case_documents,
    sample_rows,
)


def split(text):
    return tuple(re.findall(r"[^\W_]+", (text or "").lower()))


def count(texts, order):
    counts = Counter()
    for words in map(split, texts):
        counts.update(
            words[pos : pos + n]
            for n in range(order + 1)
            for pos in range(len(words) - max(n, 1) + 1)
        )
    return counts


def brute_force(rows, training=None, order=3):
    corpus_counts = count(
        [text for _, text in (rows if training is None else training)], order
    )
    for doc_id, text in rows:
        words, excluded_counts = split(text), count(
            [text] if training is None else [], order
        )

        def get_count(ngram):
            return corpus_counts[ngram] - excluded_counts[ngram]

        def score(ngram):
            if not ngram:
                return 1 / (get_count(()) + 1)
            return (
                get_count(ngram) / get_count(ngram[:-1])
                if get_count(ngram)
                else 0.4 * score(ngram[1:])
            )

        log_scores = [
            math.log10(score(words[max(pos + 1 - order, 0) : pos + 1]))
            for pos in range(len(words))
        ]
        yield doc_id, len(words), sum(
            not get_count((word,)) for word in words
        ), math.fsum(log_scores)


def assert_scores(result, expected):
    actual, expected = sorted_rows(
        result.select("doc_id", "n_words", "n_unseen", "log10_score")
    ), sorted_rows(list(expected))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )


def make_repetitive_documents(seed):
    rng = Random(seed)
    return [
        (n, " ".join(rng.choices("abcde", [9, 3, 1, 1, 0.1], k=rng.randint(0, 25))))
        for n in range(60)
    ]


def test_leave_one_out_scores_match_brute_force(spark, small_sample, tmp_path):
    rows = sample_rows(small_sample) + edge_case_documents()
    assert_scores(
        score_fluency(spark, corpus(tmp_path, documents=rows)), brute_force(rows)
    )


@pytest.mark.parametrize(
    "order, training, fan_out",
    [
        (1, None, 99),
        (5, None, 99),
        (3, make_repetitive_documents(2)[:5], 4),
        (2, [], 99),
        (2, None, 3),
    ],
)
def test_multi_block_scores_across_orders_training_corpora_and_fan_outs(
    spark, order, training, fan_out
):
    documents = make_corpus_df(
        spark, make_repetitive_documents(1), clashing=("block", "n_words")
    ).repartition(7)
    training_df = None if training is None else make_corpus_df(spark, training)
    result = score_backoff(
        documents, training_df, order, block_words=50, fan_out=fan_out
    )
    assert_scores(result, brute_force(make_repetitive_documents(1), training, order))


def test_texts_without_words_and_empty_table(spark):
    assert sorted_rows(score_backoff(make_corpus_df(spark, [(1, None), (2, "")]))) == [
        (1, 0, 0.0, None, 0),
        (2, 0, 0.0, None, 0),
    ]
    assert score_backoff(make_corpus_df(spark, [])).collect() == []
