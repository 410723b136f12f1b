"""Test that the toxicity and quality classifiers learn from document labels and generalize to held-out rows."""

import zlib
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from claimdesk.llm import toxicity
from claimdesk.llm.arrays import HashSet, sorted_set
from claimdesk.llm.quality import (
    N_FEATURES,
    AttentionNetwork,
    fit_quality,
    score_quality,
    with_quality,
)
from claimdesk.llm.toxicity import fit_toxicity, score_toxicity, with_toxicity
from claimdesk.llm.training import SampleLimits, sample_labelled_documents
from claimdesk.llm.words import Words, normalize_texts
from tests.llm.support import (
    sorted_rows,
    corpus,
    make_corpus_df,
    edge_case_documents,
    generate_text,
    sample_rows,
)

LABELS_SCHEMA = "doc_id long, label int"


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def generate_sentences(seed, count=6):
    return [generate_text(100 * seed + i, 8) for i in range(count)]


@pytest.mark.parametrize("job, column", [(score_quality, 1), (score_toxicity, 2)])
def test_per_class_recall_on_held_out_rows(spark, samples, job, column):
    corpus_dir = str(samples / "sf0.1")
    predicted = {
        row.doc_id: row.predicted
        for row in job(spark, corpus_dir).filter("held_out").collect()
    }
    for label in (0, 1):
        rows = [
            row
            for row in sample_rows(corpus_dir, "labels")
            if held_out(row[0]) and row[column] == label
        ]
        assert np.mean([predicted[row[0]] == label for row in rows]) > 0.9
        # Low-quality documents stay labelled toxic even if the toxic words are gone, so no text model has full recall.
        detectable_rows = [
            row for row in rows if row[1] == 1 or (job, label) != (score_toxicity, 1)
        ]
        assert np.mean([predicted[row[0]] == label for row in detectable_rows]) > 0.97


@pytest.mark.parametrize("job", [score_quality, score_toxicity])
def test_ignores_held_out_labels_and_scores_edge_cases(
    spark, small_sample, tmp_path, job
):
    rows = sample_rows(small_sample) + edge_case_documents()
    labels = sample_rows(small_sample, "labels") + [
        (None, 1, 1),
        (9001, None, None),
        (9003, 0, 0),
        (9003, 1, 1),
    ]
    scores = sorted_rows(job(spark, corpus(tmp_path, documents=rows, labels=labels)))
    altered_labels = [(row[0], 0, 1) if held_out(row[0]) else row for row in labels]
    assert (
        sorted_rows(
            job(spark, corpus(tmp_path, documents=rows[::-1], labels=altered_labels))
        )
        == scores
    )
    assert len(scores) == len(rows) and all(0 <= row[2] <= 1 for row in scores)


@pytest.mark.parametrize("job, score", [(score_quality, 0.5), (score_toxicity, 0.05)])
def test_without_labels_or_documents(spark, tmp_path, job, score):
    assert job(spark, corpus(tmp_path)).collect() == []
    unlabelled = job(spark, corpus(tmp_path, documents=[(1, "some words"), (2, None)]))
    assert [row.score for row in unlabelled.collect()] == pytest.approx(
        [score] * 2, abs=0.01
    )


def test_locates_toxic_sentence_with_unseen_word_form(spark):
    # "grumbl" with any suffix is a synthetic toxic term.
    rows = [
        (
            n,
            ". ".join(
                generate_sentences(n)
                + [f"{generate_text(n, 3)} grumbl{n}"] * (n % 5 == 0)
            ),
        )
        for n in range(200)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n, _ in rows], LABELS_SCHEMA
    )
    clean_text = ".\n".join(generate_sentences(999, 5000))
    toxic_text = f"{clean_text}. Ré GRUMBLISH ka! {clean_text}"
    documents = make_corpus_df(
        spark,
        [(1, clean_text), (2, toxic_text)],
        clashing=("toxicity", "offending_sentences"),
    )
    clean, toxic = (
        with_toxicity(documents, fit_toxicity(make_corpus_df(spark, rows), labels))
        .orderBy("doc_id")
        .collect()
    )
    assert clean.toxicity < 0.05 and toxic.toxicity > 0.9
    assert [
        toxic_text[span.start : span.end] for span in toxic.offending_sentences
    ] == ["Ré GRUMBLISH ka"]


def test_stem_is_toxic_with_short_suffix_but_not_in_long_word(spark):
    # "grumbl" with a short suffix is a synthetic toxic term.
    def make_text(seed, is_toxic):
        return ". ".join(
            [
                *generate_sentences(seed),
                f"{generate_text(seed, 3)} grumbl{seed}{'' if is_toxic else seed**3}",
            ]
        )

    rows = [(n, make_text(n, n % 5 == 0)) for n in range(100, 1000, 3)]
    model = fit_toxicity(
        make_corpus_df(spark, rows),
        spark.createDataFrame([(n, int(n % 5 == 0)) for n, _ in rows], LABELS_SCHEMA),
    )
    documents = make_corpus_df(
        spark, [(1, make_text(777, False)), (2, make_text(777, True))]
    )
    clean, toxic = with_toxicity(documents, model).orderBy("doc_id").collect()
    assert clean.toxicity < 0.05 and toxic.toxicity > 0.9


def test_learns_rare_feature_among_many_more_frequent_features(spark):
    # The random-letter passage and "grumblish" are synthetic toxic content.
    rng = Random(0)
    toxic_passage = " ".join(
        "".join(rng.choices(ascii_lowercase, k=10)) for _ in range(2000)
    )
    endings = [toxic_passage] * 12 + ["grumblish"] * 10 + [""] * 178
    rows = [
        (n, ". ".join([*generate_sentences(n), ending]))
        for n, ending in enumerate(endings)
    ]
    labels = spark.createDataFrame(
        [(n, int(bool(ending))) for n, ending in enumerate(endings)], LABELS_SCHEMA
    )
    clean_text = ". ".join(generate_sentences(999))
    documents = make_corpus_df(
        spark, [(1, clean_text), (2, f"{clean_text}. grumblish")]
    )
    clean, toxic = (
        with_toxicity(documents, fit_toxicity(make_corpus_df(spark, rows), labels))
        .orderBy("doc_id")
        .collect()
    )
    assert toxic.toxicity > 0.9 and clean.toxicity < 0.05


def test_word_tag_prefilter_does_not_change_scores(monkeypatch):
    texts = pa.array(
        [
            "",
            "a b",
            "x" * 30,
            *(". ".join(generate_sentences(seed)) for seed in range(50)),
        ]
    )
    words = Words(normalize_texts(texts))
    feature_groups = toxicity._extract_features(
        words, toxicity._mark_sentence_starts(words), np.arange(len(words))
    )
    cue_hashes = sorted_set(
        np.concatenate([hashes[:3] for _, hashes in feature_groups])
    )
    model = toxicity.ToxicityModel(
        HashSet(cue_hashes), np.full((len(cue_hashes), 4), 0.1), 0.01
    )
    assert 0 < len(toxicity._may_hold_cues(words, model.cues)) < len(words) / 2
    scores, spans = model.score(texts, 0)

    monkeypatch.setattr(
        toxicity, "_may_hold_cues", lambda words, _: np.arange(len(words))
    )
    unfiltered_scores, unfiltered_spans = model.score(texts, 0)
    assert scores.tolist() == unfiltered_scores.tolist() and spans == unfiltered_spans


def test_attention_identifies_low_quality_passage(spark):
    def make_text(seed, corrupt_index):
        passages = [generate_text(100 * seed + i, 64) for i in range(8)]
        return " ".join(
            p.upper().replace(" ", "$$ ") if n == corrupt_index else p
            for n, p in enumerate(passages)
        )

    labels = spark.createDataFrame(
        [(n, int(n % 16 >= 8)) for n in range(200)], LABELS_SCHEMA
    )
    model = fit_quality(
        make_corpus_df(spark, [(n, make_text(n, n % 16)) for n in range(200)]), labels
    )
    documents = make_corpus_df(
        spark,
        [(1, make_text(777, None)), (2, make_text(777, 5))],
        clashing=("quality", "passage_weights"),
    )
    clean, corrupted = with_quality(documents, model).orderBy("doc_id").collect()
    assert (
        clean.quality > 0.9
        and corrupted.quality < 0.1
        and corrupted.passage_weights[5] > 0.5
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentionNetwork(
        *(rng.normal(0, 0.3, layer.shape) for layer in AttentionNetwork.untrained(rng))
    )
    passages = rng.normal(size=(9, N_FEATURES))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss(model):
        return -np.log(abs(1 - labels - model.forward(passages, sizes)[0])).mean()

    for name, layer, gradient in zip(
        network._fields, network, network.gradients(passages, sizes, labels)
    ):
        step = rng.normal(0, 1e-6, layer.shape)
        loss_delta = compute_loss(
            network._replace(**{name: layer + step})
        ) - compute_loss(network._replace(**{name: layer - step}))
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4), name


@pytest.mark.parametrize(
    "bound, size", [(SampleLimits(documents=7), 7), (SampleLimits(text_bytes=55), 5)]
)
def test_sample_respects_limits_with_duplicate_ids(spark, bound, size):
    documents = make_corpus_df(spark, [(n % 20, f"{n:010}") for n in range(100)])
    labels = spark.createDataFrame([(n, n % 2) for n in range(20)], LABELS_SCHEMA)
    assert sample_labelled_documents(documents, labels, bound).count() == size
