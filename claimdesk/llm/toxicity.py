"""Toxicity scoring with multiple-instance learning: sentence scores are learned from document-level labels.

A sentence's score is a logistic function of its cues: words, stems, prefixes, suffixes and bigrams. A word that is
harmless once may be offensive when repeated, so each cue has one weight per frequency bin.

A document is toxic if any sentence is (noisy-OR), with a small leak term for causes the model can't observe. Weights
are non-negative and L1-regularised. As a result, a few cues explain the toxic documents, words that merely co-occur
with them get no weight, and clean sentences score exactly 0 regardless of how many a document has.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from claimdesk.llm.arrays import (
    GOLDEN_GAMMA,
    HashSet,
    expand_ranges,
    mix64,
    generate_random_keys,
    mark_run_starts,
    sigmoid,
    sorted_set,
)
from claimdesk.llm.corpus import read_table
from claimdesk.llm.tasks import (
    list_array,
    map_batches,
    struct_array,
    iter_text_chunks,
    with_text_results,
)
from claimdesk.llm.training import (
    Adam,
    SampleLimits,
    sample_labelled_documents,
    predictions,
    read_training_labels,
)
from claimdesk.llm.words import Words, normalize_texts

THRESHOLD = 0.7

_PREFIX_BYTES = (4, 5, 6, 7, 8, 9, 10, 12)
_SUFFIX_BYTES = (4, 6)
*_KIND_KEYS, _STEM_KEY = generate_random_keys(
    0, len(_PREFIX_BYTES) + len(_SUFFIX_BYTES) + 1
)

# A stem is a word minus a short ending. Inflected forms share it, but long words with only a common prefix don't.
_ENDING_BYTES = (1, 2, 3, 4, 5)
_LEAST_STEM_BYTES = 4

# A feature hash's high bits hold a tag: a hash of the prefix or suffix shared by every word with that feature.
_TAG_BITS = 16
_TAGGED_BYTES = min(*_PREFIX_BYTES, *_SUFFIX_BYTES, _LEAST_STEM_BYTES)

# A feature hash's low bits are reserved for the text's row index within its chunk.
_ROW_BITS = np.uint64(2**14 - 1)

# Lower bound of each frequency bin after the first, in cue repetitions per word of text.
_FREQUENCY_THRESHOLDS = np.array([2**-9, 2**-8, 2**-7])
_N_FREQUENCY_BINS = len(_FREQUENCY_THRESHOLDS) + 1

# L1 penalty per bin, scaled by the square root of the sample size because spurious evidence grows at that rate.
# Higher bins are penalised more, so a cue that never occurs in clean texts counts from its first occurrence.
_PENALTIES = 1.2 ** np.arange(_N_FREQUENCY_BINS) / 64
_BASE_LOGIT = -4.0
_STEPS, _RELAXED_FROM, _RELAXATION = 600, 0.7, 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Cue hashes, their incremental weights per frequency bin, and the leak term expressed as a hazard."""

    cues: HashSet
    weights: np.ndarray
    leak: float

    def score(
        self, texts: pa.Array, min_sentence_score: float
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's score and the spans of its sentences scoring at least ``min_sentence_score``."""
        words = Words(normalize_texts(texts))
        is_sentence_start = _mark_sentence_starts(words)
        first_words = np.flatnonzero(is_sentence_start)
        last_words = np.flatnonzero(np.roll(is_sentence_start, -1))
        sentences, cues = _find_sentence_cues(words, is_sentence_start, self.cues)
        hazards = _hazard(
            np.bincount(sentences, self.weights.take(cues), len(first_words))
        )
        rows = words.rows[first_words]
        scores = -np.expm1(-hazards)
        is_flagged = scores >= min_sentence_score
        start, end = words.char_spans(first_words[is_flagged], last_words[is_flagged])
        spans = list_array(
            struct_array(start=start, end=end, score=scores[is_flagged]),
            rows[is_flagged],
            len(texts),
        )
        return -np.expm1(-self.leak - np.bincount(rows, hazards, len(texts))), spans


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train on document labels (``doc_id``, ``label``), using a sample bounded by ``limits``.

    Spark counts the sample's features by class and keeps those associated with toxic documents. Only their occurrences
    are collected for the optimiser, whose L1 penalty selects among them. Without toxic examples, nothing is flagged.
    """
    sample = sample_labelled_documents(documents, labels, limits)
    candidates = HashSet(_select_candidate_cues(sample))

    def find_occurrences(texts: pa.Array) -> list[pa.ListArray]:
        words = Words(normalize_texts(texts))
        is_sentence_start = _mark_sentence_starts(words)
        sentences, cues = _find_sentence_cues(words, is_sentence_start, candidates)
        pairs = struct_array(
            sentence=sentences.astype(np.int32), cue=cues.astype(np.int32)
        )
        return [list_array(pairs, words.rows[is_sentence_start][sentences], len(texts))]

    features_df = with_text_results(
        sample, find_occurrences, "cues array<struct<sentence: int, cue: int>>"
    )
    bags = features_df.drop("text").toArrow().sort_by("draw")
    weights, leak = _fit_noisy_or(
        bags["cues"].combine_chunks(), bags["label"].to_numpy(), len(candidates.hashes)
    )
    is_selected = weights.any(axis=1)
    return ToxicityModel(
        HashSet(candidates.hashes[is_selected]), weights[is_selected], leak
    )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.25
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``offending_sentences`` with per-sentence scores, without a shuffle.

    A sentence ends at a line break, ``.``, ``!`` or ``?``. Its span runs from its first word to its last, in code
    points. Only the text is used, so ids may be null or duplicated. Null or empty text has no sentences and is
    scored by the leak term alone. Existing columns with these two names are overwritten.
    """
    schema = "toxicity double, offending_sentences array<struct<start: bigint, end: bigint, score: double>>"
    return with_text_results(
        documents, lambda texts: model.score(texts, min_sentence_score), schema
    )


def score_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train on the labels that aren't held out, then score every document and locate its toxic sentences."""
    documents = read_table(spark, corpus_dir)
    model = fit_toxicity(documents, read_training_labels(spark, corpus_dir, "toxic"))
    return predictions(
        with_toxicity(documents, model), "toxicity", THRESHOLD, "offending_sentences"
    )


def _mark_sentence_starts(words: Words) -> np.ndarray:
    is_sentence_start = np.append(mark_run_starts(words.rows), True)
    is_sentence_start[
        np.searchsorted(words.starts, np.flatnonzero(words.bytes_among(b".!?\n")))
    ] = True
    return is_sentence_start[:-1]


def _hash_affixes(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Return short hashes (tags) of the given words' prefixes and suffixes."""
    sizes = np.minimum(ends - starts, _TAGGED_BYTES)
    return [
        words.hash_spans(offsets, sizes) >> (64 - _TAG_BITS)
        for offsets in (starts, ends - sizes)
    ]


def _extract_features(
    words: Words, is_sentence_start: np.ndarray, word_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the indices in ``word_idx`` that it applies to and their feature hashes."""
    starts = words.starts[word_idx]
    ends = words.ends[word_idx]
    keys = iter(_KIND_KEYS)
    sizes, (prefix_tags, suffix_tags) = ends - starts, _hash_affixes(
        words, starts, ends
    )

    def tag_hashes(
        idx: np.ndarray | slice, hashes: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            word_idx[idx],
            (tags[idx] << (64 - _TAG_BITS) | hashes >> _TAG_BITS) & ~_ROW_BITS,
        )

    word_hashes = words.hash_spans(starts, sizes)
    yield tag_hashes(slice(None), word_hashes, prefix_tags)
    idx = np.flatnonzero(~np.append(is_sentence_start, True)[word_idx + 1])
    next_starts = words.starts[word_idx[idx] + 1]
    next_ends = words.ends[word_idx[idx] + 1]
    yield tag_hashes(
        idx,
        mix64(
            word_hashes[idx] * GOLDEN_GAMMA
            + words.hash_spans(next_starts, next_ends - next_starts)
        ),
        prefix_tags,
    )
    for lengths, is_suffix in ((_PREFIX_BYTES, False), (_SUFFIX_BYTES, True)):
        for length in lengths:
            idx = np.flatnonzero(sizes >= length)
            hashes = words.hash_spans(
                ends[idx] - length if is_suffix else starts[idx],
                np.full(len(idx), length),
            )
            yield tag_hashes(
                idx, hashes ^ next(keys), suffix_tags if is_suffix else prefix_tags
            )
    for ending_length in _ENDING_BYTES:
        idx = np.flatnonzero(sizes >= _LEAST_STEM_BYTES + ending_length)
        yield tag_hashes(
            idx,
            words.hash_spans(starts[idx], sizes[idx] - ending_length) ^ _STEM_KEY,
            prefix_tags,
        )


def _may_hold_cues(words: Words, cues: HashSet) -> np.ndarray:
    """Return the indices of words that share a tag with any cue. This prefilter has no false negatives."""
    is_cue_tag = np.zeros(2**_TAG_BITS, bool)
    is_cue_tag[cues.hashes >> (64 - _TAG_BITS)] = True
    prefix_hits, suffix_hits = (
        is_cue_tag[tags.view(np.int64)]
        for tags in _hash_affixes(words, words.starts, words.ends)
    )
    return np.flatnonzero(prefix_hits | suffix_hits)


def _bin_frequencies(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return the frequency bin of a cue that occurs ``counts`` times in a text of ``n_words`` words."""
    return np.searchsorted(_FREQUENCY_THRESHOLDS, (counts - 1) / n_words, "right")


def _find_sentence_cues(
    words: Words, is_sentence_start: np.ndarray, cues: HashSet
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, weight index) pairs for the matched cues, sorted by sentence."""
    matches = (
        (idx, *cues.find(hashes))
        for idx, hashes in _extract_features(
            words, is_sentence_start, _may_hold_cues(words, cues)
        )
    )
    word_idx, cue_ids = np.hstack(
        [(idx[found], cue_ids) for idx, found, cue_ids in matches]
    )
    _, inverse, counts = np.unique(
        words.rows[word_idx] << 32 | cue_ids, return_inverse=True, return_counts=True
    )
    match_idx, bins = expand_ranges(
        0, _bin_frequencies(counts[inverse], words.counts[words.rows[word_idx]]) + 1
    )
    sentences = np.cumsum(is_sentence_start)[word_idx[match_idx]] - 1
    return np.divmod(
        sorted_set(sentences << 32 | cue_ids[match_idx] * _N_FREQUENCY_BINS + bins),
        2**32,
    )


def _select_candidate_cues(sample: DataFrame) -> np.ndarray:
    """Select features whose smoothed odds of toxicity are at least twice the baseline in any frequency bin."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_text_chunks(batches):
            words = Words(normalize_texts(chunk["text"]))
            features_by_type = _extract_features(
                words, _mark_sentence_starts(words), np.arange(len(words))
            )
            keys = [
                hashes | words.rows[word_idx].view(np.uint64)
                for word_idx, hashes in features_by_type
            ]
            keys, term_counts = np.unique(np.concatenate(keys), return_counts=True)
            rows = keys & _ROW_BITS
            bins = _bin_frequencies(term_counts, words.counts[rows])
            labels = chunk["label"].to_numpy()[rows]
            for bin_idx in range(_N_FREQUENCY_BINS):
                mask = bins >= bin_idx
                features, starts, doc_counts = np.unique(
                    keys[mask] & ~_ROW_BITS, return_index=True, return_counts=True
                )
                toxic_counts = np.add.reduceat(labels[mask], starts)
                yield [
                    features.view(np.int64),
                    np.full(len(features), bin_idx),
                    doc_counts,
                    toxic_counts,
                ]

    base_rate = sample.agg(avg("label")).first()[0] or 0.0
    counts = map_batches(
        sample,
        count_features,
        "feature bigint, grade int, holders bigint, toxic bigint",
    )
    # Smooth with a pseudocount of three clean documents to discount features that look toxic by chance.
    toxic_rate = F.sum("toxic") / (F.sum("holders") + 3)
    totals = counts.groupBy("feature", "grade").agg(
        toxic_rate.alias("share"), F.sum("toxic").alias("toxic")
    )
    candidates = totals.filter(
        (col("toxic") > 1) & (col("share") >= 2 * base_rate / (1 + base_rate))
    )
    return sorted_set(
        candidates.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
    )


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return the negative log probability that a sentence is clean. Noisy-OR sums these. Zero evidence gives 0."""
    return np.logaddexp(0, _BASE_LOGIT + evidence) - np.logaddexp(0, _BASE_LOGIT)


def _fit_noisy_or(
    bags: pa.ListArray, labels: np.ndarray, n_cues: int
) -> tuple[np.ndarray, float]:
    """Fit the weights and leak term by maximising the L1-penalised likelihood of the document labels.

    The penalty warms up gradually so that weak cues aren't zeroed too early. After feature selection, it is relaxed
    for the selected cues (Meinshausen, 2007), whose weights would otherwise be biased towards zero.
    """
    rows = bags.value_parent_indices().to_numpy()
    sentences, cues = (field.to_numpy() for field in bags.flatten().flatten())
    is_sentence_start = mark_run_starts(rows, sentences)
    sentences = np.cumsum(is_sentence_start) - 1
    rows = rows[is_sentence_start]

    weights = np.zeros((n_cues, _N_FREQUENCY_BINS))
    log_leak = np.array([-3.0])
    optimiser = Adam([weights, log_leak])
    for progress in np.arange(_STEPS) / _STEPS:
        evidence = np.bincount(sentences, weights.take(cues), len(rows))
        leak = np.exp(log_leak)
        probabilities = -np.expm1(
            -leak - np.bincount(rows, _hazard(evidence), len(labels))
        )
        document_grad = 1 - labels / probabilities
        sentence_grad = document_grad[rows] * sigmoid(_BASE_LOGIT + evidence)
        weight_grad = np.bincount(cues, sentence_grad[sentences], weights.size).reshape(
            weights.shape
        )
        penalty_scale = (
            min(5 * progress, 1)
            if progress < _RELAXED_FROM
            else np.where(weights > 0, _RELAXATION, 1)
        )
        gradients = [
            weight_grad + penalty_scale * _PENALTIES * len(labels) ** 0.5,
            leak * document_grad.sum(),
        ]
        optimiser.step(gradients, rate=0.2 * (1 - progress))
        np.maximum(weights, 0, out=weights)
    return weights, float(np.exp(log_leak[0]))
