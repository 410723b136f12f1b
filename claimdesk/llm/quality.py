"""Document quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each passage of a document is represented by character distribution, word distribution and repetition features, then
embedded by a learned layer. Gated attention weights the passages, and the weighted mean of their embeddings is scored.
Labels are at document level only: attention learns which passages determine the label.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimdesk.llm.arrays import (
    expand_ranges,
    sizes_to_offsets,
    mark_run_starts,
    sigmoid,
    sorted_set,
)
from claimdesk.llm.corpus import read_table
from claimdesk.llm.tasks import with_text_results
from claimdesk.llm.training import (
    Adam,
    SampleLimits,
    sample_labelled_documents,
    predictions,
    read_training_labels,
)
from claimdesk.llm.words import NON_ASCII, VISIBLE_BYTES, Words, hash_ngrams

THRESHOLD = 0.5
PASSAGE_WORDS = 64

# Bytes not in any of these classes map to class 0.
_BYTE_CLASSES = [
    *(
        chars.encode()
        for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    ),
    *(char.encode() for char in " \t\n" + string.punctuation),
    NON_ASCII,
]
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_WORD_LENGTH_BINS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 32])
_WORD_BUCKETS = 32
N_FEATURES = len(_BYTE_CLASSES) + 1 + len(_WORD_LENGTH_BINS) + 1 + _WORD_BUCKETS + 4

_CODE_SIZE, _ATTENTION_SIZE = 32, 16
_STEPS, _BAGS_PER_STEP, _DECAY = 1200, 64, 1e-3


class AttentionNetwork(NamedTuple):
    """Weights of the encoder, the two attention branches, the attention output layer and the classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "AttentionNetwork":
        """Initialise the hidden layers randomly and the classifier to zero, so every input scores 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        attention_layers = (
            init_weights(_CODE_SIZE, _ATTENTION_SIZE),
            init_weights(_CODE_SIZE, _ATTENTION_SIZE),
            init_weights(_ATTENTION_SIZE),
        )
        return cls(
            init_weights(N_FEATURES, _CODE_SIZE),
            np.zeros(_CODE_SIZE),
            *attention_layers,
            np.zeros(_CODE_SIZE),
            np.zeros(1)
        )

    def forward(
        self, passages: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the bag scores and passage attention weights, followed by the intermediate activations."""
        starts = sizes_to_offsets(bag_sizes)[:-1]
        embeddings = np.tanh(passages @ self.encoder + self.encoder_bias)
        contents = np.tanh(embeddings @ self.content)
        gates = sigmoid(embeddings @ self.gate)
        logits = (contents * gates) @ self.attention
        weights = np.exp(logits - np.maximum.reduceat(logits, starts).repeat(bag_sizes))
        weights /= np.add.reduceat(weights, starts).repeat(bag_sizes)
        pooled = np.add.reduceat(weights[:, None] * embeddings, starts)
        return (
            sigmoid(pooled @ self.classifier + self.classifier_bias),
            weights,
            embeddings,
            contents,
            gates,
            pooled,
        )

    def gradients(
        self, passages: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> "AttentionNetwork":
        """Compute the gradient of the mean log loss with respect to each parameter."""
        scores, weights, embeddings, contents, gates, pooled = self.forward(
            passages, bag_sizes
        )
        d_output = (scores - labels) / len(labels)
        d_passage = d_output.repeat(bag_sizes) * weights
        d_logit = d_passage * (
            (embeddings - pooled.repeat(bag_sizes, axis=0)) @ self.classifier
        )
        d_product = np.outer(d_logit, self.attention)
        d_content = d_product * gates * (1 - contents**2)
        d_gate = d_product * contents * gates * (1 - gates)
        d_embedding = (
            np.outer(d_passage, self.classifier)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_embedding * (1 - embeddings**2)
        return AttentionNetwork(
            encoder=passages.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=embeddings.T @ d_content,
            gate=embeddings.T @ d_gate,
            attention=d_logit @ (contents * gates),
            classifier=d_output @ pooled,
            classifier_bias=d_output.sum(keepdims=True),
        )


@dataclass(frozen=True)
class QualityModel:
    """An attention network with the centre and scale used to standardise its input features."""

    network: AttentionNetwork
    centre: np.ndarray
    scale: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's score and the attention weights of its passages."""
        passages, bag_sizes = extract_passage_features(texts)
        scores, weights, *_ = self.network.forward(
            (passages - self.centre) / self.scale, bag_sizes
        )
        # Round because the last digits of a matrix product depend on which other texts are in the batch.
        return scores.round(9), pa.ListArray.from_arrays(
            sizes_to_offsets(bag_sizes).astype(np.int32), weights.round(9)
        )


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages of at most ``PASSAGE_WORDS`` words; return their features and count per text."""
    words = Words(texts, VISIBLE_BYTES)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_ids, positions = expand_ranges(0, bag_sizes)
    word_offsets = (
        words.bounds[text_ids]
        + positions * words.counts[text_ids] // bag_sizes[text_ids]
    )
    byte_offsets = np.where(
        positions == 0,
        words.text_starts[text_ids],
        np.append(words.starts, 0)[word_offsets],
    )
    n_words = np.diff(word_offsets, append=len(words))
    n_bytes = np.diff(byte_offsets, append=words.text_starts[-1])
    word_to_passage = np.arange(len(text_ids)).repeat(n_words)
    byte_to_passage = np.arange(len(text_ids)).repeat(n_bytes)

    def sqrt_frequencies(
        passage_ids: np.ndarray,
        totals: np.ndarray,
        bins: np.ndarray | int = 0,
        n_bins: int = 1,
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_bins + bins, minlength=len(text_ids) * n_bins
        ).reshape(-1, n_bins)
        return np.sqrt(counts / np.maximum(totals, 1)[:, None])

    def sqrt_distinct_ratio(passage_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return sqrt_frequencies(
            sorted_set(passage_ids << 32 | (hashes >> 32).view(np.int64)) >> 32, n_words
        )

    bigram_starts, bigram_hashes = hash_ngrams(words.hashes, word_to_passage, 2)
    features = [
        sqrt_frequencies(
            byte_to_passage,
            n_bytes,
            words.translated(_BYTE_TO_CLASS)[: len(byte_to_passage)],
            len(_BYTE_CLASSES) + 1,
        ),
        sqrt_frequencies(
            word_to_passage,
            n_words,
            np.searchsorted(_WORD_LENGTH_BINS, words.ends - words.starts),
            len(_WORD_LENGTH_BINS) + 1,
        ),
        sqrt_frequencies(
            word_to_passage,
            n_words,
            (words.hashes % _WORD_BUCKETS).view(np.int64),
            _WORD_BUCKETS,
        ),
        sqrt_frequencies(
            word_to_passage[~mark_run_starts(word_to_passage, words.hashes)], n_words
        ),
        sqrt_distinct_ratio(word_to_passage, words.hashes),
        sqrt_distinct_ratio(word_to_passage[bigram_starts], bigram_hashes),
        n_words[:, None] / PASSAGE_WORDS,
    ]
    return np.hstack(features, dtype=np.float32), bag_sizes


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> QualityModel:
    """Train on document labels (``doc_id``, ``label``), using Spark to featurise a sample capped by ``limits``.

    If there are no usable labels, the model scores every text 0.5.
    """

    def extract_features(texts: pa.Array) -> list[pa.ListArray]:
        features, sizes = extract_passage_features(texts)
        return [
            pa.ListArray.from_arrays(
                sizes_to_offsets(sizes * N_FEATURES).astype(np.int32), features.ravel()
            )
        ]

    sample = sample_labelled_documents(documents, labels, limits)
    bags = (
        with_text_results(sample, extract_features, "features array<float>")
        .drop("text")
        .toArrow()
        .sort_by("draw")
    )
    rng = np.random.default_rng(seed)
    network = AttentionNetwork.untrained(rng)
    if not len(bags):
        return QualityModel(network, np.zeros(N_FEATURES), np.ones(N_FEATURES))

    features = bags["features"].combine_chunks()
    bag_labels = bags["label"].to_numpy()
    passages = features.flatten().to_numpy().reshape(-1, N_FEATURES)
    bag_sizes = features.value_lengths().to_numpy() // N_FEATURES
    starts = sizes_to_offsets(bag_sizes)
    centre = passages.mean(axis=0)
    scale = passages.std(axis=0) + 0.05
    optimiser = Adam(list(network))
    for progress in np.arange(_STEPS) / _STEPS:
        batch = rng.integers(len(bags), size=_BAGS_PER_STEP)
        _, passage_ids = expand_ranges(starts[batch], bag_sizes[batch])
        gradients = network.gradients(
            (passages[passage_ids] - centre) / scale,
            bag_sizes[batch],
            bag_labels[batch],
        )
        regularised_gradients = [
            gradient + _DECAY * param for gradient, param in zip(gradients, network)
        ]
        optimiser.step(regularised_gradients, rate=0.01 * (1 - progress))
    return QualityModel(network, centre, scale)


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``passage_weights`` (attention weights that sum to 1), without a shuffle.

    Every passage is encoded, however long the text. A null or empty text is one passage with no words. Scores depend
    only on the text, so IDs may be null or duplicated. Existing columns with either name are overwritten.
    """
    return with_text_results(
        documents, model.score, "quality double, passage_weights array<double>"
    )


def score_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train the quality model, excluding held-out labels, then score every document."""
    documents = read_table(spark, corpus_dir)
    model = fit_quality(documents, read_training_labels(spark, corpus_dir, "quality"))
    return predictions(with_quality(documents, model), "quality", THRESHOLD)
