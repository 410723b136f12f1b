"""Shared utilities for classifier-based filters: bounded sampling, a train/holdout split and an optimiser."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, octet_length, xxhash64

from claimdesk.llm.corpus import read_table
from claimdesk.llm.tasks import sanitized_text
from claimdesk.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size in bytes for a classifier's training sample."""

    documents: int = 20_000
    text_bytes: int = 64 * 2**20


def is_held_out() -> Column:
    """Return whether a row is in the holdout set (one third of ids). Rows with a null id are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def read_training_labels(
    spark: SparkSession, corpus_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from the corpus labels, excluding the holdout set."""
    return (
        read_table(spark, corpus_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def predictions(
    scored: DataFrame, score_col: str, threshold: float, *extra_cols: str
) -> DataFrame:
    """Select classifier output: ``doc_id``, ``held_out``, ``score``, ``predicted`` (0 or 1) and ``extra_cols``."""
    predicted = (col(score_col) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col(score_col).alias("score"),
        predicted,
        *extra_cols,
    )


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the lowest values in the hash column ``draw``.

    A pre-filter keeps only a small multiple of ``max_rows``. Without it, every task would send its own top N rows
    to a single task.
    """
    max_hash = min(4 * max_rows * 2**64 // max(df.count(), 1), 2**64 - 1) - 2**63
    return (
        df.filter(col("draw") <= max_hash)
        .distinct()
        .orderBy("draw", *df.columns)
        .limit(max_rows)
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample distinct ``text`` values with their ``label`` and a ``draw`` hash for deterministic ordering.

    Labels other than 0 and 1, or with a null id, are ignored. Conflicting labels for an id or text resolve to 1.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    sampled_labels = sample_by_hash(
        valid_labels.withColumn("draw", xxhash64("doc_id")), limits.documents
    )
    texts = documents.select("doc_id", sanitized_text().alias("text"))
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    deduplicated = labelled.groupBy("text").agg(F.max("label").alias("label"))
    with_sizes = deduplicated.withColumns(
        {"draw": xxhash64("text"), "size": octet_length("text")}
    )
    sample = materialize(with_sizes).filter(col("size") <= limits.text_bytes)

    candidates = (
        sample.select("draw", "size").orderBy("draw").limit(limits.documents).toArrow()
    )
    selected_hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= limits.text_bytes
    ]
    return sample.filter(
        col("draw") <= int(selected_hashes[-1]) if len(selected_hashes) else lit(False)
    ).drop("size")


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._parameters = parameters
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], rate: float) -> None:
        """Run one optimisation step. The learning rate ``rate`` roughly bounds the size of each update."""
        self._steps += 1
        for param, gradient, (mean, mean_sq) in zip(
            self._parameters, gradients, self._moments, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            param -= (
                rate
                / (1 - 0.9**self._steps)
                * mean
                / (np.sqrt(mean_sq / (1 - 0.99**self._steps)) + 1e-8)
            )
