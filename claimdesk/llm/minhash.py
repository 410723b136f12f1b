"""Word n-gram shingling and MinHash locality-sensitive hashing (LSH) for finding similar sets."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from claimdesk.llm.arrays import GOLDEN_GAMMA, mix64, generate_random_keys
from claimdesk.llm.words import Words, normalize_texts, hash_shingles


@dataclass(frozen=True)
class Banding:
    """LSH banding of ``bands`` x ``rows`` MinHash values. Sets that match in all rows of any band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that finds a pair at the threshold with probability at least ``recall``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes are too few for a recall of {recall} at {threshold}."
        )

    def chance(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity share a band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(
        self, hashes: np.ndarray, starts: np.ndarray, seed: int
    ) -> np.ndarray:
        """Return one row of band hashes per set. The sets are concatenated in ``hashes`` at the offsets ``starts``."""
        values = (hashes >> 32).astype(np.uint32) | 1
        permuted = np.empty_like(values)
        bands = np.zeros((len(starts), self.bands), np.uint64)
        for i, multiplier in enumerate(
            generate_random_keys(seed, self.bands * self.rows).astype(np.uint32) | 1
        ):
            min_hashes = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
            band = i // self.rows
            bands[:, band] = mix64(bands[:, band] + GOLDEN_GAMMA + min_hashes)
        return bands.view(np.int64)


def hash_text_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all word n-grams in ``texts``, and each text's start offset into the hashes.

    Case and punctuation are ignored. A text with fewer than ``n`` words yields a single n-gram of all its words, and
    a text with no words yields a hash of its raw bytes, so no set is empty.
    """
    words = Words(normalize_texts(texts))
    shingle_starts, hashes = hash_shingles(words, n)
    starts = np.searchsorted(shingle_starts, words.bounds[:-1])
    has_no_words = words.counts == 0
    if has_no_words.any():
        raw = Words(texts.filter(has_no_words))
        hashes = np.insert(
            hashes,
            starts[has_no_words],
            raw.hash_spans(raw.text_starts[:-1], np.diff(raw.text_starts)),
        )
    return hashes, starts + np.cumsum(has_no_words) - has_no_words
