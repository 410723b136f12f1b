"""NumPy helpers for hashing and ragged arrays."""

import numpy as np
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def generate_random_keys(seed: int, count: int) -> np.ndarray:
    """Generate seeded pseudo-random 64-bit integers that are reproducible across library versions."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
        + np.uint64(seed % 2**64)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray | int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two flat arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def sorted_set(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values, axis=None)
    return values[mark_run_starts(values)]


def compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with Zstandard. Bytes are grouped by significance (byte shuffle) so small values compress well."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(8 * len(values))
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in byte_planes
    ]
    return b"".join([*blocks, compressor.flush()])


def decompress_ints(compressed: bytes) -> np.ndarray:
    """Decompress the output of ``compress_ints`` into signed 64-bit integers."""
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.flatten()
        .view("<i8")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class HashSet:
    """Sorted 64-bit hashes with a prefilter on their leading bits that rejects most non-members in one lookup."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        prefix_bits = min(max(len(hashes).bit_length() + 6, 16), 26)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(2**prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as ascending indices into ``probes`` and the corresponding indices into ``hashes``."""
        candidates = np.flatnonzero(
            self._occupied[(probes >> self._shift).view(np.int64)]
        )
        starts, stops = (
            np.searchsorted(self.hashes, probes[candidates], side)
            for side in ("left", "right")
        )
        candidate_indices, hash_indices = expand_ranges(starts, stops - starts)
        return candidates[candidate_indices], hash_indices
