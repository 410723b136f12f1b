"""Batch tokenization that represents words as spans of a shared byte buffer instead of Python strings."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimdesk.llm.arrays import GOLDEN_GAMMA, expand_ranges, mix64, sizes_to_offsets

NON_ASCII = bytes(range(128, 256))
WORD_BYTES = (string.ascii_letters + string.digits).encode() + NON_ASCII
VISIBLE_BYTES = bytes(range(33, 256))

_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII punctuation and symbols with spaces, preserving character offsets."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )


class Words:
    """A batch of texts tokenized into maximal runs of ``word_bytes``. Each of ``single_bytes`` is its own token.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``rows[i]``. Text ``t`` starts at byte offset
    ``text_starts[t]`` and contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = WORD_BYTES, single_bytes: bytes = b""
    ):
        # Terminate each text with a newline, and pad the buffer so an 8-byte read is safe at any offset.
        lines = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.text_starts = sizes_to_offsets(pc.binary_length(lines).to_numpy())
        self._bytes = bytes(lines.buffers()[2] or b"")[: self.text_starts[-1]] + bytes(
            8
        )

        is_boundary = np.diff(self.bytes_among(word_bytes), prepend=False)
        if single_bytes:
            is_single = self.bytes_among(single_bytes)
            in_word = self.bytes_among(word_bytes)
            self.starts = np.flatnonzero(is_boundary & in_word | is_single)
            self.ends = np.flatnonzero(is_boundary & ~in_word | np.roll(is_single, 1))
        else:
            self.starts, self.ends = np.flatnonzero(is_boundary).reshape(-1, 2).T.copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def data(self) -> np.ndarray:
        """The UTF-8 bytes of all texts."""
        return np.frombuffer(self._bytes, np.uint8)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends - self.starts)

    def translated(self, table: bytes) -> np.ndarray:
        """Return ``data`` mapped through a 256-entry byte lookup table."""
        return np.frombuffer(self._bytes.translate(table), np.uint8)

    def bytes_among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that belong to ``byte_set``."""
        return self.translated(bytes(byte in byte_set for byte in range(256))).view(
            bool
        )

    def hash_spans(
        self, starts: np.ndarray, sizes: np.ndarray, data: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute a 64-bit hash of each span of ``self.data``, or of a translated copy, in 8-byte chunks."""
        data = self.data if data is None else data
        u64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        hashes = mix64(
            (u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]) + GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_spans] - 1) // 8
        span_idx, chunk_idx = expand_ranges(1, n_extra_chunks)
        spans = long_spans[span_idx]
        chunks = (
            u64_view[starts[spans] + 8 * chunk_idx]
            & _LOW_BYTE_MASKS[np.minimum(sizes[spans] - 8 * chunk_idx, 8)]
        )
        chunks = mix64(mix64(chunks) + chunk_idx.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_spans] = mix64(
            hashes[long_spans]
            + np.add.reduceat(chunks, sizes_to_offsets(n_extra_chunks)[:-1])
        )
        return hashes

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self._bytes))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._bytes)]
        return pa.Array.from_buffers(pa.large_binary(), 2 * len(self), buffers).take(
            2 * np.arange(len(self))
        )

    def char_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``[start, end)`` code point offsets within each text for spans from word ``first`` to ``last``."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuations, byte_offsets)
            for byte_offsets in (
                self.text_starts[self.rows[first]],
                self.starts[first],
                self.ends[last],
            )
        )
        return start - text_start, end - text_start


def hash_ngrams(
    hashes: np.ndarray, rows: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and 64-bit hash of each word n-gram. N-grams never cross text boundaries."""
    count = max(len(hashes) - n + 1, 0)
    combined = np.full(count, n, np.uint64)
    for offset in range(n):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    starts = np.flatnonzero(rows[:count] == rows[n - 1 :])
    return starts, mix64(combined[starts])


def hash_shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_ngrams``, but a text with 1 to ``n - 1`` words yields a single shingle of all its words."""
    starts, hashes = hash_ngrams(words.hashes, words.rows, n)
    for size in np.unique(words.counts[(words.counts > 0) & (words.counts < n)]):
        word_idx = np.flatnonzero(words.counts[words.rows] == size)
        short_starts, short_hashes = hash_ngrams(
            words.hashes[word_idx], words.rows[word_idx], size
        )
        insert_at = np.searchsorted(starts, word_idx[short_starts])
        starts = np.insert(starts, insert_at, word_idx[short_starts])
        hashes = np.insert(hashes, insert_at, short_hashes)
    return starts, hashes
