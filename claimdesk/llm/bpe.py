"""Byte-level BPE encoding and decoding using a pretrained vocabulary file.

Text is pre-tokenized into words, and each distinct word's bytes are merged pairwise, lowest merge rank first.
The vocabulary has a fixed size and is broadcast, so no shuffle is needed.
"""

import heapq
import json
import os
import re
import sys
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, octet_length, sha2
from tokenizers import Regex, normalizers

from claimdesk.llm.arrays import sizes_to_offsets, mark_run_starts
from claimdesk.llm.corpus import read_table
from claimdesk.llm.tasks import ship_library, with_text_results

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Byte-level pre-tokenizer regex, with placeholders for the Unicode letter, number and whitespace classes.
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# Character classes limited to the Basic Multilingual Plane (BMP) match several times faster.
_BMP_SIZE = 2**16
_NON_BMP_PATTERN = re.compile(f"[{chr(_BMP_SIZE)}-{chr(sys.maxunicode)}]")

# Sentinels: the symbol that pads both ends of a word, and the rank of a pair with no merge rule.
_EDGE, _NO_MERGE = -1, 2**31 - 1
_SHORT_WORD_BYTES = 256

# Words are deduplicated within chunks of this size, so each distinct word is encoded once per chunk.
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes indexed by ID, and merge ``pairs`` and their resulting IDs indexed by rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    added_ids: dict[str, int]
    added_tokens: re.Pattern
    basic_words: re.Pattern
    any_words: re.Pattern

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, by default from the ``TOKENIZER_DIR`` directory.

        Truncation, padding and post-processing settings are ignored. Anything but plain byte-level BPE is rejected.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        config = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
        token_to_id = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in (token_to_id | added_ids).items()
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(added_ids, key=len, reverse=True))
        )
        return cls(
            tokens=pa.array(
                map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
            ),
            byte_ids=np.array(
                [
                    token_to_id[char]
                    for char in sorted(char_to_byte, key=char_to_byte.get)
                ],
                np.int32,
            ),
            pairs=pd.Index(
                [
                    token_to_id[left] << 32 | token_to_id[right]
                    for left, right in merges
                ],
                dtype=np.int64,
            ),
            merged_ids=np.array(
                [token_to_id[left + right] for left, right in merges], np.int32
            ),
            added_ids=added_ids,
            added_tokens=re.compile(f"({added_token_pattern or '(?!)'})"),
            basic_words=_compile_word_pattern(_BMP_SIZE),
            any_words=_compile_word_pattern(sys.maxunicode + 1),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs. Special tokens that appear literally in the text map to their own IDs."""
        pretokenized = pa.array(
            map(self._words_of, texts.to_pylist()), pa.list_(pa.string())
        )
        occurrences = pretokenized.flatten().dictionary_encode()
        words = occurrences.dictionary
        is_added = np.asarray(pc.is_in(words, pa.array(self.added_ids, pa.string())))
        needs_fallback = is_added | (
            pc.binary_length(words).to_numpy() > _SHORT_WORD_BYTES
        )
        fallback_ids = [
            (
                [self.added_ids[word]]
                if word in self.added_ids
                else self.merge_long(word.encode())
            )
            for word in words.filter(needs_fallback).to_pylist()
        ]
        encoded_words = pa.concat_arrays(
            [
                self.merge_short(words.filter(~needs_fallback)),
                pa.array(fallback_ids, pa.list_(pa.int32())),
            ]
        )
        ids = encoded_words.take(
            np.argsort(np.argsort(needs_fallback, kind="stable"))[
                occurrences.indices.to_numpy()
            ]
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(pretokenized.offsets), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = ids.fill_null([])
        flat_ids = ids.flatten()
        is_in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        token_bytes = self.tokens.take(
            pc.if_else(is_in_range, flat_ids, None)
        ).fill_null(b"")
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(
                pc.subtract(ids.offsets, ids.offsets[0]), token_bytes
            ),
            b"",
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def merge_short(self, words: pa.Array) -> pa.ListArray:
        """Apply vectorized BPE merges to a batch of words, using a contiguous rank array per word.

        Each word is a row of ``symbols``, and the same row of ``ranks`` holds the merge rank of each adjacent pair.
        Each iteration merges the lowest-ranked pair in every row and recomputes the two adjacent ranks, so all rows
        shrink in lockstep. A word is added when the rows reach its length and removed when it has no merges left.
        """
        sizes = pc.binary_length(words).to_numpy()
        offsets = sizes_to_offsets(sizes)
        max_size = sizes.max(initial=1)
        unmerged_ids = self.byte_ids[
            np.frombuffer("".join(words.to_pylist()).encode(), np.uint8)
        ]
        word_indices, symbols, ranks = np.empty(0, int), *(
            np.empty((0, max_size + padding), np.int32) for padding in (2, 1)
        )
        finished = []
        for size in range(max_size, 0, -1):
            new_indices = np.flatnonzero(sizes == size)
            new_symbols = np.pad(
                unmerged_ids[offsets[new_indices, None] + np.arange(size)],
                [(0, 0), (1, 1)],
                constant_values=_EDGE,
            )
            word_indices, symbols = np.append(word_indices, new_indices), np.vstack(
                [symbols, new_symbols]
            )
            ranks = np.vstack(
                [ranks, self._ranks_of(new_symbols[:, :-1], new_symbols[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            is_done = min_ranks == _NO_MERGE
            finished.append(
                (
                    word_indices[is_done],
                    np.full(is_done.sum(), size),
                    symbols[is_done, 1:-1].ravel(),
                )
            )
            word_indices, symbols, ranks, merge_pos, min_ranks = (
                values[~is_done]
                for values in (word_indices, symbols, ranks, merge_pos, min_ranks)
            )

            rows = np.arange(len(merge_pos))
            keep_mask = np.arange(size + 2) != merge_pos[:, None]
            symbols, ranks = symbols[keep_mask].reshape(-1, size + 1), ranks[
                keep_mask[:, :-1]
            ].reshape(-1, size)
            symbols[rows, merge_pos] = self.merged_ids[min_ranks]
            for pair_pos in (merge_pos - 1, merge_pos):
                ranks[rows, pair_pos] = self._ranks_of(
                    symbols[rows, pair_pos], symbols[rows, pair_pos + 1]
                )

        word_indices, counts, ids = map(np.concatenate, zip(*finished))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(counts).astype(np.int32), ids
        ).take(np.argsort(word_indices))

    def merge_long(self, word: bytes) -> list[int]:
        """Apply the same merges as ``merge_short`` to one long word, using a heap to avoid quadratic scanning."""
        symbols = [_EDGE, *self.byte_ids[list(word)].tolist(), _EDGE]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def push_candidate(left: int) -> None:
            if (pair := symbols[left] << 32 | symbols[next_pos[left]]) in self.pairs:
                heapq.heappush(heap, (self.pairs.get_loc(pair), left, pair))

        for pos in range(1, len(word)):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            right = next_pos[pos]
            if symbols[pos] << 32 | symbols[right] == pair:
                symbols[pos], symbols[right] = int(self.merged_ids[rank]), _EDGE
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol != _EDGE]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32).reshape(left.shape)
        )

    def _words_of(self, text: str) -> list[str]:
        pattern = self.any_words if _NON_BMP_PATTERN.search(text) else self.basic_words
        words = []
        for i, segment in enumerate(self.added_tokens.split(text)):
            words += [segment] if i % 2 else pattern.findall(segment)
        return words


def encode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` for the full text, without inserting special tokens. Null or empty text yields an empty array.

    Rows are encoded independently, so null or duplicate document IDs are fine. An existing ``token_ids`` is overwritten.
    """
    broadcast_vocab = documents_df.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "token_ids array<int>"
    return with_text_results(
        documents_df,
        lambda texts: [broadcast_vocab.value.encode(texts)],
        schema,
        piece_bytes=_CHUNK_BYTES,
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: Column | str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a ``decoded`` column, keeping special tokens. A null array yields an empty string."""
    ship_library(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("string")
    def decode_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_vocab.value.decode(batch[i : i + 256])
                for i in range(0, len(batch), 256)
            ]
        )

    return df.withColumn("decoded", decode_batch(ids_column))


def encode_and_decode(
    documents_df: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in a single Python call, equivalent to ``encode`` followed by ``decode``.

    If ``packed`` is set, each text's IDs are one binary value of little-endian 32-bit integers, as read by training jobs.
    """
    broadcast_vocab = documents_df.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip(texts: pa.Array) -> list:
        ids = broadcast_vocab.value.encode(texts)
        return [
            _pack_token_ids(ids) if packed else ids,
            broadcast_vocab.value.decode(ids),
        ]

    schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
    return with_text_results(documents_df, round_trip, schema, piece_bytes=_CHUNK_BYTES)


def tokenize_documents(
    spark: SparkSession, corpus_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and the SHA-256 of its token IDs and decoded text."""
    return encode_and_decode(
        read_table(spark, corpus_dir), Vocabulary.load(vocabulary_path), packed=True
    ).select(
        "doc_id",
        (octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _pack_token_ids(ids: pa.ListArray) -> list[bytes]:
    flat_ids = ids.values.to_numpy().astype("<u4")
    return [
        flat_ids[start:stop].tobytes()
        for start, stop in pairwise(ids.offsets.to_pylist())
    ]


@cache
def _compile_word_pattern(code_points: int) -> re.Pattern:
    """Compile the pre-tokenizer regex for text limited to the first ``code_points`` Unicode code points.

    Regex engines support different Unicode versions, so character classes are derived from the ``tokenizers`` library.
    """
    characters = (
        np.arange(code_points, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )

    def build_char_ranges(char_class: str) -> str:
        class_filter = normalizers.Replace(Regex(f"[^{char_class}]+"), "")
        class_chars = "".join(
            class_filter.normalize_str(characters[i : i + 4096])
            for i in range(0, len(characters), 4096)
        )
        is_range_start = mark_run_starts(
            np.frombuffer(class_chars.encode("utf-32-le"), "<u4")
            - np.arange(len(class_chars))
        )
        bounds = zip(
            np.flatnonzero(is_range_start), np.flatnonzero(np.roll(is_range_start, -1))
        )
        return "".join(
            f"{class_chars[first]}-{class_chars[last]}" for first, last in bounds
        )

    return re.compile(
        _PRETOKENIZER_TEMPLATE.format_map(
            {
                name: build_char_ranges(char_class)
                for name, char_class in _CHAR_CLASSES.items()
            }
        )
    )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 maps to itself; other bytes use code points after U+00FF."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped)
    }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
