"""Check vectorized word tokenization against plain Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimdesk.llm.arrays import compress_ints, decompress_ints
from claimdesk.llm.words import Words, normalize_texts, hash_shingles

TEXTS = st.lists(st.text("aaaaB1 .\né😀\x00", max_size=40), max_size=6)


@given(TEXTS, st.booleans())
@settings(deadline=None)
def test_words_and_offsets_match_regex(texts, with_dots):
    words = Words(pa.array(["skipped", *texts])[1:], single_bytes=b"." * with_dots)
    pattern = "[aB1é😀]+" + r"|\." * with_dots
    expected = [
        (row, *m.span(), m[0].encode())
        for row, text in enumerate(texts)
        for m in re.finditer(pattern, text)
    ]
    indices = np.arange(len(words))
    assert (
        list(
            zip(
                words.rows,
                *words.char_spans(indices, indices),
                words.strings().to_pylist()
            )
        )
        == expected
    )


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_hashes_match_only_for_identical_shingles(texts, n):
    tokenized = [re.findall("[aB1é😀]+", text) for text in texts]
    shingles = [
        tuple(words[i : i + n])
        for words in tokenized
        if words
        for i in range(max(len(words) - n, 0) + 1)
    ]
    _, hashes = hash_shingles(Words(pa.array(texts, pa.string())), n)
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_normalization_preserves_character_offsets():
    assert normalize_texts(pa.array(["“İÉ”—x Y"])).to_pylist() == [" ié  x y"]


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_integer_compression_round_trips(values):
    assert (
        decompress_ints(compress_ints(np.array(values, np.uint64)))
        .view(np.uint64)
        .tolist()
        == values
    )
