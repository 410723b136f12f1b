"""Test BPE encoding and decoding against the reference ``tokenizers`` library."""

import os
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimdesk.llm.bpe import (
    DEFAULT_VOCABULARY,
    Vocabulary,
    decode,
    encode,
    tokenize_documents,
)
from tests.llm.support import (
    sorted_rows,
    corpus,
    make_corpus_df,
    edge_case_documents,
    sample_rows,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@given(
    st.lists(
        st.text()
        | st.sampled_from(["<|endoftext|>", " ", "\n\n", "'ll", "aaaa", "\x1c", "࢏"])
    )
)
@settings(deadline=None, max_examples=300)
def test_encoding_matches_reference_and_round_trips(vocabulary, library, parts):
    text = "".join(parts)
    ids = vocabulary.encode(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids]
    assert vocabulary.decode(ids).to_pylist() == [text]


@given(st.lists(st.text("aethn é", min_size=1)))
@settings(deadline=None)
def test_heap_merge_matches_rank_array_merge(vocabulary, words):
    heap_ids = [vocabulary.merge_long(word.encode()) for word in words]
    assert vocabulary.merge_short(pa.array(words, pa.string())).to_pylist() == heap_ids


@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
@settings(deadline=None)
def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(
    vocabulary, library, ids
):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_report_digests_match_reference(spark, library, small_sample, tmp_path):
    rows = sample_rows(small_sample) + edge_case_documents()
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert sorted_rows(
        tokenize_documents(spark, corpus(tmp_path, documents=rows))
    ) == sorted_rows(expected)


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_round_trip_with_column_name_collisions(spark, vocabulary, rows):
    documents = make_corpus_df(spark, rows, clashing=("token_ids", "decoded", "other"))
    result = decode(encode(documents, vocabulary), vocabulary).select(
        "doc_id", "decoded", "other"
    )
    assert sorted_rows(result) == sorted_rows(
        [(doc_id, text or "", "mine") for doc_id, text in rows]
    )


def test_null_ids_are_skipped(spark, vocabulary):
    df = spark.createDataFrame([(None,), ([64, None, -1, 65],)], "token_ids array<int>")
    assert sorted_rows(decode(df, vocabulary).select("decoded")) == [("",), ("ab",)]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
