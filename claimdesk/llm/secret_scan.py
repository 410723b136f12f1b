"""Detect credentials in text using rules, plus a conditional random field (CRF) for those the rules miss.

The CRF assigns a BIO (begin, inside, outside) tag to every token, which is a word or a punctuation mark. Its
features cover the token's shape, the neighbouring tokens and the file type.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    sha2,
    size,
    transform,
    xxhash64,
)

from claimdesk.llm.arrays import expand_ranges, mark_run_starts
from claimdesk.llm.corpus import read_table
from claimdesk.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainModel
from claimdesk.llm.secret_examples import generate_synthetic_examples
from claimdesk.llm.secret_rules import RULES, find_candidate_texts, find_rule_matches
from claimdesk.llm.tasks import sanitized_text, with_text_results
from claimdesk.llm.words import NON_ASCII, Words

TAGGED = "tagged"
KINDS = [*RULES, TAGGED]

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_FEATURE_CARDINALITY = 2**16
_PUNCTUATION = string.punctuation.encode()

# One bit per byte class. Letters that can be hexadecimal digits have separate classes.
_LETTERS = [b"abcdef", b"ghijklmnopqrstuvwxyz"]
_BYTE_CLASSES = [
    *_LETTERS,
    *map(bytes.upper, _LETTERS),
    b"0123456789",
    NON_ASCII,
    _PUNCTUATION,
]
_CLASS_BITS = bytes(
    sum(1 << bit for bit, members in enumerate(_BYTE_CLASSES) if byte in members)
    for byte in range(256)
)
_BYTE_TO_CASE = bytes(
    bytes([byte]).isupper() + 2 * bytes([byte]).isdigit() for byte in range(256)
)
_LOWER_CASE = bytes(range(256)).lower()
_LENGTH_BUCKETS = np.searchsorted(
    [1, 2, 3, 4, 6, 7, 9, 12, 15, 19, 23, 31, 39], np.arange(41)
)


def fit_tagger(
    examples: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> ChainModel:
    """Train the CRF on up to ``max_examples`` rows of short ``text`` with ``secrets`` spans (``start``, ``end``).

    Offsets are in code points. A null list means no secrets. A tagger trained on no examples tags nothing.
    """
    sample_df = (
        examples.select(sanitized_text().alias("text"), "secrets")
        .orderBy(xxhash64("text"))
        .limit(max_examples)
    )
    sample = sample_df.toArrow()
    texts = sample["text"].combine_chunks()
    secrets = sample["secrets"].combine_chunks()
    tokens = _tokenize(texts)

    starts, ends = (
        tokens.rows << 32 | offsets
        for offsets in tokens.char_spans(*[np.arange(len(tokens))] * 2)
    )
    spans = secrets.flatten()
    row_offsets = secrets.value_parent_indices().to_numpy() << 32
    first = np.searchsorted(
        ends, row_offsets | spans.field("start").to_numpy(), "right"
    )
    stop = np.searchsorted(starts, row_offsets | spans.field("end").to_numpy())
    tags = np.full(len(tokens), OUTSIDE)
    tags[expand_ranges(first, np.maximum(stop - first, 0))[1]] = INSIDE
    tags[first[stop > first]] = BEGIN
    return ChainModel.fit(
        _extract_features(texts, tokens),
        tokens.counts,
        tags,
        _FEATURE_CARDINALITY,
        seed,
    )


def find_secrets(documents: DataFrame, tagger: ChainModel) -> DataFrame:
    """Add ``secrets`` and ``matches``: spans (``kind``, ``start``, ``end``) in code points, sorted by start and kind.

    Both include every rule match. For an assignment, ``matches`` covers the full match for reporting, and ``secrets``
    only the value for redaction. Each column also includes the tagger's spans that aren't contained in one of its
    rule spans. Null or empty text has no spans, and ids are ignored. Requires no shuffle, and overwrites existing
    columns with these names.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    def scan_batch(texts: pa.Array) -> list[list]:
        secrets = [[] for _ in range(len(texts))]
        matches = [[] for _ in range(len(texts))]
        for row in find_candidate_texts(texts):
            text = texts[row].as_py()
            secrets[row], matches[row] = list(find_rule_matches(text)), list(
                find_rule_matches(text, whole=True)
            )
        for row, start, end in zip(*_predict_spans(texts, broadcast_tagger.value)):
            secrets[row].append((TAGGED, start, end))
            matches[row].append((TAGGED, start, end))
        return [
            list(map(_sort_and_deduplicate_spans, secrets)),
            list(map(_sort_and_deduplicate_spans, matches)),
        ]

    return with_text_results(
        documents, scan_batch, f"secrets {_SPANS_TYPE}, matches {_SPANS_TYPE}"
    )


def redact(scanned_df: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Mask the ``secrets`` from ``find_secrets`` in ``text``. Overlapping spans are merged. Null text becomes empty."""

    def redact_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], mask]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array, secrets: pa.Array) -> list[list[str]]:
        return [list(map(redact_text, texts.to_pylist(), secrets.to_pylist()))]

    return with_text_results(scanned_df, redact_batch, "text string", col("secrets"))


def scan_secrets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's rule match counts by kind, a digest of those matches, and all detected spans."""
    documents = read_table(spark, corpus_dir)
    scanned_df = find_secrets(
        documents, fit_tagger(generate_synthetic_examples(documents))
    )

    def filter_matches(*kinds: str) -> Column:
        return F.filter("matches", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(size(filter_matches(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_matches(*RULES)), 256).alias("base_sha256"),
        format_spans(col("matches")).alias("spans"),
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words(texts, single_bytes=_PUNCTUATION)


def _extract_features(texts: pa.Array, tokens: Words) -> np.ndarray:
    """Return a matrix of shape (features, tokens) with values below ``_FEATURE_CARDINALITY``."""
    sizes = tokens.ends - tokens.starts
    is_first = mark_run_starts(tokens.rows)
    classes = np.bitwise_or.reduceat(
        tokens.translated(_CLASS_BITS), tokens.starts
    ).astype(np.uint16)
    # Random strings switch between lower case, upper case and digits far more often than words do.
    is_switch = np.diff(tokens.translated(_BYTE_TO_CASE), append=np.uint8(0)) != 0
    is_switch[tokens.starts - 1] = is_switch[tokens.ends - 1] = False
    switch_counts = np.bincount(
        np.searchsorted(tokens.ends, np.flatnonzero(is_switch)), minlength=len(tokens)
    )
    size_buckets = _LENGTH_BUCKETS.take(sizes, mode="clip")
    switch_buckets = np.minimum((switch_counts + 1) // 2, 3)
    shape = (classes << 6 | size_buckets << 2 | switch_buckets).astype(np.uint16)
    word_hashes = tokens.hash_spans(
        tokens.starts, sizes, tokens.translated(_LOWER_CASE)
    ).astype(np.uint16)

    # A chunk is a run of tokens with no whitespace between them.
    is_chunk_start = is_first | (tokens.starts != np.roll(tokens.ends, 1))
    chunk_starts = np.flatnonzero(is_chunk_start)
    chunk_ids = np.cumsum(is_chunk_start) - 1
    chunk_size = _LENGTH_BUCKETS.take(np.add.reduceat(sizes, chunk_starts), mode="clip")
    chunk_shape = (np.bitwise_or.reduceat(classes, chunk_starts) << 4 | chunk_size)[
        chunk_ids
    ]
    chunk_switches = np.minimum(np.add.reduceat(switch_counts, chunk_starts), 15)[
        chunk_ids
    ]
    spacing = is_chunk_start * 2 + np.roll(is_chunk_start, -1)

    assignment_density = pc.count_substring(texts, "=").to_numpy() / np.maximum(
        tokens.counts, 1
    )
    has_secret_keyword = np.asarray(
        pc.match_substring_regex(texts, "(?i)passw|secret|token|key|auth")
    )
    file_type = (
        np.searchsorted([0, 0.03], assignment_density) * 2 + has_secret_keyword
    )[tokens.rows]

    def shift_within_text(values: np.ndarray, offset: int) -> np.ndarray:
        shifted = np.roll(values, -offset)
        padding = np.minimum(tokens.counts, abs(offset))
        shifted[
            expand_ranges(
                tokens.bounds[1:] - padding if offset > 0 else tokens.bounds[:-1],
                padding,
            )[1]
        ] = 0
        return shifted

    features = [
        shape,
        classes,
        size_buckets << 2 | switch_buckets,
        chunk_shape << 2 | spacing,
        chunk_switches << 2 | spacing,
        classes << 3 | file_type,
        word_hashes ^ spacing,
        *(shift_within_text(word_hashes, offset) for offset in (-4, -3, -2, -1, 1)),
        *(shift_within_text(shape, offset) for offset in (-1, 1)),
    ]
    return np.stack(features, dtype=np.uint16, casting="unsafe")


def _predict_spans(
    texts: pa.Array, tagger: ChainModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each span in the most likely tag sequences."""
    tokens = _tokenize(texts)
    tags = tagger.decode(_extract_features(texts, tokens), tokens.counts)
    tagged_idx = np.flatnonzero(tags != OUTSIDE)
    is_start = mark_run_starts(
        tagged_idx - np.arange(len(tagged_idx)), tokens.rows[tagged_idx]
    ) | (tags[tagged_idx] == BEGIN)
    return tokens.rows[tagged_idx[is_start]], *tokens.char_spans(
        tagged_idx[is_start], tagged_idx[np.roll(is_start, -1)]
    )


def _sort_and_deduplicate_spans(
    spans: list[tuple[str, int, int]],
) -> list[tuple[str, int, int]]:
    """Sort spans and drop tagger spans that are contained in a rule match."""
    deduplicated, max_end = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], KINDS.index(span[0]))
    ):
        if kind != TAGGED or end > max_end:
            deduplicated.append((kind, start, end))
        max_end = max(max_end, end)
    return deduplicated
