"""Detect and remove benchmark (test set) passages in training documents.

The hashes of the benchmark's word n-grams are broadcast. Each document's n-grams are looked up by hash, and
every match is verified word by word. Words are runs of ASCII letters, digits and any non-ASCII characters,
compared after ASCII-only lowercasing.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    xxhash64,
)

from claimdesk.llm.arrays import HashSet, expand_ranges, mark_run_starts, sorted_set
from claimdesk.llm.corpus import join_results, document_key, read_table, with_row_struct
from claimdesk.llm.tasks import (
    list_array,
    struct_array,
    sanitized_text,
    with_text_results,
)
from claimdesk.llm.words import Words, hash_ngrams, hash_shingles
from claimdesk.operators.frames import union_all
from claimdesk.scratch import materialize

WINDOW_WORDS = 10

# An index is about ten times the size of the text it is built from.
INDEX_TEXT_BYTES = 8 * 2**20

_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>"
)
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)


class WindowIndex:
    """Inverted index from distinct word n-grams to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(pc.ascii_lower(items["text"].combine_chunks()))
        self._words = words.strings()
        self._item_ids = items["item_id"].combine_chunks()
        starts, hashes = hash_shingles(words, window)
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        self._holders = words.rows[starts]
        sizes = np.minimum(words.counts[self._holders], window)

        is_new = mark_run_starts(hashes, sizes)
        repeat_idx = np.flatnonzero(~is_new)
        is_new[repeat_idx] = ~self._spells(
            starts[repeat_idx - 1], sizes[repeat_idx], self._words, starts[repeat_idx]
        )
        self._holder_bounds = np.append(np.flatnonzero(is_new), len(starts))
        self._first = starts[is_new]
        self._sizes = sizes[is_new]
        self._hashes = HashSet(hashes[is_new])
        self._distinct_sizes = np.unique(sizes)

    def search(self, words: Words) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words covered by an indexed n-gram, and the matching item IDs for each text."""
        is_hit = np.zeros(len(words), bool)
        n_ngrams = max(len(self._first), 1)
        n_items = max(len(self._item_ids), 1)
        match_keys = [np.empty(0, np.int64)]
        for size, match_starts, ngram_idx in self._occurrences(words):
            is_hit[match_starts[:, None] + np.arange(size)] = True
            match_keys.append(words.rows[match_starts] * n_ngrams + ngram_idx)
        rows, ngram_idx = np.divmod(sorted_set(np.concatenate(match_keys)), n_ngrams)
        posting_starts = self._holder_bounds[ngram_idx]
        match_idx, posting_idx = expand_ranges(
            posting_starts, self._holder_bounds[ngram_idx + 1] - posting_starts
        )
        rows, item_idx = np.divmod(
            sorted_set(rows[match_idx] * n_items + self._holders[posting_idx]), n_items
        )
        return is_hit, list_array(
            self._item_ids.take(item_idx), rows, len(words.counts)
        )

    def _occurrences(
        self, words: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield verified matches for each n-gram size as (size, start positions, n-gram indices)."""
        for size in self._distinct_sizes:
            starts, hashes = hash_ngrams(words.hashes, words.rows, size)
            candidate_idx, ngram_idx = self._hashes.find(hashes)
            if len(candidate_idx):
                is_same_size = self._sizes[ngram_idx] == size
                starts = starts[candidate_idx[is_same_size]]
                ngram_idx = ngram_idx[is_same_size]
                is_match = self._spells(
                    self._first[ngram_idx],
                    self._sizes[ngram_idx],
                    words.strings(),
                    starts,
                )
                yield size, starts[is_match], ngram_idx[is_match]

    def _spells(
        self,
        index_starts: np.ndarray,
        sizes: np.ndarray,
        words: pa.Array,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Check each indexed n-gram for byte equality with the n-gram of ``words`` at the position in ``starts``."""
        is_match = np.ones(len(starts), bool)
        for step in range(sizes.max(initial=0)):
            offset = np.minimum(step, sizes - 1)
            is_match &= np.asarray(
                pc.equal(
                    self._words.take(index_starts + offset), words.take(starts + offset)
                )
            )
        return is_match


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    index_bytes: int = INDEX_TEXT_BYTES,
) -> DataFrame:
    """Add columns describing each document's n-gram overlap with the benchmark items (``item_id``, ``text``).

    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. ``n_hit`` counts how
    many of a document's ``n_words`` are covered by a matching n-gram. ``hit_spans`` holds the maximal runs of those
    words, in both code point and word offsets. ``item_ids`` lists the matching items as sorted, distinct strings.

    Null and empty texts have no words, in either input. An item with a null ID produces hits but is not listed. Rows
    are evaluated independently, and an empty benchmark matches nothing. Existing result columns are overwritten.

    No shuffle is needed if the benchmark has at most ``index_bytes`` of text. A larger benchmark is broadcast in
    shards of that size, which takes one scan per shard and gives the same result.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    *prior_shards, last_shard = _split_benchmark(benchmark, index_bytes)
    empty_hits = array().cast(_SPANS_TYPE), array().cast("array<string>")
    if not prior_shards:
        return _scan_for_overlaps(documents, last_shard, window, *empty_hits)

    keyed_docs = documents.select(document_key().alias("doc"), "text")
    shard_overlaps = union_all(
        materialize(
            _scan_for_overlaps(keyed_docs, shard, window, *empty_hits).drop("text")
        )
        for shard in prior_shards
    )
    agg_exprs = [
        flatten(collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
    ]
    partial_overlaps = join_results(
        documents, shard_overlaps.filter("n_hit > 0").groupBy("doc").agg(*agg_exprs)
    )
    return _scan_for_overlaps(
        partial_overlaps,
        last_shard,
        window,
        *map(coalesce, ("hit_spans", "item_ids"), empty_hits),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents in which ``find_overlaps`` finds a match, and return the rest unchanged."""
    return (
        find_overlaps(with_row_struct(documents), benchmark, window)
        .filter("n_hit = 0")
        .select("row.*")
    )


def remove_overlaps(overlaps: DataFrame) -> DataFrame:
    """Replace each of the ``hit_spans`` from ``find_overlaps`` with a newline in ``text``. Null text becomes empty."""

    def remove_spans(texts: pa.Array, hit_spans: pa.Array) -> list[list[str]]:
        cleaned = []
        for text, spans in zip(texts.to_pylist(), hit_spans.to_pylist()):
            bounds = [
                0,
                *(span[field] for span in spans for field in ("start", "end")),
                len(text),
            ]
            cleaned.append(
                "\n".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        return [cleaned]

    return with_text_results(overlaps, remove_spans, "text string", col("hit_spans"))


def audit_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's count of words overlapping the benchmark, with a digest of the matching item IDs."""
    overlaps = find_overlaps(
        read_table(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _split_benchmark(benchmark: DataFrame, index_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into shards of at most ``index_bytes``, excluding each one's longest item."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    n_shards = 1
    while True:
        shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_shard_bytes = shard_sizes.agg(F.max("size")).first()[0] or 0
        if max_shard_bytes <= index_bytes:
            return [items.filter(shard_id == i) for i in range(n_shards)]
        n_shards = n_shards * max_shard_bytes // index_bytes + 1


def _scan_for_overlaps(
    documents: DataFrame,
    items: DataFrame,
    window: int,
    known_spans: Column,
    known_ids: Column,
) -> DataFrame:
    """Match documents against one benchmark shard and merge in the results from earlier shards."""
    broadcast_index = documents.sparkSession.sparkContext.broadcast(
        WindowIndex(items.toArrow(), window)
    )

    def search_batch(
        texts: pa.Array, prior_spans: pa.Array, prior_ids: pa.Array
    ) -> list:
        words = Words(pc.ascii_lower(texts))
        is_hit, item_ids = broadcast_index.value.search(words)
        spans = prior_spans.flatten()
        rows = prior_spans.value_parent_indices().to_numpy()
        _, prior_hit_idx = expand_ranges(
            words.bounds[rows] + spans.field("first_word").to_numpy(),
            spans.field("n_words").to_numpy(),
        )
        is_hit[prior_hit_idx] = True
        merged_ids = [
            sorted({*new, *old} - {None})
            for new, old in zip(item_ids.to_pylist(), prior_ids.to_pylist())
        ]
        return [
            words.counts,
            np.bincount(words.rows[is_hit], minlength=len(texts)),
            _build_hit_spans(words, is_hit),
            merged_ids,
        ]

    return with_text_results(
        documents, search_batch, _RESULT_SCHEMA, known_spans, known_ids
    )


def _build_hit_spans(words: Words, is_hit: np.ndarray) -> pa.ListArray:
    hit_idx = np.flatnonzero(is_hit)
    is_span_start = mark_run_starts(
        hit_idx - np.arange(len(hit_idx)), words.rows[hit_idx]
    )
    first = hit_idx[is_span_start]
    last = hit_idx[np.roll(is_span_start, -1)]
    start, end = words.char_spans(first, last)
    rows = words.rows[first]
    spans = struct_array(
        start=start,
        end=end,
        first_word=first - words.bounds[rows],
        n_words=last - first + 1,
    )
    return list_array(spans, rows, len(words.counts))
