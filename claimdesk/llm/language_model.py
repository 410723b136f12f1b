"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007), implemented as a distributed join.

The count table grows with the corpus, so it is never broadcast, pruned or sampled:

1. Documents are batched into blocks, and each block is exploded into its distinct n-grams and their counts.
2. The n-grams are shuffled by hash. Each partition aggregates its shard of the count table and joins it to them.
3. The joined counts are shuffled back to their blocks, where words are scored with backoff and summed per document.

For n >= 3, an n-gram is emitted only if both of its (n-1)-grams occur elsewhere. Otherwise its own count elsewhere
must be 0, so this filter does not affect the scores.

N-grams outnumber words, so one Spark row per n-gram would be many times the size of the corpus. Instead, each row
holds all n-grams for one (block, partition) pair as compressed arrays. A hot n-gram takes only one entry per block.
Each block's fan-out is bounded, which keeps rows large at any corpus size. When more partitions are needed, relay
stages pre-aggregate the counts from groups of blocks and repartition them more finely.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from claimdesk.functions.numbers import floor_divide
from claimdesk.llm.arrays import (
    sizes_to_offsets,
    compress_ints,
    mark_run_starts,
    decompress_ints,
)
from claimdesk.llm.corpus import read_table
from claimdesk.llm.tasks import map_batches, iter_text_chunks, sanitized_text
from claimdesk.llm.words import Words, normalize_texts, hash_ngrams
from claimdesk.scratch import materialize

BLOCK_WORDS = 2**21
FAN_OUT = 4096

_BLOCKS_SCHEMA = "doc_ids array<bigint>, sizes binary, vocabulary binary, words binary, n_words bigint"
_TOTALS_SCHEMA = "block bigint, n int, part int, totals binary"
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, log10_score double, n_unseen bigint"
_NGRAMS_SCHEMA = pa.schema(
    {"block": pa.int64(), "counted": pa.bool_(), "scored": pa.bool_()}
    | {
        "n": pa.int32(),
        "part": pa.int32(),
        "hashes": pa.binary(),
        "counts": pa.binary(),
    }
)


def score_backoff(
    documents: DataFrame,
    training_documents: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_words: int = BLOCK_WORDS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score``, ``perplexity`` and ``n_unseen`` for each input row.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of its context and
    multiplied by ``backoff`` for each step down from ``order``. The first words of a text use the available context.
    An out-of-vocabulary word, counted in ``n_unseen``, backs off once more, to 1 / (number of training words + 1).
    Tokenization ignores case and punctuation, and n-grams are identified by 64-bit hashes.

    Counts come from ``training_documents``. If it is omitted, scoring is leave-one-out: each row uses the counts of
    all other rows, including its duplicates, because every text would look fluent under its own counts.

    A null or empty text has no words, a score of 0 and a null perplexity. IDs are passed through and may be null or
    duplicated. No other column is read, and empty input returns no rows. ``block_words`` and ``fan_out`` only affect
    task sizes.
    """
    if order < 1 or fan_out < 2 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be at least 1, the fan-out at least 2, and the backoff between 0 and 1."
        )
    blocks = _blocks(documents, block_words).withColumns(
        {"counted": lit(training_documents is None), "scored": lit(True)}
    )
    if training_documents is not None:
        training_flags = {"counted": lit(True), "scored": lit(False)}
        blocks = blocks.union(
            _blocks(training_documents, block_words).withColumns(training_flags)
        )
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
    word_counts = dict(blocks.groupBy("counted").sum("n_words").collect())
    senders = sum(word_counts.values()) // block_words
    parts = min(
        max(
            2 * senders,
            int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
        fan_out,
    )

    def explode_low_order_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in (
            _Block(batch[i : i + 1]) for batch in batches for i in range(len(batch))
        ):
            yield from (block.explode(n, parts).columns for n in (1, 2)[:order])

    def explode_high_order_ngrams(
        n: int, block: pa.Table, totals: pa.Table
    ) -> pa.Table:
        return pa.table(_Block(block, totals).explode(n, parts))

    def score_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _Block(block, totals).scores(word_counts.get(True, 0), order, backoff)

    join_counts = partial(
        _join_to_counts, senders=senders, parts=parts, fan_out=fan_out
    )
    by_block = blocks.groupBy("block")
    schema = from_arrow_schema(_NGRAMS_SCHEMA)
    ngram_totals = join_counts(map_batches(blocks, explode_low_order_ngrams, schema))
    for n in range(3, order + 1):
        ngrams = by_block.cogroup(ngram_totals.groupBy("block")).applyInArrow(
            partial(explode_high_order_ngrams, n), schema
        )
        ngram_totals = ngram_totals.union(join_counts(ngrams))
    scores = by_block.cogroup(ngram_totals.groupBy("block")).applyInArrow(
        score_block, _SCORES_SCHEMA
    )
    perplexity = F.pow(10.0, -try_divide("log10_score", "n_words")).alias("perplexity")
    return scores.select("doc_id", "n_words", "log10_score", perplexity, "n_unseen")


def score_fluency(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a leave-one-out trigram model of the corpus."""
    return score_backoff(read_table(spark, corpus_dir))


def _blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Batch whole documents into rows of about ``block_words`` words, with word hashes dictionary-encoded per row."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffer, buffer_size = [], 0
        for chunk in iter_text_chunks(batches):
            words = Words(normalize_texts(chunk["text"]))
            buffer.append((chunk["doc_id"].to_pylist(), words.counts, words.hashes))
            buffer_size += len(words) + len(chunk)
            if buffer_size >= block_words:
                yield _build_block_row(*zip(*buffer))
                buffer, buffer_size = [], 0
        if buffer:
            yield _build_block_row(*zip(*buffer))

    return map_batches(
        documents.select("doc_id", sanitized_text().alias("text")),
        build_blocks,
        _BLOCKS_SCHEMA,
    )


def _build_block_row(
    ids: tuple[list, ...], sizes: tuple[np.ndarray, ...], hashes: tuple[np.ndarray, ...]
) -> list[list]:
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    # Assign small IDs to frequent words for better compression.
    by_frequency = np.argsort(-np.bincount(encoded.indices), kind="stable")
    word_ids = np.argsort(by_frequency)[encoded.indices]
    arrays = (
        np.concatenate(sizes),
        encoded.dictionary.to_numpy()[by_frequency],
        word_ids,
    )
    return [
        [[doc_id for chunk in ids for doc_id in chunk]],
        *([compress_ints(values)] for values in arrays),
        [len(word_ids)],
    ]


def _join_to_counts(
    ngrams: DataFrame, senders: int, parts: int, fan_out: int
) -> DataFrame:
    """Return n-gram ``totals`` across all counted blocks for each row of a scored block, preserving n-gram order."""
    if senders <= fan_out:
        return ngrams.groupBy("n", "part").applyInArrow(
            lambda rows: _CountTable(rows).answers(), _TOTALS_SCHEMA
        )

    n_relays = -(-senders // fan_out)
    n_splits = min(n_relays, fan_out)

    def pre_aggregate(rows: pa.Table) -> pa.Table:
        table = _CountTable(rows)
        metadata = {"block": rows["relay"][0].as_py(), "counted": True, "scored": True}
        return pa.table(
            _partition_ngrams(
                table.hashes,
                table.counts,
                metadata,
                rows["n"][0].as_py(),
                parts * n_splits,
            )
        )

    def join_totals(rows: pa.Table, total_rows: pa.Table) -> pa.Table:
        totals = [
            decompress_ints(packed)
            for packed in total_rows.sort_by("part")["totals"].to_pylist()
        ]
        return _CountTable(rows).answers(np.concatenate(totals))

    by_relay = ngrams.withColumn(
        "relay", pmod(xxhash64("block"), lit(n_relays))
    ).groupBy("n", "part", "relay")
    relay_totals = _join_to_counts(
        by_relay.applyInArrow(pre_aggregate, ngrams.schema),
        n_relays,
        parts * n_splits,
        fan_out,
    )
    by_source = relay_totals.withColumn(
        "source", floor_divide("part", n_splits).cast("int")
    ).groupBy("n", "source", "block")
    return by_relay.cogroup(by_source).applyInArrow(join_totals, _TOTALS_SCHEMA)


def _partition_ngrams(
    hashes: np.ndarray, counts: np.ndarray, metadata: dict, n: int, parts: int
) -> pa.RecordBatch:
    """Range-partition sorted n-grams by hash, returning one row per partition with delta-encoded hashes."""
    part_ids = (hashes >> 32) * np.uint64(parts) >> 32
    rows = []
    for start, stop in pairwise(
        [*np.flatnonzero(mark_run_starts(part_ids)), len(hashes)]
    ):
        deltas = compress_ints(np.diff(hashes[start:stop], prepend=np.uint64(0)))
        rows.append(
            metadata
            | {
                "n": n,
                "part": int(part_ids[start]),
                "hashes": deltas,
                "counts": compress_ints(counts[start:stop]),
            }
        )
    return pa.RecordBatch.from_pylist(rows, _NGRAMS_SCHEMA)


class _CountTable:
    """One partition of a count table: sorted ``hashes`` and their ``counts``, aggregated from the input rows."""

    def __init__(self, rows: pa.Table):
        row_hashes = [
            np.cumsum(decompress_ints(packed).view(np.uint64))
            for packed in rows["hashes"].to_pylist()
        ]
        counts = [
            decompress_ints(packed.as_py()) * counted.as_py()
            for packed, counted in zip(rows["counts"], rows["counted"])
        ]
        self.hashes, inverse = np.unique(
            np.concatenate(row_hashes), return_inverse=True
        )
        self.counts = np.bincount(inverse, np.concatenate(counts))
        self._rows = rows
        self._entries = np.split(
            inverse, sizes_to_offsets(list(map(len, row_hashes)))[1:-1]
        )

    def answers(self, totals: np.ndarray | None = None) -> pa.Table:
        """Join each scored row to this table's counts, or to global ``totals`` for the same hashes if provided."""
        totals = self.counts if totals is None else totals
        joined = pa.array(
            [compress_ints(totals[indices]) for indices in self._entries], pa.binary()
        )
        return (
            self._rows.select(["block", "n", "part"])
            .append_column("totals", joined)
            .filter(self._rows["scored"])
        )


class _Block:
    """A decoded row of ``_blocks``, with the n-gram totals joined to it so far."""

    def __init__(self, row: pa.Table | pa.RecordBatch, totals: pa.Table | None = None):
        [self._row] = row.to_pylist()
        self._totals = totals.sort_by("part").to_pylist() if totals else []
        self._sizes = decompress_ints(self._row["sizes"])
        self._documents = np.arange(len(self._sizes), dtype=np.int32).repeat(
            self._sizes
        )
        self._words = decompress_ints(self._row["vocabulary"]).view(np.uint64)[
            decompress_ints(self._row["words"])
        ]
        # Indexed by start position: whether the n-gram of the last order looked up may occur outside its document.
        self._may_recur = np.ones(len(self._words) + 1, bool)

    def explode(self, n: int, parts: int) -> pa.RecordBatch:
        """Return the distinct n-grams and their counts, one row per partition."""
        for lower_order in range(2, n if self._row["scored"] else 0):
            self._look_up(lower_order)
        return _partition_ngrams(
            *np.unique(self._ngrams(n)[1], return_counts=True), self._row, n, parts
        )

    def scores(self, n_training_words: int, order: int, backoff: float) -> pa.Table:
        """Score each word using its highest-order known n-gram, and sum the scores per document."""
        if not self._row["scored"]:
            return pa.table({})
        # Each order's counts, by start position, are the next order's context counts. Unigrams use the corpus size.
        context_counts = (n_training_words - self._sizes * self._row["counted"]).repeat(
            self._sizes
        )
        scores = -np.log10(context_counts + 1)
        for n in range(1, order + 1):
            counts = self._counts_elsewhere(n)
            seen = np.flatnonzero(counts)
            last_word_docs = self._documents[n - 1 :]
            scores[n - 1 :] += np.log10(backoff) * (
                last_word_docs == self._documents[: len(last_word_docs)]
            )
            scores[seen + n - 1] = np.log10(
                counts[seen] / np.maximum(context_counts[seen], counts[seen])
            )
            context_counts = counts
            if n == 1:
                n_unseen = np.bincount(
                    self._documents[counts == 0], minlength=len(self._sizes)
                )
        doc_scores = np.bincount(self._documents, scores, len(self._sizes)).astype(
            float
        )
        doc_ids = pa.array(self._row["doc_ids"], pa.int64())
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_words": self._sizes,
                "log10_score": doc_scores,
                "n_unseen": n_unseen,
            }
        )

    def _ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        starts, hashes = hash_ngrams(self._words, self._documents, n)
        is_candidate = self._may_recur[starts] & self._may_recur[starts + 1]
        return starts[is_candidate], hashes[is_candidate]

    def _look_up(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each exploded n-gram's start position, index among the distinct n-grams, and total count."""
        starts, hashes = self._ngrams(n)
        _, ngram_ids = np.unique(hashes, return_inverse=True)
        totals = [
            decompress_ints(part["totals"]) for part in self._totals if part["n"] == n
        ]
        totals = np.concatenate([np.empty(0, np.int64), *totals])[ngram_ids]
        if n > 1:
            self._may_recur[:] = False
            self._may_recur[starts] = totals > self._row["counted"]
        return starts, ngram_ids, totals

    def _counts_elsewhere(self, n: int) -> np.ndarray:
        """Return n-gram counts indexed by start position, excluding occurrences in the n-gram's own document."""
        starts, ngram_ids, totals = self._look_up(n)
        counts = np.zeros(len(self._words), np.int64)
        if self._row["counted"]:
            starts, ngram_ids, totals = (
                values[totals > 1] for values in (starts, ngram_ids, totals)
            )
            _, inverse, in_doc_counts = np.unique(
                ngram_ids << 32 | self._documents[starts],
                return_inverse=True,
                return_counts=True,
            )
            totals -= in_doc_counts[inverse]
        counts[starts] = totals
        return counts
