"""Compare the sets in a MinHash bucket without materializing candidate pairs.

Each bucket is split into blocks of bounded weight, and a tile holds one or two of those blocks. This distributes the
pairs of an arbitrarily large bucket across tasks of bounded size, which compare them by matrix multiplication.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from claimdesk.llm.arrays import mark_run_starts
from claimdesk.llm.tasks import map_batches

BUCKET_KEY = ["band", "bucket"]
TILE_KEY = [*BUCKET_KEY, "low_block", "high_block"]

_MATRIX_CELLS = 2**22


class Tile:
    """The members of one tile. ``left`` and ``right`` hold the row indices of its two blocks, which may be the same."""

    def __init__(self, members: pa.RecordBatch):
        self.members = members
        self._blocks = [
            members[name][0].as_py() for name in ("low_block", "high_block")
        ]
        self.left, self.right = (
            np.flatnonzero(self["block"] == block) for block in self._blocks
        )

    def __getitem__(self, column: str) -> np.ndarray:
        return self.members[column].to_numpy()

    @cached_property
    def own_pairs(self) -> np.ndarray:
        """Mask of the pairs that share no ``earlier`` bucket, so that each pair is compared in at most one tile."""
        mask = np.ones((len(self.left), len(self.right)), bool)
        for band in (
            self.members["earlier"]
            .flatten()
            .to_numpy()
            .reshape(len(self.members), -1)
            .T
        ):
            mask &= band[self.left, None] != band[self.right]
        return np.triu(mask, 1) if self._blocks[0] == self._blocks[1] else mask

    def similarities(self) -> np.ndarray:
        """Return the pairwise Jaccard similarities between the left and right members' ``ngrams``."""
        sets = self.members["ngrams"]
        sizes = sets.value_lengths().to_numpy()
        _, ngram_ids, doc_counts = np.unique(
            sets.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        is_shared = doc_counts[ngram_ids] > 1
        rows = np.arange(len(sets)).repeat(sizes)[is_shared]
        columns = np.cumsum(doc_counts > 1)[ngram_ids[is_shared]] - 1
        n_columns = np.count_nonzero(doc_counts > 1)
        chunk_width = _MATRIX_CELLS // len(sets) + 1
        intersections = np.zeros((len(self.left), len(self.right)), np.int32)
        for start in range(0, n_columns, chunk_width):
            in_chunk = (columns >= start) & (columns < start + chunk_width)
            incidence = np.zeros(
                (len(sets), min(chunk_width, n_columns - start)), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            intersections += (incidence[self.left] @ incidence[self.right].T).astype(
                np.int32
            )
        return intersections / (
            sizes[self.left, None] + sizes[self.right] - intersections
        )

    def sum_over_partners(
        self, pair_mask: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Sum ``values`` over each member's neighbours in ``pair_mask``."""
        sums = np.zeros(len(self.members), np.int64)
        sums[self.left] += np.einsum("lr,r->l", pair_mask, values[self.right])
        sums[self.right] += np.einsum("lr,l->r", pair_mask, values[self.left])
        return sums

    def roots(self, pair_mask: np.ndarray) -> np.ndarray:
        """Return the lowest member index in each member's connected component."""
        n_members = len(self.members)
        roots = np.arange(n_members, dtype=np.int32)
        while True:
            labels = roots.copy()
            for side, other, edges in (
                (self.right, self.left, pair_mask.T),
                (self.left, self.right, pair_mask),
            ):
                labels[side] = np.minimum(
                    labels[side],
                    np.where(edges, labels[other], n_members).min(
                        axis=1, initial=n_members
                    ),
                )
            if (labels == roots).all():
                return roots
            roots = labels[labels]


def replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Hash each ``node`` to a block of its bucket, and replicate it to every tile containing that block.

    A bucket has ``blocks`` blocks for its unsettled members, followed by ``settled_blocks`` for its ``settled``
    members, whose pairs with one another are already known. No tile pairs two settled blocks.
    """
    node_hash = xxhash64("node")
    n_blocks = col("blocks")
    is_settled = col("settled")
    block = when(is_settled, n_blocks + pmod(node_hash, "settled_blocks")).otherwise(
        pmod(node_hash, n_blocks)
    )
    n_replicas = when(is_settled, n_blocks).otherwise(n_blocks + col("settled_blocks"))
    assigned_df = members.filter(n_blocks > 0).withColumn("block", block.cast("int"))
    replicated_df = assigned_df.withColumn(
        "other", explode(sequence(lit(0), n_replicas.cast("int") - 1))
    )
    tile_columns = {
        "low_block": least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    return replicated_df.withColumns(tile_columns).drop(
        "blocks", "settled_blocks", "settled", "other"
    )


def map_tiles(
    members: DataFrame,
    func: Callable[[Tile], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to every tile. Most tiles are tiny, so they are transferred to Python in batches."""

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            starts = np.flatnonzero(
                mark_run_starts(*(batch[name].to_numpy() for name in TILE_KEY))
            ).tolist()
            for start, stop in pairwise(starts):
                yield from func(Tile(batch[start:stop]))
            carryover = [batch[start:] for start in starts[-1:]]
        for batch in carryover:
            yield from func(Tile(batch))

    return map_batches(
        members.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "node"),
        process_tiles,
        schema,
    )
