"""A distributed suffix array for finding repeated substrings in integer sequences.

The input has one row per symbol, with columns ``symbol`` (non-negative), ``position`` and ``remaining``. Positions are
unique, consecutive within a sequence, and define which occurrence is earlier. ``remaining`` counts the symbols from
that position to the end of the sequence, so each row also represents a suffix.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bool_and,
    coalesce,
    col,
    count,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zip_with,
)

from claimdesk.functions.numbers import floor_divide
from claimdesk.llm.tasks import ship_library
from claimdesk.operators.frames import union_all
from claimdesk.operators.keys import with_row_number
from claimdesk.scratch import materialize

BLOCK_ENTRIES = 2**16

_END = -1
_UNLIMITED = 2**62


@dataclass(frozen=True)
class SuffixArray:
    """The distinct suffixes in lexicographic order.

    ``entries`` holds each suffix's 1-based ``index``, first ``position``, length (``remaining``), and the lexicographic
    ``names`` (order-preserving ids) of its prefixes of 1, 2, 4, ... symbols. ``levels[k]`` maps each ``name`` at level
    ``k + 1`` to the two level ``k`` names it consists of, ``head`` and ``tail``.
    """

    entries: DataFrame
    levels: list[DataFrame]

    @classmethod
    def build(cls, symbols: DataFrame) -> "SuffixArray":
        """Sort the suffixes by prefix doubling.

        Each round pairs a suffix's name with the name one prefix length ahead, then names the distinct pairs in
        sorted order. Pairs are aggregated before the shuffle, so frequent symbols don't cause skew. A sequence is
        excluded from later rounds once all of its suffixes are unique or fully covered by their names.
        """
        sequence_window = Window.partitionBy(
            col("position") + col("remaining")
        ).orderBy("position")
        unbounded_window = sequence_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        suffixes = symbols.withColumns(
            {"name": col("symbol"), "names": array("symbol"), "unique": lit(False)}
        )
        levels, finished_dfs = [], []
        while True:
            prefix_length = 2 ** len(levels)
            is_fully_covered = col("remaining") <= prefix_length
            paired_df = suffixes.select(
                "position",
                "remaining",
                "names",
                col("name").alias("head"),
                lead("name", prefix_length, _END).over(sequence_window).alias("tail"),
                bool_and(col("unique") | is_fully_covered)
                .over(unbounded_window)
                .alias("settled"),
            )
            paired_df = materialize(paired_df)
            finished_dfs.append(paired_df.filter("settled"))
            active_df = paired_df.filter("NOT settled")
            if active_df.isEmpty():
                break
            pairs = active_df.groupBy("head", "tail").agg(
                (count("*") == 1).alias("unique")
            )
            levels.append(
                materialize(
                    pairs.sort("head", "tail").withColumn(
                        "name", monotonically_increasing_id()
                    )
                )
            )
            names = when(is_fully_covered, col("names")).otherwise(
                array_append("names", col("name"))
            )
            suffixes = active_df.join(levels[-1], ["head", "tail"]).withColumn(
                "names", names
            )

        distinct_df = (
            union_all(finished_dfs)
            .groupBy("names", "remaining")
            .agg(F.min("position").alias("position"))
        )
        return cls(
            with_row_number(materialize(distinct_df), "index", ["names"]), levels
        )

    def common_prefixes(self) -> DataFrame:
        """Return each entry's ``index``, ``position`` and longest common prefix length (``lcp``) with the previous one.

        The first pair of differing names is decomposed level by level. If the heads match, their length is added
        to the LCP and the search continues in the tails. Otherwise it continues in the heads.
        """
        previous_df = self.entries.select(
            (col("index") + 1).alias("index"),
            col("names").alias("other"),
            col("remaining").alias("other_size"),
        )
        mismatches = zip_with(
            "names", "other", lambda current, previous: current != previous
        )
        mismatch_level = coalesce(array_position(mismatches, True) - 1, lit(0)).cast(
            "int"
        )
        pairs = self.entries.join(previous_df, "index", "left").withColumn(
            "level", mismatch_level
        )
        # If no name differs, the previous entry is a prefix of this one.
        lcp = (
            when(col("level") < 0, col("other_size"))
            .otherwise(0)
            .cast("long")
            .alias("lcp")
        )
        name_columns = [
            get(names, "level").alias(side)
            for side, names in (("a", "names"), ("b", "other"))
        ]
        pairs = materialize(
            pairs.select("index", "position", "level", lcp, *name_columns)
        )

        active_df = pairs.limit(0)
        for level, level_df in reversed(list(enumerate(self.levels))):
            active_df = active_df.unionByName(pairs.filter(col("level") == level + 1))
            same_head = col("a_parts.head") == col("b_parts.head")
            updates = {"lcp": col("lcp") + when(same_head, 2**level).otherwise(0)}
            for side in "ab":
                parts = level_df.select(
                    col("name").alias(side),
                    struct("head", "tail").alias(f"{side}_parts"),
                )
                active_df = active_df.join(parts, side, "left")
                next_name = when(same_head, col(f"{side}_parts.tail")).otherwise(
                    col(f"{side}_parts.head")
                )
                # Give each exhausted suffix a unique, non-matching join key to avoid skew from a shared sentinel.
                updates[side] = when(next_name != _END, next_name).otherwise(
                    -col("index")
                )
            active_df = active_df.withColumns(updates).select(pairs.columns)
        return active_df.unionByName(pairs.filter("level <= 0")).select(
            "index", "position", "lcp"
        )

    def earlier_matches(self, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
        """Return each entry's ``position`` and the length of its longest match at an earlier position (``matched``).

        This is the depth of the deepest enclosing LCP interval that contains an earlier suffix. The array is
        scanned in blocks. Only the few entries that are still the earliest in an interval reaching a block
        boundary are rescanned in wider blocks, so no task has to process all of a large interval.
        """
        ship_library(self.entries.sparkSession)
        pending_df = self.common_prefixes().withColumn("matched", lit(0).cast("long"))
        schema = (
            "index bigint, position bigint, lcp bigint, matched bigint, open boolean"
        )
        n_entries = self.entries.count()
        block_size = block_entries
        resolved_dfs = []
        while True:
            blocks = pending_df.withColumn(
                "block", floor_divide(col("index") - 1, block_size)
            )
            scanned_df = blocks.groupBy("block").applyInArrow(_scan_block, schema)
            if block_size >= n_entries:
                return union_all([*resolved_dfs, scanned_df]).select(
                    "position", "matched"
                )
            scanned_df = materialize(scanned_df)
            resolved_dfs.append(scanned_df.filter("NOT open"))
            pending_df = scanned_df.filter("open")
            block_size = block_size * max(block_entries // 64, 2)


def find_longest_previous_matches(
    symbols: DataFrame, block_entries: int = BLOCK_ENTRIES
) -> DataFrame:
    """Add ``matched``: the length of the longest substring at each position that also starts at an earlier one."""
    first_occurrences = SuffixArray.build(symbols).earlier_matches(block_entries)
    # A suffix with no entry duplicates an earlier one, so it matches in full.
    return symbols.join(first_occurrences, "position", "left").withColumn(
        "matched", coalesce("matched", "remaining")
    )


def _scan_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("index")
    positions = block["position"].to_pylist()
    lcps = block["lcp"].to_pylist()
    left_lcps = _compute_lcp_with_earlier(positions, lcps)
    right_lcps = _compute_lcp_with_earlier(
        reversed(positions), [_UNLIMITED, *reversed(lcps)]
    )[::-1]
    matched, boundary_lcps = np.maximum(left_lcps, right_lcps).T

    # The last entry is always open (unresolved), so these range minima cover the whole block.
    open_idx = np.flatnonzero(boundary_lcps)
    merged_lcps = np.array(lcps)
    merged_lcps[open_idx] = np.minimum.reduceat(
        merged_lcps, np.append(0, open_idx[:-1] + 1)
    )
    updates = {
        "lcp": merged_lcps,
        "matched": np.maximum(matched, block["matched"].to_numpy()),
        "open": boundary_lcps > 0,
    }
    return pa.table({"index": block["index"], "position": block["position"], **updates})


def _compute_lcp_with_earlier(
    positions: Iterable[int], lcps: Iterable[int]
) -> np.ndarray:
    """Return each entry's LCP with the nearest preceding entry that has a smaller position.

    If there is no such entry, the first column is 0 and the second holds the LCP up to the block boundary.
    """
    stack, results = [], []
    for position, lcp in zip(positions, lcps):
        while stack and stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        results.append((lcp, 0) if stack else (0, lcp))
        stack.append((position, lcp))
    return np.array(results)
