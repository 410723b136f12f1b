"""Jaccard similarity self-join on document word n-grams, using MinHash locality-sensitive hashing (LSH).

1. Deduplicate documents with identical n-grams into one node, so duplicates add no comparison cost.
2. Shuffle the nodes into buckets by band hash.
3. In oversized buckets, verify cliques of near duplicates against a template and count their links in bulk.
4. Split buckets into tiles. Assign each remaining candidate pair to its first shared band, and drop nodes from
   tiles where they have no assigned pair.
5. Fetch the full n-gram sets and verify every candidate pair. Bucket sizes are not capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_prepend,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from claimdesk.llm.arrays import mix64, sorted_set
from claimdesk.llm.cliques import find_cliques
from claimdesk.llm.corpus import document_key, prefilter_by_keys, read_table
from claimdesk.llm.minhash import Banding, hash_text_ngrams
from claimdesk.llm.tasks import struct_array, with_text_results
from claimdesk.llm.tiles import BUCKET_KEY, Tile, replicate_to_tiles, map_tiles
from claimdesk.operators.components import connected_components
from claimdesk.operators.frames import first_per_key
from claimdesk.scratch import materialize


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word ``n``-gram sets have a Jaccard similarity of at least ``threshold``.

    Every link is verified. Pairs exactly at the threshold are found with probability ``recall``, and more similar
    pairs with higher probability. Each block of a bucket is limited to roughly ``block_nodes`` nodes or
    ``block_ngrams`` n-grams.

    Case and punctuation are ignored. Texts shorter than ``n`` words match only texts with the same words, and texts
    with no words match only exact duplicates. Null text is treated as empty. Only ``doc_id`` and ``text`` are used,
    so other columns can't cause name collisions. Empty input produces empty results.
    """

    documents: DataFrame
    n: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    most_hashes: int = 144
    seed: int = 0
    block_nodes: int = 2048
    block_ngrams: int = 2**20

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each input row.

        A class is a connected component of the similarity graph, identified by its lowest ID (nulls sort lowest).
        ``n_links`` is the number of other rows a row is linked to, including duplicate texts and duplicate rows.
        """
        return self._classified.select(
            "doc.doc_id",
            col("leader.doc_id").alias("class_id"),
            "class_size",
            "n_links",
        )

    def representatives(self) -> DataFrame:
        """Return one unchanged input row per class: the one with the lowest ID, chosen arbitrarily among duplicates."""
        keys_to_drop = self._classified.filter("doc != leader").select("doc").distinct()
        keyed_rows = self.documents.select(
            document_key().alias("doc"), struct("*").alias("row")
        )
        return (
            first_per_key(keyed_rows, ["doc"], ["doc"])
            .join(keys_to_drop, "doc", "left_anti")
            .select("row.*")
        )

    def links(self) -> DataFrame:
        """Return ``doc_id``, ``other_id`` and ``similarity`` for each link between distinct n-gram sets.

        Duplicates are represented by their lowest ID, and ``doc_id`` is the lower ID of each pair. Large classes
        produce very many links; use ``classes`` to count them instead.
        """
        threshold = self.threshold

        def find_similar_pairs(tile: Tile) -> Iterator[list]:
            similarities = tile.similarities()
            left, right = np.nonzero(tile.own_pairs & (similarities >= threshold))
            doc_ids = tile.members["doc_id"]
            yield [
                doc_ids.take(tile.left[left]),
                doc_ids.take(tile.right[right]),
                similarities[left, right],
            ]

        similar_pairs = map_tiles(
            self._candidates(),
            find_similar_pairs,
            "a bigint, b bigint, similarity double",
        )
        sorted_ids = sort_array(array("a", "b"))
        return similar_pairs.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "similarity"
        )

    @cached_property
    def _signatures(self) -> DataFrame:
        """Each row's ``doc`` key, 128-bit n-gram digest (``content``), n-gram count and band hashes."""
        n = self.n
        seed = self.seed
        banding = Banding.for_recall(self.threshold, self.recall, self.most_hashes)

        def compute_signatures(texts: pa.Array) -> list:
            hashes, offsets = hash_text_ngrams(texts, n)
            low, high = (
                np.add.reduceat(values, offsets).view(np.int64)
                for values in (hashes, mix64(hashes))
            )
            bands = banding.band_hashes(hashes, offsets, seed)
            return [
                struct_array(low=low, high=high),
                np.diff(offsets, append=len(hashes)),
                list(bands),
            ]

        schema = "content struct<low: bigint, high: bigint>, size bigint, bands array<bigint>"
        return materialize(
            with_text_results(self._texts(), compute_signatures, schema).drop("text")
        )

    @cached_property
    def _nodes(self) -> DataFrame:
        """One row per content digest, with a unique ``node`` ID, the lowest ``doc`` key and the number of ``copies``."""
        signature_aggs = [any_value(name).alias(name) for name in ("size", "bands")]
        content_groups = self._signatures.groupBy("content")
        nodes = content_groups.agg(
            F.min("doc").alias("doc"), count("*").alias("copies"), *signature_aggs
        )
        return materialize(nodes.withColumn("node", monotonically_increasing_id()))

    @cached_property
    def _buckets(self) -> DataFrame:
        """LSH buckets containing more than one node, with their counts of ``nodes`` and ``blocks``."""
        buckets = (
            _explode_bands(self._nodes)
            .groupBy(BUCKET_KEY)
            .agg(count("*").alias("nodes"), self._blocks())
        )
        return materialize(buckets.filter("nodes > 1"))

    @cached_property
    def _classified(self) -> DataFrame:
        """Each row's ``doc`` key, class representative's key (``leader``), ``class_size`` and ``n_links``."""
        threshold = self.threshold

        def summarise_links(tile: Tile) -> Iterator[list]:
            """Count a tile's links and emit a single edge per linked node, preserving connectivity."""
            adjacency = tile.own_pairs & (tile.similarities() >= threshold)
            degrees = tile.sum_over_partners(adjacency, tile["copies"])
            if degrees.any():
                yield [
                    column[degrees > 0]
                    for column in (
                        tile["node"],
                        tile["node"][tile.roots(adjacency)],
                        degrees,
                    )
                ]

        cliques = self._cliques()
        edges = map_tiles(
            self._candidates(cliques),
            summarise_links,
            "a bigint, b bigint, links bigint",
        )
        if cliques:
            clique_stats = cliques.groupBy("clique").agg(
                F.min("node").alias("hub"), F.sum("copies").alias("rows")
            )
            clique_edges = cliques.join(materialize(clique_stats), "clique").select(
                "node", "hub", col("rows") - col("copies")
            )
            edges = edges.union(clique_edges)
        edges = materialize(edges)
        link_counts = edges.groupBy(col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        linked_nodes = link_counts.join(
            connected_components(edges.select("a", "b")), "node"
        )
        nodes = (
            self._nodes.drop("bands")
            .join(linked_nodes, "node", "left")
            .filter("links IS NOT NULL OR copies > 1")
        )
        nodes = materialize(
            nodes.withColumn("component", coalesce("component", "node"))
        )
        # Materialize aggregates so their partitioning doesn't stop Spark from splitting joins skewed by a large class.
        class_stats = nodes.groupBy("component").agg(
            F.min("doc").alias("leader"), F.sum("copies").alias("class_size")
        )
        class_assignments = materialize(
            nodes.drop("doc").join(materialize(class_stats), "component")
        )
        classified_docs = self._signatures.select("doc", "content").join(
            class_assignments, "content", "left"
        )
        return classified_docs.select(
            "doc",
            coalesce("leader", "doc").alias("leader"),
            coalesce("class_size", lit(1)).alias("class_size"),
            (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
        )

    def _texts(self) -> DataFrame:
        return self.documents.select(document_key().alias("doc"), "text")

    def _blocks(self) -> Column:
        """Return an aggregate expression for the number of blocks a group of nodes requires."""
        block_fraction = greatest(
            col("size") / self.block_ngrams, lit(1 / self.block_nodes)
        )
        return least(ceil(F.sum(block_fraction)), count("*")).alias("blocks")

    def _cliques(self) -> DataFrame | None:
        """Find cliques in buckets with more than ``block_nodes`` nodes. Return None if no bucket is that large."""
        oversized_buckets = self._buckets.filter(col("nodes") > self.block_nodes)
        if oversized_buckets.isEmpty():
            return None
        members = materialize(
            _explode_bands(self._nodes).join(oversized_buckets, BUCKET_KEY)
        )
        return find_cliques(
            members, materialize(self._full_sets(members)), self.threshold
        )

    def _bucket_members(self, cliques: DataFrame | None) -> DataFrame:
        """Return one row per node and shared bucket for ``replicate_to_tiles``, treating cliques as earlier buckets."""
        nodes = self._nodes
        buckets = self._buckets
        prior_buckets = F.slice("bands", 1, col("band"))
        if cliques:
            nodes = nodes.join(cliques.drop("copies"), "node", "left")
            buckets = self._with_largest_clique(nodes)
            in_largest_clique = coalesce(col("clique") == col("largest"), lit(False))
            prior_buckets = array_prepend(prior_buckets, coalesce("clique", "node"))
        else:
            buckets = buckets.withColumn("settled_blocks", lit(0))
            in_largest_clique = lit(False)
        members = (
            _explode_bands(self._nodes)
            .select("node", *BUCKET_KEY)
            .join(buckets, BUCKET_KEY)
            .join(nodes, "node")
        )
        node_cols = [
            "node",
            "doc",
            "copies",
            prior_buckets.alias("earlier"),
            in_largest_clique.alias("settled"),
        ]
        return members.select(*BUCKET_KEY, "blocks", "settled_blocks", *node_cols)

    def _with_largest_clique(self, nodes: DataFrame) -> DataFrame:
        """Return each shared bucket's ``largest`` clique and block counts.

        ``settled_blocks`` counts the blocks of that clique, and ``blocks`` those of the remaining nodes.
        """
        clique_stats = (
            _explode_bands(nodes)
            .groupBy(*BUCKET_KEY, "clique")
            .agg(count("*").alias("nodes"), self._blocks())
        )
        largest_clique = F.max(
            when(isnotnull("clique"), struct("nodes", "clique", "blocks"))
        )
        clique_blocks = zeroifnull(largest_clique["blocks"])
        buckets = clique_stats.groupBy(BUCKET_KEY).agg(
            F.sum("nodes").alias("nodes"),
            largest_clique["clique"].alias("largest"),
            clique_blocks.alias("settled_blocks"),
            (F.sum("blocks") - clique_blocks).alias("blocks"),
        )
        return materialize(buckets.filter("nodes > 1 AND blocks > 0"))

    def _candidates(self, cliques: DataFrame | None = None) -> DataFrame:
        """Return tile members that have a candidate pair in their tile, with their full ``ngrams`` sets."""

        def filter_paired_members(tile: Tile) -> Iterator[list]:
            if tile.own_pairs.any():
                paired_idx = np.union1d(
                    tile.left[tile.own_pairs.any(axis=1)],
                    tile.right[tile.own_pairs.any(axis=0)],
                )
                yield tile.members.take(paired_idx).columns

        members = replicate_to_tiles(self._bucket_members(cliques))
        members = materialize(map_tiles(members, filter_paired_members, members.schema))
        return (
            members.join(self._full_sets(members), "doc")
            .withColumn("doc_id", col("doc.doc_id"))
            .drop("doc")
        )

    def _full_sets(self, members: DataFrame) -> DataFrame:
        """Return the sorted ``ngrams`` set for each distinct ``doc`` in ``members``."""
        n = self.n

        def compute_ngram_sets(texts: pa.Array) -> list:
            hashes, offsets = hash_text_ngrams(texts, n)
            return [list(map(sorted_set, np.split(hashes.view(np.int64), offsets[1:])))]

        doc_keys = materialize(members.select("doc").distinct())
        texts = first_per_key(
            prefilter_by_keys(self._texts(), col("doc"), doc_keys), ["doc"], ["doc"]
        ).join(doc_keys, "doc")
        return with_text_results(
            texts, compute_ngram_sets, "ngrams array<bigint>"
        ).drop("text")


def join_similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count at a Jaccard similarity of at least 0.8."""
    return JaccardJoin(read_table(spark, corpus_dir)).classes()


def _explode_bands(nodes: DataFrame) -> DataFrame:
    """Explode band hashes into one row per node and band, with the corresponding ``bucket``."""
    return nodes.select("*", posexplode("bands").alias(*BUCKET_KEY)).drop(
        "bands", "content"
    )
