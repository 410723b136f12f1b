"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from claimdesk.llm.arrays import generate_random_keys
from claimdesk.llm.jaccard_join import JaccardJoin, join_similar_documents
from claimdesk.llm.minhash import Banding
from claimdesk.llm.tiles import map_tiles
from tests.llm.support import (
    sorted_rows,
    corpus,
    make_corpus_df,
    edge_case_documents,
    generate_text,
    sample_rows,
)


def ngrams(text):
    words = tuple(re.findall(r"[^\W_]+", (text or "").lower()))
    return (
        {words[pos : pos + 5] for pos in range(max(len(words) - 4, 1))}
        if words
        else {text or ""}
    )


def brute_force_pairs(rows):
    ngram_sets = [ngrams(text) for _, text in rows]
    intersection_sizes = (
        (a, b, len(ngram_sets[a] & ngram_sets[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    return [
        (a, b, similarity)
        for a, b, n in intersection_sizes
        if (similarity := n / (len(ngram_sets[a]) + len(ngram_sets[b]) - n)) >= 0.8
    ]


def brute_force_clusters(rows):
    pairs = brute_force_pairs(rows)
    clusters = [{i} for i in range(len(rows))]
    for a, b, _ in pairs:
        for member in (merged := clusters[a] | clusters[b]):
            clusters[member] = merged
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[member][0] for member in clusters[i]]
        yield doc_id, None if None in ids else min(ids), len(ids), sum(
            i in pair[:2] for pair in pairs
        )


def make_near_duplicates():
    """Build a large cluster of variants, a chain with dissimilar endpoints, and pairs at and just below the threshold."""
    rng = Random(0)
    base_words = generate_text(1, 120).split()
    chain_words = generate_text(2, 300).split()
    at_threshold = generate_text(3, 104).split()
    variants = [
        [f"w{rng.random()}" if rng.random() < 0.012 else word for word in base_words]
        for _ in range(70)
    ]
    chain = [chain_words[pos : pos + 150] for pos in range(0, 150, 12)]
    below_threshold = generate_text(4, 104).split()
    word_lists = [
        *variants,
        *chain,
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
        ["Two", "words!"],
        ["two", "WORDS"],
        ["two"],
    ]
    return [(1000 + i, " ".join(words)) for i, words in enumerate(word_lists)]


def test_lsh_banding_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.999, 144)
    assert banding == Banding(23, 6) and banding.chance(0.3) < 0.02
    keys = generate_random_keys(1, 5000 * 50).reshape(-1, 50)
    offsets = np.arange(5000) * 45
    band_matches = np.equal(
        *(
            banding.band_hashes(sets.ravel(), offsets, 0)
            for sets in (keys[:, :45], keys[:, 5:])
        )
    )
    assert (
        band_matches.mean() == pytest.approx(0.8**6, abs=0.01)
        and band_matches.any(axis=1).mean() > 0.997
    )


def test_clusters_match_brute_force(spark, small_sample, tmp_path):
    rows = sample_rows(small_sample) + make_near_duplicates() + edge_case_documents()
    assert sorted_rows(
        join_similar_documents(spark, corpus(tmp_path, documents=rows))
    ) == sorted_rows(list(brute_force_clusters(rows)))


def test_bucket_splitting_does_not_drop_or_duplicate_pairs(spark):
    rows = make_near_duplicates() + make_near_duplicates()[-1:]
    join = JaccardJoin(
        make_corpus_df(spark, rows, clashing=("doc", "rank", "row")), block_nodes=6
    )
    expected = list(brute_force_clusters(rows))
    assert sorted_rows(join.classes()) == sorted_rows(expected)

    distinct = sorted(
        {
            frozenset(ngrams(text)): (doc_id, text) for doc_id, text in reversed(rows)
        }.values()
    )
    assert sorted_rows(join.links()) == sorted_rows(
        [
            (distinct[a][0], distinct[b][0], similarity)
            for a, b, similarity in brute_force_pairs(distinct)
        ]
    )
    representative_ids = {cluster_id for _, cluster_id, _, _ in expected}
    assert sorted_rows(join.representatives()) == sorted_rows(
        [(i, dict(rows)[i], "mine", "mine", "mine") for i in representative_ids]
    )


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    words = generate_text(8, 200).split()
    tile_input_counts = []
    rows = [
        (n, " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]]))
        for n in range(3000)
    ]

    def map_tiles_spy(members, *args):
        tile_input_counts.append(members.count())
        return map_tiles(members, *args)

    monkeypatch.setattr("claimdesk.llm.jaccard_join.map_tiles", map_tiles_spy)
    clusters = JaccardJoin(make_corpus_df(spark, rows), block_nodes=50).classes()
    assert sorted_rows(clusters) == sorted_rows(
        [(n, 0, 3000, 2999) for n in range(3000)]
    )
    assert sum(tile_input_counts) < len(rows)


def test_empty_table(spark):
    join = JaccardJoin(make_corpus_df(spark, []))
    assert join.classes().collect() == join.representatives().collect() == []
