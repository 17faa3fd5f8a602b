"""Test SimHash fingerprints and connected components against a brute-force reference."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    assert_same_multiset,
    generate_random_texts,
    make_edge_case_rows,
    generate_clean_text,
    load_sample_rows,
    write_documents,
)
from tillhouse.llm import simhash
from tillhouse.llm.queries import simhash_components
from tillhouse.llm.vantage_trees import (
    LEAF_ROWS,
    find_close_pairs,
    partition_into_leaves,
    get_tree_metrics,
)


def reference_simhash(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def all_close_pairs(fingerprints):
    fingerprints = np.array(sorted(set(fingerprints)), np.uint64)
    left, right = np.nonzero(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3, 1)
    )
    return set(zip(fingerprints[left].tolist(), fingerprints[right].tolist()))


def reference_components(fingerprints, pairs):
    """Map each fingerprint to the smallest fingerprint in its connected component."""
    labels = {fp: fp for fp in fingerprints}
    while unmerged_pairs := [
        pair for pair in pairs if labels[pair[0]] != labels[pair[1]]
    ]:
        for a, b in unmerged_pairs:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_fingerprints():
    """Generate isolated fingerprints, chains of near-duplicates, and one dense cluster."""
    rng, fingerprints = Random(1), set()
    for _ in range(700):
        fp = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            fp ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(fp)
    dense_cluster = {1 << a | 1 << b for a, b in combinations(range(24, 64), 2)}
    return np.array(sorted(fingerprints | dense_cluster | {0, 2**64 - 1}), np.uint64)


@pytest.mark.parametrize("trees", [1, 2, 4])
def test_vp_forest_pairs_match_brute_force(trees):
    fingerprints = generate_fingerprints()
    actual_pairs = set()
    for tree_index in range(trees):
        for left, right in find_close_pairs(
            fingerprints, get_tree_metrics(tree_index, trees, 3), 3
        ):
            actual_pairs |= set(zip(left.tolist(), right.tolist()))
    assert actual_pairs == all_close_pairs(fingerprints.tolist())


def test_vp_tree_prunes_most_comparisons():
    fingerprints = np.unique(
        np.random.default_rng(1).integers(2**64, size=100_000, dtype=np.uint64)
    )
    leaf_sizes = [
        len(leaf)
        for leaf in partition_into_leaves(
            fingerprints, fingerprints, LEAF_ROWS, get_tree_metrics(0, 2, 3)
        )
    ]
    assert sum(size**2 for size in leaf_sizes) < 0.02 * len(fingerprints) ** 2


def test_spanning_edges_preserve_connectivity_across_partitions_and_passes(
    large_spark, monkeypatch
):
    monkeypatch.setattr(simhash, "LANE_ROWS", 700)
    monkeypatch.setattr(simhash, "GUIDE_ROWS", 150)
    fingerprints = generate_fingerprints()
    fingerprints_df = large_spark.createDataFrame(
        pa.table({"fingerprint": fingerprints.view(np.int64)})
    )
    edge_rows = simhash.find_spanning_edges(
        fingerprints_df, max_bits=3, shard_rows=200
    ).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in edge_rows]
    fingerprints = fingerprints.tolist()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, all_close_pairs(fingerprints)
    )


def test_components_match_brute_force(large_spark, tmp_path, data_root):
    rng = Random(2)
    near_duplicates = [generate_clean_text(rng, 400)]
    for _ in range(30):
        near_duplicates.append(near_duplicates[-1] + generate_clean_text(rng, 2))
    exact_duplicates = [generate_clean_text(rng, 30)] * 150
    rows = make_edge_case_rows(
        *near_duplicates, *exact_duplicates, *generate_random_texts(1)
    ) + load_sample_rows(data_root)
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_components(fingerprints, all_close_pairs(fingerprints))
    min_doc_ids = {}
    for doc_id, fp in sorted(
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ):
        min_doc_ids.setdefault(components[fp], doc_id)
    expected = [
        (doc_id, f"{fp:016x}", min_doc_ids.get(components[fp]))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    components_df = simhash_components(large_spark, write_documents(tmp_path, rows))
    assert_same_multiset(components_df.collect(), expected)
