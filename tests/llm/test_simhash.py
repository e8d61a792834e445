"""Tests for SimHash fingerprints and near-duplicate groups, checked against all-pairs search."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from coldaisle.llm import simhash
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    edited_texts = [
        f"{prose(seed, 400)} {prose(edit, edit)}"
        for seed in range(4)
        for edit in range(12)
    ]
    texts, ids = make_edge_case_rows(*edited_texts, edited_texts[0].upper(), "x y z w")
    fingerprints = list(map(fingerprint, texts))
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(set(fingerprints), 3)
    )
    assert any(len(members) > 2 for members in components.values())
    docs_with_id = [
        (doc_id, fp) for doc_id, fp in zip(ids, fingerprints) if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                other_id
                for other_id, other_fp in docs_with_id
                if other_fp in components[fp]
            ),
        )
        for doc_id, fp in zip(ids, fingerprints)
    ]
    assert_same_rows(
        simhash.find_near_duplicates(make_documents_df(spark, texts, ids)), expected
    )


@pytest.mark.parametrize(("radius", "tile_size"), [(0, 4), (3, 2), (3, 2048), (6, 16)])
def test_tiling_and_sharding_preserve_connected_components(
    spark, many_partitions, radius, tile_size
):
    rng, visited = random.Random(5), set()
    for fp in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]:
        for _ in range(30):
            visited.add(fp)
            fp ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    fingerprints = np.array(list(visited), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = to_tuples(
        simhash.find_near_duplicate_edges(fingerprints_df, radius, tile_size)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_dense_cluster_produces_linear_number_of_edges(spark):
    fingerprints = [1 << bit for bit in range(63)]
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    assert simhash.find_near_duplicate_edges(
        fingerprints_df, 3, 2048
    ).count() <= 2 * len(fingerprints)


@pytest.mark.parametrize("count", [10, 10**6, 10**9, 10**11])
def test_shard_masks_cover_hamming_distance_three_and_bound_shard_size(count):
    masks = simhash.build_shard_masks(count, 3, 16_384)
    differences = (sum(1 << bit for bit in bits) for bits in combinations(range(64), 3))
    assert all(
        any(not mask & difference for mask in masks) for difference in differences
    )
    assert len(masks) <= 20 and count >> masks[0].bit_count() <= 16_384


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).isEmpty()
