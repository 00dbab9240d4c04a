"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from podiumflow.llm.components import connected_components
from podiumflow.llm.gray_index import GrayIndex, gray_rank
from podiumflow.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.builders import table
from tests.compare import assert_rows, collect_tuples
from tests.llm.corpora import documents, prose, collect_document_rows, words_of


def reference_simhash(text):
    words = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))


def reference_pairs(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= max_distance
    ]


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def make_random_walk_fingerprints(n_walks, n_steps, bits=range(64)):
    """Return sorted, distinct signed fingerprints from random walks flipping 1-3 bits per step."""
    rng, fingerprints = random.Random(n_walks), set()
    for _ in range(n_walks):
        fingerprint = rng.getrandbits(64)
        for _ in range(n_steps):
            fingerprint ^= sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 3)))
            fingerprints.add(fingerprint - 2**63)
    return sorted(fingerprints)


def test_groups_match_brute_force_reference(corpus):
    rows = collect_document_rows(corpus)
    fingerprints = [reference_simhash(text) for _, text, _ in rows]
    components = reference_connected_components(
        range(len(rows)), reference_pairs(fingerprints, 2)
    )
    component_ids = {
        i: min((rows[j][0] for j in component if rows[j][0] is not None), default=None)
        for i, component in components.items()
    }
    expected = [
        (rows[i][0], f"{fingerprints[i]:016x}", component_ids[i]) for i in components
    ]
    assert_rows(group_near_duplicates(corpus), expected)

    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.dtypes == corpus.dtypes and set(
        collect_tuples(deduplicated_df)
    ) <= set(collect_tuples(corpus))
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(component_ids[i],) for i in components if i == min(components[i])],
    )


def test_hashes_entire_text_across_multiple_blocks(spark):
    text = prose(1, 70_000)
    docs = documents(spark, [(2, text), (1, text.upper() + " and more")])
    [(_, fingerprint, component_id)] = collect_tuples(
        group_near_duplicates(docs).filter("doc_id = 2")
    )
    assert (fingerprint, component_id) == (f"{reference_simhash(text):016x}", 1)


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << np.uint64(56)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_index_finds_each_pair_within_hamming_distance_once(distance):
    for fingerprints in (
        make_random_walk_fingerprints(20, 40) * 2,
        list(range(700)),
        [5],
    ):
        blocks = GrayIndex(np.array(fingerprints)).close_pairs(distance)
        actual_pairs = [tuple(sorted(pair)) for block in blocks for pair in zip(*block)]
        assert sorted(actual_pairs) == reference_pairs(fingerprints, distance)


def test_splitting_oversized_buckets_preserves_connected_components(spark, unfriendly):
    fingerprints = make_random_walk_fingerprints(6, 40) + make_random_walk_fingerprints(
        1, 400, bits=range(0, 64, 3)
    )
    fingerprints_df = table(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = collect_tuples(
        find_near_duplicate_edges(fingerprints_df, 2, bucket_limit=60)
    )
    all_edges = [
        (fingerprints[i], fingerprints[j]) for i, j in reference_pairs(fingerprints, 2)
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, all_edges)


def test_labels_paths_stars_and_cycles_with_minimum_node_id(spark):
    path = random.Random(0).sample(range(-60, 60), 120)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(200, 400)),
        (7, 7),
        (900, 900),
    ]
    edges += [(601, 602), (602, 603), (603, 601), (602, 601)]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows(
        connected_components(table(spark, "a bigint, b bigint", edges)), expected
    )
