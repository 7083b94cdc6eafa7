"""Tests for SimHash near-duplicate detection against an all-pairs reference implementation."""

import random
from itertools import combinations

import pytest
import xxhash

from chatgauge.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    ascii_lower,
    generate_prose,
    split_on_whitespace,
    to_sorted_tuples,
    with_clashing_columns,
)


def to_signed_int64(value):
    return value - 2**64 * (value >> 63)


def reference_hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def find_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_components(fingerprints, max_distance=2):
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if reference_hamming_distance(*pair) <= max_distance
    )
    return find_components(fingerprints, edges)


def collect_near_duplicate_edges(spark, fingerprints, config):
    return find_near_duplicate_edges(
        make_df(spark, "fingerprint BIGINT", zip(fingerprints)), config
    ).collect()


@pytest.mark.parametrize(
    "rule",
    [
        SimHashConfig(),
        SimHashConfig(max_bucket=1),
        SimHashConfig(blocks=3, max_bucket=4),
        SimHashConfig(max_distance=3, blocks=6, max_bucket=12),
        SimHashConfig(max_distance=1, max_bucket=3),
    ],
)
def test_connected_components_match_all_pairs_reference(spark, rule):
    rng, fingerprints = random.Random(0), set()
    for _ in range(40):
        fingerprint, mutable_bits = rng.getrandbits(64), rng.sample(
            range(64), rng.choice([8, 64])
        )
        for _ in range(rng.choice([2, 8, 60])):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(mutable_bits, rng.randint(1, 4))
            )
            fingerprints.add(to_signed_int64(fingerprint))
    actual = find_components(
        fingerprints, collect_near_duplicate_edges(spark, fingerprints, rule)
    )
    assert actual == reference_components(fingerprints, rule.max_distance)


def test_oversized_bucket_is_connected_without_emitting_all_pairs(spark):
    fingerprints = range(2**12)
    edges = collect_near_duplicate_edges(spark, fingerprints, SimHashConfig())
    assert len(find_components(fingerprints, edges)[0]) == len(fingerprints)
    assert len(edges) <= 13 * len(fingerprints)


def test_assigns_fingerprint_and_min_doc_id_of_component(spark):
    edited_docs = [
        (100 + n, f"{generate_prose(n // 6, 900)} edit {n % 6 * 'again '}")
        for n in range(24)
    ]
    rows = [*edited_docs, (99, generate_prose(2).upper()), *EDGE_CASE_DOCUMENTS]
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components(
        {fingerprint for _, fingerprint in doc_fingerprints}
    )
    assert max(map(len, components.values())) > 1

    def get_component_id_and_size(fingerprint):
        doc_ids = [
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[fingerprint]
        ]
        return min(set(doc_ids) - {None}, default=None), len(doc_ids)

    actual = find_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*row, *get_component_id_and_size(row[1])) for row in doc_fingerprints
    )


def test_deduplication_keeps_exactly_one_row_per_component(spark):
    expected = [
        (1, generate_prose(1), "x"),
        (3, generate_prose(2), "a"),
        (3, generate_prose(3), None),
        (None, generate_prose(4), "x"),
    ]
    duplicates = [
        (2, generate_prose(1), "a"),
        (None, generate_prose(1), "a"),
        (3, generate_prose(2), "b"),
        expected[1],
        expected[3],
    ]
    expected = [*expected, (7, None, "x")]
    duplicates = [*duplicates, (8, " ", "x"), (1, generate_prose(1), "y")]
    docs_df = make_df(
        spark, "doc_id BIGINT, text STRING, source STRING", duplicates + expected
    )
    deduplicated_df = drop_near_duplicates(with_clashing_columns(docs_df))
    assert deduplicated_df.columns == with_clashing_columns(docs_df).columns
    assert to_sorted_tuples(
        deduplicated_df.select(*docs_df.columns).collect()
    ) == to_sorted_tuples(expected)


def test_empty_input_produces_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
