"""Tests for packing documents into sequences of different lengths."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chatgauge.llm.packing import (
    COSTS,
    pack_best_fit,
    fill_sequences,
    pack,
    pack_documents,
)
from chatgauge.llm.tokenizer import BytePairTokenizer
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    to_sorted_tuples,
    with_clashing_columns,
)

# Sequence length 10 has the lowest cost per token.
SMALL_COSTS = {4: 6.0, 10: 11.0, 20: 30.0}


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer()


def make_token_counts_df(spark, token_counts):
    rows = ((doc_id, 0, n_tokens) for doc_id, n_tokens in token_counts)
    return make_df(spark, "doc_id BIGINT, text_hash BIGINT, n_tokens INT", rows)


def validate_and_group_sequences(placements):
    """Group chunks by sequence, asserting that they are contiguous and fit its length."""
    sequences = defaultdict(list)
    for chunk in sorted(placements, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.n_tokens for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    for *_, last in sequences.values():
        assert (
            last.offset + last.n_tokens == last.sequence_tokens <= last.sequence_length
        )
    return list(sequences.values())


@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_matches_brute_force_search(sizes):
    capacities, expected = [], []
    for size in sizes:
        candidates = [
            (capacity, i) for i, capacity in enumerate(capacities) if capacity >= size
        ]
        if not candidates:
            capacities.append(10 if size <= 10 else 20)
        expected.append(min(candidates)[1] if candidates else len(capacities) - 1)
        capacities[expected[-1]] -= size
    assert pack_best_fit(np.array(sizes, np.int64), SMALL_COSTS)[0].tolist() == expected


def test_packs_across_sequence_lengths_and_shrinks_to_fit(spark):
    placements = pack(
        make_token_counts_df(spark, enumerate([13, 9, 6, 6, 4, 3, 0, None])),
        SMALL_COSTS,
    ).collect()
    actual = [
        (seq[0].sequence_length, [chunk.doc_id for chunk in seq])
        for seq in validate_and_group_sequences(placements)
    ]
    assert sorted(actual) == [(4, [5]), (10, [1]), (10, [3, 4]), (20, [0, 2])]


def test_splits_only_documents_exceeding_max_sequence_length(spark):
    placements_df = pack(make_token_counts_df(spark, [(1, 20), (2, 45)]), SMALL_COSTS)
    actual = to_sorted_tuples(
        placements_df.select("doc_id", "token_start", "n_tokens").collect()
    )
    assert actual == [(1, 0, 20), (2, 0, 20), (2, 20, 20), (2, 40, 5)]


def test_sharded_packing_is_efficient_ignores_partitioning_and_splits_hot_keys(spark):
    rng = random.Random(0)
    token_counts = [(n, int(rng.lognormvariate(6.5, 1)) + 1) for n in range(12_000)] + [
        (-1, 90)
    ] * 6_500
    counts_df = make_token_counts_df(spark, token_counts)
    placements, repartitioned_placements = (
        pack(counts_df.repartition(n), pieces_per_shard=3_000).collect() for n in (1, 5)
    )
    assert to_sorted_tuples(placements) == to_sorted_tuples(repartitioned_placements)

    total_tokens = sum(n_tokens for _, n_tokens in token_counts)
    lengths = [
        sequence[0].sequence_length
        for sequence in validate_and_group_sequences(placements)
    ]
    assert (
        sum(chunk.n_tokens for chunk in placements)
        == total_tokens
        > 0.99 * sum(lengths)
    )
    assert sum(map(COSTS.get, lengths)) < total_tokens / 8192 * COSTS[8192]
    assert (
        len({chunk.sequence_id >> 32 for chunk in placements if chunk.doc_id == -1}) > 2
    )


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    rows = [*EDGE_CASE_DOCUMENTS, (20, "<|endoftext|>" + " " * 1_100_000 + "x")]
    docs_df = with_clashing_columns(documents(spark, rows))
    placements_df = pack_documents(docs_df, tokenizer)
    sequences_by_id = {
        row.sequence_id: row
        for row in fill_sequences(docs_df, placements_df, tokenizer).collect()
    }

    chunks_by_doc = defaultdict(dict)
    doc_counts = Counter()
    for chunk in placements_df.collect():
        sequence, key = sequences_by_id[chunk.sequence_id], (
            chunk.doc_id,
            chunk.text_hash,
        )
        assert len(sequence.tokens) == chunk.sequence_length
        assert (chunk.offset, chunk.doc_id) in zip(sequence.offsets, sequence.doc_ids)
        chunks_by_doc[key][chunk.token_start] = sequence.tokens[chunk.offset :][
            : chunk.n_tokens
        ]
        doc_counts[key] += chunk.token_start == 0

    decoded_docs = []
    for key in doc_counts.elements():
        *tokens, last_token = (
            token
            for _, chunk_tokens in sorted(chunks_by_doc[key].items())
            for token in chunk_tokens
        )
        assert last_token == tokenizer.end_token not in tokens
        decoded_docs.append((key[0], tokenizer.encoding.decode(tokens)))
    assert to_sorted_tuples(decoded_docs) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_empty_input_produces_no_sequences(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer).collect() == []
