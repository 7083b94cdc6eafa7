"""Tests for the utilities shared by the LLM operators."""

from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from chatgauge.llm import crf, frames
from chatgauge.llm.batches import slice_by_byte_size, map_texts
from chatgauge.llm.columns import array_scan, extract_spans
from chatgauge.llm.viterbi import decode_labels, decode_with_switch_penalty
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, make_df

LENGTHS = np.array([3, 0, 5, 1, 5, 2])


def enumerate_labellings(scores, transitions):
    """Yield (score, labels) for every possible labelling of one sequence."""
    for labels in product(range(len(transitions)), repeat=len(scores)):
        emission_score = sum(row[label] for row, label in zip(scores, labels))
        yield emission_score + sum(
            transitions[pair] for pair in pairwise(labels)
        ), labels


def sequences(values):
    return np.split(values, np.cumsum(LENGTHS)[:-1])


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(LENGTHS.sum(), 3))
    transitions = rng.normal(size=(3, 3))

    def decode_brute_force(transition_scores):
        return [
            label
            for emissions in sequences(scores)
            for label in max(enumerate_labellings(emissions, transition_scores))[1]
        ]

    assert decode_labels(scores, LENGTHS, transitions).tolist() == decode_brute_force(
        transitions
    )
    assert decode_with_switch_penalty(
        scores, LENGTHS, 0.7
    ).tolist() == decode_brute_force(0.7 * (np.eye(3) - 1))


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    model = crf.LinearChainCRF(rng.normal(size=(4, 2)), rng.normal(size=(2, 2)))
    features = rng.normal(size=(LENGTHS.sum(), 4))
    marginals = np.zeros((LENGTHS.sum(), 2))
    transition_counts = np.zeros((2, 2))
    for scores, seq_marginals in zip(
        sequences(features @ model.weights), sequences(marginals)
    ):
        weighted_paths = [
            (np.exp(score), path)
            for score, path in enumerate_labellings(scores, model.transitions)
        ]
        for weight, path in weighted_paths:
            probability = weight / sum(weight for weight, _ in weighted_paths)
            seq_marginals += probability * np.eye(2)[list(path)]
            for pair in pairwise(path):
                transition_counts[pair] += probability
    actual_marginals, actual_counts = crf.compute_marginals(model, features, LENGTHS)
    assert actual_marginals == pytest.approx(
        marginals
    ) and actual_counts == pytest.approx(transition_counts)


def test_fitted_crf_outperforms_pointwise_baseline_on_noisy_features():
    rng = np.random.default_rng(0)
    labels = np.repeat(rng.integers(2, size=400), 10)
    lengths = np.full(100, 40)
    features = np.column_stack([np.ones(len(labels)), rng.normal(2 * labels - 1, 1.2)])
    initial_model = crf.LinearChainCRF(np.zeros((2, 2)), np.zeros((2, 2)))
    model = crf.fit(features[:2000], labels[:2000], lengths[:50], initial_model)
    baseline_accuracy = np.mean((features[2000:, 1] > 0) == labels[2000:])
    assert (
        np.mean(model.decode(features[2000:], lengths[50:]) == labels[2000:])
        > baseline_accuracy + 0.1
    )


def test_array_scan_computes_cumulative_sum_and_max_for_any_length(spark):
    arrays = [
        [(7 * i) % 11 for i in range(size)] for size in (0, 1, 2, 3, 4, 5, 8, 9, 1000)
    ]
    df = make_df(spark, "numbers ARRAY<INT>", zip(arrays))
    actual = df.select(
        array_scan(F.col("numbers")), array_scan(F.col("numbers"), F.greatest)
    ).collect()
    assert actual == [
        (list(accumulate(values)), list(accumulate(values, max))) for values in arrays
    ]


def test_extract_spans_indexes_by_code_point_and_preserves_byte_order_marks(spark):
    text = "\ufeffa\U0001f600\ufeff\ufffeé"
    spans = [(0, 2), (2, 3), (3, 6), (4, 5), (6, 6)]
    df = make_df(
        spark, "text STRING, spans ARRAY<STRUCT<start INT, end INT>>", [(text, spans)]
    )
    actual = df.select(extract_spans(F.col("text"), F.col("spans"))).first()[0]
    assert actual == [text[start:end] for start, end in spans]


def test_batch_slicing_bounds_byte_size_and_preserves_row_order(spark):
    texts = pa.array(["x" * (i % 30) for i in range(200)])
    slices = list(slice_by_byte_size(texts, 100))
    assert sorted(np.concatenate(slices)) == list(range(200))
    assert max(sum(i % 30 for i in indices) for indices in slices) < 130
    length_col = map_texts("text", pc.utf8_length, "INT", slice_bytes=10)
    actual = documents(spark, EDGE_CASE_DOCUMENTS).select(length_col).collect()
    assert [row[0] for row in actual] == [
        len(text or "") for _, text in EDGE_CASE_DOCUMENTS
    ]


def test_map_texts_decodes_invalid_utf8_as_replacement_characters(spark):
    # The input is intentionally invalid UTF-8.
    df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    round_trip_col = map_texts(
        "text", lambda texts: pa.array(texts.to_pylist()), "STRING"
    )
    assert df.select(round_trip_col).first()[0] == "a\ufffdb"


def test_lookup_is_broadcast_only_within_size_limit(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 1_000)

    def get_join_plan(n_rows):
        joined_df = spark.range(10).join(
            frames.materialize_lookup(spark.range(n_rows)), "id"
        )
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "Broadcast" in get_join_plan(50) and "Broadcast" not in get_join_plan(500)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        frames.bounded_sample(spark.range(0, 5_000, 1, n), 100).collect()
        for n in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 100
    assert frames.bounded_sample(spark.range(30), 100).count() == 30


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "SIEVE_BLOCKS", 2**11)
    df = spark.range(110_000).select("id", F.xxhash64("id").alias("block"))
    filtered_df = frames.sieve(df, df.where("id < 10000"), "block")
    assert filtered_df.columns == df.columns
    assert filtered_df.where("id < 10000").count() == 10_000
    assert filtered_df.where("id >= 10000").count() < 1_500
