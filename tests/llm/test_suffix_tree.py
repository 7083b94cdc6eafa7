"""Tests for suffix tree scoring against a dictionary-based reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chatgauge.llm import suffix_tree
from chatgauge.llm.batches import hash_strings
from chatgauge.llm.suffix_tree import GrowthConfig, score_documents, train_suffix_tree
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    ascii_lower,
    split_on_whitespace,
    with_clashing_columns,
)

START, END = "<start here>", "<end here>"


def tokens_of(text):
    return (START, *split_on_whitespace(ascii_lower(text)), END)


class ReferenceSuffixTree:
    def __init__(self, texts, config):
        self.depth, self.contexts = config.max_depth, {}
        ngram_counts = Counter(
            tokens[i : i + size]
            for tokens in map(tokens_of, texts)
            for size in range(1, config.max_depth + 2)
            for i in range(len(tokens) - size + 1)
        )
        self.words = {
            ngram[0]: n
            for ngram, n in ngram_counts.items()
            if len(ngram) == 1 and ngram[0] != START
        }
        self.total = sum(self.words.values())
        candidate_contexts = {}
        for ngram in sorted(ngram_counts, key=len):
            if len(ngram) > 1 and ngram_counts[ngram] >= config.min_count:
                candidate_contexts.setdefault(ngram[:-1], {})[ngram[-1]] = ngram_counts[
                    ngram
                ]
        self.candidates = len(candidate_contexts)
        for context, next_word_counts in candidate_contexts.items():
            probs = {
                word: (n - config.discount) / ngram_counts[context]
                for word, n in next_word_counts.items()
            }
            lower_order_probs = {
                word: self.probability(context[1:], word) for word in next_word_counts
            }
            backoff = (1 - sum(probs.values())) / (1 - sum(lower_order_probs.values()))
            gain = sum(
                n * math.log(probs[word] / lower_order_probs[word])
                for word, n in next_word_counts.items()
            )
            gain += (ngram_counts[context] - sum(next_word_counts.values())) * math.log(
                backoff
            )
            if gain > config.min_gain * len(next_word_counts):
                self.contexts[context] = probs, backoff

    def probability(self, context, word):
        if not context:
            return (self.words.get(word, 0) + 0.5) / (
                self.total + 0.5 * (len(self.words) + 1)
            )
        probs, backoff = self.contexts.get(context, ({}, 1))
        return probs.get(word) or backoff * self.probability(context[1:], word)

    def scores(self, text):
        tokens = tokens_of(text)

        def compute_log_likelihood(depth):
            context_word_pairs = (
                (tokens[max(i - depth, 0) : i], tokens[i])
                for i in range(1, len(tokens))
            )
            return sum(
                math.log10(self.probability(*pair)) for pair in context_word_pairs
            )

        n_in_vocab = sum(token in self.words for token in tokens)
        return (
            len(tokens) - 1,
            n_in_vocab,
            compute_log_likelihood(0),
            compute_log_likelihood(self.depth),
        )


def generate_sentences(seed, count):
    """Generate texts where the word after "of the" depends on the word before that phrase."""
    rng = random.Random(seed)
    phrases = ["King of the hill", "top of the morning", "and", "so", "it", "the"]

    def sample_phrase():
        return (
            rng.choice(phrases)
            if rng.random() < 0.8
            else f"w{int(rng.paretovariate(0.5))}"
        )

    return [
        " ".join(sample_phrase() for _ in range(rng.randrange(25)))
        for _ in range(count)
    ]


def collect_scores(spark, tree, texts):
    return sorted(score_documents(documents(spark, enumerate(texts)), tree).collect())


@pytest.fixture(scope="module")
def tree(spark):
    return train_suffix_tree(documents(spark, enumerate(generate_sentences(0, 600))))


@pytest.mark.parametrize(
    "growth", [GrowthConfig(), GrowthConfig(max_depth=2, min_count=15, min_gain=1.0)]
)
def test_scores_match_reference_tree(spark, growth):
    edge_case_texts = [text for _, text in EDGE_CASE_DOCUMENTS]
    train_texts = generate_sentences(0, 600) + edge_case_texts
    test_texts = generate_sentences(1, 40) + edge_case_texts
    reference = ReferenceSuffixTree(train_texts, growth)
    assert 0 < len(reference.contexts) < reference.candidates
    assert max(map(len, reference.contexts)) == growth.max_depth

    docs_df = with_clashing_columns(
        documents(spark, enumerate(train_texts))
    ).repartition(3)
    tree = train_suffix_tree(docs_df, growth)
    assert tree.train_tokens == reference.total
    for row, text in zip(
        collect_scores(spark, tree, test_texts), test_texts, strict=True
    ):
        assert row[1:] == pytest.approx(reference.scores(text), rel=1e-9)


def test_rare_context_is_not_pruned_among_millions_of_unrelated_tokens(spark):
    train_texts = ["king of the hill", "top of the morning"] * 4 + [
        "ha " * 100_000
    ] * 41
    config = GrowthConfig(min_gain=1.0)
    test_texts = ["king of the hill", "king of the morning"]
    reference = ReferenceSuffixTree(train_texts, config)
    assert ("king", "of", "the") in reference.contexts

    tree = train_suffix_tree(documents(spark, enumerate(train_texts)), config)
    for row, text in zip(
        collect_scores(spark, tree, test_texts), test_texts, strict=True
    ):
        assert row[1:] == pytest.approx(reference.scores(text), rel=1e-9)


@pytest.mark.parametrize(("head_bytes", "sieve_blocks"), [(0, 1), (4_000, 256)])
def test_scores_match_reference_when_tree_exceeds_broadcast_limit(
    spark, monkeypatch, head_bytes, sieve_blocks
):
    monkeypatch.setattr(suffix_tree, "HEAD_BYTES", head_bytes)
    monkeypatch.setattr(suffix_tree, "SIEVE_BLOCKS", sieve_blocks)
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_SHARD", 5_000)
    edge_case_texts = [text for _, text in EDGE_CASE_DOCUMENTS]
    train_texts = generate_sentences(0, 600) + edge_case_texts
    test_texts = generate_sentences(1, 40) + edge_case_texts
    reference = ReferenceSuffixTree(train_texts, GrowthConfig())

    tree = train_suffix_tree(documents(spark, enumerate(train_texts)).repartition(3))
    assert sum(array.nbytes for array in tree.head.value) <= head_bytes
    for row, text in zip(
        collect_scores(spark, tree, test_texts), test_texts, strict=True
    ):
        assert row[1:] == pytest.approx(reference.scores(text), rel=1e-9)


def test_large_shuffles_run_in_multiple_passes_without_changing_scores(
    spark, monkeypatch
):
    original_count_runs = suffix_tree._count_runs
    original_rare_scores = suffix_tree._rare_scores
    pass_counts = Counter()

    def spy_count_runs(docs, depth, *args):
        pass_counts["count", depth] += 1
        return original_count_runs(docs, depth, *args)

    def spy_rare_scores(rows, level, depth):
        for pass_scores in original_rare_scores(rows, level, depth):
            pass_counts["look up", depth] += 1
            yield pass_scores

    monkeypatch.setattr(suffix_tree, "_count_runs", spy_count_runs)
    monkeypatch.setattr(suffix_tree, "_rare_scores", spy_rare_scores)
    monkeypatch.setattr(suffix_tree, "HEAD_BYTES", 0)
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_SHARD", 2_000)
    monkeypatch.setattr(suffix_tree, "MIN_TURN_TOKENS", 1)
    train_texts = generate_sentences(0, 600)
    test_texts = [*generate_sentences(1, 40), None]
    config = GrowthConfig(max_depth=2)
    reference = ReferenceSuffixTree(train_texts, config)

    tree = train_suffix_tree(documents(spark, enumerate(train_texts)), config)
    for row, text in zip(
        collect_scores(spark, tree, test_texts), test_texts, strict=True
    ):
        assert row[1:] == pytest.approx(reference.scores(text), rel=1e-9)
    assert (pass_counts["count", 1], pass_counts["count", 2]) == (2, 3)
    assert 1 < pass_counts["look up", 1] < pass_counts["look up", 2]


@pytest.mark.parametrize("tasks", [2, 10])
def test_lookup_row_count_is_bounded_by_text_count_regardless_of_task_count(
    spark, monkeypatch, tasks
):
    rng = random.Random(0)
    weights = {f"w{i}": i / 4 for i in range(300)}
    ngrams_by_row = {
        6 * i: rng.choices([*weights, "unlisted"], k=40) for i in range(500)
    }
    query_rows = [
        (row_id, "\n".join(ngrams)) for row_id, ngrams in ngrams_by_row.items()
    ]
    queries_df = spark.createDataFrame(
        [*query_rows, (1, "unlisted")], "row BIGINT, run STRING"
    )
    weights_df = spark.createDataFrame(
        list(weights.items()), "run STRING, weight DOUBLE"
    )
    original_map_in_arrow = type(queries_df).mapInArrow
    intermediate_dfs = []

    def spy_map_in_arrow(*args):
        intermediate_dfs.append(original_map_in_arrow(*args))
        return intermediate_dfs[-1]

    monkeypatch.setattr(type(queries_df), "mapInArrow", spy_map_in_arrow)
    assert sorted(
        suffix_tree._lookup_and_sum(queries_df, weights_df, tasks).collect()
    ) == [
        (row_id, sum(weights.get(ngram, 0) for ngram in ngrams))
        for row_id, ngrams in ngrams_by_row.items()
    ]
    assert max(df.count() for df in intermediate_dfs) <= len(ngrams_by_row)


def test_ngrams_with_colliding_hashes_are_counted_separately():
    tokens = suffix_tree._tokenize(pa.array(["a b a b c", ""]))
    tokens = tokens._replace(hashes=np.zeros_like(tokens.hashes))
    bigrams = suffix_tree._extend_ngrams(tokens, suffix_tree._build_unigrams(tokens))
    bigram_counts = Counter()
    for _, bigram, count in zip(
        *suffix_tree._count_ngrams(tokens, bigrams), strict=True
    ):
        bigram_counts[bigram.as_py()] += count
    assert bigram_counts == {" a": 1, "a b": 2, "b a": 1, "b c": 1, "c ": 1, " ": 1}


def test_hash_depends_on_all_token_bytes_and_ignores_adjacent_tokens():
    words = [
        "a" * size + suffix
        for size in range(70)
        for suffix in ("", "\0", "é", "b" * 50)
    ]
    hashes = hash_strings(pa.array(words)).tolist()
    assert len(set(hashes)) == len(words)
    assert (
        hash_strings(pa.array(words[::-1], pa.large_string())[3:]).tolist()
        == hashes[::-1][3:]
    )


def test_scoring_preserves_session_config(spark, settings, tree):
    settings({"spark.sql.parquet.compression.codec": "gzip"})
    assert collect_scores(spark, tree, ["king of the hill"])
    assert spark.conf.get("spark.sql.parquet.compression.codec") == "gzip"


def test_reference_probabilities_sum_to_one_for_every_context():
    reference = ReferenceSuffixTree(generate_sentences(0, 600), GrowthConfig())
    for context in [(), *reference.contexts]:
        total = sum(
            reference.probability(context, word)
            for word in [*reference.words, "unseen"]
        )
        assert total == pytest.approx(1)


def test_long_contexts_distinguish_texts_with_equal_unigram_scores(spark, tree):
    texts = [
        "king of the hill top of the morning",
        "king of the morning top of the hill",
    ]
    original, swapped, *held_out = collect_scores(
        spark, tree, texts + generate_sentences(2, 50)
    )
    assert original.base_score == pytest.approx(swapped.base_score)
    assert original.score > swapped.score + 4
    assert sum(row.score for row in held_out) > 0.7 * sum(
        row.base_score for row in held_out
    )


def test_rows_with_duplicate_or_null_ids_are_scored_separately(spark, tree):
    actual = score_documents(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)), tree
    ).collect()
    reference = ReferenceSuffixTree(generate_sentences(0, 600), GrowthConfig())
    assert Counter((row.doc_id, round(row.score, 3)) for row in actual) == Counter(
        (doc_id, round(reference.scores(text)[-1], 3))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_handles_empty_training_or_scoring_corpus(spark, tree):
    assert collect_scores(spark, tree, []) == []
    empty_tree = train_suffix_tree(documents(spark, []))
    assert collect_scores(spark, empty_tree, ["two words", None]) == [
        (0, 3, 0, 0.0, 0.0),
        (1, 1, 0, 0.0, 0.0),
    ]
