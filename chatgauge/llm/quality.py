"""Quality filtering: keep documents whose lines are mostly content rather than boilerplate.

A conditional random field (CRF) labels a document's lines jointly, so an unusual line within prose
is still content and an ordinary line within a menu is still boilerplate. Evaluation requires no
shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge.llm import crf
from chatgauge.llm.batches import (
    WordBatch,
    dense_ids,
    lists,
    map_texts,
    records,
    split_words,
    sum_by_group,
)
from chatgauge.llm.frames import bounded_sample, unique_column_name

CONTENT, BOILERPLATE = 0, 1

# Weight of each line feature before training. Positive values indicate boilerplate.
_PRIOR_WEIGHTS = {
    "bias": -2.0,
    "log_words": -0.3,
    "symbol_words": 8.0,
    "unusual_words": 2.0,
    "capital_words": 3.0,
    "repeated_words": 2.0,
    "fragment": 4.0,
    "is_duplicate": 3.0,
    "is_notice": 6.0,
}
DEFAULT_LINE_MODEL = crf.LinearChainCRF(
    np.array([(0.0, weight) for weight in _PRIOR_WEIGHTS.values()]), np.eye(2)
)

_SYMBOL = r"[#*$%&|<>]"
_WELL_FORMED_WORD = (
    r"^\pP?[\pL\pM]+(?:\pP[\pL\pM]+)*[\p{Pe}\p{Pf}\"']?\pP?[\p{Pe}\p{Pf}\"']?$"
)
_SENTENCE_END = r"[.!?。][\p{Pe}\p{Pf}\"']?$"
# Common phrases in legal and site notices.
_NOTICE = (
    r"(?i)©|all rights reserved|(?:licensed|released) under|privacy policy|terms of (?:use|service)"
    r"|uses cookies|skip to content|our newsletter"
)
_NOTICE_WORDS = 30
_RUNS_PER_SEQUENCE = 3
_QUALITY_RESULT_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, base_failed BOOLEAN, kept BOOLEAN, content_share DOUBLE, "
    "boilerplate_lines ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


class _LineFeatures(NamedTuple):
    """Features of non-blank lines, with their text index (`owners`) and line number (`numbers`)."""

    owners: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _in_repeated_trigram(words: WordBatch, text_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the words in trigrams that occur more than once in the same text."""
    ids, vocab_size = words.ids, len(words.distinct)
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    bigrams = dense_ids(
        (text_idx[starts] * vocab_size + ids[starts]) * vocab_size + ids[starts + 1]
    )
    trigrams = dense_ids(bigrams * vocab_size + ids[starts + 2])
    repeat_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_repeated = np.zeros(len(ids), bool)
    is_repeated[repeat_starts[:, None] + np.arange(3)] = True
    return is_repeated


def _is_duplicate(lines: pa.Array, text_idx: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(text_idx * len(lines) + dense_ids(lines), return_index=True)[1]
    ] = False
    return is_duplicate


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    text_lines = pc.split_pattern(texts, "\n")
    all_text_idx = pc.list_parent_indices(text_lines).to_numpy()
    words = split_words(text_lines.flatten())
    line_idx, line_starts, n_words = np.unique(
        words.owners, return_index=True, return_counts=True
    )
    lines = text_lines.flatten().take(line_idx)
    text_idx = all_text_idx[line_idx]

    def sum_by_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, line_starts, dtype=np.int64)

    def map_to_words(values: pa.Array) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False)[words.ids]

    symbol_counts = map_to_words(pc.count_substring_regex(words.distinct, _SYMBOL))
    word_lengths = map_to_words(pc.utf8_length(words.distinct))
    counts = {
        "n_words": n_words,
        "word_chars": sum_by_line(word_lengths),
        "n_symbols": sum_by_line(symbol_counts),
        "n_dup_lines": _is_duplicate(lines, text_idx),
        "n_repeat_words": sum_by_line(
            _in_repeated_trigram(words, all_text_idx[words.owners])
        ),
    }
    is_uppercase = map_to_words(pc.utf8_is_upper(words.distinct)) & (word_lengths > 2)
    last_words = words.distinct.take(words.ids[line_starts + n_words - 1])
    features = {
        "bias": np.ones(len(lines)),
        "log_words": np.log(n_words),
        "symbol_words": sum_by_line(symbol_counts > 0) / n_words,
        "unusual_words": sum_by_line(
            ~_matches(words.distinct, _WELL_FORMED_WORD)[words.ids]
        )
        / n_words,
        "capital_words": sum_by_line(is_uppercase) / n_words,
        "repeated_words": counts["n_repeat_words"] / n_words,
        "fragment": ~_matches(last_words, _SENTENCE_END) / np.sqrt(n_words),
        "is_duplicate": counts["n_dup_lines"],
        "is_notice": _matches(lines, _NOTICE) & (n_words <= _NOTICE_WORDS),
    }
    line_numbers = line_idx - np.searchsorted(all_text_idx, text_idx)
    feature_matrix = np.column_stack([features[name] for name in _PRIOR_WEIGHTS])
    return _LineFeatures(text_idx, line_numbers, counts, feature_matrix)


def _extract_middle_line_features(texts: pa.Array, lines_per_doc: int) -> pa.Array:
    """Return a flat feature list per text, covering up to `lines_per_doc` of its middle lines."""
    lines = _extract_line_features(texts)
    n_lines = sum_by_group(lines.owners, None, len(texts))
    excerpt_starts = (
        np.cumsum(n_lines) - n_lines + np.maximum(n_lines - lines_per_doc, 0) // 2
    )
    offsets = np.arange(len(lines.owners)) - excerpt_starts[lines.owners]
    in_excerpt = (offsets >= 0) & (offsets < lines_per_doc)
    text_idx = np.repeat(lines.owners[in_excerpt], len(_PRIOR_WEIGHTS))
    return lists(text_idx, pa.array(lines.features[in_excerpt].ravel()), len(texts))


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 2_000,
    lines_per_doc: int = 8,
) -> crf.LinearChainCRF:
    """Fit the line model on up to `lines_per_doc` lines each from at most `max_examples` documents.

    `labels` maps `doc_id` to a `quality` of 1 or 0. Lines from high-quality documents are labelled
    as content, except for duplicates and notices; all other lines are boilerplate. Excerpts from
    several documents are concatenated into one sequence so the model also sees label transitions.
    Rows with a null label or ID are ignored. Returns `DEFAULT_LINE_MODEL` if there are no examples.
    """
    sample_df = bounded_sample(
        labels.select("doc_id", "quality").dropna(), max_examples
    )
    labelled_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    features_col = map_texts(
        "text",
        lambda texts: _extract_middle_line_features(texts, lines_per_doc),
        "ARRAY<DOUBLE>",
    )
    examples = (
        labelled_df.select("doc_id", "quality", features_col.alias("run"))
        .groupBy("doc_id", "quality")
        .agg(F.min("run").alias("run"))
        .select(F.xxhash64("doc_id", "quality").alias("draw"), "quality", "run")
        .toArrow()
        .sort_by("draw")
    )
    n_features = len(_PRIOR_WEIGHTS)
    features = pc.list_flatten(examples["run"]).to_numpy().reshape(-1, n_features)
    example_idx = pc.list_parent_indices(examples["run"]).to_numpy()[::n_features]
    features_by_name = dict(zip(_PRIOR_WEIGHTS, features.T))
    is_low_quality = examples["quality"].to_numpy()[example_idx] == 0
    line_labels = np.where(
        is_low_quality
        | (features_by_name["is_duplicate"] > 0)
        | (features_by_name["is_notice"] > 0),
        BOILERPLATE,
        CONTENT,
    )
    return crf.fit(
        features,
        line_labels,
        np.bincount(example_idx // _RUNS_PER_SEQUENCE),
        DEFAULT_LINE_MODEL,
    )


def _evaluate_batch(
    texts: pa.Array, model: crf.LinearChainCRF, rules: QualityRules
) -> pa.Array:
    lines = _extract_line_features(texts)
    n_texts = len(texts)
    counts = {
        name: sum_by_group(lines.owners, values, n_texts)
        for name, values in lines.counts.items()
    }
    is_content = (
        model.decode(lines.features, sum_by_group(lines.owners, None, n_texts))
        == CONTENT
    )
    content_chars = sum_by_group(
        lines.owners, lines.counts["word_chars"] * is_content, n_texts
    )
    content_share = content_chars / np.maximum(counts["word_chars"], 1)
    base_failed = (counts["n_words"] < rules.min_words) | (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    boilerplate = pa.array(lines.numbers[~is_content])
    return records(
        **counts,
        base_failed=base_failed,
        kept=~base_failed & (content_share >= rules.min_content_share),
        content_share=content_share,
        boilerplate_lines=lists(lines.owners[~is_content], boilerplate, n_texts),
    )


def evaluate_quality(
    docs: DataFrame, model: crf.LinearChainCRF, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a pass/fail flag for each row's `text`.

    Words are split on ASCII whitespace and lines on line feeds. The added columns are:

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their code points and `#*$%&|<>`;
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: number of words in trigrams that occur more than once in the text;
    - `base_failed`: whether the text has too few words or too many in repeated trigrams;
    - `boilerplate_lines`: zero-based indices of the boilerplate lines;
    - `content_share`: fraction of `word_chars` in the remaining lines;
    - `kept`: whether the text passes the base checks and meets the minimum content share.

    Null or blank texts get all-zero metrics and fail. Rows are evaluated independently.
    """
    temp_col = unique_column_name(docs, "verdict")
    result = map_texts(
        "text",
        lambda texts: _evaluate_batch(texts, model, rules),
        _QUALITY_RESULT_SCHEMA,
    )
    result_df = docs.withColumn(temp_col, result)
    fields = result_df.schema[temp_col].dataType.names
    return result_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def drop_low_quality(
    docs: DataFrame, model: crf.LinearChainCRF, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged."""
    return docs.where(
        map_texts(
            "text",
            lambda texts: _evaluate_batch(texts, model, rules).field("kept"),
            "BOOLEAN",
        )
    )
