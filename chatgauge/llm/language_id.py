"""Span-level language identification for mixed-language text.

Candidate languages for each word are filtered by script and scored with a naive Bayes model of
character n-grams. Viterbi decoding with a language-switch penalty then labels the words. Training
counts features in a single pass, and inference requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge.llm.batches import (
    SLICE_BYTES,
    as_unicode,
    slice_by_byte_size,
    dense_ids,
    lists,
    map_texts,
    records,
    sum_by_group,
)
from chatgauge.llm.frames import unique_column_name
from chatgauge.llm.scripts import NO_SCRIPT, SCRIPT_COUNT, get_script_ids
from chatgauge.llm.viterbi import decode_with_switch_penalty

UNDETERMINED = "und"

# N-grams are hashed to this many bits, so each language takes 256 kB regardless of corpus size.
_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
# 2**64 divided by the golden ratio, the standard multiplicative hashing constant.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CODE_POINT_BITS = 21
_SMOOTHING = 0.02
_MIN_SCRIPT_SHARE = 0.01
# In nats: the maximum n-gram penalty per word, and the penalty for a script mismatch.
_MAX_WORD_EVIDENCE, _RULED_OUT = 8.0, 1e4
_RESULT_SCHEMA = "lang_pred STRING, score DOUBLE, spans ARRAY<STRUCT<start BIGINT, end BIGINT, lang STRING>>"


@dataclass(frozen=True, eq=False)
class LanguageIdModel:
    """Naive Bayes model over `languages`, which are sorted by descending frequency.

    `log_shares[bucket, language]` holds n-gram log probabilities, and `writes[script, language]`
    indicates whether the language uses the script.
    """

    languages: tuple[str, ...]
    log_shares: np.ndarray
    writes: np.ndarray


class _WordBatch(NamedTuple):
    """Words (runs of same-script letters). `ngrams` has a column per letter per distinct word."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    ids: np.ndarray
    ngrams: np.ndarray
    distinct_lengths: np.ndarray


def _hash_ngrams(
    code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each letter's unigram, the bigram ending at it and the trigram centred on it."""
    offsets = np.cumsum(lengths) - lengths
    letters = code_points[
        np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())
    ]
    letters = letters.astype(np.uint64)
    prev_letters = np.roll(letters, 1)
    next_letters = np.roll(letters, -1)
    prev_letters[offsets] = next_letters[offsets + lengths - 1] = ord(" ")
    bigrams = prev_letters << _CODE_POINT_BITS | letters
    ngram_codes = np.stack(
        [letters, bigrams, bigrams << _CODE_POINT_BITS | next_letters]
    )
    return (ngram_codes * _HASH_FACTOR >> 64 - _BUCKET_BITS).astype(np.int32)


def _find_words(texts: pa.Array) -> _WordBatch:
    joined = " ".join(["", *pc.utf8_lower(texts).to_pylist(), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    scripts = get_script_ids(code_points)
    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    starts = boundaries[scripts[boundaries] != NO_SCRIPT]
    lengths = boundaries[scripts[boundaries - 1] != NO_SCRIPT] - starts

    offsets = code_points.itemsize * np.concatenate([[0], np.cumsum(lengths)])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(code_points[scripts != NO_SCRIPT]),
    ]
    ids = dense_ids(pa.Array.from_buffers(pa.large_binary(), len(starts), buffers))
    first_idx = np.flatnonzero(np.diff(np.maximum.accumulate(ids), prepend=-1))

    text_sizes = pc.utf8_length(texts).to_numpy() + 1
    text_starts = np.cumsum(text_sizes) - text_sizes + 1
    text_idx = np.searchsorted(text_starts, starts, side="right") - 1
    ngrams = _hash_ngrams(code_points, starts[first_idx], lengths[first_idx])
    return _WordBatch(
        text_idx,
        starts - text_starts[text_idx],
        lengths,
        scripts[starts],
        ids,
        ngrams,
        lengths[first_idx],
    )


def _count_features(texts: pa.Array) -> np.ndarray:
    """Return the n-gram bucket counts concatenated with the letter counts per script."""
    words = _find_words(texts)
    weights = np.repeat(np.bincount(words.ids), words.distinct_lengths)
    ngram_counts = sum(
        sum_by_group(buckets, weights, _BUCKETS) for buckets in words.ngrams
    )
    return np.concatenate(
        [ngram_counts, sum_by_group(words.scripts, words.lengths, SCRIPT_COUNT)]
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = sum(
                _count_features(texts.take(chunk))
                for chunk in slice_by_byte_size(texts)
            )
            features = np.flatnonzero(counts)
            columns = [pa.repeat(language, len(features)), features, counts[features]]
            yield pa.record_batch(columns, ["language", "feature", "times"])


def train_language_model(
    examples: DataFrame, max_languages: int = 256
) -> LanguageIdModel:
    """Train a language ID model on the rows with non-null `text` and `lang`.

    Raises ValueError if there are more than `max_languages` distinct labels, because the model is
    sent to every task.
    """
    labelled_df = examples.select("lang", "text").dropna()
    lang_counts_df = examples.select("lang").dropna().groupBy("lang").count()
    lang_counts_df = lang_counts_df.orderBy(F.desc("count"), "lang").limit(
        max_languages + 1
    )
    languages = tuple(row.lang for row in lang_counts_df.collect())
    if len(languages) > max_languages:
        raise ValueError(f"the examples have more than {max_languages} languages")

    lang_idx = (
        F.array_position(F.lit(list(languages)).cast("ARRAY<STRING>"), F.col("lang"))
        - 1
    )
    feature_counts = (
        labelled_df.select(lang_idx.alias("language"), as_unicode("text").alias("text"))
        .mapInArrow(_count_by_language, "language BIGINT, feature BIGINT, times BIGINT")
        .groupBy("language", "feature")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    counts = np.zeros((_BUCKETS + SCRIPT_COUNT, len(languages)))
    counts[feature_counts["feature"], feature_counts["language"]] = feature_counts[
        "times"
    ]
    ngram_probs, script_probs = (
        part / np.maximum(part.sum(0), 1) for part in np.split(counts, [_BUCKETS])
    )
    log_probs = np.log((1 - _SMOOTHING) * ngram_probs + _SMOOTHING / _BUCKETS).astype(
        np.float32
    )
    return LanguageIdModel(languages, log_probs, script_probs >= _MIN_SCRIPT_SHARE)


def _score_words(words: _WordBatch, model: LanguageIdModel) -> np.ndarray:
    """Return each word's log-likelihood per language, relative to its best-scoring language."""
    offsets = np.cumsum(words.distinct_lengths) - words.distinct_lengths
    letter_scores = sum(
        model.log_shares.take(buckets, axis=0) for buckets in words.ngrams
    )
    log_probs = np.add.reduceat(letter_scores, offsets) / len(words.ngrams)
    scripts = np.empty(len(offsets), words.scripts.dtype)
    scripts[words.ids] = words.scripts
    is_candidate = model.writes[scripts]
    best = log_probs.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
    scores = np.where(
        is_candidate, np.maximum(log_probs - best, -_MAX_WORD_EVIDENCE), -_RULED_OUT
    )
    scores[~is_candidate.any(axis=1)] = 0
    return scores.take(words.ids, axis=0)


def _build_language_spans(
    words: _WordBatch, labels: np.ndarray, langs: pa.Array, n_texts: int
) -> pa.Array:
    span_keys = words.owners * len(langs) + labels
    first_idx = np.flatnonzero(np.diff(span_keys, prepend=-1))
    last_idx = np.flatnonzero(np.diff(span_keys, append=-1))
    spans = records(
        start=words.starts[first_idx],
        end=words.starts[last_idx] + words.lengths[last_idx],
        lang=langs.take(labels[first_idx]),
    )
    return lists(words.owners[first_idx], spans, n_texts)


def _identify_batch(
    texts: pa.Array, model: LanguageIdModel, switch_penalty: float
) -> pa.Array:
    words = _find_words(texts)
    n_texts = len(texts)
    langs = pa.array(model.languages)
    scores = _score_words(words, model)
    labels = decode_with_switch_penalty(
        scores, sum_by_group(words.owners, None, n_texts), switch_penalty
    )

    known_letters = words.lengths * model.writes.any(axis=1)[words.scripts]
    n_letters = sum_by_group(
        words.owners * len(langs) + labels, known_letters, n_texts * len(langs)
    )
    n_letters = n_letters.reshape(n_texts, len(langs))
    top_langs = n_letters.argmax(axis=1)
    coverage = n_letters.max(axis=1) / np.maximum(
        sum_by_group(words.owners, words.lengths, n_texts), 1
    )

    is_top_lang = labels == top_langs[words.owners]
    logits = np.column_stack(
        [np.bincount(words.owners, col * is_top_lang, n_texts) for col in scores.T]
    )
    likelihoods = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = likelihoods[np.arange(n_texts), top_langs] / likelihoods.sum(axis=1)

    has_letter = pc.match_substring_regex(texts, r"\pL")
    return records(
        lang_pred=pc.if_else(has_letter, langs.take(top_langs), UNDETERMINED),
        score=pc.if_else(has_letter, coverage * confidence, 0.0),
        spans=_build_language_spans(words, labels, langs, n_texts),
    )


def identify_languages(
    docs: DataFrame, model: LanguageIdModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add language prediction columns to each row, based only on its `text`.

    `spans` lists the single-language spans as zero-based, end-exclusive code point offsets. Each
    language switch costs `switch_penalty` nats. `lang_pred` is the language with the most letters;
    ties and texts in an unknown script resolve to the more frequent language. `score`, from 0 to 1,
    is that language's fraction of the letters multiplied by its probability over its own spans.

    Null texts and texts without letters get `und` and a score of 0, as do all texts if the model
    has no languages.
    """
    if not model.languages:
        script_mask = np.zeros((SCRIPT_COUNT, 1), bool)
        model = LanguageIdModel(
            (UNDETERMINED,), np.zeros((_BUCKETS, 1), np.float32), script_mask
        )
    # Each word has one score per language, so use smaller slices when there are many languages.
    slice_bytes = SLICE_BYTES // -(-len(model.languages) // 4)
    result = map_texts(
        "text",
        lambda texts: _identify_batch(texts, model, switch_penalty),
        _RESULT_SCHEMA,
        slice_bytes,
    )
    temp_col = unique_column_name(docs, "result")
    fields = {
        field: F.col(temp_col)[field] for field in ("lang_pred", "score", "spans")
    }
    return docs.withColumn(temp_col, result).withColumns(fields).drop(temp_col)
