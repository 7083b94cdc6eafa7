"""Score documents with a word-level probabilistic suffix tree.

The tree follows Ron, Singer and Tishby, "The Power of Amnesia" (1996). It is built one level at a
time from exact counts over the whole corpus. An n-gram is a candidate if it meets a fixed minimum
count, and a context is retained only if its next-token distribution diverges from that of its
suffix. Each token is scored using the longest retained suffix of its history.

Every level grows with the corpus, so each is stored as a DataFrame, with n-grams in the `run`
column and counts in `times`. An n-gram's weight is its adjustment to the score from lower-order
n-grams, so a document's score is a sum over its n-grams, looked up with a shuffle. Two bounded-size
structures are broadcast as optimizations, and neither affects results: a cache of the most frequent
n-grams' weights, and a Bloom filter that rejects most rare n-grams that appear in no level.

N-grams are filtered by hash, but always counted and looked up by string value. As strings they can
be several times the size of the corpus, so large shuffles are split into multiple passes.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatgauge.folders import IterationCheckpoint, materialize
from chatgauge.llm.batches import (
    as_unicode,
    slice_by_byte_size,
    hash_strings,
    lists,
    sum_by_group,
)
from chatgauge.llm.frames import SIEVE_BLOCKS
from chatgauge.session import configured

# End-of-text token, also prepended as the initial context. Words are never empty.
BOUNDARY = ""
# Size limit for the broadcast cache of the most frequent n-grams.
HEAD_BYTES = 32 * 2**20
# Number of training tokens per shard when counting n-grams.
TOKENS_PER_SHARD = 500_000
# Lower bound on the token count used to size a pass, so small corpora are not split needlessly.
MIN_TURN_TOKENS = 10_000_000

_ABSENT = -1
_ROOT_PSEUDO_COUNT = 0.5
# Tokens never contain whitespace, so these are safe delimiters between tokens and between n-grams.
_TOKEN_GAP, _RUN_GAP = " ", "\n"
# Keep slices small: n-gram strings take several times the memory of the input words.
_SLICE_BYTES = 2 * 2**20
# Cache overhead per n-gram, excluding its string: an offset, a hash, a count and a weight.
_HEAD_ENTRY_BYTES = 32
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Offsets of the 6-bit hash fields that each select one bit within a Bloom filter block.
_BIT_CHOICES = (46, 52, 58)
# Blocks fill uniformly, so a sample of this size is enough to estimate the filter's fill ratio.
_SAMPLED_BLOCKS = 4_096
# Hash partitioning balances tasks only if each receives several shards.
_SHARDS_PER_TASK = 8
_PARTIAL_SCORES = "n_tokens BIGINT, n_known BIGINT, root_weight DOUBLE, weight DOUBLE"
# Each pass looks up this many n-gram bytes per scored token, or about a third of the text size.
_LOOKUP_BYTES_PER_TOKEN = 2
_LOOKUP_BYTES_PER_TASK = 12 * 2**20


@dataclass(frozen=True)
class GrowthConfig:
    """Depth, pruning and smoothing parameters for the tree.

    An n-gram must occur at least `min_count` times, regardless of corpus size; contexts have up to
    `max_depth` tokens. A context is retained if its log-likelihood gain on the training tokens that
    follow it (its count times its divergence) exceeds `min_gain` nats per stored successor.
    `discount` is subtracted from each stored count and redistributed to the remaining tokens.
    """

    max_depth: int = 3
    min_count: int = 4
    min_gain: float = 4.0
    discount: float = 0.75

    def __post_init__(self) -> None:
        if not 0 < self.discount < self.min_count:
            raise ValueError("the discount must be positive, and below any count")


class FrequentNgrams(NamedTuple):
    """Cache of the most frequent n-grams that affect scores, sorted by hash."""

    hashes: np.ndarray
    runs: pa.Array
    times: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True, eq=False)
class SuffixTree:
    """A trained tree, with its `levels` (`run`, `times`, `weight`) ordered from the root down.

    `head` is the broadcast cache of frequent n-grams, and `sieve` is the broadcast Bloom filter.

    A weight is the log10 ratio of the probability of the n-gram's last token to its back-off
    estimate, plus the log10 of the n-gram's own back-off factor if it was retained as a context.
    """

    levels: tuple[DataFrame, ...]
    train_tokens: int
    log_root_total: float
    head: Broadcast
    sieve: Broadcast


class _Runs(NamedTuple):
    """N-gram occurrences with `depth` context tokens, identified by their last token's index."""

    depth: int
    ends: np.ndarray
    hashes: np.ndarray

    def where(self, mask: np.ndarray) -> "_Runs":
        indices = np.flatnonzero(mask)
        return _Runs(self.depth, self.ends[indices], self.hashes[indices])


class _TokenBatch(NamedTuple):
    """Flattened tokens of a batch of texts, with a boundary token before and after each text."""

    spelled: pa.Array
    hashes: np.ndarray
    owners: np.ndarray
    is_scored: np.ndarray


def _materialization_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Tune Spark for a series of large materialized steps. The settings do not affect results."""
    partition_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    settings = {
        # Unused shuffle files would otherwise stay on disk until garbage collection.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        # N-grams are slow to sort, so use shuffled hash joins when AQE finds small partitions.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": partition_size,
        "spark.sql.parquet.compression.codec": "zstd",
    }
    return configured(spark, settings)


def _split_tokens(texts: pa.Array) -> pa.ListArray:
    """Split each text into tokens. Padding both ends with whitespace yields the boundary tokens."""
    boundary = pa.scalar(BOUNDARY, texts.type)
    separator = pa.scalar(_TOKEN_GAP, texts.type)
    padded = pc.binary_join_element_wise(
        boundary, pc.ascii_lower(texts), boundary, separator
    )
    return pc.ascii_split_whitespace(padded)


def _tokenize(texts: pa.Array) -> _TokenBatch:
    token_lists = _split_tokens(texts)
    tokens = token_lists.flatten()
    doc_idx = pc.list_parent_indices(token_lists).to_numpy()
    return _TokenBatch(
        tokens, hash_strings(tokens), doc_idx, np.diff(doc_idx, prepend=_ABSENT) == 0
    )


def _hash_ngrams(runs: pa.Array) -> np.ndarray:
    """Compute each n-gram's polynomial hash, matching the incremental one in `_extend_ngrams`."""
    tokens = pc.split_pattern(runs, _TOKEN_GAP)
    offsets = tokens.offsets.to_numpy()
    powers = np.repeat(offsets[1:], np.diff(offsets)) - 1 - np.arange(offsets[-1])
    terms = hash_strings(tokens.flatten()) * _HASH_BASE ** powers.astype(np.uint64)
    return np.add.reduceat(terms, offsets[:-1])


def _bloom_filter_bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's block index and bitmask in a Bloom filter of `size` blocks."""
    bits = reduce(
        np.bitwise_or,
        (np.uint64(1) << (hashes >> shift & 63) for shift in _BIT_CHOICES),
    )
    return (hashes % size).view(np.int64), bits.view(np.int64)


def _apply_bloom_filter(runs: _Runs, sieve: np.ndarray) -> _Runs:
    blocks, bits = _bloom_filter_bits(runs.hashes, len(sieve))
    return runs.where(sieve[blocks] & bits == bits)


def _build_bloom_filter(level: DataFrame, size: int) -> np.ndarray:
    """Build a Bloom filter of `size` blocks containing every n-gram in the level."""

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, bits = _bloom_filter_bits(_hash_ngrams(batch["run"]), size)
            yield pa.record_batch({"block": blocks, "bits": bits})

    block_masks = (
        level.select("run")
        .mapInArrow(compute_bitmasks, "block BIGINT, bits BIGINT")
        .groupBy("block")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
    return bloom_filter


def _build_unigrams(tokens: _TokenBatch) -> _Runs:
    return _Runs(0, np.arange(len(tokens.hashes)), tokens.hashes)


def _extend_ngrams(tokens: _TokenBatch, runs: _Runs) -> _Runs:
    """Generate candidate (n+1)-grams from the candidate n-grams in `runs`.

    An (n+1)-gram can be frequent only if both its n-gram prefix and its n-gram suffix are frequent.
    """
    contexts = np.flatnonzero(
        (np.diff(runs.ends) == 1) & tokens.is_scored[runs.ends[1:]]
    )
    ends = runs.ends[contexts] + 1
    return _Runs(
        runs.depth + 1, ends, runs.hashes[contexts] * _HASH_BASE + tokens.hashes[ends]
    )


def _ngrams_to_strings(tokens: _TokenBatch, runs: _Runs) -> pa.Array:
    is_start = np.zeros(max(len(tokens.spelled) - runs.depth, 0), bool)
    is_start[runs.ends - runs.depth] = True
    mask = pa.array(is_start)
    separator = pa.scalar(_TOKEN_GAP, tokens.spelled.type)
    parts = [
        tokens.spelled[i : i + len(mask)].filter(mask) for i in range(runs.depth + 1)
    ]
    return pc.binary_join_element_wise(*parts, separator) if runs.depth else parts[0]


def _pack_ngrams(group_ids: np.ndarray, ngrams: pa.Array, size: int) -> pa.Array:
    """Join n-grams into one string for each of `size` groups. Input must be sorted by group."""
    return pc.binary_join(
        lists(group_ids, ngrams, size), pa.scalar(_RUN_GAP, ngrams.type)
    )


def _unpack_ngrams(packed: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    return pc.list_flatten(pc.split_pattern(packed, _RUN_GAP))


def _count_ngrams(
    tokens: _TokenBatch, runs: _Runs
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the hashes, strings and counts of the n-grams, sorted by hash.

    On a hash collision, an n-gram may appear several times, each with a partial count.
    """
    order = np.argsort(runs.hashes)
    strings = _ngrams_to_strings(tokens, runs).take(order)
    is_new = np.ones(len(order), bool)
    is_new[1:] = pc.not_equal(strings[1:], strings[:-1]).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(is_new)
    return (
        runs.hashes[order[starts]],
        strings.filter(is_new),
        np.diff(starts, append=len(order)),
    )


def _map_slices(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.RecordBatch],
    result_schema: str,
    *kept: str,
) -> DataFrame:
    """Apply `func` to each slice of the `text` column and return the resulting rows.

    If `func` returns one row per text, `kept` can name input columns to pass through.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices in slice_by_byte_size(batch["text"], _SLICE_BYTES):
                result = func(batch["text"].take(indices))
                for name in kept:
                    result = result.append_column(name, batch[name].take(indices))
                yield result
        # An idle worker would otherwise retain memory that downstream joins need.
        pa.default_memory_pool().release_unused()

    schema = StructType(
        [*StructType.fromDDL(result_schema), *(docs.schema[name] for name in kept)]
    )
    return docs.select(*kept, as_unicode("text").alias("text")).mapInArrow(
        map_batches, schema
    )


def _count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct token (`run`) with its count (`times`)."""

    def count_slice(texts: pa.Array) -> pa.RecordBatch:
        tokens, counts = pc.value_counts(_split_tokens(texts).flatten()).flatten()
        # Count one boundary per text, since the leading one is only used as context.
        counts = pc.if_else(pc.equal(tokens, BOUNDARY), len(texts), counts)
        return pa.record_batch({"run": tokens, "times": counts})

    partial_counts = _map_slices(docs, count_slice, "run STRING, times BIGINT")
    return partial_counts.groupBy("run").agg(F.sum("times").alias("times"))


def _estimate_counting_passes(
    parent_level: DataFrame, depth: int, sieve: np.ndarray, train_tokens: int
) -> int:
    """Estimate the passes needed to count a level, so each emits about one corpus worth of text."""
    frequent_ratio = (parent_level.agg(F.sum("times")).first()[0] or 0) / max(
        train_tokens, 1
    )
    fill_ratio = np.unpackbits(sieve[:_SAMPLED_BLOCKS].view(np.uint8)).mean()
    selectivity = frequent_ratio + (1 - frequent_ratio) * fill_ratio ** len(
        _BIT_CHOICES
    )
    emitted_tokens = selectivity**2 * (depth + 1) * train_tokens
    return max(math.ceil(emitted_tokens / max(train_tokens, MIN_TURN_TOKENS)), 1)


def _count_runs(
    docs: DataFrame, depth: int, sieve: Broadcast, shards: range, min_count: int
) -> DataFrame:
    """Return each frequent n-gram (`run`) with `depth` context tokens, and its count (`times`).

    N-grams are hash-partitioned into `shards.stop` shards, and only those in `shards` are counted.
    Most candidates occur once, so each slice emits one row per shard rather than one per n-gram.
    """
    is_counted = np.isin(np.arange(shards.stop), shards)

    def get_shard_ids(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * shards.stop >> 32).view(np.int64)

    def count_slice(texts: pa.Array) -> pa.RecordBatch:
        tokens = _tokenize(texts)
        ngrams = _build_unigrams(tokens)
        for _ in range(depth):
            ngrams = _extend_ngrams(tokens, _apply_bloom_filter(ngrams, sieve.value))
        hashes, strings, counts = _count_ngrams(
            tokens, ngrams.where(is_counted[get_shard_ids(ngrams.hashes)])
        )
        shard_ids = get_shard_ids(hashes)
        is_first = np.diff(shard_ids, prepend=_ABSENT) != 0
        group_ids = np.cumsum(is_first) - 1
        num_groups = np.count_nonzero(is_first)
        return pa.record_batch(
            {
                "shard": shard_ids[is_first],
                "runs": _pack_ngrams(group_ids, strings, num_groups),
                "times": lists(
                    group_ids, pa.array(counts.astype(np.int32)), num_groups
                ),
            }
        )

    def merge_counts(shard: pa.Table) -> pa.Table:
        strings = _unpack_ngrams(shard["runs"])
        ngrams = strings.combine_chunks().dictionary_encode()
        partials = shard["times"]
        counts = sum_by_group(
            ngrams.indices.to_numpy(), pc.list_flatten(partials).to_numpy(), 0
        )
        return pa.table({"run": ngrams.dictionary, "times": counts}).filter(
            counts >= min_count
        )

    partial_counts = _map_slices(
        docs, count_slice, "shard BIGINT, runs STRING, times ARRAY<INT>"
    )
    return partial_counts.groupBy("shard").applyInArrow(
        merge_counts, "run STRING, times BIGINT"
    )


def _with_suffix_log_probability(
    parent_level: DataFrame, counts: DataFrame, depth: int
) -> DataFrame:
    """Add the log probability of each n-gram's suffix as the `inherited` column."""
    suffixes = parent_level.select(
        F.col("run").alias("suffix"), F.col("log_share").alias("inherited")
    )
    suffix = F.substring_index("run", _TOKEN_GAP, -depth)
    return counts.withColumn("suffix", suffix).join(suffixes, "suffix").drop("suffix")


def _grow_level(
    parent_level: DataFrame, runs: DataFrame, depth: int, config: GrowthConfig
) -> tuple[DataFrame, DataFrame]:
    """Apply Katz back-off smoothing and prune contexts with too little gain over their suffix.

    `runs` is the output of `_with_suffix_log_probability`. Returns the parent level with its log
    back-off factors added to its weights, and the new level. A pruned context reuses the
    probabilities of its suffix and has no back-off penalty.
    """
    count = F.col("times")
    suffix_log_prob = F.col("inherited")
    backoff = F.col("backoff")
    context = F.substring_index("run", _TOKEN_GAP, depth)
    log_count = F.log10(count - config.discount)
    context_stats = runs.groupBy(context.alias("run")).agg(
        F.count("*").alias("successors"),
        F.sum(count).alias("listed"),
        F.sum(F.pow(10.0, suffix_log_prob)).alias("inherited_share"),
        F.sum(count * (log_count - suffix_log_prob)).alias("log_ratios"),
    )
    num_successors = F.col("successors")
    stored_count = F.col("listed")
    leftover_mass = (count - stored_count + config.discount * num_successors) / count
    log_backoff = F.log10(leftover_mass / (1 - F.col("inherited_share")))
    gain = (
        F.col("log_ratios")
        - stored_count * F.log10(count)
        + (count - stored_count) * log_backoff
    )
    is_retained = math.log(10) * gain > config.min_gain * num_successors
    parent_with_backoff = materialize(
        parent_level.join(context_stats, "run", "left").select(
            "run", "times", "weight", F.when(is_retained, log_backoff).alias("backoff")
        )
    )

    retained_contexts = parent_with_backoff.where(backoff.isNotNull()).select(
        F.col("run").alias("context"), F.log10(count).alias("log_total"), "backoff"
    )
    log_prob = log_count - F.col("log_total")
    level = (
        runs.withColumn("context", context)
        .join(retained_contexts, "context", "left")
        .select(
            "run",
            "times",
            F.coalesce(log_prob - suffix_log_prob - backoff, F.lit(0.0)).alias(
                "weight"
            ),
            F.coalesce(log_prob, suffix_log_prob).alias("log_share"),
        )
    )
    weight = F.col("weight") + F.coalesce(backoff, F.lit(0.0))
    return parent_with_backoff.select("run", "times", weight.alias("weight")), level


def _grow_levels(
    docs: DataFrame, root: DataFrame, train_tokens: int, config: GrowthConfig
) -> tuple[tuple[DataFrame, ...], np.ndarray]:
    """Build all levels from `root` down, and a Bloom filter containing their frequent n-grams."""
    num_shards = train_tokens // TOKENS_PER_SHARD + 1
    checkpoint = IterationCheckpoint()
    # Rare tokens cannot appear in a frequent n-gram, so exclude them from the joins.
    is_frequent = F.col("times") >= config.min_count
    level = root.where(is_frequent)
    completed_levels = []
    bloom_filter = _build_bloom_filter(level, SIEVE_BLOCKS)
    for depth in range(1, config.max_depth + 1):
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)
        parts = []
        num_passes = _estimate_counting_passes(level, depth, bloom_filter, train_tokens)
        for shards in (
            range(pass_idx, num_shards, num_passes) for pass_idx in range(num_passes)
        ):
            counts = _count_runs(
                docs, depth, broadcast_filter, shards, config.min_count
            )
            parts.append(
                materialize(_with_suffix_log_probability(level, counts, depth))
            )
        broadcast_filter.destroy()
        parent, child = _grow_level(
            level, reduce(DataFrame.unionByName, parts), depth, config
        )
        level = checkpoint.advance(child)
        completed_levels.append(parent)
        bloom_filter = bloom_filter | _build_bloom_filter(level, SIEVE_BLOCKS)
    frequent, *deeper_levels = *completed_levels, level.drop("log_share")
    return (
        frequent.unionByName(root.where(~is_frequent).drop("log_share")),
        *deeper_levels,
    ), bloom_filter


def _select_scoring_ngrams(level: DataFrame, depth: int) -> DataFrame:
    """Select n-grams that affect scores: all unigrams (via counts) and any with nonzero weight."""
    return level.where(F.col("weight") != 0) if depth else level


def _collect_frequent_ngrams(runs: DataFrame) -> FrequentNgrams:
    """Collect the n-grams above the lowest count cutoff at which they fit in `HEAD_BYTES`."""
    sizes = (
        runs.groupBy("times")
        .agg(F.sum(F.octet_length("run") + _HEAD_ENTRY_BYTES))
        .collect()
    )
    remaining_bytes, cutoff = HEAD_BYTES, 0
    for count, size in sorted(sizes, reverse=True):
        remaining_bytes -= size
        if remaining_bytes < 0:
            cutoff = count
            break
    rows = runs.where(F.col("times") > cutoff).toArrow()
    ngrams, counts, weights = (
        rows[name].combine_chunks() for name in ("run", "times", "weight")
    )
    hashes = _hash_ngrams(ngrams)
    order = np.argsort(hashes)
    return FrequentNgrams(
        hashes[order],
        ngrams.take(order),
        counts.to_numpy()[order],
        weights.to_numpy()[order],
    )


def train_suffix_tree(
    docs: DataFrame, config: GrowthConfig = GrowthConfig()
) -> SuffixTree:
    """Train on the `text` column, with one pass for the root and one or more per deeper level.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended.
    A null text contributes only that token, and duplicate rows are each counted.
    """
    with _materialization_settings(docs.sparkSession):
        vocabulary = materialize(_count_tokens(docs))
        size, total = vocabulary.agg(
            F.count("*"), F.coalesce(F.sum("times"), F.lit(0))
        ).first()
        log_root_total = math.log10(total + _ROOT_PSEUDO_COUNT * (size + 1))
        log_prob = F.log10(F.col("times") + _ROOT_PSEUDO_COUNT) - log_root_total
        root = vocabulary.withColumns({"weight": F.lit(0.0), "log_share": log_prob})
        levels, bloom_filter = _grow_levels(docs, root, total, config)
        cache = _collect_frequent_ngrams(
            reduce(
                DataFrame.unionByName,
                map(_select_scoring_ngrams, levels, range(len(levels))),
            )
        )
    broadcast = docs.sparkSession.sparkContext.broadcast
    return SuffixTree(
        levels, total, log_root_total, broadcast(cache), broadcast(bloom_filter)
    )


def _lookup_frequent_ngrams(
    hashes: np.ndarray, strings: pa.Array, cache: FrequentNgrams
) -> np.ndarray:
    """Return each n-gram's cache index or `_ABSENT`, searching by hash and verifying by string."""
    indices = np.full(len(hashes), _ABSENT)
    if not len(cache.hashes):
        return indices
    # Search in sorted order for better CPU cache locality.
    order = np.argsort(hashes)
    indices[order] = np.searchsorted(cache.hashes[:-1], hashes[order])
    is_match = pc.equal(strings, cache.runs.take(indices)).to_numpy(
        zero_copy_only=False
    )
    return np.where(is_match, indices, _ABSENT)


def _compute_partial_scores(
    texts: pa.Array, num_levels: int, cache: FrequentNgrams, sieve: np.ndarray
) -> pa.RecordBatch:
    """Return each text's partial scores from cached n-grams, plus its cache misses by depth."""
    tokens, num_docs = _tokenize(texts), len(texts)
    # The root also contains rare tokens, so unigram lookups bypass the Bloom filter.
    ngrams = _build_unigrams(tokens)
    weight = np.zeros(num_docs)
    rare = {}
    frequent = _apply_bloom_filter(ngrams, sieve)
    for depth in range(num_levels):
        if depth:
            ngrams = frequent = _apply_bloom_filter(
                _extend_ngrams(tokens, frequent), sieve
            )
        doc_idx = tokens.owners[ngrams.ends]
        is_scored = tokens.is_scored[ngrams.ends]
        strings = _ngrams_to_strings(tokens, ngrams)
        indices = _lookup_frequent_ngrams(ngrams.hashes, strings, cache)
        hits = np.flatnonzero(is_scored & (indices >= 0))
        is_miss = is_scored & (indices == _ABSENT)
        hit_docs, indices = doc_idx[hits], indices[hits]
        weight += np.bincount(hit_docs, cache.weights[indices], num_docs)
        if not depth:
            log_counts = np.log10(cache.times[indices] / _ROOT_PSEUDO_COUNT + 1)
            root_weight = np.bincount(hit_docs, log_counts, num_docs).astype(np.float64)
            n_tokens = sum_by_group(doc_idx, is_scored, num_docs)
            n_known = sum_by_group(hit_docs, None, num_docs)

        # Use null for texts with no cache misses, since an empty string is the boundary token.
        packed = _pack_ngrams(doc_idx[is_miss], strings.filter(is_miss), num_docs)
        rare[f"rare_{depth}"] = pc.if_else(
            sum_by_group(doc_idx[is_miss], None, num_docs) > 0, packed, None
        )

    return pa.record_batch(
        dict(
            n_tokens=n_tokens,
            n_known=n_known,
            root_weight=root_weight,
            weight=weight,
            **rare,
        )
    )


def _assign_shards(
    hashes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group hashes by shard. Return the sort order, the sorted group IDs and each group's shard."""
    shard_ids = (hashes % num_shards).astype(np.min_scalar_type(num_shards))
    order, (shards, sizes) = shard_ids.argsort(kind="stable"), np.unique(
        shard_ids, return_counts=True
    )
    return order, np.repeat(np.arange(len(shards)), sizes), shards.astype(np.int64)


def _shard_ngrams(rows: DataFrame, num_shards: int) -> DataFrame:
    """Repack the n-grams in `run` as one row per slice and `shard`; other columns become arrays."""
    dtypes = dict(rows.drop("run").dtypes)

    def pack_by_shard(batch: pa.RecordBatch) -> pa.RecordBatch:
        ngram_lists = pc.split_pattern(batch["run"], _RUN_GAP)
        ngrams = ngram_lists.flatten()
        order, group_ids, shards = _assign_shards(hash_strings(ngrams), num_shards)
        values = batch.select(list(dtypes)).take(
            pc.list_parent_indices(ngram_lists).take(order)
        )
        return pa.record_batch(
            {
                "shard": shards,
                "run": _pack_ngrams(group_ids, ngrams.take(order), len(shards)),
            }
            | {name: lists(group_ids, values[name], len(shards)) for name in dtypes}
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices in slice_by_byte_size(batch["run"], _SLICE_BYTES):
                yield pack_by_shard(batch.take(np.sort(indices)))

    array_fields = (f"{name} ARRAY<{dtype}>" for name, dtype in dtypes.items())
    return rows.mapInArrow(
        map_batches, ", ".join(["shard BIGINT", "run STRING", *array_fields])
    )


def _sum_by_row(values: pa.Table) -> pa.Table:
    names = values.drop_columns("row").column_names
    sums = values.group_by("row", use_threads=False).aggregate(
        [(name, "sum") for name in names]
    )
    return sums.rename_columns(["row", *names]).combine_chunks()


def _lookup_and_sum(queries: DataFrame, lookup: DataFrame, num_tasks: int) -> DataFrame:
    """Join the n-grams in `queries` to `lookup` and sum the matched values per `row`.

    One row per n-gram would cost more space and time than the n-gram itself, so both sides are
    packed by shard before the shuffle. Each task holds its lookup entries in memory (the build
    side) and streams any number of queries against them (the probe side).

    A document's n-grams are spread across tasks, so with more tasks its partial sums approach one
    per n-gram. They are therefore packed for the return shuffle too, and only totals become rows.
    """
    value_cols = lookup.drop("run").columns
    schema = StructType(
        [queries.schema["row"], *lookup.drop("run").schema]
    ).toNullable()

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        build_batches = []
        for batch in batches:
            build_batches.append(batch.filter(batch["row"].is_null()))
            build, probe = pa.Table.from_batches(build_batches), batch.filter(
                batch["row"].is_valid()
            )
            indices = pc.index_in(
                _unpack_ngrams(probe["run"]),
                _unpack_ngrams(build["run"]).combine_chunks(),
            )
            values = {
                name: pc.list_flatten(build[name]).take(indices) for name in value_cols
            }
            matched = pa.table({"row": probe["row"].flatten(), **values}).filter(
                indices.is_valid()
            )
            yield from map(pack_partial_sums, _sum_by_row(matched).to_batches())
        pa.default_memory_pool().release_unused()

    def pack_partial_sums(sums: pa.RecordBatch) -> pa.RecordBatch:
        # Row IDs in a pass are equal modulo the pass count, so hash them to avoid shard skew.
        hashes = sums["row"].to_numpy().view(np.uint64) * _HASH_BASE >> 32
        order, group_ids, shards = _assign_shards(hashes, num_tasks)
        packed = {
            name: lists(group_ids, sums[name].take(order), len(shards))
            for name in schema.names
        }
        return pa.record_batch({"shard": shards, **packed})

    def merge_partial_sums(shard: pa.Table) -> pa.Table:
        return _sum_by_row(
            pa.table({name: pc.list_flatten(shard[name]) for name in schema.names})
        )

    probe_side, build_side = (
        _shard_ngrams(side, num_tasks * _SHARDS_PER_TASK) for side in (queries, lookup)
    )
    array_fields = (
        f"{field.name} ARRAY<{field.dataType.simpleString()}>" for field in schema
    )
    return (
        probe_side.unionByName(build_side, allowMissingColumns=True)
        .repartition(num_tasks, "shard")
        .sortWithinPartitions(F.col("row").isNotNull())
        .mapInArrow(join_partition, ", ".join(["shard BIGINT", *array_fields]))
        .groupBy("shard")
        .applyInArrow(merge_partial_sums, schema)
    )


def _rare_scores(rows: DataFrame, level: DataFrame, depth: int) -> Iterator[DataFrame]:
    """Yield per-`row` score contributions of a level's uncached n-grams, one DataFrame per pass."""
    values = [F.col("weight")]
    packed = F.col(f"rare_{depth}")
    if not depth:
        log_count = F.log10(F.col("times") / _ROOT_PSEUDO_COUNT + 1)
        values += [
            F.lit(1).cast("bigint").alias("n_known"),
            log_count.alias("root_weight"),
        ]
    lookup = _select_scoring_ngrams(level, depth).select("run", *values)
    queries = rows.where(packed.isNotNull()).select("row", packed.alias("run"))
    num_bytes, num_tokens = rows.agg(
        F.sum(F.octet_length(packed)), F.sum("n_tokens")
    ).first()
    if num_bytes is None:
        return
    num_passes = (
        num_bytes // (_LOOKUP_BYTES_PER_TOKEN * max(num_tokens, MIN_TURN_TOKENS)) + 1
    )
    num_tasks = (
        max(
            num_bytes // num_passes // _LOOKUP_BYTES_PER_TASK,
            level.count() // TOKENS_PER_SHARD,
        )
        + 1
    )
    for pass_idx in range(num_passes):
        yield _lookup_and_sum(
            queries.where(F.col("row") % num_passes == pass_idx), lookup, num_tasks
        )


def score_documents(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

    `n_known` counts the tokens seen in training. `score` is the text's log10 probability under the
    tree. `base_score` uses only the root (unigram) level, which adds a pseudocount of 0.5 to every
    token and to a single out-of-vocabulary token. Null text is scored as empty text. A tree trained
    on no documents has only the out-of-vocabulary token, and scores everything 0.
    """
    num_levels = len(tree.levels)
    cache = tree.head
    bloom_filter = tree.sieve
    partial_scores = _map_slices(
        docs,
        lambda texts: _compute_partial_scores(
            texts, num_levels, cache.value, bloom_filter.value
        ),
        ", ".join(
            [_PARTIAL_SCORES, *(f"rare_{depth} STRING" for depth in range(num_levels))]
        ),
        "doc_id",
    )
    with _materialization_settings(docs.sparkSession):
        # Materialize to make the row IDs stable, so a task retry cannot mix up documents.
        rows = materialize(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        # Run passes sequentially so their shuffle files need not be on disk at the same time.
        pass_results = [
            materialize(pass_scores)
            for depth, level in enumerate(tree.levels)
            for pass_scores in _rare_scores(rows, level, depth)
        ]
    empty = rows.select("row", "n_known", "root_weight", "weight").limit(0)
    rare_totals = (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            pass_results,
            empty,
        )
        .groupBy("row")
        .agg(
            F.sum("n_known").alias("rare_known"),
            F.sum("root_weight").alias("rare_root"),
            F.sum("weight").alias("rare_weight"),
        )
    )
    # Root weights are log probability ratios relative to an out-of-vocabulary token.
    oov_score = F.col("n_tokens") * (
        math.log10(_ROOT_PSEUDO_COUNT) - tree.log_root_total
    )
    base_score = oov_score + F.col("root_weight") + F.col("rare_root")
    return (
        rows.join(rare_totals, "row", "left")
        .fillna(0, ["rare_known", "rare_root", "rare_weight"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("rare_known")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("weight") + F.col("rare_weight")).alias("score"),
        )
    )
