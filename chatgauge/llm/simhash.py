"""Near-duplicate detection using 64-bit SimHash fingerprints.

Each fingerprint is split into blocks. Two fingerprints within Hamming distance d differ in at most
d blocks, so they match in an equi-join on some combination of the remaining blocks (Manku et al.,
"Detecting Near-Duplicates for Web Crawling", 2007). Only distinct fingerprints are joined, so exact
duplicates add no join cost, and no text is shuffled to find the components.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.llm.batches import map_texts
from chatgauge.llm.columns import document_key
from chatgauge.llm.frames import filter_by_key
from chatgauge.operators.graph import connected_components
from chatgauge.operators.keyed import as_lookup

_BITS = 64
_SHINGLE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity and search settings for near-duplicate detection.

    `blocks` and `max_bucket` affect performance but never the result. Five blocks give ten 38-bit
    join keys, enough to keep collisions rare in a corpus of tens of billions of documents. Buckets
    with more than `max_bucket` fingerprints are linked without pairwise comparison.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    blocks: int = 5
    max_bucket: int = 32

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.blocks <= _BITS or self.shingle_words < 1:
            raise ValueError(
                "a shingle needs a word, and the blocks must outnumber the distance"
            )


def _fingerprint(text: bytes, config: SimHashConfig) -> int:
    words = text.lower().split()
    shingle_size = min(config.shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(config.seed))
    bit_votes = np.zeros(_BITS, np.int64)
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, ">u8").view(np.uint8)).reshape(-1, _BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def fingerprint(text: Column | str, config: SimHashConfig = SimHashConfig()) -> Column:
    """Compute a BIGINT SimHash from the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts. Text shorter than a shingle is treated as one; null or blank text yields zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array([_fingerprint(text, config) for text in encoded], pa.int64())

    return map_texts(text, fingerprint_batch, "BIGINT")


def _build_bit_masks(bit_groups: Iterable[Iterable[int]]) -> Column:
    """Build an array with one BIGINT mask for each group of bit positions."""
    unsigned_masks = [sum(1 << int(bit) for bit in bits) for bits in bit_groups]
    return F.lit(np.array(unsigned_masks, np.uint64).view(np.int64))


def _find_shared_buckets(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Bucket fingerprints by (`mask`, `bits`), add a `members` count and drop singleton buckets."""
    blocks = np.array_split(np.arange(_BITS), config.blocks)
    bit_groups = map(
        np.concatenate, combinations(blocks, config.blocks - config.max_distance)
    )
    keyed = fingerprints.select(
        "fingerprint", F.explode(_build_bit_masks(bit_groups)).alias("mask")
    )
    keyed = keyed.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
    sizes = (
        keyed.groupBy("mask", "bits")
        .agg(F.count("*").alias("members"))
        .where("members > 1")
    )
    return materialize(keyed.join(as_lookup(sizes), ["mask", "bits"]))


def _pairs_within_buckets(buckets: DataFrame) -> DataFrame:
    left = buckets.select("mask", "bits", F.col("fingerprint").alias("one"))
    right = buckets.select("mask", "bits", F.col("fingerprint").alias("other"))
    return (
        left.join(right, ["mask", "bits"]).where("one < other").select("one", "other")
    )


def _pairs_by_midpoint(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return enough pairs to connect all near-duplicates, using a fixed row count per fingerprint.

    Two fingerprints are within Hamming distance d if and only if some midpoint is within
    floor(d / 2) of one and ceil(d / 2) of the other. Fingerprints that share a midpoint are all
    paired with a single representative.
    """

    def expand_neighbors(radius: int) -> DataFrame:
        flips = (
            bits
            for count in range(radius + 1)
            for bits in combinations(range(_BITS), count)
        )
        exploded = fingerprints.select(
            "fingerprint", F.explode(_build_bit_masks(flips)).alias("flip")
        )
        midpoint = F.col("fingerprint").bitwiseXOR(F.col("flip"))
        return exploded.select("fingerprint", midpoint.alias("midpoint"))

    representatives = (
        expand_neighbors(distance // 2)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("one"))
    )
    pairs = expand_neighbors(distance - distance // 2).join(
        as_lookup(representatives), "midpoint"
    )
    return pairs.select("one", F.col("fingerprint").alias("other"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (`one`, `other`) sufficient to connect distinct near-duplicate fingerprints."""
    buckets = _find_shared_buckets(fingerprints, config)
    is_oversized = F.col("members") > config.max_bucket
    oversized_bucket_members = (
        buckets.where(is_oversized).select("fingerprint").distinct()
    )
    candidate_pairs = _pairs_within_buckets(buckets.where(~is_oversized)).union(
        _pairs_by_midpoint(oversized_bucket_members, config.max_distance)
    )
    hamming_distance = F.bit_count(F.col("one").bitwiseXOR(F.col("other")))
    return candidate_pairs.where(
        hamming_distance.between(1, config.max_distance)
    ).distinct()


def _assign_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's `key` and `fingerprint` with its component's `first` key and row count."""
    doc_fingerprints = materialize(
        docs.select(
            document_key().alias("key"),
            fingerprint("text", config).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank"), F.count("*").alias("rows")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, config), "one", "other"
    )
    root_lookup = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    members = fingerprints.join(root_lookup, "fingerprint", "left")
    members = members.where(F.col("root").isNotNull() | (F.col("rows") > 1))
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    components = members.groupBy("root").agg(
        F.min("rank")["key"].alias("first"), F.sum("rows").alias("rows")
    )
    assignments = members.select("fingerprint", "root").join(
        as_lookup(components), "root"
    )
    return doc_fingerprints.join(assignments, "fingerprint", "left").select(
        "key",
        "fingerprint",
        F.coalesce("first", "key").alias("first"),
        F.coalesce("rows", F.lit(1)).alias("rows"),
    )


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_rows` for each input row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. Each connected
    component is identified by its minimum `doc_id`, which is null only if none of its rows has an
    ID. Rows are linked by text alone, never by a shared ID.
    """
    return _assign_components(docs, config).select(
        "key.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        F.col("rows").alias("component_rows"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate to exactly one unmodified row per component, keeping the minimum `doc_id`.

    Ties between rows with the same ID are broken by content, so the result is deterministic.
    """
    key = document_key()
    is_canonical = F.col("key") == F.col("first")
    key_counts = (
        _assign_components(docs, config)
        .where("rows > 1")
        .groupBy("key", "first")
        .count()
    )
    duplicate_keys = materialize(key_counts.where(~is_canonical | (F.col("count") > 1)))
    deduplicated_docs = (
        filter_by_key(docs, key, duplicate_keys.where(is_canonical), keep_listed=True)
        .select(key.alias("key"), F.struct("*").alias("row"))
        .groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    unique_docs = filter_by_key(docs, key, duplicate_keys, keep_listed=False)
    return unique_docs.union(deduplicated_docs.select("row.*"))
