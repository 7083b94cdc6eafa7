"""Best-fit decreasing packing of documents into training sequences of several allowed lengths.

Document chunks are assigned longest first to the open sequence, of any length, with the tightest
fit. If none has capacity, a sequence is opened at the length with the lowest cost per token.
Finally, each sequence is shrunk to the cheapest length that fits its contents (Crainic et al.,
"Efficient Lower Bounds and Heuristics for the Variable Cost and Size Bin Packing Problem", 2011).

Only token counts are shuffled. They are hash-partitioned into shards of a fixed target size and
packed in parallel. Each shard is a representative sample of the lengths, so sharding adds almost no
padding.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.llm.columns import document_key
from chatgauge.llm.tokenizer import BytePairTokenizer
from chatgauge.operators.keyed import as_lookup

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PIECES_PER_SHARD = 10_000

_COPIES_PER_ROW = 1_000
_SEQUENCE_BITS = 32
_PLACEMENT_COLUMNS = ("sequence_id", "sequence_length", "sequence_tokens", "offset")


def training_cost(
    length: int, overhead: int = 256, attention_break_even: int = 49_152
) -> float:
    """Estimate a sequence's cost in tokens: fixed overhead plus length plus quadratic attention."""
    return overhead + length + length**2 / attention_break_even


COSTS = MappingProxyType({length: training_cost(length) for length in SEQUENCE_LENGTHS})


def _cheapest_fitting_lengths(
    sizes: np.ndarray, costs: Mapping[int, float]
) -> np.ndarray:
    """Return the cheapest sequence length that fits each size, preferring the shorter on ties."""
    lengths = sorted(costs)
    cheapest_lengths = [min(lengths[i:], key=costs.get) for i in range(len(lengths))]
    return np.array(cheapest_lengths)[np.searchsorted(lengths, sizes)]


def pack_best_fit(
    sizes: np.ndarray, costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in input order and return each chunk's sequence index and offset."""
    capacities = _cheapest_fitting_lengths(
        sizes, {length: cost / length for length, cost in costs.items()}
    )
    sequence_ids = np.empty_like(sizes)
    offsets = np.empty_like(sizes)
    used_tokens, open_sequences = [], []
    for i, (size, capacity) in enumerate(zip(sizes.tolist(), capacities.tolist())):
        best_fit_idx = bisect_left(open_sequences, (size,))
        if best_fit_idx < len(open_sequences):
            remaining, sequence_id = open_sequences.pop(best_fit_idx)
        else:
            remaining = capacity
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids[i], offsets[i] = sequence_id, used_tokens[sequence_id]
        used_tokens[sequence_id] += size
        if remaining > size:
            insort(open_sequences, (remaining - size, sequence_id))
    return sequence_ids, offsets


def _pack_shard(shard: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "text_hash", "token_start")
    ]
    sorted_shard = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
    chunks = sorted_shard.take(
        np.repeat(np.arange(len(sorted_shard)), sorted_shard["copies"])
    )
    sizes = chunks["n_tokens"].to_numpy()
    sequence_ids, offsets = pack_best_fit(sizes, costs)
    used_tokens = np.bincount(sequence_ids, sizes).astype(np.int64)[sequence_ids]
    global_ids = chunks["shard"].to_numpy() << _SEQUENCE_BITS | sequence_ids
    chunks = chunks.drop_columns(["shard", "copies"])
    placements = [
        global_ids,
        _cheapest_fitting_lengths(used_tokens, costs),
        used_tokens,
        offsets,
    ]
    return pa.table(
        [*chunks.columns, *placements], [*chunks.column_names, *_PLACEMENT_COLUMNS]
    )


def pack(
    sizes_df: DataFrame,
    costs: Mapping[int, float] = COSTS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents (`doc_id`, `text_hash`, `n_tokens`) into sequences of the lengths in `costs`.

    A document is split only if it exceeds the maximum length. Returns one row per chunk: the
    `n_tokens` tokens starting at `token_start` are placed at `offset` in sequence `sequence_id`,
    which contains `sequence_tokens` tokens and is padded to `sequence_length`.

    All rows with at least one token are packed, including duplicates and rows with a null ID. Size
    ties are broken by ID, and the result is independent of the input partitioning.
    """
    costs = dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("there must be a sequence length, and all must be positive")
    max_length = max(costs)
    total = F.col("total")
    copies = F.col("copies")
    documents_df = materialize(
        sizes_df.groupBy(
            "doc_id", "text_hash", F.col("n_tokens").cast("bigint").alias("total")
        )
        .agg(F.count("*").alias("copies"))
        .where(total > 0)
    )
    n_chunks = (
        documents_df.select(F.sum(copies * F.ceil(total / max_length))).first()[0] or 1
    )
    n_shards = -(-n_chunks // pieces_per_shard)

    # Shuffle duplicate rows as counts, split into batches that are spread across shards.
    batch_starts = F.explode(F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_ROW)))
    token_starts = F.explode(F.sequence(F.lit(0), total - 1, F.lit(max_length)))
    shard = F.pmod(
        F.xxhash64("doc_id", "text_hash", "token_start", "first_copy"), n_shards
    )
    chunks_df = (
        documents_df.withColumn("first_copy", batch_starts)
        .withColumn("token_start", token_starts)
        .select(
            "doc_id",
            "text_hash",
            "token_start",
            F.least(total - F.col("token_start"), F.lit(max_length)).alias("n_tokens"),
            F.least(copies - F.col("first_copy"), F.lit(_COPIES_PER_ROW)).alias(
                "copies"
            ),
            shard.alias("shard"),
        )
    )
    placement_cols = {name: F.lit(None).cast("bigint") for name in _PLACEMENT_COLUMNS}
    schema = (
        chunks_df.drop("shard", "copies")
        .withColumns(placement_cols)
        .schema.toNullable()
    )
    return chunks_df.groupBy("shard").applyInArrow(
        lambda table: _pack_shard(table, costs), schema
    )


def pack_documents(
    docs: DataFrame, tokenizer: BytePairTokenizer, costs: Mapping[int, float] = COSTS
) -> DataFrame:
    """Tokenize and `pack` each `text`. A null or empty text counts as a single end token."""
    sizes_df = docs.select(
        document_key().alias("key"), tokenizer.count("text").alias("n_tokens")
    )
    return pack(sizes_df.select("key.*", "n_tokens"), costs)


def fill_sequences(
    docs: DataFrame, placements_df: DataFrame, tokenizer: BytePairTokenizer
) -> DataFrame:
    """Build the sequences that `pack_documents` planned for the same documents and tokenizer.

    Each row has a `sequence_id`, its `tokens` (padded with end tokens after `sequence_tokens`), and
    the `doc_ids` and `offsets` of its chunks, for building an attention mask. The query fails if a
    planned document is missing from `docs` or its text has changed.
    """
    texts_df = docs.select(document_key().alias("key"), "text").dropDuplicates(["key"])
    encoded_df = texts_df.select("key", tokenizer.encode("text").alias("tokens"))
    tokens = F.slice(
        "tokens", F.col("token_start").cast("int") + 1, F.col("n_tokens").cast("int")
    )
    missing_error = F.raise_error(
        F.format_string("document %s lacks its planned text", "doc_id")
    )
    chunk = F.struct(
        "offset", "doc_id", F.coalesce(tokens, missing_error).alias("tokens")
    )
    pad_length = (F.col("sequence_length") - F.col("sequence_tokens")).cast("int")
    padding = F.array_repeat(F.lit(tokenizer.end_token), pad_length)
    return (
        placements_df.withColumn("key", F.struct("doc_id", "text_hash"))
        .join(as_lookup(encoded_df), "key", "left")
        .groupBy("sequence_id", "sequence_length", "sequence_tokens")
        .agg(F.sort_array(F.collect_list(chunk)).alias("pieces"))
        .select(
            "sequence_id",
            "sequence_tokens",
            F.concat(F.flatten("pieces.tokens"), padding).alias("tokens"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
