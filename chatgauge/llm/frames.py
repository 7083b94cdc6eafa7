"""DataFrame helpers for joining results back to documents and sampling training data."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatgauge.folders import materialize

# A table of this size as JSON produces a broadcast hash table of at most about 100 MB.
MAX_BROADCAST_BYTES = 16 * 2**20
# This many 64-bit Bloom filter blocks fit the same limit, with about 1% false positives at 10M hashes.
SIEVE_BLOCKS = 2**21

# Offsets of the 6-bit hash fields that each select one bit in a block.
_BIT_CHOICES = (40, 46, 52, 58)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of `<data_dir>/<table>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize `df` as a lookup table and broadcast it if its measured size allows.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    materialized = materialize(df)
    size_bytes = (
        materialized.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return (
        F.broadcast(materialized) if size_bytes <= MAX_BROADCAST_BYTES else materialized
    )


def sieve(df: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    """Keep rows whose 64-bit hash in column `name` is in `lookup`, plus some false positives.

    This is a blocked Bloom filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters",
    2007). It has at most `SIEVE_BLOCKS` rows regardless of the size of `lookup`, so it is always
    broadcast and `df` is never shuffled.
    """
    hash_col = F.col(name)
    one = F.lit(1).cast("bigint")
    block_index = F.pmod(hash_col, SIEVE_BLOCKS)
    bit_positions = (
        F.shiftright(hash_col, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_CHOICES
    )
    bits = reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    block_name = unique_column_name(df, "block")
    mask_name = unique_column_name(df, "mask")
    bloom_filter = lookup.groupBy(block_index.alias(block_name)).agg(
        F.bit_or(bits).alias(mask_name)
    )
    might_contain = (block_index == F.col(block_name)) & (
        F.col(mask_name).bitwiseAND(bits) == bits
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def annotate(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `results` to `df` and add the columns derived from each row's result.

    `columns` receives the result as a struct, or null if there is no match. `results` must have at
    most one row per value of its `key` column.
    """
    key_name = unique_column_name(df, "key")
    result_name = unique_column_name(df, "finding")
    lookup = results.select(
        F.col("key").alias(key_name),
        F.struct(*results.drop("key").columns).alias(result_name),
    )
    joined = df.withColumn(key_name, key).join(
        materialize_lookup(lookup), key_name, "left"
    )
    return joined.withColumns(columns(F.col(result_name))).drop(key_name, result_name)


def filter_by_key(
    df: DataFrame, key: Column, lookup: DataFrame, keep_listed: bool
) -> DataFrame:
    """Semi join `df` to the `key` column of `lookup`, or anti join if `keep_listed` is false."""
    key_name = unique_column_name(df, "key")
    keys = materialize_lookup(lookup.select(F.col("key").alias(key_name)))
    return df.join(
        keys, key == F.col(key_name), "left_semi" if keep_listed else "left_anti"
    )


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample at most `size` distinct rows by hash, so the result is independent of partitioning.

    A prefilter keeps about `2 * size` rows, so the final sort stays small regardless of table size.
    """
    row_hash = F.xxhash64(*df.columns)
    candidates = df.where(F.pmod(row_hash, max(df.count(), 1)) < 2 * size)
    return candidates.distinct().orderBy(row_hash).limit(size)
