"""Deduplication, ranking and upserts by key. Each reduces a hot key before it is shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatgauge.folders import materialize

# As 8-byte hashes, this many keys make a broadcast of about 100 MB.
MAX_PREFILTER_KEYS = 2_000_000
# Also about 100 MB, assuming each row holds a name and a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000

_MAP_SIDE_LIMIT = 1_000
_SALT_BUCKETS = 256


def latest(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_cols` per key. These columns must not be null."""
    value_cols = [name for name in rows.columns if name not in keys]
    if len(order_cols) == 1:
        # One aggregate per column lets Spark prune unused ones and hash-aggregate numeric ones.
        agg_exprs = [F.max_by(name, order_cols[0]).alias(name) for name in value_cols]
        return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)
    sortable_row = F.struct(
        *order_cols, *(name for name in value_cols if name not in order_cols)
    )
    latest_rows = rows.groupBy(*keys).agg(F.max(sortable_row).alias("row"))
    return latest_rows.select(*keys, "row.*").select(*rows.columns)


def with_recency(
    rows: DataFrame, time_value: Column, max_time_value: int, seq_col: str
) -> DataFrame:
    """Add `recency`, a numeric sort key for (`time_value`, `seq_col`) within each `seq_high`.

    Spark uses sort aggregation for any aggregate that holds a struct or a string, which is several
    times slower than hash aggregation. To avoid this, `time_value` (0 to `max_time_value`) is
    packed into a BIGINT with the low bits of `seq_col`. The high bits, which rarely vary, are
    stored in `seq_high` for use in the grouping key.
    """
    seq_bits = 63 - max_time_value.bit_length()
    recency = F.shiftleft(time_value, seq_bits) + F.col(seq_col).bitwiseAND(
        (1 << seq_bits) - 1
    )
    return rows.withColumns(
        {"recency": recency, "seq_high": F.shiftright(seq_col, seq_bits)}
    )


def top(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `n` rows per key by descending `order_cols`, ranked from 1 in `rank_col`.

    Spark applies the limit map-side, so only a few rows per key are shuffled. That optimization
    does not apply to limits above 1,000, so each key is then salted and limited per bucket first.
    """
    descending = [F.desc(column) for column in order_cols]
    if not keys:
        rows = rows.orderBy(*descending).limit(n)
    elif n > _MAP_SIDE_LIMIT:
        salted_window = Window.partitionBy(
            *keys, F.xxhash64(*order_cols) % _SALT_BUCKETS
        ).orderBy(*descending)
        rows = rows.withColumn(rank_col, F.row_number().over(salted_window)).where(
            F.col(rank_col) <= n
        )
    rank_window = Window.partitionBy(*keys).orderBy(*descending)
    return rows.withColumn(rank_col, F.row_number().over(rank_window)).where(
        F.col(rank_col) <= n
    )


def prefilter(
    rows: DataFrame, keys_df: DataFrame, max_keys: int = MAX_PREFILTER_KEYS
) -> DataFrame:
    """Approximately semi-join `rows` to `keys_df` on all its columns, without shuffling `rows`.

    Matching rows are never dropped, but false positives may remain, and nothing is filtered if
    `keys_df` is too large to broadcast. Downstream results must not depend on this step.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    hashes = materialize(keys_df.select(key_hash.alias("_wanted")).distinct())
    if hashes.count() > max_keys:
        return rows
    return rows.join(F.broadcast(hashes), key_hash == F.col("_wanted"), "left_semi")


def as_lookup(rows: DataFrame) -> DataFrame:
    """Prepare an aggregate or window result for a join with potentially skewed data.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    but such a result is already partitioned by its key. Rebalancing restores the shuffle and
    exposes the actual size, so Spark can broadcast the result if it is small.
    """
    return rows.hint("rebalance")


def with_total(
    rows: DataFrame, source_df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Add `total`, the per-key `agg_expr` over `source_df`, without moving a whole key to one task."""
    return rows.join(
        as_lookup(source_df.groupBy(*keys).agg(agg_expr.alias("total"))), list(keys)
    )


def overlay(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], age: str | None = None
) -> DataFrame:
    """Upsert `updates` into `target`. Both must have one row per key.

    An update replaces the entire target row, unless the target row has a later value in the column
    named by `age`. The added `outcome` column is 'inserted', 'replaced' or 'kept'.
    """
    values = F.struct(*(name for name in target.columns if name not in keys))
    old, new = F.col("old"), F.col("new")
    joined = target.select(*keys, values.alias("old")).join(
        updates.select(*keys, values.alias("new")), list(keys), "full"
    )
    keep_old = new.isNull() | (old[age] > new[age]) if age else new.isNull()
    outcome = (
        F.when(keep_old, "kept").when(old.isNull(), "inserted").otherwise("replaced")
    )
    merged = joined.select(
        *keys,
        F.when(keep_old, old).otherwise(new).alias("row"),
        outcome.alias("outcome"),
    )
    return merged.select(*keys, "row.*", "outcome").select(*target.columns, "outcome")
