"""Point-in-time top-N queries over rows with validity intervals (spans).

Joining each query time to every row valid at that time would cost O(queries * channels). Instead,
each span is split into aligned blocks of 1, 16, 256, ... slots, each block keeps only its top N
rows, and a query merges the results from the one block per level that contains its slot. The result
is exact, and the cost is close to linear in rows plus queries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.operators.keyed import as_lookup, prefilter, top

# Sorting this many narrow rows (a name and a few numbers) takes about 100 MB.
ROWS_PER_TASK = 1_000_000

# Hash partitioning is balanced only if each task receives many distinct keys.
_MIN_GROUPS_PER_TASK = 16
_LEVEL_BITS = 4
_TOP_LEVEL = 9
# With slots of ten seconds or more, this lies beyond the last timestamp of the year 9999.
_END_OF_TIME = 1 << (_LEVEL_BITS * _TOP_LEVEL)


def _shift_right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def _range_array(start: Column, stop: Column) -> Column:
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())


def split_into_blocks(spans: DataFrame) -> DataFrame:
    """Split each [`first_slot`, `end_slot`) span into the fewest (`level`, `block`) rows.

    A null `end_slot` marks an open-ended span.
    """
    first_slot = F.col("first_slot")
    end_slot = F.col("end_slot")
    max_level = F.least(
        F.floor((F.length(F.bin(end_slot - first_slot)) - 1) / _LEVEL_BITS),
        F.lit(_TOP_LEVEL),
    )
    bits = F.col("level") * _LEVEL_BITS
    fanout = 1 << _LEVEL_BITS
    low, high = F.col("_low"), F.col("_high")
    # Blocks in [low, high) fit in the span; higher levels cover those between the two edges.
    left_edge = F.least(low + F.pmod(-low, F.lit(fanout)), high)
    right_edge = F.greatest(high - F.pmod(high, F.lit(fanout)), left_edge)
    return (
        spans.withColumn("end_slot", F.coalesce(end_slot, F.lit(_END_OF_TIME)))
        .withColumn("level", F.explode(F.sequence(F.lit(0), max_level.cast("int"))))
        .withColumns(
            {
                "_low": -_shift_right(-first_slot, bits),
                "_high": _shift_right(end_slot, bits),
            }
        )
        .withColumn(
            "block",
            F.explode(
                F.concat(_range_array(low, left_edge), _range_array(right_edge, high))
            ),
        )
        .drop("first_slot", "end_slot", "_low", "_high")
    )


def _containing_blocks(query_slots: DataFrame) -> DataFrame:
    levels = query_slots.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(_TOP_LEVEL)))
    )
    return levels.withColumn(
        "block", _shift_right(F.col("slot"), F.col("level") * _LEVEL_BITS)
    )


def prune_blocks(
    blocks: DataFrame, query_slots: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop blocks that contain no queried slot, as an optimization when `query_slots` is small."""
    return prefilter(
        blocks, _containing_blocks(query_slots).select("block", "level", *keys)
    )


def _sort_partition_count(spark: SparkSession, rows: int) -> int:
    return max(rows // ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism)


def repartition_blocks(
    blocks: DataFrame, entity_col: str, copies: int = 1
) -> DataFrame:
    """Repartition blocks so that each task can rank `copies` of each row in bounded memory.

    Spark sizes tasks by their input spans, but one span can explode into a hundred blocks, all of
    which the task must sort. A block's rows are colocated so that the top-N limit applies before
    the next shuffle. A block has at most one row per `entity_col` value; when that column has very
    high cardinality, the partition key is salted to split the block.
    """
    row_count, entity_count = blocks.agg(
        F.count("*"), F.approx_count_distinct(entity_col)
    ).first()
    num_partitions = _sort_partition_count(blocks.sparkSession, row_count * copies)
    salt_buckets = entity_count * copies * _MIN_GROUPS_PER_TASK // ROWS_PER_TASK + 1
    return blocks.repartition(
        num_partitions,
        "block",
        "level",
        F.pmod(F.xxhash64(entity_col), F.lit(salt_buckets)),
    )


def top_at_slots(
    blocks: DataFrame,
    query_slots: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size: int,
) -> DataFrame:
    """Return the top `size` rows for each distinct (`keys`, `slot`) in `query_slots`.

    `blocks` is the output of `split_into_blocks`. Spark underestimates the fan-out: each slot
    explodes into one row per level, and each of those joins to a full top-N list. Without the merge
    hint and repartition, it would broadcast the exploded slots and sort the output in the join's
    few tasks.
    """
    join_keys = ["block", "level", *keys]
    query_slots = materialize(query_slots)
    top_per_block = as_lookup(
        top(blocks, join_keys, order_by, size).drop("place")
    ).hint("merge")
    candidates = (
        _containing_blocks(query_slots)
        .join(top_per_block, join_keys)
        .drop("level", "block")
    )
    num_partitions = _sort_partition_count(
        blocks.sparkSession, query_slots.count() * (_TOP_LEVEL + 1) * size
    )
    return top(
        candidates.repartition(num_partitions, "slot", *keys),
        ["slot", *keys],
        order_by,
        size,
    )
