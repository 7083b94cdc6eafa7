"""Replay a captured table as input to a streaming job."""

import math
from collections.abc import Iterator, Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatgauge import folders
from chatgauge.sources.tables import stream_folder

# Approximate batch size limit, since a streaming job holds the state for an entire batch at once.
MAX_ROWS_PER_CORE = 1_000_000


class ReplayBatch(NamedTuple):
    """A batch of captured rows and the stream it was just delivered to."""

    rows: DataFrame
    stream: DataFrame
    is_last: bool


def _compute_batch_boundaries(
    capture_df: DataFrame, sort_key: Column, deliveries: int, max_rows: int
) -> list[float]:
    """Return the inclusive upper bound of `sort_key` for every batch except the last."""
    fractions = [number / deliveries for number in range(1, deliveries + 1)]
    quantiles = F.percentile_approx(sort_key, fractions, 50 * deliveries)
    row_count, upper_bounds = capture_df.select(F.count("*"), quantiles).first()
    if row_count > deliveries * max_rows:
        return _compute_batch_boundaries(
            capture_df, sort_key, math.ceil(row_count / max_rows), max_rows
        )
    return upper_bounds[:-1] if row_count else []


def _assign_batch_number(
    sort_key: Column, boundaries: Sequence[float], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the `boundaries` below `sort_key`."""
    if not boundaries:
        return F.lit(offset)
    middle = len(boundaries) // 2
    left = _assign_batch_number(sort_key, boundaries[:middle], offset)
    right = _assign_batch_number(
        sort_key, boundaries[middle + 1 :], offset + middle + 1
    )
    return F.when(sort_key <= boundaries[middle], left).otherwise(right)


def replay(
    capture_df: DataFrame,
    order_by: str,
    deliveries: int = 2,
    max_rows_per_core: int = MAX_ROWS_PER_CORE,
) -> Iterator[ReplayBatch]:
    """Replay `capture_df` in batches of roughly equal size, in ascending `order_by` order.

    Each batch is delivered when the iterator advances, so a job that runs to completion on every
    batch stops and resumes between them. A batch consists of multiple files written in parallel.
    `deliveries` is the target batch count, which is increased if the batches would be too large.
    """
    spark = capture_df.sparkSession
    scratch_dir = folders.create_scratch_dir(spark)
    sort_key = F.col(order_by).cast("double")
    max_rows = max_rows_per_core * spark.sparkContext.defaultParallelism
    batch_col = _assign_batch_number(
        sort_key, _compute_batch_boundaries(capture_df, sort_key, deliveries, max_rows)
    )
    batched_df = folders.repartition_for_write(
        capture_df.withColumn("delivery", batch_col), "delivery"
    )
    folders.partitioned_writer(batched_df, "delivery").parquet(f"{scratch_dir}/held")

    stream_df = stream_folder(spark, f"{scratch_dir}/delivered", capture_df.schema)
    # An empty capture still yields one batch so that the job creates its outputs.
    batch_numbers = sorted(
        map(
            int, folders.list_partition_values(spark, f"{scratch_dir}/held", "delivery")
        )
    ) or [0]
    for batch_number in batch_numbers:
        staging_path = folders.ensure(
            spark, f"{scratch_dir}/held/delivery={batch_number}"
        )
        delivered_path = f"{scratch_dir}/delivered/{batch_number}"
        folders.move(spark, staging_path, delivered_path)
        batch_df = spark.read.schema(capture_df.schema).parquet(delivered_path)
        yield ReplayBatch(batch_df, stream_df, batch_number == batch_numbers[-1])


def zip_replays(*replays: Iterator[ReplayBatch]) -> Iterator[list[ReplayBatch]]:
    """Advance multiple replays in lockstep. An exhausted replay repeats its last batch."""
    latest_batches = [None] * len(replays)
    for next_batches in zip_longest(*replays):
        latest_batches = [new or old for new, old in zip(next_batches, latest_batches)]
        yield latest_batches
