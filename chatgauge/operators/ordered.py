"""Order-dependent transformations that never move all rows of a key to one task.

A window partitioned by channel alone would send the busiest channel's full history to one executor.
These helpers partition by key and time block, then reconcile results across block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.functions.time import (
    HOUR_S,
    MICROS_PER_SECOND,
    epoch_day,
    floor_div,
    micros_between,
    slot,
)

Merge = Callable[[str], Column]

# Temporary column holding the block number while `with_bounded_window_columns` computes its columns.
BLOCK = "_block"


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    back_s: int = 0,
    ahead_s: int = 0,
    block_s: int = 6 * HOUR_S,
) -> DataFrame:
    """Add window columns with at least `back_s` of lookback and `ahead_s` of lookahead.

    `build_columns` receives a window over a key's rows, ordered by epoch microseconds. Rows near a
    block boundary are temporarily replicated to the adjacent block to compute the columns.
    """
    micros = F.col("_micros")
    blocks = F.sequence(
        floor_div(micros - ahead_s * MICROS_PER_SECOND, block_s * MICROS_PER_SECOND),
        floor_div(micros + back_s * MICROS_PER_SECOND, block_s * MICROS_PER_SECOND),
    )
    return (
        df.withColumn("_micros", F.unix_micros(time_col))
        .withColumn(BLOCK, F.explode(blocks))
        .withColumns(
            dict(build_columns(Window.partitionBy(*keys, BLOCK).orderBy(micros)))
        )
        .where(F.col(BLOCK) == slot(time_col, block_s))
        .drop("_micros", BLOCK)
    )


def range_between_seconds(window: WindowSpec, start_s: int, end_s: int) -> WindowSpec:
    """Frame a `with_bounded_window_columns` window by inclusive offsets from the current row."""
    return window.rangeBetween(start_s * MICROS_PER_SECOND, end_s * MICROS_PER_SECOND)


def sum_between(
    value: Column | str, window: WindowSpec, start_s: float, end_s: float
) -> Column:
    """Sum `value` over the `range_between_seconds` frame, returning 0 if the frame is empty.

    Spark recomputes a sliding frame for every row, which is quadratic on dense data. An expanding
    frame is computed incrementally, so this takes the difference of two cumulative sums.
    """

    def cumulative_sum(end_micros: int) -> Column:
        cumulative_window = window.rangeBetween(Window.unboundedPreceding, end_micros)
        return F.coalesce(F.sum(value).over(cumulative_window), F.lit(0))

    return cumulative_sum(round(end_s * MICROS_PER_SECOND)) - cumulative_sum(
        round(start_s * MICROS_PER_SECOND) - 1
    )


def with_adjacent_events(
    events: DataFrame, keys: Sequence[str], value_cols: Sequence[str], within_s: int
) -> DataFrame:
    """Add `previous` and `next` structs with the `ts` and `value_cols` of a key's adjacent events.

    Events are ordered by (`ts`, `seq`), and a neighbour more than `within_s` away yields null. Raw
    events can be skewed towards any time block, so they are split into equally sized range
    partitions instead. Only each partition's first and last events are broadcast to its neighbours.
    """
    order_cols = (*keys, "ts", "seq")
    partitioned = materialize(
        events.repartitionByRange(*order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    event = F.struct("ts", *value_cols)
    sortable_event = F.struct(
        F.struct(*keys).alias("key"), "ts", "seq", event.alias("event")
    )
    boundary_window = Window.orderBy("_range")
    boundaries = partitioned.groupBy("_range").agg(
        F.lag(F.max(sortable_event)).over(boundary_window).alias("previous"),
        F.lead(F.min(sortable_event)).over(boundary_window).alias("next"),
    )
    partition_window = Window.partitionBy(*keys, "_range").orderBy("ts", "seq")

    def get_adjacent(name: str, offset_fn: Callable[[Column], Column]) -> Column:
        boundary_event = F.when(
            F.col(name)["key"] == F.struct(*keys), F.col(name)["event"]
        )
        return F.coalesce(offset_fn(event).over(partition_window), boundary_event)

    def null_if_too_far(name: str) -> Column:
        return F.when(
            F.abs(micros_between("ts", f"{name}.ts")) <= within_s * MICROS_PER_SECOND,
            F.col(name),
        )

    return (
        partitioned.join(F.broadcast(boundaries), "_range")
        .withColumns(
            {
                "previous": get_adjacent("previous", F.lag),
                "next": get_adjacent("next", F.lead),
            }
        )
        .withColumns({name: null_if_too_far(name) for name in ("previous", "next")})
        .drop("_range")
    )


def _day_if_interior_row(time_col: str) -> Column:
    """Return the epoch day if both neighbours are known, or null for a day's first and last row."""
    return F.when(
        F.col("previous_ts").isNotNull() & F.col("next_ts").isNotNull(),
        epoch_day(time_col),
    )


def with_adjacent_timestamps(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add `previous_ts` and `next_ts` from a key's adjacent rows, regardless of the gap.

    Timestamps must be unique per key. Neighbours are resolved within each day first; only each
    day's first and last rows are shuffled again to resolve neighbours across days.
    """
    day_window = Window.partitionBy(*keys, epoch_day(time_col)).orderBy(time_col)
    cross_day_window = Window.partitionBy(*keys).orderBy(time_col)
    with_neighbours = df.withColumns(
        {
            "previous_ts": F.lag(time_col).over(day_window),
            "next_ts": F.lead(time_col).over(day_window),
        }
    )
    is_boundary = F.col("previous_ts").isNull() | F.col("next_ts").isNull()
    boundaries = with_neighbours.where(is_boundary).withColumns(
        {
            "previous_ts": F.coalesce(
                "previous_ts", F.lag(time_col).over(cross_day_window)
            ),
            "next_ts": F.coalesce("next_ts", F.lead(time_col).over(cross_day_window)),
        }
    )
    return with_neighbours.where(~is_boundary).union(boundaries)


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    values: Mapping[str, Column],
    block_s: int = HOUR_S,
) -> DataFrame:
    """Add each of `values`, forward-filled with the key's last non-null value regardless of age.

    `order_cols` must start with a timestamp. The cross-block window reads only one summary row
    per block.
    """
    with_blocks = df.withColumns({BLOCK: slot(order_cols[0], block_s), **values})
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*order_cols)
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def last_before_block(name: str) -> Column:
        last_non_null = F.max_by(
            name, F.when(F.col(name).isNotNull(), F.struct(*order_cols))
        )
        return (
            F.last(last_non_null, ignorenulls=True)
            .over(prior_blocks_window)
            .alias(f"_{name}")
        )

    def fill_column(name: str) -> Column:
        return F.coalesce(
            F.last(name, ignorenulls=True).over(cumulative_window), f"_{name}"
        )

    return (
        with_blocks.join(
            with_blocks.groupBy(*keys, BLOCK).agg(*map(last_before_block, values)),
            [*keys, BLOCK],
        )
        .withColumns({name: fill_column(name) for name in values})
        .drop(BLOCK, *(f"_{name}" for name in values))
    )


def earliest_value(name: str) -> Column:
    """Aggregate a `runs` measure to the value from the run's first row."""
    return F.min_by(name, "first_ts")


def latest_value(name: str) -> Column:
    """Aggregate a `runs` measure to the value from the run's last row."""
    return F.max_by(name, "first_ts")


def runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, tuple[Column, Merge]],
    *,
    label: str | None = None,
    max_gap_s: int | None = None,
) -> DataFrame:
    """Sessionize each key's rows into runs, splitting on a `label` change or a gap over `max_gap_s`.

    Timestamps must be unique per key. Each measure pairs a per-row value with an aggregate that can
    merge its own partial results, such as `F.sum`. The output has the keys, measures, `label`,
    `first_ts` and `last_ts`, plus `previous_label`, `previous_ts` and `next_ts` from adjacent rows.

    Runs are built within each day; only each day's first and last runs are then merged across days.
    """
    label_value = F.col(label) if label else F.lit(0)
    null_ts = F.lit(None).cast("timestamp")
    partial_runs = df.select(
        *keys,
        label_value.alias("label"),
        F.col(time_col).alias("first_ts"),
        F.col(time_col).alias("last_ts"),
        label_value.alias("previous_label"),
        null_ts.alias("previous_ts"),
        null_ts.alias("next_ts"),
        *(value.alias(name) for name, (value, _) in measures.items()),
    )
    agg_exprs = [merge(name).alias(name) for name, (_, merge) in measures.items()]
    for scope in (epoch_day("first_ts"), _day_if_interior_row("first_ts")):
        partial_runs = _merge_partial_runs(
            partial_runs.withColumn("_scope", scope), keys, agg_exprs, max_gap_s
        )
    return partial_runs


def _merge_partial_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    max_gap_s: int | None,
) -> DataFrame:
    window = Window.partitionBy(*keys, "_scope").orderBy("first_ts")
    is_first = F.col("previous_ts").isNull()
    with_neighbours = partial_runs.withColumns(
        {
            "previous_label": F.when(is_first, F.lag("label").over(window)).otherwise(
                F.col("previous_label")
            ),
            "previous_ts": F.coalesce("previous_ts", F.lag("last_ts").over(window)),
            "next_ts": F.coalesce("next_ts", F.lead("first_ts").over(window)),
        }
    )
    starts_run = is_first | ~F.col("label").eqNullSafe(F.col("previous_label"))
    if max_gap_s is not None:
        starts_run |= (
            micros_between("previous_ts", "first_ts") > max_gap_s * MICROS_PER_SECOND
        )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        with_neighbours.withColumn(
            "_run", F.count_if(starts_run).over(cumulative_window)
        )
        .groupBy(*keys, "_scope", "_run", "label")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            earliest_value("previous_label").alias("previous_label"),
            earliest_value("previous_ts").alias("previous_ts"),
            latest_value("next_ts").alias("next_ts"),
            *agg_exprs,
        )
        .drop("_scope", "_run")
    )
