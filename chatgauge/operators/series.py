"""Chart time series. Unless noted, inputs are resolved history rows rather than raw writes."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chatgauge.functions.metrics import (
    METRICS,
    WINDOW_S,
    engagement,
    metric_value,
    spam,
)
from chatgauge.functions.time import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    date_key,
    plus_seconds,
    slot,
    floor_timestamp,
    utc_date_key,
    utc,
)
from chatgauge.operators.boards import Boards, rank, scores_from_writes
from chatgauge.operators.history import resolve_history, filter_as_of
from chatgauge.operators.ordered import BLOCK, with_bounded_window_columns
from chatgauge.operators.status import SLIDE_S

# Selectable chart ranges, in seconds before the latest point. The first is the default.
CHART_RANGES = {"10m": 10 * MINUTE_S, "1h": HOUR_S, "day": DAY_S}

# A weight of 2^-128 is negligible in double precision, even for the largest count.
_LOOKBACK_HALF_LIVES = 128
_HALF_LIVES_PER_BLOCK = 720


def build_metric_series(history: DataFrame) -> DataFrame:
    """Return each channel's time series with one column for each of the four metrics."""
    return history.select(
        "channel",
        "window_end",
        F.unix_millis("window_end").alias("epoch_ms"),
        "viewers",
        F.col("message_count").alias("activity"),
        engagement().alias("engagement"),
        spam().alias("spam"),
    )


def point_value(metric: Column, window_s: int = WINDOW_S) -> Column:
    """Return a history row's value for the metric named in the `metric` column."""
    return F.coalesce(
        *(F.when(metric == name, metric_value(name, window_s)) for name in METRICS)
    )


def expand_trailing_ranges(
    history: DataFrame, ranges: Mapping[str, int] = CHART_RANGES
) -> DataFrame:
    """Emit each row once per range containing it, measured back from its channel-day's last row."""
    latest_ms = F.max("time_ms").over(Window.partitionBy("channel", "date_key"))
    range_map = F.map_from_arrays(F.lit(list(ranges)), F.lit(list(ranges.values())))
    return (
        history.withColumn("age_ms", latest_ms - F.col("time_ms"))
        .select("*", F.explode(range_map).alias("range_name", "range_s"))
        .where(F.col("age_ms") <= F.col("range_s") * 1_000)
        .select("range_name", *history.columns)
    )


def get_chart_points_as_of(
    requests: DataFrame, history: DataFrame, range_s: int = CHART_RANGES["10m"]
) -> DataFrame:
    """Join each row of `requests` to the chart points of its `channel` as of its `ts`.

    A chart covers the `range_s` seconds up to the day's latest point as of `ts`, so it spans two
    blocks of that length. Adding the block to the join key avoids matching against the whole day.
    """
    day_keys = ["channel", "date_key"]
    latest_end = F.col("newest")
    tagged_requests = requests.withColumns(
        {"date_key": date_key("ts"), "is_asked": F.lit(True)}
    )
    window_ends = history.select(*day_keys, "window_end", "window_end").toDF(
        *day_keys, "ts", "newest"
    )
    return (
        tagged_requests.unionByName(window_ends, allowMissingColumns=True)
        .withColumn(
            "newest",
            F.max(latest_end).over(Window.partitionBy(*day_keys).orderBy("ts")),
        )
        .where("is_asked")
        .withColumn(
            "block",
            F.explode(
                F.array(slot(latest_end, range_s) - 1, slot(latest_end, range_s))
            ),
        )
        .join(
            history.withColumn("block", slot("window_end", range_s)),
            [*day_keys, "block"],
        )
        .where(
            F.col("window_end").between(plus_seconds(latest_end, -range_s), latest_end)
        )
        .drop("is_asked", "newest", "block")
    )


def get_board_channel_history(
    writes: DataFrame, as_of: datetime | None = None, boards: Boards = Boards()
) -> DataFrame:
    """Return each leaderboard channel's rank and same-day history up to `as_of` from raw writes."""
    as_of = utc(as_of)
    visible_writes = filter_as_of(writes, as_of)
    # Both broadcasts are bounded by the total number of leaderboard entries.
    rankings = rank(scores_from_writes(visible_writes), boards).select(
        "metric", "place", "channel"
    )
    day_writes = visible_writes.where(F.col("date_key") == utc_date_key(as_of))
    board_history = resolve_history(
        day_writes.join(F.broadcast(rankings), "channel", "left_semi")
    )
    return board_history.join(F.broadcast(rankings), "channel")


def get_default_chart(writes: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the most active channel's last ten minutes of activity that day from raw writes."""
    leader_history = get_board_channel_history(
        writes, as_of, Boards.of("activity", size=1)
    )
    recent = expand_trailing_ranges(leader_history, {"10m": CHART_RANGES["10m"]})
    return recent.select("channel", "window_end", "message_count")


def downsample(history: DataFrame, bucket_s: int = 5 * MINUTE_S) -> DataFrame:
    """Aggregate to one point per channel and time bucket for full-day charts."""
    return history.groupBy(
        "channel", floor_timestamp("window_end", bucket_s).alias("bucket_start")
    ).agg(
        F.count("*").alias("points"),
        F.min_by("viewers", "window_end").alias("first_viewers"),
        F.max_by("viewers", "window_end").alias("last_viewers"),
        F.min("viewers").alias("min_viewers"),
        F.max("viewers").alias("max_viewers"),
        F.avg("message_count").alias("mean_activity"),
        F.max("message_count").alias("peak_activity"),
        (F.sum("token_count") / F.sum("message_count")).alias("spam"),
    )


def fill_gaps(
    history: DataFrame, max_gap_s: int = 5 * MINUTE_S, slide_s: int = SLIDE_S
) -> DataFrame:
    """Fill gaps of up to `max_gap_s` with zero-message windows, forward-filling `viewers`."""
    with_next_end = with_bounded_window_columns(
        history.select("channel", "window_end", "message_count", "viewers"),
        ["channel"],
        "window_end",
        lambda window_spec: {"next_end": F.lead("window_end").over(window_spec)},
        ahead_s=max_gap_s,
    )
    window_end_s = F.unix_seconds("window_end")
    is_short_gap = F.col("next_end") <= plus_seconds("window_end", max_gap_s)
    fill_end_s = F.when(is_short_gap, F.unix_seconds("next_end") - 1).otherwise(
        window_end_s
    )
    is_filled = F.col("end_s") > window_end_s
    return with_next_end.withColumn(
        "end_s", F.explode(F.sequence(window_end_s, fill_end_s, F.lit(slide_s)))
    ).select(
        "channel",
        F.timestamp_seconds("end_s").alias("window_end"),
        F.when(is_filled, 0).otherwise(F.col("message_count")).alias("message_count"),
        "viewers",
        is_filled.alias("is_filled"),
    )


def smooth(history: DataFrame, half_life_s: int = MINUTE_S) -> DataFrame:
    """Add `smoothed`, the exponentially weighted mean message count with half-life `half_life_s`.

    Growing the weights from the start of a block gives the same mean as decaying them back from
    each row, and needs only two running sums. Blocks are short enough to avoid weight overflow,
    and the lookback covers every row that can still affect a double-precision result.
    """

    def weighted_mean(window_spec: WindowSpec) -> dict[str, Column]:
        running_frame = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        elapsed_s = F.unix_seconds("window_end") - F.col(BLOCK) * block_s
        weight = F.pow(2.0, elapsed_s / half_life_s)
        weighted_sum = F.sum(weight * F.col("message_count")).over(running_frame)
        return {"smoothed": weighted_sum / F.sum(weight).over(running_frame)}

    block_s = _HALF_LIVES_PER_BLOCK * half_life_s
    return with_bounded_window_columns(
        history.select("channel", "window_end", "message_count"),
        ["channel"],
        "window_end",
        weighted_mean,
        back_s=_LOOKBACK_HALF_LIVES * half_life_s,
        block_s=block_s,
    )
