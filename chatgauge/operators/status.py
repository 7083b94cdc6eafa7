"""Channel status per sliding window: message and token counts, and the latest viewers and game."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from chatgauge.functions.metrics import WINDOW_S
from chatgauge.functions.text import token_count
from chatgauge.functions.time import (
    EPOCH,
    MICROS_PER_SECOND,
    date_key,
    floor_div,
    timestamp_literal,
    slot,
    time_ms,
    utc,
)
from chatgauge.operators.keyed import with_recency

SLIDE_S = 10
MEASURES = ("message_count", "viewers", "game", "token_count")
PANES = (
    "channel STRING, pane BIGINT, message_count BIGINT, token_count BIGINT, last_micros BIGINT, "
    "seq_high BIGINT, recency BIGINT, viewers INT, game STRING"
)

_PANE_ORDER = ("last_micros", "seq_high", "recency")
_MIN_WINDOWS_PER_BLOCK = 360


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned, end-exclusive windows of `size_s` seconds that slide by `slide_s` seconds."""

    size_s: int = WINDOW_S
    slide_s: int = SLIDE_S

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.size_s:
            raise ValueError(
                f"the slide ({self.slide_s} s) must be positive and at most the window size "
                f"({self.size_s} s)"
            )

    @property
    def pane_s(self) -> int:
        """Pane length in seconds: the longest tumbling interval that no window boundary splits."""
        return math.gcd(self.size_s, self.slide_s)

    def last_end(self, as_of: datetime | None = None) -> datetime:
        """Return the end time of the latest window closed by `as_of` (default: now)."""
        first_end = EPOCH + timedelta(seconds=self.size_s)
        slide = timedelta(seconds=self.slide_s)
        return first_end + (utc(as_of) - first_end) // slide * slide

    def over(self, time_col: Column | str) -> Column:
        """Return the sliding-window grouping column for a streaming aggregation."""
        return F.window(time_col, f"{self.size_s} seconds", f"{self.slide_s} seconds")

    def panes_over(self, time_col: Column | str) -> Column:
        """Return the pane (tumbling-window) grouping column for a streaming aggregation."""
        return F.window(time_col, f"{self.pane_s} seconds")


def with_history_key(status: DataFrame) -> DataFrame:
    """Add the history table's key columns, `date_key` and `time_ms`, derived from `window_end`."""
    return status.select(
        "channel",
        "window_end",
        date_key("window_end").alias("date_key"),
        time_ms("window_end").alias("time_ms"),
        *status.drop("channel", "window_end").columns,
    )


def window_status(messages: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Return one row per channel and non-empty window, with `window_end` and the `MEASURES`.

    Viewers and game come from the message with the greatest (`ts`, `seq`). Each message is
    aggregated once into its pane before any shuffle, regardless of how many windows contain it.
    """
    panes = pane_status(
        messages, slot("ts", windows.pane_s).alias("pane"), windows.pane_s
    )
    return status_from_panes(panes, windows)


def status_from_panes(
    panes: DataFrame, windows: Windows, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `window_status` from any number of rows per pane, also summing `sum_cols`."""
    status = _aggregate_sliding_windows(
        panes, windows, ["message_count", "token_count", *sum_cols], ["viewers", "game"]
    )
    return status.select("channel", "window_end", *MEASURES, *sum_cols)


def window_counts(messages: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Like `window_status`, but compute only `message_count`. Requires just `channel` and `ts`."""
    return _aggregate_sliding_windows(
        _pane_counts(messages, windows), windows, ["message_count"]
    )


def get_latest_status(
    messages: DataFrame, as_of: datetime | None = None, windows: Windows = Windows()
) -> DataFrame:
    """Return each channel's latest `window_status` row closed by `as_of` (default: now)."""
    last_end = timestamp_literal(windows.last_end(as_of))
    pane = slot("ts", windows.pane_s).alias("pane")
    panes = pane_status(messages.where(F.col("ts") < last_end), pane, windows.pane_s)
    return _group_by_latest_window(panes, last_end, windows).agg(
        *pane_merge_aggregates()
    )


def get_latest_counts(
    messages: DataFrame, as_of: datetime | None = None, windows: Windows = Windows()
) -> DataFrame:
    """Like `get_latest_status`, but compute only `message_count`."""
    last_end = timestamp_literal(windows.last_end(as_of))
    panes = _pane_counts(messages.where(F.col("ts") < last_end), windows)
    total = F.sum("message_count").alias("message_count")
    return _group_by_latest_window(panes, last_end, windows).agg(total)


def pane_status(messages: DataFrame, pane: Column, pane_s: int) -> DataFrame:
    """Aggregate batch or streaming messages into the `MEASURES` per channel and `pane`.

    To keep this a hash aggregate, each pane has one row per game, and occasionally more.
    Use `pane_merge_aggregates` to merge any number of these partial rows.
    """
    micros = F.unix_micros("ts")
    return (
        with_recency(
            messages,
            F.pmod(micros, F.lit(pane_s * MICROS_PER_SECOND)),
            pane_s * MICROS_PER_SECOND,
            "seq",
        )
        .groupBy("channel", pane, "game", "seq_high")
        .agg(
            F.count("*").alias("message_count"),
            F.sum(token_count("message")).alias("token_count"),
            F.max_by("viewers", "recency").alias("viewers"),
            F.max(micros).alias("last_micros"),
            F.max("recency").alias("recency"),
        )
    )


def compact_panes(messages: DataFrame, pane_s: int) -> DataFrame:
    """Return `pane_status` compacted to one row per channel and `pane` index for storage."""
    return (
        pane_status(messages, slot("ts", pane_s).alias("pane"), pane_s)
        .groupBy("channel", "pane")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.sum("token_count").alias("token_count"),
            F.max(F.struct(*_PANE_ORDER, "viewers", "game")).alias("last"),
        )
        .select("channel", "pane", "message_count", "token_count", "last.*")
    )


def pane_merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge a group of `pane_status` rows into the `MEASURES`."""
    latest = F.max(F.struct(*_PANE_ORDER, "viewers", "game"))
    return [
        F.sum("message_count").alias("message_count"),
        latest["viewers"].alias("viewers"),
        latest["game"].alias("game"),
        F.sum("token_count").alias("token_count"),
    ]


def _pane_counts(messages: DataFrame, windows: Windows) -> DataFrame:
    return messages.groupBy("channel", slot("ts", windows.pane_s).alias("pane")).agg(
        F.count("*").alias("message_count")
    )


def _group_by_latest_window(
    panes: DataFrame, last_end: Column, windows: Windows
) -> GroupedData:
    """Group the panes of each channel's latest window ending at or before `last_end`.

    Only a channel's last few panes can fall in that window, so only those are shuffled.
    """
    latest_first = Window.partitionBy("channel").orderBy(F.desc("pane"))
    running_frame = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_pane_s = F.first("pane").over(running_frame) * windows.pane_s
    start_s = F.least(
        floor_div(last_pane_s, windows.slide_s) * windows.slide_s,
        F.unix_seconds(last_end) - windows.size_s,
    )
    window_end = F.timestamp_seconds(F.col("start_s") + windows.size_s)
    return (
        panes.withColumns(
            {"age": F.dense_rank().over(latest_first), "start_s": start_s}
        )
        .where(F.col("age") <= windows.size_s // windows.pane_s)
        .where(F.col("pane") * windows.pane_s >= F.col("start_s"))
        .groupBy("channel", window_end.alias("window_end"))
    )


def _aggregate_sliding_windows(
    panes: DataFrame,
    windows: Windows,
    sum_cols: Sequence[str],
    latest_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate panes into windows, summing `sum_cols` and taking `latest_cols` from the last pane.

    A pane is added to running sums at the first window containing it and subtracted after the last.
    Values are constant between these deltas, so the cost does not depend on the window overlap.
    Sums restart in each block of windows, which spreads a high-volume channel across many tasks.
    """
    size_s, slide_s = windows.size_s, windows.slide_s
    windows_per_block = max(_MIN_WINDOWS_PER_BLOCK, 8 * math.ceil(size_s / slide_s))
    start_s = F.col("pane") * windows.pane_s
    first_window = F.col("first_window")
    last_window = F.col("last_window")
    first_block = floor_div(first_window, windows_per_block)
    last_block = floor_div(last_window, windows_per_block)

    def build_delta(block: Column, window: Column, sign: int) -> Column:
        return F.struct(
            block.alias("block"), window.alias("window"), F.lit(sign).alias("sign")
        )

    add_delta = build_delta(first_block, first_window, 1)
    remove_delta = build_delta(last_block, last_window + 1, -1)
    carryover_delta = build_delta(last_block, last_block * windows_per_block, 1)
    deltas = F.when(
        first_block == last_block, F.array(add_delta, remove_delta)
    ).otherwise(F.array(add_delta, carryover_delta, remove_delta))

    window, sign = F.col("window"), F.col("sign")
    tiebreakers = _PANE_ORDER if latest_cols else ()
    window_spec = Window.partitionBy("channel", "block").orderBy(window, *tiebreakers)
    running_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    measures = {
        name: F.sum(sign * F.col(name)).over(running_frame) for name in sum_cols
    }
    for name in latest_cols:
        measures[name] = F.last(F.when(sign > 0, F.col(name)), ignorenulls=True).over(
            running_frame
        )
    next_delta_window = F.coalesce(
        F.lead(window).over(window_spec), (F.col("block") + 1) * windows_per_block
    )
    return (
        panes.withColumns(
            {
                "first_window": floor_div(start_s - size_s, slide_s) + 1,
                "last_window": floor_div(start_s, slide_s),
            }
        )
        .select("channel", *tiebreakers, *measures, F.inline(deltas))
        .withColumns({**measures, "next_step": next_delta_window})
        .where((F.col("message_count") > 0) & (F.col("next_step") > window))
        .withColumn("window", F.explode(F.sequence(window, F.col("next_step") - 1)))
        .select(
            "channel",
            F.timestamp_seconds(window * slide_s + size_s).alias("window_end"),
            *measures,
        )
    )
