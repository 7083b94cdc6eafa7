"""Stateful streaming aggregations over messages with a watermark on `ts`.

Each aggregation emits a row once, when the watermark closes its window, and then evicts the state.
All use map-side partial aggregation, so a high-volume channel shuffles only a few rows per task to
its state partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge.functions.sketches import distinct_sketch
from chatgauge.functions.time import MINUTE_S
from chatgauge.operators.status import (
    MEASURES,
    Windows,
    pane_merge_aggregates,
    pane_status,
)

STATUS_SCHEMA = (
    "channel STRING, window_end TIMESTAMP, message_count BIGINT, viewers INT, game STRING, "
    "token_count BIGINT"
)
CHATTERS_SCHEMA = (
    "channel STRING, window_end TIMESTAMP, message_count BIGINT, chatters BIGINT"
)
SILENCES_SCHEMA = "channel STRING, last_ts TIMESTAMP, viewers INT, game STRING"
SESSIONS_SCHEMA = "channel STRING, user_name STRING, first_ts TIMESTAMP, last_ts TIMESTAMP, message_count BIGINT"

CHATTER_WINDOWS = Windows(10 * MINUTE_S, MINUTE_S)
SILENCE_GAP_S = MINUTE_S
SESSION_GAP_S = 5 * MINUTE_S
# A message exactly one gap after the previous one still extends a session, but Spark closes the
# session as soon as the watermark reaches that time. Session watermarks add this extra delay.
SESSION_MARGIN_MS = 1


def channel_status(messages: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Compute each channel's status per sliding window by merging its closed panes."""
    return (
        pane_status(messages, windows.panes_over("ts"), windows.pane_s)
        .groupBy("channel", windows.over("window"))
        .agg(*pane_merge_aggregates())
        .select("channel", F.col("window.end").alias("window_end"), *MEASURES)
    )


def distinct_chatters(
    messages: DataFrame, windows: Windows = CHATTER_WINDOWS
) -> DataFrame:
    """Count messages and estimate distinct users per channel and window.

    Builds one HyperLogLog sketch per pane, then unions the closed panes' sketches for each window.
    """
    panes_df = messages.groupBy("channel", windows.panes_over("ts")).agg(
        F.count("*").alias("message_count"), distinct_sketch("user_name").alias("users")
    )
    return (
        panes_df.groupBy("channel", windows.over("window"))
        .agg(
            F.sum("message_count").alias("message_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("chatters"),
        )
        .select(
            "channel",
            F.col("window.end").alias("window_end"),
            "message_count",
            "chatters",
        )
    )


def silences(messages: DataFrame, silence_s: int = SILENCE_GAP_S) -> DataFrame:
    """Emit a channel's last message before each inactivity gap, once the watermark confirms it."""
    return (
        messages.groupBy("channel", F.session_window("ts", f"{silence_s} seconds"))
        .agg(F.max(F.struct("ts", "seq", "viewers", "game")).alias("last"))
        .select(
            "channel", F.col("last.ts").alias("last_ts"), "last.viewers", "last.game"
        )
    )


def sessions(messages: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Sessionize messages by channel and user, splitting on gaps longer than `gap_s`."""
    return (
        messages.groupBy(
            "channel", "user_name", F.session_window("ts", f"{gap_s} seconds")
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("message_count"),
        )
        .drop("session_window")
    )
