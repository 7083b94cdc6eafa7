"""Channel and broadcast performance reports. `history` must hold only the current row per key."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.functions.metrics import WINDOW_S
from chatgauge.functions.time import HOUR_S, MINUTE_S, plus_seconds, slot
from chatgauge.operators.boards import BOARD_SIZE
from chatgauge.operators.directory import POLL_INTERVAL_S, keep_last_listings
from chatgauge.operators.envelope import exclude_error_channel
from chatgauge.operators.keyed import top
from chatgauge.operators.ordered import (
    earliest_value,
    latest_value,
    with_bounded_window_columns,
    runs,
    range_between_seconds,
    sum_between,
)
from chatgauge.operators.roster import SWEEP_EVERY

# A channel that is absent for a full sweep period is guaranteed to have been evicted.
OFFLINE_GAP_S = SWEEP_EVERY * POLL_INTERVAL_S


def build_daily_summary(history: DataFrame) -> DataFrame:
    """Aggregate audience, activity, engagement, spam and the main game per channel and day."""
    engagement_scale = 1_000.0 * MINUTE_S / WINDOW_S
    total_messages = F.sum("message_count")
    peak = F.max(F.struct("viewers", (-F.col("time_ms")).alias("earliness")))
    return (
        exclude_error_channel(history)
        .groupBy("channel", "date_key")
        .agg(
            F.count("*").alias("points"),
            F.avg("viewers").alias("mean_viewers"),
            peak["viewers"].alias("peak_viewers"),
            (-peak["earliness"]).alias("peak_time_ms"),
            F.max("message_count").alias("peak_activity"),
            F.try_divide(total_messages * engagement_scale, F.sum("viewers")).alias(
                "engagement"
            ),
            (F.sum("token_count") / total_messages).alias("spam"),
            F.mode("game", deterministic=True).alias("main_game"),
        )
    )


def spikes(
    history: DataFrame,
    factor: int = 3,
    min_messages: int = 10,
    min_baseline_points: int = 6,
    baseline_s: int = 5 * MINUTE_S,
) -> DataFrame:
    """Return windows whose message count is at least `factor` times the rolling baseline.

    The baseline is the mean count of recent windows that do not overlap the current one.
    """

    def build_baseline_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "points": sum_between(F.lit(1), window_spec, -baseline_s, -WINDOW_S),
            "total": sum_between("message_count", window_spec, -baseline_s, -WINDOW_S),
        }

    windows = exclude_error_channel(history).select(
        "channel", "window_end", "game", "message_count"
    )
    count = F.col("message_count")
    baseline_points = F.col("points")
    baseline_total = F.col("total")
    return (
        with_bounded_window_columns(
            windows,
            ["channel"],
            "window_end",
            build_baseline_columns,
            back_s=baseline_s,
        )
        .where((baseline_points >= min_baseline_points) & (count >= min_messages))
        .where(count * baseline_points >= factor * baseline_total)
        .select(*windows.columns, (baseline_total / baseline_points).alias("baseline"))
    )


def find_trending_channels(
    entries: DataFrame,
    size: int = BOARD_SIZE,
    min_age_s: int = MINUTE_S,
    max_age_s: int = 3 * MINUTE_S,
) -> DataFrame:
    """Return the top channels by viewer gain at each poll.

    Gain is measured against the channel's latest entry between `min_age_s` and `max_age_s` old.
    """

    def build_gain_column(window_spec: WindowSpec) -> dict[str, Column]:
        previous_viewers = F.last("viewers").over(
            range_between_seconds(window_spec, -max_age_s, -min_age_s)
        )
        return {"gain": F.col("viewers").cast("long") - previous_viewers}

    viewer_counts = (
        keep_last_listings(entries).select("poll_ts", "channel", "viewers").dropna()
    )
    gains = with_bounded_window_columns(
        viewer_counts, ["channel"], "poll_ts", build_gain_column, back_s=max_age_s
    )
    return top(
        gains.where(F.col("gain") > 0), ["poll_ts"], ["gain", "channel"], size
    ).select("poll_ts", "place", "channel", "viewers", "gain")


def sessionize_broadcasts(
    entries: DataFrame, offline_gap_s: int = OFFLINE_GAP_S
) -> DataFrame:
    """Sessionize each channel's directory entries into broadcasts with viewer statistics."""
    viewers = F.col("viewers")
    measures = {
        "polls": (F.lit(1), F.sum),
        "peak_viewers": (viewers, F.max),
        "total_viewers": (viewers, F.sum),
        "polls_with_viewers": (viewers.isNotNull().cast("int"), F.sum),
    }
    sessions = runs(
        keep_last_listings(entries),
        ["channel"],
        "poll_ts",
        measures,
        max_gap_s=offline_gap_s,
    )
    return sessions.select(
        "channel",
        F.col("first_ts").alias("started_at"),
        plus_seconds("last_ts", POLL_INTERVAL_S).alias("ended_at"),
        "polls",
        "peak_viewers",
        F.try_divide("total_viewers", "polls_with_viewers").alias("mean_viewers"),
    )


def join_to_broadcasts(
    df: DataFrame, time_col: str, broadcasts: DataFrame
) -> DataFrame:
    """Range-join rows to their channel's broadcasts on `time_col`, adding the start and end times.

    Unmatched rows are dropped. Including the hour in the join key compares each row with only a few
    broadcasts instead of all of its channel's.
    """
    hours = F.sequence(slot("started_at", HOUR_S), slot("ended_at", HOUR_S))
    intervals = broadcasts.select(
        "channel", "started_at", "ended_at", F.explode(hours).alias("hour")
    )
    return (
        df.withColumn("hour", slot(time_col, HOUR_S))
        .join(intervals, ["channel", "hour"])
        .where(
            (F.col(time_col) >= F.col("started_at"))
            & (F.col(time_col) < F.col("ended_at"))
        )
        .select(*df.columns, "started_at", "ended_at")
    )


def build_broadcast_report(entries: DataFrame, messages: DataFrame) -> DataFrame:
    """Return viewer statistics, message count and distinct chatter count for each broadcast."""
    broadcasts = materialize(sessionize_broadcasts(entries))
    chat_stats = (
        join_to_broadcasts(messages, "ts", broadcasts)
        .groupBy("channel", "started_at")
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("user_name").alias("chatters"),
        )
    )
    report = broadcasts.join(chat_stats, ["channel", "started_at"], "left")
    return report.fillna(0, ["message_count", "chatters"])


def build_game_segments(
    history: DataFrame, offline_gap_s: int = OFFLINE_GAP_S
) -> DataFrame:
    """Split each channel's history into contiguous segments of a single game.

    `previous_game` is set only if the channel stayed online between the two segments.
    """
    measures = {
        "points": (F.lit(1), F.sum),
        "messages": (F.col("message_count"), F.sum),
        "first_viewers": (F.col("viewers"), earliest_value),
        "last_viewers": (F.col("viewers"), latest_value),
    }
    valid_history = exclude_error_channel(history)
    segments = runs(
        valid_history,
        ["channel"],
        "window_end",
        measures,
        label="game",
        max_gap_s=offline_gap_s,
    )
    stayed_online = F.col("first_ts") <= plus_seconds("previous_ts", offline_gap_s)
    return segments.select(
        "channel",
        F.col("first_ts").alias("first_end"),
        F.col("last_ts").alias("last_end"),
        F.col("label").alias("game"),
        F.when(stayed_online, F.col("previous_label")).alias("previous_game"),
        "points",
        "first_viewers",
        "last_viewers",
        (F.col("messages") / F.col("points")).alias("mean_activity"),
    )
