"""Leaderboard changes over the full history. Resets are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge.folders import materialize
from chatgauge.functions.time import (
    DAY_S,
    MINUTE_S,
    day_key,
    floor_div,
    plus_seconds,
    slot,
    floor_timestamp,
)
from chatgauge.operators.boards import Boards, rank_over_time, build_score_spans
from chatgauge.operators.history import with_window_end
from chatgauge.operators.ordered import runs, with_adjacent_timestamps
from chatgauge.operators.status import SLIDE_S


def build_leaderboard_timeline(
    writes: DataFrame, step_s: int = MINUTE_S, boards: Boards = Boards()
) -> DataFrame:
    """Build leaderboard snapshots at each multiple of `step_s` where any channel's window ends."""
    snapshot_keys = (
        with_window_end(writes.select("date_key", "time_ms").distinct())
        .where(F.col("window_end") == floor_timestamp("window_end", step_s))
        .select(slot("window_end", step_s).alias("slot"), boards.each_metric())
    )
    as_of = F.timestamp_seconds(F.col("slot") * step_s)
    return rank_over_time(
        build_score_spans(writes, step_s), snapshot_keys, boards
    ).select(as_of.alias("as_of"), "metric", "place", "channel", "score", "window_end")


def compute_leaderboard_tenure(
    writes: DataFrame, stale_after_s: int = MINUTE_S, boards: Boards = Boards()
) -> DataFrame:
    """Compute each channel's minutes on the leaderboard and best rank, per day and metric.

    Leaderboards are sampled on minute boundaries, from the first window until the last is shown.
    Scores never expire, so a channel can stay ranked long after its chat has stopped. A minute is
    stale if the score's window ended more than `stale_after_s` seconds earlier.

    Ranks are computed only for minutes when a score changes, then carried forward to the next one.
    """
    shown_at = floor_timestamp(
        plus_seconds("window_end", MINUTE_S - 1), MINUTE_S
    ).alias("shown_at")
    window_ends = with_window_end(writes.select("date_key", "time_ms").distinct())
    intervals = materialize(
        with_adjacent_timestamps(
            window_ends.select(shown_at).distinct(), [], "shown_at"
        ).select(
            slot("shown_at", MINUTE_S).alias("slot"),
            F.coalesce(slot("next_ts", MINUTE_S), slot("shown_at", MINUTE_S) + 1).alias(
                "until"
            ),
        )
    )
    snapshot_keys = intervals.select("slot", boards.each_metric())
    ranked = rank_over_time(
        build_score_spans(writes, MINUTE_S), snapshot_keys, boards
    ).join(intervals, "slot")

    minutes_per_day = DAY_S // MINUTE_S
    day = F.col("day")
    days = F.sequence(
        floor_div(F.col("slot"), minutes_per_day),
        floor_div(F.col("until") - 1, minutes_per_day),
    )
    start = F.greatest("slot", day * minutes_per_day)
    end = F.least("until", (day + 1) * minutes_per_day)
    stale_start = F.greatest(
        start, slot(plus_seconds("window_end", stale_after_s), MINUTE_S) + 1
    )
    return (
        ranked.withColumn("day", F.explode(days))
        .groupBy(day_key(day.cast("int")).alias("date_key"), "metric", "channel")
        .agg(
            F.sum(end - start).alias("minutes"),
            F.sum(F.greatest(end - stale_start, F.lit(0))).alias("stale_minutes"),
            F.min("place").alias("best_place"),
        )
    )


def find_leader_intervals(writes: DataFrame) -> DataFrame:
    """Return the contiguous intervals during which one channel led the activity leaderboard."""
    leaders = build_leaderboard_timeline(writes, SLIDE_S, Boards.of("activity", size=1))
    measures = {"peak_score": (F.col("score").cast("long"), F.max)}
    return runs(leaders, [], "as_of", measures, label="channel").select(
        F.col("first_ts").alias("led_from"),
        F.col("next_ts").alias("led_to"),
        F.col("label").alias("channel"),
        "peak_score",
    )
