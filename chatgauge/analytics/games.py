"""Per-game audience and engagement reports for advertisers."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatgauge.functions.metrics import engagement, scores
from chatgauge.functions.time import HOUR_S, MINUTE_S, day_key, epoch_day, utc
from chatgauge.operators.boards import BOARD_SIZE, Boards, get_latest_writes, rank
from chatgauge.operators.directory import POLL_INTERVAL_S, keep_last_listings
from chatgauge.operators.envelope import exclude_error_channel
from chatgauge.operators.history import since, filter_as_of, filter_with_viewers
from chatgauge.operators.keyed import with_total

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each game's approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def build_game_leaderboards(
    writes: DataFrame,
    as_of: datetime | None = None,
    max_age_s: int = MINUTE_S,
    size: int = BOARD_SIZE,
) -> DataFrame:
    """Build the four leaderboards per game from recently active channels, skipping no top ranks."""
    as_of = utc(as_of)
    recent = since(
        filter_as_of(exclude_error_channel(writes), as_of),
        as_of - timedelta(seconds=max_age_s),
    )
    scored = get_latest_writes(recent).select(
        "channel", "game", "window_end", *scores()
    )
    return rank(scored, Boards.of(size=size, skip=0), within=["game"]).drop(
        "window_end"
    )


def build_audience_time_series(entries: DataFrame) -> DataFrame:
    """Return the channel count, total viewers, viewer share and top channel per poll and game."""
    per_game = (
        keep_last_listings(entries)
        .fillna(0, ["viewers"])
        .groupBy("poll_ts", "game")
        .agg(
            F.count("*").alias("channels"),
            F.sum("viewers").alias("total_viewers"),
            F.max(F.struct("viewers", "channel"))["channel"].alias("top_channel"),
        )
    )
    share = F.try_divide("total_viewers", "total")
    return with_total(per_game, per_game, ["poll_ts"], F.sum("total_viewers")).select(
        "poll_ts",
        "game",
        "channels",
        "total_viewers",
        share.alias("share"),
        "top_channel",
    )


def build_game_engagement_report(entries: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute viewer hours, chat counts and messages per 1,000 viewer-minutes by day and game."""
    watch_time = (
        keep_last_listings(entries)
        .groupBy(epoch_day("poll_ts").alias("day"), "game")
        .agg((F.sum("viewers") * POLL_INTERVAL_S).alias("viewer_s"))
    )
    chat_stats = (
        exclude_error_channel(messages)
        .groupBy(epoch_day("ts").alias("day"), "game")
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("user_name").alias("chatters"),
        )
    )
    metric_cols = ("viewer_s", "message_count", "chatters")
    viewer_s = F.col("viewer_s")
    return (
        watch_time.unionByName(chat_stats, allowMissingColumns=True)
        .groupBy("day", "game")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols))
        .select(
            day_key("day").alias("date_key"),
            "game",
            (viewer_s / HOUR_S).alias("viewer_hours"),
            "message_count",
            "chatters",
            F.try_divide(F.col("message_count") * 1_000.0, viewer_s / MINUTE_S).alias(
                "engagement"
            ),
        )
    )


def compute_engagement_percentiles(history: DataFrame) -> DataFrame:
    """Compute approximate engagement percentiles per game by merging per-task summaries."""
    percentiles = F.percentile_approx(
        engagement(), list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_with_viewers(history)
        .groupBy("game")
        .agg(
            F.count("*").alias("points"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
