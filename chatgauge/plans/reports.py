"""Channel, broadcast and game reports for creators and advertisers."""

from pyspark.sql import DataFrame, SparkSession

from chatgauge.analytics import channels, games
from chatgauge.operators.history import resolve_history
from chatgauge.sources.tables import read_table


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_history(read_table(spark, data_dir, "status_history"))


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "directory_entries")


def channel_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each channel's daily audience, activity, engagement, spam score and main game.

    Engagement and spam are ratios of daily totals, so low-activity windows do not skew them. The
    main game is the one with the most windows.
    """
    return channels.build_daily_summary(_history(spark, data_dir))


def chat_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where a channel's message count spikes above its rolling baseline.

    A spike has at least 10 messages and at least three times the mean of the preceding five
    minutes. The baseline requires at least six windows.
    """
    return channels.spikes(_history(spark, data_dir))


def trending_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 channels by viewer gain at each directory poll.

    The gain is measured against the channel's latest entry from one to three minutes earlier.
    """
    return channels.find_trending_channels(_read_entries(spark, data_dir))


def broadcast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize directory entries into broadcasts and report their audience and chat metrics.

    A broadcast ends when its channel is unlisted for longer than the eviction sweep interval, so a
    missed poll does not split it.
    """
    messages_df = read_table(spark, data_dir, "chat_messages")
    return channels.build_broadcast_report(_read_entries(spark, data_dir), messages_df)


def game_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each channel's history by game to show how game changes affect audience and chat.

    A segment also ends when the channel goes offline; the next segment then has no previous game.
    """
    return channels.build_game_segments(_history(spark, data_dir))


def game_audience_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's viewer count, share of all viewers and top channel at every poll.

    Entries with a null game form their own group, so that each poll's shares sum to 1.
    """
    return games.build_audience_time_series(_read_entries(spark, data_dir))


def game_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours watched, chat volume and engagement per game and day.

    Watch time comes from the directory, where each entry represents one poll interval. Chat volume
    comes from the message archive. Engagement is messages per 1,000 viewer-minutes.
    """
    messages_df = read_table(spark, data_dir, "chat_messages")
    return games.build_game_engagement_report(
        _read_entries(spark, data_dir), messages_df
    )


def engagement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate engagement percentiles for each game.

    Chat rates vary between games, so a channel is best compared with others streaming the same
    game.
    """
    return games.compute_engagement_percentiles(_history(spark, data_dir))
