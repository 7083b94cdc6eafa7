"""Queries on chatters, message content and cross-channel audiences."""

from pyspark.sql import DataFrame, SparkSession

from chatgauge.analytics import audiences, bot_list, chatters, wording
from chatgauge.folders import create_scratch_dir
from chatgauge.models.bots import compute_engagement_without_bots
from chatgauge.sources.tables import read_table
from chatgauge.stores.reach import ReachTable


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_messages")


def message_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's distribution of tokens per message, the basis of its spam score.

    This distinguishes channels with a few very long messages from those where most are long.
    """
    return wording.compute_length_histogram(_read_messages(spark, data_dir))


def channel_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words or emotes in each channel.

    Words are not normalized, because emotes are case-sensitive. Each word's message count shows
    whether it is widely used or repeated within a few messages.
    """
    return wording.get_top_words(_read_messages(spark, data_dir))


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's heavy-hitter words and emotes across all channels.

    A heavy hitter accounts for at least 0.5% of the day's words. Counts are exact.
    """
    return wording.find_heavy_hitter_words(_read_messages(spark, data_dir))


def repeated_text_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return identical messages posted by five or more users in the same channel and window.

    This catches short copy-pasted spam, which a score based on message length misses.
    """
    return wording.detect_duplicate_message_bursts(_read_messages(spark, data_dir))


def top_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's ten most active chatters and their share of its messages.

    A high share means that the channel's activity is concentrated in a few users.
    """
    return chatters.get_top_chatters(_read_messages(spark, data_dir))


def flooding_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who inflate a channel's activity by flooding it.

    Flooding is sending more than 20 messages to one channel within any 30-second window.
    """
    return chatters.detect_flooders(_read_messages(spark, data_dir))


def moderated_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement per channel and day, with and without moderator-listed bots.

    Unlike `human_engagement`, this uses no model, so a channel can be told exactly which accounts
    were excluded.
    """
    bot_predictions = bot_list.to_bot_predictions(
        read_table(spark, data_dir, "bot_list")
    )
    return compute_engagement_without_bots(
        _read_messages(spark, data_dir), bot_predictions
    )


def bot_list_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each name on the moderators' bot list as active, mistyped or unseen.

    A mistyped entry has no effect, so the result suggests the likely intended account.
    """
    return bot_list.audit_bot_list(
        read_table(spark, data_dir, "bot_list"), _read_messages(spark, data_dir)
    )


def chatter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and retained chatters per channel and day.

    Retention is the share of the previous day's chatters who posted in the channel again.
    """
    return chatters.retention(_read_messages(spark, data_dir))


def reach_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct chatters per channel, game, day and overall from stored daily sketches.

    Distinct counts are not additive, but sketches can be merged, so any grouping can be computed
    without rescanning the messages. The error is about 1%.
    """
    table = ReachTable(spark, create_scratch_dir(spark))
    table.summarize(_read_messages(spark, data_dir))
    return table.estimates()


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel pairs that share five or more chatters.

    An advertiser who books both channels of a pair with a high Jaccard index pays twice for the
    same audience.
    """
    return audiences.overlap(_read_messages(spark, data_dir))


def channel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels into communities: the connected components of the audience overlap graph.

    Two channels are linked if they share at least five chatters and have a Jaccard index of at
    least 0.1. Each community is labeled with its lexicographically smallest channel name.
    """
    return audiences.find_channel_communities(_read_messages(spark, data_dir))


def channel_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by PageRank over chatter transitions between channels.

    A transition occurs when a chatter's next message is in another channel, within ten minutes.
    The influence scores sum to 1.
    """
    return audiences.influence(_read_messages(spark, data_dir))


def audience_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three channels that each broadcast's chatters moved to when it ended.

    This shows creators where their audience goes next, and so who to collaborate with.
    """
    entries = read_table(spark, data_dir, "directory_entries")
    return audiences.compute_audience_migration(
        _read_messages(spark, data_dir), entries
    )


def reach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten channels for a campaign, maximizing incremental reach at each step.

    The largest channels have heavily overlapping audiences, so this reaches more chatters than
    booking the top ten.
    """
    return audiences.select_channels_for_max_reach(_read_messages(spark, data_dir))
