"""Data quality queries that audit the service itself."""

from pyspark.sql import DataFrame, SparkSession

from chatgauge.analytics import quality
from chatgauge.operators.directory import read_directory
from chatgauge.sources.tables import read_table


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count topic records per minute that are unparseable, invalid, missing an event time or late.

    A spike in any of these signals a producer or transport problem well before it is visible on
    the leaderboards.
    """
    return quality.compute_topic_health(read_table(spark, data_dir, "chat_topic"))


def fallback_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fallback records by original channel and invalid field.

    The `Error` row does not retain the original channel. Each record is attributed to the first
    field that fails validation, in the order channel, viewers, game, message.
    """
    return quality.summarize_fallback_causes(read_table(spark, data_dir, "chat_topic"))


def dropped_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's published chat lines and its dropped lines by reason.

    Many drops before a channel is first followed suggest a larger roster is needed; many after an
    eviction suggest running eviction sweeps less often.
    """
    directory = read_directory(read_table(spark, data_dir, "directory_pages"))
    return quality.summarize_line_outcomes(
        read_table(spark, data_dir, "chat_lines"), directory
    )


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored history against the message archive per channel-day.

    Run this before `history_backfill` to see which windows it would add or change, and by how many
    messages.
    """
    raw_history_df = read_table(spark, data_dir, "status_history")
    return quality.reconcile_message_counts(
        raw_history_df, read_table(spark, data_dir, "chat_messages")
    )


def silent_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls per channel-day where the channel was live but had no chat to produce a status.

    A listing is inactive if there were no messages in the 30 seconds before its poll. The channel's
    scores are then stale, regardless of its viewer count.
    """
    entries_df = read_table(spark, data_dir, "directory_entries")
    return quality.find_inactive_listings(
        entries_df, read_table(spark, data_dir, "chat_messages")
    )


def allowed_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of messages that streaming jobs would drop at each allowed delay.

    A longer delay drops fewer late messages, but adds that much latency to every window.
    """
    return quality.compute_late_message_rates(
        read_table(spark, data_dir, "chat_messages")
    )


def history_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with chat activity but no stored history, and count the missing rows.

    These are the periods to backfill.
    """
    raw_history_df = read_table(spark, data_dir, "status_history")
    return quality.detect_outages(
        raw_history_df, read_table(spark, data_dir, "chat_messages")
    )


def roster_size_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of chat lines that would be published at each roster size.

    Each followed channel costs a connection; this shows the marginal coverage of following more.
    """
    directory = read_directory(read_table(spark, data_dir, "directory_pages"))
    return quality.compute_roster_coverage(
        read_table(spark, data_dir, "chat_lines"), directory
    )


def history_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily history requests that returned data, and empty responses by reason.

    An empty chart alone does not distinguish a client error from missing history.
    """
    requests_df = read_table(spark, data_dir, "read_requests")
    return quality.summarize_request_outcomes(
        requests_df, read_table(spark, data_dir, "status_history")
    )
