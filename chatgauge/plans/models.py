"""Queries that train a model on the captured tables and apply it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chatgauge.models import (
    bots,
    expected_chat,
    forecast,
    highlights,
    returning,
    segments,
)
from chatgauge.operators.history import resolve_history
from chatgauge.plans.defaults import AS_OF, PREDICTION_DAY
from chatgauge.sources.tables import read_table


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_history(read_table(spark, data_dir, "status_history"))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_messages")


def expected_chat_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected chat activity per channel-day to flag inflated viewer counts.

    Purchased viewers do not chat. A power law of activity against viewers is fitted over all
    channel-days, and those with under a third of their expected activity are flagged as suspicious.
    """
    return expected_chat.score_channel_days(_history(spark, data_dir))


def activity_forecast(
    spark: SparkSession, data_dir: str, learn_before: datetime = PREDICTION_DAY
) -> DataFrame:
    """Return each channel's predicted and actual message count 30 seconds ahead.

    The forecast lets advertisers act before a rise reaches the leaderboard. The model is trained
    only on windows before `learn_before`, and no prediction uses data later than its own window.
    """
    return forecast.backtest(_history(spark, data_dir), learn_before)


def most_active_outlook(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 10 channels by predicted chat activity 30 seconds after `as_of`.

    Uses the `activity_forecast` model, trained on all data available at `as_of`.
    """
    return forecast.forecast_top_channels(_history(spark, data_dir), as_of)


def channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into five segments by audience size, chat activity and message length.

    Segments are fitted with k-means and numbered by ascending audience size, so that a channel
    can be compared with its peers.
    """
    return segments.segment_channels(_history(spark, data_dir))


def chatter_return_model(
    spark: SparkSession, data_dir: str, day: datetime = PREDICTION_DAY
) -> DataFrame:
    """Predict the probability that each chatter active on `day` chats again the next day.

    The model is trained on earlier days. `returned` is the observed outcome and does not affect
    the predictions.
    """
    return returning.predict_returns(_read_messages(spark, data_dir), day)


def highlight_moments(
    spark: SparkSession, data_dir: str, per_broadcast: int = 5
) -> DataFrame:
    """Return the ranked highlights of each broadcast, with clip start and end times.

    A model predicts chat excitement from message rate, wording and audience. It counts distinct
    users rather than messages, so message flooding does not register as a highlight.
    """
    entries_df = read_table(spark, data_dir, "directory_entries")
    return highlights.find_highlights(
        _read_messages(spark, data_dir), entries_df, per_broadcast
    )


def automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each chat account for bot-like timing, wording and spread.

    Baselines are estimated from the accounts themselves, per activity level. `telltale` names
    the account's most anomalous feature.
    """
    return bots.score_accounts(_read_messages(spark, data_dir))


def human_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement per channel-day with and without messages from automated accounts.

    The difference is the engagement attributable to bots.
    """
    messages_df = _read_messages(spark, data_dir)
    return bots.compute_engagement_without_bots(
        messages_df, bots.score_accounts(messages_df)
    )
