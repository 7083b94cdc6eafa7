"""Leaderboard queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chatgauge.analytics import games, leaders
from chatgauge.folders import create_scratch_dir
from chatgauge.functions.time import (
    MICROS_PER_SECOND,
    floor_div,
    timestamp_literal,
    micros_between,
)
from chatgauge.jobs.exports import export_boards
from chatgauge.operators import boards
from chatgauge.operators.boards import BOARD_SIZE, Boards
from chatgauge.operators.history import filter_as_of
from chatgauge.operators.requests import resolve_board_requests
from chatgauge.plans.defaults import AS_OF
from chatgauge.sources.tables import read_table


def _read_history_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_history")


def _board_from_messages(
    spark: SparkSession, data_dir: str, as_of: datetime, board: Boards
) -> DataFrame:
    scores = boards.scores_from_messages(
        read_table(spark, data_dir, "chat_messages"), as_of
    )
    return boards.rank(scores, board).drop("metric")


def most_active(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, size: int = BOARD_SIZE
) -> DataFrame:
    """Rank channels by message count at a given time, computed from chat messages.

    Each channel is ranked by its own latest closed window, regardless of age. Ties are broken by
    channel name, descending. This is the dashboard's default leaderboard.
    """
    return boards.most_active(read_table(spark, data_dir, "chat_messages"), as_of, size)


def most_viewed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, size: int = BOARD_SIZE
) -> DataFrame:
    """Rank channels by viewer count at a given time, computed from chat messages.

    A channel's viewer count comes from the last message in its latest closed window.
    """
    return _board_from_messages(spark, data_dir, as_of, Boards.of("viewers", size))


def most_engaged(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, size: int = BOARD_SIZE
) -> DataFrame:
    """Rank channels by chat activity per viewer, computed from chat messages.

    The top channel is skipped because it is usually `Error`, whose engagement is infinite.
    """
    return _board_from_messages(spark, data_dir, as_of, Boards.of("engagement", size))


def most_spammed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, size: int = BOARD_SIZE
) -> DataFrame:
    """Rank channels by average message length, computed from chat messages.

    Length is measured in tokens per message and rounded down. The top channel is skipped.
    """
    return _board_from_messages(spark, data_dir, as_of, Boards.of("spam", size))


def latest_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each channel's four scores at a given time, with their age in seconds.

    Scores come from a channel's latest window and never expire, so use the age to detect stale
    values.
    """
    age_s = floor_div(
        micros_between("window_end", timestamp_literal(as_of)), MICROS_PER_SECOND
    )
    scores = boards.scores_from_writes(
        filter_as_of(_read_history_writes(spark, data_dir), as_of)
    )
    return scores.withColumn("age_s", age_s)


def ranked_boards(
    spark: SparkSession,
    data_dir: str,
    metric: str | None = None,
    size: int = BOARD_SIZE,
    skip: int | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return all four ranked leaderboards at a given time, or only the one for `metric`.

    Ties are broken by channel name, descending. `skip` sets how many top channels to omit; by
    default, the engagement and spam leaderboards each omit one.
    """
    board_config = Boards.of(metric, size, skip)
    return boards.rank(latest_scores(spark, data_dir, as_of), board_config).drop(
        "window_end"
    )


def board_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return one JSON document per leaderboard, as of the end of the history.

    Each document lists names and values in rank order so that it can be served as a static file.
    Empty leaderboards also get a document.
    """
    scores = boards.scores_from_writes(_read_history_writes(spark, data_dir))
    return export_boards(scores, f"{create_scratch_dir(spark)}/boards")


def answer_board_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the response to each logged leaderboard request, accounting for resets.

    A request sees only the windows that closed between the last reset and the request time. Use
    this to audit what an advertiser was shown.
    """
    requests = read_table(spark, data_dir, "read_requests")
    resets = read_table(spark, data_dir, "board_resets")
    return resolve_board_requests(
        requests, _read_history_writes(spark, data_dir), resets
    )


def board_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of the four leaderboards at each minute boundary in the history.

    Boundaries at which no window ended have no snapshot. Resets are ignored.
    """
    return leaders.build_leaderboard_timeline(
        _read_history_writes(spark, data_dir)
    ).drop("window_end")


def board_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes each channel spent on each leaderboard per day.

    Advertisers prefer sustained rankings to brief spikes. `stale_minutes` counts the minutes in
    which a channel was ranked only because scores never expire.
    """
    return leaders.compute_leaderboard_tenure(_read_history_writes(spark, data_dir))


def leader_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each channel led the activity leaderboard.

    An interval ends when another channel takes the lead. The last interval is open-ended.
    """
    return leaders.find_leader_intervals(_read_history_writes(spark, data_dir))


def game_boards(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top ten active channels per game and metric.

    Intended for advertisers targeting a specific game. Channels inactive for over a minute are
    excluded, and the top channel is never skipped.
    """
    return games.build_game_leaderboards(_read_history_writes(spark, data_dir), as_of)
