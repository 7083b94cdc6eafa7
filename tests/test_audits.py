"""Tests for the leaderboard tenure and outage reports, with hand-computed expected results."""

from chatgauge.analytics import leaders, quality
from chatgauge.operators.boards import Boards
from tests.build import (
    timestamp_at,
    message,
    messages,
    collect_sorted_rows,
    write,
    writes,
)


def collect_tenure(spark, rows):
    tenure_df = leaders.compute_leaderboard_tenure(
        writes(spark, rows), boards=Boards.of("activity", size=1)
    )
    return collect_sorted_rows(
        tenure_df, "date_key", "channel", "minutes", "stale_minutes"
    )


def test_leaderboard_carries_forward_between_windows(spark):
    rows = [write(1, "a", 60), write(2, "a", 3_660)]
    assert collect_tenure(spark, rows) == [("20240301", "a", 61, 58)]


def test_tenure_is_split_at_midnight_and_ends_when_channel_is_outranked(spark):
    rows = [write(1, "a", -86_400 - 290), write(2, "b", 130, count=2)]
    assert collect_tenure(spark, rows) == [
        ("20240228", "a", 4, 3),
        ("20240229", "a", 1_440, 1_440),
        ("20240301", "a", 3, 3),
        ("20240301", "b", 1, 0),
    ]


def test_reports_ongoing_outage(spark):
    messages_df = messages(spark, [message(1, 5), message(2, 15, "b")])
    assert collect_sorted_rows(
        quality.detect_outages(writes(spark, [write(1, "a", 20)]), messages_df)
    ) == [
        (timestamp_at(10), timestamp_at(10), timestamp_at(20), 1, 1),
        (timestamp_at(30), timestamp_at(40), None, 3, 2),
    ]
    assert collect_sorted_rows(
        quality.detect_outages(writes(spark, []), messages_df)
    ) == [(timestamp_at(10), timestamp_at(40), None, 6, 2)]
