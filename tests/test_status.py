"""Tests for sliding window aggregations and the leaderboards derived from them."""

import random
from collections import defaultdict

import pytest

from chatgauge.operators import boards
from chatgauge.operators.boards import Boards
from chatgauge.operators.status import (
    Windows,
    get_latest_counts,
    get_latest_status,
    window_counts,
    window_status,
    with_history_key,
)
from chatgauge.streaming.windows import channel_status
from tests.build import (
    MIDNIGHT,
    timestamp_at,
    message,
    messages,
    collect_sorted_rows,
    write,
    writes,
)

# Synthetic chat messages.
MESSAGES_AROUND_MIDNIGHT = [
    message(1, -19, "alpha", text="hello there chat", viewers=1000, game="chess"),
    message(2, -15, "beta", text="gg ", viewers=500),
    message(3, -10, "alpha", text=" wow", viewers=2000, game="chess"),
    message(
        4, -10, "alpha", text="one two three four five", viewers=1500, game="poker"
    ),
    message(5, -5, "Error", text="", viewers=0, game="Error"),
]


def test_windows_across_midnight(spark):
    status_df = with_history_key(
        window_status(messages(spark, MESSAGES_AROUND_MIDNIGHT))
    )
    assert collect_sorted_rows(
        status_df.where("channel = 'alpha'").drop("channel", "window_end")
    ) == [
        ("20240229", 86_390_000, 1, 1000, "chess", 3),
        ("20240301", 0, 3, 1500, "poker", 10),
        ("20240301", 10_000, 3, 1500, "poker", 10),
        ("20240301", 20_000, 2, 1500, "poker", 7),
    ]


def test_leaderboards_keep_inactive_channels_break_ties_by_name_and_skip_leaders(spark):
    scores_df = boards.latest_scores_from_status(
        window_status(messages(spark, MESSAGES_AROUND_MIDNIGHT))
    )
    assert collect_sorted_rows(boards.rank(scores_df).drop("window_end")) == [
        ("activity", 1, "alpha", 2.0),
        ("activity", 2, "beta", 1.0),
        ("activity", 3, "Error", 1.0),
        ("engagement", 1, "beta", 4.0),
        ("engagement", 2, "alpha", 2.0),
        ("spam", 1, "beta", 1.0),
        ("spam", 2, "Error", 1.0),
        ("viewers", 1, "alpha", 1500.0),
        ("viewers", 2, "beta", 500.0),
        ("viewers", 3, "Error", 0.0),
    ]


def test_leaderboard_size_and_skip_are_configurable(spark):
    writes_df = writes(spark, [write(n, f"c{n}", 0, tokens=n) for n in range(1, 13)])
    scores_df = boards.scores_from_writes(writes_df)
    default_board = collect_sorted_rows(
        boards.rank(scores_df, Boards.of("spam")), "place", "score"
    )
    assert default_board == [(place, 12.0 - place) for place in range(1, 11)]
    custom_board = collect_sorted_rows(
        boards.rank(scores_df, Boards.of("spam", size=2, skip=0)), "place", "channel"
    )
    assert custom_board == [(1, "c12"), (2, "c11")]


def test_most_active_excludes_windows_ending_after_as_of_time(spark):
    messages_df = messages(
        spark, [message(0, -500, "old"), message(1, -1), message(2, 0), message(3, 4)]
    )
    assert collect_sorted_rows(boards.most_active(messages_df, timestamp_at(5))) == [
        (1, "old", timestamp_at(-470), 1),
        (2, "a", timestamp_at(0), 1),
    ]


@pytest.mark.parametrize(
    ("size_s", "slide_s"), [(30, 10), (25, 10), (7, 7), (3_000, 20), (9, 1)]
)
def test_window_aggregations_match_brute_force_reference(spark, size_s, slide_s):
    rng = random.Random(size_s)
    seqs = [rng.choice([-(2**62), 0, 2**50]) + n for n in range(300)]
    events = [
        (rng.choice([0, 3_600, 24_000]) + rng.randint(-80, 80) / 2, seq) for seq in seqs
    ]
    states = {seq: (rng.randrange(1_000), rng.choice("xyz")) for seq in seqs}
    messages_df = messages(
        spark, [message(seq, s, "a", "u", "a b", *states[seq]) for s, seq in events]
    )

    events_by_window_end = defaultdict(list)
    for event_s, seq in events:
        start = event_s - (MIDNIGHT.timestamp() + event_s) % slide_s
        while start + size_s > event_s:
            events_by_window_end[start + size_s].append((event_s, seq))
            start -= slide_s
    expected = sorted(
        (
            "a",
            timestamp_at(end),
            len(window_events),
            *states[max(window_events)[1]],
            2 * len(window_events),
        )
        for end, window_events in events_by_window_end.items()
    )
    windows = Windows(size_s, slide_s)
    assert (
        collect_sorted_rows(window_status(messages_df.repartition(5), windows))
        == expected
    )
    assert collect_sorted_rows(channel_status(messages_df, windows)) == expected
    assert collect_sorted_rows(window_counts(messages_df, windows)) == [
        row[:3] for row in expected
    ]
    for as_of in (timestamp_at(13.5), timestamp_at(3_652), timestamp_at(90_000)):
        latest_row = [row for row in expected if row[1] <= as_of][-1]
        assert collect_sorted_rows(get_latest_status(messages_df, as_of, windows)) == [
            latest_row
        ]
    assert collect_sorted_rows(get_latest_counts(messages_df, None, windows)) == [
        expected[-1][:3]
    ]


@pytest.mark.parametrize(("size_s", "slide_s"), [(10, 30), (30, 0), (0, 0)])
def test_rejects_invalid_window_size_or_slide(size_s, slide_s):
    with pytest.raises(ValueError, match="slide"):
        Windows(size_s, slide_s)


@pytest.mark.parametrize("options", [{"metric": "loudness"}, {"size": 0}, {"skip": -1}])
def test_rejects_invalid_leaderboard_options(options):
    with pytest.raises(ValueError):
        Boards.of(**options)
