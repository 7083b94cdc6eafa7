"""Tests for duplicate message burst detection. All usernames and messages are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from chatgauge.analytics.wording import detect_duplicate_message_bursts
from chatgauge.operators.status import Windows
from tests.build import MIDNIGHT, timestamp_at, message, messages, collect_sorted_rows
from tests.test_plans import get_formatted_plan


@pytest.mark.parametrize(
    "windows", [Windows(), Windows(25, 10), Windows(20, 20)], ids=str
)
def test_bursts_match_brute_force_window_counts(spark, windows):
    rng = random.Random(0)
    records = [
        (
            rng.randint(-700, 700),
            rng.choice("ab"),
            f"u{rng.randrange(9)}",
            rng.choice(["", "gg"]),
        )
        for _ in range(1_500)
    ]
    senders = defaultdict(list)
    window_totals = Counter()
    for sent_s, channel, user, text in records:
        for start_s in range(sent_s - windows.size_s + 1, sent_s + 1):
            if (MIDNIGHT.timestamp() + start_s) % windows.slide_s == 0:
                senders[channel, timestamp_at(start_s + windows.size_s), text].append(
                    user
                )
                window_totals[channel, timestamp_at(start_s + windows.size_s)] += 1
    expected = sorted(
        (*key, len(set(users)), len(users), len(users) / window_totals[key[:2]])
        for key, users in senders.items()
        if len(set(users)) >= 5
    )
    messages_df = messages(
        spark, [message(seq, *record) for seq, record in enumerate(records)]
    )
    assert (
        expected
        and collect_sorted_rows(
            detect_duplicate_message_bursts(messages_df, windows=windows)
        )
        == expected
    )


def test_messages_are_shuffled_once_before_window_expansion(spark):
    plan_nodes = get_formatted_plan(
        detect_duplicate_message_bursts(messages(spark, [message(1, 0), message(2, 1)]))
    ).split("\n\n")
    shuffles = [
        node for node in plan_nodes if ") Exchange" in node and "user_name" in node
    ]
    assert len(shuffles) == 1 and "window" not in shuffles[0]
