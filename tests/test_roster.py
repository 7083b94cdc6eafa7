"""Test roster operators against a reference implementation that applies polls sequentially."""

import random
from itertools import pairwise

import pytest

from chatgauge.operators import roster
from chatgauge.operators.directory import read_directory
from chatgauge.operators.enrich import enrich_as_of
from chatgauge.schemas import CHAT_LINES_SCHEMA, DIRECTORY_PAGES_SCHEMA, ROSTER_SCHEMA
from tests.build import timestamp_at, line, page, collect_sorted_rows, table


def parse_directory_pages(spark, pages):
    return read_directory(table(spark, DIRECTORY_PAGES_SCHEMA, pages))


@pytest.mark.parametrize("sweep_every", [1, 3, 19])
def test_roster_views_match_sequential_reference(spark, sweep_every):
    rng = random.Random(sweep_every)
    listings = [
        dict.fromkeys(rng.sample("abcdef", rng.randint(0, 2)), n) for n in range(45)
    ]
    last_seen, known_channels = {}, set()
    versions, additions, absences, churn = [], [], [], []
    for poll_number, listing in enumerate(listings, 1):
        poll_ts, is_sweep = (
            timestamp_at(20 * poll_number - 300),
            poll_number % sweep_every == 0,
        )
        added, missing = (
            listing.keys() - last_seen.keys(),
            last_seen.keys() - listing.keys(),
        )
        evicted = missing if is_sweep else set()
        additions += [
            (poll_ts, channel, channel in known_channels) for channel in added
        ]
        absences += [
            (poll_ts, channel, last_seen[channel], is_sweep) for channel in missing
        ]
        versions += [
            (c, last_seen.pop(c), poll_ts)
            for c in (last_seen.keys() & listing.keys()) | evicted
        ]
        last_seen |= dict.fromkeys(listing, poll_ts)
        known_channels |= added
        churn.append(
            (
                poll_ts,
                poll_number,
                len(listing),
                len(added),
                len(missing),
                len(evicted),
                len(last_seen),
            )
        )
    versions += [
        (channel, valid_from, None) for channel, valid_from in last_seen.items()
    ]

    pages = [page(n, 20 * n - 300, listing) for n, listing in enumerate(listings, 1)]
    invalid_poll = [page(100, 7, {"z": 1}), page(101, 7, {"": 1}, offset=100)]
    directory = parse_directory_pages(spark, pages + invalid_poll)
    actual = collect_sorted_rows(
        roster.build_roster_versions(directory, sweep_every),
        "channel",
        "valid_from",
        "valid_to",
    )
    assert actual == sorted(versions)
    actual = collect_sorted_rows(
        roster.find_additions(directory, sweep_every), "poll_ts", "channel", "rejoined"
    )
    assert actual == sorted(additions)
    assert collect_sorted_rows(roster.find_absences(directory, sweep_every)) == sorted(
        absences
    )
    assert collect_sorted_rows(roster.compute_churn(directory, sweep_every)) == churn

    live_df = table(
        spark, f"{ROSTER_SCHEMA}, joined_at TIMESTAMP, last_seen TIMESTAMP", []
    )
    for poll_range in pairwise([0, 19, 19, 40, 45]):
        live_df = roster.advance(live_df, directory.entries, *poll_range, sweep_every)
    joined_at = {channel: ts for ts, channel, _ in additions}
    expected = sorted(
        (channel, joined_at[channel], ts) for channel, ts in last_seen.items()
    )
    assert collect_sorted_rows(live_df, "channel", "joined_at", "last_seen") == expected


def test_duplicate_channel_uses_first_entry_for_addition_and_last_for_version(spark):
    directory = parse_directory_pages(
        spark, [page(2, 0, {"a": 10}), page(1, 0, {"a": 7}, offset=100)]
    )
    assert collect_sorted_rows(
        roster.find_additions(directory), "list_position", "viewers"
    ) == [(0, 10)]
    assert collect_sorted_rows(roster.build_roster_versions(directory), "viewers") == [
        (7,)
    ]


def test_enrich_as_of_uses_roster_version_valid_at_line_timestamp(spark):
    long_gap_s = 400 * 86_400
    polls = {0: {"a": 1}, 20: {}, 40: {}, 60: {"a": 2}, long_gap_s: {"a": 3}}
    directory = parse_directory_pages(
        spark, [page(s, s, listing) for s, listing in polls.items()]
    )
    event_times_s = [
        -0.000001,
        0,
        39.999999,
        40,
        59,
        60,
        long_gap_s - 1,
        2 * long_gap_s,
    ]
    lines = [line(seq, event_s) for seq, event_s in enumerate(event_times_s)]
    lines += [lines[1], line(20, 1, "#A"), line(21, 1, None)]
    enriched_df = enrich_as_of(
        table(spark, CHAT_LINES_SCHEMA, lines), directory, sweep_every=3
    )
    assert collect_sorted_rows(enriched_df, "seq", "viewers") == [
        (1, 1),
        (2, 1),
        (5, 2),
        (6, 2),
        (7, 3),
    ]


def test_rejects_sweep_period_below_one(spark):
    with pytest.raises(ValueError, match="sweep period"):
        roster.build_roster_versions(parse_directory_pages(spark, []), sweep_every=0)
