"""Enrich chat lines with their channel's viewer count, game and delay.

The as-of join is implemented as two equi-joins: the first finds the poll in effect at each line's
timestamp, and the second looks up the single roster row for that poll and channel. This reduces
skew by spreading a busy channel across polls, and avoids comparing a line with other versions of
its channel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatgauge.functions.text import channel_name
from chatgauge.functions.time import MINUTE_S
from chatgauge.operators.directory import ATTRIBUTES, Directory
from chatgauge.operators.roster import (
    SWEEP_EVERY,
    build_roster_snapshots,
    sightings_by_cycle,
)
from chatgauge.operators.timeline import with_count_as_of

LINE_COLUMNS = ("seq", "ts", "channel", "user_name", "message")
ENRICHED_LINES = (
    "seq BIGINT, ts TIMESTAMP, channel STRING, user_name STRING, message STRING, viewers INT, "
    "game STRING, delay INT"
)


def parse_channel_names(lines: DataFrame) -> DataFrame:
    """Replace each line's `target_name` with the parsed `channel`."""
    return lines.withColumn("channel", channel_name("target_name")).select(
        *LINE_COLUMNS
    )


def with_poll_number(
    lines: DataFrame, polls: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """Add the number of the latest valid poll at `as_of` (default: `ts`), or 0 if there is none."""
    as_of = F.col("ts") if as_of is None else as_of
    return with_count_as_of(lines, as_of, polls, "poll_ts", "poll_number", MINUTE_S)


def join_roster(
    numbered_lines: DataFrame, sightings: DataFrame, sweep_every: int
) -> DataFrame:
    """Join lines that have a `poll_number` to roster snapshots built from each cycle's sightings."""
    roster = build_roster_snapshots(sightings, sweep_every)
    return numbered_lines.join(roster, ["poll_number", "channel"]).select(
        *LINE_COLUMNS, *ATTRIBUTES, "poll_ts"
    )


def enrich_as_of(
    lines: DataFrame, directory: Directory, sweep_every: int = SWEEP_EVERY
) -> DataFrame:
    """Deduplicate raw lines and as-of join them to the roster. Unfollowed channels are dropped."""
    distinct_lines = parse_channel_names(
        lines.where(F.col("target_name").isNotNull())
    ).distinct()
    sightings = sightings_by_cycle(directory.entries, sweep_every)
    return join_roster(
        with_poll_number(distinct_lines, directory.polls), sightings, sweep_every
    )


def enrich_from_roster(lines: DataFrame, roster: DataFrame) -> DataFrame:
    """Enrich raw lines, batch or streaming, from a roster that has one row per channel."""
    return (
        parse_channel_names(lines)
        .join(roster, "channel")
        .select(*LINE_COLUMNS, *ATTRIBUTES)
    )
