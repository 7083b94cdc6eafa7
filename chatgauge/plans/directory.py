"""Queries on the live channel directory and the roster derived from it."""

from pyspark.sql import DataFrame, SparkSession

from chatgauge.folders import create_scratch_dir
from chatgauge.jobs.producer import store_roster
from chatgauge.operators import directory, roster
from chatgauge.operators.roster import SWEEP_EVERY
from chatgauge.sources.replay import replay
from chatgauge.sources.tables import read_table
from chatgauge.stores.roster import RosterTable
from chatgauge.stores.service import ServiceTables
from chatgauge.streaming.roster import LiveRoster
from chatgauge.streaming.runner import await_all


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "directory_pages")


def directory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries from parseable directory pages, including those in invalid polls.

    This is a raw view for debugging polls: duplicate pages, unnamed entries and nulls are all
    preserved. An entry's position is its page offset plus its index within the page.
    """
    return directory.list_entries(directory.parse_pages(_pages(spark, data_dir)))


def valid_snapshots(
    spark: SparkSession, data_dir: str, sweep_every: int = SWEEP_EVERY
) -> DataFrame:
    """Validate each poll, number the valid ones sequentially and flag the eviction sweeps.

    Applying a partial snapshot would evict channels that are still live, so a single page that is
    unparseable or has an unnamed entry invalidates the whole poll.
    """
    return roster.mark_sweeps(
        directory.validate_polls_from_pages(_pages(spark, data_dir)), sweep_every
    )


def top_channels(
    spark: SparkSession, data_dir: str, size: int = directory.FOLLOWED_CHANNELS
) -> DataFrame:
    """Return the top entries of each valid poll, ranked by directory position.

    These are the channels to follow. Directory order takes precedence over viewer counts. If two
    pages contain the same position, the page ingested last wins.
    """
    return directory.get_top_entries(_pages(spark, data_dir), size)


def distinct_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each archived poll, keeping the first entry per channel.

    A channel that moves during pagination is listed twice; `listings` counts its distinct
    positions. The entire first entry is kept, including nulls.
    """
    return directory.keep_first_listings(
        read_table(spark, data_dir, "directory_entries")
    )


def roster_history(
    spark: SparkSession, data_dir: str, sweep_every: int = SWEEP_EVERY
) -> DataFrame:
    """Store and return the roster versions with their validity intervals (SCD Type 2).

    Each appearance in a valid poll starts a version, which lasts until the next appearance or
    until a sweep evicts the channel. `valid_to` is null for the current version.
    """
    snapshots = directory.read_directory(_pages(spark, data_dir))
    return store_roster(
        snapshots, ServiceTables(spark, create_scratch_dir(spark)), sweep_every
    )


def channels_added(
    spark: SparkSession, data_dir: str, sweep_every: int = SWEEP_EVERY
) -> DataFrame:
    """Return the channels to add at each poll: those in the directory but not on the roster.

    A channel that misses a few polls between sweeps stays on the roster and is not added again.
    `rejoined` flags channels that were previously evicted.
    """
    return roster.find_additions(
        directory.read_directory(_pages(spark, data_dir)), sweep_every
    )


def channels_removed(
    spark: SparkSession, data_dir: str, sweep_every: int = SWEEP_EVERY
) -> DataFrame:
    """Return each poll's eviction candidates: channels on the roster but not in the directory.

    A candidate is reported at every poll until it reappears or a sweep removes it and marks it
    as `evicted`.
    """
    return roster.find_absences(
        directory.read_directory(_pages(spark, data_dir)), sweep_every
    )


def roster_churn(
    spark: SparkSession, data_dir: str, sweep_every: int = SWEEP_EVERY
) -> DataFrame:
    """Return the roster size and the number of additions and evictions at each valid poll.

    This shows the sweep interval trade-off: a longer interval means fewer additions, but more
    absent channels that are still followed.
    """
    return roster.compute_churn(
        directory.read_directory(_pages(spark, data_dir)), sweep_every
    )


def roster_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all archived directory entries into the saved roster and return the result.

    A channel's latest entry replaces its entire row, so nulls overwrite saved values. Nothing is
    evicted, and `outcome` reports the action taken for each channel.
    """
    table = RosterTable(spark, create_scratch_dir(spark))
    table.start_from(read_table(spark, data_dir, "saved_roster"))
    return table.upsert(read_table(spark, data_dir, "directory_entries"))


def roster_stream(spark: SparkSession, data_dir: str, deliveries: int = 2) -> DataFrame:
    """Replay all directory pages through the streaming job and return the final roster.

    Poll validation and eviction match `roster_history`, even if a poll's pages are split across
    replay batches or a restart.
    """
    live_roster = LiveRoster(spark, create_scratch_dir(spark))
    for batch in replay(_pages(spark, data_dir), "poll_ts", deliveries):
        await_all(live_roster.start(batch.stream))
    return live_roster.read()
