"""Maintain the channel roster from a stream of directory pages ordered by `poll_ts`.

One invalid page invalidates its whole poll, and sweeps are scheduled by the global poll count, so
per-key state is not enough to update a channel. State is stored in tables instead, versioned by
micro-batch. A retry reads the versions preceding its own and therefore produces the same result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatgauge.operators.directory import (
    PARSED_PAGES,
    POLLS,
    get_valid_entries,
    validate_polls,
    parse_pages,
)
from chatgauge.operators.roster import SWEEP_EVERY, advance
from chatgauge.schemas import ROSTER_SCHEMA
from chatgauge.stores.layout import SnapshotTable
from chatgauge.streaming.runner import start_foreach_batch


@dataclass(frozen=True)
class PollBatch:
    """The polls processed in one micro-batch. The latest is *open*: it may receive more pages."""

    pages: DataFrame
    polls: DataFrame
    open_ts: Column
    open_is_valid: bool
    settled_count: int

    def entries(self) -> DataFrame:
        """Return the entries of valid polls, including the open poll if it is valid so far."""
        return get_valid_entries(self.pages, self.polls)


class PollTracker:
    """Validates and numbers incoming polls, carrying the open poll across micro-batches."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._pages = SnapshotTable(spark, f"{folder}/pages_in_play", PARSED_PAGES)
        self._polls = SnapshotTable(spark, f"{folder}/polls_in_play", POLLS)

    def before(self, batch_id: int) -> PollBatch:
        """Return the latest poll state written before `batch_id`."""
        polls = self._polls.read(batch_id)
        latest = polls.where(F.col("next_ts").isNull())
        open_poll = latest.select(
            F.unix_micros("poll_ts"), "is_valid", "poll_number"
        ).first()
        open_micros, is_valid, poll_number = open_poll or (None, False, 0)
        open_ts = F.timestamp_micros(F.lit(open_micros).cast("long"))
        return PollBatch(
            self._pages.read(batch_id), polls, open_ts, is_valid, poll_number - is_valid
        )

    def admit(self, pages: DataFrame, batch_id: int) -> tuple[PollBatch, PollBatch]:
        """Ingest a micro-batch of raw pages and return the previous and updated poll state.

        Late pages for a poll finalized in an earlier micro-batch are ignored.
        """
        previous = self.before(batch_id)
        open_pages = previous.pages.where(F.col("poll_ts") == previous.open_ts)
        on_time_pages = pages.where(
            F.coalesce(F.col("poll_ts") >= previous.open_ts, F.lit(True))
        )
        active_pages = self._pages.write(
            open_pages.unionByName(parse_pages(on_time_pages)), batch_id
        )
        self._polls.write(
            validate_polls(active_pages, previous.settled_count), batch_id
        )
        return previous, self.before(batch_id + 1)


class LiveRoster:
    """Maintains the roster of followed channels under `folder`."""

    def __init__(
        self, spark: SparkSession, folder: str, sweep_every: int = SWEEP_EVERY
    ) -> None:
        self._folder = folder
        self._sweep_every = sweep_every
        self._tracker = PollTracker(spark, folder)
        self._settled = SnapshotTable(
            spark,
            f"{folder}/roster",
            f"{ROSTER_SCHEMA}, joined_at TIMESTAMP, last_seen TIMESTAMP",
        )

    def start(self, pages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Apply each poll to the stored roster once a later poll shows that it is complete."""
        return start_foreach_batch(
            pages, self._apply, f"{self._folder}/checkpoint", every
        )

    def read(self) -> DataFrame:
        """Return the current roster, with the open poll applied if it is valid so far."""
        version = self._settled.version()
        next_batch_id = 0 if version is None else version + 1
        roster = self._settled.read(next_batch_id)
        current = self._tracker.before(next_batch_id)
        if not current.open_is_valid:
            return roster
        poll_count = current.settled_count
        return advance(
            roster, current.entries(), poll_count, poll_count + 1, self._sweep_every
        )

    def _apply(self, pages: DataFrame, batch_id: int) -> None:
        previous, current = self._tracker.admit(pages, batch_id)
        roster = advance(
            self._settled.read(before=batch_id),
            current.entries(),
            previous.settled_count,
            current.settled_count,
            self._sweep_every,
        )
        self._settled.write(roster, batch_id)
