"""Streaming producer that enriches chat lines from a changing roster and publishes each once."""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatgauge import folders
from chatgauge.functions.time import date_key, timestamp_literal, just_before
from chatgauge.operators.directory import (
    POLL_INTERVAL_S,
    POLLS,
    filter_followed_entries,
)
from chatgauge.operators.enrich import (
    LINE_COLUMNS,
    join_roster,
    parse_channel_names,
    with_poll_number,
)
from chatgauge.operators.envelope import encode
from chatgauge.operators.roster import SWEEP_EVERY, cycle_of, sightings_for_write
from chatgauge.schemas import ROSTER_SCHEMA
from chatgauge.sources.logs import get_corrupt_records
from chatgauge.sources.topics import Topic
from chatgauge.stores.events import EventTable, open_dead_letter_table
from chatgauge.stores.layout import PartitionedTable, SnapshotTable
from chatgauge.streaming.roster import PollBatch, PollTracker
from chatgauge.streaming.runner import start_foreach_batch

# Allowed publishing latency for a line: one poll interval plus micro-batch processing time.
PUBLISHING_DELAY_S = 2 * POLL_INTERVAL_S

_BUFFERED_LINES_SCHEMA = (
    "seq BIGINT, ts TIMESTAMP, channel STRING, user_name STRING, message STRING, "
    "is_ready BOOLEAN, published_at TIMESTAMP"
)
_ROSTER_OBSERVATIONS_SCHEMA = (
    f"{ROSTER_SCHEMA}, poll_number BIGINT, poll_ts TIMESTAMP, cycle BIGINT"
)


class LiveProducer:
    """Enriches and publishes chat lines. Lines may be unordered; pages must be in `poll_ts` order.

    Either stream may run ahead. A line is buffered until a later poll has started, because only
    then is the roster at its event time final. Finalized polls are archived so that a late line is
    enriched as of its event time, at the cost of reading one more day of polls and one more cycle
    of roster observations.

    With `eager`, lines are published immediately using the latest poll known to be complete. This
    makes the leaderboards up to one poll interval fresher, but dependent on when pages arrive.

    A record's `arrival_ts` is the timestamp of the micro-batch that publishes it, even on retry.
    Corrupt log lines go to `rejects`. If `followed` is set, the roster is limited to the channels
    in the top `followed` positions of the directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        sweep_every: int = SWEEP_EVERY,
        eager: bool = False,
        followed: int | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._topic = topic
        self._sweep_every = sweep_every
        self._eager = eager
        self._followed = followed
        self.rejects = open_dead_letter_table(spark, f"{folder}/rejects")
        self._tracker = PollTracker(spark, folder)
        self._lines = SnapshotTable(
            spark, f"{folder}/lines_in_play", _BUFFERED_LINES_SCHEMA
        )
        self._handled = EventTable(
            spark, f"{folder}/handled", "seq BIGINT, ts TIMESTAMP"
        )
        self._polls = PartitionedTable(
            spark, f"{folder}/polls", f"{POLLS}, date_key STRING", "date_key"
        )
        self._sightings = PartitionedTable(
            spark, f"{folder}/sightings", _ROSTER_OBSERVATIONS_SCHEMA, "cycle"
        )

    def start(
        self, lines: DataFrame, pages: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a single query over both streams so that they share a checkpoint."""
        if folders.exists(self._spark, f"{self._folder}/finished"):
            raise RuntimeError(f"the producer in {self._folder} has been finished")
        combined = pages.unionByName(lines, allowMissingColumns=True)
        return start_foreach_batch(
            combined, self._apply, f"{self._folder}/checkpoint", every
        )

    def finish(self) -> None:
        """Flush the buffered lines. Call only after both streams have ended permanently."""
        folders.ensure(self._spark, f"{self._folder}/finished")
        last_batch_id = self._lines.version()
        if last_batch_id is not None:
            poll_batch = self._tracker.before(last_batch_id + 1)
            self._archive(poll_batch, F.col("poll_ts") == poll_batch.open_ts, "end")
            self._publish(
                self._lines.read().where(~F.col("is_ready")), F.col("ts"), "end"
            )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        pages = batch_df.where(F.col("page_id").isNotNull())
        if pages.isEmpty():
            poll_batch = self._tracker.before(batch_id)
        else:
            _, poll_batch = self._tracker.admit(pages, batch_id)
            self._archive(
                poll_batch, F.col("poll_ts") < poll_batch.open_ts, str(batch_id)
            )

        if (
            "damaged" in batch_df.columns
            and not (corrupt := get_corrupt_records(batch_df)).isEmpty()
        ):
            self.rejects.add(corrupt)
        new_lines = self._handled.lacking(
            parse_channel_names(batch_df.where(F.col("seq").isNotNull()))
        )
        buffered_lines = (
            self._lines.read(before=batch_id)
            .where(~F.col("is_ready"))
            .select(*LINE_COLUMNS)
        )
        is_ready = (
            F.coalesce(F.col("ts") < poll_batch.open_ts, F.lit(False)) | self._eager
        )
        metadata_cols = {"is_ready": is_ready, "published_at": timestamp_literal()}
        pending_lines = (
            buffered_lines.unionByName(new_lines).distinct().withColumns(metadata_cols)
        )
        ready_lines = self._lines.write(pending_lines, batch_id).where("is_ready")
        self._publish(
            ready_lines, F.least("ts", just_before(poll_batch.open_ts)), str(batch_id)
        )
        self._handled.add(ready_lines.select("seq", "ts"))

    def _archive(
        self, poll_batch: PollBatch, is_finalized: Column, batch_key: str
    ) -> None:
        entries = filter_followed_entries(poll_batch.entries(), self._followed).where(
            is_finalized
        )
        self._sightings.append(
            sightings_for_write(entries, self._sweep_every), lambda _: batch_key
        )
        polls = poll_batch.polls.where(is_finalized).withColumn(
            "date_key", date_key("poll_ts")
        )
        self._polls.append(polls, lambda _: batch_key)

    def _polls_around(self, dates: Sequence[str]) -> DataFrame:
        """Read the polls in each date's partition and in the nearest earlier partition."""
        archived_dates = self._polls.values()
        previous_dates = (
            archived_dates[: bisect_left(archived_dates, date)][-1:] for date in dates
        )
        return self._polls.read(set(dates).union(*previous_dates))

    def _publish(self, lines: DataFrame, roster_ts: Column, batch_key: str) -> None:
        """Enrich each line from the archived roster as of `roster_ts` and publish it."""
        dates, published_micros = lines.agg(
            F.collect_set(date_key(roster_ts)), F.unix_micros(F.max("published_at"))
        ).first()
        if not dates:
            return
        polls = self._polls_around(dates)
        lines_with_poll = with_poll_number(
            lines.select(*LINE_COLUMNS), polls, roster_ts
        )
        cycle = cycle_of(F.col("poll_number"), self._sweep_every)
        observations = self._sightings.read(
            lines_with_poll.agg(F.collect_set(cycle)).first()[0]
        )
        records = encode(join_roster(lines_with_poll, observations, self._sweep_every))
        arrival_ts = F.timestamp_micros(F.lit(published_micros))
        self._topic.publish(records.withColumn("arrival_ts", arrival_ts), batch_key)
